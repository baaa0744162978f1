"""Shards: smallest possible capacity, equal texts together, gapless slots."""

import random
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

from propensity.llm import sharding


def test_cuts_reach_the_smallest_capacity(spark):
    draw = random.Random(5)
    groups = sorted({draw.getrandbits(64) - (1 << 63): int(draw.paretovariate(1.5) * 40) for _ in range(9000)}.items())
    edges = [0, *accumulate(size for _, size in groups)]
    best = next(c for c in range(max(s for _, s in groups), edges[-1]) if sharding.greedy_cuts(edges, c, 25))
    starts = sharding.shard_starts(spark.createDataFrame(groups, "hash bigint, size bigint"), 25)
    cuts = [bisect_left(groups, (s,)) for s in starts] + [len(groups)]
    assert max(edges[b] - edges[a] for a, b in zip(cuts, cuts[1:])) == best


def test_groups_stay_together_and_slots_have_no_gaps(odd_docs):
    found = sharding.assign_shards(odd_docs, shards=4).collect()
    assert len(found) == odd_docs.count()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    shard_of, slots = {}, defaultdict(list)
    for r in found:
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard and 0 <= r.shard < 4
        assert r.size == len(texts[r.doc_id].encode()) + 16
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_group_larger_than_a_share_leaves_the_others_even(spark):
    rows = [(k, "same" * 50) for k in range(400)] + [(k, f"text {k:04}") for k in range(400, 2400)]
    sizes = defaultdict(int)
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=10).collect():
        sizes[r.shard] += r.size
    rest = sorted(sizes.values())[:-1]
    assert len(sizes) == 10 and rest[-1] - rest[0] < 0.1 * rest[-1]


def test_empty_table(no_docs):
    assert sharding.assign_shards(no_docs).count() == 0
