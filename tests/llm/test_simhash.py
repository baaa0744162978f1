"""Fingerprints and groups against plain Python and all-pairs search."""

import numpy as np
import xxhash

from propensity.llm import simhash
from propensity.llm.components import connected_components


def fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points, near):
    root = list(range(len(points)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in near:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(k) for k in range(len(points))]


def test_matches_all_pairs(odd_docs):
    rows = sorted((r.doc_id, r.text) for r in odd_docs.fillna("", ["text"]).collect())
    prints = np.array([fingerprint(t) for _, t in rows], dtype=np.uint64)
    near = zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    want = [(i, f"{int(p):016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups(prints, near))]
    got = simhash.near_duplicates(odd_docs)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_shards_of_a_tree_find_every_link():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 1500, dtype=np.uint64)
    dense = np.repeat(base[:2], 900)
    for _ in range(4):
        dense = dense ^ (np.uint64(1) << draw.integers(0, 64, len(dense), dtype=np.uint64))
    points = np.unique(np.concatenate([base, base ^ np.uint64(0b1001), dense]))
    want = groups(points, zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)))
    tree = simhash.build_tree(points, 12, 3)
    import pyarrow as pa

    place, links = {int(p): k for k, p in enumerate(points)}, []
    shards = {}
    for batch in simhash._route(tree, 3)([pa.RecordBatch.from_arrays([pa.array(points.view(np.int64))], names=["print"])]):
        for row in batch.to_pylist():
            shards.setdefault(row["shard"], []).append((row["print"], row["home"]))
    assert len(shards) > 4
    for members in shards.values():
        own, home = (np.array(x) for x in zip(*members))
        a, b = simhash.link_shard(own.view(np.uint64), home, 3)
        links += [(place[int(x)], place[int(y)]) for x, y in zip(a, b)]
    assert groups(points, links) == want


def test_halved_shards_find_every_link(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 700, dtype=np.uint64)
    ball = np.uint64(77) ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    points = np.unique(np.concatenate([base, base ^ np.uint64(0b10011), base[:50] ^ np.uint64(1 << 63), ball]))
    want = groups(points, zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)))
    # Two shards that each hold all fingerprints, every other one as a visitor.
    rows = [(shard, int(p), k % 2 == shard) for shard in (0, 1) for k, p in enumerate(points.view(np.int64))]
    routed = spark.createDataFrame(rows, "shard bigint, print bigint, home boolean")
    halved = simhash.halve_large_shards(routed, 3, large=300)
    assert halved.select("shard").distinct().count() > 8
    assert halved.filter("home").count() == len(points)
    links = halved.groupBy("shard").applyInArrow(simhash._link(3), "a bigint, b bigint").collect()
    place = {int(p): k for k, p in enumerate(points.view(np.int64))}
    assert groups(points, [(place[r.a], place[r.b]) for r in links]) == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{k: 0 for k in range(51)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
