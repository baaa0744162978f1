"""Source mixing: weights, repetition limit, whole coverage and even blocks."""

from collections import Counter, defaultdict
from math import log

import pytest

from propensity.llm import mixing


def test_exponent_meets_the_repetition_limit_or_the_entropy(spark):
    sources = spark.createDataFrame([(1000,), (100,), (10,)], "tokens bigint")
    mix = mixing.choose_mix(sources, max_repeats=10.0)
    assert (10 / 1000) ** (mix.exponent - 1) == pytest.approx(10, rel=1e-3)
    mix = mixing.choose_mix(sources, max_repeats=1e9, entropy=0.9)
    weights = [(t / 1110) ** mix.exponent / mix.norm for t in (1000, 100, 10)]
    assert sum(weights) == pytest.approx(1) and -sum(w * log(w) for w in weights) == pytest.approx(0.9, abs=1e-3)


def test_blocks_hold_the_target_weights(spark):
    rows = [(k, "big" if k % 10 else "small", "a b c d") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    drawn = mixing.mix_sources(docs, max_repeats=2.0, block_tokens=2000).collect()
    uses, blocks = Counter(r.doc_id for r in drawn), defaultdict(Counter)
    assert len(uses) == 4000 and max(uses.values()) == 2
    assert all(uses[k] == (1 if k % 10 else 2) for k in range(4000))
    for r in drawn:
        blocks[r.block][r.source] += r.tokens
    shares = [b["small"] / sum(b.values()) for k, b in blocks.items() if k < max(blocks)]
    assert all(s == pytest.approx(2 / 11, abs=0.02) for s in shares)
    places = defaultdict(list)
    for r in drawn:
        places[r.block].append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_thousands_of_small_sources_spread_over_all_blocks(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "cast(id as string) source", "repeat('a ', 9) text")
    drawn = mixing.mix_sources(docs, block_tokens=1000).groupBy("block").sum("tokens").collect()
    assert len(drawn) == 30 and all(700 < r[1] < 1300 for r in drawn)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    drawn = mixing.mix_sources(odd_docs)
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in odd_docs.collect()}
    assert drawn.filter("epoch = 0").count() == odd_docs.count()
    assert mixing.mix_sources(no_docs).count() == 0
