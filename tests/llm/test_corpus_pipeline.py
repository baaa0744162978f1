"""The pipeline's stages on odd rows: columns stay, decisions take effect, nothing crashes."""

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import words


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_in_order(spark, odd_docs, no_docs):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs, kept = odd_docs.select(columns), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert name == "sequence packing" or docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert {0, 1, 2, 14} & set(kept["language identification"]) == set()
    copies = {4, 5, 6} & set(kept["near-duplicate removal"])
    assert copies == {4}
    shared = words(1, 40)
    assert [k for k, r in kept["repeated-passage removal"].items() if shared in r.text] == [7]
    assert set(kept["source mixing"]) == set(kept["repeated-passage removal"]) == set(kept["sequence packing"])
    empty = no_docs.select(columns)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_near_duplicates_leave_one_of_each_group_whatever_its_number(spark):
    # Made-up texts: two that share a number, two without one, an exact copy of each kind and a row delivered twice.
    a, b, c, d = (words(k, 200) for k in range(20, 24))
    rows = [(1, a), (1, b), (None, c), (None, d), (None, a), (2, b), (None, d), (1, a)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (0, c), (0, d)])


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages])
def test_each_text_passes_the_python_function_once(odd_docs, stage):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    plan = stage(docs.sparkSession, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
