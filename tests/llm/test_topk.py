"""Exact top-k search against scoring every pair."""

import random

import numpy as np
from pyspark.sql import functions as F

from propensity.llm import topk


def test_matches_scoring_every_pair(spark):
    draw = random.Random(2)
    rows = [(k, [draw.gauss(0, 0.2) for _ in range(24)]) for k in range(900)]
    rows += [(900 + k, list(rows[k][1])) for k in range(60)]
    odd = [(2000, None), (2050, [0.1, None]), (2100, [float("nan")] * 24), (2150, [float("inf")] * 24), (None, [0.5] * 24)]
    vectors = spark.createDataFrame([*rows, rows[50], *odd], "vec_id bigint, embedding array<float>")
    got = sorted(map(tuple, topk.top_k(vectors, F.pmod("vec_id", F.lit(50)) == 0, k=5).collect()))
    ids = np.array([i for i, _ in rows])
    values = np.floor(256 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int)
    want = []
    for k in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[k]
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
        want += [(ids[k], rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    assert got == sorted(want)


def test_fewer_rows_than_asked_and_empty_table(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert topk.top_k(few.limit(0), F.col("vec_id") == 0).count() == 0
