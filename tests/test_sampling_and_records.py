import datetime as dt
import math

from pyspark.sql import functions as F

from propensity.functions.draws import poisson_thresholds
from propensity.operators import records, sampling


def _rows(spark, n, positives_every=8):
    ts = dt.datetime(2025, 1, 1)
    data = [(i, 1 if i % positives_every == 0 else 0, f"f{i % 13}", ts + dt.timedelta(seconds=i)) for i in range(n)]
    return spark.createDataFrame(data, "id bigint, label bigint, source_file string, loaded_at timestamp")


def test_class_weights_balance_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id bigint, label bigint")
    w = [r["weight"] for r in sampling.class_weights(df).orderBy("id").collect()]
    assert w == [0.25, 0.25, 0.25, 0.75]
    totals = sampling.class_weights(_rows(spark, 5000)).groupBy("label").agg(F.sum("weight")).collect()
    a, b = [r[1] for r in totals]
    assert math.isclose(a, b, rel_tol=1e-9)


def test_random_split_law_and_determinism(spark):
    df = _rows(spark, 20000)
    split = sampling.random_split(df, 0.7, seed=42)
    n = 20000
    train = split.filter("subset = 'training'").count()
    assert abs(train / n - 0.7) <= 4 * math.sqrt(0.21 / n)
    for label in (0, 1):
        part = split.filter(F.col("label") == label)
        m = part.count()
        share = part.filter("subset = 'training'").count() / m
        assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / m)
    # The same rows land in the same subset however the input is partitioned.
    again = sampling.random_split(df.repartition(7), 0.7, seed=42)
    a = {(r["id"], r["subset"]) for r in split.collect()}
    b = {(r["id"], r["subset"]) for r in again.collect()}
    assert a == b


def test_oversample_law(spark):
    df = _rows(spark, 40000, positives_every=4)
    out = sampling.oversample_class(df, 0.15, seed=42)
    positives = df.filter("label = 1").count()
    extra = out.filter("copy > 0").count()
    assert abs(extra - 0.15 * positives) <= 4 * math.sqrt(0.15 * positives) + 2
    assert out.filter("copy = 0").count() == df.count()
    assert out.filter("label = 0 AND copy > 0").count() == 0
    # Copies of a row are numbered 1..k without gaps.
    gaps = (out.groupBy("id").agg(F.max("copy").alias("k"), F.count(F.lit(1)).alias("n"))
            .filter("n <> k + 1").count())
    assert gaps == 0


def test_poisson_thresholds_are_a_cdf():
    t = poisson_thresholds(0.15)
    assert t[0] == math.exp(-0.15)
    assert all(a < b for a, b in zip(t, t[1:]))
    assert 1 - t[-1] <= 1e-17


def test_number_rows_is_dense_across_partitions(spark):
    df = _rows(spark, 5000).repartition(9)
    numbered = records.number_rows(df, ("loaded_at", "source_file", "id"), partitions=6)
    got = numbered.collect()
    assert sorted(r["row_number"] for r in got) == list(range(1, 5001))
    by_number = sorted(got, key=lambda r: r["row_number"])
    keys = [(r["loaded_at"], r["source_file"], r["id"]) for r in by_number]
    assert keys == sorted(keys)


def test_current_records_do_not_depend_on_batching(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (1, "a", "f1", t0), (1, "b", "f2", t0 + dt.timedelta(days=1)), (1, "c", "f3", t0 + dt.timedelta(days=1)),
        (2, "x", "f1", t0), (2, "x", "f1", t0),  # identical copies
        (3, None, "f9", t0 + dt.timedelta(days=3)), (3, "z", "f1", t0 + dt.timedelta(days=2)),
    ]
    schema = "id bigint, Gender string, source_file string, loaded_at timestamp"
    df = spark.createDataFrame(rows, schema)
    whole = {tuple(r) for r in records.current_records(df).collect()}
    assert whole == {(1, "c", "f3", t0 + dt.timedelta(days=1)), (2, "x", "f1", t0),
                     (3, None, "f9", t0 + dt.timedelta(days=3))}
    first, second = spark.createDataFrame(rows[3:], schema), spark.createDataFrame(rows[:3], schema)
    merged = records.merge_current(records.current_records(first), records.current_records(second))
    assert {tuple(r) for r in merged.collect()} == whole


def test_duplicate_deliveries_need_identical_rows(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, "a", "f", t0), (1, "a", "f", t0), (1, "b", "f", t0), (2, None, "g", t0), (2, None, "g", t0)]
    df = spark.createDataFrame(rows, "id bigint, Gender string, source_file string, loaded_at timestamp")
    got = {(r["id"], r["copies"]) for r in records.duplicate_deliveries(df).collect()}
    assert got == {(1, 2), (2, 2)}


def test_number_rows_splits_a_group_of_identical_rows(spark):
    t0 = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(7, "f", t0)] * 4000, "id bigint, source_file string, loaded_at timestamp")
    numbered = records.number_rows(df.repartition(4), ("loaded_at", "source_file", "id"), partitions=4)
    assert sorted(r[0] for r in numbered.select("row_number").collect()) == list(range(1, 4001))
    sizes = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and max(r[1] for r in sizes) < 4000
