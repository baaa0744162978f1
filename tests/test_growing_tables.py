"""Tables that grow between calls, records delivered very often, wide files and odd paths."""

import os

from pyspark.sql import functions as F

from propensity.functions.draws import poisson_thresholds
from propensity.operators import encode
from propensity.operators.records import row_hash
from propensity.plans import jobs
from propensity.sources.csv_drops import csv_scan, load_csv_drops
from propensity.sources.tables import labelled_records
from propensity.spec import CSV_LABELLED_COLUMNS
from propensity.streaming.jobs import batch_date


def test_results_follow_a_table_that_grows(spark, sf0001, scratch_dir):
    rows = labelled_records(spark, sf0001)
    target = os.path.join(scratch_dir, "policy_responses.parquet")
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    counts = []
    for part in (0, 1):
        rows.filter(half == part).write.mode("append").parquet(target)
        counts.append((jobs.encode_records(spark, scratch_dir).count(),
                       jobs.prepare_training_sets(spark, scratch_dir).filter("copy = 0").count()))
    assert counts[0][0] == counts[0][1] < counts[1][0] == counts[1][1] == encode.encode_records(rows).count()


def test_copies_of_one_record_are_drawn_one_by_one(spark, sf0001, scratch_dir):
    rows = labelled_records(spark, sf0001)
    valid = rows.filter(encode.all_valid(encode.ENCODED_COLUMNS) & (F.col("Response") == "1")).limit(1)
    hot = valid.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(6000)))).drop("_k")
    rows.unionByName(hot).write.parquet(os.path.join(scratch_dir, "policy_responses.parquet"))
    split = jobs.random_split(spark, scratch_dir)
    n, share = split.agg(F.count("*"), F.avg((F.col("subset") == "training").cast("int"))).first()
    assert abs(share - 0.7) <= 4 * (0.21 / n) ** 0.5
    over = jobs.oversample_class(spark, scratch_dir).filter("label = 1")
    base, extra = over.agg(F.count_if(F.col("copy") == 0), F.count_if(F.col("copy") > 0)).first()
    assert abs(extra - 0.15 * base) <= 4 * (0.15 * base) ** 0.5
    again = jobs.random_split(spark, scratch_dir)
    assert again.exceptAll(split).count() == 0


def test_poisson_thresholds_end_where_they_stop_growing():
    for mean in (0.1, 0.6, 0.75, 1.5):
        steps = poisson_thresholds(mean)
        assert len(steps) < 25 and steps == sorted(set(steps)) and abs(steps[-1] - 1) < 1e-12


def test_wide_files_and_quoted_headers_keep_all_fields(spark):
    more = [f"extra{k}" for k in range(30)]
    values = ["1", "Male", "40", "1", "8", "0", "1-2 Year", "Yes", "2630", "26", "80"]
    wide = ",".join([*CSV_LABELLED_COLUMNS[:-1], *more, "Response"])
    quoted = ",".join(f'"{c}"' for c in CSV_LABELLED_COLUMNS)
    lines = [("wide", 1, wide), ("wide", 2, ",".join([*values, *["x"] * 30, "1"])),
             ("quoted", 1, quoted), ("quoted", 2, ",".join([*values, "0"]))]
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    assert {r.file_name: r.Response for r in csv_scan(lines).collect()} == {"wide": "1", "quoted": "0"}
    assert {r.file_name: r.Response for r in load_csv_drops(lines).collect()} == {"wide": 1, "quoted": 0}


def test_batch_date_reads_whole_segments_only(spark):
    cases = {"in/2025-02-03/a.csv": "2025-02-03", "x2024-01-01y/2025-02-03/a.csv": "2025-02-03", "in/a.csv": None,
             "in/2025-02-31/a.csv": None, "2025-01-02": "2025-01-02"}
    rows = spark.createDataFrame([(p,) for p in cases], "p string")
    got = {r.p: r.d and str(r.d) for r in rows.select("p", batch_date(F.col("p")).alias("d")).collect()}
    assert got == cases


def test_row_hash_tells_apart_where_a_null_stands(spark):
    rows = spark.createDataFrame([(None, "1"), ("1", None)], "a string, b string")
    assert rows.select(row_hash(rows)).distinct().count() == 2
