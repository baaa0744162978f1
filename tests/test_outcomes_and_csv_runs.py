"""Observed outcomes, repaired records, and a whole run on delivered CSV lines. All records are made up."""

import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from propensity.operators import encode, outcomes
from propensity.plans import runs
from propensity.sources import csv_drops
from propensity.sources.tables import record_schema
from propensity.spec import CSV_LABELLED_COLUMNS

DAY = [datetime(2025, 1, d) for d in range(1, 10)]
VALID = ["Male", "40", "1", "8", "0", "1-2 Year", "Yes", "2630", "26", "80"]


def test_latest_readable_outcome_labels_each_request(spark):
    requests = [(1, *VALID, "a", DAY[0]), (1, *VALID, "a", DAY[0]), (2, *VALID, "a", DAY[0]), (3, *VALID, "b", DAY[1])]
    seen = [(1, DAY[0], "0", DAY[2]), (1, DAY[0], "1.0", DAY[3]), (1, DAY[0], "unknown", DAY[4]),
            (2, DAY[1], "1", DAY[3]), (3, DAY[1], " 0", DAY[3]), (9, DAY[0], "1", DAY[3])]
    got = outcomes.label_scored_requests(
        spark.createDataFrame(requests, record_schema(False)),
        spark.createDataFrame(seen, "id bigint, requested_at timestamp, Response string, loaded_at timestamp"))
    assert sorted((r.id, r.Response) for r in got.collect()) == [(1, "1"), (3, "0")]
    assert got.columns == record_schema(True).names


def test_only_spelling_is_repaired(spark):
    def row(key, **changes):
        fields = dict(zip(CSV_LABELLED_COLUMNS[1:], [*VALID, "1"])) | changes
        return (key, *[fields[c] for c in CSV_LABELLED_COLUMNS[1:]], "a", DAY[0])

    raw = spark.createDataFrame([
        row(1), row(2, Gender=" mALE\u00a0", Annual_Premium="31,245"), row(3, Annual_Premium="3,12"),
        row(4, Vehicle_Age=" > 2 YEARS", Response="Y"), row(5, Gender="male", Age="n/a"), row(6, Vehicle_Damage=None),
    ], record_schema(True))
    got = {r.id: r for r in outcomes.repair_invalid_records(raw).collect()}
    assert set(got) == {2, 4}
    assert (got[2].Gender, got[2].Annual_Premium, got[2].repaired_columns) == (1, 31245, ["Gender", "Annual_Premium"])
    assert (got[4].Vehicle_Age, got[4].Response, got[4].repaired_columns) == (2, 1, ["Vehicle_Age", "Response"])
    assert encode.encode_records(raw).filter(F.col("id").isin(2, 4)).count() == 0


def test_csv_run_matches_fields_by_header(spark, scratch_dir):
    draw = random.Random(4)
    names, lines = list(CSV_LABELLED_COLUMNS), []

    def record(key):
        damaged = draw.random() < 0.5
        return dict(zip(names, [str(key), draw.choice(["Male", "Female"]), str(draw.randint(20, 80)), "1",
                                str(draw.randint(0, 5)), str(int(not damaged)), "1-2 Year", "Yes" if damaged else "No",
                                str(draw.randint(2000, 9000)), "26", "80", str(int(damaged and draw.random() < 0.6))]))

    for name, order, n in (("train_1", names, 400), ("train_2", names[::-1], 400),
                           ("score_1", names[:-1], 60), ("score_2", names[:-1][::-1], 60)):
        lines.append((name, 1, ",".join(order)))
        for k in range(n):
            r = record(len(lines))
            lines.append((name, k + 2, ",".join(r[c] for c in order)))
    lines.append(("score_1", 99, "broken"))
    os.makedirs(f"{scratch_dir}/files")
    for name in {f for f, _, _ in lines}:
        with open(f"{scratch_dir}/files/{name}", "w", newline="") as out:
            out.write("\r\n".join(line for f, _, line in lines if f == name))
    got = runs.train_and_score_csv_job(spark, f"{scratch_dir}/files", f"{scratch_dir}/out", files=True)
    rows = got.collect()
    assert ({(os.path.basename(r.file_name), r.line_no) for r in rows}
            == {(f, n) for f, n, _ in lines if f[0] == "s" and 1 < n < 99})
    loaded = f"{scratch_dir}/out/loaded"
    assert csv_drops.read_loaded(spark, loaded).count() == 920
    assert [r.line for r in csv_drops.read_rejected(spark, loaded).collect()] == ["broken"]
    assert {r.Response for r in rows} <= {0.0, 1.0} and got.columns == ["file_name", "line_no", "id", "Response"]
