import os

import pytest

from propensity.sources import csv_drops as csvsrc
from propensity.sources import predictions as predsink

HEADER = "id,Gender,Age,Driving_License,Region_Code,Previously_Insured,Vehicle_Age,Vehicle_Damage,Annual_Premium,Policy_Sales_Channel,Vintage,Response"
SCORE_HEADER = HEADER.rsplit(",", 1)[0]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_drop_header_rows_removes_every_copy(spark):
    lines = _lines(spark, {"f": ["id,a", "1,2", "id,a", "3,4", ""]})
    out = csvsrc.drop_header_rows(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in out] == [(2, "1,2"), (4, "3,4"), (5, "")]


def test_csv_scan_handles_bom_cr_quotes_and_short_lines(spark):
    labelled = [
        "﻿" + HEADER + "\r",
        "100000000001,Male,44,1,28,0,> 2 Years,Yes,\"31,245\",26,217,1\r",
        HEADER + "\r",
        "\r",
        "100000000002,Female,21,1,3,1,< 1 Year,No\r",
        "100000000003,Male ,30,1,3,1,1-2 Year,No,,26,100,0,extra\r",
    ]
    scoring = [SCORE_HEADER, "100000000009,Female,50,1,8,0,1-2 Year,Yes,2630,152,80"]
    lines = _lines(spark, {"drops/2025-01-01/train_a.csv": labelled, "drops/2025-01-01/score_b.csv": scoring})
    rows = {(r["file_name"], r["line_no"]): r for r in csvsrc.csv_scan(lines).collect()}
    assert sorted(k[1] for k in rows) == [2, 2, 5, 6]
    first = rows[("drops/2025-01-01/train_a.csv", 2)]
    assert first["Annual_Premium"] == "31,245" and first["Response"] == "1"
    short = rows[("drops/2025-01-01/train_a.csv", 5)]
    assert short["Vehicle_Damage"] == "No" and short["Annual_Premium"] is None
    long = rows[("drops/2025-01-01/train_a.csv", 6)]
    assert long["Gender"] == "Male " and long["Annual_Premium"] == "" and long["Response"] == "0"
    assert rows[("drops/2025-01-01/score_b.csv", 2)]["Response"] is None

    audit = {r["file_name"]: r for r in csvsrc.file_format_audit(lines).collect()}
    a = audit["drops/2025-01-01/train_a.csv"]
    assert (a["labelled"], a["lines"], a["header_lines"], a["blank_lines"], a["short_lines"],
            a["long_lines"], a["cr_lines"], a["has_bom"]) == (True, 6, 2, 1, 1, 1, 6, True)
    assert audit["drops/2025-01-01/score_b.csv"]["labelled"] is False

    loaded = {r["line_no"]: r for r in csvsrc.load_csv_drops(lines).collect()}
    assert set(loaded) == {2}  # line 2 of both files; the others are rejected
    rejected = {(r["file_name"], r["line_no"]): r["reason"] for r in csvsrc.rejected_csv_lines(lines).collect()}
    assert rejected[("drops/2025-01-01/train_a.csv", 2)].startswith("unreadable fields: Annual_Premium")
    assert rejected[("drops/2025-01-01/train_a.csv", 5)].startswith("field count")


def test_headers_are_read_under_csv_quoting(spark):
    quoted = '"note, free",' + ",".join(f'"{c}"' for c in HEADER.split(","))
    lines = _lines(spark, {
        "a": [quoted, '"x, ""y""",7,Male,44,1,28,0,> 2 Years,Yes,2630,26,217,1', quoted],
        "b": ['"' + SCORE_HEADER.replace(",", '","') + '"', "8,Female,50,1,8,0,1-2 Year,Yes,2630,152,80"]})
    scanned = {r["file_name"]: r for r in csvsrc.csv_scan(lines).collect()}
    assert (scanned["a"]["id"], scanned["a"]["Gender"], scanned["a"]["Response"]) == ("7", "Male", "1")
    assert (scanned["b"]["id"], scanned["b"]["Response"]) == ("8", None)
    audit = {r["file_name"]: (r["labelled"], r["header_lines"], r["short_lines"], r["long_lines"])
             for r in csvsrc.file_format_audit(lines).collect()}
    assert audit == {"a": (True, 2, 0, 0), "b": (False, 1, 0, 0)}
    assert {(r["file_name"], r["id"], r["Response"]) for r in csvsrc.load_csv_drops(lines).collect()} == {("a", 7, 1), ("b", 8, None)}


def test_write_predictions_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "id bigint, Response double").coalesce(1)
    for sep in ("\n", "\r"):
        path = os.path.join(scratch_dir, f"pred{ord(sep)}")
        predsink.write_predictions(df, path, line_sep=sep)
        part = [f for f in os.listdir(path) if f.startswith("part-")][0]
        assert open(os.path.join(path, part), newline="").read() == f"id,Response{sep}1,0.0{sep}2,1.0{sep}"
        back = predsink.read_predictions(spark, path, line_sep=sep)
        assert sorted(tuple(r) for r in back.collect()) == [(1, 0.0), (2, 1.0)]


def test_export_positional_single_file(spark, scratch_dir):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    rows = [(30, "b", t0, 1.0), (10, "a", t0 + dt.timedelta(days=1), 0.0), (20, "a", t0, 0.0)]
    df = spark.createDataFrame(rows, "id bigint, source_file string, loaded_at timestamp, Response double")
    target = os.path.join(scratch_dir, "out.csv")
    predsink.export_positional(df, target)
    assert open(target, newline="").read() == "id,Response\r1,0.0\r2,1.0\r3,0.0\r"
    assert [f for f in os.listdir(scratch_dir) if not f.startswith(".")] == ["out.csv"]
    with pytest.raises(FileExistsError):
        predsink.export_positional(df, target)


def test_read_csv_files_drops_repeated_headers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "drops")
    os.makedirs(folder)
    body = [HEADER, "100000000001,Male,44,1,28,0,> 2 Years,Yes,\"31,245\",26,217,1",
            HEADER, "100000000002,Female,21,1,3,1,< 1 Year,No,2630,152,80,0"]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("﻿" + "\r\n".join(body) + "\r\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("\n".join(body[:2]) + "\n")
    rows = csvsrc.read_csv_files(spark, folder).collect()
    assert sorted(r["id"] for r in rows) == ["100000000001", "100000000001", "100000000002"]
    assert {r["Annual_Premium"] for r in rows} == {"31,245", "2630"}


def test_lines_of_files_read_in_splits_keep_their_numbers(spark, scratch_dir):
    written = [f"line {i} " + "x" * (i % 50) for i in range(1, 3001)]
    with open(os.path.join(scratch_dir, "long.csv"), "w") as f:
        f.write("\n".join(written))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = csvsrc.csv_file_lines(spark, scratch_dir)
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate(written, 1))
