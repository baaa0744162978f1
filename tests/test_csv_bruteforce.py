"""Delivered CSV lines read by Spark against a plain Python reading of the same files."""

import csv
import os
import re

import pyarrow.parquet as pq

from propensity.sources import csv_drops as csvsrc
from propensity.sources.tables import read_csv_lines
from propensity.spec import ATTRIBUTES, CATEGORY_CODES, CSV_LABELLED_COLUMNS

NUMBER = re.compile(r" *[+-]?(0*[0-9]{1,18}(\.[0-9]*)?|\.[0-9]+) *")


def _number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    head = re.match(r" *([+-]?[0-9]*)", text).group(1)
    return 0 if head in ("", "+", "-") else int(head)


def _encode(name, text):
    codes = CATEGORY_CODES.get(name, {})
    return codes[text] if text in codes else _number(text)


def _python_reading(path):
    table = pq.read_table(path).to_pylist()
    files = {}
    for row in table:
        files.setdefault(row["file_name"], []).append(row)
    scanned, loaded = {}, {}
    for name, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        def clean(r):
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            return text[1:] if r["line_no"] == 1 and text.startswith("﻿") else text
        header = clean(rows[0])
        names = header.split(",")
        for r in rows:
            text = clean(r)
            if text == header or text == "":
                continue
            fields = next(csv.reader([text]))
            values = {}
            for col in CSV_LABELLED_COLUMNS:
                pos = names.index(col) if col in names else None
                values[col] = fields[pos] if pos is not None and pos < len(fields) else None
            key = (name, r["line_no"])
            scanned[key] = tuple(values[c] for c in CSV_LABELLED_COLUMNS)
            labelled = names[-1] == "Response"
            if len(fields) != len(names):
                continue
            needed = ("id",) + ATTRIBUTES + (("Response",) if labelled else ())
            encoded = {c: _encode(c, values[c]) for c in needed}
            if any(v is None for v in encoded.values()):
                continue
            loaded[key] = tuple(encoded.get(c) for c in ("id",) + ATTRIBUTES + ("Response",))
    return scanned, loaded


def test_csv_lines_match_python_reading(spark, data_root):
    path = os.path.join(data_root, "odd", "csv_drops.parquet")
    scanned, loaded = _python_reading(path)
    lines = read_csv_lines(spark, path)
    got_scan = {(r["file_name"], r["line_no"]): tuple(r[c] for c in CSV_LABELLED_COLUMNS)
                for r in csvsrc.csv_scan(lines).collect()}
    assert got_scan == scanned
    cols = ("id",) + ATTRIBUTES + ("Response",)
    got_load = {(r["file_name"], r["line_no"]): tuple(r[c] for c in cols)
                for r in csvsrc.load_csv_drops(lines).collect()}
    assert got_load == loaded
