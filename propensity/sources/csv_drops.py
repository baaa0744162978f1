"""Delivered CSV files: reading, header removal, format audit and typed loading.

Two entry points exist for the same format:

* ``read_csv_files`` reads CSV files from storage; ``csv_file_lines`` gives
  their numbered lines.
* The line-table functions (``csv_scan`` and friends) work on a table of
  raw lines ``(file_name, line_no, line)``, which keeps line numbers and the
  exact bytes of each line (carriage returns, byte-order marks) for audits.

Each file's header is its first line. Lines are paired with their file's
header by a join on ``file_name``; the header table has one row per file,
and adaptive execution picks the join by its measured size. Headers may name
any number of fields, quoted or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.parsing import encode_valid_field, field_ok
from propensity.spec import ATTRIBUTES, CSV_LABELLED_COLUMNS, KEY, LABEL_SOURCE

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
BOM = "﻿"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return and, on line 1, a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def field_count(text: Column) -> Column:
    """Number of fields under standard CSV quoting: unquoted commas plus one."""
    unquoted = F.regexp_replace(text, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("bigint")


def _headers(lines: DataFrame) -> DataFrame:
    header = clean_line(F.col("line"), F.col("line_no"))
    return (lines.filter(F.col("line_no") == 1)
            .select("file_name", header.alias("header"), field_count(header).alias("header_fields")))


def header_width(lines: DataFrame) -> int:
    """Fields of the widest header, from the files' first lines alone."""
    return _headers(lines).agg(F.max("header_fields")).first()[0] or 1


def with_headers(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Lines with ``text`` (cleaned), their file's ``header`` and its number of fields.

    Given the most fields that any header has, ``header_names`` holds the
    names, read under the same quoting as all lines, once per file.
    """
    headers = _headers(lines)
    if width is not None:
        names = F.explode(F.array(_parsed_fields(F.col("header"), width))).alias("_h")
        headers = headers.select("*", names).withColumn("header_names", _as_array("_h", width)).drop("_h")
    return (lines.withColumn("text", clean_line(F.col("line"), F.col("line_no")))
            .join(headers, "file_name", "left"))


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line whose cleaned text differs from its file's header (blank lines kept)."""
    joined = with_headers(lines)
    return (joined.filter(~F.col("text").eqNullSafe(F.col("header")))
            .select("file_name", "line_no", F.col("text").alias("line")))


def _parsed_fields(text: Column, width: int) -> Column:
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(text, schema, CSV_OPTIONS)


def _as_array(fields: str, width: int) -> Column:
    return F.expr("array(" + ", ".join(f"{fields}.f{i}" for i in range(width)) + ")")


def named_fields(joined: DataFrame, width: int, names: Sequence[str] = CSV_LABELLED_COLUMNS) -> DataFrame:
    """Add one text column per name, read from the field the header puts it at.

    A field present but empty reads as ``""``; a field missing from a short
    line, or a name absent from the header, reads as null. The line is
    parsed once into an array of ``width`` fields, the most that any header
    has; each name is one array lookup.
    """
    # The parse sits in a generator, which later filters and projections do
    # not inline, so every line is parsed exactly once.
    parsed = F.struct(field_count(F.col("text")).alias("n"), _parsed_fields(F.col("text"), width).alias("f"))
    staged = (joined.select("*", F.explode(F.array(parsed)).alias("_p"))
              .withColumn("_nfields", F.col("_p.n"))
              .withColumn("_fa", _as_array("_p.f", width)))
    exprs = []
    for name in names:
        pos = f"CAST(array_position(header_names, '{name}') AS INT)"
        exprs.append(f"'{name}', CASE WHEN {pos} > 0 THEN coalesce(try_element_at(_fa, {pos}), "
                     f"CASE WHEN _nfields >= {pos} THEN '' END) END")
    # A second generator keeps the field lookups from being inlined into
    # every later validity check and conversion.
    named = F.expr("explode(array(named_struct(" + ", ".join(exprs) + ")))").alias("_named")
    return staged.select("*", named).select("*", *[F.col(f"_named.{n}").alias(n) for n in names])


def data_lines(lines: DataFrame, width: int) -> DataFrame:
    """Lines that hold records: not a header copy and not blank, with ``text`` and their header's names."""
    joined = with_headers(lines, width)
    return joined.filter(~F.col("text").eqNullSafe(F.col("header")) & (F.col("text") != ""))


def csv_scan(lines: DataFrame) -> DataFrame:
    """One row of named text fields per data line: file_name, line_no, id ... Response."""
    width = header_width(lines)
    return named_fields(data_lines(lines, width), width).select("file_name", "line_no", *CSV_LABELLED_COLUMNS)


def file_format_audit(lines: DataFrame) -> DataFrame:
    """Per file: label column present, line counts by shape, carriage returns, byte-order mark."""
    joined = with_headers(lines, header_width(lines))
    n_header = F.col("header_fields")
    last_name = F.element_at("header_names", n_header.cast("int"))
    is_header = F.col("text").eqNullSafe(F.col("header"))
    is_blank = (F.col("text") == "") & ~is_header
    other = ~is_header & ~is_blank
    nf = field_count(F.col("text"))
    return joined.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, last_name == LABEL_SOURCE))
        .alias("labelled"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(is_header).cast("bigint").alias("header_lines"),
        F.count_if(is_blank).cast("bigint").alias("blank_lines"),
        F.count_if(other & (nf < n_header)).cast("bigint").alias("short_lines"),
        F.count_if(other & (nf > n_header)).cast("bigint").alias("long_lines"),
        F.count_if(F.col("line").endswith("\r")).cast("bigint").alias("cr_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))).alias("has_bom"),
    ).select("file_name", F.coalesce("labelled", F.lit(False)).alias("labelled"), "lines",
             "header_lines", "blank_lines", "short_lines", "long_lines", "cr_lines",
             F.coalesce("has_bom", F.lit(False)).alias("has_bom"))


def classify_csv_records(lines: DataFrame) -> DataFrame:
    """Data lines with encoded fields and a ``reason`` (null for a valid record).

    A record is valid when its field count equals the header's and id, the
    ten attributes and, in labelled files, Response are readable. In
    unlabelled files Response is null.
    """
    width = header_width(lines)
    named = named_fields(data_lines(lines, width), width)
    labelled = F.coalesce(F.array_contains("header_names", LABEL_SOURCE), F.lit(False))
    n_header = F.col("header_fields")
    fields = (KEY,) + ATTRIBUTES
    bad = F.concat_ws(",", *[F.when(~field_ok(f), F.lit(f)) for f in fields],
                      F.when(labelled & ~field_ok(LABEL_SOURCE), F.lit(LABEL_SOURCE)))
    reason = (F.when(F.col("_nfields") != n_header,
                     F.concat(F.lit("field count "), F.col("_nfields").cast("string"),
                              F.lit(" instead of "), n_header.cast("string")))
              .when(bad != "", F.concat(F.lit("unreadable fields: "), bad)))
    return named.withColumn("_labelled", labelled).withColumn("reason", reason)


def load_csv_drops(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed records: file_name, line_no, id ... Response as bigint."""
    classified = classify_csv_records(lines).filter(F.col("reason").isNull())
    fields = (KEY,) + ATTRIBUTES
    return classified.select(
        "file_name", "line_no",
        *[encode_valid_field(f).alias(f) for f in fields],
        F.when(F.col("_labelled"), encode_valid_field(LABEL_SOURCE)).cast("bigint").alias(LABEL_SOURCE))


def rejected_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded: file_name, line_no, reason and the line text."""
    return (classify_csv_records(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", F.col("text").alias("line")))


def write_csv_drops(lines: DataFrame, path: str) -> None:
    """Write valid records to ``path/status=valid`` and rejected lines to ``path/status=rejected``.

    Every line is parsed once.
    """
    valid = F.col("reason").isNull()
    value = lambda f: F.when(valid, encode_valid_field(f)).cast("bigint").alias(f)
    classify_csv_records(lines).select(
        "file_name", "line_no", *[value(f) for f in (KEY,) + ATTRIBUTES],
        F.when(valid & F.col("_labelled"), encode_valid_field(LABEL_SOURCE)).cast("bigint").alias(LABEL_SOURCE),
        "reason", F.when(~valid, F.col("text")).alias("line"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    ).write.partitionBy("status").parquet(path)


def _read_written(spark: SparkSession, path: str, status: str) -> DataFrame:
    values = ", ".join(f"{c} bigint" for c in CSV_LABELLED_COLUMNS)
    schema = f"file_name string, line_no bigint, {values}, reason string, line string, status string"
    return spark.read.schema(schema).parquet(path).filter(F.col("status") == status)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The typed records that ``write_csv_drops`` wrote."""
    return _read_written(spark, path, "valid").select("file_name", "line_no", *CSV_LABELLED_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``write_csv_drops`` set aside, with the reason for each."""
    return _read_written(spark, path, "rejected").select("file_name", "line_no", "reason", "line")


def csv_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files, numbered within each file: file_name, line_no, line.

    Large files are read in splits by many tasks. A line's number is its
    place in its split plus the lines of the file's earlier splits.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    splits = rows.groupBy("file_name", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start")
    splits = splits.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    return (rows.join(splits, ["file_name", "_start"])
            .select("file_name", (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into named text fields, each file's columns in the order of its own header.

    Header lines repeated inside concatenated files are dropped. A column
    that a file lacks, such as the label, is null.
    """
    return csv_scan(csv_file_lines(spark, path))
