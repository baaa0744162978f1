"""Encoding delivered records into integer rows, and auditing the raw text.

A record is valid when every one of its encoded fields is readable: an
exact category code of its column or a number. Valid records become rows of
bigints; invalid ones go to a quarantine with the names of the fields at
fault. Validity is a cheap per-field check evaluated before any parsing, so
the split into valid and invalid rows is a filter at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.parsing import (
    encode_category,
    encode_field,
    encode_valid_field,
    field_ok,
    parse_integer,
)
from propensity.sources.tables import POSITION
from propensity.spec import (
    ATTRIBUTES,
    CATEGORY_CODES,
    ENCODED_COLUMNS,
    KEY,
    LABEL_CODES,
    LABEL_SOURCE,
    LOADED_AT,
    SOURCE_FILE,
)

BAD_COLUMNS = "bad_columns"


def _fields(df: DataFrame) -> tuple[str, ...]:
    """Encoded fields present in ``df``: the attributes, plus the label if delivered."""
    return ENCODED_COLUMNS if LABEL_SOURCE in df.columns else ATTRIBUTES


def all_valid(fields: Sequence[str]) -> Column:
    """True when every field is readable (one cheap check per field)."""
    cond = None
    for f in fields:
        cond = field_ok(f) if cond is None else (cond & field_ok(f))
    return cond


def bad_columns(fields: Sequence[str]) -> Column:
    """Names of the unreadable fields, in column order."""
    names = F.concat_ws(",", *[F.when(~field_ok(f), F.lit(f)) for f in fields])
    return F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))


def encode_records(raw: DataFrame) -> DataFrame:
    """Valid records as integer rows: id, encoded fields, source_file, loaded_at.

    Repeated rows and repeated ids are kept as often as they occur; records
    with any unreadable field are left out (see ``quarantine_invalid_records``).
    The validity filter runs before the values are parsed, so the parsing
    expressions are evaluated once, only for the rows kept. Row positions
    are kept where the reader added them.
    """
    fields = _fields(raw)
    return (raw.filter(all_valid(fields))
            .select(KEY, *[encode_valid_field(f).alias(f) for f in fields], SOURCE_FILE, LOADED_AT,
                    *[c for c in (POSITION,) if c in raw.columns]))


def quarantine_invalid_records(raw: DataFrame) -> DataFrame:
    """Records that cannot be encoded: id, source_file, loaded_at and the faulty fields."""
    fields = _fields(raw)
    return (raw.filter(~all_valid(fields))
            .select(KEY, SOURCE_FILE, LOADED_AT, bad_columns(fields).alias(BAD_COLUMNS)))


def with_encoding(raw: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """All rows with encoded fields (null where unreadable) and ``bad_columns``.

    Useful where one pass must feed both the typed table and the quarantine.
    """
    fields = tuple(fields or _fields(raw))
    cols = [encode_field(c).alias(c) if c in fields else F.col(c) for c in raw.columns]
    return raw.select(*cols, bad_columns(fields).alias(BAD_COLUMNS))


def by_status(raw: DataFrame) -> DataFrame:
    """Every record encoded once, with ``status`` telling ``valid`` from ``quarantine`` rows."""
    return with_encoding(raw).withColumn(
        "status", F.when(F.size(BAD_COLUMNS) == 0, F.lit("valid")).otherwise(F.lit("quarantine")))


def read_valid(spark: SparkSession, path: str) -> DataFrame:
    """The valid records of a folder written from ``by_status``."""
    rows = spark.read.parquet(path)
    return (rows.filter(F.col("status") == "valid")
            .select(KEY, *ENCODED_COLUMNS, SOURCE_FILE, LOADED_AT, *[c for c in (POSITION,) if c in rows.columns]))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records set aside in such a folder, with their unreadable fields."""
    return (spark.read.parquet(path).filter(F.col("status") == "quarantine")
            .select(KEY, SOURCE_FILE, LOADED_AT, BAD_COLUMNS))


def encode_categories(raw: DataFrame) -> DataFrame:
    """The three categorical fields as codes; non-code numbers pass through, else null."""
    return raw.select(
        KEY,
        *[encode_category(F.col(c), codes).alias(c) for c, codes in CATEGORY_CODES.items()],
    )


NUMERIC_FIELDS = tuple(c for c in ENCODED_COLUMNS if c not in CATEGORY_CODES)


def truncate_numeric(raw: DataFrame) -> DataFrame:
    """The numeric text fields read as bigints, decimal text truncated toward zero."""
    fields = [c for c in NUMERIC_FIELDS if c in raw.columns]
    return raw.select(KEY, *[parse_integer(F.col(c)).alias(c) for c in fields])


def split_roles(encoded: DataFrame, features: Sequence[str] = ATTRIBUTES,
                label: str = LABEL_SOURCE) -> DataFrame:
    """Row key, the feature columns and the label (renamed ``label``)."""
    feats = [f for f in features if f not in (KEY, label)]
    return encoded.select(KEY, *feats, F.col(label).alias("label"))


def value_frequencies(raw: DataFrame) -> DataFrame:
    """Rows per raw text value of the categorical fields and the label.

    Values are compared exactly; null is one value. ``is_code`` marks the
    exact codes of each column. Aggregation is partial on the map side, so a
    hot value costs one row per partition in the shuffle.
    """
    codes = {c: list(v) for c, v in CATEGORY_CODES.items()}
    codes[LABEL_SOURCE] = list(LABEL_CODES)
    stacked = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in codes
    ])))
    counted = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    is_code = None
    for c, vals in codes.items():
        cond = (F.col("column_name") == c) & F.col("value").isin(*vals)
        is_code = cond if is_code is None else (is_code | cond)
    return counted.select("column_name", "value", "rows",
                          F.coalesce(is_code, F.lit(False)).alias("is_code"))
