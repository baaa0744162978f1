"""Helpers that render reference SQL (DuckDB dialect) for the test oracles.

The library's queries have reference SQL statements stating what they
return; tests run them with DuckDB over the same Parquet tables and compare.
These helpers keep the repeated pieces (reading a field as a number, the
category codes) consistent across those statements.
"""

from __future__ import annotations

from propensity.spec import ATTRIBUTES, CATEGORY_CODES, ENCODED_COLUMNS

# A number as delivered (same rule as the Spark parser), for DuckDB's RE2.
NUMBER_RE = "^ *[+-]?(0*[0-9]{1,18}([.][0-9]*)?|[.][0-9]+) *$"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def num_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{NUMBER_RE}'), false)"


def int_part(x: str) -> str:
    head = f"regexp_extract({x}, '^ *([+-]?[0-9]*)', 1)"
    return f"CAST(CASE WHEN {head} IN ('', '+', '-') THEN '0' ELSE {head} END AS BIGINT)"


def parse_int(x: str) -> str:
    return f"(CASE WHEN {num_ok(x)} THEN {int_part(x)} END)"


def encode(name: str, x: str | None = None) -> str:
    """Encoded value of field ``name`` (null when unreadable)."""
    x = x or q(name)
    codes = CATEGORY_CODES.get(name)
    if not codes:
        return f"CAST({parse_int(x)} AS BIGINT)"
    whens = " ".join(f"WHEN {x} = {lit(t)} THEN {v}" for t, v in codes.items())
    return f"CAST(CASE {whens} WHEN {num_ok(x)} THEN {int_part(x)} END AS BIGINT)"


def ok(name: str, x: str | None = None) -> str:
    """True when field ``name`` is readable."""
    x = x or q(name)
    codes = CATEGORY_CODES.get(name)
    if not codes:
        return num_ok(x)
    listed = ", ".join(lit(t) for t in codes)
    return f"(coalesce({x} IN ({listed}), false) OR {num_ok(x)})"


def all_ok(fields=ENCODED_COLUMNS) -> str:
    return " AND ".join(ok(f) for f in fields)


def encoded_select(table: str, fields=ENCODED_COLUMNS) -> str:
    """Valid records of ``table`` encoded: id, fields, source_file, loaded_at."""
    cols = ", ".join(f"{encode(f)} AS {q(f)}" for f in fields)
    return f"SELECT id, {cols}, source_file, loaded_at FROM {table} WHERE {all_ok(fields)}"


ENCODED_LABELLED = encoded_select("policy_responses")
ENCODED_REQUESTS = encoded_select("scoring_requests", ATTRIBUTES)
