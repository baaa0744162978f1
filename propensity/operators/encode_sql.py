"""Reference SQL (DuckDB) for the encoding queries, used as test oracles."""

from propensity.functions.sqltext import ENCODED_LABELLED, all_ok, encode, lit, ok, parse_int, q
from propensity.spec import ATTRIBUTES, CATEGORY_CODES, ENCODED_COLUMNS, LABEL_CODES

# Valid labelled records, every field encoded.
ENCODE_RECORDS_SQL = ENCODED_LABELLED

# Records with at least one unreadable field, with the faulty field names in column order.
QUARANTINE_INVALID_RECORDS_SQL = (
    "SELECT id, source_file, loaded_at, list_filter(["
    + ", ".join(f"CASE WHEN NOT {ok(f)} THEN {lit(f)} END" for f in ENCODED_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM policy_responses WHERE NOT ("
    + all_ok() + ")"
)

# The three categorical fields as codes, every row.
ENCODE_CATEGORIES_SQL = (
    "SELECT id, " + ", ".join(f"{encode(c)} AS {q(c)}" for c in CATEGORY_CODES)
    + " FROM policy_responses"
)

# The numeric fields read as integers, every row.
TRUNCATE_NUMERIC_SQL = (
    "SELECT id, " + ", ".join(f"CAST({parse_int(q(c))} AS BIGINT) AS {q(c)}"
                              for c in ENCODED_COLUMNS if c not in CATEGORY_CODES)
    + " FROM policy_responses"
)

# Key, the ten features and the label of valid records.
SPLIT_ROLES_SQL = (
    "SELECT id, " + ", ".join(q(c) for c in ATTRIBUTES) + ", Response AS label FROM ("
    + ENCODED_LABELLED + ")"
)

_CODES = {**{c: list(v) for c, v in CATEGORY_CODES.items()}, "Response": list(LABEL_CODES)}

# Rows per raw value of the categorical fields and the label.
VALUE_FREQUENCIES_SQL = (
    "SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows, "
    "coalesce(CASE column_name "
    + " ".join(f"WHEN {lit(c)} THEN value IN ({', '.join(lit(v) for v in vals)})" for c, vals in _CODES.items())
    + " END, false) AS is_code FROM ("
    + " UNION ALL ".join(f"SELECT {lit(c)} AS column_name, {q(c)} AS value FROM policy_responses" for c in _CODES)
    + ") GROUP BY column_name, value"
)
