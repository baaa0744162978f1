"""Reference SQL (DuckDB) for the delivery bookkeeping queries, used as test oracles."""

from propensity.functions.sqltext import all_ok, q
from propensity.sources.tables import record_schema

_ALL = ", ".join(q(f.name) for f in record_schema(True).fields)

# Distinct rows delivered more than once, with their number of copies.
DUPLICATE_DELIVERIES_SQL = (
    f"SELECT id, source_file, loaded_at, CAST(count(*) AS BIGINT) AS copies FROM policy_responses "
    f"GROUP BY {_ALL} HAVING count(*) > 1"
)

# Per id, the row with the latest load time, then the greatest file name.
CURRENT_CUSTOMER_RECORDS_SQL = (
    f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY id "
    f"ORDER BY loaded_at DESC, source_file DESC) AS rn FROM policy_responses) WHERE rn = 1"
)

# Per file: rows, rows that cannot be encoded, repeated rows and load-time range.
QUARANTINE_SUMMARY_BY_FILE_SQL = (
    "SELECT t.source_file, t.rows, t.invalid_rows, t.rows - d.distinct_rows AS repeated_rows, "
    "t.first_loaded, t.last_loaded FROM ("
    f"SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(NOT ({all_ok()})) AS BIGINT) "
    "AS invalid_rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded "
    "FROM policy_responses GROUP BY source_file) t JOIN ("
    f"SELECT source_file, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT {_ALL} "
    "FROM policy_responses) GROUP BY source_file) d ON t.source_file = d.source_file"
)

# Scoring requests numbered 1..n by load time, file and id.
NUMBER_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, id) AS BIGINT) AS row_number, "
    "id, source_file, loaded_at FROM scoring_requests"
)
