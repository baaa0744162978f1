"""Reference SQL (DuckDB) for the final state of the streaming jobs, used as test oracles."""

from propensity.functions.sqltext import ENCODED_LABELLED

# Records, responders and rate per batch date (the date in the file path).
DAILY_RESPONSE_RATE_SQL = (
    f"WITH enc AS ({ENCODED_LABELLED}) SELECT "
    "CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_date, "
    "CAST(count(*) AS BIGINT) AS records, CAST(count_if(Response = 1) AS BIGINT) AS responders, "
    "CAST(count_if(Response = 1) AS DOUBLE) / count(*) AS rate FROM enc GROUP BY 1")
