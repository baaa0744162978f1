"""Reference SQL (DuckDB) for the profiles, used as test oracles."""

from propensity.functions.sqltext import ENCODED_LABELLED, lit, q
from propensity.spec import ATTRIBUTES, ENCODED_COLUMNS

_ENC = f"WITH enc AS ({ENCODED_LABELLED}) "


def _stats(c: str) -> str:
    return (f"CAST(count({q(c)}) AS BIGINT) AS n, CAST(max({q(c)}) AS BIGINT) AS max, "
            f"CAST(min({q(c)}) AS BIGINT) AS min, CAST(avg({q(c)}) AS DOUBLE) AS mean, "
            f"CAST(stddev_samp({q(c)}) AS DOUBLE) AS stddev")


# Count, range, mean and sample stddev of each encoded column.
SUMMARY_STATS_SQL = _ENC + " UNION ALL ".join(
    f"SELECT {lit(c)} AS column_name, CAST({i + 1} AS BIGINT) AS position, {_stats(c)} FROM enc"
    for i, c in enumerate(ENCODED_COLUMNS))

# The same statistics within each region.
SUMMARY_STATS_BY_REGION_SQL = _ENC + " UNION ALL ".join(
    f"SELECT Region_Code, {lit(c)} AS column_name, {_stats(c)} FROM enc GROUP BY Region_Code"
    for c in ENCODED_COLUMNS if c != "Region_Code")

_PAIRS = [(a, b) for a in ATTRIBUTES for b in ATTRIBUTES]

# Population covariance of every ordered pair of features, from exact integer sums.
COVARIANCE_MATRIX_SQL = _ENC + " UNION ALL ".join(
    f"SELECT {lit(a)} AS col_a, {lit(b)} AS col_b, "
    f"CAST(count(*) * sum(CAST({q(a)} AS HUGEINT) * {q(b)}) - sum(CAST({q(a)} AS HUGEINT)) * sum({q(b)}) "
    f"AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*)) AS covariance FROM enc"
    for a, b in _PAIRS)


def _corr(a: str, b: str) -> str:
    den = f"(stddev_samp(CAST({q(a)} AS DOUBLE)) * stddev_samp(CAST({q(b)} AS DOUBLE)))"
    xa, xb = f"CAST({q(a)} AS DOUBLE)", f"CAST({q(b)} AS DOUBLE)"
    return (f"CASE WHEN {den} > 0 THEN covar_pop({xa}, {xb}) / {den} END AS corr_scaled, "
            f"CASE WHEN {den} > 0 THEN covar_samp({xa}, {xb}) / {den} END AS corr")


# Pearson correlation and the population-covariance variant of every ordered pair.
CORRELATION_MATRIX_SQL = _ENC + " UNION ALL ".join(
    f"SELECT {lit(a)} AS col_a, {lit(b)} AS col_b, {_corr(a, b)} FROM enc" for a, b in _PAIRS)

_POS = "CASE " + " ".join(f"WHEN {{c}} = {lit(f)} THEN {i}" for i, f in enumerate(ATTRIBUTES)) + " END"

# The five unordered pairs with the largest |corr|, ties by table order.
TOP_CORRELATED_PAIRS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, pa, pb) AS BIGINT) AS rank, "
    f"col_a, col_b, corr FROM (SELECT col_a, col_b, corr, {_POS.format(c='col_a')} AS pa, "
    f"{_POS.format(c='col_b')} AS pb FROM ({CORRELATION_MATRIX_SQL})) "
    f"WHERE pa < pb AND corr IS NOT NULL ORDER BY abs(corr) DESC, pa, pb LIMIT 5"
)

# Number of distinct encoded values per column.
DISTINCT_VALUE_COUNTS_SQL = _ENC + " UNION ALL ".join(
    f"SELECT {lit(c)} AS column_name, CAST(count(DISTINCT {q(c)}) AS BIGINT) AS distinct_values FROM enc"
    for c in ENCODED_COLUMNS)

# Records, responders and their share.
CLASS_BALANCE_SQL = _ENC + (
    "SELECT CAST(count(*) AS BIGINT) AS records, CAST(count_if(Response = 1) AS BIGINT) AS positives, "
    "CAST(count_if(Response = 1) AS DOUBLE) / count(*) AS positive_share FROM enc")

# Response rate by prior insurance, damage and age decade.
RESPONSE_RATE_BY_SEGMENT_SQL = _ENC + (
    "SELECT Previously_Insured, Vehicle_Damage, Age - Age % 10 AS age_decade, "
    "CAST(count(*) AS BIGINT) AS records, CAST(count_if(Response = 1) AS BIGINT) AS responders, "
    "CAST(count_if(Response = 1) AS DOUBLE) / count(*) AS rate FROM enc GROUP BY ALL")
