"""Profiles of encoded records: summaries, covariance, correlation, counts.

Each profile is one aggregation pass with partial (map-side) aggregation.
Per-column results are reshaped into long form with ``inline``; pair
matrices bring their single aggregated row (one number per pair) to the
Spark driver and expand it there, since the result has only d * d rows.
"""

from __future__ import annotations

import math
from fractions import Fraction
from statistics import median_low
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensity.spec import ATTRIBUTES, ENCODED_COLUMNS, LABEL_SOURCE


def _q(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """Quote a string literal for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stat_aggregates(columns: Sequence[str]) -> list[str]:
    aggs = []
    for i, c in enumerate(columns):
        aggs += [f"count({_q(c)}) AS n{i}", f"max({_q(c)}) AS max{i}", f"min({_q(c)}) AS min{i}",
                 f"avg({_q(c)}) AS mean{i}", f"stddev_samp({_q(c)}) AS sd{i}"]
    return aggs


def _stat_rows(columns: Sequence[str], with_position: bool = True) -> str:
    rows = []
    for i, c in enumerate(columns):
        pos = f"'position', CAST({i + 1} AS BIGINT), " if with_position else ""
        rows.append(
            f"named_struct('column_name', {_lit(c)}, {pos}'n', CAST(n{i} AS BIGINT), "
            f"'max', CAST(max{i} AS BIGINT), 'min', CAST(min{i} AS BIGINT), "
            f"'mean', CAST(mean{i} AS DOUBLE), 'stddev', CAST(sd{i} AS DOUBLE))")
    return f"inline(array({', '.join(rows)}))"


def summary_stats(encoded: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS) -> DataFrame:
    """Count, max, min, mean and sample stddev of each column, one row per column.

    ``position`` is the column's 1-based place in ``columns``; stddev is null
    below two rows. One global aggregation; the expressions are handed to
    Spark as SQL text, so a wide table costs one call to build.
    """
    return encoded.selectExpr(*_stat_aggregates(columns)).selectExpr(_stat_rows(columns))


def summary_stats_by(encoded: DataFrame, group: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """``summary_stats`` within each value of ``group``.

    The group-by aggregates partially per input partition before the
    shuffle, so a group holding a large share of the rows sends one partial
    row per partition, not its rows.
    """
    cols = [c for c in (columns or ENCODED_COLUMNS) if c != group]
    aggs = [F.expr(a) for a in _stat_aggregates(cols)]
    return (encoded.groupBy(group).agg(*aggs)
            .selectExpr(_q(group), _stat_rows(cols, with_position=False)))


def _pairs(features: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(features)) for j in range(i, len(features))]


def _moments(encoded: DataFrame, features: Sequence[str], means: dict[str, float] | None = None) -> dict:
    """Row count and population covariance of every unordered pair, diagonal included, in one pass.

    The pass sums products of values shifted by an integer near the column's
    middle: the mean where it is known, else the median of a few rows. The
    shift has no effect on the result but keeps the sums small. The columns
    hold integers, so the shifted values, their products and (below 2**53)
    their sums are exact in double precision, and the covariance
    p / n - (s_a / n)(s_b / n) is then formed in exact rational arithmetic.
    Only d(d+1)/2 sums reach the Spark driver. Sample statistics follow:
    covar_samp = covar_pop * n / (n - 1).
    """
    if means is None:
        some = encoded.select(*features).head(101)
        means = {c: median_low(r[c] for r in some) if some else 0 for c in features}
    shifts = [int(round(means[c] or 0)) for c in features]
    shifted = [f"CAST({_q(c)} - ({shifts[i]}) AS DOUBLE)" for i, c in enumerate(features)]
    sums = [f"sum({shifted[i]}) AS s{i}" for i in range(len(features))]
    sums += [f"sum({shifted[i]} * {shifted[j]}) AS p_{i}_{j}" for i, j in _pairs(features)]
    row = encoded.selectExpr("count(1) AS n", *sums).first()
    n = row["n"]
    if not n:
        return {"n": n, **{f"cp_{i}_{j}": None for i, j in _pairs(features)}}
    out = {"n": n}
    for i, j in _pairs(features):
        cov = (Fraction(row[f"p_{i}_{j}"]) / n
               - Fraction(row[f"s{i}"]) * Fraction(row[f"s{j}"]) / (n * n))
        out[f"cp_{i}_{j}"] = float(cov)
    return out


def _pair_rows(encoded: DataFrame, features: Sequence[str], value, means=None) -> list[tuple]:
    """Aggregate the moments, then expand every ordered pair from the upper triangle.

    Only the single aggregated row (one number per pair) reaches the Spark
    driver; the ordered-pair table it expands to has d * d rows.
    """
    row = _moments(encoded, features, means)
    n = row["n"]
    cp = {}
    for i, j in _pairs(features):
        cp[(i, j)] = cp[(j, i)] = row[f"cp_{i}_{j}"]
    return [(a, b, *value(cp, n, i, j)) for i, a in enumerate(features) for j, b in enumerate(features)]


def covariance_matrix(encoded: DataFrame, features: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Population covariance of every ordered pair of features, diagonal included."""
    rows = _pair_rows(encoded, features, lambda cp, n, i, j: (cp[(i, j)],))
    return encoded.sparkSession.createDataFrame(rows, "col_a string, col_b string, covariance double")


def _sample(cov: float | None, n: int) -> float | None:
    if cov is None or n is None or n < 2:
        return None
    return cov * n / (n - 1)


def _ratio(num: float | None, den: float | None) -> float | None:
    if num is None or den is None or den == 0 or math.isnan(den):
        return None
    return max(-1.0, min(1.0, num / den))


def correlation_matrix(encoded: DataFrame, features: Sequence[str] = ATTRIBUTES,
                       means: dict[str, float] | None = None) -> DataFrame:
    """Correlation of every ordered pair of features.

    ``corr`` is Pearson's correlation (sample covariance over the product of
    sample standard deviations). ``corr_scaled`` divides the population
    covariance by the same product, i.e. ``corr * (n - 1) / n``, the scaled
    figure kept for continuity with earlier profile reports. Both are null for a constant column
    or fewer than two rows, and are kept within [-1, 1] against rounding.
    ``means`` may come from a summary of the same records.
    """
    def value(cp, n, i, j):
        vi, vj = _sample(cp[(i, i)], n), _sample(cp[(j, j)], n)
        den = None if vi is None or vj is None else math.sqrt(vi) * math.sqrt(vj)
        return _ratio(cp[(i, j)], den), _ratio(_sample(cp[(i, j)], n), den)

    rows = _pair_rows(encoded, features, value, means)
    return encoded.sparkSession.createDataFrame(
        rows, "col_a string, col_b string, corr_scaled double, corr double")


def top_correlated_pairs(correlations: DataFrame, features: Sequence[str] = ATTRIBUTES,
                         k: int = 5) -> DataFrame:
    """The ``k`` unordered feature pairs with the largest |corr|, ranked 1..k.

    Ties are broken by the table order of ``col_a`` then ``col_b``. The input
    is the small pair table of ``correlation_matrix``; the limit is the
    report's purpose.
    """
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    pa, pb = order[F.col("col_a")], order[F.col("col_b")]
    pairs = (correlations.filter((pa < pb) & F.col("corr").isNotNull())
             .select("col_a", "col_b", "corr", pa.alias("pa"), pb.alias("pb")))
    ranked = pairs.orderBy(F.abs(F.col("corr")).desc(), F.col("pa"), F.col("pb")).limit(k)
    w = Window.orderBy(F.abs(F.col("corr")).desc(), F.col("pa"), F.col("pb"))
    return ranked.select(F.row_number().over(w).cast("bigint").alias("rank"),
                         "col_a", "col_b", "corr")


def distinct_value_counts(encoded: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS) -> DataFrame:
    """Exact number of distinct values per column.

    Columns are stacked into (column_name, value) pairs and de-duplicated by
    a group-by that combines on the map side, then counted per column; only
    distinct pairs cross the shuffle.
    """
    stacked = encoded.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value"))
        for c in columns])))
    return (stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values")))


def class_balance(encoded: DataFrame, label: str = LABEL_SOURCE) -> DataFrame:
    """Records, responders (label 1) and the responders' share, in one pass."""
    return (encoded.agg(F.count(F.lit(1)).alias("records"),
                        F.count_if(F.col(label) == 1).alias("positives"))
            .select(F.col("records").cast("bigint"), F.col("positives").cast("bigint"),
                    F.try_divide(F.col("positives").cast("double"),
                                 F.col("records").cast("double")).alias("positive_share")))


def response_rate_by_segment(encoded: DataFrame, width: int = 10) -> DataFrame:
    """Records, responders and response rate per (prior insurance, damage, age decade)."""
    decade = (F.col("Age") - F.col("Age") % F.lit(width)).alias("age_decade")
    return (encoded.groupBy(F.col("Previously_Insured"), F.col("Vehicle_Damage"), decade)
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.count_if(F.col(LABEL_SOURCE) == 1).cast("bigint").alias("responders"))
            .withColumn("rate", F.col("responders").cast("double") / F.col("records").cast("double")))


def rates_by(encoded: DataFrame, group: str, label: str = LABEL_SOURCE) -> DataFrame:
    """Records, responders, response rate and share of all records per value of ``group``."""
    counts = encoded.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                                        F.count_if(F.col(label) == 1).cast("bigint").alias("responders"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.select(group, "records", "responders",
                         (F.col("responders") / F.col("records")).alias("rate"),
                         (F.col("records") / total).alias("share"))


# --------------------------------------------------------------------------
# Premium outliers per delivered file


@dataclass(frozen=True)
class PremiumFences:
    """Quartiles of the training premiums and the far-out fences built from them.

    A premium below ``low`` or above ``high`` lies more than ``k`` interquartile
    ranges outside the middle half of the training premiums (Tukey's far-out
    rule with k = 3). A delivery whose premiums were written in another unit
    or format shows up as a file with many such values, or with a median far
    from the training median.
    """

    q1: float | None
    median: float | None
    q3: float | None
    low: float | None
    high: float | None


def fit_premium_fences(encoded: DataFrame, column: str = "Annual_Premium", k: float = 3.0,
                       accuracy: int = 10000) -> PremiumFences:
    """Approximate quartiles of ``column`` (one mergeable sketch, one row to the driver)."""
    row = encoded.agg(F.percentile_approx(F.col(column).cast("double"),
                                          F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                          accuracy).alias("q")).first()
    q = row["q"]
    if q is None:
        return PremiumFences(None, None, None, None, None)
    q1, median, q3 = (float(v) for v in q)
    spread = q3 - q1
    return PremiumFences(q1, median, q3, q1 - k * spread, q3 + k * spread)


def premium_outliers_by_file(records: DataFrame, fences: PremiumFences, column: str = "Annual_Premium",
                             file_column: str = "source_file", accuracy: int = 10000) -> DataFrame:
    """Per file: records, premiums below and above the fences, their share, and the file's median.

    One group-by on the file with map-side combining; the median is a
    mergeable percentile sketch, so a file holding a large share of all rows
    costs one partial row per task before the shuffle. Records without a
    premium count in ``records`` but not in ``premium_records``.
    """
    p = F.col(column).cast("double")
    low = F.lit(fences.low).cast("double")
    high = F.lit(fences.high).cast("double")
    counts = records.groupBy(F.col(file_column).alias("source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(p).cast("bigint").alias("premium_records"),
        F.count_if(p < low).cast("bigint").alias("low_outliers"),
        F.count_if(p > high).cast("bigint").alias("high_outliers"),
        F.percentile_approx(p, F.lit(0.5), accuracy).alias("median_premium"))
    training_median = F.lit(fences.median).cast("double")
    return counts.select(
        "source_file", "records", "premium_records", "low_outliers", "high_outliers",
        F.try_divide((F.col("low_outliers") + F.col("high_outliers")).cast("double"),
                     F.col("premium_records").cast("double")).alias("outlier_share"),
        "median_premium",
        training_median.alias("training_median"),
        F.try_divide(F.col("median_premium"), training_median).alias("median_ratio"),
        low.alias("fence_low"), high.alias("fence_high"))
