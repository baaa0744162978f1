"""Approximate profiles that stay cheap at any table size.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct counts use HyperLogLog sketches (``hll_sketch_agg``). Both
aggregate partially per partition, so their shuffle carries one small
sketch per partition and group, however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile summaries is about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000
PREMIUM_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Distinct-count sketches have 2**SKETCH_SIZE buckets, for an error of about 0.8%.
SKETCH_SIZE = 14


def approx_quantiles(df: DataFrame, column: str,
                     probabilities: Sequence[float] = PREMIUM_PROBABILITIES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability: probability and a value of ``column`` near that rank."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(F.col(column), F.array(*[F.lit(p) for p in probs]), accuracy)
               .alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                          F.col("q").alias("value"))))


def approx_quantiles_by(df: DataFrame, group: str, column: str,
                        probabilities: Sequence[float] = (0.5, 0.9),
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` within each group."""
    probs = [float(p) for p in probabilities]
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.percentile_approx(F.col(column), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct non-null values per column, all columns in one pass.

    The sketches list their first values one by one, so small counts are exact.
    """
    cols = list(columns or df.columns)
    # Hashes make values of any type comparable.
    sketch = lambda c: F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), SKETCH_SIZE)
    found = df.agg(*[F.hll_sketch_estimate(sketch(c)).alias(c) for c in cols])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("approx_distinct"))
        for c in cols])))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with their shares.

    Shares are exact: the group-by combines on the map side, so its shuffle
    carries one partial count per distinct value and partition, and a hot
    value costs no more than a rare one.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.select(F.col(column), (F.col("_n") / total).alias("share_estimate"))
            .filter(F.col("share_estimate") >= F.lit(min_share)))
