"""Helpers for jobs that run in several steps: stored intermediate tables and
gapless numbering that never gathers a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.plans.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a task and not the steps before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets_for(rows: int, per_bucket: int = 100_000) -> int:
    """How many buckets keep each one near ``per_bucket`` rows; 64 at least, so small tables spread too."""
    return max(64, -(-rows // per_bucket))


def running(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
            sums: dict[str, Column]) -> DataFrame:
    """Add running sums within each group of ``keys``, each excluding its own row.

    ``bucket`` splits every group into parts of bounded size, which are
    summed apart and then shifted by the total of the parts before them, so
    a group that holds a third of the table is still worked on by many
    tasks. Rows run by bucket, then by ``order``. Null keys form a group.
    """
    rows = df.withColumn("_bucket", bucket)
    parts = rows.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_part"),
        *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in sums])
    inner = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for n, c in sums.items():
        rows = rows.withColumn(f"_within_{n}", F.sum(c).over(inner) - c)
    match = F.col("_bucket") == F.col("_part")
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    return (rows.join(parts, match)
            .select(*[F.col(c) for c in df.columns],
                    *[(F.col(f"_within_{n}") + F.col(f"_before_{n}")).cast("bigint").alias(n) for n in sums]))
