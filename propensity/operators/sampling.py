"""Class weights, the random train/check split and responder oversampling.

Random choices are keyed draws (``propensity.functions.draws``): a row's
subset and its number of extra copies are functions of its identifying
columns and the seed. They do not change with partitioning or retries, and
copies are made with ``explode`` inside the same narrow stage, so neither
step shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform, poisson_count
from propensity.sources.tables import POSITION
from propensity.spec import KEY, LOADED_AT, SOURCE_FILE

# Columns that identify a delivered record (equal values mean identical rows).
ROW_KEYS = (KEY, SOURCE_FILE, LOADED_AT)


def row_keys(df: DataFrame) -> tuple[str, ...]:
    """Columns to draw by: those of the record and, where known, the row's position.

    With positions every copy of a record has a draw of its own.
    """
    return (*ROW_KEYS, POSITION) if POSITION in df.columns else ROW_KEYS


def positive_share(df: DataFrame, label: str = "label") -> float | None:
    """Share of rows with label 1, computed in one aggregation."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    return None if row["n"] == 0 else row["p"] / row["n"]


def weight_expr(p: float | None, label: str = "label"):
    """p for label 0, 1 - p for any other label: both classes weigh the same in total."""
    if p is None:
        return F.lit(None).cast("double")
    return F.when(F.col(label) == 0, F.lit(float(p))).otherwise(F.lit(1.0 - float(p)))


def class_weights(df: DataFrame, p: float | None = None, label: str = "label") -> DataFrame:
    """Add ``weight``: p for label 0 and 1 - p otherwise, p the share of label 1."""
    share = positive_share(df, label) if p is None else p
    return df.withColumn("weight", weight_expr(share, label))


def random_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 42,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``subset``: ``training`` for about ``train_fraction`` of rows, else ``check``.

    Unstratified: the draw ignores the label.
    """
    u = keyed_uniform("split", seed, keys or row_keys(df))
    return df.withColumn("subset", F.when(u < F.lit(float(train_fraction)), F.lit("training"))
                         .otherwise(F.lit("check")))


def oversample_class(df: DataFrame, fraction: float = 0.15, seed: int = 42,
                     keys: Sequence[str] | None = None, label: str = "label",
                     positive: int = 1) -> DataFrame:
    """Add ``copy`` and repeat each positive row 1 + Poisson(fraction) times.

    Every input row appears once with copy 0; a positive row with k extra
    copies also appears with copy 1..k. Copies keep all other columns.
    """
    k = poisson_count(keyed_uniform("oversample", seed, keys or row_keys(df)), fraction)
    extra = F.when(F.col(label) == F.lit(positive), k).otherwise(F.lit(0).cast("bigint"))
    return df.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), extra)))


def split_weight_summary(rows: DataFrame) -> DataFrame:
    """Rows and total weight per (subset, label)."""
    return rows.groupBy("subset", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("weight").cast("double").alias("total_weight"))
