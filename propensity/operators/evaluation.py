"""Confusion counts and the report metrics of hard 0/1 predictions.

All four counts come from one aggregation; the metrics are closed-form
expressions over them, so evaluating a model is one pass over its scored
rows, whatever number of metrics is reported. Weights are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.metrics import (
    confusion_aggregates,
    metric_columns,
    precision_expr,
    recall_expr,
    roc_expr,
    weighted_f1_expr,
)

COUNTS = ("tp", "fn", "fp", "tn")


def rule_prediction(encoded: DataFrame) -> Column:
    """The baseline rule: uninsured customers with a damaged vehicle respond."""
    return F.when((F.col("Previously_Insured") == 0) & (F.col("Vehicle_Damage") == 1),
                  F.lit(1.0)).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: tp, fn, fp, tn (label 1 is the positive class)."""
    return scored.agg(*confusion_aggregates(label, prediction)).select(
        *[F.col(c).cast("bigint") for c in COUNTS])


def confusion_counts_by(scored: DataFrame, group: str, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """tp, fn, fp, tn within each value of ``group``."""
    return scored.groupBy(group).agg(*confusion_aggregates(label, prediction)).select(
        F.col(group), *[F.col(c).cast("bigint") for c in COUNTS])


def precision_recall(counts: DataFrame) -> DataFrame:
    return counts.select(precision_expr().alias("precision"), recall_expr().alias("recall"))


def roc_auc(counts: DataFrame) -> DataFrame:
    return counts.select(roc_expr().alias("roc"))


def weighted_f1(counts: DataFrame) -> DataFrame:
    return counts.select(weighted_f1_expr().alias("f1"))


def evaluation_row(counts: DataFrame) -> DataFrame:
    """tp, fn, fp, tn and precision, recall, roc, f1."""
    return counts.select(*COUNTS, *metric_columns())


def confusion_aggregates_for(label: str, prediction: str, suffix: str) -> list[Column]:
    """tp, fn, fp, tn aggregates with a name suffix, to count several models in one pass."""
    return confusion_aggregates(label, prediction, suffix=suffix)


def evaluation_row_with_model(counts: DataFrame) -> DataFrame:
    """model, tp, fn, fp, tn and the four metrics."""
    return counts.select("model", *COUNTS, *metric_columns())
