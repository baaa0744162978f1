"""Classification counts and the metrics derived from them.

The metrics follow the definitions used by the response model's reports:

* precision = tp / (tp + fp), recall = tp / (tp + fn);
* ``roc`` is the area under the ROC curve of hard 0/1 predictions. With one
  operating point the curve is two segments and its area is the balanced
  accuracy (tp / (tp + fn) + tn / (tn + fp)) / 2;
* ``f1`` is the F1 of each class averaged by the class's true support.

An empty denominator gives null (or, inside f1, a zero class term) instead
of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_aggregates(label: str | Column, prediction: str | Column,
                         suffix: str = "") -> list[Column]:
    """Aggregates tp, fn, fp, tn (plus ``suffix``): label 1 is positive, any other label negative."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    pos = y == 1
    hit = p == 1
    return [
        F.count_if(pos & hit).alias(f"tp{suffix}"),
        F.count_if(pos & ~hit).alias(f"fn{suffix}"),
        F.count_if(~pos & hit).alias(f"fp{suffix}"),
        F.count_if(~pos & ~hit).alias(f"tn{suffix}"),
    ]


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def precision_expr() -> Column:
    return F.try_divide(_d("tp"), _d("tp") + _d("fp"))


def recall_expr() -> Column:
    return F.try_divide(_d("tp"), _d("tp") + _d("fn"))


def roc_expr() -> Column:
    tpr = F.try_divide(_d("tp"), _d("tp") + _d("fn"))
    tnr = F.try_divide(_d("tn"), _d("tn") + _d("fp"))
    return (tpr + tnr) / F.lit(2.0)


def weighted_f1_expr() -> Column:
    n = _d("tp") + _d("fn") + _d("fp") + _d("tn")
    f1_pos = F.coalesce(F.try_divide(F.lit(2.0) * _d("tp"),
                                     F.lit(2.0) * _d("tp") + _d("fp") + _d("fn")), F.lit(0.0))
    f1_neg = F.coalesce(F.try_divide(F.lit(2.0) * _d("tn"),
                                     F.lit(2.0) * _d("tn") + _d("fp") + _d("fn")), F.lit(0.0))
    weighted = (_d("tp") + _d("fn")) * f1_pos + (_d("tn") + _d("fp")) * f1_neg
    return F.try_divide(weighted, n)


def metric_columns() -> list[Column]:
    """precision, recall, roc and f1 over columns tp, fn, fp, tn."""
    return [
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
        roc_expr().alias("roc"),
        weighted_f1_expr().alias("f1"),
    ]
