"""Realistic probabilities: a forest's scores mapped to observed response rates.

Class weights inflate a forest's probabilities. The calibration is the
non-decreasing function of the probability closest to the labels of rows the
forest was not fitted on (isotonic regression): neighbouring probabilities
are pooled until their average labels no longer fall.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit on rows ``(probability, label)``, label 1 being the positive class.

    Rows are averaged per distinct probability first, so only those few
    values are sorted and pooled.
    """
    values = scored.groupBy("probability").agg(F.avg((F.col("label") == 1).cast("double")).alias("rate"),
                                               F.count(F.lit(1)).cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="rows").fit(values)


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated``: linear between the probabilities fitted on, constant beyond them."""
    model = calibration.copy()
    return model.setFeaturesCol("probability").setPredictionCol("calibrated").transform(scored)
