"""Our expressions against MLlib's own implementations, and plan shape checks."""

import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from propensity.operators import evaluation, features as feat


def test_premium_scaling_matches_minmax_scaler(spark):
    rnd = random.Random(3)
    values = [rnd.randint(2480, 540000) for _ in range(500)] + [2480, 540000, 97]
    df = spark.createDataFrame([(v,) for v in values], "Annual_Premium bigint")
    ours = [r[0] for r in feat.minmax_scale(df, feat.fit_premium_range(df)).collect()]
    vec = VectorAssembler(inputCols=["Annual_Premium"], outputCol="v").transform(df)
    scaled = MinMaxScaler(min=0.0, max=200.0, inputCol="v", outputCol="s").fit(vec).transform(vec)
    theirs = [int(r[0][0]) for r in scaled.select(vector_to_array("s")).collect()]
    assert ours == theirs


def test_chi_square_matches_mllib(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(3000):
        a = rnd.randint(0, 6)
        label = 1 if rnd.random() < 0.1 + 0.05 * a else 0
        rows.append((a, rnd.randint(0, 2), label))
    df = spark.createDataFrame(rows, "a bigint, b bigint, label bigint")
    cont = feat.feature_label_contingency(df, ["a", "b"])
    ours = {r["feature"]: r for r in feat.chi_square_stats(cont, ["a", "b"]).collect()}
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df.withColumn("label", F.col("label").cast("double")))
    theirs = ChiSquareTest.test(vec, "v", "label", flatten=True).collect()
    for r in theirs:
        name = ["a", "b"][r["featureIndex"]]
        assert ours[name]["statistic"] == pytest.approx(r["statistic"], rel=1e-9)
        assert ours[name]["dof"] == r["degreesOfFreedom"]
        assert ours[name]["p_value"] == pytest.approx(r["pValue"], abs=1e-9)


def test_metrics_match_mllib_evaluators(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.2), float(rnd.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = evaluation.evaluation_row(evaluation.confusion_counts(df)).first()
    roc = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label").evaluate(df)
    f1 = MulticlassClassificationEvaluator(metricName="f1", labelCol="label").evaluate(df)
    assert ours["roc"] == pytest.approx(roc, abs=1e-12)
    assert ours["f1"] == pytest.approx(f1, abs=1e-12)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_preparation_is_one_narrow_stage(spark):
    from propensity.plans import scoring
    from propensity.plans.training import FittedState
    from propensity.sources.tables import record_schema

    state = FittedState(0, 100, ["Gender", "Age", "Annual_Premium"], {0: {0.0: 0, 1.0: 1}}, 0.5, 10)
    schema = record_schema(False)
    row = ("1", "Male", "30", "1", "3", "0", "< 1 Year", "No", "25", "1", "20", "f", None)
    raw = spark.createDataFrame([tuple([int(row[0])] + list(row[1:]))], schema)
    plan = _plan(scoring.prepare_scoring_set(raw, state).rows)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_encoding_and_profiles_stay_in_the_jvm(spark, data_root):
    from propensity.operators import encode, profile
    from propensity.sources.tables import labelled_records

    raw = labelled_records(spark, os.path.join(data_root, "sf0.001"))
    for df in (encode.encode_records(raw), profile.summary_stats(encode.encode_records(raw)),
               encode.quarantine_invalid_records(raw)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "BatchEvalPython" not in plan


def test_category_map_matches_vector_indexer(spark):
    from pyspark.ml.feature import VectorIndexer
    from pyspark.ml.functions import array_to_vector

    rnd = random.Random(9)
    rows = [(i, [float(rnd.choice([-2, 0, 2, 4])), float(rnd.choice([1])), float(rnd.randint(20, 80)),
                 float(rnd.choice([0, 1, 2]))]) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>")
    names = ["combined", "licence", "age", "vehicle_age"]
    cmap = feat.collect_category_map(feat.categorical_slot_map(df, names, 4))
    ours = {r["id"]: r["features"] for r in feat.index_categoricals(df, 4, cmap).collect()}
    vec = df.withColumn("v", array_to_vector("features"))
    model = VectorIndexer(maxCategories=4, inputCol="v", outputCol="ix").fit(vec)
    theirs = {r["id"]: list(r["a"]) for r in model.transform(vec).select("id", vector_to_array("ix").alias("a")).collect()}
    assert ours == theirs
    assert set(cmap.slots) == set(model.categoryMaps)


def test_selection_matches_univariate_selector(spark):
    from pyspark.ml.feature import UnivariateFeatureSelector

    rnd = random.Random(13)
    rows = []
    for _ in range(4000):
        a, b, c = rnd.randint(0, 5), rnd.randint(0, 3), rnd.randint(0, 9)
        label = 1 if rnd.random() < 0.1 + 0.04 * a else 0
        rows.append((a, b, c, label))
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint, label bigint")
    names = ["a", "b", "c"]
    stats = feat.chi_square_stats(feat.feature_label_contingency(df, names), names, 0.5)
    ours = [r["feature"] for r in stats.filter("selected").orderBy("position").collect()]
    vec = VectorAssembler(inputCols=names, outputCol="v").transform(df.withColumn("label", F.col("label").cast("double")))
    selector = (UnivariateFeatureSelector(featuresCol="v", labelCol="label", selectionMode="fpr")
                .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(0.5))
    theirs = sorted(selector.fit(vec).selectedFeatures)
    assert ours == [names[i] for i in theirs]
