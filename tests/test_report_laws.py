"""Reports over whole tables keep the laws that tie them to one another."""

from pyspark.sql import functions as F

from propensity.operators import encode
from propensity.plans import jobs
from propensity.sources.tables import labelled_records


def _only(df):
    return df.first().asDict()


def test_class_reports_agree_with_the_records(spark, sf001):
    records = jobs.encode_records(spark, sf001).collect()
    responders = sum(r["Response"] == 1 for r in records)
    assert _only(jobs.class_balance(spark, sf001)) == {
        "records": len(records), "positives": responders, "positive_share": responders / len(records)}
    roles = jobs.split_roles(spark, sf001)
    assert roles.count() == len(records) and roles.filter("label = 1").count() == responders
    assert "Response" not in roles.columns

    summary = jobs.split_weight_summary(spark, sf001).collect()
    rows = jobs.prepare_training_sets(spark, sf001)
    assert sum(r["rows"] for r in summary) == rows.count()
    originals = rows.filter("copy = 0")
    assert originals.count() == len(records)
    share = originals.filter("subset = 'training'").count() / len(records)
    assert abs(share - 0.7) <= 4 * (0.21 / len(records)) ** 0.5
    # Before oversampling both classes weigh the same.
    weights = {r["label"]: r["w"] for r in originals.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert abs(weights[0] - weights[1]) < 1e-6 * weights[0]


def test_estimates_stay_near_exact_values(spark, sf001):
    raw = labelled_records(spark, sf001)
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first()
    for r in jobs.approx_distinct_counts(spark, sf001).collect():
        n = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - n) <= (0 if n <= 10 else 0.05 * n), r
    premiums = {}
    for r in encode.encode_records(raw).select("Region_Code", "Annual_Premium").collect():
        premiums.setdefault(r[0], []).append(r[1])
    got = jobs.approx_premium_by_region(spark, sf001).collect()
    assert {r["Region_Code"]: r["records"] for r in got} == {k: len(v) for k, v in premiums.items()}
    for r in got:
        values = premiums[r["Region_Code"]]
        for value, share in ((r["median_premium"], 0.5), (r["p90_premium"], 0.9)):
            slack = 0.01 + 1 / len(values)
            assert sum(v < value for v in values) / len(values) <= share + slack
            assert sum(v <= value for v in values) / len(values) >= share - slack
    total = sum(map(len, premiums.values()))
    channels = encode.encode_records(raw).groupBy("Policy_Sales_Channel").count().collect()
    frequent = {r[0]: r[1] for r in jobs.approx_top_channels(spark, sf001).collect()}
    assert frequent == {c: n / total for c, n in channels if n >= 0.01 * total}


def test_model_reports_add_up(spark, sf001):
    models = {r["model"]: r for r in jobs.evaluate_model(spark, sf001).collect()}
    tuned = models["tuned"]
    assert min(r["roc"] for r in models.values()) >= 0.70
    by_region = jobs.evaluate_by_region(spark, sf001).collect()
    for count in ("tp", "fn", "fp", "tn"):
        assert sum(r[count] for r in by_region) == tuned[count]
    importance = jobs.forest_feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in importance) - 1) < 1e-9
    segments = jobs.model_calibration_by_segment(spark, sf001).collect()
    assert sum(r["rows"] for r in segments) == sum(tuned[c] for c in ("tp", "fn", "fp", "tn"))
    assert round(sum(r["rows"] * r["observed_rate"] for r in segments)) == tuned["tp"] + tuned["fn"]
    drift = jobs.scoring_feature_drift(spark, sf001).groupBy("feature").agg(
        F.sum("training_share").alias("t"), F.sum("scoring_share").alias("s")).collect()
    assert all(abs(r["t"] - 1) < 1e-9 and abs(r["s"] - 1) < 1e-9 for r in drift)
    gains = jobs.gain_by_decile(spark, sf001).collect()
    assert sum(r["responders"] for r in gains) == tuned["tp"] + tuned["fn"]


def test_rankings_and_retraining(spark, sf0001):
    ranked = jobs.rank_customers_for_offer(spark, sf0001)
    probabilities = [r["probability"] for r in ranked.collect()]
    assert {(r["id"], r["rank"]) for r in ranked.collect()} == {
        (r["id"], 1 + sum(p > r["probability"] for p in probabilities)) for r in ranked.collect()}
    predicted = jobs.predict(spark, sf0001).select("id", "loaded_at", "Response").distinct()
    both = ranked.join(predicted, ["id", "loaded_at"])
    assert both.filter((F.col("probability") > 0.5) != (F.col("Response") == 1)).count() == 0

    current, retrained = sorted(jobs.retrain_with_outcomes(spark, sf0001).collect())
    assert current["chosen"] != retrained["chosen"]
    assert retrained["training_records"] > current["training_records"]
    assert all(current[a] + current[b] == retrained[a] + retrained[b] for a, b in (("tp", "fn"), ("fp", "tn")))

    live = jobs.live_model_performance(spark, sf0001).first()
    assert live["tp"] + live["fn"] + live["fp"] + live["tn"] == live["observed"] <= live["scored"]
