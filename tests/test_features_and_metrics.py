import math

import pytest
from pyspark.sql import functions as F

from chi2_reference import chi2_survival
from propensity.operators import evaluation, features as feat, profile


def test_minmax_scale_examples(spark):
    def scaled(values):
        df = spark.createDataFrame([(v,) for v in values], "Annual_Premium bigint")
        fitted = feat.fit_premium_range(df)
        return [r[0] for r in feat.minmax_scale(df, fitted).collect()]

    assert scaled([2630, 24327, 42507, 145414]) == [0, 30, 55, 200]
    assert scaled([0, 97]) == [0, 199]
    assert scaled([5, 5]) == [100, 100]


def test_scoring_uses_training_range_without_clipping(spark):
    df = spark.createDataFrame([(25,), (50,), (-100,), (300,)], "Annual_Premium bigint")
    fitted = feat.PremiumRange(0, 100)
    assert [r[0] for r in feat.minmax_scale(df, fitted).collect()] == [50, 100, -200, 600]


def test_combine_and_bucket(spark):
    df = spark.createDataFrame([(0, 0, 20), (1, 0, 29), (0, 1, 30), (1, 1, -15), (3, 2, -3), (0, 0, 150)],
                               "Previously_Insured bigint, Vehicle_Damage bigint, Age bigint")
    out = feat.bucket_column(feat.combine_columns(df)).collect()
    assert [r["Previously_Insured"] for r in out] == [0, -2, 4, 2, 2, 0]
    assert [r["Age"] for r in out] == [20, 20, 30, -10, 0, 150]
    assert "Vehicle_Damage" not in feat.combine_columns(df).columns


def test_chi_square_small_table(spark):
    # Contingency [[3, 1], [1, 3]] and a constant feature.
    rows = [("a", 0, 0, 3), ("a", 0, 1, 1), ("a", 1, 0, 1), ("a", 1, 1, 3), ("b", 7, 0, 4), ("b", 7, 1, 4)]
    cont = spark.createDataFrame(rows, "feature string, value bigint, label bigint, records bigint")
    stats = {r["feature"]: r for r in feat.chi_square_stats(cont, ["a", "b"]).collect()}
    assert stats["a"]["statistic"] == pytest.approx(2.0)
    assert stats["a"]["dof"] == 1
    assert stats["a"]["p_value"] == pytest.approx(0.157299, abs=1e-6)
    assert stats["a"]["selected"] is True
    assert (stats["b"]["statistic"], stats["b"]["p_value"], stats["b"]["selected"]) == (0.0, 1.0, False)


def test_chi2_expression_matches_reference(spark):
    from propensity.functions.chisq import chi2_p_value

    cases = [(0.0, 1), (2.0, 1), (3.841458820694124, 1), (0.7047, 1), (330.07, 6), (39.83, 24),
             (2051.85, 3), (186.83, 200), (170.95, 162), (303.48, 289), (288.0, 289), (1e-6, 4),
             (5000.0, 3), (1e5, 10), (12000.0, 9999), (9.0, 9), (10.5, 9), (0.5, 0)]
    df = spark.createDataFrame(cases, "statistic double, dof bigint")
    for r in df.select("statistic", "dof", chi2_p_value("statistic", "dof").alias("p")).collect():
        assert r["p"] == pytest.approx(chi2_survival(r["statistic"], r["dof"]), abs=1e-12), (r["statistic"], r["dof"])


def test_chi2_survival_known_values():
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-12)
    for x in (0.5, 3.0, 40.0):
        assert chi2_survival(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
    assert chi2_survival(0.0, 3) == 1.0
    assert chi2_survival(5000.0, 3) == pytest.approx(0.0, abs=1e-300)
    # Around the selection threshold both branches agree with each other.
    assert chi2_survival(288.0, 289) == pytest.approx(chi2_survival(288.0 + 1e-9, 289), abs=1e-9)


def test_category_index_rule(spark):
    vals = spark.createDataFrame(
        [(0, "p", float(v)) for v in (-2, 0, 2, 4)] + [(1, "d", 1.0)] + [(2, "a", float(v)) for v in (20, 30, 40, 50, 60)],
        "slot int, feature string, value double")
    got = {(r["slot"], r["value"]): r["index"] for r in feat.index_rows(vals, 4).collect()}
    assert got == {(0, -2.0): 1, (0, 0.0): 0, (0, 2.0): 2, (0, 4.0): 3, (1, 1.0): 0}


def test_metrics_formulas(spark):
    counts = spark.createDataFrame([(3, 1, 2, 4)], "tp bigint, fn bigint, fp bigint, tn bigint")
    r = evaluation.evaluation_row(counts).first()
    assert r["precision"] == pytest.approx(0.6)
    assert r["recall"] == pytest.approx(0.75)
    assert r["roc"] == pytest.approx(0.708333, abs=1e-6)
    assert r["f1"] == pytest.approx(0.703030, abs=1e-6)
    empty = spark.createDataFrame([(0, 0, 0, 5)], "tp bigint, fn bigint, fp bigint, tn bigint")
    e = evaluation.evaluation_row(empty).first()
    assert e["precision"] is None and e["recall"] is None and e["roc"] is None
    assert e["f1"] == pytest.approx(1.0)


def test_confusion_counts_treat_other_labels_as_negative(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 1.0), (2, 1.0), (0, 0.0)], "label bigint, prediction double")
    r = evaluation.confusion_counts(df).first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 1, 2, 1)


def test_covariance_and_correlation(spark):
    df = spark.createDataFrame([(x, 2 * x, 7) for x in (1, 2, 3, 4)], "x bigint, y bigint, c bigint")
    cov = {(r["col_a"], r["col_b"]): r["covariance"]
           for r in profile.covariance_matrix(df, ["x", "y", "c"]).collect()}
    assert cov[("x", "x")] == pytest.approx(1.25)
    assert cov[("x", "y")] == pytest.approx(2.5) and cov[("y", "x")] == pytest.approx(2.5)
    corr = {(r["col_a"], r["col_b"]): r for r in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert corr[("x", "y")]["corr"] == pytest.approx(1.0)
    assert corr[("x", "y")]["corr_scaled"] == pytest.approx(0.75)
    assert corr[("x", "x")]["corr_scaled"] == pytest.approx(0.75)
    assert corr[("x", "c")]["corr"] is None and corr[("c", "c")]["corr_scaled"] is None


def test_summary_stats_single_row_has_null_stddev(spark):
    df = spark.createDataFrame([(5,)], "a bigint")
    r = profile.summary_stats(df, ["a"]).first()
    assert (r["n"], r["max"], r["min"], r["mean"], r["stddev"], r["position"]) == (1, 5, 5, 5.0, None, 1)


def test_top_pairs_limit_and_order(spark):
    rows = [("a", "b", 0.5), ("b", "a", 0.5), ("a", "c", -0.9), ("b", "c", 0.5), ("a", "a", 1.0)]
    df = spark.createDataFrame(rows, "col_a string, col_b string, corr double")
    got = [(r["rank"], r["col_a"], r["col_b"]) for r in profile.top_correlated_pairs(df, ["a", "b", "c"], k=2).collect()]
    assert got == [(1, "a", "c"), (2, "a", "b")]
    assert profile.top_correlated_pairs(df, ["a", "b", "c"], k=10).count() == 3


def test_approx_quantiles_within_rank_error(spark):
    from propensity.operators import approx

    df = spark.range(0, 20000).select((F.col("id") % 997).alias("v"))
    values = sorted(r[0] for r in df.collect())
    n = len(values)
    for r in approx.approx_quantiles(df, "v", (0.01, 0.5, 0.99)).collect():
        q, v = r["probability"], r["value"]
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= math.ceil(q * n) + 0.001 * n
        assert at_or_below >= math.ceil(q * n) - 0.001 * n


def test_rates_by_group(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (2, 0)], "Policy_Sales_Channel bigint, Response bigint")
    got = {r[0]: tuple(r[1:]) for r in profile.rates_by(df, "Policy_Sales_Channel").collect()}
    assert got == {1: (2, 1, 0.5, 0.5), 2: (2, 0, 0.0, 0.5)}
