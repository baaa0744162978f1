import numpy as np

from propensity.operators import profile


def _brute_force(rows, fences):
    out = {}
    for f, p in rows:
        r = out.setdefault(f, {"records": 0, "premium_records": 0, "low_outliers": 0, "high_outliers": 0})
        r["records"] += 1
        if p is None:
            continue
        r["premium_records"] += 1
        r["low_outliers"] += p < fences.low
        r["high_outliers"] += p > fences.high
    return out


def test_counts_match_brute_force(spark):
    # Made-up deliveries: a normal file, a file written in cents (x100), a
    # file with missing premiums and a file whose only row has no premium.
    rng = np.random.default_rng(7)
    rows = [("a.csv", int(v)) for v in rng.integers(2000, 60000, 300)]
    rows += [("cents.csv", int(v) * 100) for v in rng.integers(2000, 60000, 40)]
    rows += [("gaps.csv", None), ("gaps.csv", 1), ("gaps.csv", 30000), ("gaps.csv", 10 ** 9)]
    rows += [("empty.csv", None)]
    df = spark.createDataFrame(rows, "source_file string, Annual_Premium bigint")
    fences = profile.PremiumFences(q1=15000.0, median=30000.0, q3=45000.0, low=-75000.0, high=135000.0)
    got = {r["source_file"]: r for r in profile.premium_outliers_by_file(df, fences).collect()}
    want = _brute_force(rows, fences)
    assert set(got) == set(want)
    for f, w in want.items():
        g = got[f]
        for k, v in w.items():
            assert g[k] == v, (f, k)
        outliers = w["low_outliers"] + w["high_outliers"]
        share = outliers / w["premium_records"] if w["premium_records"] else None
        assert g["outlier_share"] == share
        assert g["training_median"] == 30000.0 and g["fence_low"] == -75000.0 and g["fence_high"] == 135000.0
    assert got["cents.csv"]["high_outliers"] > 0
    assert got["cents.csv"]["median_ratio"] > 10
    assert got["empty.csv"]["median_premium"] is None and got["empty.csv"]["outlier_share"] is None


def test_fitted_fences_bracket_exact_quartiles(spark):
    values = [1, 2, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, None]
    df = spark.createDataFrame([(v,) for v in values], "Annual_Premium bigint")
    fences = profile.fit_premium_fences(df)
    present = np.array([v for v in values if v is not None], dtype=float)
    for got, q in ((fences.q1, 0.25), (fences.median, 0.5), (fences.q3, 0.75)):
        assert got in present
        assert np.quantile(present, q, method="lower") <= got <= np.quantile(present, q, method="higher") + 1e-9
    spread = fences.q3 - fences.q1
    assert fences.low == fences.q1 - 3 * spread and fences.high == fences.q3 + 3 * spread


def test_no_premiums_gives_empty_fences(spark):
    df = spark.createDataFrame([(None,)], "Annual_Premium bigint")
    assert profile.fit_premium_fences(df) == profile.PremiumFences(None, None, None, None, None)
