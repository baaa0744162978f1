import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.operators import encode, forest, pca
from propensity.plans import scoring, training
from propensity.sources.tables import labelled_records, scoring_records


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    enc = encode.encode_records(labelled_records(spark, sf0001))
    result = training.train_model(enc)
    yield result
    training.release(result)


def test_training_sets_laws(trained):
    rows = trained.prepared.rows
    assert rows.filter("copy = 0").count() == trained.state.records
    assert rows.filter("subset = 'check' AND copy > 0").count() == 0
    widths = {r[0] for r in rows.select(F.size("features")).distinct().collect()}
    assert widths == {trained.state.width}


def test_forest_structure_and_metrics(trained):
    for _, depth, nodes in forest.forest_structure(trained.first):
        assert depth <= 5 and nodes % 2 == 1 and nodes <= 63
    metrics = {r["model"]: r for r in trained.metrics.collect()}
    check = trained.model_rows.filter("subset = 'check'")
    n, pos = check.count(), check.filter("label = 1").count()
    for name in ("first", "tuned"):
        m = metrics[name]
        assert m["tp"] + m["fn"] + m["fp"] + m["tn"] == n
        assert m["tp"] + m["fn"] == pos
        roc = (m["tp"] / (m["tp"] + m["fn"]) + m["tn"] / (m["tn"] + m["fp"])) / 2
        assert m["roc"] == pytest.approx(roc)


def test_tuning_grid_and_choice(trained):
    scores = trained.tuning.scores
    assert [b for b, _ in scores] == list(range(20, 30))
    best = max(r for _, r in scores)
    assert trained.tuning.best_roc == best
    assert trained.tuning.best_bins == min(b for b, r in scores if r == best)


def test_prediction_depends_only_on_the_row(spark, trained, sf0001):
    state = trained.state
    rows = scoring.prepare_scoring_set(scoring_records(spark, sf0001), state).rows
    preds = scoring.predict(trained.tuned, rows, state)
    one = preds.limit(1).collect()[0]
    alone = rows.filter((F.col("id") == one["id"]) & (F.col("loaded_at") == one["loaded_at"]))
    again = scoring.predict(trained.tuned, alone, state).collect()
    assert {r["Response"] for r in again} == {one["Response"]}
    assert {r["Response"] for r in preds.collect()} <= {0.0, 1.0}


def test_state_round_trip(trained):
    text = trained.state.to_json()
    assert training.FittedState.from_json(text) == trained.state


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4)) @ np.array([[3, 0, 0, 0], [1, 2, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0.5]])
    df = spark.createDataFrame([(i, 0, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id bigint, label bigint, features array<double>")
    fit = pca.pca_fit(df, 4)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    assert fit.eigenvalues == pytest.approx(sorted(vals, reverse=True), rel=1e-9)
    proj = pca.pca_project(df, fit, 3).orderBy("id").collect()
    for k in range(3):
        v = vecs[:, np.argsort(vals)[::-1][k]]
        expected = x @ v
        got = np.array([r[f"pc{k + 1}"] for r in proj])
        sign = 1.0 if np.dot(got, expected) >= 0 else -1.0
        assert np.allclose(got, sign * expected, atol=1e-9)
    shares = [s for _, _, s in pca.explained_variance(fit)]
    assert sum(shares) == pytest.approx(1.0) and shares == sorted(shares, reverse=True)


def test_scoring_set_aside_unseen_categories(spark, trained):
    from propensity.plans.training import FittedState
    from propensity.sources.tables import record_schema

    state = FittedState(0, 100, ["Gender", "Annual_Premium"], {0: {0.0: 0, 1.0: 1}}, 0.5, 10)
    row = dict(id=1, Gender="Male", Age="30", Driving_License="1", Region_Code="3", Previously_Insured="0",
               Vehicle_Age="< 1 Year", Vehicle_Damage="No", Annual_Premium="25", Policy_Sales_Channel="1",
               Vintage="20", source_file="f", loaded_at=None)
    rows = [row, {**row, "id": 2, "Annual_Premium": "50"}, {**row, "id": 3, "Gender": "7"},
            {**row, "id": 4, "Age": "n/a"}]
    schema = record_schema(False)
    raw = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    prepared = scoring.prepare_scoring_set(raw, state)
    got = {r["id"]: r["features"] for r in prepared.rows.collect()}
    assert got == {1: [1.0, 50.0], 2: [1.0, 100.0]}
    reasons = {r["id"]: r["reason"] for r in prepared.rejected.collect()}
    assert reasons[3] == "unseen category: Gender" and reasons[4].startswith("unreadable fields: Age")
    refit = {r["id"]: r["features"] for r in scoring.prepare_scoring_refit(raw, state).collect()}
    assert refit[1][1] == 0.0 and refit[2][1] == 200.0 and 3 in refit
