"""Predictions for incomplete requests and the quarterly backtest, against plain calculations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensity.operators import encode
from propensity.plans import jobs, runs, scoring, training
from propensity.plans.session import stored
from propensity.sources.tables import labelled_records
from propensity.spec import ATTRIBUTES, KEY, LOADED_AT, SOURCE_FILE, ModelSpec

REQUEST = (KEY, SOURCE_FILE, LOADED_AT)
SCHEMA = ", ".join([f"{KEY} bigint", *[f"{c} string" for c in ATTRIBUTES], f"{SOURCE_FILE} string", f"{LOADED_AT} timestamp"])
GOOD = dict(Gender="Male", Age="44", Driving_License="1", Region_Code="28.0", Previously_Insured="0", Vehicle_Age="> 2 Years",
            Vehicle_Damage="Yes", Annual_Premium="40454.0", Policy_Sales_Channel="26.0", Vintage="217")


def _requests(spark, changes):
    """Requests made up for the test: a complete one with some fields replaced."""
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(k, *{**GOOD, **c}.values(), "made-up.csv", at) for k, c in enumerate(changes)], SCHEMA)


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    folder = jobs.training_output(spark, sf0001)
    return folder, *runs.load_model(spark, folder)


def test_each_missing_field_is_averaged_over_all_lenders(spark, trained):
    folder, state, model = trained
    changes = [{}, {"Age": None}, {"Age": "x", "Region_Code": "", "Annual_Premium": "n/a"}, {"Vehicle_Damage": "?"},
               {"Previously_Insured": None, "Vintage": "?"}, {"Vehicle_Damage": None, "Previously_Insured": "7"},
               {"Vehicle_Damage": None, "Previously_Insured": None}, {"Gender": " male"}, {"Previously_Insured": "9"},
               {c: None for c in ATTRIBUTES}]
    raw = _requests(spark, changes)
    found = {r[KEY]: r for r in runs.incomplete_predictions(spark, folder, raw.union(raw)).collect()}
    missing = {1: ["Age"], 2: ["Age", "Region_Code", "Annual_Premium"], 3: ["Vehicle_Damage"], 4: ["Previously_Insured", "Vintage"],
               5: ["Previously_Insured", "Vehicle_Damage"], 6: ["Previously_Insured", "Vehicle_Damage"], 7: [],
               8: ["Previously_Insured", "Vehicle_Damage"], 9: list(ATTRIBUTES)}
    assert {k: r["missing_columns"] for k, r in found.items()} == missing

    # Plainly: one full request for each lender, scored by the forest itself.
    records = encode.read_valid(spark, folder + "/encoded").collect()
    pair, known = ("Previously_Insured", "Vehicle_Damage"), {**GOOD, "Gender": "Male"}
    codes = {"Previously_Insured": 0, "Vehicle_Damage": 1}
    filled = []
    for k, names in missing.items():
        gone = [c for c in pair if c in names]
        agree = [c for c in pair if c not in names] if len(gone) == 1 else []
        lenders = [r for r in records if all(r[c] == codes[c] for c in agree)]
        filled += [(k, *[str(r[c]) if c in names else known[c] for c in ATTRIBUTES], f"{i}", None) for i, r in enumerate(lenders)]
    rows = scoring.prepare_scoring_set(spark.createDataFrame(filled, SCHEMA), state).rows
    plain = scoring.predict_probability(model, rows, state).groupBy(KEY).agg(F.avg("probability"), F.count("*")).collect()
    assert sum(r[2] for r in plain) == len(filled)
    for k, expected, _ in plain:
        assert found[k]["probability"] == pytest.approx(expected, abs=1e-9)
        assert found[k]["Response"] == float(expected > 0.5)


def test_every_request_is_predicted_exactly_once(spark, sf0001):
    here = jobs.score_incomplete_requests(spark, sf0001).select(*REQUEST)
    there = jobs.predict(spark, sf0001).select(*REQUEST).distinct()
    asked = jobs.scoring_records(spark, sf0001).select(*REQUEST).distinct()
    both = here.unionAll(there)
    assert both.exceptAll(asked).count() == 0 and asked.exceptAll(both).count() == 0


def test_no_incomplete_requests_give_no_rows(spark, trained):
    assert runs.incomplete_predictions(spark, trained[0], _requests(spark, [{}])).count() == 0


def test_backtest_uses_only_what_was_loaded_before(spark, sf0001, scratch_dir):
    small = ModelSpec(num_trees=5, max_depth=3, grid_size=2)
    raw = labelled_records(spark, sf0001, positions=True).filter(F.col(LOADED_AT) < "2026-01-01")
    found = runs.backtest_by_quarter(raw, scratch_dir + "/all", small).collect()
    rows = sorted(found, key=lambda r: r["quarter"])
    assert len(rows) >= 2
    assert [r["training_records"] for r in rows] == sorted(r["training_records"] for r in rows)
    for r in rows:
        assert r["tp"] + r["fn"] + r["fp"] + r["tn"] + r["unscored"] == r["check_records"]

    # One quarter by hand: train on the older rows alone, then predict its new customers.
    last = rows[1]
    start = F.lit(last["quarter"]).cast("timestamp")
    older = raw.filter(F.col(LOADED_AT) < start)
    within = raw.filter((F.col(LOADED_AT) >= start) & (F.col(LOADED_AT) < F.add_months(start, 3)))
    known = {r[0] for r in older.select(KEY).distinct().collect()}
    records = {tuple(r[c] for c in REQUEST): r["Response"] for r in encode.encode_records(within).collect() if r[KEY] not in known}
    assert len(records) == last["check_records"]
    model = training.train_model(stored(encode.encode_records(older), "older-records"), small)
    assert model.state.records == last["training_records"]
    scored = scoring.predict(model.tuned, scoring.prepare_scoring_set(within.drop("Response"), model.state).rows, model.state)
    answers = {k: r["Response"] for r in scored.collect() if (k := tuple(r[c] for c in REQUEST)) in records}
    training.release(model)
    assert len(records) - len(answers) == last["unscored"]
    right = sum(answers[k] == records[k] for k in answers)
    # The bootstrap depends on how rows are partitioned, so single predictions may differ.
    assert right == pytest.approx(last["tp"] + last["tn"], abs=0.1 * len(answers))
