"""The path-based jobs end to end on the smallest tables."""

import os

import pytest

from propensity.operators import encode
from propensity.plans import runs
from propensity.plans.training import FittedState
from propensity.sources.tables import read_records, table_path


def test_train_and_score_job(spark, sf0001, scratch_dir):
    records = table_path(sf0001, "policy_responses")
    requests = table_path(sf0001, "scoring_requests")
    out = os.path.join(scratch_dir, "run")
    predictions, metrics = runs.train_and_score_job(spark, records, requests, out)

    training = os.path.join(out, "training")
    for part in ("encoded", "profile/summary", "profile/correlation", "state", "model/tuned",
                 "model/first", "metrics", "tuning"):
        assert os.path.exists(os.path.join(training, part)), part
    raw = read_records(spark, records)
    valid = encode.read_valid(spark, os.path.join(training, "encoded"))
    quarantine = encode.read_quarantine(spark, os.path.join(training, "encoded"))
    assert valid.count() + quarantine.count() == raw.count()
    assert valid.count() == encode.encode_records(raw).count()

    assert {r["model"] for r in metrics.collect()} == {"first", "tuned"}
    state = runs.load_state(spark, os.path.join(training, "state"))
    assert isinstance(state, FittedState) and state.selected

    scored = predictions.collect()
    rejected = spark.read.parquet(os.path.join(out, "scoring", "rejected")).count()
    assert len(scored) + rejected == read_records(spark, requests, labelled=False).count()
    assert {r["Response"] for r in scored} <= {0.0, 1.0}

    # Outputs are never replaced: a second run into the same folder is refused.
    with pytest.raises(Exception):
        runs.score_customers_job(spark, training, requests, os.path.join(out, "scoring"))
