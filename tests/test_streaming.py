"""Streaming jobs: restarts between arrivals give the batch results exactly once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from propensity.operators import encode, outcomes, profile, records
from propensity.plans import training
from propensity.sources.tables import read_records, record_schema
from propensity.streaming import jobs as sj


def _raw(spark, n, day_offset=0):
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n):
        d = t0 + dt.timedelta(days=day_offset + i % 3)
        rows.append((100 + i % 40, "Male" if i % 2 else "Female", str(20 + i % 50), "1", str(i % 52),
                     str(i % 2), "1-2 Year", "Yes" if i % 3 else "No", str(2480 + 13 * i), str(1 + i % 160),
                     str(10 + i % 280), str(int(i % 7 == 0)),
                     f"incoming/responses/{(d - dt.timedelta(days=5)).date()}/r.csv", d))
    rows.append(rows[0])  # a repeated delivery
    # An unreadable age, delivered a second later (rows equal in id, file and
    # load time are always identical copies).
    rows.append(rows[1][:2] + ("n/a",) + rows[1][3:-1] + (rows[1][-1] + dt.timedelta(seconds=1),))
    return spark.createDataFrame(rows, record_schema(True))


def _rounded(row):
    # Running aggregates merge partial states in another order than a batch
    # pass, so doubles may differ in the last bits.
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _same(a, b):
    return (sorted(map(_rounded, a.collect()), key=repr)
            == sorted(map(_rounded, b.collect()), key=repr))


def test_stream_jobs_survive_restarts(spark, scratch_dir):
    parts = [_raw(spark, 60, 0), _raw(spark, 50, 10), _raw(spark, 40, 20)]
    landing = os.path.join(scratch_dir, "landing")
    outs = {k: os.path.join(scratch_dir, k) for k in ("ingest", "profile", "daily", "current")}
    for p in parts:
        p.write.mode("append").parquet(landing)
        sj.run_ingest(spark, landing, outs["ingest"], os.path.join(scratch_dir, "ck-ingest"))
        sj.run_profile(spark, landing, outs["profile"], os.path.join(scratch_dir, "ck-profile"))
        sj.run_daily_rate(spark, landing, outs["daily"], os.path.join(scratch_dir, "ck-daily"))
        sj.run_current_records(spark, landing, outs["current"], os.path.join(scratch_dir, "ck-current"))
    # Starting again with nothing new changes nothing.
    sj.run_ingest(spark, landing, outs["ingest"], os.path.join(scratch_dir, "ck-ingest"))
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got_records, got_quarantine = sj.read_ingested(spark, outs["ingest"])
    assert _same(got_records, encode.encode_records(whole))
    assert _same(got_quarantine, encode.quarantine_invalid_records(whole))
    assert _same(sj.read_profile(spark, outs["profile"]), profile.summary_stats(encode.encode_records(whole)))
    assert _same(sj.read_current(spark, outs["current"]), records.current_records(whole))
    daily = sj.read_daily_rate(spark, outs["daily"])
    enc = encode.encode_records(whole)
    expected = (enc.groupBy(sj.batch_date(F.col("source_file")).alias("batch_date"))
                .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("Response") == 1).alias("responders"))
                .select("batch_date", "records", "responders", (F.col("responders") / F.col("records")).alias("rate")))
    assert _same(daily, expected)


def test_current_records_rewrite_only_touched_buckets(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "current"), os.path.join(scratch_dir, "ck")
    first = _raw(spark, 80, 0)
    first.write.mode("append").parquet(landing)
    sj.run_current_records(spark, landing, out, ck, buckets=8)
    # A correction for one customer, delivered later.
    fix = _raw(spark, 1, 30)
    fix.write.mode("append").parquet(landing)
    sj.run_current_records(spark, landing, out, ck, buckets=8)
    # A later run asking for another bucket count keeps the table's own.
    sj.run_current_records(spark, landing, out, ck, buckets=3)
    batches = sorted(os.listdir(os.path.join(out, "current", "buckets=8", "manifests")))
    assert [b for b in batches if b.isdecimal()] == ["0", "1"]
    last = os.path.join(out, "current", "buckets=8", "batch_id=1")
    assert len([n for a in os.listdir(last) for n in os.listdir(os.path.join(last, a)) if n.startswith("bucket=")]) == 1
    whole = first.unionByName(fix)
    assert _same(sj.read_current(spark, out), records.current_records(whole))
    assert sj.read_current(spark, out).count() == whole.select("id").distinct().count()


def test_requests_are_labelled_whichever_stream_runs_ahead(spark, data_root, scratch_dir):
    requests = read_records(spark, f"{data_root}/sf0.001/scoring_requests.parquet", labelled=False)
    observed = spark.read.schema(sj.OUTCOME_SCHEMA).parquet(f"{data_root}/sf0.001/request_outcomes.parquet")
    asked, seen, out, ck = (os.path.join(scratch_dir, n) for n in ("asked", "seen", "out", "ck"))
    part = F.pmod(F.xxhash64("id", "loaded_at"), F.lit(3))
    # The same rows arrive in another order, some of them twice; late outcomes come before early ones.
    for ask, see in (((), (2, 1)), ((0, 1), ()), ((1, 2), (0, 1))):
        requests.filter(part.isin(list(ask))).write.mode("append").parquet(asked)
        observed.filter(part.isin(list(see))).write.mode("append").parquet(seen)
        sj.run_labelled_requests(spark, asked, seen, out, ck, buckets=3)
    found = sj.read_labelled_requests(spark, out)
    expected = outcomes.label_scored_requests(requests, observed)
    assert found.columns == expected.columns and _same(found, expected) and found.count() > 100


def test_fitted_state_follows_new_premium_extremes(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    parts = [_raw(spark, 60), _raw(spark, 150, 10)]
    for part in parts:
        part.write.mode("append").parquet(landing)
        sj.run_fitted_state(spark, landing, out, ck)
    whole = encode.encode_records(parts[0].unionByName(parts[1]))
    found = {r["feature"]: r for r in sj.read_fitted_state(spark, out).collect()}
    batch = training.prepare_training(whole)
    for r in batch.stats.collect():
        mine = found[r["feature"]]
        assert (mine["position"], mine["dof"], mine["selected"]) == (r["position"], r["dof"], r["selected"])
        assert abs(mine["statistic"] - r["statistic"]) < 1e-6
    state = batch.state
    for slot, values in state.category_map.items():
        assert found[state.selected[slot]]["categories"] == list(values)
    assert sum(r["categories"] is not None for r in found.values()) == len(state.category_map)
    assert {(r["records"], r["premium_min"], r["premium_max"], r["positive_share"]) for r in found.values()} == {
        (state.records, state.premium_low, state.premium_high, state.positive_share)}


def test_a_table_refuses_progress_that_is_not_its_own(spark, scratch_dir):
    landing, one, other = (os.path.join(scratch_dir, n) for n in ("landing", "one", "other"))
    _raw(spark, 20).write.parquet(landing)
    sj.run_current_records(spark, landing, one, os.path.join(scratch_dir, "ck-one"))
    with pytest.raises(ValueError):
        sj.run_current_records(spark, landing, one, os.path.join(scratch_dir, "ck-new"))
    with pytest.raises(ValueError):
        sj.run_current_records(spark, landing, other, os.path.join(scratch_dir, "ck-one"))
