"""Record history and outcome delays against plain Python readings of the same rows."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from propensity.operators import history, outcomes
from propensity.plans import jobs
from propensity.sources.tables import labelled_records
from propensity.spec import ATTRIBUTES, CATEGORY_CODES, ENCODED_COLUMNS
from tests.test_csv_bruteforce import _number


def _says(name, text):
    codes = CATEGORY_CODES.get(name, {})
    number = codes.get(text, _number(text))
    return text if number is None else number


def _versions(rows):
    """id -> versions, each a dict, by following the rows in order."""
    per_id = {}
    for r in sorted(rows, key=lambda r: (r["loaded_at"], r["source_file"])):
        seen = per_id.setdefault(r["id"], [])
        if seen and seen[-1]["loaded_at"] == r["loaded_at"]:
            seen.pop()
        seen.append(r)
    out = {}
    for key, seen in per_id.items():
        versions = []
        for r in seen:
            said = [(_says(c, r[c]), type(_says(c, r[c]))) for c in ENCODED_COLUMNS]
            changed = [c for c, a, b in zip(ENCODED_COLUMNS, said, versions[-1]["said"]) if a != b] if versions else []
            if not versions or changed:
                if versions:
                    versions[-1]["to"] = r["loaded_at"]
                versions.append({"row": r, "said": said, "to": None, "changed": changed})
        out[key] = versions
    return out


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _read(folder, table):
    return [{k: v.replace(tzinfo=None) if isinstance(v, datetime) else v for k, v in r.items()}
            for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()]


def _plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_history_equals_following_the_rows(spark, folder):
    expected = [(key, n, *[v["row"][c] for c in ENCODED_COLUMNS], v["row"]["source_file"], v["row"]["loaded_at"], v["to"], v["changed"])
                for key, versions in _versions(_read(folder, "policy_responses")).items() for n, v in enumerate(versions, 1)]
    found = jobs.customer_history(spark, folder)
    assert _plain(found.collect()) == _plain(expected)
    again = labelled_records(spark, folder).repartition(7).unionByName(labelled_records(spark, folder))
    assert _plain(history.customer_history(again).collect()) == _plain(expected)


def test_requests_find_the_record_valid_at_that_moment(spark, folder):
    versions, expected = _versions(_read(folder, "policy_responses")), {}
    for r in _read(folder, "scoring_requests"):
        known = [(n, v) for n, v in enumerate(versions.get(r["id"], []), 1)
                 if v["row"]["loaded_at"] <= r["loaded_at"] and (v["to"] is None or v["to"] > r["loaded_at"])]
        n, v = known[0] if known else (None, None)
        differ = v and [c for c, said in zip(ATTRIBUTES, v["said"]) if (_says(c, r[c]), type(_says(c, r[c]))) != said]
        expected[r["id"], r["source_file"], r["loaded_at"]] = (
            n, v and v["row"]["loaded_at"], v and v["row"]["Response"], differ)
    found = jobs.requests_with_known_record(spark, folder)
    assert _plain(found.collect()) == _plain((*k, *v) for k, v in expected.items())


def test_delay_curve_equals_a_plain_kaplan_meier(spark, folder):
    requests, observed = _read(folder, "scoring_requests"), _read(folder, "request_outcomes")
    end, first = max(r["loaded_at"] for r in requests + observed), {}
    for o in observed:
        if _number(o["Response"]) in (0, 1) and o["loaded_at"] >= o["requested_at"]:
            key = o["id"], o["requested_at"]
            first[key] = min(first.get(key, o["loaded_at"]), o["loaded_at"])
    times = {(r["id"], r["loaded_at"]): None for r in requests}
    times = {k: ((first.get(k, end) - k[1]) // timedelta(days=1), k in first) for k in times}
    expected, left = [], 1.0
    for day in sorted({d for d, arrived in times.values() if arrived}):
        waiting, arrived = sum(d >= day for d, _ in times.values()), sum(t == (day, True) for t in times.values())
        left *= 1 - arrived / waiting
        expected.append((day, waiting, arrived, pytest.approx(1 - left, abs=1e-12)))
    assert sorted(map(tuple, jobs.outcome_delay_curve(spark, folder).collect())) == expected


def test_no_requests_give_no_curve(spark):
    requests = spark.createDataFrame([], "id bigint, loaded_at timestamp")
    observed = spark.createDataFrame([], "id bigint, requested_at timestamp, Response string, loaded_at timestamp")
    assert outcomes.outcome_delay_curve(requests, observed).collect() == []
