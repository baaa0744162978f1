"""Rankings, gains and observed performance against brute force. All rows are made up."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from propensity.operators import outcomes, targeting

DAY = datetime(2025, 1, 1)


def test_rank_counts_strictly_higher_probabilities(spark):
    draw = random.Random(1)
    values = [0.0, 1.0, 0.5, 0.50001, 0.50002] + [round(draw.random(), 2) for _ in range(300)] + [0.25] * 200
    rows = spark.createDataFrame(list(enumerate(values)), "id bigint, probability double")
    got = {r["id"]: r["rank"] for r in targeting.rank_by_probability(rows).collect()}
    assert got == {i: 1 + sum(v > p for v in values) for i, p in enumerate(values)}


@pytest.mark.parametrize("n", [0, 7, 10, 103])
def test_gain_splits_into_even_tenths(spark, n):
    draw = random.Random(n)
    values = [(draw.choice([0.1, 0.4, 0.4001, 0.9]), int(draw.random() < 0.3)) for _ in range(n)]
    rows = spark.createDataFrame(values, "probability double, label bigint")
    got = sorted(targeting.gain_by_decile(rows).collect())
    assert [r["rows"] for r in got] == [n // 10 + (i < n % 10) for i in range(min(n, 10))]
    ordered, at, reached = sorted((p for p, _ in values), reverse=True), 0, 0
    responders = sum(y for _, y in values)
    for r in got:
        at, reached = at + r["rows"], reached + r["responders"]
        assert r["lowest_probability"] == ordered[at - 1]
        assert r["reached"] == (reached / responders if responders else None)
        assert r["lift"] == (pytest.approx(r["responders"] / r["rows"] / (responders / n)) if responders else None)
    assert reached == responders


def test_only_observed_requests_count(spark):
    predicted = [(1, 1.0), (1, 1.0), (2, 1.0), (3, 0.0), (4, 0.0), (5, 1.0)]
    seen = [(1, "1"), (2, "0"), (3, "1"), (4, "0"), (9, "1")]
    keyed = lambda rows, schema: spark.createDataFrame([(i, "f", DAY, v) for i, v in rows],
                                                       f"id bigint, source_file string, loaded_at timestamp, {schema}")
    got = outcomes.observed_performance(keyed(predicted, "Response double"), keyed(seen, "Response string")).first()
    assert tuple(got) == (5, 4, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5)


def test_load_time_at_share(spark):
    draw = random.Random(3)
    times = [DAY + timedelta(hours=draw.randint(0, 90)) for _ in range(50)] + [DAY + timedelta(hours=30)] * 20
    rows = spark.createDataFrame([(t,) for t in times], "loaded_at timestamp")
    got = outcomes.load_time_at_share(rows, 0.7)
    assert got == min(t for t in times if sum(u <= t for u in times) >= 0.7 * len(times))
    assert outcomes.load_time_at_share(rows.filter(F.lit(False)), 0.7) is None
