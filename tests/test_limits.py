"""Choices within limits against trying every subset. All customers are made up."""

import math
import random
from itertools import product

import numpy as np
import pytest

from propensity.operators import limits


def best_sum(rows, room):
    """The largest sum of values over all subsets that keep both limits; rows are (region, channel, value)."""
    best = 0.0
    for picks in product((0, 1), repeat=len(rows)):
        taken = [r for r, p in zip(rows, picks) if p]
        if all(sum(r[k] == g for r in taken) <= n for k in (0, 1) for g, n in enumerate(room[k])):
            best = max(best, sum(r[2] for r in taken))
    return best


@pytest.mark.parametrize("seed", range(40))
def test_quotas_reach_the_best_sum(seed):
    draw = random.Random(seed)
    rows = [(draw.randrange(3), draw.randrange(3), draw.choice([0.1, 0.2, 0.5, draw.random()])) for _ in range(9)]
    room = tuple(np.array([draw.randint(1, 2) for _ in range(3)]) for _ in (0, 1))
    counts = {r: rows.count(r) for r in rows}
    cells = np.array([r[:2] for r in counts])
    values, n = np.array([r[2] for r in counts]), np.array(list(counts.values()))
    quota, *prices = limits.plan_quotas(cells, values, n, room)
    assert (quota.sum(axis=1) <= room[0]).all() and (quota.sum(axis=0) <= room[1]).all()
    reached = sum(sum(sorted((v for a, b, v in rows if (a, b) == (r, c)), reverse=True)[: quota[r, c]])
                  for r in range(3) for c in range(3))
    best = best_sum(rows, room)
    bound = prices[0] @ room[0] + prices[1] @ room[1] + sum(max(0, v - prices[0][r] - prices[1][c]) for r, c, v in rows)
    assert 0.99 * best <= reached <= best + 1e-9 <= bound + 2e-9 <= 1.02 * best + 1e-6


def test_chosen_customers_keep_the_laws(spark, monkeypatch):
    monkeypatch.setattr(limits, "GROUP", 50)
    draw = random.Random(7)
    rows = [(k, draw.choice([1, 1, 1, 5, 28]), draw.choice([26, 26, 152, 160, k]),
             draw.choice([0.0, 0.25, 0.25, draw.random()])) for k in range(600)]
    customers = spark.createDataFrame(rows, "id bigint, region bigint, channel bigint, value double")
    found = limits.choose_within_limits(customers, "id", ("region", "channel"), "value")
    bound = found.selectExpr("sum(bound)").first()[0]
    got = {r["id"]: r["chosen"] for r in found.collect()}
    assert sorted(got) == list(range(600))
    full = set()
    for k in (1, 2):
        for g in {r[k] for r in rows}:
            members = [r for r in rows if r[k] == g]
            taken, most = sum(got[r[0]] for r in members), math.ceil(len(members) / 10)
            assert taken <= most
            full |= {(k, g)} if taken == most else set()
    assert all(got[r[0]] or r[3] == 0 or (1, r[1]) in full or (2, r[2]) in full for r in rows)
    for cell in {r[1:3] for r in rows}:
        inside = [r for r in rows if r[1:3] == cell]
        assert min([r[3] for r in inside if got[r[0]]], default=1) >= max([r[3] for r in inside if not got[r[0]]], default=0)
    reached = sum(r[3] for r in rows if got[r[0]])
    assert 0.99 * bound <= reached <= bound + 1e-9


def test_no_customers(spark):
    none = spark.createDataFrame([], "id bigint, region bigint, channel bigint, value double")
    assert limits.choose_within_limits(none, "id", ("region", "channel"), "value").count() == 0
