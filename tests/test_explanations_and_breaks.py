"""Feature contributions, calibration and rate breaks against plain calculations."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensity.operators import breaks, calibration
from propensity.plans import jobs
from propensity.spec import KEY, LOADED_AT, SOURCE_FILE

REQUEST = (KEY, SOURCE_FILE, LOADED_AT)


def _credits(node, features, out):
    """Follow one tree from a node to its leaf and credit each split's feature."""
    share = lambda n: n.impurityStats().stats()[1] / sum(n.impurityStats().stats())
    while node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        value = features[split.featureIndex()]
        left = value <= split.threshold() if hasattr(split, "threshold") and "Continuous" in split.getClass().getName() \
            else value in list(split.leftCategories())
        below = node.leftChild() if left else node.rightChild()
        out[split.featureIndex()] += share(below) - share(node)
        node = below


def test_contributions_follow_the_trees_and_add_up(spark, sf0001):
    found = jobs.explain_predictions(spark, sf0001).cache()
    sums = found.groupBy(*REQUEST).agg((F.first("base") + F.sum("contribution") - F.first("probability")).alias("gap"))
    assert sums.agg(F.max(F.abs("gap"))).first()[0] < 1e-9
    state, model = jobs.runs.load_model(spark, jobs.training_output(spark, sf0001))
    raw = jobs.scoring_records(spark, sf0001)
    rows = jobs.scoring.prepare_scoring_set(raw, state).rows
    assert found.count() == rows.select(*REQUEST).distinct().count() * state.width
    some = rows.orderBy(*REQUEST).limit(5).collect()
    for r in some:
        expected = [0.0] * state.width
        for tree in model.trees:
            _credits(tree._java_obj.rootNode(), r["features"], expected)
        mine = {x["feature"]: x["contribution"] for x in found.filter(
            (F.col(KEY) == r[KEY]) & (F.col(SOURCE_FILE) == r[SOURCE_FILE]) & (F.col(LOADED_AT) == r[LOADED_AT])).collect()}
        assert [mine[f] for f in state.selected] == pytest.approx([e / len(model.trees) for e in expected], abs=1e-12)
    # Values are those that people know, not category indexes.
    aligned = jobs.align_columns(spark, sf0001).select(*REQUEST, "feature", "value").distinct()
    assert found.select(*REQUEST, "feature", "value").exceptAll(aligned).count() == 0


def _pooled(points):
    """Least-squares non-decreasing fit of (x, average, weight) points by pooling neighbours."""
    blocks = []
    for x, y, w in sorted(points):
        blocks.append([[x], y, w])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            xs, y, w = blocks.pop()
            last = blocks[-1]
            last[1] = (last[1] * last[2] + y * w) / (last[2] + w)
            last[0] += xs
            last[2] += w
    return {x: y for xs, y, _ in blocks for x in xs}


def test_calibration_pools_neighbours(spark):
    draw = random.Random(3)
    rows = [(k / 40, int(draw.random() < k / 60)) for k in (draw.randrange(5, 36) for _ in range(600))]
    model = calibration.fit_calibration(spark.createDataFrame(rows, "probability double, label int"))
    groups = {x: [y for p, y in rows if p == x] for x, _ in rows}
    fit = _pooled([(x, sum(ys) / len(ys), len(ys)) for x, ys in groups.items()])
    asked = [0.0, 1.0, *[k / 80 for k in range(10, 72)]]
    found = calibration.calibrate(spark.createDataFrame([(x,) for x in asked], "probability double"), model).collect()
    xs = sorted(fit)
    assert [r["calibrated"] for r in found] == pytest.approx(np.interp(asked, xs, [fit[x] for x in xs]).tolist())


def test_calibrated_probabilities_are_closer_to_later_responses(spark, sf0001):
    found = jobs.calibrate_probabilities(spark, sf0001)
    later = jobs.label_scored_requests(spark, sf0001).select(*REQUEST, F.col("Response").cast("int").alias("seen"))
    error = lambda c: F.avg((F.col(c) - F.col("seen")) ** 2)
    row = found.join(later, list(REQUEST)).agg(error("probability"), error("calibrated"), F.min("calibrated"), F.max("calibrated")).first()
    assert row[1] < row[0] and 0 <= row[2] <= row[3] <= 1


def _best_cut(days, penalty):
    """The cheapest cut among all, fewest periods and earliest breaks first."""
    def cost(part):
        n, r = (sum(x) for x in zip(*part))
        return penalty - 2 * sum(x * math.log(x / n) for x in (r, n - r) if x)
    options = []
    for k in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), k):
            edges = [0, *cuts, len(days)]
            options.append((round(sum(cost(days[a:b]) for a, b in zip(edges, edges[1:])), 6), k, list(zip(edges, edges[1:]))))
    return min(options)[2]


def test_periods_equal_the_best_of_all_cuts():
    draw = random.Random(8)
    for _ in range(60):
        rates = [draw.choice([0.0, 0.1, 0.5, 1.0])] * 4 + [draw.choice([0.1, 0.6, 1.0])] * 4
        days = [(n, sum(draw.random() < rate for _ in range(n))) for rate in rates for n in [draw.randrange(1, 12)]]
        customers, responders = np.array(days).T
        assert breaks.steady_periods(customers, responders, 3.0) == _best_cut(days, 3.0)


def test_planted_breaks_are_found_and_steady_series_have_none(spark):
    first = dt.date(2025, 1, 1)
    rows = [("steady", first + dt.timedelta(k), 200, 20 + k % 3) for k in range(90)]
    rows += [("changed", first + dt.timedelta(k), 200, (20 if k < 40 else 60) + k % 3) for k in range(90)]
    daily = spark.createDataFrame(rows, "region string, date date, customers bigint, responders bigint").repartition(3)
    found = sorted(map(tuple, breaks.rate_breaks(daily, "region").collect()))
    assert [(r[0], r[1], r[2]) for r in found] == [
        ("changed", first, first + dt.timedelta(39)), ("changed", first + dt.timedelta(40), first + dt.timedelta(89)),
        ("steady", first, first + dt.timedelta(89))]
    assert found[2][3:] == (18_000, 1_890, 1_890 / 18_000)


def test_regions_cover_each_customer_once(spark, data_root):
    for folder in ("odd", "sf0.001"):
        found = jobs.response_rate_breaks(spark, f"{data_root}/{folder}").agg(F.sum("customers"), F.sum("responders")).first()
        current = jobs.encode.encode_records(jobs.current_customer_records(spark, f"{data_root}/{folder}"))
        dated = jobs.labelled_records(spark, f"{data_root}/{folder}").filter(F.col(SOURCE_FILE).rlike(r"(^|/)\d{4}-\d\d-\d\d/"))
        expected = current.join(dated, KEY, "left_semi").agg(F.count("*"), F.count_if(F.col("Response") == 1)).first()
        assert tuple(found) == tuple(expected)
