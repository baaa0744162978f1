"""Forests fitted on merged rows: no record is lost, and the model reads values like any other."""

import dataclasses
import math

import pytest
from pyspark.sql import functions as F

from propensity.operators import forest, levelwise, merging
from propensity.plans import training
from propensity.plans.session import short_methods, stored
from propensity.spec import DEFAULT_SPEC, ENCODED_COLUMNS, KEY, LOADED_AT, SOURCE_FILE

NAMES, SIZES = ["amount", "kind", "age"], {1: 3}


@pytest.fixture(scope="module")
def rows(spark):
    """Numbers with 1,000 and with 5 values, a category of 3, and a label that depends on all of them."""
    n = F.col("id")
    amount, kind, age = (n * 7919) % 1000, (n * 31) % 3, (n * 17) % 5 * 10
    label = ((amount > 400) & (kind != 1) | (age == 30)).cast("int")
    return stored(spark.range(20_000).select(
        F.array(*[c.cast("double") for c in (amount, kind, age)]).alias("features"), label.alias("label"),
        F.when(label == 1, 0.25).otherwise(0.75).alias("weight"), ((n * 101) % 1000 / 1000).alias(forest.TUNE_DRAW)), "made-up-rows")


def test_bins_hold_equal_weight_or_one_value(rows):
    bounds = merging.bin_bounds(rows, [0, 2], [4, 10])
    assert 1 <= len(bounds[4][2]) <= 3
    assert bounds[10][2] == [5.0, 15.0, 25.0, 35.0]
    assert len(bounds[10][0]) == 9
    cuts = [-math.inf, *bounds[10][0], math.inf]
    total = rows.agg(F.sum("weight")).first()[0]
    for low, high in zip(cuts, cuts[1:]):
        held = rows.filter((F.col("features")[0] > low) & (F.col("features")[0] <= high)).agg(F.sum("weight")).first()[0]
        assert held / total == pytest.approx(0.1, abs=0.005)


def test_merging_keeps_every_record_and_its_weight(rows):
    bounds = merging.bin_bounds(rows, [0, 2], [10])[10]
    merged = merging.merge_rows(rows, 3, bounds, SIZES, ("label",))
    assert merged.count() <= 10 * 3 * 5 * 2
    whole = rows.groupBy("label").agg(F.count(F.lit(1)), F.sum("weight")).orderBy("label").collect()
    for kept in (merged, merging.in_pieces(merged, 7).groupBy("label", "features", "rows").agg(F.sum("weight").alias("weight"))):
        got = kept.groupBy("label").agg(F.sum("rows"), F.sum("weight")).orderBy("label").collect()
        assert [r[1] for r in got] == [r[1] for r in whole]
        assert [r[2] for r in got] == pytest.approx([r[2] for r in whole])
    assert merging.in_pieces(merged, 7).agg(F.max(F.col("weight"))).first()[0] <= 7 * 0.75 + 1e-9


def test_forest_of_bins_reads_values(spark, rows):
    bounds = merging.bin_bounds(rows, [0, 2], [10])[10]
    merged = merging.merge_rows(rows, 3, bounds, SIZES, ("label",))
    binned = forest.forest_fit(forest.with_model_columns(merged, NAMES, SIZES), 10)
    model = merging.with_values(spark, binned, bounds)
    share = lambda m, df, by: {tuple(r["features"]): r["p"] for r in forest.predict_probability(
        m, forest.with_model_columns(df, NAMES, SIZES)).groupBy(by).agg(F.first("probability").alias("p")).collect()}
    by_bin, by_value = share(binned, merged, "features"), share(model, rows, "features")
    assert len(by_value) > len(by_bin)
    for (amount, kind, age), p in by_value.items():
        place = (float(sum(amount > b for b in bounds[0])), kind, float(sum(age > b for b in bounds[2])))
        assert p == pytest.approx(by_bin[place])


def test_large_training_sets_are_fitted_merged(spark, monkeypatch):
    """Many more records than bins: the fits read few rows, and the report covers every check row."""
    n = F.col("id")
    values = {c: F.lit(0) for c in ENCODED_COLUMNS} | {
        "Age": n % 50 + 20, "Vehicle_Damage": n % 2, "Annual_Premium": n * 37 % 900,
        "Response": F.when((n % 2 == 1) & (n % 50 > 10), 1).otherwise(0)}
    records = stored(spark.range(12_000).select(
        n.alias(KEY), *[v.cast("bigint").alias(c) for c, v in values.items()], F.lit("made-up").alias(SOURCE_FILE),
        F.timestamp_seconds(n).alias(LOADED_AT)), "made-up-records")
    read = []
    fit = forest.forest_fit
    monkeypatch.setattr(forest, "forest_fit", lambda df, *a: read.append(df.count()) or fit(df, *a))
    spec = dataclasses.replace(DEFAULT_SPEC, single_rows=500, grid_size=2, grid_below=1, num_trees=5)
    trained = training.train_model(records, spec)
    assert len(read) == 4 and max(read) < 3_000
    assert [b for b, _ in trained.tuning.scores] == [24, 25]
    check = trained.model_rows.filter("subset = 'check'").count()
    for r in trained.metrics.collect():
        assert r["tp"] + r["fn"] + r["fp"] + r["tn"] == check and r["roc"] > 0.9


def test_forests_on_merged_rows_share_their_counts(spark, rows):
    """A second forest with the same bins reads no row again, and the model tells the labels apart like MLlib's."""
    bounds = merging.bin_bounds(rows, [0, 2], [10])[10]
    merged = stored(merging.merge_rows(rows, 3, bounds, SIZES, ("label",)), "made-up-merged")
    pieces = merging.in_pieces(merged, levelwise.MOST_RECORDS)
    total, most = pieces.agg(F.sum("records"), F.max("records")).first()
    assert total == 20_000 and most <= levelwise.MOST_RECORDS
    counts = levelwise.LevelCounts(pieces, 3, 10, (0.75, 0.25))
    layout = levelwise.Layout({s: range(len(b)) for s, b in bounds.items()}, SIZES, counts)
    model = forest.forest_fit(pieces, 10, DEFAULT_SPEC, layout)
    counts.release()
    known = len(counts.known)
    again = forest.forest_fit(pieces, 10, DEFAULT_SPEC, layout)
    assert len(counts.known) == known and again.toDebugString.split("\n")[1:] == model.toDebugString.split("\n")[1:]
    assert len(model.trees) == DEFAULT_SPEC.num_trees and max(t.depth for t in model.trees) <= DEFAULT_SPEC.max_depth
    plain = forest.forest_fit(forest.with_model_columns(rows, NAMES, SIZES), 10)
    vectors = forest.with_model_columns(rows, NAMES, SIZES)
    right = [forest.predict(m, vectors).filter(F.col("prediction") == F.col("label")).count()
             for m in (merging.with_values(spark, model, bounds), plain)]
    assert right[0] > 0.97 * right[1]


def test_forests_that_grow_together_pass_over_the_rows_once_a_level(spark, rows):
    """However many bin counts are tried, and each forest is the one that grows alone."""
    tried = (6, 8, 10)
    bounds = merging.bin_bounds(rows, [0, 2], tried)
    fine = {s: sorted({v for b in tried for v in bounds[b][s]}) for s in (0, 2)}
    merged = stored(merging.merge_rows(rows, 3, fine, SIZES, ("label",)), "made-up-fine")
    pieces = merging.in_pieces(merged, levelwise.MOST_RECORDS)
    base = max(len(v) + 1 for v in fine.values())
    spec = dataclasses.replace(DEFAULT_SPEC, num_trees=4)
    together, alone = [levelwise.LevelCounts(pieces, 3, base, (0.75, 0.25), spec) for _ in range(2)]
    layouts = {c: [levelwise.Layout({s: [fine[s].index(v) for v in bounds[b][s]] for s in fine}, SIZES, c) for b in tried]
               for c in (together, alone)}
    passes, blocks = [], together.blocks

    class Watched:
        sparkSession = spark

        def mapInArrow(self, *args):
            passes.append(args)
            return blocks.mapInArrow(*args)

    together.blocks = Watched()
    levelwise.count_together(layouts[together], spec)
    assert len(passes) <= spec.max_depth
    models = [forest.forest_fit(pieces, b, spec, layout) for b, layout in zip(tried, layouts[together])]
    assert len(passes) <= spec.max_depth
    single = forest.forest_fit(pieces, tried[-1], spec, layouts[alone][-1])
    assert models[-1].toDebugString.split("\n")[1:] == single.toDebugString.split("\n")[1:]
    assert len({m.toDebugString.split("\n", 1)[1] for m in models}) > 1
    blocks.unpersist()
    alone.release()


def test_oversampling_hashes_each_record_once(spark):
    """The number of copies is compared with many thresholds, all on one draw."""
    values = {c: F.lit(1).cast("bigint") for c in ("Age", "label")}
    prepared = stored(spark.range(1_000).select(
        F.col("id").alias(KEY), *[v.alias(c) for c, v in values.items()], F.lit("made-up").alias(SOURCE_FILE),
        F.timestamp_seconds("id").alias(LOADED_AT)), "made-up-prepared")
    copies = training.training_rows(prepared, training.FittedState(0, 1, ["Age"], {}, 0.5, 1_000)).select("copy")
    assert copies.count() > 1_000
    assert copies._jdf.queryExecution().optimizedPlan().toString().count("xxhash64(oversample") == 1


def test_stored_tables_are_written_by_methods_that_java_compiles(spark):
    """The session's own limit holds again afterwards, also when writing fails."""
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(limit)

    class Written:
        sparkSession, schema = spark, "id bigint"

        @property
        def write(self):
            seen.append(int(spark.conf.get(limit)))
            return spark.range(3).write

    assert stored(Written(), "made-up-ids").count() == 3
    assert seen == [8000] and spark.conf.get(limit) == before
    with pytest.raises(ZeroDivisionError), short_methods(spark):
        1 / 0
    assert spark.conf.get(limit) == before
