"""Forests on large training sets: records that a forest cannot tell apart are fitted as one weighted row.

A forest sees a number only as the bin it falls into. With the bins worked
out beforehand, records of equal bins and target become one row that carries
their total weight, so the fits read no more rows than there are
combinations of bins, however many records were delivered. The bins hold
about equal weight, or one value each where a feature has few values. One
merged table serves all bin counts that are tried.

Thresholds between bins are turned back into values after the fit; the
models score requests like any other forest.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.operators import forest, levelwise
from propensity.plans.session import stored
from propensity.spec import DEFAULT_SPEC, ModelSpec

#: Per numeric slot, the ascending values that part its bins.
Bounds = Mapping[int, Sequence[float]]


def bin_bounds(rows: DataFrame, slots: Sequence[int], bin_counts: Sequence[int]) -> dict[int, Bounds]:
    """For each bin count, where to part the values of the numeric ``slots`` of ``rows`` (``features``, ``weight``)."""
    found = {bins: {slot: [] for slot in slots} for bins in bin_counts}
    if not slots:
        return found
    pairs = F.inline(F.array(*[F.struct(F.lit(s).alias("slot"), F.col("features")[s].alias("value")) for s in slots]))
    values = rows.select("weight", pairs).groupBy("slot", "value").agg(F.sum("weight").alias("w"))
    # One row per distinct value is left to put in order.
    every = Window.partitionBy("slot")
    order = every.orderBy("value")
    placed = values.select("slot", "value", "w", F.lead("value").over(order).alias("next"), F.count(F.lit(1)).over(every).alias("n"),
                           (F.sum("w").over(order) / F.sum("w").over(every)).alias("upto"),
                           ((F.sum("w").over(order) - F.col("w")) / F.sum("w").over(every)).alias("before"))
    parts = [(F.col("n") <= b) | (F.floor(F.col("upto") * b) > F.floor(F.col("before") * b)) for b in bin_counts]
    cuts = placed.select("slot", ((F.col("value") + F.col("next")) / 2).alias("bound"), F.array(*parts).alias("parts"))
    for r in cuts.filter(F.col("bound").isNotNull() & F.array_contains("parts", True)).orderBy("slot", "bound").collect():
        for bins, parted in zip(bin_counts, r["parts"]):
            if parted:
                found[bins][r["slot"]].append(r["bound"])
    # Rounding may part the values once too often.
    return {bins: {s: b[:bins - 1] for s, b in by_slot.items()} for bins, by_slot in found.items()}


def merge_rows(rows: DataFrame, width: int, bounds: Bounds, sizes: Mapping[int, int], by: Sequence[str]) -> DataFrame:
    """One row per combination of bins and ``by``: ``features`` (bins and categories), ``rows`` and their total ``weight``."""
    slots = [s for s in bounds if bounds[s]]
    flat = rows.select(*by, "weight", *[F.col("features")[s].alias(f"_v{s}") for s in [*slots, *sizes]])
    if slots:
        flat = Bucketizer(splitsArray=[[-math.inf, *bounds[s], math.inf] for s in slots],
                          inputCols=[f"_v{s}" for s in slots], outputCols=[f"_b{s}" for s in slots]).transform(flat)
    # Slots share a bigint as digits: narrow keys keep the groups of a task in memory.
    base = max([2, *[len(b) + 1 for b in bounds.values()], *sizes.values()])
    digits = int(62 / math.log2(base))
    place = {s: (f"_k{i // digits}", base ** (i % digits)) for i, s in enumerate([*slots, *sizes])}
    keys = {}
    for s, (key, factor) in place.items():
        digit = F.col(f"_b{s}" if s in bounds else f"_v{s}").cast("bigint") * F.lit(factor)
        keys[key] = keys[key] + digit if key in keys else digit
    merged = (flat.groupBy(*by, *[c.alias(k) for k, c in keys.items()])
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight")))
    digit = {s: F.expr(f"cast({key} div {factor} % {base} as double)") for s, (key, factor) in place.items()}
    # In a fixed order, so that the same records give the same forest.
    return (merged.sortWithinPartitions(*keys, *by)
            .select(*by, "rows", "weight", F.array(*[digit.get(s, F.lit(0.0)) for s in range(width)]).alias("features")))


def in_pieces(merged: DataFrame, most: int) -> DataFrame:
    """Merged rows of over ``most`` records cut into pieces of about equal ``records``, which bootstrap samples draw one by one."""
    pieces = F.ceil(F.col("rows") / F.lit(most))
    cut = merged.withColumn("_pieces", pieces).withColumn("piece", F.explode(F.sequence(F.lit(1).cast("bigint"), pieces)))
    records = F.expr("rows div _pieces + if(piece <= rows % _pieces, 1, 0)")
    return cut.withColumn("records", records).withColumn("weight", F.col("weight") * records / F.col("rows")).drop("_pieces")


def with_values(spark: SparkSession, model: RandomForestClassificationModel, bounds: Bounds) -> RandomForestClassificationModel:
    """A forest fitted on bins as one that reads values."""
    split = F.col("nodeData.split")
    threshold = F.col("nodeData.split.leftCategoriesOrThreshold")
    for slot, values in bounds.items():
        if values:
            value_of = F.array(*map(F.lit, values))
            # A split at 3.5 parts bin 3 from bin 4.
            threshold = F.when((split["featureIndex"] == slot) & (split["numCategories"] < 0),
                               F.array(value_of[F.floor(F.col("nodeData.split.leftCategoriesOrThreshold")[0]).cast("int")])).otherwise(threshold)
    return levelwise.with_nodes(spark, model, lambda nodes: nodes.withColumn(
        "nodeData", F.col("nodeData").withField("split.leftCategoriesOrThreshold", threshold)))


def fit_and_tune(rows: DataFrame, names: Sequence[str], sizes: Mapping[int, int], records: int,
                 spec: ModelSpec = DEFAULT_SPEC) -> tuple[RandomForestClassificationModel, forest.TuningResult]:
    """The first forest and the tuned one, as from ``forest_fit`` and ``tune_forest``.

    ``rows`` are training rows with ``features``, ``label``, ``weight`` and
    the tuning draw, ``records`` is about their number.
    """
    spark, width = rows.sparkSession, len(names)
    grid = spec.grid(spec.first_max_bins)
    tried = sorted({spec.first_max_bins, *grid})
    bounds = bin_bounds(rows, [s for s in range(width) if s not in sizes], tried)
    # Merged once, by bins so fine that those of every bin count are made of whole ones.
    fine = {s: sorted({v for b in tried for v in bounds[b][s]}) for s in range(width) if s not in sizes}
    sides = rows.select("features", "weight", (F.col("label") == 1).cast("int").alias("label"),
                        (F.col(forest.TUNE_DRAW) >= F.lit(float(spec.tune_train_ratio))).alias("validation"))
    merged = stored(merge_rows(sides, width, fine, sizes, ("label", "validation")), "merged-rows")
    weights = {r["label"]: r["weight"] for r in
               merged.groupBy("label").agg((F.sum("weight") / F.sum("rows")).alias("weight")).collect()}

    base = max([2, *sizes.values(), *[len(v) + 1 for v in fine.values()]])
    parts = [in_pieces(part, levelwise.MOST_RECORDS) for part in (merged.filter(~F.col("validation")), merged)]
    counts = [levelwise.LevelCounts(part, width, base, (weights.get(0, 1.0), weights.get(1, 1.0)), spec) for part in parts]

    def fit(part: int, tried: Sequence[int]) -> list[RandomForestClassificationModel]:
        layouts = [levelwise.Layout({s: [fine[s].index(v) for v in bounds[bins][s]] for s in fine}, sizes, counts[part]) for bins in tried]
        try:
            levelwise.count_together(layouts, spec)
        finally:
            counts[part].release()
        # With all counts known, the fits read no more rows.
        return list(pool.map(lambda bins, layout: forest.forest_fit(parts[part], bins, spec, layout), tried, layouts))

    with ThreadPoolExecutor(max_workers=spec.tune_parallelism) as pool:
        models = fit(0, grid)
        scored = forest.with_model_columns(merged.filter("validation"), names, sizes)
        for i, model in enumerate(models):
            scored = forest.predict(model, scored, prediction=f"_p{i}")
        hits = [F.sum(F.when((F.col("label") == y) & (F.col(f"_p{i}") == p), F.col("rows")).otherwise(0)).alias(f"n{i}_{y}{p}")
                for i in range(len(grid)) for y, p in ((1, 1), (1, 0), (0, 1), (0, 0))]
        row = scored.agg(*hits).first()
        scores = [(b, forest.hard_roc(*[row[f"n{i}_{k}"] or 0 for k in ("11", "10", "01", "00")])) for i, b in enumerate(grid)]
        best_bins, best_roc = forest.best_score(scores)
        first, tuned = pool.map(lambda model: with_values(spark, model, fine), fit(1, (spec.first_max_bins, best_bins)))
    return first, forest.TuningResult(scores, best_bins, best_roc, tuned)
