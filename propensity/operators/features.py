"""Feature preparation: scaling, combining, bucketing, selection, recoding.

Transforms that learn from data are split into a fit, which aggregates on
the executors and returns a few numbers to the Spark driver, and an apply,
which is a plain column expression built from those numbers. Applying a
fitted transform is therefore a narrow projection with no shuffle, and a
row's result never depends on the other rows of its batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.functions.chisq import chi2_p_value
from propensity.spec import DEFAULT_SPEC, KEY, LABEL_SOURCE, ModelSpec


# --------------------------------------------------------------------------
# Premium scaling


@dataclass(frozen=True)
class PremiumRange:
    """Smallest and largest encoded premium seen when fitting."""

    low: int | None
    high: int | None


def premium_scaler_fit(encoded: DataFrame, column: str = "Annual_Premium") -> DataFrame:
    """One row: premium_min and premium_max of ``column``."""
    return encoded.agg(F.min(F.col(column)).cast("bigint").alias("premium_min"),
                       F.max(F.col(column)).cast("bigint").alias("premium_max"))


def fit_premium_range(encoded: DataFrame, column: str = "Annual_Premium") -> PremiumRange:
    row = premium_scaler_fit(encoded, column).first()
    return PremiumRange(row["premium_min"], row["premium_max"])


def scale_expr(c: Column, fitted: PremiumRange, target: float = 200.0) -> Column:
    """trunc((x - min) * (target / (max - min))) in double precision, as bigint.

    The order of operations is kept on purpose: for some ranges the maximum
    maps to 199.999... and truncates to 199. A constant fitted column maps
    every value to the midpoint. Values outside the fitted range are not
    clipped.
    """
    if fitted.low is None or fitted.high is None:
        return F.lit(None).cast("bigint")
    if fitted.high == fitted.low:
        return F.lit(int(target / 2)).cast("bigint")
    factor = target / float(fitted.high - fitted.low)
    scaled = (c.cast("double") - F.lit(float(fitted.low))) * F.lit(factor)
    return scaled.try_cast("bigint")


def minmax_scale(df: DataFrame, fitted: PremiumRange, column: str = "Annual_Premium",
                 target: float = 200.0) -> DataFrame:
    """Replace ``column`` by its scaled value."""
    return df.withColumn(column, scale_expr(F.col(column), fitted, target))


# --------------------------------------------------------------------------
# Combining and bucketing


def combine_expr(target: Column, other: Column, spec: ModelSpec = DEFAULT_SPEC) -> Column:
    """Weighted sum of both columns; null where it does not fit a bigint."""
    term = lambda weight, c: F.try_multiply(F.lit(weight).cast("bigint"), c)
    return F.try_add(term(spec.combine_other_coef, other), term(spec.combine_target_coef, target)).cast("bigint")


def combine_columns(df: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Overwrite the target with 4 * damage - 2 * insured and drop the damage column."""
    return (df.withColumn(spec.combine_target,
                          combine_expr(F.col(spec.combine_target), F.col(spec.combine_other), spec))
            .drop(spec.combine_other))


def bucket_expr(c: Column, width: int) -> Column:
    """Truncate toward zero to a multiple of ``width`` (29 -> 20, -15 -> -10)."""
    return (c - c % F.lit(width)).cast("bigint")


def bucket_column(df: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn(spec.bucket_column, bucket_expr(F.col(spec.bucket_column), spec.bucket_width))


def prepare_features(encoded: DataFrame, fitted: PremiumRange, spec: ModelSpec = DEFAULT_SPEC,
                     passthrough: Sequence[str] = ()) -> DataFrame:
    """Scale the premium, combine insurance with damage and bucket age in one projection.

    Returns the key, the prepared features in ``spec.features`` order, the
    label (when present, as ``label``) and any ``passthrough`` columns.
    """
    exprs = {
        spec.premium_column: scale_expr(F.col(spec.premium_column), fitted, spec.premium_range),
        spec.combine_target: combine_expr(F.col(spec.combine_target), F.col(spec.combine_other), spec),
        spec.bucket_column: bucket_expr(F.col(spec.bucket_column), spec.bucket_width),
    }
    cols = [F.col(KEY)]
    cols += [exprs.get(f, F.col(f)).alias(f) for f in spec.features]
    if LABEL_SOURCE in encoded.columns:
        cols.append(F.col(LABEL_SOURCE).alias("label"))
    cols += [F.col(c) for c in passthrough]
    return encoded.select(*cols)


# --------------------------------------------------------------------------
# Contingency table and chi-square selection


def _stack(features: Sequence[str]) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value"))
        for f in features]))


def feature_label_contingency(prepared: DataFrame, features: Sequence[str]) -> DataFrame:
    """Records per (feature, value, label).

    The features are stacked into (feature, value) pairs and counted with a
    map-side combine, so the shuffle carries one partial count per distinct
    triple and partition.
    """
    return (prepared.select(F.col("label"), _stack(features))
            .groupBy("feature", "value", "label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def chi_square_stats(contingency: DataFrame, features: Sequence[str],
                     p_threshold: float = 0.5) -> DataFrame:
    """Pearson's chi-square test of each feature against the label.

    Works on the contingency table, which should be stored: it is read for
    the totals of each value and of each label, and again for the cells.
    Expected counts come from these totals, the statistic sums (O - E)^2 / E
    over the observed cells plus E over the empty ones, and the tail
    probability comes from ``chi2_p_value``, a built-in expression. All sums
    combine partially, so a feature of any number of values is no single
    task's work. A feature is selected when its p-value is below
    ``p_threshold``.
    """
    pos = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i + 1))])
    of_value = contingency.groupBy("feature", "value").agg(F.sum("records").alias("r"))
    of_label = contingency.groupBy("feature", "label").agg(F.sum("records").alias("c"))
    totals = (of_value.groupBy("feature").agg(F.count("value").alias("values"), F.sum("r").cast("double").alias("n"))
              .join(of_label.groupBy("feature").agg(F.count("label").alias("labels")), "feature"))
    cells = (contingency.alias("cell")
             .join(of_value.alias("v"), F.expr("cell.feature = v.feature and cell.value <=> v.value"))
             .join(of_label.alias("l"), F.expr("cell.feature = l.feature and cell.label <=> l.label"))
             .join(totals.alias("t"), F.expr("cell.feature = t.feature"))
             .select("cell.feature", F.col("records").cast("double").alias("o"), "values", "labels", "n",
                     (F.col("r").cast("double") * F.col("c").cast("double") / F.col("n")).alias("e")))
    # Sum of E over all cells is n; the empty cells hold n minus the observed cells' E.
    stats = cells.groupBy("feature", "values", "labels", "n").agg(
        F.sum((F.col("o") - F.col("e")) * (F.col("o") - F.col("e")) / F.col("e")).alias("observed"),
        F.sum("e").alias("e_observed"))
    stat = F.greatest(F.col("observed") + (F.col("n") - F.col("e_observed")), F.lit(0.0))
    dof = ((F.col("values") - 1) * (F.col("labels") - 1)).cast("bigint")
    stats = stats.select(
        "feature",
        pos[F.col("feature")].cast("bigint").alias("position"),
        F.when(dof == 0, F.lit(0.0)).otherwise(stat).alias("statistic"),
        dof.alias("dof"),
    )
    p = chi2_p_value("statistic", "dof")
    return (stats.withColumn("p_value", p)
            .withColumn("selected", F.col("p_value") < F.lit(p_threshold)))


def collect_selection(stats: DataFrame) -> list[str]:
    """Selected feature names in input order; fails when nothing is selected.

    The statistics table has one row per feature, so it is brought to the
    Spark driver whole.
    """
    rows = stats.filter(F.col("selected")).select("feature", "position").collect()
    names = [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]
    if not names:
        raise ValueError("feature selection kept no feature; the model cannot be trained")
    return names


def selected_features(spark, selected: Sequence[str]) -> DataFrame:
    """The selected features with their 0-based slot, in input order."""
    return spark.createDataFrame([(f, i) for i, f in enumerate(selected)], "feature string, slot bigint")


def chi_square_select(prepared: DataFrame, selected: Sequence[str],
                      keep: Sequence[str] = (KEY, "label")) -> DataFrame:
    """Long form of the selected features: one row per record and selected feature."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).cast("bigint").alias("slot"),
                 F.col(f).cast("bigint").alias("value"))
        for i, f in enumerate(selected)]))
    return prepared.select(*[F.col(c) for c in keep], stacked)


def assemble_expr(selected: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in selected])


def assemble_vector(prepared: DataFrame, selected: Sequence[str],
                    keep: Sequence[str] = (KEY, "label")) -> DataFrame:
    """Pack the selected features, in slot order, into an array of doubles."""
    return prepared.select(*[F.col(c) for c in keep], assemble_expr(selected).alias("features"))


# --------------------------------------------------------------------------
# The fitted state from counts alone


def unscaled_contingency(encoded: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Records per (feature, value, label) with premiums as they are; such counts can be added up over batches."""
    as_is = encoded.withColumn("_premium", F.col(spec.premium_column))
    prepared = prepare_features(as_is, PremiumRange(None, None), spec, passthrough=("_premium",))
    return feature_label_contingency(
        prepared.withColumn(spec.premium_column, F.col("_premium")).drop("_premium"), spec.features)


def fitted_state(counts: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Everything fitted on the training records, derived from their stored ``unscaled_contingency``.

    One row per prepared feature: position, chi-square statistic, dof,
    whether it is selected and, for selected features of few values, its
    ``categories`` in index order; the record count, premium range and share
    of responders are the same on all rows.
    """
    premium = F.col("feature") == spec.premium_column
    row = counts.filter(premium).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("records").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("records"))), F.lit(0)).alias("positive")).first()
    scaled = scale_expr(F.col("value"), PremiumRange(row["low"], row["high"]), spec.premium_range)
    contingency = (counts.withColumn("value", F.when(premium, scaled).otherwise(F.col("value")))
                   .groupBy("feature", "value", "label").agg(F.sum("records").cast("bigint").alias("records")))
    stats = chi_square_stats(contingency, spec.features, spec.selection_p_value)
    indexed = categorical_slot_map_from_contingency(contingency, spec.features, spec.max_categories)
    # A few values per feature are left.
    categories = indexed.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias("_v"))
    share = row["positive"] / row["n"] if row["n"] else None
    return stats.join(categories, "feature", "left").select(
        "feature", "position", "statistic", "dof", "selected",
        F.when(F.col("selected"), F.transform("_v", lambda v: v["value"].cast("bigint"))).alias("categories"),
        F.lit(row["n"]).cast("bigint").alias("records"), F.lit(row["low"]).cast("bigint").alias("premium_min"),
        F.lit(row["high"]).cast("bigint").alias("premium_max"), F.lit(share).cast("double").alias("positive_share"))


# --------------------------------------------------------------------------
# Categorical recoding


@dataclass(frozen=True)
class CategoryMap:
    """Per categorical slot, value -> category index."""

    slots: Mapping[int, Mapping[float, int]]

    def sizes(self) -> dict[int, int]:
        return {s: len(m) for s, m in self.slots.items()}


def index_rows(values: DataFrame, max_categories: int) -> DataFrame:
    """Category indexes from distinct (slot, feature, value) rows.

    A slot is categorical when it holds at most ``max_categories`` values.
    Zero, when present, takes index 0 and the other values follow in
    ascending order.
    """
    few = values.groupBy("slot").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") <= max_categories)
    # Only slots with a few values are left to put in order.
    order = Window.partitionBy("slot").orderBy((F.col("value") != 0).cast("int"), F.col("value"))
    return (values.join(few, "slot")
            .select(F.col("slot").cast("bigint"), "feature", F.col("value").cast("double"),
                    (F.dense_rank().over(order) - 1).cast("bigint").alias("index")))


def categorical_slot_map_from_contingency(contingency: DataFrame, selected: Sequence[str],
                                          max_categories: int = 4) -> DataFrame:
    """The category map of the selected slots, read off the contingency table.

    The contingency table already lists every value each feature takes, so
    fitting the map needs no further pass over the records.
    """
    slot = F.create_map(*[x for i, f in enumerate(selected) for x in (F.lit(f), F.lit(i))])
    values = (contingency.filter(F.col("feature").isin(*selected))
              .select(slot[F.col("feature")].alias("slot"), "feature", "value").distinct())
    return index_rows(values, max_categories)


def categorical_slot_map(assembled: DataFrame, selected: Sequence[str],
                         max_categories: int = 4, column: str = "features") -> DataFrame:
    """The category map fitted on assembled arrays (distinct values per slot)."""
    names = F.array(*[F.lit(f) for f in selected])
    pairs = assembled.select(F.posexplode(F.col(column)).alias("slot", "value"))
    values = (pairs.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("_n"))
              .select("slot", names[F.col("slot")].alias("feature"), "value"))
    return index_rows(values, max_categories)


def collect_category_map(slot_map: DataFrame) -> CategoryMap:
    """Bring a category map to the Spark driver; it holds at most a few values per slot."""
    slots: dict[int, dict[float, int]] = {}
    for r in slot_map.collect():
        slots.setdefault(int(r["slot"]), {})[float(r["value"])] = int(r["index"])
    return CategoryMap({s: dict(sorted(m.items())) for s, m in sorted(slots.items())})


def recode_expr(value: Column, mapping: Mapping[float, int]) -> Column:
    """Category index of ``value``; null for a value absent from the map."""
    expr = None
    for v, idx in mapping.items():
        cond = value == F.lit(float(v))
        expr = F.when(cond, F.lit(float(idx))) if expr is None else expr.when(cond, F.lit(float(idx)))
    return expr if expr is not None else F.lit(None).cast("double")


def index_array_expr(features: Column, width: int, cmap: CategoryMap) -> Column:
    """Array with categorical slots replaced by their indexes; other slots unchanged."""
    items = []
    for i in range(width):
        el = features[i]
        items.append(recode_expr(el, cmap.slots[i]) if i in cmap.slots else el)
    return F.array(*items)


def index_categoricals(assembled: DataFrame, width: int, cmap: CategoryMap,
                       column: str = "features") -> DataFrame:
    """Recode the categorical slots of the feature arrays in place."""
    return assembled.withColumn(column, index_array_expr(F.col(column), width, cmap))


def unseen_category_slots(features: Column, width: int, cmap: CategoryMap) -> Column:
    """Slots whose value is absent from the category map (empty when all are known)."""
    flags = []
    for i in range(width):
        if i in cmap.slots:
            known = features[i].isin(*[float(v) for v in cmap.slots[i]])
            flags.append(F.when(~F.coalesce(known, F.lit(False)), F.lit(i)))
    if not flags:
        return F.array().cast("array<int>")
    return F.array_compact(F.array(*flags))
