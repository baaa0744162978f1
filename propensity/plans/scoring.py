"""Scoring: prepare requests with the training state, predict, set rows aside.

Preparation applies the fitted premium range, feature list and category map
as literals in one projection, so a request's features never depend on the
other requests of its batch and no shuffle is needed. Rows that cannot be
prepared (unreadable fields, a category value the map does not know) are
set aside with a reason instead of failing the job.

``prepare_scoring_refit`` refits the premium range and the category map on
the requests themselves instead; it exists for comparison with scoring runs
that worked that way, and its output does depend on the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import encode, explain, features as feat, forest, incomplete, outcomes
from propensity.plans.session import stored
from propensity.plans.training import FittedState
from propensity.spec import ATTRIBUTES, DEFAULT_SPEC, KEY, LOADED_AT, SOURCE_FILE, ModelSpec

META = (KEY, SOURCE_FILE, LOADED_AT)


@dataclass
class PreparedScoring:
    rows: DataFrame      # id, source_file, loaded_at, features and, if asked for, their values before recoding
    rejected: DataFrame  # id, source_file, loaded_at, reason


def _prepared_requests(raw: DataFrame, premium: feat.PremiumRange, spec: ModelSpec) -> DataFrame:
    encoded = encode.encode_records(raw)
    return feat.prepare_features(encoded, premium, spec, passthrough=(SOURCE_FILE, LOADED_AT))


def _reason(state: FittedState) -> Column:
    """Why a prepared row cannot be scored, or null when it can."""
    missing = None
    for f in state.selected:
        c = F.col(f).isNull()
        missing = c if missing is None else (missing | c)
    unseen = [F.when(~F.coalesce(F.col(state.selected[s]).cast("double").isin(*[float(v) for v in m]),
                                 F.lit(False)), F.lit(state.selected[s]))
              for s, m in sorted(state.category_map.items())]
    reason = F.when(missing, F.lit("feature out of range"))
    if unseen:
        names = F.concat_ws(",", *unseen)
        reason = reason.when(names != "", F.concat(F.lit("unseen category: "), names))
    return reason


def prepare_scoring_set(raw: DataFrame, state: FittedState, spec: ModelSpec = DEFAULT_SPEC,
                        values: bool = False) -> PreparedScoring:
    """Requests prepared with the training state: features in training slot order.

    ``values`` adds an array of the features as they were before categories were recoded.
    """
    prepared = _prepared_requests(raw, state.premium, spec)
    reason = _reason(state)
    marked = prepared.withColumn("_reason", reason)
    arr = feat.index_array_expr(feat.assemble_expr(state.selected), state.width, state.cmap)
    before = [F.array(*state.selected).alias("values")] if values else []
    rows = marked.filter(F.col("_reason").isNull()).select(*META, arr.alias("features"), *before)
    invalid = encode.quarantine_invalid_records(raw).select(
        *META, F.concat(F.lit("unreadable fields: "), F.array_join("bad_columns", ",")).alias("reason"))
    unseen = marked.filter(F.col("_reason").isNotNull()).select(*META, F.col("_reason").alias("reason"))
    return PreparedScoring(rows, invalid.unionByName(unseen))


def score_or_reject(model: RandomForestClassificationModel, raw: DataFrame, state: FittedState,
                    spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every request in one pass: its key columns, ``Response``, ``reason`` and ``status``.

    ``status`` is ``scored``, or ``rejected`` where ``reason`` tells why there
    is no prediction. Works on tables and on streams.
    """
    encoded = encode.with_encoding(raw, ATTRIBUTES)
    prepared = feat.prepare_features(encoded, state.premium, spec,
                                     passthrough=(SOURCE_FILE, LOADED_AT, encode.BAD_COLUMNS))
    unreadable = F.when(F.size(encode.BAD_COLUMNS) > 0,
                        F.concat(F.lit("unreadable fields: "), F.array_join(encode.BAD_COLUMNS, ",")))
    marked = prepared.withColumn("reason", F.coalesce(unreadable, _reason(state)))
    return _predict_known(model, marked, state, META).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("scored")).otherwise(F.lit("rejected")))


def _predict_known(model: RandomForestClassificationModel, marked: DataFrame, state: FittedState,
                   keep: Sequence[str]) -> DataFrame:
    """``keep``, ``Response`` and ``reason`` of prepared rows; those with a reason get no prediction."""
    known = F.col("reason").isNull()
    # Rejected rows pass the forest with zeros, and their result is dropped.
    arr = feat.index_array_expr(feat.assemble_expr(state.selected), state.width, state.cmap)
    filled = marked.select(*keep, "reason", F.when(known, arr).otherwise(
        F.array_repeat(F.lit(0.0), state.width)).alias("features"))
    vec = forest.with_model_columns(filled, state.selected, state.cmap.sizes(), label=None)
    return forest.predict(model, vec, prediction="Response").select(
        *keep, F.when(known, F.col("Response")).cast("double").alias("Response"), "reason")


def score_labelled(model: RandomForestClassificationModel, encoded: DataFrame, state: FittedState,
                   spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """``label``, ``Response`` and ``reason`` of encoded labelled records that the model has not seen."""
    prepared = feat.prepare_features(encoded, state.premium, spec)
    return _predict_known(model, prepared.withColumn("reason", _reason(state)), state, ("label",))


def incomplete_requests(raw: DataFrame, state: FittedState, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """The distinct requests that ``prepare_scoring_set`` sets aside, with what can be read of them.

    Faulty fields are repaired where only their spelling is at fault.
    ``missing_columns`` names the fields that stay unreadable or give a
    feature that the model cannot use; ``missing`` holds the slots concerned as
    bits, and ``features`` has a zero there. Where just one of the two
    combined columns is missing, the other keeps its value, else both are null.
    """
    pair = (spec.combine_target, spec.combine_other)
    # Stored, as reading and judging the fields in one stage is more code than Java compiles.
    read = stored(outcomes.with_repairs(raw, ATTRIBUTES), "repaired-requests").dropDuplicates(list(META))
    unread = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ATTRIBUTES]), lambda c: c.isNotNull())
    marked = read.withColumn("_unread", unread).withColumns({f"_{c}": F.col(c) for c in pair})
    prepared = feat.prepare_features(marked, state.premium, spec,
                                     passthrough=(SOURCE_FILE, LOADED_AT, "faulty_columns", "_unread", *[f"_{c}" for c in pair]))
    sources = {f: pair if f == spec.combine_target else (f,) for f in state.selected}
    useless = []
    for slot, f in enumerate(state.selected):
        bad = F.col(f).isNull()
        if slot in state.category_map:
            bad = bad | ~F.col(f).cast("double").isin(*[float(v) for v in state.category_map[slot]])
        # A feature without all of its columns says nothing against those that are there.
        readable = ~F.arrays_overlap("_unread", F.array(*map(F.lit, sources[f])))
        useless.append(F.when(readable & bad, F.array(*map(F.lit, sources[f]))).otherwise(F.array().cast("array<string>")))
    lost = F.concat("_unread", *useless)
    found = (prepared.select("*", F.explode(F.array(lost)).alias("_lost"))
             .filter((F.size("faulty_columns") > 0) | (F.size("_lost") > 0)))
    gone = {f: F.arrays_overlap("_lost", F.array(*map(F.lit, sources[f]))) for f in state.selected}
    arr = feat.index_array_expr(feat.assemble_expr(state.selected), state.width, state.cmap)
    bits = [F.when(gone[f], F.lit(1 << slot)).otherwise(F.lit(0)).cast("bigint") for slot, f in enumerate(state.selected)]
    has = lambda c: ~F.array_contains("_lost", c)
    return found.select(
        *META, _in_table_order(F.col("_lost")).alias("missing_columns"),
        F.transform(arr, lambda v: F.coalesce(v, F.lit(0.0))).alias("features"),
        sum(bits, F.lit(0).cast("bigint")).alias("missing"),
        *[F.when(has(c) & ~has(other), F.col(f"_{c}")).alias(c) for c, other in (pair, pair[::-1])])


def _in_table_order(names: Column) -> Column:
    return F.filter(F.array(*map(F.lit, ATTRIBUTES)), lambda c: F.array_contains(names, c))


def score_incomplete(raw: DataFrame, records: DataFrame, state: FittedState, nodes: explain.ForestNodes,
                     spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Predictions for the requests of ``incomplete_requests``, averaged over the encoded ``records``.

    Each record lends a request its values of all missing columns. Where one
    of the two combined columns is known, only records that agree in it lend;
    if there are none, it counts as missing too.
    """
    pair = (spec.combine_target, spec.combine_other)
    whole = records.withColumns({f"_{c}": F.col(c) for c in pair})
    prepared = feat.prepare_features(whole, state.premium, spec, passthrough=[f"_{c}" for c in pair])
    arr = feat.index_array_expr(feat.assemble_expr(state.selected), state.width, state.cmap)
    lenders = stored(incomplete.count_lenders(
        prepared.select(*[F.col(f"_{c}").alias(c) for c in pair], arr.alias("features")), state.width, nodes, pair), "lenders")
    groups = incomplete.lender_groups(lenders, pair).select(*[F.col(c).alias(f"_{c}") for c in pair], F.lit(True).alias("_lend"))
    asked = incomplete_requests(raw, state, spec)
    same = asked[pair[0]].eqNullSafe(groups[f"_{pair[0]}"]) & asked[pair[1]].eqNullSafe(groups[f"_{pair[1]}"])
    alone = F.col("_lend").isNull()
    missing = F.when(alone, _in_table_order(F.concat("missing_columns", F.array(*map(F.lit, pair))))).otherwise(F.col("missing_columns"))
    rows = stored(asked.join(groups, same, "left").select(
        *META, missing.alias("missing_columns"), "features", "missing",
        *[F.when(~alone, F.col(c)).alias(c) for c in pair]), "incomplete-requests")
    scored = incomplete.average_probability(rows, lenders, state.width, nodes, pair)
    return scored.select(*META, "missing_columns", "probability",
                         F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("Response"))


SCORED_SCHEMA = f"{KEY} bigint, {SOURCE_FILE} string, {LOADED_AT} timestamp, Response double, reason string, status string"


def read_scored(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Predictions and rejected requests from a folder of ``score_or_reject`` results kept by ``status``."""
    rows = spark.read.schema(SCORED_SCHEMA).parquet(path)
    return (rows.filter(F.col("status") == "scored").select(*META, "Response"),
            rows.filter(F.col("status") == "rejected").select(*META, "reason"))


def align_columns(raw: DataFrame, state: FittedState, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Long form of the training-selected features of each valid request."""
    prepared = _prepared_requests(raw, state.premium, spec)
    return feat.chi_square_select(prepared, state.selected, keep=META)


def prepare_scoring_refit(raw: DataFrame, state: FittedState, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Requests prepared with a premium range and category map refit on the requests.

    Only slots that are categorical in the training map are recoded, using
    the requests' own values; the selected features and their order still
    come from training.
    """
    encoded = encode.encode_records(raw)
    premium = feat.fit_premium_range(encoded, spec.premium_column)
    prepared = feat.prepare_features(encoded, premium, spec, passthrough=(SOURCE_FILE, LOADED_AT))
    assembled = prepared.select(*META, feat.assemble_expr(state.selected).alias("features"))
    refit = feat.categorical_slot_map(assembled, state.selected, spec.max_categories)
    refit = refit.filter(F.col("slot").isin(*[int(s) for s in state.category_map]) if state.category_map
                         else F.lit(False))
    cmap = feat.collect_category_map(refit)
    return feat.index_categoricals(assembled, state.width, cmap)


def predict(model: RandomForestClassificationModel, rows: DataFrame, state: FittedState) -> DataFrame:
    """id, source_file, loaded_at and the hard prediction as ``Response`` (0.0 or 1.0)."""
    vec = forest.with_model_columns(rows, state.selected, state.cmap.sizes(), label=None)
    scored = forest.predict(model, vec, prediction="Response")
    return scored.select(*META, F.col("Response").cast("double"))


def predict_probability(model: RandomForestClassificationModel, rows: DataFrame, state: FittedState) -> DataFrame:
    """Add the forest's ``probability`` of a response to prepared requests."""
    vec = forest.with_model_columns(rows, state.selected, state.cmap.sizes(), label=None)
    return forest.predict_probability(model, vec).drop(forest.VECTOR)


def scoring_unseen_values(raw: DataFrame, contingency: DataFrame, state: FittedState,
                          spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Prepared request values of selected features that never occur in training.

    The contingency table lists the values seen in training, so only the
    requests are read, reduced to distinct (feature, value) pairs before the join.
    """
    scoring_long = align_columns(raw, state, spec)
    seen = contingency.select("feature", "value").distinct()
    counts = scoring_long.groupBy("feature", "slot", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    unseen = counts.join(seen, ["feature", "value"], "left_anti")
    return unseen.select("feature", "value", "rows",
                         F.col("slot").isin(*[int(s) for s in state.category_map]).alias("categorical")
                         if state.category_map else F.lit(False).alias("categorical"))
