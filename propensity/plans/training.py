"""Training: from encoded labelled records to weighted sets, forests and metrics.

``prepare_training`` fits every transform on all valid records (premium
range, feature selection, category map, class weight), then builds the
training and check rows as one narrow projection of the records: no shuffle
sits between the scan and the rows handed to the forest. The fits are
aggregations whose results are a handful of numbers and names.

``train_model`` fits the first forest, evaluates it, tunes the bin count,
refits and evaluates again. The prepared rows are kept across the twelve
fits: in memory or, beyond ``single_rows`` of them, as a table from which
each fit gets its rows merged.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform, poisson_count
from propensity.operators import evaluation, features as feat, forest, merging
from propensity.operators.sampling import row_keys, weight_expr
from propensity.plans.session import stored
from propensity.spec import DEFAULT_SPEC, LABEL_SOURCE, ModelSpec


@dataclass
class FittedState:
    """Everything scoring needs from training, small enough to keep as JSON."""

    premium_low: int | None
    premium_high: int | None
    selected: list[str]
    category_map: dict[int, dict[float, int]] = field(default_factory=dict)
    positive_share: float | None = None
    records: int = 0

    @property
    def premium(self) -> feat.PremiumRange:
        return feat.PremiumRange(self.premium_low, self.premium_high)

    @property
    def cmap(self) -> feat.CategoryMap:
        return feat.CategoryMap(self.category_map)

    @property
    def width(self) -> int:
        return len(self.selected)

    def to_json(self) -> str:
        d = asdict(self)
        d["category_map"] = {str(s): [[v, i] for v, i in m.items()] for s, m in self.category_map.items()}
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FittedState":
        d = json.loads(text)
        d["category_map"] = {int(s): {float(v): int(i) for v, i in pairs}
                             for s, pairs in d["category_map"].items()}
        return FittedState(**d)

    def slot_map_rows(self) -> list[tuple[int, str, float, int]]:
        return [(s, self.selected[s], v, i) for s, m in sorted(self.category_map.items())
                for v, i in sorted(m.items())]


@dataclass
class PreparedTraining:
    state: FittedState
    contingency: DataFrame
    stats: DataFrame
    prepared: DataFrame  # id, prepared features, label, source_file, loaded_at
    rows: DataFrame      # prepared + weight, subset, copy, features (recoded array)


def fit_counts(encoded: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> dict:
    """Premium range, record count and responder count in one aggregation."""
    row = encoded.agg(
        F.min(spec.premium_column).alias("lo"), F.max(spec.premium_column).alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL_SOURCE) == 1).alias("pos"),
    ).first()
    return row.asDict()


def prepare_training(encoded: DataFrame, spec: ModelSpec = DEFAULT_SPEC,
                     counts: dict | None = None) -> PreparedTraining:
    """Fit the transforms on all valid records and build weighted, split, oversampled rows.

    ``encoded`` holds valid records as produced by ``encode_records``.
    Rows carry ``subset`` (``training`` or ``check``), ``copy`` (0 for the
    original row; oversampled training responders add copies 1..k) and the
    recoded feature array. ``counts`` (premium ``lo``/``hi``, rows ``n``,
    responders ``pos``), when already known from a profile pass, spare one
    pass over the records.
    """
    counts = counts or fit_counts(encoded, spec)
    premium = feat.PremiumRange(counts["lo"], counts["hi"])
    p = (counts["pos"] / counts["n"]) if counts["n"] else None
    prepared = feat.prepare_features(encoded, premium, spec,
                                     passthrough=row_keys(encoded)[1:])
    # Stored, not cached: Spark serves a cached plan to later readers of the same path, grown or not.
    contingency = stored(feat.feature_label_contingency(prepared, spec.features), "contingency")
    stats = stored(feat.chi_square_stats(contingency, spec.features, spec.selection_p_value), "chi-square")
    selected = feat.collect_selection(stats)
    slot_map = feat.categorical_slot_map_from_contingency(contingency, selected, spec.max_categories)
    cmap = feat.collect_category_map(slot_map)
    state = FittedState(premium.low, premium.high, selected,
                        {s: dict(m) for s, m in cmap.slots.items()}, p, int(counts["n"]))
    rows = training_rows(prepared, state, spec)
    return PreparedTraining(state, contingency, stats, prepared, rows)


def training_rows(prepared: DataFrame, state: FittedState, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Recoded feature arrays with weight, subset and oversampled copies."""
    width = state.width
    arr = feat.index_array_expr(feat.assemble_expr(state.selected), width, state.cmap)
    # Draws are columns of their own: written out at each use, they make methods too long for Java to compile.
    drawn = prepared.select("*", keyed_uniform("split", spec.seed, row_keys(prepared)).alias("_split_u"),
                            keyed_uniform("oversample", spec.seed, row_keys(prepared)).alias("_extra_u"))
    subset = F.when(F.col("_split_u") < F.lit(float(spec.train_fraction)), F.lit("training")).otherwise(F.lit("check"))
    extra = poisson_count(F.col("_extra_u"), spec.oversample_fraction)
    copies = F.when((subset == "training") & (F.col("label") == 1), extra).otherwise(F.lit(0).cast("bigint"))
    return drawn.select(
        *prepared.columns,
        weight_expr(state.positive_share).alias("weight"),
        subset.alias("subset"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), copies)).alias("copy"),
        arr.alias("features"),
    )


def model_input(rows: DataFrame, state: FittedState) -> DataFrame:
    """Rows with the ML vector and 0/1 target the forest reads."""
    return forest.with_model_columns(rows, state.selected, state.cmap.sizes())


# Columns kept with the cached model rows besides the vector, target and tuning draw.
MODEL_COLUMNS = ("label", "weight", "subset", "copy", "Region_Code", "Previously_Insured", "Age")


@dataclass
class TrainedModel:
    prepared: PreparedTraining
    first: RandomForestClassificationModel
    tuning: forest.TuningResult
    metrics: DataFrame  # one row per model: first, tuned
    model_rows: DataFrame  # kept rows with ML vectors, both subsets

    @property
    def state(self) -> FittedState:
        return self.prepared.state

    @property
    def tuned(self) -> RandomForestClassificationModel:
        return self.tuning.model


def evaluate_models(check: DataFrame, models: dict[str, RandomForestClassificationModel]) -> DataFrame:
    """Counts and metrics of each model on the check rows, all models in one pass."""
    scored = check
    aggs = []
    for i, (name, m) in enumerate(models.items()):
        scored = forest.predict(m, scored, prediction=f"_p{i}")
        aggs += evaluation.confusion_aggregates_for("label", f"_p{i}", str(i))
    row = scored.agg(*aggs).first()
    data = [(name, *[int(row[f"{c}{i}"]) for c in evaluation.COUNTS]) for i, name in enumerate(models)]
    counts = check.sparkSession.createDataFrame(
        data, "model string, tp bigint, fn bigint, fp bigint, tn bigint")
    return evaluation.evaluation_row_with_model(counts)


def train_model(encoded: DataFrame, spec: ModelSpec = DEFAULT_SPEC, counts: dict | None = None) -> TrainedModel:
    """Prepare valid records and train on them."""
    return train_prepared(prepare_training(encoded, spec, counts), spec)


def train_prepared(prep: PreparedTraining, spec: ModelSpec = DEFAULT_SPEC) -> TrainedModel:
    """Fit the first forest, tune and refit, and evaluate both on the check rows."""
    # Only what the fits and the hold-out reports read is kept: the long
    # text keys are replaced by the tuning draw they determine.
    drawn = prep.rows.withColumn(forest.TUNE_DRAW, forest.tune_draw(spec, row_keys(prep.rows)))
    columns = (*MODEL_COLUMNS, forest.TUNE_DRAW)
    records = math.ceil(prep.state.records * spec.train_fraction)
    many = records > spec.single_rows
    if many:
        # More rows than fit in memory are smaller and quicker to read as a table.
        drawn = stored(drawn.select(*columns, "features"), "model-rows")
    all_rows = model_input(drawn, prep.state).select(*columns, forest.VECTOR, forest.TARGET)
    check = all_rows.filter(F.col("subset") == "check")
    if many:
        first, tuning = merging.fit_and_tune(drawn.filter(F.col("subset") == "training"), prep.state.selected,
                                             prep.state.cmap.sizes(), records, spec)
    else:
        all_rows.persist(StorageLevel.MEMORY_AND_DISK)
        train = all_rows.filter(F.col("subset") == "training")
        first = forest.forest_fit(train, spec.first_max_bins, spec)
        tuning = forest.tune_forest(train, spec, centre=first.getMaxBins())
    metrics = evaluate_models(check, {"first": first, "tuned": tuning.model}).persist()
    metrics.count()
    return TrainedModel(prep, first, tuning, metrics, all_rows)


def release(trained: TrainedModel) -> None:
    """Drop cached intermediate data of a training run."""
    for df in (trained.metrics, trained.model_rows):
        df.unpersist()
