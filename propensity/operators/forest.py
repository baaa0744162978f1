"""Weighted random forest: fitting, tuning the bin count, and scoring.

The forest is MLlib's ``RandomForestClassifier``: trees are grown from
distributed split statistics, so fitting scales with the cluster. Inputs
are feature arrays; they become ML vectors carrying attribute metadata, so
the categorical slots are split as unordered categories without a separate
indexing pass, and the label carries its class count, which spares MLlib a
pass to find it.

Tuning fits one forest per grid point on a shared keyed 80/20 split of the
training rows, in parallel threads, and scores all candidates on the
validation rows in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform
from propensity.functions.metrics import confusion_aggregates
from propensity.operators import levelwise
from propensity.spec import DEFAULT_SPEC, ModelSpec

VECTOR = "features_vec"
TARGET = "target"


def vector_metadata(names: Sequence[str], categorical_sizes: Mapping[int, int]) -> dict:
    """ML attribute metadata: nominal slots with their number of categories, others numeric."""
    numeric, nominal = [], []
    for i, name in enumerate(names):
        if i in categorical_sizes:
            nominal.append({"idx": i, "name": name, "num_vals": int(categorical_sizes[i])})
        else:
            numeric.append({"idx": i, "name": name})
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}


LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_model_columns(df: DataFrame, names: Sequence[str], categorical_sizes: Mapping[int, int],
                       features: str = "features", label: str | None = "label") -> DataFrame:
    """Add the ML vector (with metadata) and, if a label is given, the 0/1 target.

    The target is 1.0 for label 1 and 0.0 for any other label, the same
    positive class the evaluation counts use.
    """
    out = df.withColumn(VECTOR, array_to_vector(F.col(features)))
    out = out.withMetadata(VECTOR, vector_metadata(names, categorical_sizes))
    if label is not None:
        out = out.withColumn(TARGET, F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(0.0)))
        out = out.withMetadata(TARGET, LABEL_METADATA)
    return out


def classifier(max_bins: int, spec: ModelSpec = DEFAULT_SPEC,
               weight: str | None = "weight") -> RandomForestClassifier:
    """The forest: 20 trees, depth 5, Gini, bootstrap, sqrt feature subsets."""
    rf = RandomForestClassifier(
        featuresCol=VECTOR, labelCol=TARGET, numTrees=spec.num_trees, maxDepth=spec.max_depth,
        maxBins=int(max_bins), impurity="gini", featureSubsetStrategy="auto",
        subsamplingRate=1.0, bootstrap=True, minInstancesPerNode=1, minInfoGain=0.0,
        seed=spec.seed)
    if weight:
        rf.setWeightCol(weight)
    return rf


def forest_fit(model_rows: DataFrame, max_bins: int, spec: ModelSpec = DEFAULT_SPEC,
               layout: levelwise.Layout | None = None) -> RandomForestClassificationModel:
    """Fit the weighted forest on rows prepared by ``with_model_columns`` or, given their layout and counts, on merged rows."""
    if layout is None:
        return classifier(max_bins, spec).fit(model_rows)
    width = layout.counts.width
    # A forest on two rows has all parameters; only its trees are still to be grown.
    two = model_rows.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), width).alias("features"), F.col("id").alias("label"), F.lit(1.0).alias("weight"))
    model = classifier(max_bins, spec).fit(with_model_columns(two, [f"f{i}" for i in range(width)], {}))
    return levelwise.grow_forest(layout, model, spec)


def forest_structure(model: RandomForestClassificationModel) -> list[tuple[int, int, int]]:
    """(tree, depth, nodes) of each tree of a fitted forest."""
    return [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]


def predict(model: RandomForestClassificationModel, rows: DataFrame,
            prediction: str = "prediction") -> DataFrame:
    """Add the forest's hard 0/1 prediction; a row's result depends only on that row."""
    m = model.copy()
    m.setPredictionCol(prediction).setRawPredictionCol("").setProbabilityCol("")
    return m.transform(rows)


def predict_probability(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``, the forest's probability of the positive class."""
    m = model.copy()
    m.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    return m.transform(rows).withColumn("probability", vector_to_array("_probability")[1]).drop("_probability")


@dataclass
class TuningResult:
    scores: list[tuple[int, float | None]]
    best_bins: int
    best_roc: float | None
    model: RandomForestClassificationModel


def hard_roc(tp: int, fn: int, fp: int, tn: int) -> float | None:
    """Area under the ROC curve of hard predictions; null where a class is missing."""
    if tp + fn == 0 or tn + fp == 0:
        return None
    return (tp / (tp + fn) + tn / (tn + fp)) / 2.0


def best_score(scores: Sequence[tuple[int, float | None]]) -> tuple[int, float | None]:
    """The bin count of the highest roc, the smallest one of equals."""
    best_bins, best_roc = None, None
    for b, r in scores:
        if best_bins is None or (r is not None and (best_roc is None or r > best_roc)):
            best_bins, best_roc = b, r
    return best_bins, best_roc


TUNE_DRAW = "_tune_u"


def tune_draw(spec: ModelSpec = DEFAULT_SPEC,
              split_keys: Sequence[str] = ("id", "source_file", "loaded_at")):
    """The keyed draw that puts a row on the fitting or the validation side of tuning."""
    return keyed_uniform("tune", spec.seed, split_keys)


def tune_forest(model_rows: DataFrame, spec: ModelSpec = DEFAULT_SPEC, centre: int | None = None,
                split_keys: Sequence[str] = ("id", "source_file", "loaded_at"),
                parallelism: int | None = None) -> TuningResult:
    """Pick the bin count with the best validation roc and refit it on all rows.

    The rows are split once by a keyed draw (copies of a row stay together,
    so no row is both fitted and validated); a precomputed ``_tune_u``
    column is used when present. Both sides are filters over the caller's
    (cached) rows, so no further copy is cached. The candidates are fitted
    in parallel; their predictions on the validation rows are added side by
    side and counted in one aggregation. Ties go to the smallest bin count.
    """
    grid = spec.grid(centre)
    u = F.col(TUNE_DRAW) if TUNE_DRAW in model_rows.columns else tune_draw(spec, split_keys)
    fit_rows = model_rows.filter(u < F.lit(float(spec.tune_train_ratio)))
    valid_rows = model_rows.filter(u >= F.lit(float(spec.tune_train_ratio)))
    workers = parallelism or spec.tune_parallelism
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        models = list(pool.map(lambda b: classifier(b, spec).fit(fit_rows), grid))
    scored = valid_rows
    for i, m in enumerate(models):
        scored = predict(m, scored, prediction=f"_p{i}")
    aggs = []
    for i in range(len(grid)):
        aggs += confusion_aggregates(TARGET, f"_p{i}", suffix=str(i))
    row = scored.agg(*aggs).first()
    scores = []
    for i, b in enumerate(grid):
        scores.append((b, hard_roc(row[f"tp{i}"], row[f"fn{i}"], row[f"fp{i}"], row[f"tn{i}"])))
    best_bins, best_roc = best_score(scores)
    model = classifier(best_bins, spec).fit(model_rows)
    return TuningResult(scores, best_bins, best_roc, model)
