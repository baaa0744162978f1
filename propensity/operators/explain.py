"""Why a forest gives a row its probability: each feature's part in it, from the paths through the trees."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ForestNodes:
    """All nodes of a forest in flat arrays; a tree's nodes follow its root."""

    roots: np.ndarray
    share: np.ndarray      # weighted share of the positive class among the node's training rows
    feature: np.ndarray    # slot that the node splits on, -1 for a leaf
    left: np.ndarray
    right: np.ndarray
    threshold: np.ndarray  # up to here a number goes left
    goes_left: np.ndarray  # [node, category] for categorical splits, else no category at all

    @property
    def base(self) -> float:
        """Average share of the roots: the probability before any feature is looked at."""
        return float(self.share[self.roots].mean())


def read_nodes(spark: SparkSession, model_path: str) -> ForestNodes:
    """The nodes of a saved forest; their number is bounded by its trees and depth, not by the data."""
    rows = spark.read.parquet(os.path.join(model_path, "data")).select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    place = {(r["treeID"], r["id"]): k for k, r in enumerate(rows)}
    child = lambda r, side: place.get((r["treeID"], r[side]), -1)
    categories = max((r["split"]["numCategories"] for r in rows), default=0)
    goes_left = np.zeros((len(rows), max(1, categories)), dtype=bool)
    threshold = np.full(len(rows), np.nan)
    for k, r in enumerate(rows):
        values = r["split"]["leftCategoriesOrThreshold"]
        if r["split"]["numCategories"] >= 0:
            goes_left[k, np.array(values, dtype=int)] = True
        elif values:
            threshold[k] = values[0]
    return ForestNodes(
        np.array([k for k, r in enumerate(rows) if r["id"] == 0]),
        np.array([r["impurityStats"][1] / sum(r["impurityStats"]) for r in rows]),
        np.array([r["split"]["featureIndex"] for r in rows]), np.array([child(r, "leftChild") for r in rows]),
        np.array([child(r, "rightChild") for r in rows]), threshold, goes_left)


def credits(features: np.ndarray, nodes: ForestNodes) -> np.ndarray:
    """Per row and slot, how much the splits on it raised the share, averaged over the trees."""
    out, every = np.zeros(features.shape), np.arange(len(features))
    for root in nodes.roots:
        at, rows = np.full(len(features), root), every
        while len(rows := rows[nodes.feature[at[rows]] >= 0]):
            node = at[rows]
            slot = nodes.feature[node]
            value = features[rows, slot]
            by_number = ~np.isnan(nodes.threshold[node])
            category = np.where(by_number, 0, value).astype(int)
            left = np.where(by_number, value <= nodes.threshold[node], nodes.goes_left[node, category])
            at[rows] = np.where(left, nodes.left[node], nodes.right[node])
            out[rows, slot] += nodes.share[at[rows]] - nodes.share[node]
    return out / len(nodes.roots)


def contributions(features: Column, width: int, nodes: ForestNodes) -> Column:
    """``credits`` of a column of feature arrays."""
    def run(arrays: pa.Array) -> pa.Array:
        found = credits(np.asarray(arrays.flatten(), dtype=float).reshape(-1, width), nodes)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * width, pa.int32()), pa.array(found.ravel()))
    return F.arrow_udf(run, "array<double>")(features)


def explain(scored: DataFrame, names: Sequence[str], nodes: ForestNodes, keep: Sequence[str]) -> DataFrame:
    """One row per scored row and feature: its ``value``, its ``contribution``, the ``base`` and the ``probability``.

    ``scored`` holds ``features`` (as the forest reads them), ``values`` (as
    people do) and ``probability``. Base and contributions add up to the
    probability.
    """
    parts = scored.withColumn("_parts", contributions(F.col("features"), len(names), nodes))
    rows = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("values").alias("value"), F.col("_parts").alias("contribution"))
    return (parts.select(*keep, "probability", F.inline(rows).alias("feature", "value", "contribution"))
            .select(*keep, "feature", "value", "contribution", F.lit(nodes.base).alias("base"), "probability"))
