"""Probabilities for rows with missing features, averaged over what known records would lend them.

A row reaches a tree's leaf if it passes every split on the way. Lent values
only matter for the splits on missing features, so the average over all
lenders is a sum over leaves: the leaf's share of responders, if the row
passes the splits on its own features, times the share of lenders that pass
the others. Lenders are counted once, by leaf and by the features that keep
them from it. No row is ever paired with a record, and the counts are bounded
by the forest's size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.operators.explain import ForestNodes
from propensity.plans.session import stored

#: Groups of lenders counted in memory at once; each takes a few megabytes.
GROUPS_AT_ONCE = 64


def failed_slots(features: np.ndarray, nodes: ForestNodes) -> np.ndarray:
    """[leaf, row]: the slots, as bits, whose splits keep the row from the leaf."""
    leaves = np.cumsum(nodes.feature < 0) - 1
    out = np.zeros((leaves[-1] + 1, len(features)), dtype=np.int64)
    stack = [(root, np.zeros(len(features), dtype=np.int64)) for root in nodes.roots]
    while stack:
        node, failed = stack.pop()
        slot = nodes.feature[node]
        if slot < 0:
            out[leaves[node]] = failed
            continue
        value, threshold = features[:, slot], nodes.threshold[node]
        left = nodes.goes_left[node, value.astype(int)] if np.isnan(threshold) else value <= threshold
        bit = np.int64(1) << np.int64(slot)
        stack += [(nodes.left[node], failed | np.where(left, 0, bit)), (nodes.right[node], failed | np.where(left, bit, 0))]
    return out


def _matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return np.asarray(arrays.flatten(), dtype=float).reshape(-1, width)


def count_lenders(records: DataFrame, width: int, nodes: ForestNodes, agree: Sequence[str]) -> DataFrame:
    """Records by leaf and failed slots, for all of them and for each value of each column of ``agree``.

    A null in an ``agree`` column stands for any value. Every group has at
    least one row for every leaf.
    """
    size = 1 << width

    def flush(counts: dict) -> Iterator[pa.RecordBatch]:
        for group, table in counts.items():
            table[:, 0] += 1  # Keeps leaves that every record fails; taken off again below.
            leaf, failed = np.nonzero(table)
            table[:, 0] -= 1
            columns = [pa.array(np.full(len(leaf), value), pa.int64()) for value in group]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(leaf), pa.array(failed), pa.array(table[leaf, failed])],
                                             names=[*agree, "leaf", "failed", "records"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            features = _matrix(batch.column("features"), width)
            groups, which = np.unique(np.stack([np.asarray(batch.column(c)) for c in agree], axis=1), axis=0, return_inverse=True)
            for g, group in enumerate(map(tuple, groups.tolist())):
                cells = failed_slots(features[which.ravel() == g], nodes)
                cells += np.arange(len(cells))[:, None] * size
                found = np.bincount(cells.ravel(), minlength=len(cells) * size).reshape(-1, size)
                counts[group] = counts[group] + found if group in counts else found
                if len(counts) >= GROUPS_AT_ONCE:
                    yield from flush(counts)
                    counts = {}
        yield from flush(counts)

    fields = ", ".join(f"{c} bigint" for c in (*agree, "leaf", "failed", "records"))
    counted = records.select(*agree, "features").mapInArrow(run, fields)
    total = F.sum("records").alias("records")
    exact = counted.groupBy(*agree, "leaf", "failed").agg(total)
    anything = F.lit(None).cast("bigint")
    levels = [F.struct(*[(F.col(c) if c == known else anything).alias(c) for c in agree]) for known in (None, *agree)]
    return (exact.select(F.inline(F.array(*levels)), "leaf", "failed", "records")
            .groupBy(*agree, "leaf", "failed").agg(total))


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def _renamed(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return table.withColumnsRenamed({c: f"_{c}" for c in columns})


def lender_groups(lenders: DataFrame, agree: Sequence[str]) -> DataFrame:
    """The groups of ``count_lenders`` that have records."""
    return lenders.select(*agree).distinct()


def average_probability(rows: DataFrame, lenders: DataFrame, width: int, nodes: ForestNodes,
                        agree: Sequence[str]) -> DataFrame:
    """Add ``probability``: the forest's, averaged over the records that lend a row its missing features.

    ``rows`` has ``features`` (any category or number in missing slots),
    ``missing`` (their slots as bits) and the ``agree`` columns, which name
    the group of ``lenders`` to borrow from and must exist there.
    """
    keys = ("missing", *agree)
    asked = rows.select(*keys).distinct()
    groups = _renamed(lenders, agree)
    passing = F.sum(F.when(F.col("failed").bitwiseAND(F.col("missing")) == 0, F.col("records")).otherwise(0))
    by_leaf = (asked.join(groups, _same(asked, groups, agree)).groupBy(*keys, "leaf")
               .agg((passing / F.sum("records")).alias("lent")))
    lent = stored(by_leaf.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("leaf", "lent")))["lent"].alias("_lent")),
                  "lent-shares")
    shares = nodes.share[nodes.feature < 0]

    def run(features: pa.Array, missing: pa.Array, lent: pa.Array) -> pa.Array:
        own = failed_slots(_matrix(features, width), nodes) & ~np.asarray(missing) == 0
        return pa.array((own.T * _matrix(lent, len(shares))) @ shares / len(nodes.roots))

    lent = _renamed(lent, keys)
    return (rows.join(lent, _same(rows, lent, keys))
            .select(*rows.columns, F.arrow_udf(run, "double")("features", "missing", "_lent").alias("probability")))
