"""Random forests on many merged rows: every tree grows one level with each pass over the rows.

The rows are packed once into blocks of bin numbers, with the bootstrap
samples of all trees, and kept in memory. A pass counts, in each block and
for each tree, the sampled records by node, bin and label; Spark adds the
counts up, and the best split of every node follows from some thousand sums.
Forests that differ only in their bins share the samples: they grow together,
and a node that several of them reach by the same splits is counted once.

The forest is the one that ``forest.classifier`` describes: bootstrap samples
of all records, a random feature subset for each split, Gini impurity. The
result is an MLlib model.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.plans.session import new_work_dir
from propensity.spec import DEFAULT_SPEC, ModelSpec

#: A merged row stands for at most so many records; rows of more are cut into pieces.
MOST_RECORDS = 32
#: Merged rows are counted in blocks of about so many.
BLOCK_ROWS = 100_000

#: A split feature and, as bytes, whether each of its bins goes to the right.
Split = tuple[int, bytes]
#: A node to count: its tree, the splits above it with the side taken, and the features tried there.
Node = tuple[int, tuple[tuple[Split, bool], ...], tuple[int, ...]]


@dataclass(frozen=True)
class Layout:
    """How the features of merged rows are to be read and where they may be split.

    ``cuts`` has, for each slot of bin numbers, the bins after which a split
    may lie; ``sizes`` the number of categories of each categorical slot.
    """

    cuts: Mapping[int, Sequence[int]]
    sizes: Mapping[int, int]
    counts: LevelCounts


def with_nodes(spark: SparkSession, model: RandomForestClassificationModel,
               change: Callable[[DataFrame], DataFrame]) -> RandomForestClassificationModel:
    """A copy of a forest whose table of nodes is replaced by what ``change`` makes of it."""
    path = new_work_dir(spark, "forest")
    model.write().save(path)
    nodes = os.path.join(path, "data")
    # A forest has few nodes; held here, they can take the place of the old ones in the folder just written.
    new = spark.createDataFrame(change(spark.read.parquet(nodes)).toArrow())
    new.coalesce(1).write.mode("overwrite").parquet(nodes)
    return RandomForestClassificationModel.load(path)


def sample_sizes() -> np.ndarray:
    """How often a bootstrap sample holds a row of 0, 1, 2 ... records, for 65,536 equally likely draws each."""
    draws = (np.arange(65_536) + 0.5) / 65_536
    found = [np.zeros(65_536)]
    for records in range(1, MOST_RECORDS + 1):
        chance = np.exp(-records) * np.cumprod(np.concatenate([[1.0], records / np.arange(1, 4 * MOST_RECORDS)]))
        found.append(np.searchsorted(np.cumsum(chance), draws))
    return np.concatenate(found).astype(np.uint8)


@dataclass
class Route:
    """Where sampled records go from one node of a tree: what to count there, and on which side of which splits to go on."""

    counted: list[tuple[int, tuple[int, ...]]] = field(default_factory=list)
    splits: dict[Split, dict[bool, Route]] = field(default_factory=dict)


def routes(nodes: Sequence[Node]) -> dict[int, Route]:
    """For each tree, the way to all of its ``nodes``; ways that begin alike are gone once."""
    found: dict[int, Route] = {}
    for at, (tree, path, features) in enumerate(nodes):
        route = found.setdefault(tree, Route())
        for split, side in path:
            route = route.splits.setdefault(split, {}).setdefault(side, Route())
        route.counted.append((at, features))
    return found


def count_along(route: Route, rows: np.ndarray, times: np.ndarray, codes: np.ndarray, places: np.ndarray, total: np.ndarray) -> None:
    """Add to ``total`` what the sampled ``rows`` of a block hold at the nodes of a route."""
    if route.counted:
        drawn = times[rows]
        for at, features in route.counted:
            for i, feature in enumerate(features):
                total[at, i] += np.bincount(places[feature].take(rows), drawn, total.shape[2])
    for (feature, right), sides in route.splits.items():
        goes = np.frombuffer(right, np.bool_).take(codes[feature].take(rows))
        for side, onward in sides.items():
            count_along(onward, rows.take(np.flatnonzero(goes if side else ~goes)), times, codes, places, total)


class LevelCounts:
    """Counts of sampled records, for all forests that are fitted on the same merged rows.

    ``rows`` have ``label``, ``records`` and ``features``, which are all below
    ``bins``; ``weights`` is what a record of label 0 and of label 1 weighs.
    """

    def __init__(self, rows: DataFrame, width: int, bins: int, weights: tuple[float, float], spec: ModelSpec = DEFAULT_SPEC):
        self.width, self.bins, self.weights = width, bins, np.array(weights)
        self.known: dict[Node, np.ndarray] = {}
        code, trees, seed = np.min_scalar_type(bins - 1), spec.num_trees, spec.seed

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            times_of, held = sample_sizes(), []

            def block() -> pa.RecordBatch:
                parts = [np.concatenate(part, axis=-1).tobytes() for part in zip(*held)]
                held.clear()
                return pa.RecordBatch.from_pydict({k: pa.array([v], pa.binary()) for k, v in zip(("codes", "label", "times"), parts)})

            for batch in batches:
                if batch.num_rows:
                    codes = batch.column(2).flatten().to_numpy().reshape(-1, width).T.astype(code)
                    rng = np.random.Generator(np.random.SFC64([seed, zlib.crc32(codes.tobytes())]))
                    draws = rng.integers(0, 65_536, (trees, batch.num_rows), np.uint16)
                    times = times_of[(batch.column(1).to_numpy().astype(np.intp) << 16) + draws]
                    held.append((codes, batch.column(0).to_numpy().astype(np.uint8), times))
                    if sum(len(label) for _, label, _ in held) >= BLOCK_ROWS:
                        yield block()
            if held:
                yield block()

        self.blocks = (rows.select("label", "records", "features")
                       .mapInArrow(pack, "codes binary, label binary, times binary").persist(StorageLevel.MEMORY_AND_DISK))

    def release(self) -> None:
        self.blocks.unpersist()

    def count(self, nodes: Iterable[Node]) -> None:
        """Make the sampled records of ``nodes`` known, by place in the feature subset, label and bin; all in one pass."""
        new = [node for node in dict.fromkeys(nodes) if node not in self.known]
        if not new:
            return
        width, bins, tried, code = self.width, self.bins, len(new[0][2]), np.min_scalar_type(self.bins - 1)
        ways, shape = routes(new), (len(new), tried, 2 * bins)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for columns in (c for batch in batches for c in zip(*batch.columns)):
                codes, label, drawn = (np.frombuffer(c.as_buffer(), t) for c, t in zip(columns, (code, np.uint8, np.uint8)))
                codes, drawn = codes.reshape(width, -1), drawn.reshape(-1, len(label))
                places = codes + label * np.min_scalar_type(2 * bins).type(bins)
                for tree, way in ways.items():
                    count_along(way, np.flatnonzero(drawn[tree] > 0), drawn[tree].astype(np.float64), codes, places, total)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"place": found, "n": total.ravel()[found].astype(np.int64)})

        sums = self.blocks.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(shape, np.int64)
        total.ravel()[sums["place"].to_numpy()] = sums["n"].to_numpy()
        self.known.update(zip(new, total.reshape(len(new), tried, 2, bins)))


def gini(weights: np.ndarray) -> np.ndarray:
    """Gini impurity for weights by label (first axis); 0 where there are none."""
    total = weights.sum(axis=0)
    return 1.0 - ((weights / np.where(total > 0, total, 1.0)) ** 2).sum(axis=0) - (total <= 0)


def best_split(counts: np.ndarray, features: Sequence[int], layout: Layout) -> tuple[float, int, np.ndarray] | None:
    """Gain, feature and bins on the left of a node's best split; ``counts`` by feature, label and bin."""
    best, weigh = None, layout.counts.weights[:, None]
    for feature, found in zip(features, counts):
        order, ends = np.arange(found.shape[1]), np.array(layout.cuts.get(feature, ()), np.intp)
        if feature in layout.sizes:
            # Ordered by their share of label 1, categories need no other splits than numbers do.
            weights = found * weigh
            total = weights.sum(axis=0)
            order = np.argsort(np.where(total > 0, weights[1] / np.where(total > 0, total, 1.0), np.inf), kind="stable")
            ends = np.arange(layout.sizes[feature] - 1)
        left = np.cumsum(found[:, order], axis=1)[:, ends]
        whole = found.sum(axis=1, keepdims=True)
        right = whole - left
        parted = (left.sum(axis=0) > 0) & (right.sum(axis=0) > 0)
        if not parted.any():
            continue
        share = (left * weigh).sum(axis=0) / (whole * weigh).sum()
        gain = np.where(parted, gini(whole * weigh) - share * gini(left * weigh) - (1 - share) * gini(right * weigh), -1.0)
        at = int(np.argmax(gain))
        if gain[at] > 0 and (best is None or gain[at] > best[0]):
            best = float(gain[at]), int(feature), np.sort(order[:ends[at] + 1])
    return best


def tree_nodes(counts: Mapping[int, np.ndarray], splits: Mapping[int, tuple], layout: Layout) -> list[tuple]:
    """A grown tree as rows of MLlib's node table; splits between leaves of equal prediction are dropped."""
    weights = {i: c * layout.counts.weights for i, c in counts.items()}
    kept = dict(splits)
    for i in sorted(splits, reverse=True):
        children = (2 * i, 2 * i + 1)
        if not any(c in kept for c in children) and len({int(np.argmax(weights[c])) for c in children}) == 1:
            del kept[i]
    rows = []

    def add(i: int) -> int:
        at = len(rows)
        rows.append(None)
        gain, children, split = -1.0, (-1, -1), (-1, [], -1)
        if i in kept:
            gain, feature, left = kept[i]
            children = add(2 * i), add(2 * i + 1)
            size = layout.sizes.get(feature)
            split = (feature, [float(b) for b in left], size) if size else (feature, [float(left[-1]) + 0.5], -1)
        rows[at] = (at, float(np.argmax(weights[i])), float(gini(weights[i])), weights[i].tolist(), int(counts[i].sum()), gain, *children, split)
        return at

    add(1)
    return rows


def grow_trees(layout: Layout, spec: ModelSpec = DEFAULT_SPEC) -> Iterator[list[Node]]:
    """Grow the trees of a forest level by level; returns them as rows of MLlib's node table.

    Yields the nodes of each level, which must be known when it goes on.
    """
    rng, width, bins = np.random.default_rng(spec.seed), layout.counts.width, layout.counts.bins
    tried, trees = int(np.ceil(np.sqrt(width))), range(spec.num_trees)
    # Nodes are numbered from 1; the children of node i are 2i and 2i + 1.
    counts, splits, paths = [{} for _ in trees], [{} for _ in trees], [{1: ()} for _ in trees]
    for level in range(spec.max_depth):
        first = 2 ** level
        subsets = rng.permuted(np.tile(np.arange(width), (spec.num_trees, first, 1)), axis=2)[:, :, :tried]
        # A node of one label only is a leaf.
        wanted = {(tree, i): (tree, path, tuple(subsets[tree, i - first].tolist())) for tree in trees
                  for i, path in paths[tree].items() if i >= first and (level == 0 or counts[tree][i].all())}
        yield list(wanted.values())
        for (tree, i), node in wanted.items():
            found, features = layout.counts.known[node], node[2]
            if level == 0:
                counts[tree][1] = found[0].sum(axis=1)
            split = best_split(found, features, layout) if counts[tree][i].all() else None
            if split:
                splits[tree][i] = split
                counts[tree][2 * i] = found[features.index(split[1])][:, split[2]].sum(axis=1)
                counts[tree][2 * i + 1] = counts[tree][i] - counts[tree][2 * i]
                right = np.ones(bins, np.bool_)
                right[split[2]] = False
                for side in (False, True):
                    paths[tree][2 * i + side] = (*node[1], ((split[1], right.tobytes()), side))
    return [(tree, node) for tree in trees for node in tree_nodes(counts[tree], splits[tree], layout)]


def count_together(layouts: Sequence[Layout], spec: ModelSpec = DEFAULT_SPEC) -> None:
    """Make all counts known that forests on the same rows need, with one pass over the rows for each level."""
    growing = [grow_trees(layout, spec) for layout in layouts]
    while wanted := [nodes for nodes in (next(trees, None) for trees in growing) if nodes is not None]:
        layouts[0].counts.count(node for nodes in wanted for node in nodes)


def grow_forest(layout: Layout, model: RandomForestClassificationModel, spec: ModelSpec = DEFAULT_SPEC) -> RandomForestClassificationModel:
    """Grow the trees of a forest on merged rows; parameters other than the trees are those of ``model``."""
    growing = grow_trees(layout, spec)
    while True:
        try:
            layout.counts.count(next(growing))
        except StopIteration as grown:
            rows = grown.value
            break
    spark = layout.counts.blocks.sparkSession
    return with_nodes(spark, model, lambda old: spark.createDataFrame(rows, old.schema))
