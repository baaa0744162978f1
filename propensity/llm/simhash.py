"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint is one bit per position: whether over half of the document's
shingle hashes have it set. Distinct fingerprints are cut into shards by a
vantage-point tree: each node keeps the fingerprints within a Hamming radius
of its vantage point on one side and the rest on the other. Two fingerprints
within ``max_bits`` differ by at most that much in their distance to any
vantage point, so only those in the shell just inside a radius must also be
looked up on the far side. Within a shard the same rule splits on until
blocks are small enough to compare outright. No link is missed.

The tree's vantage points come from a bounded sample (``SAMPLE``
fingerprints); they decide how evenly shards are filled, never the result.
Shards that are still too large for a task are halved by further vantage
points, all at once, until none is left, so their number grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.components import connected_components
from propensity.llm.shared import stored
from propensity.llm.wordhash import joined_words, split_words, text_slices

#: Fingerprints sampled for the shard tree, its most leaves, and the usual size of a shard.
SAMPLE, TREE_SHARDS, SHARD_ROWS = 65_536, 4_096, 16_384
#: Shards with more rows than this (some 10 MB) are halved again, by a vantage point from a sample of each.
LARGE_SHARD, SHARD_SAMPLE = 1_048_576, 4_096
#: Blocks of at most this many fingerprints are compared outright.
BLOCK = 512
_SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of each text: bit b is set if over half of the shingles' XXH64 values have it set."""
    words = split_words(texts)
    words.data = _LOWER[words.data]
    data, starts, ends = joined_words(words, np.ones(len(words.starts), dtype=bool))
    view = memoryview(data)
    n_words = np.diff(words.bounds)
    out = np.zeros(len(n_words), dtype=np.uint64)
    shingles = np.where(n_words > 0, np.maximum(1, n_words - shingle_words + 1), 0)
    filled = np.flatnonzero(shingles)
    if not len(filled):
        return out
    doc = np.repeat(np.arange(len(n_words)), shingles)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first = words.bounds[doc] + place
    last = first + np.minimum(shingle_words, n_words[doc]) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(view[a:b], _SEED)
                          for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(doc))
    counts = np.zeros((len(filled), 64), dtype=np.int64)
    cuts = np.searchsorted(doc, filled)
    step = 1 << 16
    for at in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[at : at + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        low = np.searchsorted(cuts, at, side="right") - 1
        high = np.searchsorted(cuts, at + len(bits))
        counts[low:high] += np.add.reduceat(bits, np.maximum(cuts[low:high] - at, 0), axis=0, dtype=np.int64)
    over = counts * 2 > shingles[filled][:, None]
    out[filled] = np.packbits(over, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _fingerprint_column(shingle_words: int):
    def run(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(part.column("text"), shingle_words)
                 for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]))]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64))
    return F.arrow_udf(run, "bigint")


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """Choose a vantage point and radius that leave the least comparing; None if nothing is gained."""
    best = None
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        distance = np.bitwise_count(points ^ vantage)
        inside = np.cumsum(np.bincount(distance, minlength=65)).astype(np.float64)
        shell = inside - np.concatenate([np.zeros(max_bits), inside[:-max_bits]]) if max_bits else 0 * inside
        outside = len(points) - inside
        work = inside * inside + outside * (outside + shell)
        radius = int(np.argmin(work))
        if best is None or work[radius] < best[0]:
            best = work[radius], vantage, radius, distance
    return best[1:] if best and best[0] < 0.9 * len(points) ** 2 else None


@dataclass
class Node:
    """A tree node; leaves have a shard number and no vantage point."""

    shard: int = -1
    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None


def build_tree(sample: np.ndarray, shards: int, max_bits: int) -> Node:
    """Split the sample until each leaf holds about its share."""
    leaves = 0

    def grow(points: np.ndarray) -> Node:
        nonlocal leaves
        found = _split(points, max_bits) if len(points) * shards > 1.5 * len(sample) and len(points) > 1 else None
        if found is None:
            leaves += 1
            return Node(shard=leaves - 1)
        vantage, radius, distance = found
        return Node(-1, vantage, radius, grow(points[distance <= radius]), grow(points[distance > radius]))

    return grow(sample)


def _route(tree: Node, max_bits: int):
    """Send each fingerprint to its own shard, and as a visitor to those its neighbours may lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column("print")).view(np.uint64)
            stack = [(tree, points, np.ones(len(points), dtype=bool))]
            while stack:
                node, these, home = stack.pop()
                if node.inside is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(these), node.shard, np.int64)), pa.array(these.view(np.int64)),
                         pa.array(home)], names=["shard", "print", "home"])
                    continue
                distance = np.bitwise_count(these ^ node.vantage)
                inner = distance <= node.radius
                # A visitor looks for neighbours on both sides of later radii, as does a resident outward.
                near = inner | (~home & (distance <= node.radius + max_bits))
                far = ~inner | (distance > node.radius - max_bits)
                stack += [(node.inside, these[near], (home & inner)[near]),
                          (node.outside, these[far], (home & ~inner)[far])]
    return run


def _halving(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        found = _split(np.sort(np.asarray(table.column("print")).view(np.uint64)), max_bits)
        rows = [] if found is None else [{"shard": table.column("shard")[0].as_py(), "radius": found[1],
                                          "vantage": int(np.uint64(found[0]).view(np.int64))}]
        return pa.Table.from_pylist(rows, pa.schema({"shard": pa.int64(), "vantage": pa.int64(), "radius": pa.int32()}))
    return run


def halve_large_shards(routed: DataFrame, max_bits: int, large: int = LARGE_SHARD) -> DataFrame:
    """Halve shards of over ``large`` rows by further vantage points until none is left.

    ``routed`` has the columns shard, print and home. Each pass doubles all
    shard numbers, so those of the halves are free. A shard stays whole only
    if no vantage point saves any comparing, as when all its fingerprints
    lie within a few bits of each other.
    """
    while True:
        sizes = routed.groupBy("shard").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > large)
        sample = routed.join(sizes, "shard").filter(F.pmod(F.xxhash64("print"), F.col("rows")) < SHARD_SAMPLE)
        halving = stored(sample.select("shard", "print").groupBy("shard")
                         .applyInArrow(_halving(max_bits), "shard bigint, vantage bigint, radius int"), "halving")
        if halving.isEmpty():
            return routed
        distance, radius, home = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage"))), F.col("radius"), F.col("home")
        inner = distance <= radius
        near = inner | (~home & (distance <= radius + max_bits))
        far = ~inner | (distance > radius - max_bits)
        half = lambda side, own, number: F.when(side, F.struct((F.col("shard") * 2 + number).alias("shard"), "print",
                                                               own.alias("home")))
        whole = radius.isNull()
        halves = F.array(half(whole | near, home & (whole | inner), 0), half(~whole & far, home & ~inner, 1))
        routed = stored(routed.join(halving, "shard", "left").select(F.explode(halves).alias("half"))
                        .filter("half is not null").select("half.*"), "shards")


class _Forest:
    """Union-find over array positions, updated with whole arrays of pairs."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while True:
            higher = self.parent[up]
            if np.array_equal(higher, up):
                self.parent[at] = up
                return up
            up = higher

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_shard(points: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of a shard's fingerprints within ``max_bits``: (child, parent) pairs.

    Residents are searched; residents and visitors search. The links form a
    forest, so a cluster of any density gives one link per member.
    """
    forest = _Forest(len(points))
    stack = [(np.flatnonzero(home), np.arange(len(points)))]
    while stack:
        own, asking = stack.pop()
        if not len(own) or not len(asking):
            continue
        found = None if len(own) <= BLOCK else _split(points[own], max_bits)
        if found is None:
            for at in range(0, len(own), BLOCK):
                some = own[at : at + BLOCK]
                for to in range(0, len(asking), 8 * BLOCK):
                    others = asking[to : to + 8 * BLOCK]
                    i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[others]) <= max_bits)
                    forest.join(some[i], others[j])
            continue
        vantage, radius, distance = found
        gap = np.bitwise_count(points[asking] ^ vantage).astype(np.int64)
        resident = np.isin(asking, own, assume_unique=True)
        stack += [(own[distance <= radius], asking[np.where(resident, gap <= radius, gap <= radius + max_bits)]),
                  (own[distance > radius], asking[gap > radius - max_bits])]
    roots = forest.roots(np.arange(len(points)))
    child = np.flatnonzero(roots != np.arange(len(points)))
    return points[child], points[roots[child]]


def _link(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        child, parent = link_shard(np.asarray(table.column("print")).view(np.uint64),
                                   np.asarray(table.column("home")), max_bits)
        return pa.table({"a": child.view(np.int64), "b": parent.view(np.int64)})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: the key, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest key in the group. Texts are
    compared in ASCII lower case. Fewer words than a shingle make one
    shingle; texts without words, null ones included, have fingerprint zero
    and are linked like any other.
    """
    prints = stored(docs.select(F.col(key).alias("_key"), _fingerprint_column(shingle_words)(F.col(text)).alias("print")),
                    "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("_key").alias("first_key")), "distinct-fingerprints")
    total = distinct.count()
    sample = distinct.filter(F.pmod(F.xxhash64("print"), F.lit(max(1, total))) < SAMPLE).select("print")
    points = np.array([r[0] for r in sample.collect()], dtype=np.int64).view(np.uint64)
    tree = build_tree(np.sort(points), min(TREE_SHARDS, -(-total // SHARD_ROWS)), max_bits)
    routed = stored(distinct.select("print").mapInArrow(_route(tree, max_bits), "shard bigint, print bigint, home boolean"),
                    "shards")
    links = (halve_large_shards(routed, max_bits).groupBy("shard")
             .applyInArrow(_link(max_bits), "a bigint, b bigint"))
    groups = connected_components(links).join(distinct.withColumnRenamed("print", "node"), "node")
    lowest = groups.groupBy("root").agg(F.min("first_key").alias("lowest"))
    named = groups.join(lowest, "root").select(F.col("node").alias("print"), "lowest")
    # Stored, so that the copies of a frequent fingerprint can be joined by several tasks.
    found = stored(distinct.join(named, "print", "left")
                   .select("print", F.coalesce("lowest", "first_key").alias("component_id")), "components")
    return (prints.join(found, "print")
            .select(F.col("_key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
