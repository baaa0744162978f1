"""Shards of near-equal size that keep equal texts together.

Rows with equal texts form an atomic group; groups are ordered by a hash of
the text and each shard takes a contiguous run of them. The shards' capacity
is the smallest for which cutting greedily needs no more shards than asked
for, found by binary search. A group larger than an even share of the rest
gets a shard of its own, so the others still come out even.

The greedy check needs running sizes only where a cut can fall. The search
therefore starts from sums over hash ranges, which bound the capacity from
both sides, and asks for finer sums just around the possible cuts until both
bounds meet. Each request returns a bounded number of sums, however many
groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.shared import buckets_for, running, stored

#: The first sums cover 2**_FIRST_BITS hash ranges; each request splits ranges into 2**_MORE_BITS.
_FIRST_BITS, _MORE_BITS = 12, 4


@dataclass(frozen=True)
class Range:
    """Groups whose hash starts with the same bits: lowest hash, bytes, largest group, groups."""

    low: int
    size: int
    largest: int
    groups: int


def _smallest(low: int, high: int, fits) -> int:
    """The smallest capacity in [low, high] that fits; high is known to."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def greedy_cuts(edges: list[int], capacity: int, shards: int) -> list[int] | None:
    """Indexes where shards start if each takes what fits; None if that needs more than ``shards``.

    ``edges`` are running sizes from 0 on; items are never split.
    """
    cuts, at = [], 0
    while at < len(edges) - 1:
        cuts.append(at)
        to = bisect_right(edges, edges[at] + capacity) - 1
        if to == at or len(cuts) > shards:
            return None
        at = to
    return cuts


def _step(ranges: list[Range], edges: list[int], at: int, capacity: int, late: bool) -> int:
    """The latest, or else the earliest, byte at which a shard that starts at ``at`` can end."""
    to = at + capacity
    if to >= edges[-1]:
        return edges[-1]
    k = bisect_right(edges, to) - 1
    if ranges[k].groups == 1:
        return edges[k]
    return to if late else max(edges[k], to - ranges[k].largest + 1)


def _bounds(ranges: list[Range], edges: list[int], shards: int) -> tuple[int, int]:
    """The smallest capacity if ranges could be cut anywhere, and if they could not be cut."""
    total, largest = edges[-1], max(r.largest for r in ranges)

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = _step(ranges, edges, at, capacity, late=True)
        return at >= total

    low = _smallest(max(largest, -(-total // shards)), total, fits)
    return low, _smallest(low, total, lambda c: greedy_cuts(edges, c, shards) is not None)


def _open_runs(ranges: list[Range], edges: list[int], low: int, high: int, shards: int) -> list[tuple[int, int]]:
    """Runs of ranges (first, last) in which cuts may fall for a capacity from low to high; at most one a shard."""
    runs: list[tuple[int, int]] = []
    early = late = 0
    for _ in range(shards):
        early, late = _step(ranges, edges, early, low, False), _step(ranges, edges, late, high, True)
        first, last = bisect_right(edges, early) - 1, min(bisect_right(edges, late), len(ranges)) - 1
        if runs and first <= runs[-1][1] + 1:
            first, last = runs[-1][0], max(last, runs.pop()[1])
        if first <= last:
            runs.append((first, last))
    return runs


def _summed(groups: DataFrame, bits: int) -> list[Range]:
    """Sum groups over hash ranges of ``bits`` leading bits."""
    prefix = F.shiftright("hash", 64 - bits)
    rows = (groups.groupBy(prefix.alias("prefix"))
            .agg(F.sum("size").alias("size"), F.max("size").alias("largest"), F.count(F.lit(1)).alias("groups")).collect())
    return [Range(r["prefix"] << (64 - bits), r["size"], r["largest"], r["groups"]) for r in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Lowest hash of each shard in the partition whose largest shard is smallest."""
    bits = _FIRST_BITS
    ranges = sorted(_summed(groups, bits), key=lambda r: r.low)
    while ranges:
        edges = [0, *accumulate(r.size for r in ranges)]
        low, high = _bounds(ranges, edges, shards)
        if low == high:
            return [ranges[k].low for k in greedy_cuts(edges, high, shards)]
        runs = _open_runs(ranges, edges, low, high, shards)
        inside, split = F.lit(False), set()
        for first, last in runs:
            stop = ranges[last + 1].low if last + 1 < len(ranges) else 1 << 63
            inside = inside | F.col("hash").between(ranges[first].low, stop - 1)
            split.update(range(first, last + 1))
        bits = min(64, bits + _MORE_BITS)
        ranges = sorted([r for k, r in enumerate(ranges) if k not in split] + _summed(groups.filter(inside), bits),
                        key=lambda r: r.low)
    return []


def _shard_of(starts: list[int], own: dict[int, int]) -> Column:
    """Shard number of a hash: a group's own shard, or the run of hashes it lies in."""
    shard = F.lit(len(own) - 1)
    for start in starts:
        shard = shard + (F.col("hash") >= start).cast("int")
    for value, number in own.items():
        shard = F.when(F.col("hash") == value, number).otherwise(shard)
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes, equal texts together.

    A row's ``size`` is its text's UTF-8 bytes plus ``overhead``; null texts
    count and group as empty ones. Returns the key, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, which numbers a shard's rows from 0 without gaps.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("_key"), (F.octet_length(value) + overhead).cast("bigint").alias("size"),
                              F.crc32(value).alias("text_crc32"), F.xxhash64(value).alias("hash")), "sized-rows")
    groups = stored(rows.groupBy("hash").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")), "text-groups")
    total, count = groups.agg(F.sum("size"), F.sum("n")).first()
    own: dict[int, int] = {}
    for r in groups.orderBy(F.desc("size"), "hash").limit(shards - 1).collect():
        if r["size"] * (shards - len(own)) <= total:
            break
        own[r["hash"]] = len(own)
        total -= r["size"]
    others = groups.filter(~F.col("hash").isin(list(own))) if own else groups
    placed = rows.withColumn("shard", _shard_of(shard_starts(others, shards - len(own)), own))
    bucket = F.pmod(F.xxhash64("_key", "text_crc32"), F.lit(buckets_for((count or 0) // shards)))
    return (running(placed, ["shard"], bucket, [F.col("_key"), F.col("hash")], {"slot": F.lit(1)})
            .select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot"))
