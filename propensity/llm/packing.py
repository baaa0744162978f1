"""Packing of tokenised documents into sequences of fixed length.

Whole windows of a long document become sequences of their own; what remains
of each document is shorter than a window. The rests are packed by their
histogram alone: shallow combinations of two to four lengths that fill a
window exactly are enumerated, a non-negative least-squares fit says how
often to use each, the counts are rounded down, and further exact fits are
taken greedily from what is left. The few rests that still have no partner
are cut into powers of two, which fill windows without a gap when placed in
falling order. A last sequence that is not full ends at a power of two.

The plan depends only on how many documents have each length, so its size is
bounded by the window. Documents find their places by their rank among those
of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shared import buckets_for, running, stored
from propensity.llm.tokens import encode
from propensity.llm.wordhash import text_slices

_SWEEPS = 30


def _combinations(window: int) -> list[tuple[int, ...]]:
    """Shallow ways to fill a window: pairs, one length twice or thrice and its complement, coarse triples."""
    found = {(a, window - a) for a in range(1, window // 2 + 1)}
    found |= {tuple(sorted((a,) * k + (window - k * a,))) for k in (2, 3) for a in range(1, (window - 1) // k + 1)}
    step = max(1, window // 16)
    found |= {tuple(sorted((a, b, window - a - b))) for b in range(step, window, step) for a in range(1, window - b)}
    return sorted(found)


def _repeats(histogram: np.ndarray, combinations: list[tuple[int, ...]]) -> list[float]:
    """Non-negative least squares by coordinate descent: uses of each combination that match the histogram."""
    rest = histogram.astype(float).tolist()
    uses = [0.0] * len(combinations)
    norms = [sum(c.count(a) for a in c) for c in combinations]
    for _ in range(_SWEEPS):
        for k, lengths in enumerate(combinations):
            gain = 0.0
            for a in lengths:
                gain += rest[a]
            step = max(gain / norms[k], -uses[k])
            if step:
                uses[k] += step
                for a in lengths:
                    rest[a] -= step
    return uses


@dataclass
class Plan:
    """Where the documents of each length go, by their rank among them."""

    keys: np.ndarray  # length << 40 | first rank, ascending
    sequence: np.ndarray  # sequence of the first rank; later ranks follow one by one
    offset: np.ndarray  # place in the sequence
    placed: np.ndarray  # ranks from here on are cut into powers of two
    part_base: np.ndarray  # [length, bit]: place of the first cut document's part in the stream of parts
    part_start: int  # first sequence of the stream of parts
    part_total: int
    full_start: np.ndarray  # first sequence of the whole windows of documents with each rest length


def plan_packing(counts: np.ndarray, fulls: np.ndarray, window: int) -> Plan:
    """Plan from the number of documents with each rest length and their number of whole windows."""
    left = counts.copy()
    left[0] = 0
    used = np.zeros(window, dtype=np.int64)
    next_sequence = int(fulls.sum())
    rows: list[tuple[int, int, int]] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        nonlocal next_sequence
        at = 0
        for a in lengths:
            rows.append(((a << 40) | int(used[a]), next_sequence, at))
            used[a] += times
            left[a] -= times
            at += a
        next_sequence += times

    combinations = _combinations(window)
    for lengths, times in zip(combinations, _repeats(left, combinations)):
        times = min([int(times), *(int(left[a]) // lengths.count(a) for a in set(lengths))])
        if times:
            take(lengths, times)
    for a in range(window - 1, 0, -1):
        while left[a]:
            b = np.arange(1, window - a)
            c = window - a - b
            fits = (left[b] > (b == a)) & (left[c] > (c == a).astype(int) + (b == c))
            if left[window - a] > (2 * a == window):
                lengths = (a, window - a)
            elif fits.any():
                k = int(np.argmax(fits))
                lengths = (a, int(b[k]), int(c[k]))
            else:
                break
            take(lengths, min(int(left[x]) // lengths.count(x) for x in lengths))
    bits = window.bit_length() - 1
    base = np.zeros((window, bits), dtype=np.int64)
    at = 0
    for bit in range(bits - 1, -1, -1):
        has = (np.arange(window) >> bit) & 1
        number = np.cumsum(left * has) - left * has
        base[:, bit] = at + number * (1 << bit)
        at += int((left * has).sum()) << bit
    rows.sort()
    keys, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*rows)) if rows else (np.empty(0, np.int64),) * 3
    return Plan(keys, sequence, offset, used, base, next_sequence, at, np.cumsum(fulls) - fulls)


def _part_place(plan: Plan, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of a place in the stream of parts; its last window is cut at powers of two."""
    sequence, offset = plan.part_start + at // window, at % window
    tail, start, extra = plan.part_total % window, 0, 0
    last = at // window == plan.part_total // window
    for bit in range(window.bit_length() - 2, -1, -1):
        if tail >> bit & 1:
            here = last & (at % window >= start)
            sequence = np.where(here, plan.part_start + plan.part_total // window + extra, sequence)
            offset = np.where(here, at % window - start, offset)
            start, extra = start + (1 << bit), extra + 1
    return sequence, offset


def _measure(path: str, window: int, end_id: int, special: Mapping[str, int] | None):
    """Per text: tokens, and checksums of whole windows, of the rest, and of the rest's powers of two."""
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            ids, offsets = encode(part.column("text"), path, special)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                data = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                rest = len(data) % window
                cut = len(data) - rest
                parts = []
                for bit in range(window.bit_length() - 2, -1, -1):
                    if rest >> bit & 1:
                        parts.append(zlib.crc32(data[cut : cut + (1 << bit)]))
                        cut += 1 << bit
                cut = len(data) - rest
                out.append({"tokens": len(data), "parts": parts, "rest": zlib.crc32(data[cut:]),
                            "full": [zlib.crc32(data[k : k + window]) for k in range(0, cut, window)]})
        return pa.array(out, pa.struct([("tokens", pa.int64()), ("full", pa.list_(pa.int64())),
                                        ("rest", pa.int64()), ("parts", pa.list_(pa.int64()))]))
    return F.arrow_udf(run, "tokens bigint, full array<bigint>, rest bigint, parts array<bigint>")


def _place(plan: Plan, window: int):
    """Turn ranked documents into their pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rank, before = (np.asarray(batch.column(c), dtype=np.int64) for c in ("tokens", "rank", "before"))
            length = tokens % window
            pieces = []  # document, start, length, checksum, sequence, offset

            full = batch.column("full")
            doc = np.repeat(np.arange(len(tokens)), tokens // window)
            step = np.arange(len(doc)) - np.repeat(np.cumsum(tokens // window) - tokens // window, tokens // window)
            pieces.append((doc, step * window, np.full(len(doc), window), np.asarray(full.flatten(), dtype=np.int64),
                           plan.full_start[length[doc]] + before[doc] + step, np.zeros(len(doc), np.int64)))

            doc = np.flatnonzero((length > 0) & (rank < plan.placed[length]))
            at = np.searchsorted(plan.keys, (length[doc] << 40) | rank[doc], side="right") - 1
            pieces.append((doc, tokens[doc] - length[doc], length[doc],
                           np.asarray(batch.column("rest"), dtype=np.int64)[doc],
                           plan.sequence[at] + rank[doc] - (plan.keys[at] & ((1 << 40) - 1)), plan.offset[at]))

            cut = np.flatnonzero((length > 0) & (rank >= plan.placed[length]))
            parts = batch.column("parts").take(pa.array(cut)).flatten()
            bits = np.arange(window.bit_length() - 2, -1, -1)
            row, column = np.nonzero((length[cut][:, None] >> bits) & 1)
            doc, bit = cut[row], bits[column]
            place = plan.part_base[length[doc], bit] + ((rank[doc] - plan.placed[length[doc]]) << bit)
            higher = (length[doc] >> (bit + 1)) << (bit + 1)
            pieces.append((doc, tokens[doc] - length[doc] + higher, np.int64(1) << bit,
                           np.asarray(parts, dtype=np.int64), *_part_place(plan, place, window)))

            doc, start, size, crc, sequence, offset = (np.concatenate(x) for x in zip(*pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(doc)), *(pa.array(x.astype(np.int64)) for x in (
                    start, size, crc, tokens[doc], sequence, offset))],
                names=["_key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, ranks_file: str, window: int = 2048, end_id: int = 1, key: str = "doc_id",
         text: str = "text", special: Mapping[str, int] | None = None) -> DataFrame:
    """Assign every token of every document to a place in a sequence of ``window`` tokens.

    ``window`` is a power of two. A document is its byte-level BPE ids
    (``ranks_file``) and then ``end_id``; null and empty texts are that id
    alone; strings in ``special`` have the ids given there. Repeated rows are
    packed one by one. Returns one row per piece: the key, ``start`` and ``length`` in
    the document, ``ids_crc32`` of the ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and the ``offset`` there. Sequences are
    full, except at most one for each smaller power of two.
    """
    measured = stored(
        docs.select(F.col(key).alias("_key"), _measure(ranks_file, window, end_id, special)(F.col(text)).alias("_m"))
        .select("_key", "_m.*"), "token-counts")
    length = F.col("tokens") % window
    summary = measured.groupBy(length.alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.floor(F.col("tokens") / window)).alias("fulls")).collect()
    counts, fulls = np.zeros(window, dtype=np.int64), np.zeros(window, dtype=np.int64)
    for r in summary:
        counts[r["length"]], fulls[r["length"]] = r["n"], r["fulls"]
    plan = plan_packing(counts, fulls, window)
    bucket = F.pmod(F.xxhash64("_key", "rest"), F.lit(buckets_for(int(counts.sum()))))
    ranked = running(measured.withColumn("_length", length), ["_length"], bucket, [F.col("_key"), F.col("rest")],
                     {"rank": F.lit(1), "before": F.floor(F.col("tokens") / window)}).drop("_length")
    kind = docs.schema[key].dataType.simpleString()
    placed = ranked.mapInArrow(_place(plan, window), f"_key {kind}, start bigint, length bigint, "
                               "ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
    return placed.withColumnRenamed("_key", key)
