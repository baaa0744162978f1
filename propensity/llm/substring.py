"""Removal of passages that occur more than once, across documents or within one.

Seed and extend. The seeds are winnowed anchors: of all short word runs in a
window of ``min_words`` words, the one with the smallest hash stands for the
window, so equal windows always share their anchor. Neighbouring windows
with one anchor form a span. Documents meet on anchors that occur again:

* A span that occurs again word for word is a repeat as a whole; this covers
  copies of any number with one row per distinct span.
* Any other span on a repeated anchor, or one that repeats itself, is extended to both sides word by word:
  each of its windows is compared with those of the other distinct spans.

Joined windows give the maximal repeats. A group of copies is never paired
with itself, so the work follows the text and not the square of a group.
Windows are compared by 64-bit hashes: among n distinct windows about
n * n / 2**65 chance matches are expected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.shared import stored
from propensity.llm.wordhash import (Words, joined_words, mix, split_words, text_slices, whole_windows,
                                     window_hashes, word_hashes)

#: Words of an anchor. Shorter anchors are fewer but match by chance more often.
ANCHOR_WORDS = 8
_RANGES = "array<struct<first:int,windows:int,stays:boolean>>"


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` values, by doubling the run length."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _spans(words: Words, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Spans of neighbouring windows with one anchor: (anchor, content, first window, windows, looped).

    A looped span holds one of its own windows twice, as repetitive text does.
    """
    hashes = word_hashes(words)
    whole = whole_windows(words.bounds, min_words, len(hashes))
    if not whole.any():
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    anchors = _smallest(window_hashes(hashes, anchor_words), min_words - anchor_words + 1)
    content = window_hashes(hashes, min_words)
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1])
    first = np.flatnonzero(new)
    counts = np.concatenate([[0], np.cumsum(whole)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(whole, content, np.uint64(0)))])
    after = np.append(first[1:], len(whole))
    windows = counts[after] - counts[first]
    looped = np.zeros(len(first), dtype=bool)
    ordered = np.sort(content[whole])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        at = np.flatnonzero(whole & np.isin(content, twice))
        span = np.searchsorted(first, at, side="right") - 1
        order = np.lexsort((content[at], span))
        at, span = content[at][order], span[order]
        looped[span[1:][(at[1:] == at[:-1]) & (span[1:] == span[:-1])]] = True
    return anchors[first], mix(sums[after] - sums[first] + windows.astype(np.uint64)), first, windows, looped


def _typed(docs: DataFrame, columns: list[str]) -> str:
    return "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in columns)


def _find_spans(min_words: int, anchor_words: int, row: list[str]):
    """Emit the spans of every document with its columns ``row``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                anchor, content, first, windows, looped = _spans(words, min_words, anchor_words)
                doc = np.searchsorted(words.bounds, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array((first - words.bounds[doc]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                    pa.array(looped), *[part.column(c).take(pa.array(doc)) for c in row],
                ], names=["anchor", "content", "first", "windows", "looped", *row])
    return run


def _flat_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Flatten a column of range lists: (row of each range, first, windows, all fields)."""
    sizes = pc.fill_null(pc.list_value_length(ranges), 0)
    flat = pc.list_flatten(ranges)
    return (np.repeat(np.arange(len(ranges)), np.asarray(sizes)), np.asarray(flat.field("first"), dtype=np.int64),
            np.asarray(flat.field("windows"), dtype=np.int64), flat)


def _extend(min_words: int, row: list[str]):
    """Emit every window of the spans that need comparing word by word, with the document's columns ``row``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.filter(pc.is_valid(batch.column("spans")))):
                words = split_words(part.column("text"))
                content = window_hashes(word_hashes(words), min_words)
                doc, first, windows, flat = _flat_ranges(part.column("spans"))
                each = np.repeat(np.arange(len(doc)), windows)
                step = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = first[each] + step
                yield pa.RecordBatch.from_arrays([
                    pa.array(content[words.bounds[doc[each]] + at].view(np.int64)), pa.array(at.astype(np.int32)),
                    flat.field("alone").take(pa.array(each)), *[part.column(c).take(pa.array(doc[each])) for c in row],
                ], names=["window", "first", "alone", *row])
    return run


def find_repeats(docs: DataFrame, min_words: int = 35, anchor_words: int = ANCHOR_WORDS,
                 keep_first: bool = False) -> DataFrame:
    """Word ranges of ``docs(_row, text)`` that occur elsewhere, one row per document that has any.

    Returns ``_row`` and ``ranges``, each range naming its first window, its
    number of windows of ``min_words`` words and whether it ``stays``. With
    ``keep_first`` the first occurrence of every repeated window stays: the
    one with the smallest ``_order``, a further column of ``docs``, then
    ``_row``, then position. Nulls come last.
    """
    row = ["_row", "_order"] if keep_first else ["_row"]
    spans = docs.mapInArrow(_find_spans(min_words, anchor_words, row),
                            "anchor bigint, content bigint, first int, windows int, looped boolean" + _typed(docs, row))
    lowest = [F.min("_order").alias("lowest")] if keep_first else []
    distinct = spans.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("anchor").alias("anchor"), F.min("_row").alias("speaker"),
        F.max("looped").alias("looped"), *lowest)
    shared = (distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum("copies").alias("total"),
                                              F.max("looped").alias("any_looped"))
              .filter("total > 1 or any_looped").select("anchor", "contents"))
    compare = (F.col("contents") > 1) | F.col("looped")
    repeated = stored(distinct.join(shared, "anchor").select(
        "content", "copies", "speaker", compare.alias("compare"), *(["lowest"] if keep_first else [])), "repeated-spans")
    # A span with copies is repeated as a whole; one of them also speaks for all when others are extended.
    whole, alone = F.col("copies") > 1, F.col("copies") == 1
    speaker = F.col("_row") == F.col("speaker")
    if keep_first:
        speaker = F.when(F.col("lowest").isNull(), speaker).otherwise(F.col("_order").eqNullSafe(F.col("lowest")))
    speaks = F.col("compare") & (alone | speaker)
    place = F.struct("first", "windows", F.lit(False).alias("stays"))
    leads = F.when(whole & ~F.col("compare") & speaker, F.struct("content", "first", "windows"))
    found = stored(
        spans.join(repeated, "content").filter(whole | speaks).groupBy("_row")
        .agg(F.collect_list(F.when(whole, place)).alias("whole"),
             F.collect_list(F.when(speaks, F.struct("first", "windows", alone.alias("alone")))).alias("spans"),
             *([F.collect_list(leads).alias("leads")] if keep_first else [])),
        "spans-by-document")
    to_extend = found.filter(F.size("spans") > 0).select("_row", "spans")
    windows = docs.join(to_extend, "_row", "left").mapInArrow(
        _extend(min_words, row), "window bigint, first int, alone boolean" + _typed(docs, row))
    if keep_first:
        here = F.struct(F.col("_order").isNull().alias("unordered"), "_order", "_row", "first")
        again = (windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("alone").alias("all_alone"),
                                               F.min(here).alias("earliest"))
                 .filter("n > 1 or not all_alone").select("window", "earliest.*")
                 .select("window", F.col("_row").alias("first_row"), F.col("first").alias("first_place")))
        stays = (F.col("_row") == F.col("first_row")) & (F.col("first") == F.col("first_place"))
        # Copies of whole spans are known to be repeated; of their windows only those that stay are news.
        extended = windows.join(again, "window").withColumn("stays", stays).filter("alone or stays")
    else:
        # Stored, so that a passage with very many copies can be split over several tasks of the join.
        again = stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window"), "repeated-windows")
        extended = windows.filter("alone").join(again, "window").withColumn("stays", F.lit(False))
    extended = extended.select("_row", F.array(F.struct("first", F.lit(1).alias("windows"), "stays")).alias("ranges"))
    if keep_first:
        # Spans that were not extended stay as a whole where they come first.
        leading = (found.select("_row", F.explode("leads").alias("lead")).groupBy("lead.content")
                   .agg(F.min(F.struct("_row", "lead.first", "lead.windows")).alias("lead")))
        extended = extended.unionByName(leading.select(
            "lead._row", F.array(F.struct("lead.first", "lead.windows", F.lit(True).alias("stays"))).alias("ranges")))
    return (found.filter(F.size("whole") > 0).select("_row", F.col("whole").alias("ranges")).unionByName(extended)
            .groupBy("_row").agg(F.flatten(F.collect_list("ranges")).cast(_RANGES).alias("ranges")))


def _removed(words: Words, ranges: pa.Array, min_words: int) -> np.ndarray:
    """Mark the words that lie in a repeated window and in none that stays."""
    doc, first, windows, flat = _flat_ranges(ranges)
    at, stays = words.bounds[doc] + first, np.asarray(flat.field("stays"), dtype=bool)

    def covered(at: np.ndarray, windows: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + windows + min_words - 1, -1)
        return np.cumsum(edges[:-1]) > 0

    return covered(at, windows) & ~covered(at[stays], windows[stays])


def _remover(min_words: int, result):
    """A column function over (text, ranges) that calls ``result`` with each slice's kept words."""
    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts, ranges], names=["text", "ranges"])):
            words = split_words(part.column("text"))
            gone = _removed(words, part.column("ranges"), min_words)
            data, _, ends = joined_words(words, ~gone)
            n_gone = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            removed, offsets = np.diff(n_gone), np.concatenate([[0], ends + 1])[words.bounds - n_gone]
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array([result(data[a : max(a, b - 1)]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())],
                names=["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out) if out else pa.array([], _RESULT)
    return run


_RESULT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _as_text(data: np.ndarray) -> str:
    return data.tobytes().decode("utf-8", "replace")


def _as_sha256(data: np.ndarray) -> str:
    import hashlib

    return hashlib.sha256(data).hexdigest()


def remove_repeats(docs: DataFrame, min_words: int = 35, digest: bool = False, key: str = "doc_id",
                   text: str = "text", out: str = "repeats", keep_first: bool = False) -> DataFrame:
    """Remove every word that lies in a window of ``min_words`` words occurring elsewhere too.

    Adds the struct ``out`` with ``n_words``, ``n_removed`` and ``kept``: the
    words that stay, joined by single spaces, or their SHA-256 with
    ``digest``. All occurrences of a passage go, the first included, and
    windows are judged on the text as given. Null and empty texts have no
    words and keep none. Rows equal in key and text are occurrences of each
    other. Other columns pass through; ``out`` replaces one of that name.

    With ``keep_first`` one occurrence of every repeated window stays whole,
    the one with the smallest key, then position; null keys come last. Rows
    equal in key and text then count as one document and keep the same words.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    order = [F.col(key).alias("_order")] if keep_first else []
    ranges = find_repeats(docs.select(row.alias("_row"), F.col(text).alias("text"), *order), min_words,
                          keep_first=keep_first)
    packed = docs.select(row.alias("_row"), F.col(text).alias("text"),
                         F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("_rest"))
    # Not deterministic, so that Spark does not copy the function into both a filter and a projection.
    remove = F.arrow_udf(_remover(min_words, _as_sha256 if digest else _as_text),
                         "n_words bigint, n_removed bigint, kept string").asNondeterministic()
    done = packed.join(ranges, "_row", "left").withColumn("_out", remove("text", "ranges"))
    return done.select(*[(F.col("text") if c == text else F.col("_rest").getField(c)).alias(c)
                         for c in docs.columns if c != out], F.col("_out").alias(out))
