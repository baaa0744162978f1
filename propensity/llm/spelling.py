"""Spelling variants: words one edit apart, found with PartEnum signatures.

One inserted, deleted or replaced letter leaves the first or the last half of
a word as it is. The letters of the rest, each numbered by its occurrence
(``e1``, ``e2``), are a binary vector in which the edit changes at most two
components: two for a replaced letter, else one. The components are dealt into
``PARTS`` parts, so the vectors of near words agree in all parts but as many.
A signature is a half and the content of all parts but those; near words share
at least one. Signatures are joined on equality and every pair is verified
letter by letter.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.wordhash import mix, text_slices
from propensity.plans.session import stored

LETTERS = "A-Za-zÀ-ÿ"
_RUNS = re.compile(f"[{LETTERS}]+")
#: Parts of a letter vector.
PARTS = 4
#: A word is compared with words of its length, with longer ones and with shorter ones.
EQUAL, SHORTER, LONGER = range(3)
#: Words that a task counts before it hands the counts on.
COUNTED_WORDS = 500_000
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(word: str) -> str:
    """The word with A-Z, and no other letters, in lower case."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        lowered: Counter[str] = Counter()
        for word, n in counts.items():
            lowered[lower_ascii(word)] += n
        return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()), pa.array(lowered.values(), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for part in text_slices(batch):
            for text in part.column("text").to_pylist():
                counts.update(_RUNS.findall(text or ""))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of Latin letters occurs in all texts: ``word`` (A-Z in lower case) and ``n``."""
    return (docs.select(F.col(text).alias("text")).mapInArrow(_count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _vectors(rests: list[str]) -> np.ndarray:
    """The content of each part of each rest's letter vector, as 64-bit hashes."""
    codes = np.array([ord(c) for rest in rests for c in sorted(rest)], dtype=np.uint64)
    word = np.repeat(np.arange(len(rests)), [len(rest) for rest in rests])
    # Equal letters of a word are neighbours; the place in their run is the occurrence.
    fresh = np.ones(len(codes), dtype=bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (word[1:] != word[:-1])
    at = np.arange(len(codes))
    occurrence = at - np.maximum.accumulate(np.where(fresh, at, 0))
    component = mix((codes << np.uint64(16)) + occurrence.astype(np.uint64) + np.uint64(1))
    parts = np.zeros((len(rests), PARTS), dtype=np.uint64)
    np.add.at(parts, (word, (component % np.uint64(PARTS)).astype(np.int64)), mix(component))
    return parts


def signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """A role and the signatures that each word has in it, one column for every half and choice of parts.

    Words of one length meet in the role ``EQUAL``; a ``SHORTER`` word meets ``LONGER`` ones.
    """
    for role in (EQUAL, SHORTER, LONGER):
        shorter = [len(w) - (role == LONGER) for w in words]
        for side in (0, 1):
            cuts = [n // 2 if side == 0 else len(w) - n // 2 for w, n in zip(words, shorter)]
            halves = [(w[:cut], w[cut:])[side] for w, cut in zip(words, cuts)]
            parts = _vectors([(w[cut:], w[:cut])[side] for w, cut in zip(words, cuts)])
            kind = 2 * (role == EQUAL) + side
            half = np.array([xxhash.xxh64_intdigest(f"{kind} {n} {h}") for h, n in zip(halves, shorter)], dtype=np.uint64)
            for k, chosen in enumerate(combinations(range(PARTS), PARTS - (2 if role == EQUAL else 1))):
                yield role, mix(parts[:, chosen].sum(axis=1, dtype=np.uint64) + mix(half + np.uint64(k)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role, found in signatures(batch.column("word").to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.full(len(found), role, np.int8)), *batch.columns],
                names=["signature", "role", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that differ by one letter inserted, deleted or replaced.

    Every pair is listed once: ``a``, ``n_a``, ``b``, ``n_b``.
    """
    signed = stored(words.select("word", "n").mapInArrow(_sign, "signature bigint, role tinyint, word string, n bigint"), "signatures")
    left = signed.filter(F.col("role") != LONGER).select("signature", "role", F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = signed.filter(F.col("role") != SHORTER).select("signature", F.col("word").alias("b"), F.col("n").alias("n_b"))
    near = ((F.col("role") == SHORTER) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right, (left["signature"] == right["signature"]) & near).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: float = 2.0) -> DataFrame:
    """Link each word to the form it is probably a variant of.

    ``words`` holds distinct words and their counts (``word``, ``n``); null
    words and those shorter or rarer than the limits are left out. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The form
    is the most frequent of the ``n_near`` words one edit away (of equally
    frequent ones the first in code-point order) if it is at least ``times``
    as frequent as the word, else null. The root is where the forms lead: the
    word itself if it has none.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    usual = stored(words.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "words")
    pairs = stored(near_words(usual), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("rank"), "b")).alias("best"))
    enough = -F.col("best.rank") >= times * F.col("n")
    found = stored(usual.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, -F.col("best.rank")).alias("form_n")), "word-forms")
    # Counts grow at every step, so chains are short and end; each pass doubles the steps taken.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        roots = stored(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left_semi").limit(1).count() > 0
        if moved:
            roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
