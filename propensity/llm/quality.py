"""A quality classifier trained without labels.

Several heuristic labellers each call a text poor or fine, or abstain. How
far each can be trusted is not known, so expectation-maximisation estimates
it from how the labellers agree and differ over all documents. The posterior
it gives each pattern of votes then labels a sample of texts, from which a
linear scorer over hashed byte trigrams is trained. The scorer judges every
text, also where all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.textstats import Page
from propensity.llm.wordhash import split_words, text_bytes, text_slices, word_hashes

#: Texts that the scorer is trained on (on average over hash draws), and its table size.
SAMPLE, _BITS = 8_000, 16
_EPOCHS, _BATCH, _RATE = 12, 64, 20.0


#: A labeller is taken to be wrong on at most this share of fine texts.
_FALSE_ALARMS = 0.02


def votes(page: Page) -> np.ndarray:
    """Which labellers call each text poor, one column each; the rest abstain."""
    words, lines = np.maximum(page.n_words, 1), np.maximum(page.n_lines, 1)
    return np.column_stack([
        page.n_symbols / words > 0.1,
        page.n_odd_endings / words > 0.1,
        page.n_letter_words / words < 0.7,
        page.n_capital_words / words > 0.3,
        page.n_shouted_words / words > 0.1,
        page.n_closed_lines / lines < 0.3,
        page.n_repeat_words / words > 0.4,
        (page.n_distinct_words / words < 0.2) & (words >= 20),
        (page.n_dup_lines / lines > 0.35) & (lines > 3),
    ])


_LABELLERS = 9


def _pattern(texts: pa.Array) -> pa.Array:
    """The votes on each text as the bits of one number."""
    parts = [votes(Page(p.column("text"))) @ (1 << np.arange(_LABELLERS))
             for p in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]))]
    return pa.array(np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32))


def posteriors(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is poor.

    Labellers are taken as independent given the class. Their hit rates and
    false alarms are estimated along with the share of poor texts, starting
    from texts that several labellers call poor.
    """
    fires = ((patterns[:, None] >> np.arange(_LABELLERS)) & 1).astype(float)
    poor = np.array([0.01, 0.5, 0.95])[np.minimum(fires.sum(axis=1), 2).astype(int)]
    for _ in range(steps):
        bad, fine = poor * counts, (1 - poor) * counts
        hit = (bad @ fires + 1) / (bad.sum() + 4)
        alarm = np.minimum((fine @ fires + 0.1) / (fine.sum() + 10), _FALSE_ALARMS)
        odds = np.log((bad.sum() + 1) / (fine.sum() + 1)) + fires @ np.log(hit / alarm) + (1 - fires) @ np.log((1 - hit) / (1 - alarm))
        poor = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return poor


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts, and each text's offsets in them.

    A word that repeats the one before it starts with bucket 0 instead.
    """
    words = split_words(texts)
    data, hashes = words.data, word_hashes(words)
    codes = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        codes[:-2] = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
    features = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)).astype(np.int64)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    features[words.starts[again]] = 0
    return features, words.offsets


def _means(weights: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[features])])
    return np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)


@dataclass
class QualityModel:
    """A weight for each trigram bucket and a constant; higher means better."""

    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [_means(self.weights, *_features(p.column("text"))) * (np.diff(text_bytes(p.column("text"))[1]) > 0)
                 for p in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]))]
        raw = np.concatenate(parts) if parts else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(raw + self.constant, -30, 30)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Logistic regression on trigram shares, by adaptive gradient steps over small batches."""
    table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("poor", pa.float64())]))
    good = 1 - np.asarray(table.column("poor"))
    features, offsets = _features(table.column("text").combine_chunks())
    texts = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        at, n = np.unique(features[a:b], return_counts=True)
        texts.append((at.astype(np.int32), (n / max(1, b - a)).astype(np.float32)))
    weights, seen, constant = np.zeros(1 << _BITS), np.full(1 << _BITS, 1e-8), 0.0
    order = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        shuffled = order.permutation(len(texts))
        for at in range(0, len(shuffled), _BATCH):
            batch = shuffled[at : at + _BATCH]
            slope = np.zeros(1 << _BITS)
            for k in batch:
                where, share = texts[k]
                wrong = good[k] - 1 / (1 + np.exp(-np.clip(weights[where] @ share + constant, -30, 30)))
                slope[where] += wrong * share
                constant += 0.02 * wrong
            seen += slope * slope
            weights += _RATE / (1 + epoch) * slope / np.sqrt(seen)
    yield pa.RecordBatch.from_pydict({"weights": [weights.tolist()], "constant": [float(constant)]})


def learn_quality(docs: DataFrame, text: str = "text") -> QualityModel:
    """Learn from unlabelled texts: votes are counted over all of them, the scorer sees ``SAMPLE``.

    Copies of a drawn text count once in training, however many there are.
    """
    texts = docs.filter(F.length(text) > 0).select(F.col(text).alias("text"))
    counted = texts.select(F.arrow_udf(_pattern, "int")("text").alias("pattern")).groupBy("pattern").count().collect()
    if not counted:
        return QualityModel(np.zeros(1 << _BITS), 0.0)
    patterns, counts = (np.array(x, dtype=np.int64) for x in zip(*counted))
    poor = dict(zip(patterns.tolist(), posteriors(patterns, counts).tolist()))

    def label(values: pa.Array) -> pa.Array:
        return pa.array([poor.get(p, 0.5) for p in _pattern(values).to_pylist()], pa.float64())

    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(int(counts.sum()))) < SAMPLE).distinct()
    # The sample's size is bounded by SAMPLE, so one task can train on it.
    row = (drawn.withColumn("poor", F.arrow_udf(label, "double")("text")).repartition(1)
           .mapInArrow(_train, "weights array<double>, constant double").first())
    return QualityModel(np.array(row["weights"]), row["constant"])


def quality(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is of good quality; 0 for null and empty texts."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.where(np.diff(text_bytes(texts)[1]) > 0, model.score(texts), 0.0))
    return F.arrow_udf(run, "double")(text)
