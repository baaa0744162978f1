"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or symbols used as letters become one plain letter, and punctuation
becomes a space. An Aho-Corasick automaton then finds the lexicon's terms at
word starts, in one pass however long the lexicon. A term is a word or the
beginning of words. Exception phrases, a term with the word after it, take
the term's weight back where it is harmless. The summed weights, alone and
per thousand words, are turned into a probability.

The lexicon, its weights and the exceptions are learned from labelled
documents, at most ``SAMPLE`` of them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the lexicon is learned from, at most (on average over hash draws).
SAMPLE = 40_000
#: Letters in the beginnings of words that can become terms.
PREFIX = range(4, 11)
#: Toxic documents a term must occur in: this share, and this many.
MIN_SHARE, MIN_DOCUMENTS = 0.004, 3
#: Terms in at least this share of toxic documents are kept in any case.
WIDESPREAD = 0.05
#: How many times as often as in clean documents a term must occur in toxic ones.
MIN_RATIO = 12.0

#: Cyrillic and Greek letters that look like Latin ones, digits and symbols written for letters.
#: The letter l counts as i, because 1 and | stand for either.
_LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ӏ": "i", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "|": "i", "l": "i",
}


class _Fold(dict):
    """Translation table that is filled as characters turn up."""

    def __missing__(self, code: int):
        c = chr(code)
        kind = unicodedata.category(c)
        value = _LOOKALIKES.get(c) or (c if kind[0] in "LN" else None if kind in ("Cf", "Mn") else " ")
        self[code] = value
        return value


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """Fold a text into lower-case words with a space before each and after the last."""
    if not text:
        return " "
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


def _terms(text: str | None) -> set[str]:
    """Whole words (with a space at each end) and word beginnings of a text."""
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in PREFIX if n <= len(word))
    return found


def _count_terms(toxic: int, among: frozenset[str] | None):
    """Documents per term, of those with one label; only terms in ``among`` if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                if label == toxic:
                    terms = _terms(text.as_py())
                    counts.update(terms if among is None else terms & among)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["term", "n"])
    return run


@dataclass
class ToxicityModel:
    """Term weights, harmless phrases, and the logistic curve over (sum, density)."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-4.0, 1.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def hits(self, folded: str) -> list[tuple[str, str]]:
        """The longest term at each matched word and the phrase it makes with the next word."""
        if not self.weights:
            return []
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for term in self.weights:
                self._automaton.add_word(term, term)
            self._automaton.make_automaton()
        best: dict[int, str] = {}
        for end, term in self._automaton.iter(folded):
            start = end - len(term) + 1
            if len(term) > len(best.get(start, "")):
                best[start] = term
        out = []
        for start, term in best.items():
            word = folded.find(" ", start + 1)
            after = folded.find(" ", word + 1)
            out.append((term, folded[start : after if after > 0 else len(folded)]))
        return out

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weights and of the weights per thousand words."""
        folded = fold(text)
        total = sum(self.weights[t] for t, phrase in self.hits(folded) if phrase not in self.exceptions)
        return np.log1p(total), np.log1p(1000 * total / max(1, folded.count(" ") - 1)) if total else 0.0

    def score(self, text: str | None) -> float:
        a, b, c = self.curve
        total, density = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(a + b * total + c * density, -30, 30))))


def _choose(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Keep terms typical of toxic documents; a longer term only where its beginning is not one."""
    weights: dict[str, float] = {}
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        ratio = (toxic[term] + 0.5) / (n_toxic + 1) * (n_clean + 1) / (clean.get(term, 0) + 0.5)
        if ratio >= MIN_RATIO and not any(term[:n] in weights for n in range(PREFIX[0] + 1, len(term))):
            weights[term] = log(ratio)
    return weights


def _cover(found: list[list[str]], least: int) -> set[str]:
    """The fewest terms that still explain toxic documents, up to two terms each.

    Copies of a toxic document make its other words look typical too; they
    add nothing once the terms that many documents share are chosen.
    """
    need = [min(2, len(terms)) for terms in found]
    where: dict[str, set[int]] = {}
    for k, terms in enumerate(found):
        for term in terms:
            where.setdefault(term, set()).add(k)
    chosen: set[str] = set()
    while where:
        term = max(sorted(where), key=lambda t: len(where[t]))
        if len(where[term]) < least:
            break
        chosen.add(term)
        for k in where.pop(term):
            need[k] -= 1
            if need[k] == 0:
                for other in found[k]:
                    if other in where:
                        where[other].discard(k)
    return chosen


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, lightly held to small coefficients."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(float(v) for v in w)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1; other labels and null texts are left out."""
    docs = docs.select(F.col(key), F.col(text))
    labels = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_id"), F.col(label).alias("toxic"))
    drawn = F.pmod(F.xxhash64("_id"), F.lit(max(1, labels.count()))) < SAMPLE
    # At most SAMPLE numbers with a label each, so the texts stay where they are read.
    known = (docs.join(F.broadcast(labels.filter(drawn)), F.col(key) == F.col("_id"))
             .filter(F.col(text).isNotNull()).select(F.col("_id"), F.col(text).alias("text"), "toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return ToxicityModel({})

    def count(toxic: int, among: frozenset[str] | None, least: float) -> dict[str, int]:
        rows = known.mapInArrow(_count_terms(toxic, among), "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        return dict(rows.filter(F.col("n") >= least).collect())

    common = count(1, None, max(MIN_DOCUMENTS, MIN_SHARE * n_toxic))
    model = ToxicityModel(_choose(common, count(0, frozenset(common), 1), n_toxic, n_clean))

    def matched(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({term for term, _ in model.hits(fold(t.as_py()))}) for t in texts], pa.list_(pa.string()))

    found = [r[0] for r in known.filter("toxic = 1").select(F.arrow_udf(matched, "array<string>")("text")).collect()]
    chosen = _cover(found, int(max(MIN_DOCUMENTS, MIN_SHARE * n_toxic)))
    chosen |= {term for term in model.weights if common[term] >= max(10, WIDESPREAD * n_toxic)}
    model = ToxicityModel({term: w for term, w in model.weights.items() if term in chosen})

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(phrase, label) for value, label in zip(batch.column("text"), batch.column("toxic").to_pylist())
                     for phrase in {p for _, p in model.hits(fold(value.as_py()))}]
            yield pa.RecordBatch.from_pylist([{"phrase": p, "toxic": t} for p, t in found],
                                             pa.schema([("phrase", pa.string()), ("toxic", pa.int32())]))

    harmless = (known.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase")
                .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("bad"))
                .filter((F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") >= 3 * F.col("bad"))).select("phrase"))
    model.exceptions = frozenset(r[0] for r in harmless.collect())

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([list(map(float, model.features(t.as_py()))) for t in texts], pa.list_(pa.float64()))

    rows = known.select(F.arrow_udf(measure, "array<double>")("text").alias("x"), "toxic").toArrow()
    x = np.array(rows.column("x").to_pylist(), dtype=float).reshape(-1, 2)
    model.curve = _fit_curve(x, np.asarray(rows.column("toxic"), dtype=float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts score as texts without a term."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())
    return F.arrow_udf(run, "double")(text)
