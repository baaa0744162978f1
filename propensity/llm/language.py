"""Language identification by mixtures of n-gram models.

Each language is a distribution over hashed byte trigrams, learned from
labelled documents. A document is taken as a mixture of languages:
expectation-maximisation estimates the proportions under which its trigrams
are most likely. Languages are then dropped one at a time, smallest
proportion first, as long as the likelihood falls by less than the penalty
for a further language. The largest remaining proportion names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.wordhash import SLICE_BYTES, text_bytes, text_slices

_BITS = 15
UNKNOWN = "und"
#: Expectation-maximisation steps at first and after each dropped language.
_STEPS, _MORE_STEPS = 12, 4
#: Log-likelihood that a further language must gain, per logarithm of the document's trigrams.
#: Neighbouring trigrams overlap, so this is more than the 0.5 that independent ones would need.
PENALTY = 3.0

# ASCII characters that are not letters separate words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128][[not chr(c).isalpha() for c in range(128)]] = 0x20


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter byte of the lower-cased texts, and the text each is from."""
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = text_bytes(spaced)
    data = _FOLD[data]
    if len(data) < 3:
        return (np.empty(0, np.int64),) * 2
    middle = np.flatnonzero(data[1:-1] != 0x20) + 1
    codes = (data[middle - 1].astype(np.uint32) << 16) | (data[middle].astype(np.uint32) << 8) | data[middle + 1]
    features = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
    return features.astype(np.int64), np.searchsorted(offsets, middle, side="right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language over a whole partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in text_slices(batch):
            features, text = _trigrams(part.column("text"))
            coded = part.column("lang").dictionary_encode()
            which = np.asarray(coded.indices)[text]
            for k, lang in enumerate(coded.dictionary.to_pylist()):
                totals.setdefault(lang, np.zeros(1 << _BITS, np.int64))
                totals[lang] += np.bincount(features[which == k], minlength=1 << _BITS)
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                          pa.array(counts[at])], names=["lang", "feature", "n"])


@dataclass
class LanguageModel:
    """Languages and the probability of each trigram in them."""

    languages: list[str]
    chances: np.ndarray  # [feature, language]


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled(text, lang)`` whose lang is not null.

    The driver receives one count per language and trigram bucket, a bounded
    number whatever the size of the table.
    """
    counts = (labelled.filter(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(_count, "lang string, feature int, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    langs = np.asarray(counts.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(langs))
    table = np.full((1 << _BITS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        mine = langs == lang
        table[np.asarray(counts.column("feature"))[mine], k] += np.asarray(counts.column("n"))[mine]
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def _fit(chances: np.ndarray, n: np.ndarray, first: np.ndarray, text: np.ndarray, shares: np.ndarray,
         steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Improve each text's language shares; also returns its log-likelihood under them."""
    total = np.add.reduceat(n, first)[:, None]
    for _ in range(steps):
        mixed = np.einsum("ij,ij->i", chances, shares[text])
        shares = shares * np.add.reduceat(chances * (n / mixed)[:, None], first, axis=0) / total
    mixed = np.einsum("ij,ij->i", chances, shares[text])
    return shares, np.add.reduceat(n * np.log(mixed), first)


def mixtures(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Proportions of the selected languages in each text; all zero for texts without trigrams."""
    out = np.zeros((len(texts), len(model.languages)), dtype=np.float32)
    features, text = _trigrams(texts)
    if not len(features) or not model.languages:
        return out
    keys, n = np.unique((text << _BITS) | features, return_counts=True)
    text, n = keys >> _BITS, n.astype(np.float32)
    present, first, text = np.unique(text, return_index=True, return_inverse=True)
    chances = model.chances[keys & ((1 << _BITS) - 1)]
    shares, likely = _fit(chances, n, first, text, np.full((len(present), len(model.languages)),
                                                           1 / len(model.languages), np.float32), _STEPS)
    penalty = PENALTY * np.log(np.add.reduceat(n, first) + 1)
    open_ = np.ones(len(present), dtype=bool)
    for _ in range(len(model.languages) - 1):
        fewer = np.where(shares > 0, shares, np.inf)
        fewer = np.where(np.arange(shares.shape[1]) == fewer.argmin(axis=1)[:, None], 0, shares)
        several = fewer.sum(axis=1) > 0
        fewer[~several] = shares[~several]
        fewer /= fewer.sum(axis=1, keepdims=True)
        fewer, then = _fit(chances, n, first, text, fewer, _MORE_STEPS)
        open_ &= several & (likely - then < penalty)
        shares[open_], likely[open_] = fewer[open_], then[open_]
        if not open_.any():
            break
    out[present] = shares
    return out


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, the main language, and ``share``, its proportion of the text.

    Null texts and texts without a letter are ``und`` with share 0.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    limit = SLICE_BYTES * 4 // max(4, len(model.languages))

    def run(texts: pa.Array) -> pa.Array:
        langs, best = [], []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), limit=limit):
            shares = mixtures(part.column("text"), model)
            known = np.asarray(pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False))
            known &= shares.sum(axis=1) > 0
            langs.append(np.where(known, shares.argmax(axis=1) if len(model.languages) else 0, len(model.languages)))
            best.append(np.where(known, shares.max(axis=1, initial=0), 0.0))
        which, share = (np.concatenate(x) if x else np.empty(0) for x in (langs, best))
        return pa.StructArray.from_arrays([names.take(pa.array(which.astype(np.int64))),
                                           pa.array(np.minimum(share.astype(np.float64), 1.0))], names=["lang", "share"])
    # Not deterministic, so that Spark does not copy the function into both a filter and a projection.
    return F.arrow_udf(run, "lang string, share double").asNondeterministic()(text)
