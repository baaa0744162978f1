"""Quality rules as a short-circuit cascade.

Every rule rejects some documents. A small sample shows what each costs and
how much it rejects; rules then run in the order of rejections per second,
each only on what the earlier ones left. The order changes the time taken
and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.textstats import Page
from propensity.llm.wordhash import text_slices

#: Documents on which costs and rejections are estimated (on average over hash draws).
SAMPLE = 2_000


@dataclass(frozen=True)
class Rule:
    """A named test that returns True for each text of a page it rejects."""

    name: str
    rejects: Callable[[Page], np.ndarray]


def _per_word(counts: np.ndarray, page: Page) -> np.ndarray:
    return counts / np.maximum(page.n_words, 1)


def _per_line(counts: np.ndarray, page: Page) -> np.ndarray:
    return counts / np.maximum(page.n_lines, 1)


def _word_length(page: Page) -> np.ndarray:
    return _per_word(page.word_chars, page)


#: Rules for prose in any language with spaces; each rejects what plain prose does not reach.
RULES = (
    Rule("symbols", lambda p: _per_word(p.n_symbols, p) > 0.1),
    Rule("capitals", lambda p: _per_word(p.n_capital_words, p) > 0.4),
    Rule("no_letters", lambda p: _per_word(p.n_letter_words, p) < 0.7),
    Rule("word_length", lambda p: (_word_length(p) < 2) | (_word_length(p) > 12)),
    Rule("repeated_lines", lambda p: (p.n_lines > 3) & (_per_line(p.n_dup_lines, p) > 0.4)),
    Rule("few_distinct_words", lambda p: (p.n_words >= 50) & (_per_word(p.n_distinct_words, p) < 0.1)),
)


def _time_rules(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for k, rule in enumerate(rules):
                    page = Page(part.column("text"))
                    began = time.thread_time()
                    gone = int(rule.rejects(page).sum())
                    yield pa.RecordBatch.from_pydict(
                        {"rule": [k], "seconds": [time.thread_time() - began], "rejected": [gone]})
    return run


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Sort rules by rejections per second on a sample of ``texts(text)``."""
    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(max(1, texts.count()))) < SAMPLE)
    found = (drawn.mapInArrow(_time_rules(rules), "rule bigint, seconds double, rejected bigint")
             .groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect())
    rate = {r[0]: r[2] / max(r[1], 1e-9) for r in found}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -rate.get(k, 0.0)))


def first_rejection(page: Page, asked: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of a rule that rejects each text, or -1; only texts in ``asked`` are looked at."""
    verdict = np.full(len(page.texts), -1)
    left, here = np.flatnonzero(asked), page
    if len(left) < 0.7 * len(asked):
        here = Page(page.texts.take(pa.array(left)))
    elif len(left):
        left = np.arange(len(asked))
    for k, rule in enumerate(rules):
        if not len(left):
            break
        gone = rule.rejects(here)
        verdict[left[gone & (verdict[left] < 0)]] = k
        # Going on without the rejected texts pays once they are a fair part of the page.
        stay = verdict[left] < 0
        if stay.mean() < 0.7:
            left = left[stay]
            here = Page(page.texts.take(pa.array(left)))
    return np.where(asked, verdict, -1)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(text: Column, rules: tuple[Rule, ...], min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """A struct of the counts in ``COUNTS``, ``base_failed`` and ``rejected_by``.

    Texts of fewer than ``min_words`` words, or with more than the share
    ``max_repeated`` of their words in repeated three-word windows, fail the
    base test and are not put to the rules. ``rejected_by`` names a rule
    that rejects the text, and is null if none does. Null texts have no words.
    """
    names = pa.array([r.name for r in rules], pa.string())

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            page = Page(part.column("text"))
            counts = [getattr(page, c).astype(np.int64) for c in COUNTS]
            failed = (page.n_words < min_words) | (page.n_repeat_words > max_repeated * page.n_words)
            found = first_rejection(page, ~failed, rules)
            out.append(pa.StructArray.from_arrays(
                [*map(pa.array, counts), pa.array(failed), names.take(pa.array(found, mask=found < 0))],
                names=[*COUNTS, "base_failed", "rejected_by"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("rejected_by", pa.string())]))
    return F.arrow_udf(run, ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, rejected_by string")(text)
