"""Repeated passages against a brute-force search for repeated windows."""

import hashlib
from collections import Counter

from propensity.llm import substring
from tests.llm.conftest import words


def expected(texts, size, keep_first=False):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + size]) for w in split for k in range(len(w) - size + 1))
    out, met = [], set()
    for w in split:
        gone, first = [False] * len(w), []
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            if seen[window] > 1:
                gone[k : k + size] = [True] * size
                if keep_first and window not in met:
                    first.append(k)
                    met.add(window)
        for k in first:
            gone[k : k + size] = [False] * size
        out.append((len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return out


def test_removes_exactly_the_repeated_windows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for size in (35, 12):
        want = sorted((i, *e) for (i, _), e in zip(rows, expected([t for _, t in rows], size)))
        done = substring.remove_repeats(odd_docs, min_words=size)
        got = sorted((r.doc_id, r.repeats.n_words, r.repeats.n_removed, r.repeats.kept) for r in done.collect())
        assert got == want
        assert done.columns == [*odd_docs.columns, "repeats"]


def test_first_occurrence_of_each_window_stays(odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    near = words(2, 300).split()
    near[100] = near[200] = "changed"
    # Numbers run against the order of the rows; the last row has none, so it gives way to all others.
    rows = [(-r.doc_id, r.text) for r in docs.collect()] + [(-50, " ".join(near)), (None, words(1, 40) + " end")]
    rows.sort(key=lambda r: (r[0] is None, r[0]))
    docs = docs.sparkSession.createDataFrame(rows[::-1], "doc_id bigint, text string")
    for size in (35, 12):
        want = {i: e for (i, _), e in zip(rows, expected([t for _, t in rows], size, keep_first=True))}
        done = substring.remove_repeats(docs, min_words=size, keep_first=True).collect()
        assert {r.doc_id: tuple(r.repeats) for r in done} == want
        assert want[-50][1] == 0 and want[None][2] == "end"


def test_digest_is_of_the_kept_words(odd_docs):
    kept = {r.doc_id: r.repeats.kept for r in substring.remove_repeats(odd_docs).collect()}
    digests = substring.remove_repeats(odd_docs, digest=True, out="kept")
    assert digests.columns == odd_docs.columns[:5] + ["_row", "kept"]
    assert all(r.kept.kept == hashlib.sha256(kept[r.doc_id].encode()).hexdigest() for r in digests.collect())


def test_empty_table(no_docs):
    assert substring.remove_repeats(no_docs).count() == 0
