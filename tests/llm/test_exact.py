import hashlib

import pytest

from propensity.llm import exact
from tests.llm.conftest import words


def _expected(rows, pick):
    groups = {}
    for key, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(key)
    out = []
    for text, keys in groups.items():
        keep = pick([k for k in keys if k is not None], default=None)
        out += [(k, keep, len(keys), hashlib.sha256(text).hexdigest()) for k in keys]
    return sorted(out, key=repr)


def _check(found, rows, pick):
    found = found.collect()
    assert sorted(((r[0], r[1], r[2], r[4]) for r in found), key=repr) == _expected(rows, pick)
    groups = {(r["text_sha256"], r["keep_id"]) for r in found}
    kept = [(r["text_sha256"], r["doc_id"]) for r in found if r["kept"]]
    assert sorted(kept, key=repr) == sorted(groups, key=repr)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_groups_are_those_of_equal_texts(odd_docs, keep, pick):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    _check(exact.exact_duplicates(odd_docs, keep=keep), rows, pick)


def test_small_tries_give_up_subtrees_and_lose_nothing(spark):
    long = words(1, 3_000)
    texts = [long[:n] for n in range(0, 4_000, 37)] + [long + words(k, 5) for k in range(60)] + [words(k, 40) for k in range(200)]
    rows = [(k, t.upper() if k % 3 else t) for k, t in enumerate(texts * 3)] + [(None, long), (None, "é É"), (7, "é É")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    _check(exact.exact_duplicates(docs, keep="largest", trie_bytes=40_000), rows, max)


def test_trie_gives_up_its_heaviest_subtree():
    trie = exact.Trie()
    for text in (b"ab", b"abc", b"abcdefgh", b"abx", b""):
        trie.end_of(text).add((False, 1, 1), 1, [1])
    assert sorted(text for text, _ in trie.ends()) == [b"", b"ab", b"abc", b"abcdefgh", b"abx"]
    assert sorted(text for text, _ in trie.give_up()) == [b"abc", b"abcdefgh"]
    assert trie.given_up == (b"abc",) and trie.held == 3


def test_no_documents_give_no_groups(no_docs):
    assert exact.exact_duplicates(no_docs).collect() == []
