"""Packing: exact round trip of every token, no gaps, and ids equal to the tokenizers library."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from propensity.llm import packing, tokens
from tests.llm.conftest import odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
SPECIAL = {"<|endoftext|>": 50256}
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def reference(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_reference_tokenizer():
    texts = [t for t in odd_texts() if not t or len(t) < 20_000]
    texts += ["it's 's  's", " x　 y", "a \x85b \x1c c", "1 2  33 4a", ". .. ...  , ,", "🙂 🙂  🙂\n", "foo\n bar  \n  baz "]
    texts += ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>\nit"]
    ids, offsets = tokens.encode(pa.array(texts), RANKS, SPECIAL)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [reference(t) for t in texts]


@pytest.mark.parametrize("window", [64, 2048])
def test_every_token_has_one_place_and_sequences_are_full(odd_docs, window):
    docs = odd_docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, RANKS, window=window, special=SPECIAL).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for row in docs.collect():
        ids, at = np.array([*reference(row.text), 1], dtype="<u4"), 0
        for p in sorted(by_document[row.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    short = []
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        short += [at] * (at != window)
    assert len(set(short)) == len(short) and all(n < window and n & (n - 1) == 0 for n in short)


def test_plan_uses_whole_documents_where_lengths_fit():
    counts = np.zeros(64, dtype=np.int64)
    counts[[20, 44, 10]] = 1000, 900, 10
    plan = packing.plan_packing(counts, np.zeros(64, dtype=np.int64), 64)
    assert plan.placed[44] == 900 and plan.placed[20] >= 900


def test_repeated_rows_and_empty_table(odd_docs, no_docs):
    assert packing.pack(odd_docs, RANKS).groupBy("sequence_id", "offset").count().filter("count > 1").count() == 0
    assert packing.pack(no_docs, RANKS).count() == 0
