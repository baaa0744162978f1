"""Byte-level BPE token ids of whole record batches.

A word that follows a space is always tokenised by itself, so each distinct
word of a batch is encoded once and its ids are copied to every place where
it stands. That is several times faster than encoding the texts one by one
and gives the same ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.wordhash import Words, text_bytes, word_hashes

#: The split pattern of the vocabulary.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: First bytes of UTF-8 characters that are never white space.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


@lru_cache(maxsize=2)
def _encoder(path: str):
    """The encoder of a rank file (lines of base64 bytes and rank) and each id's length in bytes."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(texts: pa.Array, path: str, special: Mapping[str, int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids (uint32) of all texts one after another, and each text's offsets in them.

    Strings in ``special`` are one token each wherever they stand; without it they are ordinary text.
    """
    if not special or not pc.any(holds := pc.match_substring_regex(texts, _any_of(special))).as_py():
        return _encode_ordinary(texts, path)
    # A text with special tokens is cut at them and its parts are encoded as texts of their own.
    parts, owner = [], []
    for k, (text, cut) in enumerate(zip(texts.to_pylist(), holds.to_pylist())):
        pieces = re.split(f"({_any_of(special)})", text) if cut else [text]
        parts += pieces
        owner += [k] * len(pieces)
    ids, offsets = _encode_ordinary(pa.array([None if p in special else p for p in parts], pa.string()), path)
    pieces = [np.array([special[p]], dtype=np.uint32) if p in special else ids[a:b]
              for p, a, b in zip(parts, offsets[:-1], offsets[1:])]
    sizes = np.bincount(owner, weights=[len(p) for p in pieces], minlength=len(texts)).astype(np.int64)
    return np.concatenate(pieces), np.concatenate([[0], np.cumsum(sizes)])


def _any_of(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _encode_ordinary(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    encoder, sizes = _encoder(path)
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[:-2] = (data[:-1] == 0x20) & _SOLID[data[1:]] if len(data) > 1 else False
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    hashes = word_hashes(Words(starts, ends, offsets, data, offsets))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    spaced = data[starts[first]] == 0x20 if len(first) else np.empty(0, dtype=bool)
    pieces: list[np.ndarray] = [np.empty(0, np.uint32)] * len(first)
    raw = data.tobytes()
    # Words with a space before them can be encoded in one go; ids are dealt back by their lengths.
    together = np.flatnonzero(spaced)
    lengths = (ends - starts)[first[together]]
    stops = np.cumsum(lengths)
    source = np.repeat(starts[first[together]] - (stops - lengths), lengths) + np.arange(lengths.sum())
    ids = np.array(encoder.encode_ordinary(data[source].tobytes().decode()), dtype=np.uint32)
    stops = np.searchsorted(np.cumsum(sizes[ids]), stops, side="left") + 1
    counts = np.zeros(len(first), dtype=np.int64)
    counts[together] = np.diff(stops, prepend=0)
    apart = np.flatnonzero(~spaced)
    for k in apart.tolist():
        pieces[k] = np.array(encoder.encode_ordinary(raw[starts[first[k]] : ends[first[k]]].decode()), dtype=np.uint32)
        counts[k] = len(pieces[k])
    known = np.concatenate([ids, *[pieces[k] for k in apart.tolist()]])
    order = np.concatenate([together, apart])
    base = np.zeros(len(first), dtype=np.int64)
    base[order] = np.cumsum(counts[order]) - counts[order]
    each = counts[which]
    ends = np.cumsum(each)
    total = int(ends[-1]) if len(ends) else 0
    out = known[np.repeat(base[which] - (ends - each), each) + np.arange(total)]
    return out, np.concatenate([[0], ends])[np.searchsorted(edges, offsets)]
