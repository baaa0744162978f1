"""Word and word-window hashes of whole record batches, computed with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to
0x0D, so other characters, no-break spaces included, belong to words. All
functions work on flat arrays that hold the words of several documents after
one another; ``Words.bounds`` says where each document's words start. A hash
is a sum of table values times powers of an odd number, modulo 2**64, so the
hash of any window follows from running sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked on in pieces of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest block seen."""

    up = _powers(_BASE, _BLOCK + 1024)
    down = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1024)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


@dataclass
class Words:
    """The words of a slice of documents."""

    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # document d has the words bounds[d] to bounds[d + 1]
    data: np.ndarray  # all bytes, one document after the other
    offsets: np.ndarray  # document d has the bytes offsets[d] to offsets[d + 1]

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one long text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find every word of the texts."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), data, offsets)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        stop = max(at + 1, int(np.searchsorted(words.ends, low + _BLOCK, side="right")))
        high = words.ends[stop - 1]
        up, down = _Powers.upto(int(high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[low:high]] * up[: high - low], out=sums[1:])
        first = words.starts[at:stop] - low
        out[at:stop] = mix((sums[words.ends[at:stop] - low] - sums[first]) * down[first])
        at = stop
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words; runs may cross documents, which callers mask."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for at in range(0, n, _BLOCK):
        stop = min(n, at + _BLOCK)
        part = hashes[at : stop + size - 1]
        up, down = _Powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        out[at:stop] = mix((sums[size : size + stop - at] - sums[: stop - at]) * down[: stop - at])
    return out


def whole_windows(bounds: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mark the run starts (of ``total``) whose ``size`` words lie in one document."""
    ok = np.zeros(max(0, total - size + 1) + 1, dtype=np.int32)
    last = bounds[1:] - size + 1
    has = last > bounds[:-1]
    np.add.at(ok, bounds[:-1][has], 1)
    np.add.at(ok, last[has], -1)
    return np.cumsum(ok)[:-1].astype(bool)


def joined_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept words, each followed by one space, as bytes, and each word's start and end there."""
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
    ends = np.cumsum(sizes)
    source = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    out = np.append(words.data, np.uint8(0x20))[source]
    out[ends - 1] = 0x20
    return out, ends - sizes, ends - 1
