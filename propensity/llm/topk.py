"""Exact top-k search by inner product over integer vectors, by MaxScore.

Each vector component is a query term, and all rows' values in it are the
term's postings. Terms are ordered by the score they can add. The last ones,
as many as cannot lift any row to a query's k-th best score on their own, are
non-essential; this split moves as the k-th best scores rise. The essential
terms are scored for every row. The rest are bounded by the product of the
norms of what remains of query and row, and only rows whose partial score plus
that bound is still competitive are probed in them. The bounds are safe, so the
result is exact. In dense vectors most terms are essential.

Queries and rows are dealt into blocks of bounded size; each pair of blocks
is a shard worked on by one task, and the shards' best rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries in a block, and rows scored at once.
ROW_BLOCK, QUERY_BLOCK, STEP = 8_192, 4_096, 2_048
#: Rows are probed one by one in the other terms while at most this share of them is competitive.
_COMPETITIVE = 0.01
#: Places, as parts of all terms, where they may be split.
_SPLITS = 16


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.asarray(vectors.value_lengths(), dtype=np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=1))), dtype=np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(vectors.flatten())
    return out


def _widen(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def _tails(a: np.ndarray, cuts: list[int]) -> dict[int, np.ndarray]:
    """Norm of each row from every cut on."""
    return {c: np.sqrt(np.square(a[:, c:], dtype=np.float64).sum(axis=1)) for c in cuts}


def _essential(cuts: list[int], query_tail: dict[int, np.ndarray], row_tail: dict[int, np.ndarray], floor: np.ndarray) -> int:
    """How many leading terms are essential: the others' bound stays below every query's k-th best score."""
    for cut in cuts:
        if (query_tail[cut] * row_tail[cut].max(initial=0) * 1.001 < floor).all():
            return cut
    return cuts[-1]


class _Best:
    """The k best rows of each query so far; ties go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.row, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.floor = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        query, row, score = (np.concatenate(x) for x in
                             ((self.query, query), (self.row, row), (self.score, score.astype(np.int64))))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.row, self.score = query[keep], row[keep], score[keep]
        full = self.query[place[keep] == self.k - 1]
        self.floor[full] = self.score[np.flatnonzero(place[keep] == self.k - 1)]


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best ``rows`` of each query, its own id left out: (query position, row id, score)."""
    width = max(queries.shape[1], rows.shape[1])
    queries, rows = _widen(queries, width), _widen(rows, width)
    reach = np.abs(queries).max(axis=0, initial=0) * np.abs(rows).max(axis=0, initial=0)
    order = np.argsort(-reach, kind="stable")
    # Sums of whole numbers below 2**24 (2**53) are exact in single (double) precision.
    exact = np.float32 if reach.sum() < 1 << 24 else np.float64
    queries, rows = queries[:, order].astype(exact), rows[:, order].astype(exact)
    cuts = sorted({-(-width * part // _SPLITS) for part in range(1, _SPLITS + 1)})
    query_tail, row_tail = _tails(queries, cuts), _tails(rows, cuts)
    by_id = np.argsort(query_ids, kind="stable")
    best = _Best(len(queries), k)
    for at in range(0, len(rows), STEP):
        part, ids = rows[at : at + STEP], row_ids[at : at + STEP]
        scores = np.zeros((len(queries), len(part)), dtype=exact)
        same = np.searchsorted(query_ids[by_id], ids)
        own = np.flatnonzero(same < len(by_id))
        own = own[query_ids[by_id[same[own]]] == ids[own]]
        scores[by_id[same[own]], own] = -np.inf
        done = 0
        for cut in sorted({_essential(cuts, query_tail, row_tail, best.floor), width}):
            scores += queries[:, done:cut] @ part[:, done:cut].T
            done = cut
            if cut == width and not np.isfinite(best.floor).all():
                kth = max(0, len(part) - k)
                reached = np.maximum(best.floor, np.partition(scores, kth, axis=1)[:, kth])
            else:
                reached = best.floor
            bound = np.outer(query_tail[cut], row_tail[cut][at : at + STEP]).astype(exact) * exact(1.001)
            query, row = np.nonzero((scores + bound >= reached[:, None]) & (scores > -np.inf))
            if len(query) <= _COMPETITIVE * scores.size:
                break
        score = scores[query, row].astype(np.float64)
        for some in range(0, len(query), 1 << 16) if done < width else ():
            q, r = query[some : some + (1 << 16)], row[some : some + (1 << 16)]
            score[some : some + len(q)] += np.einsum("ij,ij->i", queries[q, done:], part[r, done:], dtype=np.float64)
        kept = score >= best.floor[query]
        best.add(query[kept], ids[row[kept]], score[kept])
    return best.query, best.row, best.score


def _shard(k: int):
    def run(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids = np.asarray(queries.column("id"))
        if not len(ids) or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        query, row, score = search(_matrix(queries.column("vector")), ids, _matrix(rows.column("vector")),
                                   np.asarray(rows.column("id")), k)
        return pa.table({"query_id": ids[query], "id": row, "score": score})
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Components x count as floor(scale * x). Rows with a null key, a null
    vector or a component that is null or not finite take no part; of rows
    with one key the smallest vector counts. A shorter vector is filled up
    with zeros. A query never finds its own key, and ties go to the smaller
    key. Returns ``query_id``, ``rank`` from 1, the key and ``score``.
    """
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).alias("id"), numbers.alias("vector"), is_query.alias("asks"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-total // ROW_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = rows.filter("asks").select("id", "vector", block(query_blocks).alias("q"), numbered(row_blocks).alias("r"))
    rows = rows.select("id", "vector", numbered(query_blocks).alias("q"), block(row_blocks).alias("r"))
    hits = (queries.groupBy("q", "r").cogroup(rows.groupBy("q", "r"))
            .applyInArrow(_shard(k), "query_id bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
