"""Mixing of sources to target weights, by temperature.

A source with a share p of all tokens gets the weight p**exponent, normalised.
An exponent of 1 keeps the sources as they are, 0 makes them equal. The
search bisects for the flattest weights that repeat no document more than
allowed, or for a wanted entropy within that limit. The weights are then
realised in blocks: every block takes each source's share of its budget from
a random permutation of the source, which starts anew when it is used up.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.shared import buckets_for, running, stored

#: Exponents tried in one pass over the sources; each pass narrows the search by this factor.
_GRID, _PASSES = 32, 5
#: A table of sources is broadcast up to this many rows, and joined by a shuffle beyond.
_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """The chosen exponent, the sum of powered shares, and the tokens to draw."""

    exponent: float
    norm: float
    budget: float


def word_count(text: Column) -> Column:
    """Words of a text and one for its end, so that empty and null texts count too."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint") + 1


def choose_mix(sources: DataFrame, max_repeats: float, entropy: float | None = None) -> Mix:
    """Find the exponent for ``sources(tokens)``: the smallest that keeps the limits.

    The budget is the least at which every source is used up once, so no
    document is left out; ``max_repeats`` bounds how often any is used.
    """
    total, largest, smallest = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return Mix(1.0, 1.0, 0.0)
    share = F.col("tokens") / F.lit(float(total))

    def too_flat(exponents: list[float]) -> list[bool]:
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(x))) for x in exponents],
                           *[F.sum(F.pow(share, F.lit(x)) * F.log(share) * x) for x in exponents]).first()
        out = []
        for k, x in enumerate(exponents):
            norm, logs = sums[k], sums[len(exponents) + k]
            spread = log(norm) - logs / norm
            out.append((smallest / largest) ** (x - 1) > max_repeats or (entropy is not None and spread > entropy))
        return out

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        grid = [low + (high - low) * k / _GRID for k in range(_GRID + 1)]
        flat = too_flat(grid)
        if not flat[0]:
            high = grid[0]
            break
        k = max([i for i, bad in enumerate(flat[:-1]) if bad])
        low, high = grid[k], grid[k + 1]
    norm = sources.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    return Mix(high, norm, largest * norm / (largest / total) ** high)


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None,
                block_tokens: int = 1 << 20, seed: int = 7, key: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Draw documents so that sources have tempered weights; one row per document and use.

    Returns ``_row`` (a hash of key and text), the key, the source,
    ``tokens``, ``epoch`` (0 for the first use), ``block`` and ``position``
    in the block. Every document is used at least once. Null sources form a
    source of their own. Copies of a row are drawn one by one.
    """
    sized = stored(docs.select(F.xxhash64(F.col(key), F.col(text)).alias("_row"), F.col(key).alias("_key"),
                               F.col(source).alias("_source"), word_count(F.col(text)).alias("tokens")), "sized-documents")
    sources = stored(sized.groupBy("_source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")), "sources")
    mix = choose_mix(sources, max_repeats, entropy)
    n_sources, n_rows = sources.agg(F.count(F.lit(1)), F.sum("n")).first()
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    weight = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(mix.exponent)) / mix.norm
    # The tolerance keeps rounding errors from starting an epoch for a few bytes.
    plan = sources.select(F.col("_source").alias("_name"), F.col("tokens").alias("_all"), weight.alias("_weight"),
                          (weight * mix.budget / F.col("tokens") - 1e-9).alias("_epochs"))
    plan = F.broadcast(plan) if n_sources <= _BROADCAST_SOURCES else plan
    uses = (sized.join(plan, F.col("_source").eqNullSafe(F.col("_name")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_epochs") - 1, F.lit(0)).cast("int")))))
    order = F.xxhash64("_row", "epoch", F.lit(seed))
    bucket = F.pmod(order, F.lit(buckets_for(int((n_rows or 0) * max_repeats))))
    drawn = running(uses, ["_source", "epoch"], bucket, [order, F.col("_key")], {"_before": F.col("tokens")})
    reached = F.col("epoch") + F.col("_before") / F.col("_all")
    # A document stands for the blocks that its tokens last for; a source's hash says which of them it is read in,
    # so many small sources do not all start in the first one.
    within = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    block = F.floor((reached * F.col("_all") + within * F.col("tokens")) / (F.col("_weight") * block_tokens))
    chosen = drawn.filter((F.col("epoch") == 0) | (reached < F.col("_epochs"))).withColumn("block", block)
    # A block holds a bounded number of tokens, so numbering it is one small group.
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("_row", F.lit(seed + 1)), "epoch")) - 1
    return (chosen.withColumn("position", place)
            .select("_row", F.col("_key").alias(key), F.col("_source").alias(source), "tokens", "epoch", "block", "position"))
