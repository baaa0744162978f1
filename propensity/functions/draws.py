"""Keyed pseudo-random draws as column expressions.

Random splits and oversampling use a hash of the row's identifying columns
instead of ``rand()``. The draw of a row therefore depends only on its own
content, the purpose and the seed: it survives repartitioning, speculative
tasks and recomputation after a lost executor, and the same input always
gives the same split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def keyed_uniform(purpose: str, seed: int, keys: Sequence[str | Column]) -> Column:
    """A number in [0, 1) drawn from a 64-bit hash of purpose, seed and keys.

    Different purposes give independent draws for the same row.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(purpose), F.lit(seed), *cols)
    mask = (1 << _MANTISSA_BITS) - 1
    return (h.bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << _MANTISSA_BITS)))


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) for k = 0, 1, ... until they no longer grow."""
    if mean <= 0:
        return []
    p = math.exp(-mean)
    out = [p]
    while (more := out[-1] + (p := p * mean / len(out))) > out[-1] or len(out) < mean:
        out.append(more)
    return out


def poisson_count(u: Column, mean: float) -> Column:
    """Invert the Poisson CDF at a uniform draw ``u``: the smallest k with u < CDF(k)."""
    thresholds = poisson_thresholds(mean)
    if not thresholds:
        return F.lit(0).cast("bigint")
    terms = [F.when(u >= F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in thresholds]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("bigint")
