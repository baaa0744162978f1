"""Principal components of the selected features.

The sample covariance matrix of the d feature slots comes from the same
two-pass moment sums as the profile's covariance (means, then sums of
shifted products), so only d means and a d x d matrix reach the Spark
driver, where it is eigendecomposed. Projection is then a linear column
expression per component, evaluated in the same stage as the scan.

Components are not centred before projection (x . v on the raw array), so
the plotted coordinates keep the features' own offsets. The sign of each
eigenvector is fixed by making its largest-magnitude entry positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PcaFit:
    eigenvalues: list[float]
    # components[i] is the unit eigenvector of the i-th largest eigenvalue.
    components: list[list[float]]


def pca_fit(assembled: DataFrame, width: int, column: str = "features") -> PcaFit:
    """Eigenvalues (descending) and eigenvectors of the slots' sample covariance."""
    from propensity.operators.profile import _moments, _pairs

    names = [f"x{i}" for i in range(width)]
    slots = assembled.select(*[F.col(column)[i].alias(n) for i, n in enumerate(names)])
    moments = _moments(slots, names)
    n = moments["n"]
    if not n or n < 2:
        raise ValueError("covariance is undefined: fewer than two rows")
    cov = np.zeros((width, width))
    for i, j in _pairs(names):
        cov[i, j] = cov[j, i] = moments[f"cp_{i}_{j}"] * n / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    comps = []
    for k in order:
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(a) for a in v])
    return PcaFit([float(max(vals[k], 0.0)) for k in order], comps)


def projection_expr(features: Column, component: list[float]) -> Column:
    expr = None
    for i, w in enumerate(component):
        term = features[i] * F.lit(float(w))
        expr = term if expr is None else expr + term
    return expr


def pca_project(assembled: DataFrame, fit: PcaFit, k: int, column: str = "features",
                keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
    """Columns pc1..pck: the uncentred projections on the k leading components."""
    if k > len(fit.components):
        raise ValueError(f"cannot project on {k} components of {len(fit.components)} features")
    return assembled.select(*[F.col(c) for c in keep], *[
        projection_expr(F.col(column), fit.components[i]).alias(f"pc{i + 1}") for i in range(k)])


def explained_variance(fit: PcaFit) -> list[tuple[int, float, float]]:
    """(component, eigenvalue, share of the total variance) for every component."""
    total = sum(fit.eigenvalues)
    return [(i + 1, v, (v / total) if total > 0 else None) for i, v in enumerate(fit.eigenvalues)]
