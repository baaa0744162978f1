"""Upper-tail chi-square probability as a built-in Spark expression.

Spark SQL has no gamma-function family, so the survival function
Q(dof / 2, statistic / 2) - the regularised upper incomplete gamma function -
is built from arithmetic and the ``aggregate`` higher-order function:

* log-gamma by the Lanczos approximation (g = 7, nine coefficients);
* below a + 1, the power series of the lower function P, with Q = 1 - P;
* above, Lentz's evaluation of the continued fraction for Q.

The number of terms grows with the square root of a, which is ample for both
expansions in their ranges. It is only applied to per-feature statistics
(one row per feature), so it never touches record rows, and no Python
worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation coefficients for g = 7 (nine terms), used for log-gamma.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)
_TINY = "1e-300D"


def log_gamma_sql(z: str) -> str:
    """SQL text of ln Gamma(z) for z >= 0.5."""
    zm = f"(({z}) - 1D)"
    series = " + ".join([f"{LANCZOS_COEFFICIENTS[0]!r}D"] + [
        f"({c!r}D / ({zm} + {i}D))" for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1)])
    t = f"({zm} + {LANCZOS_G + 0.5!r}D)"
    return f"(0.5D * ln(2D * pi()) + ({zm} + 0.5D) * ln({t}) - {t} + ln({series}))"


def _terms(a: str) -> str:
    return f"CAST(10D * sqrt({a}) + 100D AS INT)"


def _lower_series_sql(a: str, x: str) -> str:
    """P(a, x) by its power series (for x < a + 1)."""
    acc = (f"aggregate(sequence(1, {_terms(a)}), named_struct('t', 1D / {a}, 's', 1D / {a}), "
           f"(acc, n) -> named_struct('t', acc.t * {x} / ({a} + n), 's', acc.s + acc.t * {x} / ({a} + n)), "
           f"acc -> acc.s)")
    return f"({acc} * exp(-({x}) + ({a}) * ln({x}) - {log_gamma_sql(a)}))"


def _upper_fraction_sql(a: str, x: str) -> str:
    """Q(a, x) by Lentz's continued fraction (for x >= a + 1)."""
    b0 = f"(({x}) + 1D - ({a}))"
    init = (f"named_struct('b', {b0}, 'c', 1e300D, 'd', 1D / {b0}, 'h', 1D / {b0})")
    an = "(-CAST(i AS DOUBLE) * (CAST(i AS DOUBLE) - ({a})))".format(a=a)
    b = "(acc.b + 2D)"
    d_raw = f"({an} * acc.d + {b})"
    d = f"(1D / (CASE WHEN abs({d_raw}) < {_TINY} THEN {_TINY} ELSE {d_raw} END))"
    c_raw = f"({b} + {an} / acc.c)"
    c = f"(CASE WHEN abs({c_raw}) < {_TINY} THEN {_TINY} ELSE {c_raw} END)"
    step = f"named_struct('b', {b}, 'c', {c}, 'd', {d}, 'h', acc.h * {d} * {c})"
    acc = f"aggregate(sequence(1, {_terms(a)}), {init}, (acc, i) -> {step}, acc -> acc.h)"
    return f"(exp(-({x}) + ({a}) * ln({x}) - {log_gamma_sql(a)}) * {acc})"


def chi2_survival_sql(statistic: str, dof: str) -> str:
    """SQL text of P(X >= statistic) for X chi-square with ``dof`` degrees of freedom."""
    a, x = f"(CAST({dof} AS DOUBLE) / 2D)", f"(CAST({statistic} AS DOUBLE) / 2D)"
    return (f"CASE WHEN {statistic} IS NULL OR {dof} IS NULL THEN NULL "
            f"WHEN {dof} <= 0 OR {statistic} <= 0 THEN 1D "
            f"WHEN {x} < {a} + 1D THEN least(1D, greatest(0D, 1D - {_lower_series_sql(a, x)})) "
            f"ELSE least(1D, greatest(0D, {_upper_fraction_sql(a, x)})) END")


def chi2_p_value(statistic: str, dof: str) -> Column:
    """Column of the upper-tail chi-square probability of columns ``statistic`` at ``dof``."""
    return F.expr(chi2_survival_sql(f"`{statistic}`", f"`{dof}`"))
