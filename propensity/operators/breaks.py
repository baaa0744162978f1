"""When a group's response rate changed for good: its dates cut into periods of steady rates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.parsing import encode_valid_field
from propensity.operators.encode import all_valid
from propensity.operators.records import latest_order
from propensity.spec import ENCODED_COLUMNS, KEY, LABEL_SOURCE

#: What a further period must gain, in twice the log-likelihood.
PENALTY = 20.0
#: Costs closer than this count as equal.
_SAME = 1e-7


def _log_likelihood(hits: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``hits * ln(hits / size)``, 0 without hits."""
    return hits * np.log(np.where(hits > 0, hits, size) / size)


def steady_periods(customers: np.ndarray, responders: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Cut a series of days into periods (first day, day after the last) at the least total cost.

    A period costs ``penalty`` less twice the log-likelihood of one constant
    rate. Among equal costs the fewest periods win, then the earliest breaks.
    """
    days = len(customers)
    n, r = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (customers, responders))
    best, periods, ends = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for start in range(days - 1, -1, -1):
        size, hits = n[start + 1 :] - n[start], r[start + 1 :] - r[start]
        total = penalty - 2 * (_log_likelihood(hits, size) + _log_likelihood(size - hits, size)) + best[start + 1 :]
        good = np.flatnonzero(total <= total.min() + _SAME)
        few = good[periods[good + start + 1] == periods[good + start + 1].min()]
        ends[start] = end = few[0] + start + 1
        best[start], periods[start] = total[few[0]], periods[end] + 1
    found, start = [], 0
    while start < days:
        found.append((start, int(ends[start])))
        start = int(ends[start])
    return found


def rate_breaks(daily: DataFrame, group: str, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady response rates from ``(group, date, customers, responders)``.

    Returns group, ``from_date``, ``to_date``, ``customers``, ``responders``
    and ``rate``. A task sees one row per date of a group, however many
    customers the group has.
    """
    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        customers, responders = (np.asarray(table.column(c)) for c in ("customers", "responders"))
        cuts = steady_periods(customers, responders, penalty)
        first, last = pa.array([a for a, _ in cuts]), pa.array([b - 1 for _, b in cuts])
        sums = [np.array([x[a:b].sum() for a, b in cuts]) for x in (customers, responders)]
        return pa.table([table.column(group).take(first), table.column("date").take(first), table.column("date").take(last),
                         pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[1] / sums[0])],
                        names=[group, "from_date", "to_date", "customers", "responders", "rate"])
    kind = daily.schema[group].dataType.simpleString()
    return (daily.select(group, "date", "customers", "responders").groupBy(group)
            .applyInArrow(cut, f"{group} {kind}, from_date date, to_date date, customers bigint, responders bigint, rate double"))


def customers_by_date(raw: DataFrame, group: str, date: Column) -> DataFrame:
    """Customers and responders per ``group`` and date: each customer once, as known last, on the earliest ``date``.

    Customers whose latest record is unreadable or who have no date are left out.
    """
    latest = raw.groupBy(KEY).agg(F.max_by(F.struct(*ENCODED_COLUMNS), latest_order()).alias("_row"), F.min(date).alias("date"))
    known = latest.select("_row.*", "date").filter(F.col("date").isNotNull() & all_valid(ENCODED_COLUMNS))
    return known.groupBy(encode_valid_field(group).alias(group), "date").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(encode_valid_field(LABEL_SOURCE) == 1).alias("responders"))
