"""Choosing customers for an offer round when regions and sales channels can take only so many.

Customers are counted per region, channel and level of their value. From
these counts follows how many to choose in each combination; there, the
most valuable ones are taken. The counts depend on how many combinations
there are, not on how many customers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values within 0.2% of each other share a level; choices may fall short of the best by about as much again.
PRECISION = 0.002
#: Customers of equal value are told apart in groups of about this size.
GROUP = 100_000


class _Plan:
    """How many to choose per combination of region and channel, with the value of one more and of the last one."""

    def __init__(self, levels: np.ndarray, values: np.ndarray, counts: np.ndarray, room: tuple[np.ndarray, np.ndarray]):
        """``levels`` has a (region, channel) pair for each value, ordered by falling value."""
        self.spare = [r.copy() for r in room]
        self.used = [np.zeros_like(r) for r in room]
        self.quota = np.zeros((len(room[0]), len(room[1])), dtype=np.int64)
        # One more customer's value and the last one's, and for how many customers these hold.
        self.more, self.last = np.full(self.quota.shape, -np.inf), np.full(self.quota.shape, np.inf)
        self.more_for, self.last_for = np.zeros_like(self.quota), np.zeros_like(self.quota)
        self.cells: dict[tuple[int, int], tuple[list, list]] = {}
        for (r, c), value, count in zip(levels.tolist(), values.tolist(), counts.tolist()):
            worth, ends = self.cells.setdefault((r, c), ([], [0]))
            worth.append(value)
            ends.append(ends[-1] + count)
        self.cells = {cell: (np.array(worth), np.array(ends)) for cell, (worth, ends) in self.cells.items()}
        for cell in self.cells:
            self.change(cell, 0)
        for (r, c), count in zip(levels.tolist(), counts.tolist()):
            self.add(r, c, count)

    def change(self, cell: tuple[int, int], by: int) -> None:
        self.quota[cell] += by
        chosen, (worth, ends) = self.quota[cell], self.cells[cell]
        after, at = np.searchsorted(ends, chosen, "right") - 1, np.searchsorted(ends, chosen, "left") - 1
        self.more[cell], self.more_for[cell] = ((worth[after], ends[after + 1] - chosen) if after < len(worth)
                                                else (-np.inf, 0))
        self.last[cell], self.last_for[cell] = (worth[at], chosen - ends[at]) if chosen else (np.inf, 0)

    def add(self, r: int, c: int, count: int) -> None:
        """Choose up to ``count`` more customers where region and channel have room."""
        count = min(count, int(self.spare[0][r]), int(self.spare[1][c]))
        if count:
            self.change((r, c), count)
            self.move(0, r, count)
            self.move(1, c, count)

    def move(self, side: int, at: int, count: int) -> None:
        self.spare[side][at] -= count
        self.used[side][at] += count

    def exchange(self, least: float) -> np.ndarray | None:
        """Carry out one chain of exchanges that gains over ``least`` per added customer.

        Chains are cycles in a graph of regions, channels and, as node 0,
        the customers left out. Without such a chain, returns the nodes'
        potentials, from which the prices of places follow.
        """
        n, regions = 1 + sum(self.quota.shape), 1 + self.quota.shape[0]
        gain = np.full((n, n), -np.inf)
        gain[1:regions, regions:], gain[regions:, 1:regions] = self.more - least, -self.last.T
        gain[0, 1:regions] = np.where(self.spare[0] > 0, 0, -np.inf)
        gain[1:regions, 0] = np.where(self.used[0] > 0, 0, -np.inf)
        gain[regions:, 0] = np.where(self.spare[1] > 0, 0, -np.inf)
        gain[0, regions:] = np.where(self.used[1] > 0, 0, -np.inf)
        potential, parent = np.zeros(n), np.arange(n)
        while True:
            reached = potential[:, None] + gain
            source = reached.argmax(axis=0)
            best = reached[source, np.arange(n)]
            better = best > potential + 1e-12
            if not better.any():
                return potential
            potential, parent = np.where(better, best, potential), np.where(better, source, parent)
            ahead = parent
            for _ in range(n.bit_length()):
                ahead = ahead[ahead]
            cyclic = ahead[parent[ahead] != ahead]
            if len(cyclic):
                break
        chain = [int(cyclic[0])]
        while parent[chain[-1]] != chain[0]:
            chain.append(int(parent[chain[-1]]))
        steps = [(int(parent[node]), node) for node in chain]
        self.apply(steps, regions)
        return None

    def apply(self, steps: list[tuple[int, int]], regions: int) -> None:
        changes, room = [], []
        for a, b in steps:
            if a and b:
                adds = a < regions
                cell = (a - 1, b - regions) if adds else (b - 1, a - regions)
                room.append((self.more_for if adds else self.last_for)[cell])
                changes.append((self.change, cell, 1 if adds else -1))
            else:
                node = a or b
                side, at = (0, node - 1) if node < regions else (1, node - regions)
                fills = (a == 0) == (side == 0)
                room.append((self.spare if fills else self.used)[side][at])
                changes.append((lambda place, by: self.move(*place, by), (side, at), 1 if fills else -1))
        count = int(min(room))
        for act, where, sign in changes:
            act(where, sign * count)


def plan_quotas(levels: np.ndarray, values: np.ndarray, counts: np.ndarray,
                room: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customers to choose per region and channel, and the price of a place in each region and channel.

    Starts with the most valuable customers that fit and exchanges them
    until nothing noteworthy is gained.
    """
    order = np.argsort(-values, kind="stable")
    plan = _Plan(levels[order], values[order], counts[order], room)
    chosen = sum(int(u) for u in plan.used[0])
    reached = sum(float(worth @ np.clip(plan.quota[cell] - ends[:-1], 0, np.diff(ends)))
                  for cell, (worth, ends) in plan.cells.items())
    least = PRECISION * reached / max(1, chosen)
    while (potential := plan.exchange(least)) is None:
        pass
    for r, c in levels[order].tolist():
        plan.add(r, c, int(plan.more_for[r, c]))
    regions = 1 + len(room[0])
    return (plan.quota, np.maximum(0, potential[0] - potential[1:regions]),
            np.maximum(0, potential[regions:] - potential[0]))


def choose_within_limits(customers: DataFrame, key: str, groups: tuple[str, str], value: str,
                         share: float = 0.1) -> DataFrame:
    """Add ``chosen``: at most ``share`` (rounded up) of each group's customers, with the greatest sum of values.

    ``groups`` names two columns, say region and channel; both limits hold.
    ``bound``, summed over all rows, is an upper bound for the largest
    possible sum: what places cost, plus what a customer is worth beyond
    that. Customers worth nothing are not chosen.
    ``customers`` is read several times and should be stored.
    """
    spark, (a, b) = customers.sparkSession, groups
    level = F.floor(F.log(F.col(value)) / math.log1p(PRECISION))
    counted = (customers.groupBy(a, b, F.when(F.col(value) > 0, level).alias("level"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("value")).toPandas())
    codes, sizes, room = [], [], []
    for name in groups:
        size = counted.groupby(name)["n"].sum()
        codes.append(size.index)
        sizes.append(size.to_numpy())
        room.append(np.array([math.ceil(round(share * int(n), 9)) for n in size], dtype=np.int64))
    worthy = counted[counted["value"] > 0]
    cells = np.stack([codes[k].get_indexer(worthy[name]) for k, name in enumerate(groups)], axis=1)
    quota, *prices = plan_quotas(cells, worthy["value"].to_numpy(), worthy["n"].to_numpy(), tuple(room))

    pairs = np.unique(np.stack([codes[k].get_indexer(counted[name]) for k, name in enumerate(groups)], axis=1), axis=0)
    each = [prices[k] * room[k] / np.maximum(1, sizes[k]) for k in (0, 1)]
    limits = spark.createDataFrame(
        [(int(codes[0][i]), int(codes[1][j]), int(quota[i, j]), float(prices[0][i] + prices[1][j]),
          float(each[0][i] + each[1][j])) for i, j in pairs.tolist()],
        f"{a} bigint, {b} bigint, _quota bigint, _price double, _places double")

    parts = int(counted["n"].sum()) // GROUP + 1
    rows = customers.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    same = [a, b, value, "_part"]
    earlier = Window.partitionBy(a, b).orderBy(F.desc(value), "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*same).agg(F.count(F.lit(1)).alias("_n"))
              .select(*same, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*same).orderBy(key))
    chosen = (rows.join(before, same).join(limits, [a, b])
              .withColumn("chosen", (place <= F.col("_quota")) & (F.col(value) > 0)))
    bound = F.col("_places") + F.greatest(F.lit(0.0), F.col(value) - F.col("_price"))
    return chosen.select(*customers.columns, "chosen", bound.alias("bound"))
