"""Who to offer first: customers ranked by predicted response, and what each tenth of a ranking gains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.operators.records import number_rows

#: Probabilities are counted in this many equal ranges, each ordered by a task of its own.
RANGES = 10_000


def rank_by_probability(scored: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a strictly higher ``probability``.

    Rows are counted per distinct probability before anything is ordered, so
    ties of any size cost one row, and no task sees more than one range.
    """
    span = F.floor(F.col("probability") * RANGES)
    counts = scored.groupBy("probability").agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", span)
    above = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (counts.groupBy("_range").agg(F.sum("_n").alias("_n"))
              .select("_range", above(Window.orderBy(F.desc("_range"))).alias("_higher")))
    within = above(Window.partitionBy("_range").orderBy(F.desc("probability")))
    ranks = (counts.withColumn("_within", within).join(ranges, "_range")
             .select("probability", (F.col("_higher") + F.col("_within") + 1).cast("bigint").alias("rank")))
    return scored.join(ranks, "probability").select(*scored.columns, "rank")


def _tenth(place: Column, total: int) -> Column:
    """Which of ten groups a place from 0 falls in; sizes differ by one at most, larger groups first."""
    size, larger = divmod(total, 10)
    in_larger = larger * (size + 1)
    tenth = F.floor(place / F.lit(size + 1))
    if size:
        tenth = F.when(place < in_larger, tenth).otherwise(larger + F.floor((place - in_larger) / F.lit(size)))
    return tenth.cast("bigint") + 1


def gain_by_decile(scored: DataFrame) -> DataFrame:
    """Responders reached by each tenth of the rows ``(probability, label)``, the likeliest first.

    ``reached`` is the share of all responders in this and the higher tenths,
    ``lift`` the tenth's response rate relative to that of all rows. Both are
    null without any responder. Fewer than ten rows give fewer groups.
    """
    placed = number_rows(scored.select("probability", "label", (-F.col("probability")).alias("_order")), ("_order",))
    total = scored.count()
    groups = placed.groupBy(_tenth(F.col("row_number") - 1, total).alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("responders"),
        F.min("probability").alias("lowest_probability"))
    # From here on there are ten rows.
    everything = Window.partitionBy()
    responders = F.sum("responders").over(everything)
    reached = F.sum("responders").over(Window.orderBy("decile"))
    return groups.select(
        "decile", "rows", "responders", "lowest_probability", F.try_divide(reached, responders).alias("reached"),
        F.try_divide(F.col("responders") / F.col("rows"), responders / F.sum("rows").over(everything)).alias("lift"))
