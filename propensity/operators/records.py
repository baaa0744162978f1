"""Delivery bookkeeping: repeated rows, current records, per-file audit, row numbers.

These work on raw delivered rows. Rows that agree on id, source_file and
loaded_at are copies of one delivered record, so those three columns stand
for the whole row wherever identical rows are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.operators.encode import _fields, all_valid
from propensity.spec import KEY, LOADED_AT, SOURCE_FILE


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of every column of a row and of which ones are null."""
    return F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once as identical rows, with their number of copies.

    Rows are grouped by id, source_file, loaded_at and a 64-bit hash of the
    whole row, so rows of one id that differ anywhere fall in different
    groups while the shuffle carries four narrow keys instead of whole
    rows. Partial aggregation collapses copies on the map side, so a group
    of copies holding a large share of the table costs one row per
    partition.
    """
    return (raw.groupBy(KEY, SOURCE_FILE, LOADED_AT, row_hash(raw).alias("_h"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(KEY, SOURCE_FILE, LOADED_AT, F.col("copies").cast("bigint")))


def latest_order(cols: Sequence[str] = (LOADED_AT, SOURCE_FILE)) -> Column:
    """Struct compared field by field: the later load wins, then the greater file name."""
    return F.struct(*[F.col(c) for c in cols])


def current_records(rows: DataFrame, key: str = KEY,
                    order: Sequence[str] = (LOADED_AT, SOURCE_FILE),
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest (loaded_at, source_file).

    ``max_by`` is associative and commutative, so the result is the same for
    any order and batching of the input, and Spark combines it partially on
    the map side before the shuffle by key. Rows still tied are identical.
    ``by`` names further grouping columns that depend only on the key (a
    hash bucket, say); input already partitioned on them is not shuffled
    again.
    """
    others = [c for c in rows.columns if c != key and c not in by]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), latest_order(order))
    return rows.groupBy(*by, key).agg(picked.alias("_row")).select(*by, key, "_row.*")


def merge_current(current: DataFrame, batch: DataFrame, key: str = KEY,
                  order: Sequence[str] = (LOADED_AT, SOURCE_FILE)) -> DataFrame:
    """Upsert a batch into a current table: the later row per key survives."""
    return current_records(current.unionByName(batch), key, order)


def quarantine_summary_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: rows, invalid rows, repeated rows, first and last load time.

    Repeated rows are rows minus distinct rows. Distinct rows are counted
    by grouping on (source_file, id, loaded_at, hash of the whole row); the
    second aggregation runs on those groups, already combined per file.
    """
    invalid = (~all_valid(_fields(raw))).cast("int")
    per_row = (raw.groupBy(SOURCE_FILE, KEY, LOADED_AT, row_hash(raw).alias("_h"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(invalid).alias("bad")))
    return per_row.groupBy(SOURCE_FILE).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("bad").cast("bigint").alias("invalid_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
    )


def number_rows(df: DataFrame, order: Sequence[str], partitions: int | None = None,
                out: str = "row_number") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window over the rows.

    Rows are range-partitioned on the order columns (into
    ``spark.sql.shuffle.partitions`` ranges unless ``partitions`` is given)
    and sorted within each partition, ties split by a per-row tiebreaker;
    each row records its partition and its place inside it
    (``monotonically_increasing_id`` minus the partition's base). That
    layout is fixed with a reliable checkpoint in the session's checkpoint
    folder, so retries and lost executors cannot reshuffle it. Partition
    sizes (one row per partition) become running offsets through a window
    over that small table, joined back by broadcast: the broadcast side is
    bounded by the number of partitions, not by the data.
    """
    from pyspark.sql import Window

    from propensity.plans.session import work_root

    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in the order columns may be numbered in any order among
    # themselves; a per-row tiebreaker lets range partitioning split a large
    # group of such rows instead of sending it to one task.
    keys = [F.col(c) for c in order] + [F.col("_tie")]
    layout = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    fixed = layout.checkpoint(eager=True)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (fixed.join(F.broadcast(offsets), "_pid")
            .select((F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(out),
                    *[F.col(c) for c in df.columns]))
