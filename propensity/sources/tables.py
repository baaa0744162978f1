"""Readers for the record tables, always with an explicit schema.

Delivered records keep every field as raw text; only the customer number,
the source file and the load time are typed. Reading with a declared schema
(never inference) keeps the plan stable and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from propensity.spec import ATTRIBUTES, KEY, LABEL_SOURCE, LOADED_AT, SOURCE_FILE


def record_schema(labelled: bool = True) -> StructType:
    """Schema of delivered records: id, attribute text, label text, delivery metadata."""
    fields = [StructField(KEY, LongType(), True)]
    fields += [StructField(c, StringType(), True) for c in ATTRIBUTES]
    if labelled:
        fields.append(StructField(LABEL_SOURCE, StringType(), True))
    fields += [StructField(SOURCE_FILE, StringType(), True), StructField(LOADED_AT, TimestampType(), True)]
    return StructType(fields)


CSV_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("line", StringType(), True),
])


#: Name of the column that tells apart rows with equal content.
POSITION = "_position"


def read_records(spark: SparkSession, path: str, labelled: bool = True, positions: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Read a Parquet table of delivered records (labelled or scoring requests).

    ``positions`` adds a hash of each row's file and place in it, so that
    copies of a record can be drawn independently. ``partitions`` spreads
    the rows of a table stored in few large row groups by a shuffle.
    """
    df = spark.read.schema(record_schema(labelled)).parquet(path)
    if positions:
        df = df.select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(POSITION))
    return df.repartition(partitions) if partitions else df


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of delivered CSV lines: file_name, line_no, line."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def table_version(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and change times of a table's files, folded into one value that changes with them."""
    jvm, files = spark._jvm, []
    where = jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(where, True)
    while found.hasNext():
        f = found.next()
        files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return len(files), hash(tuple(sorted(files)))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def labelled_records(spark: SparkSession, folder: str, positions: bool = False) -> DataFrame:
    return read_records(spark, table_path(folder, "policy_responses"), labelled=True, positions=positions)


def scoring_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "scoring_requests"), labelled=False)


def csv_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv_lines(spark, table_path(folder, "csv_drops"))
