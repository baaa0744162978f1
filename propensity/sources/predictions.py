"""Writing predictions as CSV: a distributed folder, or one positional file.

``write_predictions`` writes one part file per partition, in parallel, with
the header ``id,Response`` and a chosen line end. ``export_positional``
writes the positional single-file format: ids are row positions and every
line, the header included, ends in a bare carriage return. Rows are numbered
in parallel; one executor task then sorts them, spilling to disk where
needed, and writes the file, which is renamed to its final name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.records import number_rows

PREDICTION_SCHEMA = "id bigint, Response double"


def write_predictions(predictions: DataFrame, path: str, line_sep: str = "\n",
                      mode: str = "errorifexists") -> None:
    """Write id,Response CSV part files; values are written as 0.0 / 1.0."""
    (predictions.select(F.col("id").cast("bigint"), F.col("Response").cast("double"))
     .write.mode(mode).option("header", True).option("lineSep", line_sep).csv(path))


def read_predictions(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a folder written by ``write_predictions``."""
    return (spark.read.schema(PREDICTION_SCHEMA).option("header", True)
            .option("lineSep", line_sep).csv(path))


def positional_predictions(predictions: DataFrame,
                           order: tuple[str, ...] = ("loaded_at", "source_file", "id")) -> DataFrame:
    """Replace the id by the row's position 1..n in ``order``."""
    numbered = number_rows(predictions, order)
    return numbered.select(F.col("row_number").alias("id"), F.col("Response").cast("double"))


def export_positional(predictions: DataFrame, target: str,
                      order: tuple[str, ...] = ("loaded_at", "source_file", "id")) -> None:
    """Write the positional single file; an existing ``target`` is an error, never replaced.

    The file is written in a new folder next to ``target``, so taking its
    final name moves no data; that folder is removed afterwards.
    """
    spark = predictions.sparkSession
    Path = spark._jvm.org.apache.hadoop.fs.Path
    fs = Path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(Path(target)):
        raise FileExistsError(target)
    folder = f"{target}.{uuid.uuid4().hex}"
    (positional_predictions(predictions, order).repartition(1).sortWithinPartitions("id")
     .write.option("header", True).option("lineSep", "\r").csv(folder))
    part = fs.globStatus(Path(folder, "part-*"))[0].getPath()
    if not fs.rename(part, Path(target)):
        raise FileExistsError(target)
    fs.delete(Path(folder), True)
