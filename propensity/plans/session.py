"""Session helpers: the shared work folder and a per-session cache of trained models."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.RLock()
_TRAINED: dict[tuple, object] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when neither is set in a local session, as in tests, a
    fresh folder is created and registered as the checkpoint folder; on a
    cluster a machine-local folder would be invisible to the executors, so
    the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="propensity-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark does without generated methods of over 8,000 bytes, which Java would interpret row by row.

    Encoding all fields of a record right after the scan makes such methods.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh folder under the work root and read it back."""
    path = new_work_dir(df.sparkSession, purpose)
    with short_methods(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Share the rows of a table stored in few row groups among all cores; others stay as they are.

    For jobs that go over a table many times or do much work on each row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def cached_training(spark: SparkSession, key: tuple, version: tuple, build, release=lambda value: None):
    """Return what ``build`` made for ``key`` in this Spark application, made anew when ``version`` changes.

    Only one caller builds at a time. ``release`` gets the value that a newer one replaces.
    """
    full = (spark.sparkContext.applicationId,) + key
    with _LOCK:
        if full in _TRAINED and _TRAINED[full][0] != version:
            release(_TRAINED.pop(full)[1])
        if full not in _TRAINED:
            _TRAINED[full] = version, build()
        return _TRAINED[full][1]
