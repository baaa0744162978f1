"""Structured Streaming jobs over delivered record files.

All jobs read Parquet record files from a source folder as a file stream
with an explicit schema; progress lives in a checkpoint folder, so a job can
be stopped and started again at any point.

Ingestion and scoring write through Spark's file sink, which records the
files of each finished micro-batch, so readers see every row exactly once.
The other jobs keep a result that changes: ``foreachBatch`` writes each
attempt at batch ``N`` into a new folder and nothing is ever overwritten.

* ``run_ingest`` - encoded rows, valid and quarantined ones apart.
* ``run_profile`` - the column profile, a stateful streaming aggregation.
* ``run_daily_rate`` - response rate per batch date; late files update
  their own date (no watermark drops them: the state is one row per date).
* ``run_scoring`` - predictions of a fixed trained model.
* ``run_fitted_state`` - the counts behind the fitted training state.
* ``run_current_records`` - the latest record per customer.
* ``run_labelled_requests`` - requests with the outcome observed last, for
  requests and outcomes that arrive in any order.

The last two merge each batch into a table of hash buckets of the id,
rewriting only the buckets a batch touches.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from propensity.operators import encode, features as feat, outcomes, records
from propensity.operators.profile import _stat_aggregates, _stat_rows
from propensity.sources.tables import record_schema
from propensity.spec import ENCODED_COLUMNS, KEY, LABEL_SOURCE, LOADED_AT, SOURCE_FILE

DATE_PATTERN = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?=/|\z)"


def record_stream(spark: SparkSession, source_dir: str, labelled: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of delivered record files with the record schema."""
    reader = spark.readStream.schema(record_schema(labelled))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None, name: str, output_mode: str = "append") -> StreamingQuery:
    """Start a job that hands each micro-batch to ``handler`` or, given a folder, appends to it by ``status``."""
    writer = stream.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if isinstance(handler, str):
        writer = writer.format("parquet").partitionBy("status").option("path", handler)
    else:
        writer = writer.foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing batch ``batch_id``."""
    return os.path.join(root, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_latest_batch(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest batch under ``root`` with a finished attempt."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return None
    names = [b.getPath().getName() for b in fs.listStatus(path)]
    for number in sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True):
        for attempt in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path, f"batch_id={number}")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                return spark.read.parquet(attempt.getPath().toString())
    return None


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# --------------------------------------------------------------------------
# Ingestion with quarantine


def run_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None,
               max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Encode arriving labelled records into ``out_dir``, valid and quarantined rows apart."""
    stream = encode.by_status(record_stream(spark, source_dir, True, max_files_per_trigger))
    return _run(_start(stream, out_dir, checkpoint, available_now, processing_time, "ingest"), wait)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed valid rows and the quarantine written by ``run_ingest``."""
    return encode.read_valid(spark, out_dir), encode.read_quarantine(spark, out_dir)


# --------------------------------------------------------------------------
# Running profile


def run_profile(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep count, max, min, mean and stddev of every encoded column up to date.

    The aggregation buffers live in the state store; each micro-batch
    updates them with its rows only, and the sink rewrites the small profile.
    """
    stream = encode.encode_records(record_stream(spark, source_dir, True, max_files_per_trigger))
    agg = stream.selectExpr(*_stat_aggregates(ENCODED_COLUMNS))
    target = os.path.join(out_dir, "profile")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.selectExpr(_stat_rows(ENCODED_COLUMNS)).coalesce(1).write.parquet(_attempt_path(target, batch_id))

    return _run(_start(agg, handle, checkpoint, available_now, processing_time, "profile", "complete"), wait)


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_batch(spark, os.path.join(out_dir, "profile"))


# --------------------------------------------------------------------------
# Daily response rate by batch date


def batch_date(source_file) -> F.Column:
    """The first path segment written as YYYY-MM-DD, as a date; null if there is none or no such day."""
    return F.regexp_extract(source_file, DATE_PATTERN, 1).try_cast("date")


def run_daily_rate(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None,
                   max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Records, responders and rate per batch date; late rows update their own date."""
    stream = encode.encode_records(record_stream(spark, source_dir, True, max_files_per_trigger))
    counts = (stream.groupBy(batch_date(F.col(SOURCE_FILE)).alias("batch_date"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col(LABEL_SOURCE) == 1).alias("responders")))
    target = os.path.join(out_dir, "daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("batch_date", F.col("records").cast("bigint"), F.col("responders").cast("bigint"),
                      (F.col("responders") / F.col("records")).alias("rate"))
         .write.parquet(_attempt_path(target, batch_id)))

    return _run(_start(counts, handle, checkpoint, available_now, processing_time, "daily", "complete"), wait)


def read_daily_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_batch(spark, os.path.join(out_dir, "daily"))


# --------------------------------------------------------------------------
# Scoring with a fixed model


def run_scoring(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Predict arriving requests with the state and tuned model saved in ``model_dir``."""
    from propensity.plans import scoring
    from propensity.plans.runs import load_model

    state, model = load_model(spark, model_dir)
    stream = scoring.score_or_reject(model, record_stream(spark, source_dir, False, max_files_per_trigger), state)
    return _run(_start(stream, out_dir, checkpoint, available_now, processing_time, "scoring"), wait)


def read_scored(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The predictions and the rejected requests written by ``run_scoring``."""
    from propensity.plans import scoring

    return scoring.read_scored(spark, out_dir)


# --------------------------------------------------------------------------
# Fitted training state


def run_fitted_state(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Count valid records per feature value and label, from which ``read_fitted_state`` derives the fitted state.

    Premiums are counted unscaled, so a new lowest or highest one changes how
    all earlier ones are scaled without reading them again.
    """
    stream = encode.encode_records(record_stream(spark, source_dir, True, max_files_per_trigger))
    target = os.path.join(out_dir, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(_attempt_path(target, batch_id))

    return _run(_start(feat.unscaled_contingency(stream), handle, checkpoint, available_now, processing_time,
                       "fitted-state", "complete"), wait)


def read_fitted_state(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Per prepared feature its test statistic, selection and categories, with record count, premium range and share."""
    counts = read_latest_batch(spark, os.path.join(out_dir, "counts"))
    return None if counts is None else feat.fitted_state(counts)


# --------------------------------------------------------------------------
# Tables that later rows correct


def bucket_of(key: F.Column, buckets: int) -> F.Column:
    """Hash bucket of a customer id, 0..buckets-1, the same in every run."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def _table_buckets(spark: SparkSession, base: str) -> int | None:
    """The bucket count a current table was created with, or None for a new table."""
    _, path, fs = _fs(spark, base)
    if not fs.exists(path):
        return None
    counts = sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
                    if st.getPath().getName().startswith("buckets="))
    return counts[0] if counts else None


def _read_manifest(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, str] | None:
    """Bucket -> folder of its newest version after a batch, the last one if none is named."""
    jvm, path, fs = _fs(spark, os.path.join(root, "manifests"))
    if batch_id is None:
        if not fs.exists(path):
            return None
        done = [int(m.getPath().getName()) for m in fs.listStatus(path) if m.getPath().getName().isdecimal()]
        if not done:
            return None
        batch_id = max(done)
    file = jvm.org.apache.hadoop.fs.Path(path, str(batch_id))
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        versions = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return {int(bucket): folder for bucket, folder in versions.items()}


def _write_manifest(spark: SparkSession, root: str, batch_id: int, versions: dict[int, str]) -> None:
    """Finish a batch: its manifest appears whole, under its final name, or not at all."""
    jvm, path, fs = _fs(spark, os.path.join(root, "manifests"))
    draft = jvm.org.apache.hadoop.fs.Path(path, f"draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(versions).encode()))
    finally:
        out.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(path, str(batch_id))):
        raise RuntimeError(f"cannot finish batch {batch_id} of {root}")


def _claim(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Bind a new table to a checkpoint folder; refuse one whose progress belongs to another table."""
    def read(path: str) -> str | None:
        jvm, file, fs = _fs(spark, path)
        if not fs.exists(file):
            return None
        stream = fs.open(file)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(path: str, name: str) -> None:
        _, file, fs = _fs(spark, path)
        out = fs.create(file, False)
        try:
            out.write(bytearray(name.encode()))
        finally:
            out.close()

    mine, theirs = os.path.join(root, "table-name"), os.path.join(checkpoint, "table-name")
    name, claimed = read(mine), read(theirs)
    _, progress, fs = _fs(spark, os.path.join(checkpoint, "offsets"))
    if name != claimed and not (name is None and not fs.exists(progress)):
        raise ValueError(f"{root} was not built with the progress kept in {checkpoint}")
    if claimed is None:
        if fs.exists(progress):
            raise ValueError(f"the progress in {checkpoint} belongs to another job")
        claimed = uuid.uuid4().hex
        write(theirs, claimed)
    if name is None:
        write(mine, claimed)


def _run_merged(stream: DataFrame, base: str, checkpoint: str, reduce, buckets: int | None, name: str,
                available_now: bool, processing_time: str | None, wait: bool) -> StreamingQuery:
    """Merge each micro-batch into the table at ``base``, whose rows have the columns of ``stream``.

    The table is split into hash buckets of the id. Their number is fixed
    when the table is created (``buckets``, else the session's shuffle
    partitions; size it so a bucket holds a few hundred MB) and recorded in
    the table's path, so later runs reuse it whatever they pass. Batch ``N``
    rewrites only the buckets its ids fall into and then writes a manifest
    naming the newest version of every bucket. Merging reads the manifest of
    the batch before, so its cost does not grow with the stream's age.

    ``reduce(rows, by)`` boils rows down to those worth keeping, grouped by
    ``by`` too. It is applied to the batch first, so an id delivered very
    often costs one row per task, and then to each touched bucket. A table
    belongs to one checkpoint folder; another one is an error.
    """
    spark, schema = stream.sparkSession, stream.schema
    _claim(spark, base, checkpoint)
    buckets = _table_buckets(spark, base) or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = os.path.join(base, f"buckets={buckets}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _read_manifest(spark, root, batch_id) is not None:
            return  # finished before a restart
        versions = (_read_manifest(spark, root, batch_id - 1) or {}) if batch_id else {}
        latest = reduce(batch, ()).withColumn("bucket", bucket_of(F.col(KEY), buckets)).persist()
        try:
            # At most ``buckets`` numbers reach the Spark driver.
            touched = {r[0] for r in latest.select("bucket").distinct().collect()}
            previous = [versions[b] for b in touched if b in versions]
            merged = latest
            if previous:
                old = spark.read.schema(schema).parquet(*previous)
                merged = merged.unionByName(old.withColumn("bucket", bucket_of(F.col(KEY), buckets)))
            attempt = _attempt_path(root, batch_id)
            reduce(merged.repartition("bucket"), ("bucket",)).write.partitionBy("bucket").parquet(attempt)
        finally:
            latest.unpersist()
        _write_manifest(spark, root, batch_id, versions | {b: f"{attempt}/bucket={b}" for b in touched})

    return _run(_start(stream, handle, checkpoint, available_now, processing_time, name), wait)


def _read_merged(spark: SparkSession, base: str, schema: StructType) -> DataFrame | None:
    """The newest version of every bucket of such a table."""
    buckets = _table_buckets(spark, base)
    if buckets is None:
        return None
    paths = list((_read_manifest(spark, os.path.join(base, f"buckets={buckets}")) or {}).values())
    return spark.read.schema(schema).parquet(*paths) if paths else None


# --------------------------------------------------------------------------
# Current record per customer


def run_current_records(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        max_files_per_trigger: int | None = None, wait: bool = True,
                        buckets: int | None = None) -> StreamingQuery:
    """Keep the latest row per id: the one with the greatest (loaded_at, source_file), whatever the order."""
    return _run_merged(record_stream(spark, source_dir, True, max_files_per_trigger), os.path.join(out_dir, "current"),
                       checkpoint, lambda rows, by: records.current_records(rows, by=by), buckets, "current",
                       available_now, processing_time, wait)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current table."""
    return _read_merged(spark, os.path.join(out_dir, "current"), record_schema(True))


# --------------------------------------------------------------------------
# Requests labelled as their outcomes arrive

OUTCOME_SCHEMA = f"{KEY} bigint, requested_at timestamp, {LABEL_SOURCE} string, {LOADED_AT} timestamp"


def run_labelled_requests(spark: SparkSession, requests_dir: str, outcomes_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None, wait: bool = True,
                          buckets: int | None = None) -> StreamingQuery:
    """Label requests as outcomes arrive, in a table that later outcomes correct.

    Either side may come first, by any time: requests without an outcome and
    outcomes without a request wait in the table, not in memory.
    """
    reader = spark.readStream.schema(OUTCOME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    both = outcomes.request_or_outcome(record_stream(spark, requests_dir, False, max_files_per_trigger),
                                       reader.parquet(outcomes_dir))
    return _run_merged(both, os.path.join(out_dir, "requests"), checkpoint, outcomes.match_outcomes, buckets,
                       "labelled-requests", available_now, processing_time, wait)


def read_labelled_requests(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The requests that have an outcome by now, in the layout of labelled records."""
    schema = StructType([*record_schema(True), StructField("observed_at", TimestampType())])
    rows = _read_merged(spark, os.path.join(out_dir, "requests"), schema)
    return None if rows is None else rows.filter(
        F.col(SOURCE_FILE).isNotNull() & F.col(LABEL_SOURCE).isNotNull()).drop("observed_at")
