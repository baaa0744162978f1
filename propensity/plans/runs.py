"""Path-based jobs: train, score, train-and-score, load delivered CSV lines.

Each job takes input and output paths and writes its results as tables.
Output folders must not exist yet: jobs never replace or delete data they
did not write in the same run.

``train_response_model_job(spark, records_path, out)`` writes

* ``encoded/`` - every delivered record, encoded, partitioned by
  ``status=valid`` / ``status=quarantine`` (one scan of the raw text feeds
  both; later steps read the compact typed rows),
* ``profile/summary`` and ``profile/correlation``,
* ``state/`` - the fitted premium range, selected features, category map
  and class share as one JSON line,
* ``model/tuned`` (and ``model/first``) - the forests,
* ``metrics/`` and ``tuning/`` - hold-out metrics and the grid scores.

``score_customers_job(spark, model_dir, requests_path, out)`` reads the
state and tuned model, goes over the requests once into ``requests/`` (kept
by status) and from there writes ``predictions/`` (CSV ``id,Response``) and
``rejected/`` (rows set aside, with reasons).
"""

from __future__ import annotations

import os

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.metrics import confusion_aggregates, metric_columns
from propensity.operators import calibration, encode, explain, forest, limits, outcomes, profile
from propensity.operators.evaluation import COUNTS
from propensity.operators.records import current_records
from propensity.operators.targeting import rank_by_probability
from propensity.plans import scoring, training
from propensity.plans.session import short_methods, spread, stored
from propensity.plans.training import FittedState
from propensity.sources import csv_drops as csvsrc
from propensity.sources import predictions as predsink
from propensity.sources.tables import POSITION, read_csv_lines, read_records
from propensity.spec import (
    ATTRIBUTES,
    DEFAULT_SPEC,
    ENCODED_COLUMNS,
    KEY,
    LABEL_SOURCE,
    LOADED_AT,
    SOURCE_FILE,
    ModelSpec,
)


def save_state(spark: SparkSession, state: FittedState, path: str) -> None:
    spark.createDataFrame([(state.to_json(),)], "state string").coalesce(1) \
        .write.text(path)


def load_state(spark: SparkSession, path: str) -> FittedState:
    return FittedState.from_json(spark.read.text(path).first()[0])


def load_model(spark: SparkSession, model_dir: str) -> tuple[FittedState, RandomForestClassificationModel]:
    """The fitted state and tuned forest that a training run wrote."""
    return (load_state(spark, os.path.join(model_dir, "state")),
            RandomForestClassificationModel.load(os.path.join(model_dir, "model", "tuned")))


def train_response_model_job(spark: SparkSession, records_path: str, out: str,
                             spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Train from a table of raw labelled records; returns the metrics of the first and tuned forest."""
    return train_from_records(read_records(spark, records_path, labelled=True, positions=True), out, spec)


def train_from_records(raw: DataFrame, out: str, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Train from raw labelled records and write everything below ``out``; returns the metrics.

    Copies of a record are drawn one by one where ``raw`` has row positions.
    """
    spark = raw.sparkSession
    encoded_path = os.path.join(out, "encoded")
    with short_methods(spark):
        encode.by_status(spread(raw)).write.partitionBy("status").parquet(encoded_path)
    records = encode.read_valid(spark, encoded_path)
    # One profile pass also yields the premium range, the class counts and
    # the means that seed the covariance pass.
    summary_path = os.path.join(out, "profile", "summary")
    profile.summary_stats(records).write.parquet(summary_path)
    stats = {r["column_name"]: r for r in spark.read.parquet(summary_path).collect()}
    label = stats[LABEL_SOURCE]
    n = label["n"]
    if not n:
        positives = 0
    elif label["min"] >= 0 and label["max"] <= 1:
        # With 0/1 labels the responders are the label's sum, n * mean, exact after rounding.
        positives = int(round(label["mean"] * n))
    else:
        positives = records.filter(F.col(LABEL_SOURCE) == 1).count()
    means = {c: stats[c]["mean"] for c in ATTRIBUTES}
    profile.correlation_matrix(records, means=means).write.parquet(
        os.path.join(out, "profile", "correlation"))
    premium = stats[spec.premium_column]
    counts = {"lo": premium["min"], "hi": premium["max"], "n": n, "pos": positives}
    trained = training.train_model(records, spec, counts=counts)
    try:
        save_state(spark, trained.state, os.path.join(out, "state"))
        trained.first.write().save(os.path.join(out, "model", "first"))
        trained.tuned.write().save(os.path.join(out, "model", "tuned"))
        trained.metrics.write.parquet(os.path.join(out, "metrics"))
        spark.createDataFrame([(b, r, b == trained.tuning.best_bins) for b, r in trained.tuning.scores],
                              "max_bins bigint, validation_roc double, best boolean") \
            .write.parquet(os.path.join(out, "tuning"))
    finally:
        training.release(trained)
    return spark.read.parquet(os.path.join(out, "metrics"))


def score_customers_job(spark: SparkSession, model_dir: str, requests_path: str, out: str,
                        spec: ModelSpec = DEFAULT_SPEC, line_sep: str = "\n") -> DataFrame:
    """Score requests with a trained model folder; returns the written predictions."""
    state, model = load_model(spark, model_dir)
    raw = read_records(spark, requests_path, labelled=False)
    requests = os.path.join(out, "requests")
    scoring.score_or_reject(model, raw, state, spec).write.partitionBy("status").parquet(requests)
    predictions, rejected = scoring.read_scored(spark, requests)
    rejected.write.parquet(os.path.join(out, "rejected"))
    pred_path = os.path.join(out, "predictions")
    predsink.write_predictions(predictions, pred_path, line_sep=line_sep)
    return predsink.read_predictions(spark, pred_path, line_sep=line_sep)


def train_and_score_job(spark: SparkSession, records_path: str, requests_path: str, out: str,
                        spec: ModelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """The whole run; returns (predictions, metrics). Model and state go to ``out/training``."""
    model_dir = os.path.join(out, "training")
    metrics = train_response_model_job(spark, records_path, model_dir, spec)
    predictions = score_customers_job(spark, model_dir, requests_path, os.path.join(out, "scoring"), spec)
    return predictions, metrics


def rank_customers(model: RandomForestClassificationModel, state: FittedState, raw: DataFrame, out: str,
                   spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write customers in the order to make the offer in: id, loaded_at, probability, rank.

    A customer with several requests is ranked by the latest one.
    """
    rows = current_records(scoring.prepare_scoring_set(raw, state, spec).rows)
    vec = forest.with_model_columns(rows, state.selected, state.cmap.sizes(), label=None)
    scored = forest.predict_probability(model, vec).select(KEY, LOADED_AT, "probability")
    (rank_by_probability(scored).repartitionByRange("rank", KEY).sortWithinPartitions("rank", KEY)
     .write.parquet(out))
    return raw.sparkSession.read.parquet(out)


def calibrated_requests(trained: training.TrainedModel, raw: DataFrame, out: str,
                        spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit the calibration on the check rows, save it below ``out`` and apply it to each distinct request.

    ``IsotonicRegressionModel.load(out + "/calibration")`` reads it for later scoring.
    """
    check = trained.model_rows.filter(F.col("subset") == "check")
    fitted = calibration.fit_calibration(forest.predict_probability(trained.tuned, check))
    fitted.write().save(os.path.join(out, "calibration"))
    rows = scoring.prepare_scoring_set(raw, trained.state, spec).rows.dropDuplicates([KEY, SOURCE_FILE, LOADED_AT])
    scored = scoring.predict_probability(trained.tuned, rows, trained.state)
    return calibration.calibrate(scored, fitted).select(KEY, SOURCE_FILE, LOADED_AT, "probability", "calibrated")


def offers_within_limits(trained: training.TrainedModel, raw: DataFrame, out: str, share: float = 0.1,
                         spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Choose customers for an offer round: at most ``share`` of those of each sales channel and of each region.

    A customer counts with the latest request. Below ``out``, ``contacts``
    lists the chosen customers of each channel, the most promising first,
    and ``summary`` holds the responses expected of them and an upper bound
    for what any choice could reach.
    """
    groups = ("Region_Code", "Policy_Sales_Channel")
    codes = encode.encode_records(raw).select(*scoring.META, *groups).dropDuplicates(scoring.META)
    latest = current_records(calibrated_requests(trained, raw, out, spec).drop("probability"))
    customers = stored(latest.join(codes, list(scoring.META)).select(KEY, *groups, "calibrated"), "offer-customers")
    choice = stored(limits.choose_within_limits(customers, KEY, groups, "calibrated", share), "offer-choice")
    order = ("Policy_Sales_Channel", F.desc("calibrated"), KEY)
    (choice.filter("chosen").drop("chosen", "bound").repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("Policy_Sales_Channel").parquet(os.path.join(out, "contacts")))
    (choice.agg(F.count_if("chosen").alias("customers"), F.sum(F.when(F.col("chosen"), F.col("calibrated"))).alias("expected"),
                F.sum("bound").alias("upper_bound")).write.parquet(os.path.join(out, "summary")))
    return choice.drop("bound")


def explained_requests(spark: SparkSession, model_dir: str, raw: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """What each feature contributed to the probability that a trained model folder gives each distinct request."""
    state, model = load_model(spark, model_dir)
    nodes = explain.read_nodes(spark, os.path.join(model_dir, "model", "tuned"))
    rows = scoring.prepare_scoring_set(raw, state, spec, values=True).rows.dropDuplicates([KEY, SOURCE_FILE, LOADED_AT])
    return explain.explain(scoring.predict_probability(model, rows, state), state.selected, nodes, (KEY, SOURCE_FILE, LOADED_AT))


def incomplete_predictions(spark: SparkSession, model_dir: str, raw: DataFrame, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Predictions for the requests that a trained model folder cannot score as they are."""
    state = load_state(spark, os.path.join(model_dir, "state"))
    nodes = explain.read_nodes(spark, os.path.join(model_dir, "model", "tuned"))
    return scoring.score_incomplete(raw, encode.read_valid(spark, os.path.join(model_dir, "encoded")), state, nodes, spec)


def backtest_by_quarter(raw: DataFrame, out: str, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Train on what was loaded before each UTC quarter and test on the quarter's new customers.

    One row per quarter with new customers' records and, before it, valid
    records of both responses. Each model is fitted, tuned and used on its own;
    only its counts are kept, in a table written to ``out``.
    """
    spark = raw.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_seconds(LOADED_AT) / 86_400).cast("int"))
    quarter = F.trunc(day, "quarter").alias("quarter")
    records = stored(encode.encode_records(spread(raw)).select("*", quarter), "dated-records")
    arrived = stored(raw.select(KEY, quarter).groupBy(KEY).agg(F.min("quarter").alias("quarter")), "first-quarters")
    fresh = stored(records.dropDuplicates([KEY, SOURCE_FILE, LOADED_AT]).join(arrived, [KEY, "quarter"]), "new-customers")
    new = {r["quarter"]: r["count"] for r in fresh.groupBy("quarter").count().collect()}
    # One row a quarter from here on.
    loaded = records.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL_SOURCE) == 0).alias("no"),
                                            F.count_if(F.col(LABEL_SOURCE) == 1).alias("yes")).collect()
    rows = []
    for start in sorted(new):
        before = [r for r in loaded if r["quarter"] < start]
        if not sum(r["no"] for r in before) or not sum(r["yes"] for r in before):
            continue
        trained = training.train_model(records.filter(F.col("quarter") < F.lit(start)).drop("quarter"), spec)
        try:
            scored = scoring.score_labelled(trained.tuned, fresh.filter(F.col("quarter") == F.lit(start)), trained.state, spec)
            found = scored.agg(F.count("reason").alias("unscored"), *confusion_aggregates("label", "Response")).first()
        finally:
            training.release(trained)
        rows.append((start, sum(r["n"] for r in before), new[start], found["unscored"], *[found[c] for c in COUNTS]))
    counts = spark.createDataFrame(rows, "quarter date, training_records bigint, check_records bigint, unscored bigint, "
                                         "tp bigint, fn bigint, fp bigint, tn bigint")
    counts.select("*", *metric_columns()).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def rank_customers_job(spark: SparkSession, model_dir: str, requests_path: str, out: str,
                       spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rank the customers of a table of requests with a trained model folder."""
    state, model = load_model(spark, model_dir)
    return rank_customers(model, state, read_records(spark, requests_path, labelled=False), out, spec)


def retrain_with_outcomes_job(spark: SparkSession, records_path: str, requests_path: str, outcomes_path: str,
                              out: str, spec: ModelSpec = DEFAULT_SPEC, known_share: float = 0.7) -> DataFrame:
    """Train with and without the outcomes observed since; returns how both do on the newest requests.

    The first ``known_share`` of the requests with an outcome, by load time,
    are for training, the rest for the comparison. Both models see only what
    was loaded by then. Model folders are ``out/current`` and
    ``out/retrained``; the chosen one is in the table at ``out/comparison``.
    """
    records = read_records(spark, records_path, labelled=True, positions=True)
    requests = read_records(spark, requests_path, labelled=False)
    observed = spark.read.parquet(outcomes_path)
    newest = stored(outcomes.label_scored_requests(requests, observed), "labelled-requests")
    until = outcomes.load_time_at_share(newest, known_share)
    if until is None:
        raise ValueError("no scored request has an observed outcome yet")
    known = F.col(LOADED_AT) <= F.lit(until)
    learned = outcomes.label_scored_requests(requests.filter(known), observed.filter(known))
    old = records.filter(known)
    train_from_records(old, os.path.join(out, "current"), spec)
    train_from_records(old.unionByName(learned.withColumn(POSITION, F.lit(0).cast("bigint"))),
                       os.path.join(out, "retrained"), spec)

    # Requests that one of the models cannot score are left out for both.
    check = encode.encode_records(newest.filter(~known)).select(KEY, SOURCE_FILE, LOADED_AT, LABEL_SOURCE)
    rows, states = check.withColumnRenamed(LABEL_SOURCE, "label"), {}
    for name in ("current", "retrained"):
        states[name], model = load_model(spark, os.path.join(out, name))
        prepared = scoring.prepare_scoring_set(newest.filter(~known).drop(LABEL_SOURCE), states[name], spec)
        scored = scoring.predict(model, prepared.rows, states[name]).withColumnRenamed("Response", name)
        rows = rows.join(scored, [KEY, SOURCE_FILE, LOADED_AT])
    found = rows.agg(*[c for name in states for c in confusion_aggregates("label", name, suffix=f"_{name}")]).first()
    counts = spark.createDataFrame(
        [(name, state.records, *[found[f"{c}_{name}"] for c in COUNTS]) for name, state in states.items()],
        "model string, training_records bigint, tp bigint, fn bigint, fp bigint, tn bigint")
    both = counts.select("*", *metric_columns()).collect()
    roc = {r["model"]: r["roc"] or 0.0 for r in both}
    chosen = "retrained" if roc["retrained"] > roc["current"] else "current"
    path = os.path.join(out, "comparison")
    (counts.select("*", *metric_columns(), (F.col("model") == chosen).alias("chosen")).coalesce(1)
     .write.parquet(path))
    return spark.read.parquet(path)


def load_csv_drops_job(spark: SparkSession, lines_path: str, out: str, files: bool = False) -> DataFrame:
    """Load delivered CSV lines into typed records and a quarantine, kept by ``status`` below ``out``.

    The input is a table of lines or, with ``files``, the CSV files themselves.
    """
    lines = csvsrc.csv_file_lines(spark, lines_path) if files else read_csv_lines(spark, lines_path)
    csvsrc.write_csv_drops(spread(lines), out)
    return csvsrc.read_loaded(spark, out)


def train_and_score_csv_job(spark: SparkSession, lines_path: str, out: str,
                            spec: ModelSpec = DEFAULT_SPEC, files: bool = False) -> DataFrame:
    """The whole run on delivered CSV files: train on labelled ones, score the customers in the others.

    Fields are matched to columns by each file's header. Records and rejected
    lines go to ``loaded/``, state, models and metrics to ``training/``,
    predictions as CSV to ``scoring/``. Returns them with their file and line.
    """
    records = load_csv_drops_job(spark, lines_path, os.path.join(out, "loaded"), files)
    place = F.concat(F.col("file_name"), F.lit("#"), F.col("line_no"))
    delivered = records.select(KEY, *[F.col(c).cast("string").alias(c) for c in ENCODED_COLUMNS],
                               place.alias(SOURCE_FILE), F.lit(None).cast("timestamp").alias(LOADED_AT))
    # Valid records of labelled files always have a label, those of other files never do.
    model_dir = os.path.join(out, "training")
    train_from_records(delivered.filter(F.col(LABEL_SOURCE).isNotNull()), model_dir, spec)

    state, model = load_model(spark, model_dir)
    requests = os.path.join(out, "scoring", "requests")
    (scoring.score_or_reject(model, delivered.filter(F.col(LABEL_SOURCE).isNull()).drop(LABEL_SOURCE), state, spec)
     .write.partitionBy("status").parquet(requests))
    placed = scoring.read_scored(spark, requests)[0].select(
        F.regexp_extract(SOURCE_FILE, r"^(.*)#[0-9]+\z", 1).alias("file_name"),
        F.regexp_extract(SOURCE_FILE, r"#([0-9]+)\z", 1).cast("bigint").alias("line_no"),
        KEY, "Response")
    predsink.write_predictions(placed, os.path.join(out, "scoring", "predictions"))
    return placed


def export_positional_job(spark: SparkSession, model_dir: str, requests_path: str, target: str,
                          spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """Score requests and write the single positional file (ids are row positions)."""
    state, model = load_model(spark, model_dir)
    raw = read_records(spark, requests_path, labelled=False)
    predictions = scoring.predict(model, scoring.prepare_scoring_set(raw, state, spec).rows, state)
    predsink.export_positional(predictions, target)
    return predsink.read_predictions(spark, target, line_sep="\r")
