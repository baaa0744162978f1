"""Named jobs and reports over a data folder.

Every function here takes a Spark session and a folder holding the tables
``policy_responses``, ``scoring_requests`` and ``csv_drops`` (Parquet, one
file or folder per table) and returns a DataFrame. They read whole tables
and compose the operators; fitted state is computed from the same tables.
Jobs that need the tuned forest train it once per Spark application and
data folder and reuse it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators import approx, breaks, encode, evaluation, features as feat, forest, history
from propensity.operators import outcomes, pca, profile, records, sampling, targeting
from propensity.plans import runs, scoring, training
from propensity.plans.session import cached_training, new_work_dir, spread, stored
from propensity.sources import csv_drops as csvsrc
from propensity.sources import predictions as predsink
from propensity.sources.tables import csv_drop_lines, labelled_records, scoring_records, table_path, table_version
from propensity.spec import DEFAULT_SPEC, KEY, ModelSpec


# --------------------------------------------------------------------------
# Shared inputs


def _encoded(spark: SparkSession, data_dir: str, positions: bool = False) -> DataFrame:
    return encode.encode_records(labelled_records(spark, data_dir, positions))


def _version(spark: SparkSession, data_dir: str) -> tuple:
    return table_version(spark, table_path(data_dir, "policy_responses"))


def _prepared_training(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC):
    """Fitted preparation of the labelled records, kept until the table's files change.

    The raw text is read once, into typed rows that every fit and report goes back to.
    """
    def build():
        raw = spread(labelled_records(spark, data_dir, positions=True))
        return training.prepare_training(stored(encode.encode_records(raw), "encoded"), spec)
    return cached_training(spark, ("prepared", data_dir, spec), _version(spark, data_dir), build)


def _trained(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC) -> training.TrainedModel:
    return cached_training(
        spark, ("trained", data_dir, spec), _version(spark, data_dir),
        lambda: training.train_prepared(_prepared_training(spark, data_dir, spec), spec),
        release=training.release)


def _prepared_features(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    return _prepared_training(spark, data_dir, spec).prepared


# --------------------------------------------------------------------------
# Encoding and raw audits


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled records as integer rows, the form every later step works on."""
    return _encoded(spark, data_dir)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled records that cannot be encoded, with the fields at fault, for repair."""
    return encode.quarantine_invalid_records(labelled_records(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categorical fields as their fixed integer codes, every delivered row."""
    return encode.encode_categories(labelled_records(spark, data_dir))


def truncate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric text fields read as integers (decimal text truncated), every delivered row."""
    return encode.truncate_numeric(labelled_records(spark, data_dir))


def split_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row key, the ten features and the label of every valid record."""
    return encode.split_roles(_encoded(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw value of the categorical fields and the label, showing spelling and case variants."""
    return encode.value_frequencies(labelled_records(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once as identical rows, with their number of copies."""
    return records.duplicate_deliveries(labelled_records(spark, data_dir))


def current_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer: later loads and corrections replace earlier ones."""
    return records.current_records(labelled_records(spark, data_dir))


def quarantine_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, rows that cannot be encoded, repeated rows, load-time range."""
    return records.quarantine_summary_by_file(labelled_records(spark, data_dir))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests numbered 1..n by load time, file and id (positional output ids)."""
    reqs = scoring_records(spark, data_dir).select("id", "source_file", "loaded_at")
    return records.number_rows(reqs, ("loaded_at", "source_file", "id"))


# --------------------------------------------------------------------------
# Delivered CSV lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines as rows of named text fields, names taken from each file's header."""
    return csvsrc.csv_scan(csv_drop_lines(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines without any copy of their file's header line."""
    return csvsrc.drop_header_rows(csv_drop_lines(spark, data_dir))


def file_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered CSV file: how its lines are shaped (headers, blanks, short/long lines, CR, BOM)."""
    return csvsrc.file_format_audit(csv_drop_lines(spark, data_dir))


def load_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV lines into a typed table and a quarantine; the typed records."""
    return runs.load_csv_drops_job(spark, table_path(data_dir, "csv_drops"), new_work_dir(spark, "csv-drops"))


# --------------------------------------------------------------------------
# Profiles


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and sample stddev of every encoded column."""
    return profile.summary_stats(_encoded(spark, data_dir))


def summary_stats_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile within each region, large regions included."""
    return profile.summary_stats_by(_encoded(spark, data_dir), "Region_Code")


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population covariance of every pair of encoded features."""
    return profile.covariance_matrix(_encoded(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every feature pair, and the population-covariance variant."""
    return profile.correlation_matrix(_encoded(spark, data_dir))


def top_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most strongly correlated feature pairs."""
    return profile.top_correlated_pairs(correlation_matrix(spark, data_dir))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct encoded values per column, which decide categorical treatment."""
    return profile.distinct_value_counts(_encoded(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders, non-responders and the responders' share among valid records."""
    return profile.class_balance(_encoded(spark, data_dir))


def response_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate by prior insurance, vehicle damage and age decade."""
    return profile.response_rate_by_segment(_encoded(spark, data_dir), DEFAULT_SPEC.bucket_width)


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate premium percentiles over all valid records (mergeable sketches)."""
    return approx.approx_quantiles(_encoded(spark, data_dir), "Annual_Premium").select(
        F.col("probability").cast("double"), F.col("value").cast("bigint").alias("premium"))


def approx_premium_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact record count and approximate median and 90th-percentile premium per region."""
    q = approx.approx_quantiles_by(_encoded(spark, data_dir), "Region_Code", "Annual_Premium", (0.5, 0.9))
    return q.select("Region_Code", "records", F.col("q")[0].cast("bigint").alias("median_premium"),
                    F.col("q")[1].cast("bigint").alias("p90_premium"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw values per column, exact for small counts."""
    return approx.approx_distinct_counts(labelled_records(spark, data_dir))


def approx_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales channels bringing at least 1% of valid records, with their shares."""
    return approx.frequent_values(_encoded(spark, data_dir), "Policy_Sales_Channel", 0.01)


# --------------------------------------------------------------------------
# Feature preparation


def premium_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The premium range fitted on the training records, kept for scoring."""
    return feat.premium_scaler_fit(_encoded(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's premium rescaled to 0..200 by the fitted range."""
    enc = _encoded(spark, data_dir)
    fitted = feat.fit_premium_range(enc)
    return feat.minmax_scale(enc, fitted).select(KEY, "Annual_Premium")


def combine_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle damage folded into the prior-insurance flag as one feature."""
    return feat.combine_columns(_encoded(spark, data_dir)).select(KEY, "Previously_Insured")


def bucket_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's age replaced by its decade."""
    return feat.bucket_column(_encoded(spark, data_dir)).select(KEY, "Age")


def _contingency(spark: SparkSession, data_dir: str, spec: ModelSpec = DEFAULT_SPEC) -> DataFrame:
    """The contingency table on its own: one pass fits the premium range, one aggregation counts."""
    enc = _encoded(spark, data_dir)
    premium = feat.fit_premium_range(enc, spec.premium_column)
    return feat.feature_label_contingency(feat.prepare_features(enc, premium, spec), spec.features)


def feature_label_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per prepared feature value and label, the table behind selection."""
    return _contingency(spark, data_dir)


def chi_square_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each prepared feature against the response, and the selection."""
    return feat.chi_square_stats(stored(_contingency(spark, data_dir), "contingency"), DEFAULT_SPEC.features,
                                 DEFAULT_SPEC.selection_p_value)


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected features in input order with their slots (from the chi-square report alone)."""
    return feat.selected_features(spark, feat.collect_selection(chi_square_stats(spark, data_dir)))


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared records narrowed to the selected features (long form)."""
    prep = _prepared_training(spark, data_dir)
    return feat.chi_square_select(prep.prepared, prep.state.selected)


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's selected features as one numeric array in slot order."""
    prep = _prepared_training(spark, data_dir)
    return feat.assemble_vector(prep.prepared, prep.state.selected)


def categorical_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category recoding of slots holding at most four values."""
    state = _prepared_training(spark, data_dir).state
    return spark.createDataFrame(state.slot_map_rows(),
                                 "slot bigint, feature string, value double, index bigint")


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays with categorical slots recoded to category indexes."""
    prep = _prepared_training(spark, data_dir)
    assembled = feat.assemble_vector(prep.prepared, prep.state.selected)
    return feat.index_categoricals(assembled, prep.state.width, prep.state.cmap)


# --------------------------------------------------------------------------
# Weights, split, oversampling


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record weights that make responders and non-responders weigh the same in total."""
    roles = encode.split_roles(_encoded(spark, data_dir))
    return sampling.class_weights(roles).select(KEY, "label", "weight")


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _encoded(spark, data_dir, positions=True)
    rows = enc.select(F.col("Response").alias("label"), *sampling.row_keys(enc))
    return sampling.class_weights(rows)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted records split about 70/30 into training and check subsets."""
    split = sampling.random_split(_weighted(spark, data_dir), DEFAULT_SPEC.train_fraction, DEFAULT_SPEC.seed)
    return split.select(KEY, "label", "weight", "subset")


def oversample_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training subset with responders repeated 1 + Poisson(0.15) times."""
    split = sampling.random_split(_weighted(spark, data_dir), DEFAULT_SPEC.train_fraction, DEFAULT_SPEC.seed)
    train = split.filter(F.col("subset") == "training")
    over = sampling.oversample_class(train, DEFAULT_SPEC.oversample_fraction, DEFAULT_SPEC.seed)
    return over.select(KEY, "label", "weight", "copy")


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted, selected, recoded training and check rows, training responders oversampled."""
    return _prepared_training(spark, data_dir).rows.select(
        KEY, "label", "weight", "subset", "copy", "features")


def split_weight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total weight per subset and label, to check the rebalancing."""
    return sampling.split_weight_summary(_prepared_training(spark, data_dir).rows)


# --------------------------------------------------------------------------
# PCA


def _assembled(spark: SparkSession, data_dir: str):
    prep = _prepared_training(spark, data_dir)
    return feat.assemble_vector(prep.prepared, prep.state.selected), prep.state.width


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record projected on the two leading principal components of its selected features."""
    assembled, width = _assembled(spark, data_dir)
    return pca.pca_project(assembled, pca.pca_fit(assembled, width), 2)


def pca_project_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record projected on the three leading principal components."""
    assembled, width = _assembled(spark, data_dir)
    return pca.pca_project(assembled, pca.pca_fit(assembled, width), 3)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue and share of variance of every principal component."""
    assembled, width = _assembled(spark, data_dir)
    rows = pca.explained_variance(pca.pca_fit(assembled, width))
    return spark.createDataFrame(rows, "component bigint, eigenvalue double, share double")


# --------------------------------------------------------------------------
# Rule baseline and metrics


def _rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = _encoded(spark, data_dir)
    scored = enc.select(F.col("Response").alias("label"), evaluation.rule_prediction(enc).alias("prediction"))
    return evaluation.confusion_counts(scored)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule 'uninsured with a damaged vehicle responds'."""
    return _rule_counts(spark, data_dir)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of that rule."""
    return evaluation.precision_recall(_rule_counts(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of that rule's hard predictions (balanced accuracy)."""
    return evaluation.roc_auc(_rule_counts(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of that rule."""
    return evaluation.weighted_f1(_rule_counts(spark, data_dir))


def rule_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four metrics of that rule on the whole table, the baseline a model must beat."""
    return evaluation.evaluation_row(_rule_counts(spark, data_dir))


# --------------------------------------------------------------------------
# Forest


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of each tree of the first weighted forest."""
    trained = _trained(spark, data_dir)
    return spark.createDataFrame(forest.forest_structure(trained.first), "tree bigint, depth bigint, nodes bigint")


def tuning_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation roc of the forest for each bin count tried."""
    tuning = _trained(spark, data_dir).tuning
    rows = [(b, r, b == tuning.best_bins) for b, r in tuning.scores]
    return spark.createDataFrame(rows, "max_bins bigint, validation_roc double, best boolean")


def forest_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen bin count and its validation roc."""
    tuning = _trained(spark, data_dir).tuning
    return spark.createDataFrame([(tuning.best_bins, tuning.best_roc)], "max_bins bigint, validation_roc double")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out counts and metrics of the first and the tuned forest."""
    return _trained(spark, data_dir).metrics


def training_output(spark: SparkSession, data_dir: str) -> str:
    """Folder written by the training job for this data folder (trained once per application)."""
    def build():
        out = new_work_dir(spark, "training")
        runs.train_response_model_job(spark, table_path(data_dir, "policy_responses"), out)
        return out
    return cached_training(spark, ("training-job", data_dir), _version(spark, data_dir), build)


def train_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job run end to end into the work folder; its written metrics."""
    return spark.read.parquet(os.path.join(training_output(spark, data_dir), "metrics"))


def evaluate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned forest's hold-out counts and roc per region."""
    trained = _trained(spark, data_dir)
    check = trained.model_rows.filter(F.col("subset") == "check")
    scored = forest.predict(trained.tuned, check)
    counts = evaluation.confusion_counts_by(scored, "Region_Code")
    return counts.select("Region_Code", *evaluation.COUNTS, evaluation.roc_expr().alias("roc"))


# --------------------------------------------------------------------------
# Scoring


def prepare_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scoring requests prepared with the training state."""
    state = _prepared_training(spark, data_dir).state
    return scoring.prepare_scoring_set(scoring_records(spark, data_dir), state).rows


def prepare_scoring_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests prepared with a range and category map refit on the requests."""
    state = _prepared_training(spark, data_dir).state
    return scoring.prepare_scoring_refit(scoring_records(spark, data_dir), state)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-selected features of each valid request (long form)."""
    state = _prepared_training(spark, data_dir).state
    return scoring.align_columns(scoring_records(spark, data_dir), state)


def scoring_unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared request values of selected features never seen in training."""
    prep = _prepared_training(spark, data_dir)
    return scoring.scoring_unseen_values(scoring_records(spark, data_dir), prep.contingency, prep.state)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned forest's 0/1 prediction for each prepared request."""
    trained = _trained(spark, data_dir)
    rows = scoring.prepare_scoring_set(scoring_records(spark, data_dir), trained.state).rows
    return scoring.predict(trained.tuned, rows, trained.state)


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring job, reading the state and tuned model the training job saved."""
    out = new_work_dir(spark, "scoring")
    return runs.score_customers_job(spark, training_output(spark, data_dir),
                                    table_path(data_dir, "scoring_requests"), out)


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: training job, then scoring job; the written predictions."""
    out = new_work_dir(spark, "run")
    predictions, _ = runs.train_and_score_job(spark, table_path(data_dir, "policy_responses"),
                                              table_path(data_dir, "scoring_requests"), out)
    return predictions


def train_and_score_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run on delivered CSV files; the predictions with their file and line."""
    return runs.train_and_score_csv_job(spark, table_path(data_dir, "csv_drops"), new_work_dir(spark, "csv-run"))


def label_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with the response observed later, as new labelled records."""
    return outcomes.label_scored_requests(scoring_records(spark, data_dir),
                                          spark.read.parquet(table_path(data_dir, "request_outcomes")))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("id bigint, requested_at timestamp, Response string, loaded_at timestamp").parquet(
        table_path(data_dir, "request_outcomes"))


def outcome_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long outcomes take to arrive, with requests still waiting allowed for."""
    return outcomes.outcome_delay_curve(scoring_records(spark, data_dir), _outcomes(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record with the period in which it was valid."""
    return history.customer_history(labelled_records(spark, data_dir))


def requests_with_known_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request with the customer record that was valid at that moment."""
    return history.requests_with_known_record(scoring_records(spark, data_dir), customer_history(spark, data_dir))


def live_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned forest's predictions measured on the responses observed later."""
    return outcomes.observed_performance(predict(spark, data_dir), label_scored_requests(spark, data_dir))


def rank_customers_for_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a request, ranked by their probability to respond, written in that order."""
    trained = _trained(spark, data_dir)
    return runs.rank_customers(trained.tuned, trained.state, scoring_records(spark, data_dir),
                               new_work_dir(spark, "offer-ranking"))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's probability to respond, and what it realistically amounts to."""
    return runs.calibrated_requests(_trained(spark, data_dir), scoring_records(spark, data_dir), new_work_dir(spark, "calibration"))


def offers_within_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers for the next offer round, with at most a tenth of any sales channel's or region's chosen."""
    return runs.offers_within_limits(_trained(spark, data_dir), scoring_records(spark, data_dir), new_work_dir(spark, "offers"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered each request's probability to respond."""
    return runs.explained_requests(spark, training_output(spark, data_dir), scoring_records(spark, data_dir))


def score_incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for requests with missing, unreadable or unseen values, so that no customer goes without."""
    return runs.incomplete_predictions(spark, training_output(spark, data_dir), scoring_records(spark, data_dir))


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a model trained before each quarter does on that quarter's new customers."""
    return runs.backtest_by_quarter(labelled_records(spark, data_dir, positions=True), new_work_dir(spark, "backtest"))


def response_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady response rates in each region; a new one starts where the rate changed for good."""
    from propensity.streaming.jobs import batch_date

    daily = breaks.customers_by_date(labelled_records(spark, data_dir), "Region_Code", batch_date(F.col("source_file")))
    return breaks.rate_breaks(daily, "Region_Code")


def gain_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders reached among the check rows by contacting only the likeliest tenths."""
    trained = _trained(spark, data_dir)
    check = trained.model_rows.filter(F.col("subset") == "check")
    return targeting.gain_by_decile(forest.predict_probability(trained.tuned, check))


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model retrained with observed outcomes against the current one, on the newest requests."""
    return runs.retrain_with_outcomes_job(
        spark, table_path(data_dir, "policy_responses"), table_path(data_dir, "scoring_requests"),
        table_path(data_dir, "request_outcomes"), new_work_dir(spark, "retraining"))


def repair_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined labelled records recovered by repairing their spelling."""
    return outcomes.repair_invalid_records(labelled_records(spark, data_dir))


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    enc = encode.encode_records(scoring_records(spark, data_dir))
    return enc.select(KEY, evaluation.rule_prediction(enc).alias("Response"))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule predictions written as CSV to the work folder and read back."""
    path = new_work_dir(spark, "predictions")
    predsink.write_predictions(_rule_predictions(spark, data_dir), path)
    return predsink.read_predictions(spark, path)


def export_positional_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned forest's predictions as one positional file, read back."""
    return runs.export_positional_job(spark, training_output(spark, data_dir),
                                      table_path(data_dir, "scoring_requests"),
                                      new_work_dir(spark, "positional"))


# --------------------------------------------------------------------------
# Further reports


def scoring_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests set aside during preparation, with the reason for each."""
    state = _prepared_training(spark, data_dir).state
    return scoring.prepare_scoring_set(scoring_records(spark, data_dir), state).rejected


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV data lines that cannot be loaded, with the reason for each."""
    return csvsrc.rejected_csv_lines(csv_drop_lines(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each selected feature in the tuned forest (sums to 1)."""
    trained = _trained(spark, data_dir)
    imp = trained.tuned.featureImportances.toArray()
    rows = [(f, i, float(imp[i])) for i, f in enumerate(trained.state.selected)]
    return spark.createDataFrame(rows, "feature string, slot bigint, importance double")


def channel_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, responders, response rate and share of all records per sales channel."""
    return profile.rates_by(_encoded(spark, data_dir), "Policy_Sales_Channel")


def model_calibration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned forest on the check rows: predicted positive share against observed rate.

    Segments are the combined prior-insurance/damage feature and the age
    decade of the prepared rows.
    """
    trained = _trained(spark, data_dir)
    check = trained.model_rows.filter(F.col("subset") == "check")
    scored = forest.predict(trained.tuned, check)
    return (scored.groupBy(F.col("Previously_Insured").alias("insurance_damage"), F.col("Age").alias("age_decade"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.avg((F.col("prediction") == 1).cast("double")).alias("predicted_share"),
                 F.avg((F.col("label") == 1).cast("double")).alias("observed_rate")))


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected feature and prepared value: share among training records and among requests.

    Both sides are first reduced to counts per (feature, value), so the
    outer join works on small tables.
    """
    prep = _prepared_training(spark, data_dir)
    train = (prep.contingency.filter(F.col("feature").isin(*prep.state.selected))
             .groupBy("feature", "value").agg(F.sum("records").alias("training_rows")))
    requests = (scoring.align_columns(scoring_records(spark, data_dir), prep.state)
                .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("scoring_rows")))
    joined = train.join(requests, ["feature", "value"], "full_outer").fillna(0, ["training_rows", "scoring_rows"])
    totals = joined.groupBy("feature").agg(F.sum("training_rows").alias("_training"), F.sum("scoring_rows").alias("_scoring"))
    return joined.join(totals, "feature").select(
        "feature", "value", F.col("training_rows").cast("bigint"), F.col("scoring_rows").cast("bigint"),
        (F.col("training_rows") / F.col("_training")).alias("training_share"),
        F.try_divide("scoring_rows", "_scoring").alias("scoring_share"))


def region_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and batch date: records, response rate and mean encoded attributes.

    The batch date is the date in the delivered file's path, so late files
    count toward their own batch. One group-by with map-side combining; a
    large region costs one partial row per partition and date.
    """
    from propensity.streaming.jobs import batch_date

    enc = _encoded(spark, data_dir)
    means = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}")
             for c in ("Gender", "Age", "Previously_Insured", "Vehicle_Age", "Vehicle_Damage",
                       "Annual_Premium", "Policy_Sales_Channel", "Vintage")]
    return (enc.groupBy("Region_Code", batch_date(F.col("source_file")).alias("batch_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 (F.count_if(F.col("Response") == 1) / F.count(F.lit(1))).alias("response_rate"), *means))


def premium_outliers_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of labelled records and of scoring requests: premiums far outside training.

    The fences are fitted on the valid training records' encoded premiums
    (quartiles plus three interquartile ranges); each file then reports how
    many of its valid records fall below or above them and how its median
    compares with the training median, to catch unit or format changes in a
    delivery. ``table`` names which input the file belongs to.
    """
    training_records = _encoded(spark, data_dir)
    fences = profile.fit_premium_fences(training_records)
    labelled = profile.premium_outliers_by_file(training_records, fences)
    requests = profile.premium_outliers_by_file(encode.encode_records(scoring_records(spark, data_dir)), fences)
    return (labelled.select(F.lit("policy_responses").alias("table"), "*")
            .unionByName(requests.select(F.lit("scoring_requests").alias("table"), "*")))
