"""Reference SQL (DuckDB) for the rule-baseline metrics, used as test oracles."""

from propensity.functions.sqltext import ENCODED_LABELLED, ENCODED_REQUESTS

_COUNTS = (
    f"WITH enc AS ({ENCODED_LABELLED}), scored AS (SELECT Response AS label, "
    "CASE WHEN Previously_Insured = 0 AND Vehicle_Damage = 1 THEN 1 ELSE 0 END AS prediction FROM enc), "
    "c AS (SELECT CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp, "
    "CAST(count_if(label = 1 AND prediction <> 1) AS BIGINT) AS fn, "
    "CAST(count_if(label <> 1 AND prediction = 1) AS BIGINT) AS fp, "
    "CAST(count_if(label <> 1 AND prediction <> 1) AS BIGINT) AS tn FROM scored) "
)

_PRECISION = "CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END"
_RECALL = "CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END"
_ROC = ("CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN "
        "(CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2 END")
_F1 = ("CASE WHEN tp + fn + fp + tn > 0 THEN "
       "((tp + fn) * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) "
       "+ (tn + fp) * coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / (tp + fn + fp + tn) END")

# Confusion counts of the rule 'uninsured with a damaged vehicle responds'.
CONFUSION_COUNTS_SQL = _COUNTS + "SELECT tp, fn, fp, tn FROM c"

# Precision and recall of that rule.
PRECISION_RECALL_SQL = _COUNTS + f"SELECT CAST({_PRECISION} AS DOUBLE) AS precision, CAST({_RECALL} AS DOUBLE) AS recall FROM c"

# Balanced accuracy of that rule (the area under its one-point ROC curve).
ROC_AUC_SQL = _COUNTS + f"SELECT CAST({_ROC} AS DOUBLE) AS roc FROM c"

# Support-weighted F1 of that rule.
WEIGHTED_F1_SQL = _COUNTS + f"SELECT CAST({_F1} AS DOUBLE) AS f1 FROM c"

# All four metrics of that rule.
RULE_BASELINE_EVALUATION_SQL = _COUNTS + (
    f"SELECT tp, fn, fp, tn, CAST({_PRECISION} AS DOUBLE) AS precision, CAST({_RECALL} AS DOUBLE) AS recall, "
    f"CAST({_ROC} AS DOUBLE) AS roc, CAST({_F1} AS DOUBLE) AS f1 FROM c")

# The rule's predictions for valid scoring requests.
RULE_PREDICTIONS_SQL = (
    f"SELECT id, CASE WHEN Previously_Insured = 0 AND Vehicle_Damage = 1 THEN 1.0 ELSE 0.0 END::DOUBLE "
    f"AS Response FROM ({ENCODED_REQUESTS})")
