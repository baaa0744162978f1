"""Reference SQL (DuckDB) for feature preparation and selection, used as test oracles.

The statements build on each other as common table expressions: encoded
records, the fitted premium range, prepared features, the contingency
table, the chi-square statistics, the selection and the category map.
"""

from propensity.functions.sqltext import ENCODED_LABELLED, lit, q
from propensity.spec import PREPARED_FEATURES

_F = PREPARED_FEATURES


def _scaled(x: str) -> str:
    return (f"CASE WHEN rng.hi = rng.lo THEN CAST(100 AS BIGINT) ELSE "
            f"CAST(trunc(({x} - rng.lo) * (CAST(200.0 AS DOUBLE) / (rng.hi - rng.lo))) AS BIGINT) END")


def prepared_select(source: str, label: bool = True) -> str:
    """Prepared features of encoded rows in ``source``, scaled with the range ``rng``."""
    lab = ", Response AS label" if label else ""
    return (
        f"SELECT id, Gender, Age - Age % 10 AS Age, Driving_License, Region_Code, "
        f"4 * Vehicle_Damage - 2 * Previously_Insured AS Previously_Insured, Vehicle_Age, "
        f"{_scaled('Annual_Premium')} AS Annual_Premium, Policy_Sales_Channel, Vintage{lab}, "
        f"source_file, loaded_at FROM {source}, rng")


def _long(source: str, keep: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}, {lit(f)} AS feature, CAST({q(f)} AS BIGINT) AS value FROM {source}" for f in _F)


_POSITION = "CASE feature " + " ".join(f"WHEN {lit(f)} THEN {i + 1}" for i, f in enumerate(_F)) + " END"

# The training pipeline up to the category map, as reusable CTEs.
TRAINING_CTES = (
    f"WITH enc AS ({ENCODED_LABELLED}), "
    "rng AS (SELECT min(Annual_Premium) AS lo, max(Annual_Premium) AS hi FROM enc), "
    f"prep AS ({prepared_select('enc')}), "
    f"cont AS (SELECT feature, value, label, CAST(count(*) AS BIGINT) AS records FROM ({_long('prep', 'label')}) "
    "GROUP BY feature, value, label), "
    "cells AS (SELECT feature, value, label, CAST(records AS DOUBLE) AS o, "
    "CAST(sum(records) OVER (PARTITION BY feature, value) AS DOUBLE) AS r, "
    "CAST(sum(records) OVER (PARTITION BY feature, label) AS DOUBLE) AS c, "
    "CAST(sum(records) OVER (PARTITION BY feature) AS DOUBLE) AS n FROM cont), "
    "agg AS (SELECT feature, sum((o - r * c / n) * (o - r * c / n) / (r * c / n)) AS obs, "
    "sum(r * c / n) AS eo, any_value(n) AS n, count(DISTINCT value) AS nv, count(DISTINCT label) AS nl "
    "FROM cells GROUP BY feature), "
    f"st AS (SELECT feature, CAST({_POSITION} AS BIGINT) AS position, "
    "CASE WHEN (nv - 1) * (nl - 1) = 0 THEN 0.0 ELSE greatest(obs + (n - eo), 0.0) END AS statistic, "
    "CAST((nv - 1) * (nl - 1) AS BIGINT) AS dof FROM agg), "
    "series AS (SELECT st.feature, sum(exp((st.dof / 2.0 + t.j) * ln(st.statistic / 2.0) - st.statistic / 2.0 "
    "- lgamma(st.dof / 2.0 + t.j + 1))) AS lower FROM st JOIN range(0, 1000000) t(j) "
    "ON t.j <= floor(st.statistic / 2.0 + 10 * sqrt(st.statistic / 2.0) + 100) "
    "WHERE st.dof > 0 AND st.statistic > 0 GROUP BY st.feature), "
    "stats AS (SELECT st.feature, st.position, st.statistic, st.dof, "
    "CASE WHEN st.dof = 0 OR st.statistic = 0 THEN 1.0 ELSE greatest(0.0, least(1.0, 1 - series.lower)) END "
    "AS p_value FROM st LEFT JOIN series ON st.feature = series.feature), "
    "sel AS (SELECT feature, CAST(row_number() OVER (ORDER BY position) - 1 AS BIGINT) AS slot "
    "FROM stats WHERE p_value < 0.5), "
    "vals AS (SELECT DISTINCT sel.slot, cont.feature, cont.value FROM cont JOIN sel ON cont.feature = sel.feature), "
    "cnt AS (SELECT slot, count(*) AS k FROM vals GROUP BY slot), "
    "cmap AS (SELECT vals.slot, vals.feature, CAST(vals.value AS DOUBLE) AS value, "
    "CAST(dense_rank() OVER (PARTITION BY vals.slot ORDER BY (vals.value <> 0), vals.value) - 1 AS BIGINT) "
    "AS index FROM vals JOIN cnt ON vals.slot = cnt.slot WHERE cnt.k <= 4) "
)


def _selected(f: str) -> str:
    return f"((SELECT count(*) FROM sel WHERE feature = {lit(f)}) > 0)"


def _recoded(f: str, src: str) -> str:
    return (f"coalesce((SELECT index FROM cmap WHERE cmap.feature = {lit(f)} "
            f"AND cmap.value = {src}.{q(f)}), {src}.{q(f)})")


def features_list(src: str, recode: bool) -> str:
    """Selected features of ``src`` rows in slot order, optionally recoded."""
    items = []
    for f in _F:
        v = _recoded(f, src) if recode else f"{src}.{q(f)}"
        items.append(f"CASE WHEN {_selected(f)} THEN CAST({v} AS DOUBLE) END")
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


# Smallest and largest encoded premium.
PREMIUM_SCALER_FIT_SQL = (f"WITH enc AS ({ENCODED_LABELLED}) SELECT CAST(min(Annual_Premium) AS BIGINT) "
                          "AS premium_min, CAST(max(Annual_Premium) AS BIGINT) AS premium_max FROM enc")

# Premium rescaled to 0..200 by the fitted range.
MINMAX_SCALE_SQL = TRAINING_CTES + "SELECT id, Annual_Premium FROM prep"

# The combined prior-insurance and damage feature.
COMBINE_COLUMNS_SQL = (f"WITH enc AS ({ENCODED_LABELLED}) SELECT id, "
                       "CAST(4 * Vehicle_Damage - 2 * Previously_Insured AS BIGINT) AS Previously_Insured FROM enc")

# Age truncated to its decade.
BUCKET_COLUMN_SQL = f"WITH enc AS ({ENCODED_LABELLED}) SELECT id, CAST(Age - Age % 10 AS BIGINT) AS Age FROM enc"

# Records per prepared feature value and label.
FEATURE_LABEL_CONTINGENCY_SQL = TRAINING_CTES + "SELECT feature, value, label, records FROM cont"

# Chi-square test of each prepared feature against the label.
CHI_SQUARE_STATS_SQL = (TRAINING_CTES + "SELECT feature, position, statistic, dof, p_value, "
                        "p_value < 0.5 AS selected FROM stats")

# The selected features and their slots.
SELECTED_FEATURES_SQL = TRAINING_CTES + "SELECT feature, slot FROM sel"

# Long form of the selected features of every valid record.
CHI_SQUARE_SELECT_SQL = (TRAINING_CTES + f"SELECT l.id, l.label, l.feature, sel.slot, l.value FROM "
                         f"({_long('prep', 'id, label')}) l JOIN sel ON l.feature = sel.feature")

# The selected features of every valid record as an array in slot order.
ASSEMBLE_VECTOR_SQL = TRAINING_CTES + f"SELECT id, label, {features_list('prep', False)} AS features FROM prep"

# The category map of slots holding at most four values.
CATEGORICAL_SLOT_MAP_SQL = TRAINING_CTES + "SELECT slot, feature, value, index FROM cmap"

# Feature arrays with categorical slots recoded.
INDEX_CATEGORICALS_SQL = TRAINING_CTES + f"SELECT id, label, {features_list('prep', True)} AS features FROM prep"

# Class weights: p for label 0 and 1 - p otherwise, p the responders' share.
CLASS_WEIGHTS_SQL = (
    f"WITH enc AS ({ENCODED_LABELLED}), p AS (SELECT CAST(count_if(Response = 1) AS DOUBLE) / count(*) AS p FROM enc) "
    "SELECT id, Response AS label, CASE WHEN Response = 0 THEN p.p ELSE 1 - p.p END AS weight FROM enc, p")
