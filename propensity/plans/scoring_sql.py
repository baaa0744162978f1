"""Reference SQL (DuckDB) for preparing scoring requests, used as test oracles."""

from propensity.functions.sqltext import ENCODED_REQUESTS, lit, q
from propensity.operators.features_sql import TRAINING_CTES, features_list, prepared_select
from propensity.spec import PREPARED_FEATURES

_SCORING = (TRAINING_CTES.rstrip() + f", senc AS ({ENCODED_REQUESTS}), "
            f"sprep AS ({prepared_select('senc', label=False)}) ")

_LONG = " UNION ALL ".join(
    f"SELECT id, source_file, loaded_at, {lit(f)} AS feature, CAST({q(f)} AS BIGINT) AS value FROM sprep"
    for f in PREPARED_FEATURES)


def _known(f: str) -> str:
    """A request's value of ``f`` is known to the category map, or ``f`` is not categorical."""
    return (f"((SELECT count(*) FROM cmap WHERE feature = {lit(f)}) = 0 OR "
            f"CAST(sprep.{q(f)} AS DOUBLE) IN (SELECT value FROM cmap WHERE feature = {lit(f)}))")


# Training-selected features of valid requests, long form.
ALIGN_COLUMNS_SQL = (_SCORING + f"SELECT l.id, l.source_file, l.loaded_at, l.feature, sel.slot, l.value "
                     f"FROM ({_LONG}) l JOIN sel ON l.feature = sel.feature")

# Requests prepared with the training state; unseen categories set aside.
PREPARE_SCORING_SET_SQL = (
    _SCORING + f"SELECT id, source_file, loaded_at, {features_list('sprep', True)} AS features FROM sprep "
    "WHERE " + " AND ".join(_known(f) for f in PREPARED_FEATURES))

# Request values of selected features never seen in training.
SCORING_UNSEEN_VALUES_SQL = (
    _SCORING + f"SELECT l.feature, l.value, CAST(count(*) AS BIGINT) AS rows, "
    "(SELECT count(*) FROM cmap WHERE cmap.feature = l.feature) > 0 AS categorical "
    f"FROM ({_LONG}) l JOIN sel ON l.feature = sel.feature "
    "WHERE NOT EXISTS (SELECT 1 FROM cont WHERE cont.feature = l.feature AND cont.value = l.value) "
    "GROUP BY l.feature, l.value")
