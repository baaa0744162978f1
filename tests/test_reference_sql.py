"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from propensity.operators import encode_sql, evaluation_sql, features_sql, profile_sql, records_sql
from propensity.plans import jobs, scoring_sql
from propensity.sources import csv_drops_sql

CASES = {
    "encode_records": encode_sql.ENCODE_RECORDS_SQL,
    "quarantine_invalid_records": encode_sql.QUARANTINE_INVALID_RECORDS_SQL,
    "encode_categories": encode_sql.ENCODE_CATEGORIES_SQL,
    "truncate_numeric": encode_sql.TRUNCATE_NUMERIC_SQL,
    "value_frequencies": encode_sql.VALUE_FREQUENCIES_SQL,
    "duplicate_deliveries": records_sql.DUPLICATE_DELIVERIES_SQL,
    "current_customer_records": records_sql.CURRENT_CUSTOMER_RECORDS_SQL,
    "quarantine_summary_by_file": records_sql.QUARANTINE_SUMMARY_BY_FILE_SQL,
    "number_rows": records_sql.NUMBER_ROWS_SQL,
    "drop_header_rows": csv_drops_sql.DROP_HEADER_ROWS_SQL,
    "file_format_audit": csv_drops_sql.FILE_FORMAT_AUDIT_SQL,
    "summary_stats": profile_sql.SUMMARY_STATS_SQL,
    "summary_stats_by_region": profile_sql.SUMMARY_STATS_BY_REGION_SQL,
    "covariance_matrix": profile_sql.COVARIANCE_MATRIX_SQL,
    "correlation_matrix": profile_sql.CORRELATION_MATRIX_SQL,
    "distinct_value_counts": profile_sql.DISTINCT_VALUE_COUNTS_SQL,
    "response_rate_by_segment": profile_sql.RESPONSE_RATE_BY_SEGMENT_SQL,
    "minmax_scale": features_sql.MINMAX_SCALE_SQL,
    "feature_label_contingency": features_sql.FEATURE_LABEL_CONTINGENCY_SQL,
    "chi_square_stats": features_sql.CHI_SQUARE_STATS_SQL,
    "selected_features": features_sql.SELECTED_FEATURES_SQL,
    "chi_square_select": features_sql.CHI_SQUARE_SELECT_SQL,
    "categorical_slot_map": features_sql.CATEGORICAL_SLOT_MAP_SQL,
    "index_categoricals": features_sql.INDEX_CATEGORICALS_SQL,
    "class_weights": features_sql.CLASS_WEIGHTS_SQL,
    "rule_baseline_evaluation": evaluation_sql.RULE_BASELINE_EVALUATION_SQL,
    "align_columns": scoring_sql.ALIGN_COLUMNS_SQL,
    "prepare_scoring_set": scoring_sql.PREPARE_SCORING_SET_SQL,
    "scoring_unseen_values": scoring_sql.SCORING_UNSEEN_VALUES_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("policy_responses", "scoring_requests", "csv_drops"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, duck, name):
    expected = _rows(duck.execute(CASES[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
