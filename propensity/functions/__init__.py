"""Column expressions shared by the operators."""

from propensity.functions.parsing import encode_category, encode_field, parse_integer
from propensity.functions.draws import keyed_uniform, poisson_count, poisson_thresholds
from propensity.functions.metrics import confusion_aggregates, metric_columns

__all__ = [
    "encode_category",
    "encode_field",
    "parse_integer",
    "keyed_uniform",
    "poisson_count",
    "poisson_thresholds",
    "confusion_aggregates",
    "metric_columns",
]
