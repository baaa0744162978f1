"""Text-to-integer parsing and category coding as Spark column expressions.

Delivered fields are raw text. A field is read as a number when it is an
optionally signed integer, or a decimal number with a point, with ASCII
spaces allowed around it; decimal text is truncated toward zero by keeping
its integer part, which is exact for any length of text. Anything else
(blank, ``n/a``, ``4O``, ``31,245``) reads as null, and so does a number
whose integer part does not fit a bigint.

Validity (``field_ok``) and value (``encode_valid_field``) are separate
expressions: a filter on validity runs first and the value is computed only
for the rows it keeps, each regular expression evaluated once per field.
Everything stays a built-in expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as delivered: integer or decimal-point text, spaces around it.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# Numbers that fit a bigint whatever their digits; others are tried.
SHORT_NUMBER_PATTERN = r"^ *[+-]?(0*[0-9]{1,18}(\.[0-9]*)?|\.[0-9]+) *\z"
# Sign and integer digits at the start of a number.
INTEGER_PART_PATTERN = r"^ *([+-]?[0-9]*)"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _codes_for(name: str, category_codes: Mapping[str, Mapping[str, int]] | None):
    from propensity.spec import CATEGORY_CODES

    return (CATEGORY_CODES if category_codes is None else category_codes).get(name)


def number_ok(c: str | Column) -> Column:
    """True when the text reads as a number that fits a bigint; false for null."""
    col = _as_column(c)
    fits = F.regexp_extract(col, INTEGER_PART_PATTERN, 1).try_cast("bigint").isNotNull()
    return F.coalesce(col.rlike(SHORT_NUMBER_PATTERN) | (col.rlike(NUMBER_PATTERN) & fits), F.lit(False))


def integer_part(c: str | Column) -> Column:
    """Value of text already known to be a number: its signed integer part."""
    head = F.substring_index(F.trim(_as_column(c)), ".", 1)
    # Spark may evaluate this before the check that guards it, so other text must not raise an error.
    return F.when(head.isin("", "+", "-"), F.lit(0)).otherwise(head.try_cast("bigint")).cast("bigint")


def parse_integer(c: str | Column) -> Column:
    """Read text as a bigint, truncating decimal text toward zero.

    ``"28"`` -> 28, ``"28.9"`` -> 28, ``"-2.7"`` -> -2, ``" 7 "`` -> 7;
    null, empty and unreadable text -> null.
    """
    col = _as_column(c)
    return F.when(number_ok(col), integer_part(col)).cast("bigint")


def _code_match(col: Column, codes: Mapping[str, int]) -> Column:
    return F.coalesce(col.isin(*codes.keys()), F.lit(False))


def _code_value(col: Column, codes: Mapping[str, int], otherwise: Column) -> Column:
    expr = None
    for text, code in codes.items():
        expr = (F.when(col == F.lit(text), F.lit(code)) if expr is None
                else expr.when(col == F.lit(text), F.lit(code)))
    return expr.otherwise(otherwise).cast("bigint")


def encode_category(c: str | Column, codes: Mapping[str, int]) -> Column:
    """Map exact category codes to integers; other text is read as a number.

    Matching is byte-exact: ``"male"`` or ``" Yes"`` is not a code and, not
    being a number either, becomes null.
    """
    col = _as_column(c)
    return _code_value(col, codes, parse_integer(col))


def field_ok(name: str, c: str | Column | None = None,
             category_codes: Mapping[str, Mapping[str, int]] | None = None) -> Column:
    """True when field ``name`` is an exact code of its column or a number."""
    col = F.col(name) if c is None else _as_column(c)
    codes = _codes_for(name, category_codes)
    return (_code_match(col, codes) | number_ok(col)) if codes else number_ok(col)


def encode_valid_field(name: str, c: str | Column | None = None,
                       category_codes: Mapping[str, Mapping[str, int]] | None = None) -> Column:
    """Encoded value of a field already known to pass ``field_ok``."""
    col = F.col(name) if c is None else _as_column(c)
    codes = _codes_for(name, category_codes)
    return _code_value(col, codes, integer_part(col)) if codes else integer_part(col)


def encode_field(name: str, c: str | Column | None = None,
                 category_codes: Mapping[str, Mapping[str, int]] | None = None) -> Column:
    """Encode one delivered field by its column name: codes first, else a number; null if neither."""
    col = F.col(name) if c is None else _as_column(c)
    codes = _codes_for(name, category_codes)
    return encode_category(col, codes) if codes else parse_integer(col)
