"""What was known about a customer at any time: record versions and the requests they belong to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.functions.parsing import encode_field
from propensity.spec import ATTRIBUTES, ENCODED_COLUMNS, KEY, LABEL_SOURCE, LOADED_AT, SOURCE_FILE


def meaning(name: str) -> Column:
    """Text that is equal for two values of a field exactly if they say the same.

    Readable values are compared by their code or number (``28`` and
    ``28.0``, ``Male`` and ``1``), others by their text; null equals null.
    """
    return F.coalesce(F.concat(F.lit("="), encode_field(name).cast("string")), F.concat(F.lit("~"), F.col(name)))


def _changed(names: Sequence[str], left: str, right: str) -> Column:
    """Names of the fields whose meanings differ between two structs, in order."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in names]))


def customer_history(raw: DataFrame) -> DataFrame:
    """Versions of each customer's record with the period in which each was valid.

    Of records loaded at the same time the one with the greatest file name
    counts. A record that says the same as the one before opens no version.
    A version holds from ``valid_from`` until just before ``valid_to``, which
    is null for the last one; ``changed_columns`` names what it changed.
    Repeated records are collapsed on the map side before customers are
    brought together.
    """
    record = F.struct(*ENCODED_COLUMNS, SOURCE_FILE)
    once = raw.groupBy(KEY, LOADED_AT).agg(F.max_by(record, SOURCE_FILE).alias("_r")).select(KEY, LOADED_AT, "_r.*")
    said = once.withColumn("_now", F.struct(*[meaning(c).alias(c) for c in ENCODED_COLUMNS]))
    by_time = Window.partitionBy(KEY).orderBy(LOADED_AT)
    steps = said.withColumn("_before", F.lag("_now").over(by_time))
    first = F.col("_before").isNull()
    nothing = F.array().cast("array<string>")
    opened = (steps.withColumn("changed_columns", F.when(first, nothing).otherwise(_changed(ENCODED_COLUMNS, "_now", "_before")))
              .filter(first | (F.size("changed_columns") > 0)))
    return opened.select(
        KEY, F.row_number().over(by_time).cast("bigint").alias("version"), *ENCODED_COLUMNS, SOURCE_FILE,
        F.col(LOADED_AT).alias("valid_from"), F.lead(LOADED_AT).over(by_time).alias("valid_to"), "changed_columns")


def requests_with_known_record(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct request with the customer's record version that was valid when it was loaded.

    ``known_response`` is that version's response as delivered and
    ``differing_columns`` the attributes in which the request says something
    else. All four added columns are null where nothing was known yet.
    """
    asked = (requests.dropDuplicates([KEY, SOURCE_FILE, LOADED_AT])
             .select(KEY, SOURCE_FILE, LOADED_AT, F.struct(*[meaning(c).alias(c) for c in ATTRIBUTES]).alias("_asked")))
    known = history.select(F.col(KEY).alias("_id"), "version", "valid_from", "valid_to", F.col(LABEL_SOURCE).alias("known_response"),
                           F.struct(*[meaning(c).alias(c) for c in ATTRIBUTES]).alias("_known"))
    valid = ((F.col(KEY) == F.col("_id")) & (F.col("valid_from") <= F.col(LOADED_AT))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(LOADED_AT))))
    return asked.join(known, valid, "left").select(
        KEY, SOURCE_FILE, LOADED_AT, "version", "valid_from", "known_response",
        F.when(F.col("version").isNotNull(), _changed(ATTRIBUTES, "_asked", "_known")).alias("differing_columns"))
