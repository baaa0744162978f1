"""Labelled records won from later information: observed outcomes and repaired text."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.functions.metrics import confusion_aggregates, metric_columns
from propensity.functions.parsing import encode_valid_field, field_ok, parse_integer
from propensity.spec import ATTRIBUTES, ENCODED_COLUMNS, KEY, LABEL_SOURCE, LOADED_AT, SOURCE_FILE

# Spellings that stand for a code once case and surrounding blanks are dropped.
YES_NO = {"no": 0, "n": 0, "yes": 1, "y": 1}
SPELLINGS = {
    "Gender": {"female": 0, "f": 0, "male": 1, "m": 1},
    "Vehicle_Age": {"<1year": 0, "1-2year": 1, ">2years": 2},
    "Vehicle_Damage": YES_NO, "Driving_License": YES_NO, "Previously_Insured": YES_NO, LABEL_SOURCE: YES_NO,
}
BLANKS = "[ \\t\u00a0]"


def label_scored_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests with the outcome observed last, in the layout of labelled records.

    Outcomes that read as neither 0 nor 1 are ignored. Copies of a request
    give one row. Both sides are reduced to one row per key before the join.
    """
    label = parse_integer(LABEL_SOURCE)
    latest = (outcomes.select(F.col(KEY).alias("_id"), "requested_at", LOADED_AT, label.alias("_label"))
              .filter(F.col("_label").isin(0, 1)).groupBy("_id", "requested_at")
              .agg(F.max_by("_label", LOADED_AT).cast("string").alias(LABEL_SOURCE)))
    once = requests.dropDuplicates([KEY, SOURCE_FILE, LOADED_AT])
    return (once.join(latest, (F.col(KEY) == F.col("_id")) & (F.col(LOADED_AT) == F.col("requested_at")))
            .select(KEY, *ATTRIBUTES, LABEL_SOURCE, SOURCE_FILE, LOADED_AT))


def request_or_outcome(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests and readable outcomes as rows of one table, for ``match_outcomes``.

    An outcome has the load time of its request and no ``source_file``;
    ``observed_at`` is when it was loaded itself.
    """
    label = parse_integer(LABEL_SOURCE)
    nothing = F.lit(None).cast("string")
    seen = outcomes.filter(label.isin(0, 1)).select(
        KEY, *[nothing.alias(c) for c in ATTRIBUTES], label.cast("string").alias(LABEL_SOURCE),
        nothing.alias(SOURCE_FILE), F.col("requested_at").alias(LOADED_AT), F.col(LOADED_AT).alias("observed_at"))
    return requests.select(KEY, *ATTRIBUTES, nothing.alias(LABEL_SOURCE), SOURCE_FILE, LOADED_AT,
                           F.lit(None).cast("timestamp").alias("observed_at")).unionByName(seen)


def match_outcomes(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give each distinct request the outcome observed last; outcomes stay on their own while they have no request.

    ``by`` names further grouping columns that depend only on the id.
    """
    outcome = F.when(F.col("observed_at").isNotNull(), F.struct("observed_at", LABEL_SOURCE))
    distinct = rows.groupBy(*by, KEY, LOADED_AT, SOURCE_FILE).agg(
        F.max(outcome).alias("_outcome"), F.first(F.struct(*ATTRIBUTES)).alias("_request"))
    same = Window.partitionBy(*by, KEY, LOADED_AT)
    requested = F.max(F.col(SOURCE_FILE).isNotNull()).over(same)
    return (distinct.withColumn("_latest", F.max("_outcome").over(same)).withColumn("_requested", requested)
            .filter(F.col(SOURCE_FILE).isNotNull() | ~F.col("_requested"))
            .select(*by, KEY, "_request.*", f"_latest.{LABEL_SOURCE}", SOURCE_FILE, LOADED_AT, "_latest.observed_at"))


def observed_performance(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row: how predictions fared against the responses observed since.

    ``scored`` counts distinct requests with a prediction, ``observed`` those
    with a known response; counts and metrics cover the observed ones alone.
    """
    keys = [KEY, SOURCE_FILE, LOADED_AT]
    seen = labelled.select(*keys, parse_integer(LABEL_SOURCE).alias("label"))
    both = predictions.dropDuplicates(keys).join(seen, keys, "left")
    counts = both.agg(F.count(F.lit(1)).alias("scored"), F.count("label").alias("observed"),
                      *confusion_aggregates("label", "Response"))
    return counts.select("scored", "observed", "tp", "fn", "fp", "tn", *metric_columns())


def outcome_delay_curve(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How many days outcomes take, with requests still waiting counted as long as they were watched.

    A request's time runs to its first readable outcome or, without one, to
    the latest load time of either table (Kaplan-Meier estimate). One row
    per day on which a first outcome arrived: requests still ``waiting`` at
    its start, those that ``arrived`` and the share arrived by then.
    """
    asked = requests.select(KEY, F.col(LOADED_AT).alias("requested_at")).distinct()
    first = (outcomes.filter(parse_integer(LABEL_SOURCE).isin(0, 1) & (F.col(LOADED_AT) >= F.col("requested_at")))
             .groupBy(KEY, "requested_at").agg(F.min(LOADED_AT).alias("_first")))
    ends = [t.agg(F.max(LOADED_AT)).first()[0] for t in (requests, outcomes)]
    watched = F.coalesce("_first", F.lit(max((t for t in ends if t is not None), default=None)).cast("timestamp"))
    day = F.floor((F.unix_micros(watched) - F.unix_micros("requested_at")) / 86_400_000_000)
    days = (asked.join(first, [KEY, "requested_at"], "left").groupBy(day.cast("bigint").alias("day"))
            .agg(F.count(F.lit(1)).alias("_ended"), F.count("_first").alias("arrived")))
    # From here on there is one row a day.
    later, until = Window.orderBy(F.desc("day")), Window.orderBy("day")
    waiting = days.withColumn("waiting", F.sum("_ended").over(later)).filter("arrived > 0")
    return waiting.select("day", "waiting", "arrived",
                          (1 - F.product(1 - F.col("arrived") / F.col("waiting")).over(until)).alias("arrived_share"))


def load_time_at_share(rows: DataFrame, share: float) -> datetime | None:
    """The earliest load time by which at least ``share`` of the rows were loaded.

    Rows are counted per day, then per hour and per minute of the part in
    question; only the load times of one minute are put in order.
    """
    needed, before = None, 0
    for seconds in (86_400, 3_600, 60):
        part = F.floor(F.unix_seconds(LOADED_AT) / seconds)
        counts = sorted(tuple(r) for r in rows.groupBy(part).count().collect())
        if needed is None:
            needed = share * sum(n for _, n in counts)
        for start, n in counts:
            if before + n >= needed:
                rows = rows.filter(part == start)
                break
            before += n
        else:
            return None
    running = F.sum("count").over(Window.orderBy(LOADED_AT)) + before
    return (rows.groupBy(LOADED_AT).count().withColumn("_loaded", running)
            .filter(F.col("_loaded") >= needed).agg(F.min(LOADED_AT)).first()[0])


def repaired_field(name: str) -> Column:
    """Value of an unreadable field whose only fault is its spelling, else null."""
    text = F.regexp_replace(F.col(name), f"^{BLANKS}+|{BLANKS}+\\z" if name != "Vehicle_Age" else BLANKS, "")
    text = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    if name not in SPELLINGS:
        grouped = text.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z")
        return parse_integer(F.when(grouped, F.regexp_replace(text, ",", "")).otherwise(text))
    value = parse_integer(text)
    for spelling, code in SPELLINGS[name].items():
        value = F.when(text == spelling, F.lit(code).cast("bigint")).otherwise(value)
    return value


def with_repairs(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """All rows with ``fields`` encoded, unreadable ones after repair of their spelling; null where that fails.

    ``faulty_columns`` names the fields that were unreadable as delivered.
    """
    faulty = F.filter(F.array(*[F.when(~field_ok(f), F.lit(f)) for f in fields]), lambda f: f.isNotNull())
    # The generator keeps the checks from being copied into every repaired field.
    return raw.select("*", F.explode(F.array(faulty)).alias("faulty_columns")).select(
        KEY, *[F.when(F.array_contains("faulty_columns", f), repaired_field(f)).otherwise(encode_valid_field(f)).alias(f)
               for f in fields], SOURCE_FILE, LOADED_AT, "faulty_columns")


def repair_invalid_records(raw: DataFrame) -> DataFrame:
    """Unreadable records that become readable by repairing spelling alone, encoded.

    ``repaired_columns`` names the repaired fields. Records with a fault that
    cannot be repaired are left out, as are those that need no repair.
    """
    fixed = with_repairs(raw, ENCODED_COLUMNS).filter(F.size("faulty_columns") > 0)
    return fixed.dropna(subset=list(ENCODED_COLUMNS)).withColumnRenamed("faulty_columns", "repaired_columns")
