"""From a table of documents to packed training sequences, in five stages.

``STAGES`` lists (name, function). A function takes (spark, docs, folder)
and returns a table that is written as Parquet and read again as the next
one's ``docs``. All but the last return the columns of ``documents``. Each
stage learns from and decides on everything its predecessor kept; ``folder``
is where the tables lie and is not needed by these stages.

Documents are told apart by ``doc_id`` and text. Null and empty texts have no language
and leave in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import language, mixing, packing, simhash, substring
from propensity.llm.jobs import RANKS_FILE
from propensity.llm.shared import stored
from propensity.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; name the language where it is missing."""
    model = language.learn_languages(docs)
    found = docs.withColumn("_found", language.identify(F.col("text"), model))
    return (found.filter(F.col("_found.lang") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest number.

    Different texts with one ``doc_id`` are different documents. Those without
    a number are judged like all others and give way to numbered ones.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=3, key="_row")
    first = groups.filter(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave the first occurrence of each passage of 35 words or more; documents with nothing left go."""
    cut = substring.remove_repeats(docs, min_words=35, out="_cut", keep_first=True)
    changed = F.col("_cut.n_removed") > 0
    text = F.when(changed, F.col("_cut.kept")).otherwise(F.col("text"))
    return (cut.filter(~changed | (F.col("_cut.n_removed") < F.col("_cut.n_words")))
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, and put all in mixed reading order."""
    drawn = mixing.mix_sources(docs, max_repeats=2.0).select("_row", "block", "position")
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).dropDuplicates(["_row"])
    return (rows.join(drawn, "_row").repartitionByRange("block", "position")
            .sortWithinPartitions("block", "position").select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of every document in a sequence of 2048 tokens; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), window=2048, end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
