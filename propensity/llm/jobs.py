"""Named jobs over a folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each function takes (spark, folder), runs one operator over the whole table
with its production settings and returns one row per document, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import exact, language, mixing, packing, quality, rules, sharding, simhash, substring, topk, toxicity
from propensity.sources.tables import table_path


#: Byte-level BPE ranks in the folder that the environment variable TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in repeated 35-word windows, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    done = substring.remove_repeats(docs, min_words=35, digest=True)
    return done.select("doc_id", "repeats.n_words", "repeats.n_removed", F.col("repeats.kept").alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts but for ASCII case; the one with the largest number stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact.exact_duplicates(docs, keep="largest")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and its group of near-duplicates, at most 3 differing bits a step."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=3, max_bits=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), window=2048, end_id=1,
                        special={"<|endoftext|>": 50256})


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies of a text in one shard."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (sharding.assign_shards(docs, shards=40, overhead=16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest integer inner product for every 50th vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return topk.top_k(vectors, F.pmod("vec_id", F.lit(50)) == 0, k=5, scale=256)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Order in which to read all documents so that small sources weigh more, none repeated over twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=2.0).drop("_row")


def _in_fold(folds: int, fold: int):
    """Whether a document belongs to a fixed fold, by the checksum of its number."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a fifth of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_in_fold(5, 0), F.lit(False))
    model = language.learn_languages(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of them are held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_in_fold(4, 2), F.lit(False))
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = docs.select("doc_id", rules.judge(F.col("text"), rules.order_rules(docs.select("text"))).alias("found"))
    return judged.select("doc_id", *[f"found.{c}" for c in rules.COUNTS], "found.base_failed",
                         (~F.col("found.base_failed") & F.col("found.rejected_by").isNull()).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from a classifier trained on heuristic votes, and whether to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.learn_quality(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
