"""From raw documents to a tokenised training mix.

``STAGES`` names the steps in order. Each is a function of (spark, docs, folder) that returns a DataFrame, which
is written as Parquet and read again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from martwright.llm.text import n_words
from martwright.session import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores 0.7 or more."""
    score = quality.quality_score(spark, queries.quality_model(spark, docs, folder))
    return docs.where(score("text") >= 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; white space may differ."""
    return exact_dedup.distinct_texts(docs, F.col("doc_id"), F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that SimHash links: the one with the smallest id."""
    groups = simhash.near_groups(docs, F.col("doc_id"), F.col("text"))
    kept = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    return exact_dedup.keep_rows(docs, F.col("doc_id"), F.xxhash64("text"), kept)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in its order."""
    return mixing.mixed_rows(mixing.mix_sources(docs, F.col("source"), n_words(F.col("text")), [F.col("doc_id"), F.col("text")]))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, the token ``ids`` and the ``text`` that they decode to."""
    known = queries.vocabulary(spark)
    decoded = bpe.decode(bpe.encode(docs, F.col("doc_id"), F.col("text"), known), known)
    return decoded.select("doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written below the checkpoint folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
