"""Queries over a folder of ``documents``, ``labels`` and ``pages`` tables, each a function of (spark, folder).

Each applies one operator of this package to a whole table and returns a row for every row of it,
with long texts given by their hashes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (bpe, collocations, exact_dedup, fingerprints, language, lexical_search, mixing, order, pages, quality, simhash,
                            substring_dedup, token_counts, toxicity)
from martwright.llm.text import fold, labelled, n_words, steps


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(spark: SparkSession) -> bpe.Vocabulary:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in the order in which it takes them."""
    sized = _documents(spark, folder).select("doc_id", "source", n_words(F.col("text")).alias("words"), F.xxhash64("text").alias("text_key"))
    mix = mixing.mix_sources(sized, F.col("source"), F.col("words"), [F.col("doc_id"), F.col("text_key")])
    return mix.orderBy("finish_time").select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = _documents(spark, folder)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train(docs.where(~held_out), F.col("doc_id"), F.col("text"), F.col("lang"))
    return language.identify(docs, F.col("doc_id"), F.col("text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint against those of an edited copy and of the next document.

    The copy ends with the next document's beginning instead of its own second half. ``candidate_edited`` and
    ``candidate_next`` say whether the fingerprints share a band, which a search for near texts would follow.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row whose successor the next batch begins with
        for part in steps(frames, 4_000_000):
            part = part.assign(fingerprint=fingerprints.fingerprints(part["text"].tolist()))
            part = part if last is None else pd.concat([last, part])
            last, rows = part.tail(1), []
            pairs = [(x, y) for x, y in zip(part.itertuples(), part.iloc[1:].itertuples()) if not x.guest]
            edited = [x.text[:len(x.text) - len(x.text) // 2] + y.text[:len(x.text) // 2] for x, y in pairs]
            for (x, y), text, near in zip(pairs, edited, fingerprints.fingerprints(edited)):
                bands = fingerprints.bands(x.fingerprint)
                rows.append((x.doc_id, len(x.text), hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(), x.fingerprint, near,
                             fingerprints.likeness(x.fingerprint, near), fingerprints.likeness(x.fingerprint, y.fingerprint),
                             not bands.isdisjoint(fingerprints.bands(near)), not bands.isdisjoint(fingerprints.bands(y.fingerprint))))
            yield pd.DataFrame(rows, columns=columns)

    schema = ("doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
              "near_next double, candidate_edited boolean, candidate_next boolean")
    columns = [field.split()[0] for field in schema.split(", ")]
    rows = order.followed(_documents(spark, folder), F.col("doc_id"), F.col("text"))
    # Ids travel as text, since pandas would round those beside a NULL.
    return rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of every document's tokens, and the hash of the bytes that they decode to."""
    known = vocabulary(spark)
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), F.col("doc_id"), F.col("text"), known), known)
    return decoded.select("doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels."""
    docs, held_out = _documents(spark, folder), fold(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = toxicity.fit(*labelled(docs, labels, F.col("doc_id"), F.col("text"), F.col("toxic")))
    return toxicity.score_toxicity(docs, F.col("doc_id"), F.col("text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """Learned from three quarters of the quality labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 4) != 2)
    return quality.fit(*labelled(docs, labels, F.col("doc_id"), F.col("text"), F.col("quality")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one."""
    docs = _documents(spark, folder)
    score = quality.quality_score(spark, quality_model(spark, docs, folder))
    return docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text up to white space, and which of them stays."""
    return exact_dedup.resolve_copies(_documents(spark, folder), F.col("doc_id"), F.col("text"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that they link."""
    return simhash.near_groups(_documents(spark, folder), F.col("doc_id"), F.col("text")).drop("component")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier document has too."""
    cut = substring_dedup.remove_repeats(_documents(spark, folder), F.col("doc_id"), F.col("text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    table = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.extract(table, F.col("page_id"), F.col("url"), F.col("html")).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 4_096) -> DataFrame:
    """The size of every document in bytes and sentencepiece tokens, and whether it has more than ``limit`` of these."""
    docs = _documents(spark, folder)
    count = token_counts.token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), docs, F.col("text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.search(_documents(spark, folder), F.col("doc_id"), F.col("text"), items, F.col("item_id"), F.col("text"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder), F.col("text"), F.col("lang"))
