"""Byte-level BPE encoding and decoding with a public rank file.

A text of ordinary length is encoded where it is read. A long one is cut into overlapping
chunks that spread over the cluster: each is pre-tokenised from its own start, and the two views
of an overlap are stitched at the first pre-token boundary that both have, since from there on
they agree. Chunks without one stay joined to the chunk before. The pieces between the seams are
then encoded side by side and their ids put together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.text import text_steps, with_columns

#: How the rank files' vocabulary splits a text before merging: contractions, then letters, digits or
#: other signs with the space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """A rank file (``base64 rank`` lines), read once on the driver and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())

    def load(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._file.value.splitlines())}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _encoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` with ``text`` replaced by its ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.load()
        for part, texts in text_steps(batches):
            ids = [encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes() for t in texts]
            yield with_columns(part, ["text"], ids=pa.array(ids, pa.binary()))

    kept = rows.drop("text")
    return rows.select(*kept.columns, "text").mapInArrow(run, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", ids binary")


def _seams(overlap: int):
    """Adds to each chunk the boundaries it sees in the overlap before its end and after its start."""
    split = regex.compile(SPLIT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_steps(batches):
            heads, tails = [], []
            for text, body in zip(texts, part.column("body").to_pylist()):
                # the last few characters can split otherwise once more text follows
                ends = [e for e in (m.end() for m in split.finditer(text)) if e < len(text) - 3 and not text[e - 1].isspace()]
                heads.append([e for e in ends if e < overlap])
                tails.append([e - body for e in ends if e >= body])
            yield with_columns(part, head=pa.array(heads, pa.list_(pa.int32())), tail=pa.array(tails, pa.list_(pa.int32())))

    return run


def _pieces(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Long texts (``row``, ``doc_id``, ``text``) in pieces that can be encoded by themselves, numbered by ``no``."""
    starts = F.expr(f"sequence(0L, length(text) - 1, {chunk}L)")
    chunks = texts.select("row", "doc_id", "text", F.posexplode(starts).alias("no", "start")).select(
        "row", "doc_id", "no", F.expr(f"substring(text, cast(start + 1 as int), {chunk + overlap})").alias("text"), F.lit(chunk).alias("body"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    seen = chunks.repartition("row", "no").mapInArrow(
        _seams(overlap), f"row long, doc_id {kind}, no int, text string, body int, head array<int>, tail array<int>")
    order = Window.partitionBy("row").orderBy("no")
    own = F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))
    cut = seen.withColumn("seam", F.when(F.col("no") == 0, 0).otherwise(own))
    cut = cut.withColumns({"next": F.lead("seam").over(order), "last": F.lead("no").over(order).isNull(),
                           "piece": F.count("seam").over(order)})
    # A chunk without a seam gives all of its body to the piece before; the next seam ends the piece.
    begin = F.coalesce("seam", F.lit(0))
    end = F.when(F.col("last"), F.length("text")).otherwise(F.lit(chunk) + F.coalesce("next", F.lit(0)))
    owned = cut.select("row", "doc_id", "piece", "no", F.substring("text", begin + 1, end - begin).alias("text"))
    return owned.groupBy("row", "doc_id", "piece").agg(F.array_sort(F.collect_list(F.struct("no", "text"))).alias("parts")).select(
        "row", "doc_id", F.col("piece").alias("no"), F.array_join("parts.text", "").alias("text"))


def encode(docs: DataFrame, doc_id: Column, text: Column, vocabulary: Vocabulary, *,
           chunk: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids as little-endian unsigned 32-bit integers) of every row.

    NULL and empty texts have no ids. Strings of special tokens are ordinary text. Texts of more
    than ``chunk`` code points are encoded in pieces; the ids are those of the whole text.
    """
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    short = _encoded(texts.where(F.length("text") <= chunk), vocabulary)
    long = texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    pieces = _encoded(_pieces(long, chunk, overlap), vocabulary)
    whole = pieces.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts")).select(
        "doc_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))
    return short.unionByName(whole)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of all tokens of ``ids``, one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.load()
        for batch in batches:
            decoded = (encoding.decode_bytes(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch.column("ids"))
            yield with_columns(batch, decoded=pa.array(decoded, pa.binary()))

    return encoded.mapInArrow(run, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", decoded binary")
