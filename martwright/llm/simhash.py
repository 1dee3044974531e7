"""SimHash near-duplicates: exact comparison of all fingerprints in tiles.

Fingerprints are laid out in tiles by the number of ones in either half. Two
fingerprints within the radius differ by no more than the radius in these counts, so
most pairs of tiles are never formed; the others are compared whole with an exclusive
or and a bit count. A pair of tiles gives only as many links as it takes to connect
what is near in it, never all near pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import components
from martwright.llm.text import text_steps, with_columns

SEED = 42


def _fingerprint(text: str, shingle: int) -> int:
    """Bit i is one if over half of the shingles' hashes have it; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and spaces only
    if not words:
        return 0
    joined, size = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:size].tolist()
    ends = ends[-size:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64, size)
    ones = np.zeros(64, np.int64)
    for k in range(0, size, 4096):
        ones += np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > size, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: Column, text: Column, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (long) of every row; NULL text counts as empty.

    Words are lower-cased (A-Z only); a text of fewer words than ``shingle`` is one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_steps(batches):
            prints = np.array([_fingerprint(t, shingle) for t in texts], np.uint64)
            yield with_columns(part, ["text"], fingerprint=pa.array(prints.view(np.int64)))

    slim = docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of two tiles, at most one for each fingerprint."""
    pairs = []
    for k in range(0, len(left), 256):
        i, j = np.nonzero(np.bitwise_count(left[k:k + 256, None] ^ right[None, :]) <= radius)
        pairs.append(np.stack([i + k, j + len(left)]))
    i, j = np.concatenate(pairs, axis=1)
    label = np.arange(len(left) + len(right))
    while not np.array_equal(label[i], label[j]):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
    both, moved = np.concatenate([left, right]), np.flatnonzero(label != np.arange(len(label)))
    return both[moved], both[label[moved]]


def near_links(prints: DataFrame, radius: int = 3, tile: int = 2048) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``fingerprint`` within ``radius`` bits.

    A tile holds about ``tile`` fingerprints, packed into one binary value.
    """
    ones = {"high": F.bit_count(F.shiftrightunsigned("fingerprint", 32)),
            "low": F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))}
    distinct = prints.select("fingerprint").distinct().withColumns(ones)
    per_cell = distinct.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    tiled = distinct.join(F.broadcast(per_cell), ["high", "low"]).withColumn(  # at most 33 * 33 rows
        "no", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
    tiles = tiled.groupBy("high", "low", "no").agg(F.collect_list("fingerprint").alias("prints")).select(
        "high", "low", "no", "prints").checkpoint()
    near = [(h, l) for h in range(-radius, radius + 1) for l in range(-radius, radius + 1)
            if abs(h) + abs(l) <= radius and (h, l) >= (0, 0)]
    sent = tiles.select(F.col("no").alias("left_no"), F.col("prints").alias("left_prints"), F.explode(F.array(
        *[F.struct((F.col("high") + h).alias("high"), (F.col("low") + l).alias("low"), F.lit((h, l) == (0, 0)).alias("same"))
          for h, l in near])).alias("to")).select("left_no", "left_prints", "to.*")
    pairs = sent.join(tiles, ["high", "low"]).where("not same or left_no <= no").select("left_prints", "prints")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for left, right in zip(frame["left_prints"], frame["prints"]):
                a, b = _links(np.asarray(left, np.int64).view(np.uint64), np.asarray(right, np.int64).view(np.uint64), radius)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread = pairs.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("left_prints", "prints"))
    return spread.mapInPandas(run, "a long, b long").where("a <> b")


def near_groups(docs: DataFrame, doc_id: Column, text: Column, *, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``, ``text_key`` and ``component``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``radius`` bits apart.
    Equal fingerprints always link, those of empty texts included. ``component`` is one of the group's fingerprints and
    tells groups apart whose ids are NULL or repeated.
    """
    prints = fingerprints(docs, doc_id, text, shingle).checkpoint()
    parts = components(near_links(prints, radius))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(
        parts, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(firsts.select("fingerprint", "component").join(lowest, "component"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_key", "component")
