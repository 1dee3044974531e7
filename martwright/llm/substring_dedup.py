"""Removal of passages that an earlier document has too, by super-k-mer partitioning.

Every window of ``window`` words has a minimiser: the lowest hash of the shorter word
groups in it. Consecutive windows that share it travel as one packed string to the
minimiser's bucket, and equal windows always meet there. The bucket sorts its windows
(Spark's sort, which spills to disk), so the first document of each is found exactly and
in constant memory, however many documents share a passage.

Minimisers that only one document has can't hold a repeat. A bitmap of fixed size says
which do, so that text found once stays where it is; a bit shared by chance only sends
a string for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.text import steps, text_steps, with_columns

#: Windows of one document that are looked at together.
BLOCK = 100_000
ROW_BITS = 32_768
ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()  # of bytes: splits at ASCII white space only


def _runs(words: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Minimiser, first window and number of windows of each run, a block of windows at a time."""
    for begin in range(0, len(words) - window + 1, BLOCK):
        part = words[begin:begin + BLOCK + window - 1]
        hashes, size = np.fromiter(map(crc32, part), np.uint64, len(part)) * ODD, 1
        while size * 6 <= window:  # word groups of twice the size, up to a third of the window
            hashes = hashes[:-size] * ODD + (hashes[size:] ^ (hashes[size:] >> np.uint64(31)))
            size *= 2
        hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD
        wide, width = 1, window - size + 1
        while wide < width:
            step = min(wide, width - wide)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            wide += step
        starts = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1])
        yield hashes[starts].view(np.int64), starts + begin, np.diff(np.append(starts, len(hashes)))


def _shared_minimisers(texts: DataFrame, window: int, bitmap_rows: int) -> np.ndarray:
    """A bit for the minimisers that two or more documents have."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in steps(frames):
            found = [(i, np.unique(np.concatenate([r[0] for r in _runs(words, window)])))
                     for i, words in zip(part["doc_id"], map(_words, part["text"])) if len(words) >= window]
            if found:
                yield pd.DataFrame({"minimiser": np.concatenate([m for _, m in found]),
                                    "doc_id": np.repeat([i for i, _ in found], [len(m) for _, m in found])})

    seen = texts.select("doc_id", "text").mapInPandas(run, "minimiser long, doc_id long")
    shared = seen.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    bit = F.pmod("minimiser", F.lit(bitmap_rows * ROW_BITS))
    rows = shared.select(bit.alias("bit")).groupBy(F.expr(f"bit div {ROW_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bits")).collect()
    bitmap = np.zeros((bitmap_rows, ROW_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _repeated_windows(texts: DataFrame, window: int, bitmap_rows: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``at`` of every window that a document with a smaller id has too."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(_shared_minimisers(texts, window, bitmap_rows))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = shared.value
        for part in steps(frames):
            rows = []
            for doc_id, key, text in zip(part["doc_id"], part["text_key"], part["text"]):
                words = _words(text)
                for lowest, starts, counts in _runs(words, window):
                    bit = lowest % (len(bitmap) * 8)
                    for k in np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1):
                        a, n = int(starts[k]), int(counts[k])
                        rows.append((int(lowest[k]), doc_id, key, a, b" ".join(words[a:a + n + window - 1])))
            yield pd.DataFrame(rows, columns=["minimiser", "doc_id", "text_key", "at", "packed"])

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            digests, counts = [], []
            for packed in frame["packed"]:
                ends = np.cumsum([len(w) + 1 for w in packed.split()]) - 1
                starts = [0, *(ends[:-1] + 1).tolist()]
                ends = ends[window - 1:].tolist()
                digests += [xxhash.xxh128_digest(packed[a:b]) for a, b in zip(starts, ends)]
                counts.append(len(ends))
            if counts:
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                within = np.arange(len(digests)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pd.DataFrame({"w1": halves[:, 0], "w2": halves[:, 1], "doc_id": np.repeat(frame["doc_id"].to_numpy(), counts),
                                    "text_key": np.repeat(frame["text_key"].to_numpy(), counts),
                                    "at": np.repeat(frame["at"].to_numpy(), counts) + within})

    def later(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w1 = w2 = first = None  # the window on which the last batch ended, and its first document
        for frame in frames:
            if frame.empty:
                continue
            new = ((frame["w1"] != frame["w1"].shift()) | (frame["w2"] != frame["w2"].shift())).to_numpy()
            starts = np.flatnonzero(new)
            firsts = frame["doc_id"].to_numpy()[starts]
            if (frame["w1"].iat[0], frame["w2"].iat[0]) == (w1, w2):
                firsts[0] = first
            w1, w2, first = frame["w1"].iat[-1], frame["w2"].iat[-1], firsts[-1]
            yield frame.loc[frame["doc_id"].to_numpy() > firsts[np.cumsum(new) - 1], ["doc_id", "text_key", "at"]]

    runs = texts.mapInPandas(pack, "minimiser long, doc_id long, text_key long, at int, packed binary")
    windows = runs.repartition("minimiser").mapInPandas(unpack, "w1 long, w2 long, doc_id long, text_key long, at int")
    return windows.sortWithinPartitions("w1", "w2", "doc_id").mapInPandas(later, "doc_id long, text_key long, at int")


def remove_repeats(docs: DataFrame, doc_id: Column, text: Column, *, window: int = 50, bitmap_rows: int = 2048) -> DataFrame:
    """One row per document: ``doc_id`` (long), ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by a space).

    Words covered by a window of ``window`` words that also starts in a document with a smaller id go.
    Windows are judged on the texts as given. NULL text has no words; a document without an id
    keeps all its words and takes none from others. ``bitmap_rows`` times 4 KB is the size of the bitmap.
    """
    texts = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    repeats = _repeated_windows(texts.where("doc_id is not null"), window, bitmap_rows).groupBy("doc_id", "text_key").agg(
        F.collect_list("at").alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_steps(batches):
            sizes, removed, left = [], [], []
            for text, repeats in zip(texts, part.column("repeats")):
                words = _words(text)
                kept = words
                if repeats.as_py():
                    at = np.asarray(repeats.as_py())
                    edge = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    kept = [w for w, covered in zip(words, np.cumsum(edge)) if not covered]
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
            yield with_columns(part, ["text", "repeats"], n_words=pa.array(sizes, pa.int64()), n_removed=pa.array(removed, pa.int64()),
                               kept=pa.array(left, pa.string()))

    return texts.join(repeats, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
