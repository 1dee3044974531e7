"""Phrase collocations: word sequences that come up together more often than their parts explain.

Every word sequence gets a Rabin-Karp fingerprint from prefix sums of a polynomial over a text's
bytes, so no phrase is written out to be counted. Fingerprints are counted first, shorter sequences before longer
ones: a phrase can be frequent only if both sequences that it is made of are. The frequent fingerprints
go to the executors as a bitmap. In a last pass, equal fingerprints of a block keep a pointer to one
occurrence, every other is compared with its text, and only phrases with a frequent fingerprint are cut
out and counted by their text. Counts are therefore exact, whatever two fingerprints do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.session import fresh_folder

#: Ends of a piece; phrases don't reach over them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: ASCII letters in lower case, a tab as a space, and every end of a piece as a line feed.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in ENDS else b for b in range(256))

#: Bytes of text that a task fingerprints at once.
STEP_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
ROW_BITS = 32_768  # as bitmap_construct_agg makes them
MAX_BITMAP_ROWS = 32_768

COUNTED = "lang string, words int, phrase string, times long"


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, all modulo 2**64."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, np.uint64(x))])) for x in (BASE, pow(BASE, -1, 1 << 64)))


@dataclass
class Block:
    """The words of some texts in one run of bytes, with one space between the words of a piece."""

    body: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray  # of each word: position in ``langs``
    langs: list[str]

    def __post_init__(self):
        size = 1 << max(20, int(len(self.body)).bit_length())
        power, self._inverse = _powers(size)
        self._prefix = np.concatenate([[np.uint64(0)], np.cumsum((self.body.astype(np.uint64) + np.uint64(1)) * power[:len(self.body)])])
        self._salt = np.array([xxhash.xxh64_intdigest(name) for name in self.langs], np.uint64)
        together = (self.starts[1:] - self.ends[:-1] == 1) & (self.body[self.ends[:-1]] == 32)
        self._together = np.append(together, False)[:len(self.starts)]

    def begins(self, words: int) -> np.ndarray:
        """For each word, whether ``words`` words of one piece follow each other from it on."""
        out = np.ones(len(self.starts), bool)
        for k in range(words - 1):
            out[:len(out) - k] &= self._together[k:]
            out[len(out) - k:] = False
        return out

    def fingerprints(self, at: np.ndarray, words: int) -> np.ndarray:
        """Of the phrases of ``words`` words that begin at the words ``at``; languages have their own."""
        a, b = self.starts[at], self.ends[at + words - 1]
        x = (self._prefix[b] - self._prefix[a]) * self._inverse[a] + self._salt[self.lang[at]]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(29))).view(np.int64)

    def differs(self, at: np.ndarray, other: np.ndarray, words: int) -> np.ndarray:
        """Whether the phrases at the words ``at`` and ``other`` differ in text or language."""
        a, b = self.starts[at], self.starts[other]
        size = self.ends[at + words - 1] - a
        out = (size != self.ends[other + words - 1] - b) | (self.lang[at] != self.lang[other])
        for k in range(int(size.max(initial=0))):
            left = np.flatnonzero(size > k)
            out[left] |= self.body[a[left] + k] != self.body[np.minimum(b[left] + k, len(self.body) - 1)]
        return out

    def phrase(self, at: int, words: int) -> str:
        return self.body[self.starts[at]:self.ends[at + words - 1]].tobytes().decode("utf-8", "surrogatepass")


def _slices(text: bytes) -> Iterator[bytes]:
    """A folded text in parts of about a step's size, cut where a piece ends."""
    first = 0
    while len(text) - first > STEP_BYTES:
        cut = text.find(b"\n", first + STEP_BYTES)
        if cut < 0:
            break
        yield text[first:cut]
        first = cut
    yield text[first:] if first else text


def _block(parts: list[tuple[bytes, str]]) -> Block:
    langs = sorted({lang for _, lang in parts})
    body = np.frombuffer(b"\n".join([*(text for text, _ in parts), b""]), np.uint8)
    word = np.concatenate([[False], (body != 32) & (body != 10), [False]])
    edge = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edge[::2], edge[1::2]
    text_ends = np.cumsum([len(text) + 1 for text, _ in parts])
    number = {lang: k for k, lang in enumerate(langs)}
    of_text = np.array([number[lang] for _, lang in parts], np.int64)
    return Block(body, starts, ends, of_text[np.searchsorted(text_ends, starts, side="right")], langs)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    parts, size = [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            folded = re.sub(b"  +", b" ", (text.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLDED))
            for part in _slices(folded):
                parts.append((part, lang.as_py()))
                size += len(part)
                if size >= STEP_BYTES:
                    yield _block(parts)
                    parts, size = [], 0
    if parts:
        yield _block(parts)


class Frequent:
    """A bitmap of fingerprints: those of frequent phrases are in it, and a few others.

    It takes about eight bits for each phrase, up to 128 MB; a fuller bitmap lets more phrases through, which changes no result.
    """

    def __init__(self, found: DataFrame):
        rows = 1
        while rows < MAX_BITMAP_ROWS and rows * ROW_BITS < 8 * found.count():
            rows *= 2
        bit = F.pmod("fingerprint", F.lit(rows * ROW_BITS))
        parts = found.groupBy(F.expr(f"cast(pmod(fingerprint, {rows * ROW_BITS}) div {ROW_BITS} as int)").alias("part")).agg(
            F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
        self.bits = np.zeros((rows, ROW_BITS // 8), np.uint8)
        for row in parts.toLocalIterator():
            self.bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        self.bits = self.bits.reshape(-1)

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        bit = fingerprints % (len(self.bits) * 8)
        return self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def _possible(block: Block, words: int, frequent: list[Frequent]) -> np.ndarray:
    """The words at which a phrase begins whose shorter parts are all frequent."""
    begins = block.begins(words)
    if words > 1:
        whole = block.begins(words - 1)
        shorter = np.zeros(len(whole) + 1, bool)
        at = np.flatnonzero(whole)
        shorter[at] = frequent[words - 2].has(block.fingerprints(at, words - 1))
        begins &= shorter[:-1] & shorter[1:]
    return np.flatnonzero(begins)


def _frequent(spark: SparkSession, texts: DataFrame, words: int, known: list, least: int) -> Frequent:
    """Fingerprints that ``least`` phrases of ``words`` words have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = [part.value for part in known]
        for block in _blocks(batches):
            prints, times = np.unique(block.fingerprints(_possible(block, words, shorter), words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(times)], ["fingerprint", "times"])

    path = fresh_folder(spark, "phrases")
    texts.mapInArrow(run, "fingerprint long, times long").groupBy("fingerprint").agg(F.sum("times").alias("times")).where(
        F.col("times") >= least).select("fingerprint").write.parquet(path)
    return Frequent(spark.read.schema("fingerprint long").parquet(path))


def phrase_counts(docs: DataFrame, text: Column, lang: Column, *, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``words`` (1 to ``longest``), ``phrase`` and ``times`` of all phrases that a language has ``least`` times.

    Letters A-Z count in lower case; words stand between spaces and tabs, and no phrase reaches over a line end or one of
    ``.,;:!?``. A row with ``words`` 0 gives a language's number of words. NULL texts are empty, a NULL language is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(text.alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    known = []
    for words in range(1, longest + 1):
        known.append(spark.sparkContext.broadcast(_frequent(spark, texts, words, known, least)))  # at most 128 MB each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [part.value for part in known]
        for block in _blocks(batches):
            per_lang = np.bincount(block.lang, minlength=len(block.langs))
            rows = [(lang, 0, "", int(n)) for lang, n in zip(block.langs, per_lang)]
            for words in range(1, longest + 1):
                at = _possible(block, words, frequent)
                prints = block.fingerprints(at, words)
                at, prints = at[keep := frequent[words - 1].has(prints)], prints[keep]
                _, pointer, group, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                other = np.flatnonzero(block.differs(at, at[pointer][group], words))  # same fingerprint, other text
                times = times - np.bincount(group[other], minlength=len(times))
                rows += [(block.langs[block.lang[k]], words, block.phrase(k, words), int(n))
                         for k, n in [*zip(at[pointer].tolist(), times.tolist()), *((k, 1) for k in at[other].tolist())]]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "words", "phrase", "times"])

    return texts.mapInArrow(run, COUNTED).groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times")).where(
        f"times >= {least} or words = 0")


def collocations(docs: DataFrame, text: Column, lang: Column, *, longest: int = 3, least: int = 10, top: int = 2_000,
                 absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of ``a`` occurrences is cut into two parts that occur ``l`` and ``r`` times, and scores a million times a * a / (l * r), rounded
    down. The cut with the lowest score counts, of equal ones the first. ``n`` is the language's number of words. A phrase is
    left out if a longer one that contains it makes up ``absorbed`` per cent of its occurrences or more. Equal scores rank by ``a``, then
    by the phrase's bytes. Rows count as in ``phrase_counts``.
    """
    spark, path = docs.sparkSession, fresh_folder(docs.sparkSession, "phrases")
    phrase_counts(docs, text, lang, longest=longest, least=least).write.parquet(path)
    counts = spark.read.schema(COUNTED).parquet(path)
    several = counts.where("words > 1").withColumn("word", F.split("phrase", " "))
    between = lambda first, size: F.array_join(F.slice("word", first, size), " ")
    cuts = several.select("lang", "phrase", F.col("times").alias("a"), "words", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", between(F.lit(1), F.col("cut")).alias("left"),
                       between(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    part = lambda side, name: counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    # Exact: products of counts have up to 38 digits.
    score = F.expr("(cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    # Every shorter phrase inside a longer one, with the longer one's occurrences.
    size = F.explode(F.expr("filter(sequence(2, words), size -> size < words)"))
    inside = several.select("lang", "times", "words", "word", size.alias("size")).select(
        "lang", "times", "word", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first")).select(
        "lang", between(F.col("first"), F.col("size")).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    left = lowest.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task ranks all phrases of a language.
    spread = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    near_top = spread.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= top)
    ranked = near_top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
