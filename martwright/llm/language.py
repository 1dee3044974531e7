"""Language identification by word frequency with a backoff to character n-grams.

A word seen in training adds its log frequency in each language. Any other word is covered by the
longest known n-grams, from ``longest`` characters down to one, and each of these adds its own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.text import sample_rows, text_steps, with_columns

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language: rows of ``scores`` for known words and n-grams; the last row is neutral."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    longest: int

    def features(self, text: str) -> list[int]:
        """The rows of ``scores`` that a text adds up."""
        found: list[int] = []
        words, grams, longest = self.words, self.grams, self.longest
        for word in LETTERS.findall(text.lower()):
            row = words.get(word)
            if row is not None:
                found.append(row)
                continue
            at, end = 0, len(word)
            while at < end:
                for size in range(min(longest, end - at), 0, -1):
                    row = grams.get(word[at:at + size])
                    if row is not None:
                        found.append(row)
                        break
                at += size
        return found


def _log_frequencies(counts: dict[str, np.ndarray]) -> np.ndarray:
    table = np.array(list(counts.values()), dtype=np.float64) + 0.1
    return np.log(table / table.sum(0))


def train(docs: DataFrame, doc_id: Column, text: Column, lang: Column, *, rows: int = 20_000, words: int = 100_000,
          grams: int = 100_000, longest: int = 5) -> LanguageModel:
    """Learns from about ``rows`` of the documents with a language; all their words are counted in Spark.

    The model keeps ``words`` words, every language's most frequent ones first, and the ``grams`` most frequent n-grams of these.
    """
    known = docs.select(doc_id.alias("id"), text.alias("text"), lang.alias("lang")).where("lang is not null and text is not null")
    counted = sample_rows(known, F.col("id"), rows).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word")).groupBy("word", "lang").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = counted.withColumn("place", place).orderBy("place", F.desc("count"), "word", "lang").limit(words).collect()
    languages = sorted({row["lang"] for row in common})
    place = {name: k for k, name in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    pieces: list[Counter] = [Counter() for _ in languages]
    for row in common:
        word, k, n = row["word"], place[row["lang"]], row["count"]
        by_word[word][k] += n
        for size in range(1, longest + 1):
            for at in range(len(word) - size + 1):
                pieces[k][word[at:at + size]] += n
    total: Counter = Counter()
    for one in pieces:
        total.update(one)
    by_gram = {gram: np.array([one[gram] for one in pieces]) for gram, _ in total.most_common(grams)}
    tables = [_log_frequencies(by_word)] if by_word else []
    for size in range(1, longest + 1):
        own = {gram: n for gram, n in by_gram.items() if len(gram) == size}
        if own:
            tables.append(_log_frequencies(own))
    order = [gram for size in range(1, longest + 1) for gram in by_gram if len(gram) == size]
    return LanguageModel(languages, {word: k for k, word in enumerate(by_word)}, {gram: k + len(by_word) for k, gram in enumerate(order)},
                         np.concatenate([*tables, np.zeros((1, len(languages)))]), longest)


def identify(docs: DataFrame, doc_id: Column, text: Column, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability among the learned languages) of every row.

    Text that is NULL or has no letter is ``und`` with score 0, as is all text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        for part, texts in text_steps(batches):
            best, scores = [], []
            for value in texts:
                if not known.languages or not any(map(str.isalpha, value)):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = known.scores[known.features(value)].sum(0)
                odds = np.exp(total - total.max())
                best.append(known.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield with_columns(part, ["text"], lang_pred=pa.array(best, pa.string()), score=pa.array(scores, pa.float64()))

    slim = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
