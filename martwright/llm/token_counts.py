"""Token counts with a sentencepiece model, without writing out the tokens.

No token of such a vocabulary reaches over the beginning of a gap between words, so a text's
count is the sum over its pre-tokens, each a gap with the word behind it. Lengths are looked up where
the texts are read, in two tiers: a table of frequent pre-tokens, worked out once and sent to
every executor, and for the others a cache in each worker that encodes what it doesn't know. Pre-tokens
are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martwright.llm.text import sample_rows

#: The sign that stands for a space inside the vocabulary; in a text it counts as one.
GAP = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")

#: Pre-tokens longer than this are encoded each time, so that no cache holds long texts.
CACHED_CHARS = 64
#: Texts from this length on give their pre-tokens one at a time.
LONG_TEXT = 1_000_000


def pre_tokens(text: str) -> Iterator[str]:
    """The gaps of a text with the words behind them; the vocabulary puts a gap before the first word."""
    if not text:
        return iter(())
    spaced = " " + text.replace(GAP, " ")
    return iter(PRE_TOKEN.findall(spaced)) if len(text) < LONG_TEXT else (m.group() for m in PRE_TOKEN.finditer(spaced))


def splits_at_gaps(model: SentencePieceProcessor) -> bool:
    """Whether the model leaves white space as it is and has no token with a gap behind another sign."""
    inside = re.compile(f"[^{GAP}]{GAP}")
    return model.normalize(" a  b ") == f"{GAP}{GAP}a{GAP}{GAP}b{GAP}" and not any(
        inside.search(model.id_to_piece(k)) for k in range(model.get_piece_size()))


def encoded_length(model: SentencePieceProcessor, pre_token: str) -> int:
    """Tokens of a pre-token, whose first gap the model adds itself."""
    if pre_token == " ":  # a single gap at the end of a text; alone, the model would see an empty text
        return len(model.encode("a ")) - len(model.encode("a"))
    return len(model.encode(pre_token[1:]))


class _Lengths(dict):
    """Tokens by pre-token; what isn't in the table is encoded, and the latest of these are remembered."""

    def __init__(self, known: dict[str, int], model: SentencePieceProcessor, remembered: int):
        super().__init__(known)
        self.encode = partial(encoded_length, model)
        self.cached = lru_cache(remembered)(self.encode)

    def __missing__(self, pre_token: str) -> int:
        return (self.cached if len(pre_token) <= CACHED_CHARS else self.encode)(pre_token)


def frequent_pre_tokens(docs: DataFrame, text: Column, *, rows: int, entries: int) -> list[str]:
    """About the ``entries`` most frequent short pre-tokens, judged by a sample of about ``rows`` documents.

    Eight tasks count the sample, each reporting its own most frequent ones.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for frame in frames:
            for t in frame["text"]:
                seen.update(p for p in pre_tokens(t) if len(p) <= CACHED_CHARS)
                if len(seen) > 20 * entries:
                    seen = Counter(dict(seen.most_common(10 * entries)))
        yield pd.DataFrame(seen.most_common(entries), columns=["pre_token", "times"])

    texts = docs.select(text.alias("text")).where("text is not null")
    counted: Counter[str] = Counter()
    for row in sample_rows(texts, F.col("text"), rows).repartition(8).mapInPandas(run, "pre_token string, times long").collect():
        counted[row["pre_token"]] += row["times"]
    return [p for p, _ in counted.most_common(entries)]


def token_count(spark: SparkSession, model_file: str, docs: DataFrame, text: Column, *, sample: int = 2_000, entries: int = 50_000,
                remembered: int = 200_000) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the number of its tokens, as the model's own library would encode it.

    No token for a beginning or an end is added; NULL and empty texts have none. ``docs`` and ``text`` say which
    pre-tokens are frequent: ``entries`` of them, found in about ``sample`` texts, go to every worker, which remembers
    up to ``remembered`` others. These three limits change the speed only. Texts of a model whose tokens may reach over
    a gap are encoded whole.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    model = SentencePieceProcessor(model_proto=proto)
    by_gap, table = splits_at_gaps(model), {}
    if by_gap:
        table = {p: encoded_length(model, p) for p in frequent_pre_tokens(docs, text, rows=sample, entries=entries)}
    shared = spark.sparkContext.broadcast((proto, table))  # at most ``entries`` short texts

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        proto, table = shared.value
        model = SentencePieceProcessor(model_proto=proto)
        lengths = _Lengths(table, model, remembered)
        if by_gap:
            total = lambda t: sum(map(lengths.__getitem__, pre_tokens(t)))
        else:
            total = lambda t: len(model.encode(t))
        for batch in batches:
            yield pd.Series([total(t) if t else 0 for t in batch], dtype="int64")

    return F.pandas_udf(count, "long")
