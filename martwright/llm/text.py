"""What the text operators share: word and hash expressions, and batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"

#: Code points that one step inside a task handles at once; it bounds the memory of a Python worker.
STEP_CHARS = 1_500_000
SMALL_STEP = 250_000


def n_words(text: Column) -> Column:
    """The number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _one_spaced(texts: pa.Array) -> pa.Array:
    def spaced(text: str | None) -> str:
        raw = (text or "").encode("utf-8", "surrogatepass")  # of bytes: splits at ASCII white space only
        words = b" ".join(raw.split())
        if not words:
            return " " if raw else ""
        return (b" " * raw[:1].isspace() + words + b" " * raw[-1:].isspace()).decode("utf-8", "surrogatepass")

    return pa.array((spaced(text.as_py()) for text in texts), pa.string())  # one text at a time in Python's memory


def one_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.arrow_udf(_one_spaced, "string")(text)


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_rows(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same on every run: those whose hashed key is low enough."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def labelled(docs: DataFrame, labels: DataFrame, doc_id: Column, text: Column, label: Column, *, rows: int = 6_000,
             longest: int = 20_000) -> tuple[list[str], list[int]]:
    """Texts and labels to fit a classifier to: about ``rows`` labelled documents of at most ``longest`` code points.

    ``labels`` has ``doc_id``. The limits bound what the driver holds; they choose training rows only.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), label.alias("label")).where("label is not null and labelled_id is not null")
    drawn = F.broadcast(sample_rows(known, F.col("labelled_id"), rows))
    found = docs.select(doc_id.alias("labelled_id"), F.coalesce(text, F.lit("")).alias("text")).where(
        F.length("text") <= longest).join(drawn, "labelled_id").collect()
    found.sort(key=lambda row: (row["labelled_id"], row["text"]))
    return [row["text"] for row in found], [row["label"] for row in found]


def steps(frames: Iterable[pd.DataFrame], chars: int = STEP_CHARS) -> Iterator[pd.DataFrame]:
    """Cuts Arrow batches into runs of rows with about ``chars`` code points in ``text``; NULL becomes empty text."""
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(text=frame["text"].fillna(""))
        part = (frame["text"].str.len().cumsum() // chars).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(frame)]
        for a, b in zip(cuts, cuts[1:]):
            yield frame.iloc[a:b]


def text_steps(batches: Iterable[pa.RecordBatch], chars: int = SMALL_STEP) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows with about ``chars`` code points in ``text``, and these texts; NULL becomes empty text.

    Only one run at a time becomes Python text, and the other columns never do.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // chars
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            run = batch.slice(a, b - a)
            yield run, [text.as_py() or "" for text in run.column("text")]


def with_columns(rows: pa.RecordBatch, drop: Iterable[str] = (), **columns: pa.Array) -> pa.RecordBatch:
    """``rows`` without some columns and with others behind them."""
    kept = [k for k, name in enumerate(rows.schema.names) if name not in drop]
    return pa.RecordBatch.from_arrays([*(rows.column(k) for k in kept), *columns.values()], [*(rows.schema.names[k] for k in kept), *columns])


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, and where each begins (with the end as last entry)."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return flat, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
