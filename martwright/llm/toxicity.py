"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.text import code_points, text_steps, with_columns

#: n-grams are hashed to this many places.
PLACES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def _counted(texts: list[str], sizes: tuple[int, ...], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each n-gram's place once per text that has it: numbers of texts, places (only ``wanted`` ones), and log(1 + count)."""
    flat, starts = code_points([t.lower() for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    found, often = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in sizes:
        if len(flat) < size:
            continue
        span = len(flat) - size + 1
        value = np.full(span, size, np.uint64)
        for k in range(size):
            value = value * np.uint64(1_000_003) + flat[k:k + span]
        place = ((value * ODD) >> np.uint64(44)).astype(np.int64)
        keep = owner[:span] == owner[size - 1:]  # else it runs over the end of a text
        if wanted is not None:
            keep &= wanted[place]
        pairs, times = np.unique(owner[:span][keep] * PLACES + place[keep], return_counts=True)
        found.append(pairs)
        often.append(times)
    pairs = np.concatenate(found)
    return pairs // PLACES, pairs % PLACES, np.log1p(np.concatenate(often))


@dataclass
class ToxicityModel:
    """``weights`` by place (0: not used), to be summed over a text's n-grams times log(1 + count), and ``bias``."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        text, place, often = _counted(texts, self.sizes, self.weights != 0)
        return 1 / (1 + np.exp(-np.clip(np.bincount(text, self.weights[place] * often, len(texts)) + self.bias, -50, 50)))


def fit(texts: list[str], labels: np.ndarray, *, sizes: tuple[int, ...] = (4, 5), features: int = 300,
        penalty: float = 1e-3, rounds: int = 400) -> ToxicityModel:
    """Fits the classifier to texts in memory; without both labels it gives their share for every text.

    The ``features`` n-grams whose log-count ratio is surest are kept, and logistic regression runs on
    log(1 + count) times ratio, as some words mark a toxic text only by being repeated.
    """
    labels = np.asarray(labels, np.float64)
    weights, share = np.zeros(PLACES), float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(sizes, weights, 10.0 if share else -10.0)
    blocks = range(0, len(texts), 200)
    counts = np.zeros((2, PLACES))
    for k in blocks:
        text, place, _ = _counted(texts[k:k + 200], sizes)
        toxic = labels[k:k + 200][text] == 1
        counts[1] += np.bincount(place[toxic], minlength=PLACES)
        counts[0] += np.bincount(place[~toxic], minlength=PLACES)
    smooth = counts + np.array([[1 - share], [share]])
    ratio = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
    sure = np.abs(ratio) / np.sqrt((1 / smooth).sum(0)) * (counts.sum(0) >= 3)
    wanted = np.zeros(PLACES, bool)
    wanted[np.argsort(-sure, kind="stable")[:features]] = True
    wanted &= sure > 0
    parts = [_counted(texts[k:k + 200], sizes, wanted) for k in blocks]
    text = np.concatenate([t + k for (t, _, _), k in zip(parts, blocks)])
    place = np.concatenate([p for _, p, _ in parts])
    often = np.concatenate([n for _, _, n in parts])
    places, column = np.unique(place, return_inverse=True)
    scale = ratio[places]
    # Adam on the mean logistic loss
    theta, first, second = np.zeros(len(places) + 1), 0.0, 0.0
    theta[-1] = np.log(share / (1 - share))
    for k in range(1, rounds + 1):
        margin = np.bincount(text, (theta[:-1] * scale)[column] * often, len(texts)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels) / len(texts)
        slope = np.append(np.bincount(column, error[text] * often, len(places)) * scale + penalty * theta[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= 0.02 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.999**k)) + 1e-9)
    weights[places] = theta[:-1] * scale
    return ToxicityModel(sizes, weights, float(theta[-1]))


def score_toxicity(docs: DataFrame, doc_id: Column, text: Column, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row; NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(**shared.value)
        for part, texts in text_steps(batches):
            yield with_columns(part, ["text"], score=pa.array(known.scores(texts), pa.float64()))

    slim = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")
