"""Quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded, a gated
attention learned from the document labels says how much each counts, and the weighted sum of
the encodings is scored. A passage is described by how its kinds of characters follow each other
and by how many of its words repeat the word before, or the one before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from martwright.llm.text import code_points, text_steps

#: Kinds of characters; any other letter counts as lower case, any other sign as the last kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?", ":;", "'\"-", "()[]{}",
         "<>/\\|", "@#$%&", "*_~^`", "+="]
N = len(KINDS) + 1
FEATURES = N * N + 2


def _kinds() -> np.ndarray:
    table = np.zeros(128, np.int64) + N - 1
    for kind, signs in enumerate(KINDS):
        table[[ord(c) for c in signs]] = kind
    return table


def passages(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``length`` characters, and where each text's passages start; all have one."""
    flat, starts = code_points(texts)
    sizes = np.diff(starts)
    per_text = np.maximum(1, -(-sizes // length))
    first = np.concatenate([[0], np.cumsum(per_text)])[:-1]
    within = np.arange(len(flat)) - np.repeat(starts[:-1], sizes)
    passage = np.repeat(first, sizes) + within // length
    kind = np.where(flat < 128, _kinds()[np.minimum(flat, 127)], 0)
    together = passage[1:] == passage[:-1]
    cell = passage[1:] * (N * N) + kind[:-1] * N + kind[1:]
    counts = np.bincount(cell[together], minlength=int(per_text.sum()) * N * N).reshape(-1, N * N)
    return np.hstack([np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))), _repeats(flat, passage, len(counts))]), first


def _repeats(flat: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """For every passage, the shares of words with the same letters as the word before and the one before that."""
    space = flat <= 32
    begins = np.flatnonzero(~space & np.append(True, space[:-1])[:len(flat)])
    if not len(begins):
        return np.zeros((n, 2))
    mixed = np.where(space, 0, (flat.astype(np.uint64) + np.uint64(7)) ** 3 * np.uint64(0x9E3779B97F4A7C15))
    words, within = np.add.reduceat(mixed, begins), passage[begins]
    total = np.maximum(1, np.bincount(within, minlength=n))
    same = [np.bincount(within[k:][words[k:] == words[:-k]], minlength=n) / total for k in (1, 2)]
    return np.stack(same, axis=1)


@dataclass
class QualityModel:
    """``encoder`` for passages, ``content`` and ``gate`` with ``attend`` for attention, ``head`` for the score; ones are added as bias."""

    length: int
    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    head: np.ndarray

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        sizes = np.diff(np.append(first, len(features)))
        bag = np.repeat(np.arange(len(first)), sizes)
        coded = np.tanh(features @ self.encoder[:-1] + self.encoder[-1])
        content, gate = np.tanh(coded @ self.content), 1 / (1 + np.exp(-coded @ self.gate))
        weight = np.exp(content * gate @ self.attend)  # both factors are within -1 and 1
        weight /= np.add.reduceat(weight, first)[bag]
        pooled = np.add.reduceat(weight[:, None] * coded, first)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.head[:-1] + self.head[-1], -50, 50)))
        return {"bag": bag, "coded": coded, "content": content, "gate": gate, "weight": weight, "pooled": pooled, "score": score}

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.forward(*passages(texts, self.length))["score"]


def fit(texts: list[str], labels: np.ndarray, *, length: int = 500, width: int = 24, gates: int = 12, rounds: int = 250,
        penalty: float = 1e-4) -> QualityModel:
    """Fits the model to texts in memory by gradient descent (Adam); without any text it scores 0.5."""
    rng, labels = np.random.default_rng(7), np.asarray(labels, np.float64)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = QualityModel(length, draw(FEATURES + 1, width) * 4, draw(width, gates), draw(width, gates), draw(gates), np.zeros(width + 1))
    if not texts:
        return model
    blocks = [passages(texts[k:k + 200], length) for k in range(0, len(texts), 200)]
    features = np.concatenate([f for f, _ in blocks])
    first = np.concatenate([f + n for (_, f), n in zip(blocks, np.cumsum([0, *(len(f) for f, _ in blocks)]))])
    names = ("encoder", "content", "gate", "attend", "head")
    moments = {name: [0.0, 0.0] for name in names}
    for k in range(1, rounds + 1):
        x = model.forward(features, first)
        coded, content, gate, weight, bag = x["coded"], x["content"], x["gate"], x["weight"], x["bag"]
        error = (x["score"] - labels) / len(texts)
        to_pooled = (error[:, None] * model.head[:-1])[bag]
        to_weight = (to_pooled * coded).sum(1)
        to_logit = weight * (to_weight - np.add.reduceat(weight * to_weight, first)[bag])
        to_product = to_logit[:, None] * model.attend
        to_content = to_product * gate * (1 - content**2)
        to_gate = to_product * content * gate * (1 - gate)
        to_coded = (weight[:, None] * to_pooled + to_content @ model.content.T + to_gate @ model.gate.T) * (1 - coded**2)
        slopes = {"encoder": np.vstack([features.T @ to_coded, to_coded.sum(0)]), "content": coded.T @ to_content, "gate": coded.T @ to_gate,
                  "attend": (content * gate).T @ to_logit, "head": np.append(x["pooled"].T @ error, error.sum())}
        for name in names:
            slope, (first_m, second_m) = slopes[name] + penalty * getattr(model, name), moments[name]
            moments[name] = [0.9 * first_m + 0.1 * slope, 0.999 * second_m + 0.001 * slope**2]
            setattr(model, name, getattr(model, name) - 0.02 * moments[name][0] / (1 - 0.9**k) / (np.sqrt(moments[name][1] / (1 - 0.999**k)) + 1e-9))
    return model


def quality_score(spark: SparkSession, model: QualityModel):
    """A function of a text column that gives its score (0 to 1, higher: better); NULL counts as empty text."""
    shared = spark.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = QualityModel(**shared.value)
        for batch in batches:
            parts = [known.scores(texts) for _, texts in text_steps([pa.RecordBatch.from_arrays([batch], ["text"])])]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(score, "double")
