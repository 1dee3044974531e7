"""Ranked lexical search for many queries at once.

A document's score is a sum over the terms of a query, so queries that share terms share partial
sums. Term sets that several queries have in common are mined first, by putting every query's terms in order of
how many queries hold them and merging equal beginnings: the nodes of the tree are sets, each one
term larger than its parent. For every block of documents each shared set is added up once, and
every query adds the terms that only it has to the largest set it shares.

Documents are read twice, once for the corpus statistics and once for the scores. A task keeps only its own
best documents of each query.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters in lower case; digits and all bytes of other signs as they are; anything else separates terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: What a task handles at once: cells of its table of sums by documents, and terms of the documents.
CELLS, STEP_TERMS = 1 << 20, 500_000


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII signs, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


@dataclass
class SharedSums:
    """Which sums to form, in what order.

    ``levels`` lists (parents, terms) of the shared sets, those of one term first; set 0 is the empty one and the others
    are numbered in this order. Query q adds the terms ``tail[ends[q]:ends[q + 1]]`` to set ``start[q]``.
    """

    vocabulary: dict[bytes, int]
    levels: list[tuple[np.ndarray, np.ndarray]]
    start: np.ndarray
    tail: np.ndarray
    ends: np.ndarray

    @property
    def sets(self) -> int:
        return 1 + sum(len(parents) for parents, _ in self.levels)

    @property
    def documents(self) -> int:
        """How many documents to score at once."""
        return max(1, CELLS // (len(self.vocabulary) + self.sets + len(self.tail)))

    def scores(self, weighed: np.ndarray) -> np.ndarray:
        """Queries by documents, from ``weighed``: terms by documents, with a last row of zeros."""
        sums, done = np.zeros((self.sets, weighed.shape[1]), np.int64), 1
        for parents, added in self.levels:
            sums[done:done + len(parents)] = sums[parents] + weighed[added]
            done += len(parents)
        return sums[self.start] + np.add.reduceat(weighed[self.tail], self.ends[:-1], axis=0)


def share(queries: list[list[bytes]]) -> SharedSums:
    """Plans the sums of ``queries``; a term that a query repeats counts as often as it does."""
    elements = [[(term, k) for term, times in Counter(query).items() for k in range(times)] for query in queries]
    holders = Counter(chain.from_iterable(elements))
    vocabulary = {term: k for k, term in enumerate(sorted({term for term, _ in holders}))}
    nodes, paths = {}, []  # by parent and element: number, size of the set, and how many queries have it
    for held in elements:
        held.sort(key=lambda e: (-holders[e], e))
        path, parent = [], 0
        for size, element in enumerate(held, 1):
            if holders[element] == 1:
                break
            node = nodes.setdefault((parent, element), [len(nodes) + 1, size, 0])
            node[2] += 1
            parent = node[0]
            path.append(parent)
        paths.append(path)
    number, by_size = {0: 0}, defaultdict(list)
    for (parent, (term, _)), (node, size, times) in sorted(nodes.items(), key=lambda n: n[1][1]):
        if times > 1:
            number[node] = len(number)
            by_size[size].append((number[parent], vocabulary[term]))
    levels = [tuple(np.array(column, np.int64) for column in zip(*by_size[size])) for size in sorted(by_size)]
    start, tail, ends = [], [], [0]
    for held, path in zip(elements, paths):
        shared = [number[node] for node in path if node in number]
        start.append(shared[-1] if shared else 0)
        tail += [vocabulary[term] for term, _ in held[len(shared):]] + [len(vocabulary)]  # a sum needs one entry at least
        ends.append(len(tail))
    return SharedSums(vocabulary, levels, np.array(start, np.int64), np.array(tail, np.int64), np.array(ends, np.int64))


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[list[list[bytes]], pa.RecordBatch]]:
    """The terms of at most ``width`` documents at a time, with the rows that they come from."""
    for batch in batches:
        found, size, first = [], 0, 0
        for row, text in enumerate(batch.column("text")):
            found.append(terms(text.as_py()))
            size += len(found[-1])
            if len(found) == width or size > STEP_TERMS:
                yield found, batch.slice(first, len(found))
                found, size, first = [], 0, row + 1
        if found:
            yield found, batch.slice(first, len(found))


def _frequencies(found: list[list[bytes]], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's number of terms, and how often it has each term of the vocabulary (terms by documents)."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    other = len(vocabulary)
    known = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(other)), np.int64, int(sizes.sum()))
    cells = known * len(found) + np.repeat(np.arange(len(found)), sizes)
    times = np.bincount(cells[known < other], minlength=other * len(found))
    return sizes, times.reshape(other, len(found))


def _statistics(docs: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each term of the vocabulary the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value.vocabulary
        totals = np.zeros(len(known) + 2, np.int64)
        for found, _ in _blocks(batches, vocabulary.value.documents):
            sizes, times = _frequencies(found, known)
            totals[:-2] += (times > 0).sum(1)
            totals[-2:] += (sizes > 0).sum(), sizes.sum()
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["term", "total"])

    totals = np.zeros(len(vocabulary.value.vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "term long, total long").groupBy("term").agg(F.sum("total").alias("total")).collect():
        totals[row["term"]] = row["total"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class _Best:
    """The ``top`` best documents of each query that a task has seen; equal scores by ascending id, missing ids last."""

    def __init__(self, queries: int, top: int):
        self.top, self.floor = top, np.ones(queries, np.int64)
        self.kept = [np.zeros((4, 0), np.int64)]  # query, -score, whether the id is missing, id
        self.size = 0

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        query, doc = np.nonzero(scores >= self.floor[:, None])
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        plain = ids.fill_null(0).to_numpy(zero_copy_only=False)
        self.kept.append(np.stack([query, -scores[query, doc], missing[doc].astype(np.int64), plain[doc]]))
        self.size += len(query)
        if self.size > 50_000 + 4 * self.top * len(self.floor):
            self.prune()

    def prune(self) -> np.ndarray:
        rows = np.concatenate(self.kept, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], np.arange(len(self.floor) + 1))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        rows, last = rows[:, place < self.top], rows[:, place == self.top - 1]
        self.floor[last[0]] = -last[1]
        self.kept, self.size = [rows], rows.shape[1]
        return rows


def _search(docs: DataFrame, queries: list, top: int) -> DataFrame:
    """``query`` (position in ``queries``), ``doc_id`` and ``score`` of the best documents of every task."""
    plan = docs.sparkSession.sparkContext.broadcast(share([terms(q) for q in queries]))
    n_docs, n_terms, holding = _statistics(docs, plan)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = plan.value
        best = _Best(len(sums.start), top)
        for found, rows in _blocks(batches, sums.documents):
            sizes, times = _frequencies(found, sums.vocabulary)
            length = 75 + 25 * sizes * n_docs // max(1, n_terms)
            weighed = np.zeros((len(weights) + 1, len(found)), np.int64)
            term, doc = np.nonzero(times)
            often = times[term, doc]
            weighed[term, doc] = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[doc]))
            best.add(sums.scores(weighed), rows.column("doc_id"))
        query, score, missing, ids = best.prune()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=missing.astype(bool)), pa.array(-score)],
                                         ["query", "doc_id", "score"])

    return docs.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, doc_id: Column, text: Column, items: DataFrame, item_id: Column, query: Column, *, top: int = 20,
           together: int = 1_000) -> DataFrame:
    """The ``top`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Document ids are whole numbers; scores above 0 count, and equal ones rank by ascending id, documents without an id
    last. A term's weight falls with the number of documents that hold it, and its share in the score levels off the more
    often a document has it, sooner in short documents. NULL texts have no terms. Items that agree in id and text
    are one; those that share an id only are ranked each by itself. About ``together`` items are searched for in one go.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    asked = items.select(item_id.alias("item_id"), query.alias("text")).distinct()
    parts = max(1, -(-asked.count() // together))
    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()  # about ``together`` rows
        names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(block)],
                                      f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        if not block:
            block = [{"text": None}]
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = _search(texts, [row["text"] for row in block], top).withColumn("rank", F.row_number().over(best)).where(
            F.col("rank") <= top)
        one = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = one if found is None else found.unionByName(one)
    return found
