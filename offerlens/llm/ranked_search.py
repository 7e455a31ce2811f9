"""Ranked lexical search for many queries at once, with shared parts of queries summed up once.

Scores follow BM25 in whole numbers.  Queries that have terms in common are not scored
one by one: the largest common term sets are mined from them first, and each becomes a
node of a graph in which queries and sets refer to smaller sets.  For a block of
documents every node's partial score is summed up once, from its own terms and the
nodes below it, and serves all queries that hold the set.

Texts are read once.  What stays of a document is its length and how often it holds
which query terms; statistics and scores both come from that.

A term is a run of digits, ASCII letters and characters beyond ASCII, with A-Z in lower
case.  Null and empty texts have no terms: such documents count for nothing, and such
queries find nothing.  Repeated documents are ranked each, with equal scores in ascending
order of ids, null first.  Repeated queries count once; different ones under one id are
read as one text.  Scores are exact below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from graphlib import TopologicalSorter
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.common import chunks, durable, texts

ITEMS = 256
"""Queries that are answered together in one pass over the documents."""
DOCUMENTS = 2048
"""Documents that are scored at a time."""
LEAST_SHARED = 3
"""Terms or smaller sets that a shared set has at least; with fewer, sharing saves nothing."""
NO_ID = -(1 << 63)
LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))
"""What each byte of a text is read as: itself, its lower case, or a space."""


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(LETTERS).split()


class Node(NamedTuple):
    """A set of terms, given as those that are only its own and the shared sets that hold the others."""
    terms: list[int]
    shared: list[int]


def sharing_graph(items: list[set[int]]) -> tuple[list[Node], list[int]]:
    """The items as nodes of a graph, followed by the term sets that they share, and an order to evaluate them in.

    The largest set that two nodes have in common becomes a node of its own, which takes its
    place wherever it occurs, until no two nodes share enough.
    """
    users: dict[int, list[int]] = {}
    for item, terms in enumerate(items):
        for term in terms:
            users.setdefault(term, []).append(item)
    common = [term for term, found in users.items() if len(found) > 1]
    holds = np.zeros((len(items), len(common)), np.float32)
    for column, term in enumerate(common):
        holds[users[term], column] = 1
    overlap = holds @ holds.T
    np.fill_diagonal(overlap, 0)
    while overlap.size and overlap.max() >= LEAST_SHARED:
        one, other = np.unravel_index(overlap.argmax(), overlap.shape)
        both = holds[one] * holds[other]
        holders = np.flatnonzero(holds @ both == both.sum())
        holds[np.ix_(holders, np.flatnonzero(both))] = 0
        holds = np.pad(np.vstack([holds, both]), ((0, 0), (0, 1)))
        holds[holders, -1] = 1
        overlap = np.pad(overlap, ((0, 1), (0, 1)))
        changed = np.append(holders, len(holds) - 1)
        overlap[changed] = holds[changed] @ holds.T
        overlap[:, changed] = overlap[changed].T
        overlap[changed, changed] = 0
    nodes = []
    for row, found in enumerate(holds):
        places = np.flatnonzero(found).tolist()
        own = [term for term in items[row] if len(users[term]) == 1] if row < len(items) else []
        nodes.append(Node(own + [common[place] for place in places if place < len(common)],
                          [place - len(common) + len(items) for place in places if place >= len(common)]))
    return nodes, list(TopologicalSorter({n: node.shared for n, node in enumerate(nodes)}).static_order())


POSTINGS = ("doc_id array<bigint>, length array<bigint>, place array<int>, term array<int>, times array<int>, "
            "documents bigint, terms bigint")


def _postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """How often each document holds which numbered terms; one row for a block of documents, ordered by term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for start in range(0, batch.num_rows, DOCUMENTS):
                block = batch.slice(start, DOCUMENTS)
                ids = np.array([NO_ID if doc_id is None else doc_id for doc_id in block.column("doc_id").to_pylist()], np.int64)
                order, rows = np.argsort(ids, kind="stable"), texts(block)
                length, found = np.zeros(len(ids), np.int64), []
                for place, row in enumerate(order.tolist()):
                    words = terms_of(rows[row])
                    length[place] = len(words)
                    known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                    found.append(known[known >= 0] * DOCUMENTS + place)
                keys, times = np.unique(np.concatenate(found), return_counts=True)
                lists = [ids[order], length, (keys % DOCUMENTS).astype(np.int32), (keys // DOCUMENTS).astype(np.int32),
                         times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values)) for values in lists),
                     pa.array([np.count_nonzero(length)], pa.int64()), pa.array([length.sum()], pa.int64())],
                    names=["doc_id", "length", "place", "term", "times", "documents", "terms"])

    return documents.select("doc_id", "text").mapInArrow(run, POSTINGS)


def _holders(postings: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("term").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["term", "held"])

    held = np.zeros(size, np.int64)
    for term, count in postings.select("term").mapInArrow(run, "term long, held long").groupBy("term").agg(
            F.sum("held")).collect():
        held[term] = count
    return held


def _leading(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of every item."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[kept], doc_id[order][kept], score[order][kept]


def _scored(postings: DataFrame, graph: tuple[list[Node], list[int]], items: int, weights: np.ndarray,
            documents: int, terms: int, k: int) -> DataFrame:
    """The best documents of every item in each task."""
    nodes, steps = graph
    owner = np.repeat(np.arange(len(nodes)), [len(node.terms) for node in nodes])
    used = np.array([term for node in nodes for term in node.terms], int)

    def totals(length: np.ndarray, place: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The partial score of every node for every document of a block."""
        damping = 50 + 50 * length * documents // terms
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * damping[place]))
        first = np.searchsorted(term, np.arange(len(weights) + 1))
        count = np.diff(first)[used]
        cell = np.repeat(owner * len(length), count)
        at = np.repeat(first[used] - np.cumsum(count) + count, count) + np.arange(len(cell))
        total = np.bincount(cell + place[at], value[at], len(nodes) * len(length)).reshape(len(nodes), -1)
        for node in steps:
            if nodes[node].shared:
                total[node] += total[nodes[node].shared].sum(axis=0)
        return total[:items].astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bar = (np.empty(0, np.int64),) * 3, np.ones(items, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, length, place, term, times = (batch.column(n)[row].values.to_numpy().astype(np.int64) for n in range(5))
                scores = totals(length, place, term, times)
                item, document = np.nonzero(scores >= bar[:, None])
                best = _leading(*map(np.concatenate, zip(best, (item, ids[document], scores[item, document]), strict=True)), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == k)
                bar[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in best], names=["item", "doc_id", "score"])

    return postings.select("doc_id", "length", "place", "term", "times").mapInArrow(run, "item long, doc_id long, score long")


def _answers(documents: DataFrame, items: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    numbers = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    postings = durable(_postings(documents, numbers))
    count, size = (total or 0 for total in postings.agg(F.sum("documents"), F.sum("terms")).first())
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
                        for held in _holders(postings, len(numbers)).tolist()], np.int64)
    graph = sharing_graph([{numbers[term] for term in terms} for _, terms in items])
    found = _scored(postings, graph, len(items), weights, count, max(size, 1), k)
    ids = F.array(*[F.lit(item).cast("long") for item, _ in items])
    return found.select(F.get(ids, F.col("item").cast("int")).alias("item_id"),
                        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for the text of every query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    The terms of at most ``ITEMS`` queries are in memory at a time; more queries take
    further passes over the documents.
    """
    gathered: list[list[tuple[int, set[bytes]]]] = []
    named = queries.filter("item_id is not null and text is not null").groupBy("item_id").agg(
        F.array_join(F.collect_set("text"), "\n").alias("text")).orderBy("item_id")
    for row in named.toLocalIterator():
        if terms := set(terms_of(row.text)):
            if not gathered or len(gathered[-1]) == ITEMS:
                gathered.append([])
            gathered[-1].append((row.item_id, terms))
    if not gathered:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = reduce(DataFrame.union, [_answers(documents, items, k) for items in gathered])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
