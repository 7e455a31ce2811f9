"""Compression of vectors into short codes by dual-tree k-means.

Every vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in the codebook of its position.  Codebooks are fitted by Lloyd's rounds
in whole numbers, so that results are the same however the vectors are dealt out.

A round never compares all parts with all entries.  Both are held in balanced trees of
boxes, and a pair of nodes is dropped as soon as another node of entries is surely
nearer to everything in the box of parts.  Where one entry is left, the whole node
goes to it with the sum that the tree keeps.  Parts in leaves that stay in doubt are
compared one by one.  Trees are built once, in blocks of vectors, and stay in the
checkpoint folder; each round sends back one sum per entry and block.

Vectors that are null or hold null or non-finite components are left out, and a shorter
vector counts as padded with zeros.  Rows that share an id are vectors of their own.
With fewer vectors than entries, codebooks have as many entries as there are vectors.
Results are exact as long as components stay below 2**28 after scaling.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import durable
from offerlens.llm.topk import whole_numbers

BLOCK = 8192
"""Vectors in one set of trees."""
LEAF = 16
"""Parts in a leaf at most."""


class Tree:
    """A balanced tree over whole-number points.  Nodes are ranges of ``points``, and every level halves those above."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order, self.starts = np.arange(len(points)), [np.zeros(1, int)]
        while (sizes := np.diff(self.starts[-1], append=len(points))).max() > leaf:
            starts, inside = self.starts[-1], points[self.order]
            widest = (np.maximum.reduceat(inside, starts) - np.minimum.reduceat(inside, starts)).argmax(axis=1)
            node = np.repeat(np.arange(len(starts)), sizes)
            self.order = self.order[np.lexsort((inside[np.arange(len(points)), widest[node]], node))]
            self.starts.append(np.unique(np.concatenate([starts, starts + sizes // 2])))
        self.points = points[self.order]
        self.low, self.high, self.sums = ([join.reduceat(self.points, starts) for starts in self.starts]
                                          for join in (np.minimum, np.maximum, np.add))

    @classmethod
    def restored(cls, state: dict) -> Tree:
        tree = cls.__new__(cls)
        vars(tree).update(state)
        return tree

    def sizes(self, level: int) -> np.ndarray:
        return np.diff(self.starts[level], append=len(self.points))

    def below(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of some nodes, and which of these nodes each one belongs to; the last level has itself below."""
        if level + 1 >= len(self.starts):
            return nodes, np.arange(len(nodes))
        first = np.searchsorted(self.starts[level + 1], self.starts[level])
        return spread(first[nodes], np.diff(first, append=len(self.starts[level + 1]))[nodes])


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``first``, and the range of each."""
    owner = np.repeat(np.arange(len(first)), count)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count), owner


Settled = list[tuple[int, np.ndarray, np.ndarray]]


def nearest(parts: Tree, entries: Tree) -> tuple[Settled, np.ndarray, np.ndarray]:
    """Whole nodes with their nearest entry by level, then single parts by place and their nearest entry."""
    settled: Settled = []
    node = other = np.zeros(1, int)
    last = len(entries.starts) - 1
    for step in range(max(len(parts.starts), len(entries.starts))):
        level, depth = min(step, len(parts.starts) - 1), min(step, last)
        if step:
            node, pair = parts.below(step - 1, node)
            other, of = entries.below(step - 1, other[pair])
            node = node[of]
        between = np.maximum(parts.low[level][node] - entries.high[depth][other],
                             entries.low[depth][other] - parts.high[level][node])
        across = np.maximum(parts.high[level][node] - entries.low[depth][other],
                            entries.high[depth][other] - parts.low[level][node])
        most = np.full(len(parts.starts[level]), np.iinfo(np.int64).max)
        np.minimum.at(most, node, (across ** 2).sum(axis=1))
        kept = (np.maximum(between, 0) ** 2).sum(axis=1) <= most[node]
        node, other = node[kept], other[kept]
        if depth == last:
            alone = np.bincount(node, minlength=len(most))[node] == 1
            settled.append((level, node[alone], entries.order[other[alone]]))
            node, other = node[~alone], other[~alone]
    at, pair = spread(parts.starts[-1][node], parts.sizes(-1)[node])
    entry = entries.order[other[pair]]
    apart = ((parts.points[at] - entries.points[other[pair]]) ** 2).sum(axis=1)
    order = np.lexsort((entry, apart, at))
    at, first = np.unique(at[order], return_index=True)
    return settled, at, entry[order][first]


def sums_by_entry(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The sum and the number of the parts that are nearest to each entry."""
    total, count = np.zeros_like(entries.points), np.zeros(len(entries.points), np.int64)
    settled, at, single = nearest(parts, entries)
    for level, nodes, entry in settled:
        np.add.at(total, entry, parts.sums[level][nodes])
        np.add.at(count, entry, parts.sizes(level)[nodes])
    np.add.at(total, single, parts.points[at])
    np.add.at(count, single, 1)
    return total, count


def codes(parts: Tree, entries: Tree) -> np.ndarray:
    """The nearest entry of every part, in the order in which the tree was given them."""
    found = np.empty(len(parts.points), int)
    settled, at, single = nearest(parts, entries)
    for level, nodes, entry in settled:
        places, owner = spread(parts.starts[level][nodes], parts.sizes(level)[nodes])
        found[parts.order[places]] = entry[owner]
    found[parts.order[at]] = single
    return found


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of one length, filled up with zeros."""
    numbers = np.zeros((len(lists), width), np.int64)
    numbers[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return numbers


def _blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """The vectors in blocks: ids and labels, and a tree for each part position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                cut = np.split(_matrix(block.column("numbers"), width), parts, axis=1)
                trees = pickle.dumps([vars(Tree(points, LEAF)) for points in cut])
                ids = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(name))
                       for name in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array([trees], pa.binary())], names=["id", "label", "trees"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"id array<bigint>, label array<{label}>, trees binary")


def _trees(batch: pa.RecordBatch) -> Iterator[list[Tree]]:
    return ([Tree.restored(state) for state in pickle.loads(trees)] for trees in batch.column("trees").to_pylist())


def _improved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every used entry moves to the mean of its parts, rounded down."""
    count, width = books[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [Tree(book, 1) for book in books]
        whole = np.zeros((len(books), count, width + 1), np.int64)
        for batch in batches:
            for trees in _trees(batch):
                for part, (tree, book) in enumerate(zip(trees, entries, strict=True)):
                    total, used = sums_by_entry(tree, book)
                    whole[part] += np.column_stack([total, used])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(whole.size)), pa.array(whole.ravel())], names=["cell", "total"])

    cells = blocks.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    whole = np.zeros(len(books) * count * (width + 1), np.int64)
    for cell, total in cells:
        whole[cell] = total
    whole = whole.reshape(len(books), count, width + 1)
    return [np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), book)
            for sums, book in zip(whole, books, strict=True)]


def _coded(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [Tree(book, 1) for book in books]
            for row, trees in enumerate(_trees(batch)):
                found = np.column_stack([codes(tree, book) for tree, book in zip(trees, entries, strict=True)])
                error = np.zeros(len(found), np.int64)
                for tree, book, entry in zip(trees, books, found.T, strict=True):
                    error[tree.order] += ((tree.points - book[entry[tree.order]]) ** 2).sum(axis=1)
                written = ["".join(map("%02x".__mod__, each)) for each in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[row].values, batch.column("label")[row].values, pa.array(written), pa.array(error)],
                    names=["id", "label", "code", "error"])

    label = blocks.schema["label"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"id bigint, label {label}, code string, error bigint")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(number) for book in books for number in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors (``id``, ``label``, ``code``, ``error``), and the codebooks that they refer to.

    ``code`` has two hexadecimal digits for each part, and ``error`` is the squared distance
    between a vector and what its code stands for.  Codebooks start from the vectors with the
    smallest ids.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                          whole_numbers(F.col(vector), scale).alias("numbers")).filter("numbers is not null")
    longest = rows.agg(F.max(F.size("numbers"))).first()[0] or 0
    width = max(-(-longest // parts), 1) * parts
    blocks = durable(_blocks(rows, width, parts))
    first = rows.orderBy(F.asc_nulls_last("id"), "numbers").limit(entries).collect()
    books = np.array([row.numbers + [0] * (width - len(row.numbers)) for row in first], np.int64).reshape(-1, width)
    books = [book.copy() for book in np.split(books, parts, axis=1)]
    for _ in range(rounds if first else 0):
        books = _improved(blocks, books)
    return _coded(blocks, books), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add the sum of all errors with the same label; labels are summed up before they are shuffled."""
    coded = durable(coded)
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
