"""Exact top-k search by inner product over an impact-ordered index.

Vectors become whole numbers, and every block of them gets an index: for each
component, postings grouped by quantised value.  For a query, the groups of all
components are taken in descending order of what they can add to a score.  After
each step the scores so far and the most that is still to come give an upper
bound for every vector.  The search ends only once that bound proves that all
but a few vectors are worse than the ``k``-th best known score; these few are
scored again exactly.

Vectors that are null or hold null or non-finite components take no part; a
shorter vector counts as padded with zeros.  Equal scores go to the smaller id.
Rows that share an id are vectors of their own unless they are equal.
Scores are exact as long as they stay below 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.common import durable

BLOCK = 4096
"""Vectors in one index, and queries that search it together."""
LEVEL = 8
"""Width of the value ranges that postings are grouped by."""
STEPS = 8


class ImpactIndex:
    """Postings of whole-number vectors by component and quantised value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels = vectors // LEVEL
        order = np.argsort(levels, axis=0, kind="stable")
        self.postings = order.T.ravel()
        sorted_levels = np.take_along_axis(levels, order, axis=0).T
        starts = np.ones(sorted_levels.shape, bool)
        starts[:, 1:] = sorted_levels[:, 1:] != sorted_levels[:, :-1]
        self.start = np.flatnonzero(starts.ravel())
        self.length = np.diff(self.start, append=len(self.postings))
        self.component = self.start // max(len(vectors), 1)
        self.low = sorted_levels.ravel()[self.start] * LEVEL

    def search(self, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best vectors but row ``own``, and all that tie with the last."""
        size, weight = len(self.vectors), query[self.component]
        most = np.maximum(weight * self.low, weight * (self.low + LEVEL - 1))
        least = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(least, self.component, most)
        impact = most - least[self.component]
        order = np.argsort(-impact, kind="stable")
        done = np.cumsum(self.length[order])
        score, bar, begin = np.full(size, float(least.sum())), -math.inf, 0
        alive = np.ones(size, bool)
        if own is not None:
            alive[own] = False
        possible = np.flatnonzero(alive)
        for step in range(1, STEPS + 1):
            end = int(np.searchsorted(done, done[-1] * step / STEPS)) + 1
            taken = order[begin:end]
            length = self.length[taken]
            offsets = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            rows = self.postings[np.repeat(self.start[taken], length) + offsets]
            score += np.bincount(rows, np.repeat(impact[taken], length), size)
            begin = end
            rest = np.zeros(len(query))
            np.maximum.at(rest, self.component[order[end:]], impact[order[end:]])
            if len(possible) > k:
                leaders = possible[np.argpartition(-score[possible], k - 1)[:k]]
                bar = max(bar, (self.vectors[leaders] @ query).min())
                possible = possible[score[possible] + rest.sum() >= bar]
            if len(possible) <= 4 * k:
                break
        exact = self.vectors[possible] @ query
        if len(exact) > k:
            kept = exact >= np.partition(exact, len(exact) - k)[len(exact) - k]
            possible, exact = possible[kept], exact[kept]
        return possible, exact


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down; null for a vector that takes no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best of all other vectors for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every block of queries meets every block of vectors in a task of its own.
    Each of several different vectors with one id is a query with ranks of its own.
    """
    numbers = durable(vectors.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), is_query.alias("asks"), F.col(vector).alias("vector"))
        .groupBy("id", "vector").agg(F.max("asks").alias("asks"))
        .select("id", F.xxhash64("vector").alias("version"), "asks", whole_numbers(F.col("vector")).alias("numbers"))
        .filter("numbers is not null"))
    rows, queries, width = numbers.agg(F.count("*"), F.count_if("asks"), F.max(F.size("numbers"))).first()
    blocks, turns = math.ceil(rows / BLOCK) or 1, math.ceil(queries / BLOCK) or 1
    place = F.xxhash64("id", "version")
    indexed = numbers.select("id", "version", "numbers", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    asked = numbers.filter("asks").select("id", "version", "numbers", F.pmod(place, F.lit(turns)).cast("int").alias("turn"),
                                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, found = table["id"].to_numpy(), []
        if len(ids) and len(wanted):
            index = ImpactIndex(_matrix(table["numbers"], width))
            rows_of = {own: row for row, own in enumerate(zip(ids.tolist(), table["version"].to_pylist(), strict=True))}
            queries = zip(wanted["id"].to_pylist(), wanted["version"].to_pylist(), strict=True)
            for own, numbers in zip(queries, _matrix(wanted["numbers"], width), strict=True):
                at, scores = index.search(numbers, rows_of.get(own), k)
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((*(np.full(len(best), part) for part in own), ids[at][best], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("query_id", "version", "vec_id", "score"), columns, strict=True)))

    cells = indexed.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn"))
    best = cells.applyInArrow(search, "query_id long, version long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
