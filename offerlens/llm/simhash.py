"""Near-duplicate groups by SimHash, with pigeonring filtering of candidates.

Every text gets a 64-bit fingerprint of its word shingles, and texts whose
fingerprints differ in few bits are linked.  The fingerprint is seen as a ring
of segments.  If two fingerprints differ in at most ``t`` of their bits, there is
a segment from which every chain of ``l`` consecutive segments differs in at most
``l * t / segments`` bits.  So the first segment of that chain is equal and the
second differs in one bit at most, which leaves one of its halves equal: the
first segment and a half of the second are the key that brings candidates
together, and longer chains are compared before the whole fingerprints.

Texts with equal fingerprints are one node from the start.  A key that very many
fingerprints share is dealt out in blocks, each pair of blocks to a task of its
own, and each task returns links that connect what belongs together, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import chunks, durable, texts, with_column
from offerlens.llm.components import components

WIDTHS = (13, 13, 13, 13, 12)
"""Bits of each segment of the ring, from the lowest bit on."""
STARTS = tuple(sum(WIDTHS[:n]) for n in range(len(WIDTHS)))
MAX_BITS = len(WIDTHS) - 1
"""Differing bits up to which the keys find every pair."""
BLOCK = 2048


def fingerprint(text: str, words: int, seed: int) -> int:
    """The SimHash of a text's shingles, upper-case A-Z read as lower case; zero for a text without words."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[n:n + words]) for n in range(max(1, len(parts) - words + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, words: int = 4, seed: int = 42, text: str = "text", into: str = "simhash") -> DataFrame:
    """Replace column ``text`` by its fingerprint as a signed long; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            values = np.array([fingerprint(value, words, seed) for value in texts(batch, text)], np.uint64)
            yield with_column(batch, text, into, pa.array(values.view(np.int64)))

    kept = df.drop(text, into)
    return df.select(*kept.columns, text).mapInArrow(run, kept.withColumn(into, F.lit(None).cast("long")).schema)


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def ring_keys(value: Column) -> Column:
    """Ten keys per fingerprint: each segment with either half of the next one."""
    keys = []
    for n, (start, width) in enumerate(zip(STARTS, WIDTHS, strict=True)):
        after = (n + 1) % len(WIDTHS)
        low = WIDTHS[after] // 2
        for half, (at, size) in enumerate(((0, low), (low, WIDTHS[after] - low))):
            name = F.lit((2 * n + half) << 32)
            keys.append(name + _bits(value, start, width) * 256 + _bits(value, STARTS[after] + at, size))
    return F.array(*keys)


def chain_masks() -> np.ndarray:
    """The bits of every chain, by first segment and length less one."""
    own = [((1 << width) - 1) << start for start, width in zip(STARTS, WIDTHS, strict=True)]
    ring = range(len(WIDTHS))
    return np.array([[sum(own[(n + step) % len(own)] for step in range(length + 1)) for length in ring] for n in ring],
                    np.uint64)


def links_in_cells(cells: np.ndarray, first: np.ndarray, values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect all values of a cell that are at most ``most`` bits apart, directly or by others.

    ``cells`` is sorted; ``first`` names the segment at which each value's chain starts.
    """
    masks, size = chain_masks(), len(values)
    ends = np.searchsorted(cells, cells, side="right")
    group = np.arange(size)
    found: list[tuple[int, int]] = []

    def root(node: int) -> int:
        while group[node] != node:
            node = group[node]
        return node

    left, step = np.arange(size), 0
    while len(left := left[ends[left] > left + (step := step + 1)]):
        apart, near, chain = values[left] ^ values[left + step], left, first[left]
        for length in range(1, len(WIDTHS)):
            budget = most if length == len(WIDTHS) - 1 else (length + 1) * most // len(WIDTHS)
            within = np.bitwise_count(apart & masks[chain, length]) <= budget
            apart, near, chain = apart[within], near[within], chain[within]
        near = near[group[near] != group[near + step]]
        for a in near.tolist():
            one, other = root(a), root(a + step)
            if one != other:
                group[max(one, other)] = min(one, other)
                found.append((a, a + step))
        if len(near):
            while (group[group] != group).any():
                group = group[group]
    return found


def linked_fingerprints(values: DataFrame, most: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of column ``simhash`` that connect every near pair."""
    if not 0 <= most <= MAX_BITS:
        raise ValueError(f"the ring's keys find pairs of up to {MAX_BITS} differing bits")
    keyed = values.select("simhash", F.explode(ring_keys(F.col("simhash"))).alias("key"))
    crowded = keyed.groupBy("key").count().filter(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = keyed.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
    cells = dealt.withColumn("own", own).select(
        "key", "simhash", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "simhash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            border = np.any(rows[1:, :3] != rows[:-1, :3], axis=1)
            cell = np.concatenate([[0], np.cumsum(border)])
            pairs = np.array(links_in_cells(cell, rows[:, 0] >> 33, rows[:, 3].view(np.uint64), most), int).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": rows[pairs[:, 0], 3], "b": rows[pairs[:, 1], 3]})

        for batch in batches:
            rows = np.column_stack([batch.column(n).to_numpy().astype(np.int64) for n in range(4)])
            held = np.ascontiguousarray(np.concatenate([held, rows]))
            last = np.flatnonzero(np.any(held[:, :3] != held[-1, :3], axis=1)) if len(held) else []
            if len(last):
                yield links(np.asfortranarray(held[:last[-1] + 1]))
                held = held[last[-1] + 1:]
        if len(held):
            yield links(np.asfortranarray(held))

    return cells.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two").mapInArrow(
        run, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 4, seed: int = 42, most: int = 4) -> DataFrame:
    """Per document: its fingerprint and the smallest ``doc_id`` that links lead to, its own included.

    Texts without words all have fingerprint zero and are linked like any other.
    Rows without an id take part; a group that has no id at all has none to show.
    """
    marked = durable(fingerprints(documents.select("doc_id", "text"), words, seed))
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(classes.select("simhash"), most))
    members = classes.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    groups = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    grouped = members.join(groups, "root").select("simhash", "group_id")
    named = classes.join(grouped, "simhash", "left").select(
        "simhash", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, words: int = 4, seed: int = 42, most: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows without an id come last.  Rows that share an id are told apart by a hash of
    all they hold, so only equal rows share a key.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64(*documents.columns).alias("hash"))
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"), words, seed, most)
    stays = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    keyed = documents.select(key.alias("key"), F.struct(*documents.columns).alias("row"))
    return keyed.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
