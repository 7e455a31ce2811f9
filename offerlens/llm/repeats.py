"""Removal of repeated passages by fixed-block anchors.

A passage of ``window`` words that occurs twice holds, in either place, a whole
block of half that length that starts at a multiple of it.  So the blocks of all
texts are indexed without overlap and probed with every rolling stretch of block
length.  Windows around a hit are extended: their full contents are compared
across the corpus, and every word under a window that also starts earlier goes.
Neighbouring windows join up to maximal repeats.

Texts are dealt into parts once.  What moves between parts are packed hashes,
sorted and without repeats, so a passage in very many texts costs each part one
entry.  Stretches are told apart by 46 or more bits while looking for
candidates, and by 96 bits when words are removed.

Null and empty texts have no words.  Rows with one ``doc_id`` follow each other in
the order of their texts, and rows without any come first.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import FACTOR, mixed, parts_of

PART_BYTES = 8 << 20
LOW = np.uint64(40)
LOW_BITS = np.uint64((1 << 40) - 1)
NO_ID = -(1 << 63)
PACKED = "part int, bucket int, kind string, data binary"
PACKED_SCHEMA = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("kind", pa.string()), ("data", pa.binary())])


def _rolled(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every stretch of ``length`` words."""
    hashes, size, found, covered = words, 1, None, 0
    while length:
        if length & 1:
            if found is None:
                found = hashes
            else:
                places = min(len(found), len(hashes) - covered)
                found = mixed(found[:max(places, 0)] * FACTOR + hashes[covered:covered + max(places, 0)])
            covered += size
        length >>= 1
        if length:
            hashes = mixed(hashes[:-size] * FACTOR + hashes[size:]) if len(hashes) > size else hashes[:0]
            size *= 2
    return found


class Part:
    """The texts of one part in corpus order, with hashes of their words, blocks and windows."""

    def __init__(self, table: pa.Table, window: int, buckets: int):
        self.number = table["part"][0].as_py() if len(table) else 0
        rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True),
                      key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
        self.ids = [doc_id for doc_id, _ in rows]
        self.texts = [(text or "").encode() for _, text in rows]
        words = []
        for text in self.texts:
            parts = text.split()
            words.append(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)))
        self.lengths = np.array([len(each) for each in words], int)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.window, self.block, self.buckets = window, window // 2, np.uint64(buckets)
        self.words = np.concatenate([*words, np.empty(0, np.uint64)])
        self.doc = np.repeat(np.arange(len(rows)), self.lengths)
        self.place = np.arange(len(self.words)) - self.starts[self.doc]
        self.left = self.lengths[self.doc] - self.place
        hashes = _rolled(self.words, self.block)
        self.stretches = np.flatnonzero(self.left[:len(hashes)] >= self.block)
        self.keys = self._split(hashes[self.stretches])
        self.anchors = self.keys[self.place[self.stretches] % self.block == 0]

    def _split(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket and 40 more bits of a hash."""
        return ((hashes >> LOW) % self.buckets << LOW) | (hashes & LOW_BITS)

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that touch a repeated stretch: their first words, hashes and second hashes."""
        order, counts = np.unique(self.keys, return_counts=True)
        repeated = np.union1d(order[counts > 1], shared)
        hit = np.zeros(len(self.words) + 1, int)
        hit[self.stretches[np.isin(self.keys, repeated)] + 1] = 1
        hit = np.cumsum(hit)
        at = np.flatnonzero(self.left >= self.window)
        at = at[hit[at + self.window - self.block + 1] > hit[at]]
        second = _rolled(mixed(self.words + FACTOR), self.window)[at] if len(at) else np.empty(0, np.uint64)
        return at, _rolled(self.words, self.window)[at] if len(at) else second, second.astype(np.uint32)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted 40-bit numbers; the leading bytes hardly change and compress to nothing."""
    return (keys >> np.uint64(32)).astype(np.uint8).tobytes() + keys.astype(np.uint32).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    size = len(data) // 5
    return (np.frombuffer(data, np.uint8, size).astype(np.uint64) << np.uint64(32)) | np.frombuffer(data, np.uint32, size, size)


def _rows(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(
        zip(*rows, strict=True) if rows else [[]] * 4, PACKED_SCHEMA, strict=True)], schema=PACKED_SCHEMA)


def _by_bucket(part: int, kind: str, keys: np.ndarray) -> list[tuple]:
    keys = np.unique(keys)
    found, starts = np.unique(keys >> LOW, return_index=True)
    return [(part, int(bucket), kind, _pack(each & LOW_BITS))
            for bucket, each in zip(found, np.split(keys, starts[1:]), strict=True)] if len(keys) else []


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket: the stretches that several parts hold and that are a block somewhere, for each of the parts."""
    rows = table.to_pylist()
    probes = [(row["part"], row["bucket"], _unpack(row["data"])) for row in rows if row["kind"] == "stretch"]
    anchors = np.unique(np.concatenate([_unpack(row["data"]) for row in rows if row["kind"] == "block"] or [np.empty(0, np.uint64)]))
    everything = np.sort(np.concatenate([keys for _, _, keys in probes] or [anchors]))
    several = np.intersect1d(everything[1:][everything[1:] == everything[:-1]], anchors)
    hits = [(part, bucket, keys[np.isin(keys, several)]) for part, bucket, keys in probes]
    return _rows([(part, bucket, "shared", _pack(keys)) for part, bucket, keys in hits if len(keys)])


WINDOW = np.dtype([("hash", "<u8"), ("second", "<u4"), ("doc_id", "<i8")])


def _columns(data: bytes) -> np.ndarray:
    """Windows packed column by column, so that repeated ids compress."""
    size, at = len(data) // WINDOW.itemsize, 0
    windows = np.empty(size, WINDOW)
    for name in WINDOW.names:
        windows[name] = np.frombuffer(data, WINDOW[name], size, at)
        at += size * WINDOW[name].itemsize
    return windows


def _later(table: pa.Table) -> pa.Table:
    """Of one bucket: a bit for each part's windows that says whether a smaller ``doc_id`` has it too."""
    rows = table.to_pylist()
    parts = [_columns(row["data"]) for row in rows]
    windows = np.concatenate(parts)
    order = np.lexsort((windows["doc_id"], windows["second"], windows["hash"]))
    same = windows[order]
    later = np.zeros(len(windows), bool)
    later[order[1:]] = (same["hash"][1:] == same["hash"][:-1]) & (same["second"][1:] == same["second"][:-1])
    ends = np.cumsum([len(part) for part in parts])
    return _rows([(row["part"], row["bucket"], "later", np.packbits(bits).tobytes())
                  for row, bits in zip(rows, np.split(later, ends[:-1]), strict=True)])


def _first_windows(part: Part, told: list[dict]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray], np.ndarray]:
    """Places of the candidate windows, the first of each one's kind in the part, the first ones by bucket, and all packed."""
    shared = [(np.uint64(row["bucket"]) << LOW) | _unpack(row["data"]) for row in told if row["kind"] == "shared"]
    at, hashes, second = part.candidates(np.concatenate(shared or [np.empty(0, np.uint64)]))
    windows = np.zeros(len(at), WINDOW)
    windows["hash"], windows["second"] = hashes, second
    ids = np.array([NO_ID if doc_id is None else doc_id for doc_id in part.ids] or [0], np.int64)
    windows["doc_id"] = ids[part.doc[at]]
    order = np.lexsort((at, second, hashes))
    new = np.ones(len(at), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (second[order][1:] != second[order][:-1])
    first = np.empty(len(at), int)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(at) else order
    own = np.flatnonzero(first == np.arange(len(at)))
    bucket = (hashes[own] >> LOW) % part.buckets
    groups = {int(number): own[bucket == number] for number in np.unique(bucket)}
    return at, first, groups, windows


def without_repeats(documents: DataFrame, window: int = 20, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document its words that no earlier passage repeats: ``doc_id``, ``n_words``, ``n_removed``, ``text``.

    ``part_bytes`` is the text that one task holds at a time; raise it with the size
    of the corpus, as each part sends a row to each of as many buckets.
    """
    if window % 2:
        raise ValueError("a window is two blocks long")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(parts_of(documents.sparkSession), math.ceil(total / part_bytes))
    parts = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("part"), "doc_id", "text")

    def probe(table: pa.Table) -> pa.Table:
        part = Part(table, window, buckets)
        return _rows(_by_bucket(part.number, "stretch", part.keys) + _by_bucket(part.number, "block", part.anchors))

    def extend(table: pa.Table, told: pa.Table) -> pa.Table:
        part = Part(table, window, buckets)
        _, _, groups, windows = _first_windows(part, told.to_pylist())
        return _rows([(part.number, bucket, "window", b"".join(windows[own][name].tobytes() for name in WINDOW.names))
                      for bucket, own in groups.items()])

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        part, rows = Part(table, window, buckets), told.to_pylist()
        at, first, groups, _ = _first_windows(part, rows)
        gone = first != np.arange(len(at))
        later = np.zeros(len(at), bool)
        for row in rows:
            if row["kind"] == "later":
                own = groups[row["bucket"]]
                later[own] = np.unpackbits(np.frombuffer(row["data"], np.uint8), count=len(own)).astype(bool)
        gone |= later[first]
        cover = np.zeros(len(part.words) + 1, int)
        np.add.at(cover, at[gone], 1)
        np.add.at(cover, at[gone] + window, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept, removed = [], []
        for text, start, length in zip(part.texts, part.starts, part.lengths, strict=True):
            mask = keep[start:start + length]
            kept.append(b" ".join(compress(text.split(), mask.tolist())).decode())
            removed.append(int(length - mask.sum()))
        return pa.table({"doc_id": pa.array(part.ids, pa.int64()), "n_words": pa.array(part.lengths, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    grouped = parts.groupBy("part")
    shared = grouped.applyInArrow(probe, PACKED).groupBy("bucket").applyInArrow(_shared, PACKED)
    windows = grouped.cogroup(shared.groupBy("part")).applyInArrow(extend, PACKED)
    later = windows.groupBy("bucket").applyInArrow(_later, PACKED)
    return grouped.cogroup(shared.union(later).groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
