"""Document fingerprints from closed syncmers.

A stretch of ``K`` characters is chosen as an anchor if the smallest hash among
its inner stretches of ``S`` characters lies at its first or last place.  That
depends on the stretch alone, so an edit elsewhere moves anchors but never
changes which ones are chosen.  A fingerprint keeps every anchor with its position,
about one for eight characters, so that a passage keeps its anchors in a text of any
length.  Two texts are alike as far as both hold the same anchors in the same order,
whatever was put in or left out between them.

Null and empty texts have an empty fingerprint, which is alike only to its own
kind.  A text without any anchor, such as a very short one, is one anchor as a
whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import FACTOR, chunks, mixed, parts_of, texts

S, INNER = 8, 16
K = S + INNER - 1
STRIPE = 1 << 13
"""Anchors of one text that are compared with the other text at a time."""
PAIRS = 16
"""Pairs of equal anchors for each anchor of two texts up to which pairs are looked at one by one."""
Anchors = tuple[list[int], list[int]]
"""Positions and hashes in the order of the text."""


def all_anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's closed syncmers."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(letters) >= K:
        hashes, width = mixed(letters.astype(np.uint64) + np.uint64(1)), 1
        while width < S:
            hashes = mixed(hashes[:-width] * FACTOR + hashes[width:])
            width *= 2
        least, width = hashes, 1
        while width < INNER:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = np.flatnonzero((hashes[:len(least)] == least) | (hashes[INNER - 1:] == least))
        if len(at):
            return at, mixed(hashes[at] + mixed(hashes[at + S] + mixed(hashes[at + K - S])))
    return np.zeros(1, int), np.array([xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))], np.uint64)


def fingerprint(text: str) -> Anchors:
    """Every anchor of a text."""
    if not text:
        return [], []
    at, hashes = all_anchors(text)
    return at.tolist(), hashes.tolist()


def as_string(anchors: Anchors) -> str:
    """``position:hash`` of every anchor in the order of the text."""
    return ",".join(map("%d:%016x".__mod__, zip(*anchors, strict=True)))


def shared_start(one: list[int], other: list[int]) -> int:
    """How many leading entries both lists have in common."""
    shorter = min(len(one), len(other))
    return next((n for n, (value, match) in enumerate(zip(one, other, strict=False)) if value != match), shorter)


def common_in_order(one: list[int], other: list[int]) -> int:
    """The length of the longest sequence that both lists hold in order, with gaps.

    What both begin and end with counts as a whole.  Between that, the longest chain of
    equal entries is sought entry by entry, or by stripes where entries repeat so often that
    the single pairs would be too many.
    """
    length = shared_start(one, other)
    one, other = one[length:], other[length:]
    ending = shared_start(one[::-1], other[::-1])
    one, other = one[:len(one) - ending], other[:len(other) - ending]
    places: dict[int, list[int]] = {value: [] for value in set(one) & set(other)}
    one, other = ([value for value in values if value in places] for values in (one, other))
    for n in range(len(one) - 1, -1, -1):
        places[one[n]].append(n)
    if sum(len(places[value]) for value in other) > PAIRS * (len(one) + len(other)):
        return length + ending + _chain_by_stripes(one, other)
    ends: list[int] = []
    for value in other:
        for place in places[value]:
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
    return length + ending + len(ends)


def _chain_by_stripes(one: list[int], other: list[int]) -> int:
    """The longest common chain, worked out for a stripe of ``one`` at a time.

    Bit ``n`` of ``level`` is clear where the length grows with entry ``n`` of ``one``;
    one addition moves all of a stripe's bits on by an entry of ``other``.  ``grown``
    hands on where the length grew at the end of the stripe before.
    """
    grown, length = bytearray(len(other)), 0
    for start in range(0, len(one), STRIPE):
        places: dict[int, int] = {}
        stripe = one[start:start + STRIPE]
        for n, value in enumerate(stripe):
            places[value] = places.get(value, 0) | 1 << n
        level = full = (1 << len(stripe)) - 1
        for n, value in enumerate(other):
            hit = level & places.get(value, 0)
            if hit or grown[n]:
                moved = level + hit + grown[n]
                level = (moved | level - hit) & full
                grown[n] = moved >> len(stripe)
        length += len(stripe) - level.bit_count()
    return length


def likeness(one: Anchors, other: Anchors) -> float:
    """The share of both texts' anchors that they have in common in the same order."""
    (_, hashes), (_, others) = one, other
    if not hashes or not others:
        return float(hashes == others)
    return 2 * common_in_order(hashes, others) / (len(hashes) + len(others))


def with_second_half(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(doc_id: int | None, text: str, own: Anchors, following: str, next_own: Anchors) -> tuple:
    edited = with_second_half(text, following)
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_string(own), as_string(changed),
            likeness(own, changed), likeness(own, next_own))


def _results(found: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    columns = zip(*found, strict=True) if found else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      names=[part.split()[0] for part in RESULT.split(", ")])


def _range_of(ids: Column, starts: list[int], first: int = 0) -> Column:
    """The number of the range that an id lies in, found by halving the list of their starts."""
    if not starts:
        return F.lit(first)
    middle = len(starts) // 2
    return F.when(ids >= starts[middle], _range_of(ids, starts[middle + 1:], first + middle + 1)).otherwise(
        _range_of(ids, starts[:middle], first))


def with_following(documents: DataFrame) -> DataFrame:
    """The documents in ranges of ascending ids, each range ending with a copy of the document that follows it.

    So every document stands beside its next one in a single shuffle, whatever Spark runs
    twice.  ``guest`` marks the copies; the last range ends with the first document of all.
    """
    ids, ranges = documents.select("doc_id"), parts_of(documents.sparkSession)
    shares = [n / ranges for n in range(1, ranges)] or [0.5]
    about, unnamed = ids.agg(F.percentile_approx("doc_id", shares, 100 * ranges), F.count_if(F.col("doc_id").isNull())).first()
    ranged = ids.dropna().withColumn("range", _range_of(F.col("doc_id"), sorted(set(about or []))))
    firsts = sorted(first for _, first in ranged.groupBy("range").agg(F.min("doc_id")).collect())
    number = _range_of(F.col("doc_id"), firsts[1:])
    very_first = F.col("doc_id").isNull() if unnamed or not firsts else F.col("doc_id") == firsts[0]
    before = F.when(very_first, F.lit(max(len(firsts) - 1, 0))).when(F.col("doc_id").isin(firsts[1:]), number - 1)
    places = F.array_compact(F.array(F.struct(number.alias("part"), F.lit(False).alias("guest")),
                                     F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("guest")))))
    order = ["part", "guest", "doc_id", "text"]
    return documents.select("doc_id", "text", F.inline(places)).repartitionByRange(ranges, "part").sortWithinPartitions(*order)


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and compare it with both that and the next document's.

    The next document follows in ascending ``doc_id`` (rows without one come
    first, equal ids in the order of their texts), and the first one follows the last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in chunks(batches):
            found = []
            for doc_id, text, guest in zip(batch.column("doc_id").to_pylist(), texts(batch), batch.column("guest").to_pylist(), strict=True):
                if guest and not before:
                    continue
                here = (doc_id, text, fingerprint(text))
                if before:
                    found.append(_compared(*before, *here[1:]))
                before = None if guest else here
            yield _results(found)

    return with_following(documents).mapInArrow(run, RESULT)
