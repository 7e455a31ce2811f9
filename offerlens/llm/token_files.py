"""Token ids of a corpus in grammar-compressed files.

Documents are encoded in ascending order of their ids, and each shard of some million
tokens is compressed by Re-Pair: pairs of neighbouring ids that occur often give way to a
new symbol, again and again, until no pair is worth a rule.  A shard holds its rules, how
many ids each symbol stands for, and the symbols that are left.  With these lengths any
stretch of ids is found and written out without the rest.

Shards are rows of a Parquet table (``SHARD``), so that Spark commits them as a whole and
a lost task leaves nothing behind.  All numbers in them are little-endian and unsigned,
of 32 bits.

Null and empty texts have only the end token.  Documents without an id come first, and
those that share one follow each other in the order of a hash of their texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlens.llm.bpe import Remembered, byte_letters
from offerlens.llm.common import chunks, parts_of, texts

LEAST = 8
"""Occurrences that make a pair worth a rule."""
SHRINKS = 0.98
"""Rounds go on while each leaves at most this share of the symbols."""
NUMBERS = np.dtype("<u4")

PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
"""A word of Latin letters with punctuation behind it, which all tokenizers of this kind read in two pieces."""


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, remembering words and their pieces.

    The library splits at every space, so words are encoded apart.  For plain words its
    byte-pair model is asked directly, without the normalizer and the splitting.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.pieces = Remembered(self._piece)
        self.words = Remembered(self._word)

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.tokenizer.model.tokenize(piece)], NUMBERS).tobytes()

    def _word(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            return self.pieces[letters.lower()] + (self.pieces[marks] if marks else b"")
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, NUMBERS).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian numbers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class Grammar(NamedTuple):
    """Ids as symbols: those from ``first`` on stand for the two symbols of their rule."""
    first: int
    rules: np.ndarray
    lengths: np.ndarray
    """How many ids the symbol of each rule stands for."""
    symbols: np.ndarray

    def expanded(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        while (compound := symbols >= self.first).any():
            at = np.cumsum(compound) + np.arange(len(symbols))
            longer = np.empty(at[-1] + 1, symbols.dtype)
            longer[at] = symbols
            pairs = self.rules[symbols[compound] - self.first]
            longer[at[compound] - 1], longer[at[compound]] = pairs[:, 0], pairs[:, 1]
            symbols = longer
        return symbols

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, written out without the others."""
        sizes = np.ones(len(self.symbols), np.int64)
        compound = self.symbols >= self.first
        sizes[compound] = self.lengths[self.symbols[compound] - self.first]
        ends = np.cumsum(sizes)
        one, last = np.searchsorted(ends, [start, stop - 1], side="right")
        before = ends[one] - sizes[one] if stop > start else 0
        return self.expanded(self.symbols[one:last + 1])[start - before:stop - before] if stop > start else self.symbols[:0]


def compressed(ids: np.ndarray) -> Grammar:
    """The grammar of some ids.

    Every round gives a rule to each pair that occurs often.  Where such pairs overlap, the
    more frequent one is replaced.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, rules, known, before = ids.astype(np.int64), [], 0, None
    while before is None or len(symbols) <= SHRINKS * before:
        before = len(symbols)
        pairs = symbols[:-1] << 32 | symbols[1:]
        kind, kinds = pd.factorize(pairs)
        counts = np.bincount(kind, minlength=len(kinds))
        counts[counts < LEAST] = 0
        often = np.flatnonzero(counts)
        if not len(often):
            break
        often = often[np.argsort(kinds[often])]
        place = np.zeros(len(kinds), np.int64)
        place[often] = np.arange(len(often))
        weight = np.pad(counts[kind], 1)
        again = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
        if len(again):  # in a run of one id, every second pair is left out
            begins = np.maximum.accumulate(np.where(np.diff(again, prepend=-1) > 1, again, 0))
            weight[again[(again - begins) % 2 == 0] + 1] = 0
        at = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] >= weight[2:]))
        chosen = place[kind[at]]
        used = np.bincount(chosen, minlength=len(often)) >= LEAST // 2
        at, chosen = at[used[chosen]], chosen[used[chosen]]
        number = np.cumsum(used) - 1 + first + known
        ruled = kinds[often[used]]
        rules.append(np.column_stack([ruled >> 32, ruled & 0xFFFFFFFF]))
        known += len(ruled)
        symbols[at] = number[chosen]
        symbols = np.delete(symbols, at + 1)
    lengths = np.ones(first + known, np.int64)
    for number, (left, right) in enumerate(np.concatenate(rules).tolist() if rules else [], first):
        lengths[number] = lengths[left] + lengths[right]
    return Grammar(first, np.concatenate([*rules, np.empty((0, 2), np.int64)]), lengths[first:], symbols)


IDS = "doc_id long, start long, ids binary"
SHARD = ("part int, first_doc long, last_doc long, start long, n_ids long, first_rule long, doc_id array<bigint>, "
         "n_tokens array<bigint>, rules binary, lengths binary, symbols binary")
"""One stored shard.  ``start`` counts the ids before it in its part; parts follow each other by number."""


def _row(schema: str, values: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(values, names=[column.split()[0] for column in schema.split(", ")])


def write_ids(documents: DataFrame, path: str, definition: str, end: int) -> None:
    """Encode all texts in ascending order of ``doc_id``, each followed by the token ``end``, and write them to ``path``.

    ``definition`` is the vocabulary file's text, so executors need no access to the file.
    """
    # A broadcast value is one object in each Python worker, so an encoder kept in it outlives a task.
    kept = documents.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept.value.get("encoder") or kept.value.setdefault("encoder", WordEncoder(definition))
        start, last = 0, np.array([end], NUMBERS).tobytes()
        for batch in chunks(batches):
            encoded = [encoder.encode(text) + last for text in texts(batch)]
            ids, sizes = batch.column("doc_id"), np.array([len(each) // NUMBERS.itemsize for each in encoded])
            grammar = compressed(np.frombuffer(b"".join(encoded), NUMBERS))
            whole = pa.array([0, len(ids)], pa.int32())
            yield _row(SHARD, [
                batch.column("part")[:1], ids[:1], ids[-1:], pa.array([start]), pa.array([int(sizes.sum())]),
                pa.array([grammar.first]), pa.ListArray.from_arrays(whole, ids), pa.ListArray.from_arrays(whole, pa.array(sizes)),
                *(pa.array([part.astype(NUMBERS).tobytes()]) for part in (grammar.rules, grammar.lengths, grammar.symbols))])
            start += int(sizes.sum())

    order = ["doc_id", F.xxhash64("text")]
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts_of(documents.sparkSession), *order).sortWithinPartitions(*order))
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(run, SHARD).write.parquet(path)


def read_ids(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """The ids of every document, or of the ``wanted`` ones only: ``doc_id``, ``start`` and ``ids``.

    ``start`` is how many ids all documents before it have, and ``ids`` holds the numbers as bytes.
    """
    shards = spark.read.parquet(path)
    before, total = {}, 0
    for part, size in shards.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect():
        before[part], total = total, total + size
    if wanted is not None:
        shards = shards.filter(reduce(Column.__or__, [F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))
                                                      for doc_id in wanted], F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                rules, lengths, symbols = (np.frombuffer(shard[name].as_py(), NUMBERS).astype(np.int64)
                                           for name in ("rules", "lengths", "symbols"))
                grammar = Grammar(shard["first_rule"].as_py(), rules.reshape(-1, 2), lengths, symbols)
                ids, ends = shard["doc_id"].values, np.cumsum(shard["n_tokens"].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                if wanted is None:
                    everything = grammar.expanded(symbols).astype(NUMBERS)
                    found = [everything[start:stop].tobytes() for start, stop in zip(starts, ends, strict=True)]
                else:
                    at = np.flatnonzero(pc.is_in(ids, pa.array(wanted, pa.int64())))
                    found = [grammar.ids(starts[n], ends[n]).astype(NUMBERS).tobytes() for n in at]
                    ids, starts = ids.take(pa.array(at)), starts[at]
                yield _row(IDS, [ids, pa.array(starts + before[shard["part"].as_py()] + shard["start"].as_py()),
                                 pa.array(found, pa.binary())])

    return shards.mapInArrow(run, IDS)
