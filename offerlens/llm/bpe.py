"""Byte-pair encoding and decoding of whole texts.

The encoder never replays merges.  For every prefix of a word it keeps the one
token that ends the prefix's encoding: an automaton over the vocabulary lists
the tokens that are suffixes of the prefix, and the right one is the token that
is compatible with the last token of what stands before it.  Following these
tokens back from the end gives the ids.  The time is linear in the length of
the word, also for words of many thousand characters.

Null and empty texts have no tokens.  A special token spelled out in a text
becomes that token, as in the library the vocabulary file belongs to.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import chunks, texts, with_column

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
"""The split into words that byte-level vocabularies of this family are defined with."""

UNEVEN_SPACE = re.compile(r"\s | \s|^ | $")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
START, NO_TOKEN = -1, -2
CACHED = 600_000
"""Encodings that a task remembers before it starts afresh."""


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


class Remembered(dict):
    """Results of a function by its argument, forgotten all at once when there are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str):
        if len(self) >= CACHED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Vocabulary:
    """Tokens, merge ranks and the suffix automaton of a byte-level BPE vocabulary file (its JSON text)."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or (parsed["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parsed["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        letters = byte_letters()
        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.token_bytes: list[bytes] = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in ids.items():
            if token not in self.special:
                self.token_bytes[number] = bytes(letters[letter] for letter in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(model["merges"]):
            left, right = (ids[part] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[(merge.replace(" ", "") if isinstance(merge, str) else "".join(merge))]
            if any(part in self.halves and self.halves[part][2] > order for part in (left, right)):
                raise ValueError("a merge uses a token that is formed later")
            self.rank[left, right] = order
            self.halves.setdefault(whole, (left, right, order))
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        self.whole: dict[str, int] = {}
        for token in [ids[letter] for letter in letters if letter in ids] + list(self.halves):
            if self._stands(token):
                name = self.token_bytes[token].decode("latin-1")
                self.whole[name] = token
                self.automaton.add_word(name, (len(name), token))
        self.automaton.make_automaton()
        self.sizes = [len(data) for data in self.token_bytes]
        self.words = Remembered(self.encode_word)

    def _edges(self, token: int, side: int, known: dict[int, list[tuple[int, int]]]) -> list[tuple[int, int]]:
        """The pieces that lie at one edge of a token while it forms, each with the merge that uses it up."""
        if token not in known:
            edge = [(token, len(self.rank))]
            if token in self.halves:
                part, order = self.halves[token][side], self.halves[token][2]
                inner = self._edges(part, side, known)
                edge += [(part, order), *inner[1:]]
            known[token] = edge
        return known[token]

    def _merge_between(self, left: int, right: int) -> int | None:
        """The first merge that joins pieces across the border of two tokens, if any does.

        Equal merges run from left to right, so a tie goes to the piece further left.
        """
        found = None
        for a, a_used in self._edges(left, 1, self.right_edges):
            for b, b_used in self._edges(right, 0, self.left_edges):
                order = self.rank.get((a, b))
                if order is not None and order < a_used and order <= b_used and (found is None or order < found):
                    found = order
        return found

    def _stands(self, token: int) -> bool:
        """Whether a token's own bytes are encoded as that token."""
        if token not in self.halves:
            return True
        left, right, order = self.halves[token]
        return self._merge_between(left, right) == order

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together."""
        pair = (left, right)
        if pair not in self.compatible:
            self.compatible[pair] = left == START or self._merge_between(left, right) is None
        return self.compatible[pair]

    def encode_word(self, word: str) -> array:
        data = word.encode("utf-8", "surrogatepass").decode("latin-1")
        if data in self.whole:
            return array("i", [self.whole[data]])
        last = [NO_TOKEN] * len(data) + [START]
        compatible, settled = self.compatible, -1
        for end, (size, token) in self.automaton.iter(data):
            if end != settled:
                pair = (last[end - size], token)
                fits = compatible.get(pair)
                if fits or (fits is None and self.fits(*pair)):
                    last[end] = token
                    settled = end
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.sizes[last[end]]
        ids.reverse()
        return ids

    def encode(self, text: str) -> array:
        ids = array("i")
        special = any(token in text for token in self.special)
        for part in self.special_split.split(text) if special else [text]:
            if special and part in self.special:
                ids.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    ids += self.words[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class Segments(Remembered):
    """Encodings by segment; a text may be cut at every single space between two visible characters."""

    def __init__(self, encode):
        super().__init__(lambda segment: encode(" " + segment))
        self.encode = encode

    def of(self, text: str) -> list:
        """The encodings of a text's segments, in order."""
        parts = LONE_SPACE.split(text) if UNEVEN_SPACE.search(text) else text.split(" ")
        return [self.encode(parts[0]), *map(self.__getitem__, parts[1:])]


def encode(df: DataFrame, definition: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by its token ids (``array<int>``); all other columns stay.

    ``definition`` is the vocabulary file's text, so executors need no access to the file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        segments = Segments(lambda part: vocabulary.encode(part).tobytes())
        for batch in chunks(batches, text):
            encoded = [b"".join(segments.of(value)) for value in texts(batch, text)]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            yield with_column(batch, text, into, pa.ListArray.from_arrays(pa.array(offsets), flat))

    kept = df.drop(text, into)
    return df.select(*kept.columns, text).mapInArrow(run, kept.withColumn(into, F.lit(None).cast("array<int>")).schema)


def decode(df: DataFrame, definition: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Replace the token ids by the text they stand for, special tokens spelled out; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = [vocabulary.decode(value.values.to_numpy().tolist() if value.is_valid else [])
                           for value in part.column(ids)]
                yield with_column(part, ids, into, pa.array(decoded, pa.string()))

    kept = df.drop(ids, into)
    return df.select(*kept.columns, ids).mapInArrow(run, kept.withColumn(into, F.lit(None).cast("string")).schema)


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the text decoded from them."""
    encoded = encode(documents.select("doc_id", "text"), definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(encoded, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
