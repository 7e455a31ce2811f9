"""Secrets in texts, by patterns and a linear-chain conditional random field.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  The field tags every word as begin, inside or outside of a
secret from its shape, its neighbours' shapes and names, and features of the file
as a whole, and so finds secrets that no pattern describes.  It learns from a bounded
sample of texts, from what the patterns find there and from made-up secrets and harmless
look-alikes of many forms that are put between the words.  Half of these have a name
that means nothing, so that the tagger goes by what a secret looks like.  Its spans are
added where they reach beyond what the patterns matched.

Decoding is exact.  A word that is outside by more than any transition could make up
for is outside on the best path, so the Viterbi search only runs between such words.

Null and empty texts have no secrets.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import chunks, labelled_sample, texts, with_column

PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
"""Kinds of secrets in the order in which spans with one start are listed."""
KINDS = [*PATTERNS, "tagged"]
ASSIGNED = 8
"""Characters that an assigned secret has at least."""
BEGIN, INSIDE, OUTSIDE = range(3)
SAMPLE_ROWS = 20_000
"""About how many rows are searched by the patterns for examples to learn from."""
OTHER_ROWS = 400
"""About how many further rows made-up examples are put into."""
LONGEST = 50_000
"""Characters of the longest text to learn from, which bounds what the driver holds."""
AROUND = 12
CACHED = 150_000
"""Words that a task remembers before it starts afresh."""
ROLES = ("own", "before", "after")
SHAPE = {code: "9" if chr(code).isdigit() else "A" if chr(code).isupper() else "a" if chr(code).isalpha() else chr(code)
         for code in range(0x250)}
REPEATED = re.compile(r"(.)\1+")
NAME = re.compile(r"\W{0,3}([a-z_]{3,12})")
BETWEEN = re.compile(r"[=:/@?&]")
"""What stands between the values of a word, such as an address."""
EDGE = "\"'()[]{}<>,;.:!?"
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: kind, start and end of each whole match."""
    return [(kind, *match.span()) for kind, pattern in PATTERNS.items() for match in pattern.finditer(text)
            if kind != "assign" or len(match[1]) >= ASSIGNED]


def word_features(word: str) -> tuple[str, ...]:
    """Leading name of a word, and shape, length, changes of shape and digits of the longest value in it."""
    name = NAME.match(word.lower())
    parts = BETWEEN.split(word)
    value = (max(parts, key=len) if len(parts) > 1 else word).strip(EDGE) or word
    kinds = value.translate(SHAPE)
    shape = REPEATED.sub(r"\1", kinds)
    size = min(len(value), 40) // 4
    digits = min(kinds.count("9"), 12) // 3
    return (f"shape {shape[:5]}", f"length {size}", f"turns {min(len(shape), 12) // 3} {size // 2}", f"changes {min(len(shape), 15) // 2} {size}",
            f"digits {digits} {size // 2}", f"name {name[1]}" if name else "name")


def file_features(text: str, words: int) -> tuple[str, ...]:
    """How much of a file are assignments and digits, in steps of powers of two."""
    assigned = (text.count("=") * 64 // max(words, 1)).bit_length()
    braces = ((text.count("{") + text.count(";")) * 64 // max(words, 1)).bit_length()
    return (f"file assigns {assigned}", f"file braces {braces}")


@dataclass
class Tagger:
    weights: dict[str, dict[str, np.ndarray]] = field(default_factory=lambda: {role: {} for role in ROLES})
    steps: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    def votes(self, features: tuple[str, ...]) -> np.ndarray:
        """What a word adds to the tags of itself, the word behind it and the word before it."""
        total = np.zeros((3, 3), np.float32)
        for row, role in enumerate(ROLES):
            for feature in features:
                if (weight := self.weights[role].get(feature)) is not None:
                    total[row] += weight
        return total

    def surplus(self) -> float:
        """The most that leaving ``OUTSIDE`` at one word can gain on the transitions around it."""
        through = self.steps[:, :, None] + self.steps[None, :, :]
        return float((through - through[:, OUTSIDE:OUTSIDE + 1, :]).max())

    def best_path(self, scores: np.ndarray) -> list[int]:
        """The Viterbi path of a run of words that has outside words on either side."""
        total, back = self.steps[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            ways = total[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + row
        path = [int((total + self.steps[:, OUTSIDE]).argmax())]
        for row in reversed(back):
            path.append(int(row[path[-1]]))
        return path[::-1]

    def tag(self, scores: np.ndarray) -> np.ndarray:
        """The best tag of every word."""
        tags = np.full(len(scores), OUTSIDE)
        open_ = scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= self.surplus()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(int)))
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            tags[start:end] = self.best_path(scores[start:end])
        return tags


class Votes(dict):
    """The votes of words as numbered rows; words that look alike to the tagger share one."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger, self.alike, self.rows = tagger, {}, []
        self.names = {feature for role in ROLES for feature in tagger.weights[role]}

    def __missing__(self, word: str) -> int:
        features = word_features(word)
        if features[-1] not in self.names:
            features = features[:-1]
        row = self.alike.get(features)
        if row is None:
            row = self.alike[features] = len(self.rows)
            self.rows.append(self.tagger.votes(features))
        self[word] = row
        return row


def emissions(votes: Votes, documents: list[str]) -> list[np.ndarray]:
    """The score of every tag at every word of every text."""
    if len(votes) > CACHED:
        votes.clear()
    numbers = [np.fromiter(map(votes.__getitem__, words), int, len(words)) for words in map(str.split, documents)]
    table, found = np.array(votes.rows, np.float32).reshape(-1, 3, 3), []
    for text, row in zip(documents, numbers, strict=True):
        near = table[row]
        scores = near[:, 0] + sum(votes.tagger.weights["own"].get(name, 0) for name in file_features(text, len(row)))
        scores[1:] += near[:-1, 1]
        scores[:-1] += near[1:, 2]
        found.append(scores)
    return found


def tagged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """Spans of tagged words without the punctuation around them; an inside word after an outside one begins a span."""
    spans: list[Span] = []
    if (tags == OUTSIDE).all():
        return spans
    last = OUTSIDE
    for tag, match in zip(tags.tolist(), re.finditer(r"\S+", text), strict=True):
        if tag == BEGIN or (tag == INSIDE and last == OUTSIDE):
            spans.append(("tagged", *match.span()))
        elif tag == INSIDE:
            spans[-1] = ("tagged", spans[-1][1], match.end())
        last = tag
    trimmed = [(kind, end - len(text[start:end].lstrip(EDGE)), start + len(text[start:end].rstrip(EDGE)))
               for kind, start, end in spans]
    return [span for span in trimmed if span[1] < span[2]]


def reaches_beyond(span: Span, others: list[Span]) -> bool:
    """Whether a part of the span lies in none of the others, which are given by start."""
    _, at, stop = span
    for _, start, end in others:
        if start <= at < end:
            at = end
    return at < stop


def all_spans(documents: list[str], votes: Votes | None) -> list[list[Span]]:
    """Pattern spans, and tagged ones that reach beyond them, by start and kind."""
    found = [pattern_spans(text) for text in documents]
    if votes is not None:
        for text, spans, scores in zip(documents, found, emissions(votes, documents), strict=True):
            own = sorted(spans, key=lambda span: span[1])
            spans += [new for new in tagged_spans(text, votes.tagger.tag(scores)) if reaches_beyond(new, own)]
    return [sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))) for spans in found]


LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", LETTERS + DIGITS, LETTERS.upper() + DIGITS, LETTERS + LETTERS.upper() + DIGITS,
             LETTERS + LETTERS.upper() + DIGITS + "+/", LETTERS + LETTERS.upper() + DIGITS + "-_!$%*"]
NAMES = ["password", "secret", "token", "api_key", "auth", "private_key"]
MADE_UP = 6
"""Made-up secrets, and as many harmless words, in each text that the tagger learns from."""


class Inventor:
    """Makes up secrets and harmless words that look a little like them."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def some(self, alphabet: str, least: int, most: int) -> str:
        return "".join(self.random.choices(alphabet, k=self.random.randint(least, most)))

    def name(self) -> str:
        return self.random.choice([self.random.choice(NAMES), self.some(LETTERS, 3, 12)])

    def secret(self) -> list[str]:
        """The words of a secret: a random value, alone or with a name."""
        value = self.some(self.random.choice(ALPHABETS), 10, self.random.randint(12, 48))
        value = self.random.choice([value, value, self.some(LETTERS, 2, 5) + self.random.choice("_-") + value])
        return self.random.choice([
            [value], [f"{self.name()}={value}"], [f'{self.name()}="{value}"'], [f"{self.name()}:{value}"], [f"{self.name()}://{self.name()}:{value}@{self.name()}"],
            [f'"{self.name()}":', f'"{value}",'], [f"{self.name()}:", value], [self.name(), "=", value]])

    def harmless(self) -> str:
        """A number, date, address, identifier or plain word."""
        word = lambda: self.some("aeiou", 1, 1).join(self.some("bdlmnrst", 1, 1) for _ in range(self.random.randint(2, 5)))
        number = lambda most: str(self.random.randrange(most))
        return self.random.choice([
            number(10 ** 12), f"20{number(90)}-{number(12)}-{number(28)}T{number(24)}:{number(60)}", ".".join(number(255) for _ in range(4)),
            f"+{number(99)}-{number(999)}-{number(10 ** 7)}", f"{word()}.{word()}{number(99)}@{word()}.com",
            f"https://www.{word()}.com/{word()}/{word()}-{number(999)}", "_".join(word() for _ in range(3)),
            "".join(word().title() for _ in range(3)), f"{word()}={number(999)}", f"{word()}={word()}", f"{word()}()", word() * 3,
            word().upper() * 2, f"{word()}-{word()}-{word()}", f"{word()}:{number(9999)}", f"<{word()}>"])


def _examples(documents: list[str], seed: int) -> tuple[list[list[tuple[str, ...]]], np.ndarray, list[tuple[str, ...]]]:
    """Stretches of words around secrets, harmless words and some other places of each text, with their tags."""
    invent, rows, tags, files = Inventor(seed), [], [], []
    for text in documents:
        matches = list(re.finditer(r"\S+", text))
        words, truth = [match[0] for match in matches], [OUTSIDE] * len(matches)
        starts = [match.start() for match in matches]
        for _, start, end in sorted(pattern_spans(text), key=lambda span: span[1]):
            first, last = bisect_right(starts, start) - 1, bisect_left(starts, end)
            if truth[first] == OUTSIDE:
                truth[first:last] = [BEGIN] + [INSIDE] * (last - first - 1)
        # Spots are worked through from the end, so that what is put in doesn't move those to come.
        free = [n for n in range(len(words) + 1) if n == len(words) or truth[n] != INSIDE]
        for turn, spot in enumerate(sorted(invent.random.choices(free, k=2 * MADE_UP), reverse=True)):
            added = [invent.harmless()] if turn % 2 else invent.secret()
            words[spot:spot] = added
            truth[spot:spot] = [OUTSIDE] if turn % 2 else [BEGIN] + [INSIDE] * (len(added) - 1)
        centres = [n for n, tag in enumerate(truth) if tag == BEGIN] + invent.random.choices(range(len(words)), k=4)
        for centre in centres:
            places = range(max(centre - AROUND, 0), min(centre + AROUND, len(words)))
            rows.append([word_features(words[n]) for n in places])
            tags.append(truth[places.start:places.stop] + [-1] * (2 * AROUND - len(places)))
            files.append(file_features(text, len(matches)))
    return rows, np.array(tags).reshape(-1, 2 * AROUND), files


def train(documents: list[str], turns: int = 40, rate: float = 0.1, decay: float = 1e-3, seed: int = 0) -> Tagger | None:
    """Fit the field by gradient ascent on its conditional likelihood; None without any text."""
    rows, tags, files = _examples(documents, seed)
    if not rows:
        return None
    number: dict[tuple[str, str], int] = {}
    where, which = [], []
    for n, (row, file) in enumerate(zip(rows, files, strict=True)):
        for t, found in enumerate(row):
            near = [("own", found + file), ("before", row[t - 1] if t else ()), ("after", row[t + 1] if t + 1 < len(row) else ())]
            for role, features in near:
                which += [number.setdefault((role, feature), len(number)) for feature in features]
                where += [n * 2 * AROUND + t] * len(features)
    where, which = np.array(where), np.array(which)
    real, size = tags >= 0, tags.size
    weights, steps = np.zeros((len(number), 3)), np.zeros((3, 3))
    truth = np.eye(3)[np.maximum(tags, 0)] * real[..., None]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    pairs[OUTSIDE] += truth[:, 0].sum(axis=0)
    speed = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    for _ in range(turns):
        scores = np.column_stack([np.bincount(where, weights[which, tag], size) for tag in range(3)]).reshape(*tags.shape, 3)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = steps[OUTSIDE] + scores[:, 0]
        for t in range(1, tags.shape[1]):
            reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for t in range(tags.shape[1] - 2, -1, -1):
            still = np.logaddexp.reduce(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], still, 0)
        chance = np.exp(ahead + behind - whole[:, None, None]) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None])
        expected = (both * real[:, 1:, None, None]).sum(axis=(0, 1))
        expected[OUTSIDE] += chance[:, 0].sum(axis=0)
        left = (truth - chance).reshape(-1, 3)
        slope = np.column_stack([np.bincount(which, left[where, tag], len(number)) for tag in range(3)])
        for value, change, seen in ((weights, slope - decay * weights * len(rows), speed[0]), (steps, pairs - expected, speed[1])):
            seen += change ** 2
            value += rate * change / np.sqrt(seen)
    tagger = Tagger(steps=steps)
    for (role, feature), n in number.items():
        tagger.weights[role][feature] = weights[n]
    return tagger


def learn(documents: DataFrame, rows: int = SAMPLE_ROWS) -> Tagger | None:
    """Train on the texts of a bounded sample in which the patterns find something, and on some others."""
    known = documents.select("doc_id", "text").filter(F.length("text").between(1, LONGEST))
    found = F.col("text").rlike(r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]")
    chosen = labelled_sample(known, "doc_id", rows).filter(found).union(labelled_sample(known, "doc_id", OTHER_ROWS).filter(~found))
    return train([text for text, _ in sorted((row.text, str(row.doc_id)) for row in chosen.toLocalIterator())])


def find_secrets(df: DataFrame, tagger: Tagger | None, text: str = "text", into: str = "secrets") -> DataFrame:
    """Replace column ``text`` by the spans of its secrets, in code points with exclusive ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Votes(tagger) if tagger else None
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in chunks(batches, text):
            spans = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in found]
                     for found in all_spans(texts(batch, text), votes)]
            yield with_column(batch, text, into, pa.array(spans, kind))

    kept = df.drop(text, into)
    empty = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return df.select(*kept.columns, text).mapInArrow(run, kept.withColumn(into, empty).schema)


def masked(text: str, spans: list[Span], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if end > done:
            parts += [text[done:start], mask] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])


def mask_secrets(df: DataFrame, tagger: Tagger | None, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced; null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = Votes(tagger) if tagger else None
        for batch in chunks(batches, text):
            values = batch.column(text).to_pylist()
            found = all_spans([value or "" for value in values], votes)
            clean = [value and masked(value, spans, mask) for value, spans in zip(values, found, strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(clean, pa.string()))

    return df.mapInArrow(run, df.schema)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
