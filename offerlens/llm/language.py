"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the mean embedding of the hashed character n-grams of all its words.
Embeddings and classifier are trained together by stochastic gradient descent on
a bounded sample of labelled rows.  A temperature fitted on rows set aside turns
scores into probabilities, and a text is rejected when its language is more
likely wrong than right.

Texts that are null or have no letter are ``und`` with score 0 and are rejected.
Without any labelled row nothing can be told apart: all texts are then ``und`` with
score 0, and only those without a letter are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import SPOTS, chunks, sample_spot
from offerlens.llm.subwords import hashed_subwords

SIZES = (2, 3, 4)
BUCKETS = 1 << 16
WIDTH = 16
SAMPLE_ROWS = 4000
"""About how many labelled rows the model is trained and calibrated on, besides those added for rare languages."""
LANGUAGE_ROWS = 300
"""About how many rows each language has in the sample at least, or all if it has fewer."""
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    votes: np.ndarray
    """What each n-gram adds to the score of each language: its embedding times the classifier."""
    temperature: float
    least: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Uncalibrated scores of every text; each distinct word is looked at once."""
        number: dict[bytes, int] = {}
        rows = [np.array([number.setdefault(word, len(number)) for word in text.lower().encode().split()], int)
                for text in texts]
        if not number:
            return np.zeros((len(texts), len(self.languages)))
        grams, owner = hashed_subwords(list(number), SIZES, BUCKETS)
        votes = np.column_stack([np.bincount(owner, self.votes[grams, n], len(number)) for n in range(len(self.languages))])
        counts = np.bincount(owner, minlength=len(number))
        return np.array([votes[row].sum(axis=0) / max(counts[row].sum(), 1) for row in rows])

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chances = softmax(self.scores(texts) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def train(texts: list[str], labels: list[str], passes: int = 6, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Fit the model on four fifths of the rows and its calibration on the rest."""
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels], int)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, WIDTH))
    classifier = np.zeros((WIDTH, len(languages)))
    grams = []
    for text in texts:
        counts = Counter(text.lower().encode().split())
        found, owner = hashed_subwords(list(counts), SIZES, BUCKETS) if counts else (np.empty(0, int), np.empty(0, int))
        which, place = np.unique(found, return_inverse=True)
        weight = np.bincount(place, np.array([*counts.values()], float)[owner]) if counts else np.empty(0)
        grams.append((which, weight / max(weight.sum(), 1)))
    fitted = [n for n in range(len(texts)) if n % 5] or list(range(len(texts)))
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for n in random.permutation(fitted):
            which, weight = grams[n]
            mean = weight @ embeddings[which]
            error = softmax(mean @ classifier)
            error[target[n]] -= 1
            pull = classifier @ error
            classifier -= step * np.outer(mean, error)
            embeddings[which] -= step * 20 * weight[:, None] * pull
    model = LanguageModel(languages, embeddings @ classifier, 1.0, 0.5 if len(languages) > 1 else 0.0)
    aside = [n for n in range(len(texts)) if n % 5 == 0]
    scores, truth = model.scores([texts[n] for n in aside]), target[aside]
    choices = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(scores / choice)[np.arange(len(aside)), truth] + 1e-12).mean() for choice in choices]
    model.temperature = float(choices[int(np.argmin(loss))])
    return model


def learn(documents: DataFrame, may_learn: Column, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Train on a sample of the rows that have a language and for which ``may_learn`` holds.

    Languages keep their shares of the table, but rare ones are drawn more densely.
    """
    known = documents.filter(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return None
    share = rows / sum(counts.values())
    bounds = [F.lit(part) for name, count in counts.items()
              for part in (name, int(min(1.0, max(share, LANGUAGE_ROWS / count)) * SPOTS))]
    chosen = known.filter(sample_spot("doc_id") < F.create_map(*bounds)[F.col("lang")])
    sample = sorted(chosen.toLocalIterator(), key=lambda row: (str(row.doc_id), row.text))
    return train([row.text for row in sample], [row.lang for row in sample]) if sample else None


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to all columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            texts = [value or "" for value in batch.column(text).to_pylist()]
            letters = np.array([LETTER.search(value) is not None for value in texts], bool)
            if model is None:
                names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), ~letters
            else:
                best, chance = model.predict(texts)
                names = [model.languages[n] if has else UNKNOWN for n, has in zip(best, letters, strict=True)]
                scores, rejected = np.where(letters, chance, 0.0), ~letters | (chance < model.least)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected)],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    rows = df.drop("lang_pred", "lang_score", "lang_rejected")
    added = {"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double"),
             "lang_rejected": F.lit(None).cast("boolean")}
    return rows.mapInArrow(run, rows.withColumns(added).schema)
