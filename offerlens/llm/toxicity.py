"""Toxicity by a bidirectional gated recurrent network with attention pooling.

Every word comes in as the sum of an embedding of the whole word and the mean of
embeddings of its character n-grams, all hashed.  The network reads overlapping
windows, so that an insult in the middle of a long text counts as much as in a
short one, and the text's score rests on its worst window.  It is trained in
numpy on a bounded, balanced sample of labelled rows: of a toxic text the window
that looks worst so far, of a clean one the same, which teaches what to ignore.  So that
few labels suffice, words and n-grams of fewer than ``COMMON`` sampled texts carry no
weight, and a share of the words is hidden at random while training.

Null and empty texts are one empty window.  Without labels of both kinds nothing
can be learned, and every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.common import chunks, labelled_sample, texts, with_column
from offerlens.llm.subwords import hashed_subwords

WINDOW, STRIDE = 32, 16
WIDTH, STATES = 12, 8
WORDS, GRAMS = 1 << 15, 1 << 13
SAMPLE_ROWS = 1500
"""About how many rows of each label the network is trained on."""
COMMON = 5
"""In how many sampled texts a word or n-gram must occur to be learned; rarer ones only tell the texts apart."""
HIDDEN = 0.2
"""The share of words hidden in each step of the training."""
Weights = dict[str, np.ndarray]


def squash(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def new_weights(seed: int = 0) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {"word": (WORDS, WIDTH), "gram": (GRAMS, WIDTH), "gaze": (2 * STATES,), "out": (2 * STATES,), "bias": (1,)}
    for way in "fb":
        shapes |= {f"in_{way}": (WIDTH, 3 * STATES), f"gate_{way}": (STATES, 2 * STATES),
                   f"new_{way}": (STATES, STATES), f"base_{way}": (3 * STATES,)}
    spread = {"word": 0.01, "gram": 0.01, "gaze": 0.0, "bias": 0.0, "base_f": 0.0, "base_b": 0.0}
    return {name: (spread.get(name, 0.3) * random.normal(size=shape)).astype(np.float32) for name, shape in shapes.items()}


class Words:
    """The distinct words of some texts, and windows over them as rows of word numbers; 0 fills up."""

    def __init__(self, documents: list[str]):
        number: dict[bytes, int] = {b"": 0}
        windows, owner = [], []
        for n, text in enumerate(documents):
            row = np.array([number.setdefault(word.strip(b".,;:!?\"'()"), len(number)) for word in text.lower().encode().split()], np.int32)
            count = 1 + max(0, -(-(len(row) - WINDOW) // STRIDE))
            padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
            padded[:len(row)] = row
            windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
            owner.append(np.full(count, n))
        self.windows = np.concatenate(windows)
        self.owner = np.concatenate(owner)
        words = list(number)
        self.hashed = np.array([xxhash.xxh3_64_intdigest(word) % WORDS for word in words])
        self.grams, self.word = hashed_subwords(words, (3,), GRAMS)
        self.share = 1 / np.maximum(np.bincount(self.word, minlength=len(words)), 1).astype(np.float32)

    def inputs(self, weights: Weights) -> np.ndarray:
        """The vector of every distinct word; the fill-up word has none."""
        chars = np.column_stack([np.bincount(self.word, weights["gram"][self.grams, n], len(self.share))
                                 for n in range(WIDTH)])
        vectors = (weights["word"][self.hashed] + chars * self.share[:, None]).astype(np.float32)
        vectors[0] = 0
        return vectors


def read(weights: Weights, vectors: np.ndarray, windows: np.ndarray, traces: dict | None = None) -> np.ndarray:
    """The network's score of every window; ``traces`` keeps what the training needs."""
    states = np.empty((WINDOW, len(windows), 2 * STATES), np.float32)
    for way, steps in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        fed = vectors @ weights[f"in_{way}"] + weights[f"base_{way}"]
        part = slice(0, STATES) if way == "f" else slice(STATES, None)
        state = np.zeros((len(windows), STATES), np.float32)
        for step in steps:
            given = fed[windows[:, step]]
            gates = squash(given[:, :2 * STATES] + state @ weights[f"gate_{way}"])
            keep, reset = gates[:, :STATES], gates[:, STATES:]
            fresh = np.tanh(given[:, 2 * STATES:] + (reset * state) @ weights[f"new_{way}"])
            if traces is not None:
                traces[way, step] = state, keep, reset, fresh
            state = keep * state + (1 - keep) * fresh
            states[step, :, part] = state
    gaze = np.where(windows.T > 0, states @ weights["gaze"], -30)
    gaze = np.exp(gaze - gaze.max(axis=0))
    gaze /= gaze.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", gaze, states)
    if traces is not None:
        traces["pool"] = states, gaze, pooled
    return pooled @ weights["out"] + weights["bias"][0]


def slopes(weights: Weights, words: Words, vectors: np.ndarray, windows: np.ndarray, truth: np.ndarray) -> Weights:
    """The gradient of the mean log loss over some windows, by going back through time."""
    traces: dict = {}
    error = (squash(read(weights, vectors, windows, traces)) - truth) / len(truth)
    states, gaze, pooled = traces["pool"]
    grown = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    back = np.outer(error, weights["out"])
    seen = np.einsum("tnh,nh->tn", states, back)
    pull = gaze * (seen - (gaze * seen).sum(axis=0)) * (windows.T > 0)
    grown["gaze"] = np.einsum("tn,tnh->h", pull, states)
    on_states = gaze[:, :, None] * back + pull[:, :, None] * weights["gaze"]
    on_vectors = np.zeros_like(vectors)
    for way, steps in (("f", range(WINDOW - 1, -1, -1)), ("b", range(WINDOW))):
        part = slice(0, STATES) if way == "f" else slice(STATES, None)
        on_fed = np.zeros((len(vectors), 3 * STATES), np.float32)
        gate, new = weights[f"gate_{way}"], weights[f"new_{way}"]
        on_gate, on_new, carried = np.zeros_like(gate), np.zeros_like(new), 0
        for step in steps:
            before, keep, reset, fresh = traces[way, step]
            here = on_states[step][:, part] + carried
            on_fresh = here * (1 - keep) * (1 - fresh ** 2)
            through = on_fresh @ new.T
            on_gates = np.hstack([here * (before - fresh) * keep * (1 - keep), through * before * reset * (1 - reset)])
            on_new += (reset * before).T @ on_fresh
            on_gate += before.T @ on_gates
            carried = here * keep + through * reset + on_gates @ gate.T
            np.add.at(on_fed, windows[:, step], np.hstack([on_gates, on_fresh]))
        grown |= {f"gate_{way}": on_gate, f"new_{way}": on_new, f"base_{way}": on_fed.sum(axis=0),
                  f"in_{way}": vectors.T @ on_fed}
        on_vectors += on_fed @ weights[f"in_{way}"].T
    on_vectors[0] = 0
    grown["word"], grown["gram"] = np.zeros_like(weights["word"]), np.zeros_like(weights["gram"])
    np.add.at(grown["word"], words.hashed, on_vectors)
    np.add.at(grown["gram"], words.grams, (on_vectors * words.share[:, None])[words.word])
    return grown


def worst(scores: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The highest window score of every text."""
    best = np.full(count, -np.inf)
    np.maximum.at(best, owner, scores)
    return best


def rare_inputs(documents: list[str]) -> dict[str, np.ndarray]:
    """Which hashed words and n-grams occur in fewer than ``COMMON`` of the texts."""
    texts_with = {"word": np.zeros(WORDS, int), "gram": np.zeros(GRAMS, int)}
    for text in documents:
        words = Words([text])
        texts_with["word"][np.unique(words.hashed)] += 1
        texts_with["gram"][np.unique(words.grams)] += 1
    return {name: counts < COMMON for name, counts in texts_with.items()}


def train(documents: list[str], toxic: list[int], steps: int = 190, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Weights:
    """Fit the network by Adam, then the border between the worst windows of toxic and clean texts."""
    weights, random, truth = new_weights(seed), np.random.default_rng(seed), np.array(toxic, np.float32)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    rare = rare_inputs(documents)
    for name, rows in rare.items():
        weights[name][rows] = 0
    turn = 0
    while turn < steps:
        order = random.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            words = Words([documents[n] for n in chosen])
            words.windows = np.where(random.random(words.windows.shape) < HIDDEN, 0, words.windows)
            vectors = words.inputs(weights)
            scores = read(weights, vectors, words.windows) + random.normal(0, 0.1, len(words.windows))
            ranked = np.lexsort((-scores, words.owner))
            picked = ranked[np.searchsorted(words.owner[ranked], np.arange(len(chosen)))]
            turn += 1
            for name, slope in slopes(weights, words, vectors, words.windows[picked], truth[chosen]).items():
                if name in rare:
                    slope[rare[name]] = 0
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                weights[name] -= rate * (mean[name] / (1 - 0.9 ** turn)) / (np.sqrt(square[name] / (1 - 0.99 ** turn)) + 1e-6)
    scores = score_texts(weights, documents)
    borders = np.sort(scores)
    wrong = [np.mean((scores >= border) != (truth > 0)) for border in borders]
    best = np.flatnonzero(np.array(wrong) <= min(wrong))
    at = int(best[len(best) // 2])
    weights["bias"] = weights["bias"] - np.float32((borders[at] + borders[max(at - 1, 0)]) / 2)
    return weights


def score_texts(weights: Weights, documents: list[str]) -> np.ndarray:
    words = Words(documents)
    vectors, size = words.inputs(weights), 4096
    scores = [read(weights, vectors, words.windows[start:start + size]) for start in range(0, len(words.windows), size)]
    return worst(np.concatenate(scores), words.owner, len(documents))


def learn(documents: DataFrame, labels: DataFrame, may_learn: Column, rows: int = SAMPLE_ROWS) -> Weights | None:
    """Train on about ``rows`` texts of each label for which ``may_learn`` holds."""
    known = labels.filter(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = labelled_sample(known.filter("toxic = 1"), "doc_id", rows).union(
        labelled_sample(known.filter("toxic = 0"), "doc_id", rows))
    found = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    sample = sorted(found.toLocalIterator(), key=lambda row: (row.doc_id, row.text or "", row.toxic))
    if len({row.toxic for row in sample}) < 2:
        return None
    return train([row.text or "" for row in sample], [row.toxic for row in sample])


def score(df: DataFrame, weights: Weights | None, text: str = "text", into: str = "score") -> DataFrame:
    """Replace column ``text`` by the chance that the text is toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            scores = np.zeros(batch.num_rows) if weights is None else squash(score_texts(weights, texts(batch, text)))
            yield with_column(batch, text, into, pa.array(scores, pa.float64()))

    kept = df.drop(text, into)
    return df.select(*kept.columns, text).mapInArrow(run, kept.withColumn(into, F.lit(None).cast("double")).schema)
