"""Hashed character n-grams of many words at once."""

from __future__ import annotations

import numpy as np

from offerlens.llm.common import FACTOR, mixed


def hashed_subwords(words: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte n-grams of each word between its borders, and the word that each belongs to."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), int, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    found, owners = [], []
    for size in sizes:
        at = np.flatnonzero(np.arange(len(owner)) + size <= ends + 1)
        value = np.full(len(at), size, np.uint64)
        for step in range(size):
            value = value * FACTOR + text[at + step]
        found.append((mixed(value) % np.uint64(buckets)).astype(np.int32))
        owners.append(owner[at])
    return np.concatenate(found), np.concatenate(owners)
