"""Stored token ids against the library that the vocabulary file belongs to."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from offerlens.llm import token_files


@pytest.fixture(scope="module")
def words():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "word_bpe_49k.json").read_text(encoding="utf-8")


def ids(data):
    return np.frombuffer(data, token_files.NUMBERS).tolist()


def test_random_texts_encode_like_the_library(words):
    encoder, library, chance = token_files.WordEncoder(words), Tokenizer.from_str(words), random.Random(2)
    for _ in range(4000):
        letters = chance.choice(["abT", "a \n\t ", "the Re in's 'll", "=-_ .,'s!", "éÉßÿ× é 中İΣς<|endoftext|> ", "0123 ab½²", "\x1c\x85  ab"])
        text = "".join(chance.choice(letters) for _ in range(chance.randint(0, 40)))
        assert ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, text
    assert ids(encoder.encode("Word<|endoftext|>s")) == library.encode("Word<|endoftext|>s", add_special_tokens=False).ids


@pytest.mark.parametrize("size,kinds", [(0, 1), (1, 1), (5000, 1), (20_000, 30), (20_000, 5000)])
def test_grammar_gives_back_all_ids(size, kinds):
    random = np.random.default_rng(size)
    numbers = np.concatenate([random.integers(0, kinds, size), np.tile(random.integers(0, kinds, min(size, 40)), 50)])
    grammar = token_files.compressed(numbers)
    assert (grammar.expanded(grammar.symbols) == numbers).all()
    assert len(numbers) < 100 or len(grammar.symbols) + 2 * len(grammar.rules) < len(numbers)
    for start, stop in [(0, 0), (0, len(numbers)), (len(numbers) // 3, len(numbers) // 2), (len(numbers), len(numbers))]:
        assert (grammar.ids(start, stop) == numbers[start:stop]).all()


def test_files_hold_documents_in_order(spark, documents, words, scratch_dir):
    library, path = Tokenizer.from_str(words), f"{scratch_dir}/ids"
    token_files.write_ids(documents, path, words, end=2)
    found = sorted(token_files.read_ids(spark, path).collect(), key=lambda row: row.start)
    expected = {row.doc_id: library.encode(row.text or "", add_special_tokens=False).ids + [2] for row in documents.collect()}
    assert [row.doc_id for row in found] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    start = 0
    for row in found:
        assert row.start == start and ids(row.ids) == expected[row.doc_id]
        start += len(expected[row.doc_id])
    some = token_files.read_ids(spark, path, [3, 8, 99]).collect()
    assert {row.doc_id: (row.start, ids(row.ids)) for row in some} == {
        row.doc_id: (row.start, ids(row.ids)) for row in found if row.doc_id in (3, 8)}


def test_no_documents(spark, documents, words, scratch_dir):
    token_files.write_ids(documents.limit(0), f"{scratch_dir}/ids", words, end=2)
    assert token_files.read_ids(spark, f"{scratch_dir}/ids").count() == 0
