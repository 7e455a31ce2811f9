"""Token ids and counts against the library that the vocabulary file belongs to."""

import random

from tokenizers import Tokenizer

from offerlens.llm import bpe, token_counts


def test_random_texts_encode_like_the_library(definition):
    vocabulary, library, chance = bpe.Vocabulary(definition), Tokenizer.from_str(definition), random.Random(1)
    segments = bpe.Segments(vocabulary.encode)
    for _ in range(3000):
        letters = chance.choice(["ab", "a \n ", "the re in on", "=-_ .'s", "é中<|endoftext|> ", "0123 ab"])
        text = "".join(chance.choice(letters) for _ in range(chance.randint(0, 40)))
        ids = [token for part in segments.of(text) for token in part]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text


def test_odd_documents(documents, definition, spark):
    library = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(documents.withColumn("copy", documents.text), definition), definition).collect()
    assert len(rows) == 10 and all(row.text == (row.copy or "") for row in rows)
    counted = token_counts.count_tokens(documents.withColumn("copy", documents.text), definition).collect()
    assert all(row.n_tokens == len(library.encode(row.copy or "", add_special_tokens=False).ids) for row in counted)
    assert token_counts.count_tokens(documents.limit(0), definition).count() == 0
    assert bpe.round_trip(documents.limit(0), definition).count() == 0
