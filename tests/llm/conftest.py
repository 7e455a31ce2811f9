"""Documents with odd rows that every corpus operator must take."""

import os
from pathlib import Path

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, part int, key string"
PLAIN = ("The river runs past the old mill and the children throw stones into the slow brown water "
         "while their mother reads a letter from the far coast")


@pytest.fixture()
def documents(spark):
    """Copies, a near copy, null and empty texts, a very long word, repeated rows, null ids, clashing columns."""
    rows = [(1, PLAIN), (2, PLAIN), (3, PLAIN + " today"), (4, None), (5, ""), (6, "x" * 50_000), (6, "x" * 50_000),
            (7, "  two  spaces\n\nand <|endoftext|> inside "), (None, "no id at all"), (8, "é中文 ñ 12 ½")]
    return spark.createDataFrame([(n, text, "en", None if n == 3 else "web", len(text or ""), 0, "k") for n, text in rows], DOCUMENT)


@pytest.fixture(scope="session")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
