"""Vector codes against k-means that compares every part with every entry."""

import numpy as np

from offerlens.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(numbers, parts, entries, rounds):
    """Codes, errors and codebooks by full distance tables."""
    cut = np.split(numbers, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    apart = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part, book in zip(cut, books, strict=True):
            nearest = apart(part, book).argmin(axis=1)
            for entry in np.unique(nearest):
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
    tables = [apart(part, book) for part, book in zip(cut, books, strict=True)]
    return np.column_stack([table.argmin(axis=1) for table in tables]), sum(table.min(axis=1) for table in tables), books


def test_codes_equal_plain_rounds(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(0, 0.1, (900, 16)) + random.choice([-0.5, 0, 0.5], (900, 1))).astype(np.float32)
    vectors[100:400] = vectors[100]
    vectors[3] = vectors[2]
    rows = [(n, vector.tolist(), None if n % 3 == 0 else n % 2) for n, vector in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("inf")] * 16, None)]
    coded, books = codebooks.compress(spark.createDataFrame(rows + odd, SCHEMA), parts=4, entries=16, rounds=4)
    found = {row.id: row for row in codebooks.with_label_errors(coded).collect()}
    code, error, expected = plain(np.floor(4096 * vectors.astype(float)).astype(int), 4, 16, 4)
    assert all((book == other).all() for book, other in zip(books, expected, strict=True))
    assert {n: (row.code, row.error) for n, row in found.items()} == {
        n: ("".join(map("%02x".__mod__, each)), total) for n, (each, total) in enumerate(zip(code.tolist(), error.tolist(), strict=True))}
    unlabelled = int(error[::3].sum())
    assert all(row.label_error == unlabelled for row in found.values() if row.label is None)


def test_few_and_uneven_vectors(spark):
    rows = [(5, [1.0, 2.0, 3.0], 0), (5, [1.0, 2.0, 3.0], 0), (None, [9.0], 0), (2, [], 0)]
    coded, books = codebooks.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert coded.agg({"error": "sum"}).first()[0] == 0 and books[0].shape == (4, 2)
    assert {row.id: row.code for row in coded.collect()} == {2: "0000", 5: "0101", None: "0300"}
    empty, _ = codebooks.compress(spark.createDataFrame([], SCHEMA))
    assert codebooks.with_label_errors(empty).count() == 0


def test_whole_nodes_are_assigned_by_their_sums():
    random = np.random.default_rng(1)
    points = np.concatenate([random.integers(0, 50, (500, 4)) + far for far in (0, 5000, 90000)])
    parts, entries = codebooks.Tree(points, 16), codebooks.Tree(np.array([[20] * 4, [5020] * 4, [90020] * 4]), 1)
    settled, single, _ = codebooks.nearest(parts, entries)
    assert sum(len(nodes) for _, nodes, _ in settled) < 20 and len(single) < 50
    total, count = codebooks.sums_by_entry(parts, entries)
    assert count.tolist() == [500] * 3 and (total == points.reshape(3, 500, 4).sum(axis=1)).all()
