"""Near-duplicate groups, repeated passages and fingerprints against plain versions."""

import hashlib
import random
import time
from collections import defaultdict

import numpy as np
import pytest

from offerlens.llm import repeats, simhash, syncmers
from offerlens.llm.components import components


def groups_of(pairs):
    found = defaultdict(set)
    for node, root in pairs:
        found[root].add(node)
    return {frozenset(group) for group in found.values() if len(group) > 1}


def test_links_connect_every_near_pair(spark):
    chance, values = random.Random(3), set()
    for crowd in [3000, *[20] * 20]:
        centre = chance.getrandbits(64)
        for _ in range(crowd):
            values.add(centre ^ sum({1 << chance.randrange(64) for _ in range(chance.randint(0, 6 if crowd < 99 else 3))}))
    values = np.array(sorted(values), np.uint64)
    root = np.arange(len(values))
    for n, value in enumerate(values):
        near = np.flatnonzero(np.bitwise_count(values ^ value) <= 4)
        low = root[near].min()
        root[np.isin(root, root[near])] = low
    rows = spark.createDataFrame([(value,) for value in values.view(np.int64).tolist()], "simhash long")
    found = components(simhash.linked_fingerprints(rows)).collect()
    assert groups_of((row.node % 2 ** 64, row.root) for row in found) == groups_of(zip(values.tolist(), root.tolist(), strict=True))


def test_odd_documents_group(documents):
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(documents).collect()}
    assert (found[1], found[2], found[4], found[5]) == (1, 1, 4, 4)
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == sorted({0} | {found[n] for n in found if n})
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_rows_with_shared_or_missing_ids(spark):
    chance = random.Random(7)
    first, second, third = (" ".join(str(chance.randrange(10 ** 6)) for _ in range(60)) for _ in range(3))
    rows = [(1, first), (1, second), (1, second), (2, first), (None, third), (None, third), (None, second)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (1, second), (None, third)], key=str)


def plainly_kept(rows, window):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        gone = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start:start + window])
            if passage in seen:
                gone |= set(range(start, start + window))
            seen.add(passage)
        kept[doc_id] = " ".join(word for n, word in enumerate(words) if n not in gone)
    return kept


def test_repeated_passages(spark, documents):
    chance = random.Random(5)
    passages = [" ".join(chance.choice("abcdefgh") for _ in range(chance.randint(15, 40))) for _ in range(12)]
    rows = [(n, " ".join(chance.choice([*passages, "new", f"w{n}"]) for _ in range(8))) for n in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.text for row in repeats.without_repeats(table, part_bytes=2000).collect()}
    assert found == plainly_kept(rows, 20)
    odd = repeats.without_repeats(documents).collect()
    assert len(odd) == 10 and {row.doc_id for row in odd if row.n_removed} == {2, 3}
    assert repeats.without_repeats(documents.limit(0)).count() == 0


def test_fingerprints_follow_edits(documents):
    chance = random.Random(2)
    text, other = (" ".join(str(chance.randrange(10 ** 6)) for _ in range(500)) for _ in range(2))
    own = syncmers.fingerprint(text)
    assert syncmers.likeness(own, syncmers.fingerprint("prefix " + text)) > 0.9
    assert 0.3 < syncmers.likeness(own, syncmers.fingerprint(syncmers.with_second_half(text, other))) < 0.7
    assert syncmers.likeness(own, syncmers.fingerprint(other)) < 0.05
    rows = syncmers.compare_neighbours(documents).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 10 and by_id[1].fingerprint == by_id[2].fingerprint and by_id[1].near_next == 1
    assert by_id[4].fingerprint == "" and by_id[4].near_next == 1
    assert syncmers.compare_neighbours(documents.limit(0)).count() == 0


def test_likeness_survives_insertions():
    chance = random.Random(4)
    words = [str(chance.randrange(10 ** 6)) for _ in range(1000)]
    added = "a sentence of well over thirty characters that only the copy holds"
    own = syncmers.fingerprint(" ".join(words))
    once = " ".join([*words[:500], added, *words[500:]])
    twice = " ".join([*words[:300], added, *words[300:600], added, *words[600:]])
    assert syncmers.likeness(own, syncmers.fingerprint(once)) > 0.9
    assert syncmers.likeness(own, syncmers.fingerprint(twice)) > 0.9


def test_long_texts_keep_the_anchors_of_a_passage():
    chance = random.Random(8)
    passage, before, after = (" ".join(str(chance.randrange(10 ** 6)) for _ in range(n)) for n in (45, 9000, 9000))
    own, whole = (set(syncmers.fingerprint(text)[1]) for text in (passage, f"{before} {passage} {after}"))
    assert len(own) > 20 and own <= whole


def test_long_near_equal_texts_compare_in_seconds():
    chance = random.Random(2)
    text = " ".join(str(chance.randrange(10 ** 9)) for _ in range(1_000_000))
    places = sorted(chance.sample(range(len(text)), 20))
    edited = "".join(text[start:end] + "a few other words " for start, end in zip([0, *places], [*places, None], strict=True))
    own, changed = syncmers.fingerprint(text), syncmers.fingerprint(edited)
    start = time.perf_counter()
    assert syncmers.likeness(own, changed) > 0.999
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_every_document_meets_its_next_one(spark, reuse):
    chance = random.Random(3)
    rows = [(n * n - 50, f"{n} " * chance.randrange(1, 60)) for n in range(2000)] + [(-50, "again"), (None, "b"), (None, "a")]
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    edited = lambda text, following: hashlib.sha256(syncmers.with_second_half(text, following).encode()).hexdigest()
    expected = sorted((str(doc_id), len(text), edited(text, following))
                      for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = syncmers.compare_neighbours(table).collect()
        single = syncmers.compare_neighbours(table.where("text = 'b'")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert sorted((str(row.doc_id), row.n_chars, row.edited_sha256) for row in found) == expected
    assert single.near_next == 1


@pytest.mark.parametrize("pairs", [0, 100])
def test_longest_common_order(monkeypatch, pairs):
    monkeypatch.setattr(syncmers, "STRIPE", 7)
    monkeypatch.setattr(syncmers, "PAIRS", pairs)
    chance = random.Random(6)
    for _ in range(200):
        one, other = ([chance.randrange(9) for _ in range(chance.randrange(40))] for _ in range(2))
        lengths = [0] * (len(other) + 1)
        for value in one:
            before = lengths[:]
            for n, match in enumerate(other):
                lengths[n + 1] = before[n] + 1 if value == match else max(before[n + 1], lengths[n])
        assert syncmers.common_in_order(one, other) == lengths[-1]
