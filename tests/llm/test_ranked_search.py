"""Ranked search against scores worked out one by one."""

import math
import random
import re
from collections import Counter

from offerlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")))


def plain(documents, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in documents]
    count, size = sum(1 for _, words in held if words), sum(words.total() for _, words in held)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, words in held:
            damping, score = 50 + 50 * words.total() * count // size, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in other for _, other in held) + 1)))
                score += weight * (10 ** 9 * words[term] // (1000 * words[term] + 20 * damping))
            scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return rows


def test_search_equals_single_scores(spark, monkeypatch):
    chance = random.Random(5)
    words = ["River", "mill", "É", "école", "stone", "x1", "22", "far", "coast", "slow", "brown", "water"]
    text = lambda most: " ,".join(chance.choices(words, k=chance.randint(0, most)))
    documents = [(n, text(30)) for n in range(150)] + [(n, "mill stone!far") for n in range(150, 160)] + [(200, None), (201, "")]
    items = [(n, text(12)) for n in range(12)] + [(20, "nowhere else"), (21, "")]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items + [(22, None), (None, "mill"), items[0]], "item_id long, text string")
    expected = sorted(plain(documents, items, 7))
    assert sorted(map(tuple, ranked_search.search(table, queries, k=7).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEMS", 5)
    assert sorted(map(tuple, ranked_search.search(table, queries, k=7).collect())) == expected
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


def test_odd_documents(documents, spark):
    queries = spark.createDataFrame([(1, "river today"), (2, "x" * 50_000)], "item_id long, text string")
    found = sorted(map(tuple, ranked_search.search(documents, queries).select("item_id", "rank", "doc_id").collect()))
    assert found == [(1, 1, 3), (1, 2, 1), (1, 3, 2), (2, 1, 6), (2, 2, 6)]


def test_shared_sets_stand_for_the_items_terms():
    chance = random.Random(8)
    items = [set(chance.sample(range(60), 25)) for _ in range(30)] + [{1}, set(range(10)), set(range(10))]
    nodes, order = ranked_search.sharing_graph(items)
    whole = {}
    for node in order:
        parts = [set(nodes[node].terms), *(whole[shared] for shared in nodes[node].shared)]
        whole[node] = set().union(*parts)
        assert sum(map(len, parts)) == len(whole[node])
    assert [whole[item] for item in range(len(items))] == items and len(nodes) > len(items)
    assert sum(len(node.terms) + len(node.shared) for node in nodes) < sum(map(len, items))
