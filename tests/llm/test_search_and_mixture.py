"""Top-k search against all scores, and mixtures against their target weights."""

import numpy as np
from pyspark.sql import functions as F

from offerlens.llm import mixture, topk


def test_search_equals_all_scores(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(0, 0.2, (600, 16)).astype(np.float32)
    vectors[200:300] = vectors[200]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.nearest(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    expected = set()
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(600), -scores)) if n != query][:5]
        expected |= {(query, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(best)}
    assert {tuple(row) for row in found} == expected
    assert topk.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_that_share_an_id(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [0.5, 0.25]), (2, [0.25, 0.75])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.nearest(table, F.col("vec_id") == 0, k=2).collect()
    one, half, quarter = 256 * 256, 128 * 256, 64 * 256
    assert sorted(map(tuple, found)) == sorted([(0, 1, 1, half), (0, 2, 2, quarter), (0, 1, 2, 3 * quarter), (0, 2, 1, quarter)])
    found = topk.nearest(table, F.col("vec_id") == 1, k=3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, half), (1, 2, 2, 5 * one // 16), (1, 3, 0, quarter)]


def leaf_budgets(spark, supply, weights, total):
    rows = [((d, lang, s), tokens) for (d, lang, s), tokens in supply.items()]
    table = spark.createDataFrame(rows, "leaf struct<domain:string,language:string,source:string>, supply long")
    return {tuple(row.leaf): round(row.budget) for row in mixture.budgets(table, weights, total, 1).collect()}


def test_shortages_go_to_siblings_first(spark):
    supply = {("a", "en", "x"): 100, ("a", "en", "y"): 1000, ("a", "de", None): 1000, ("b", "en", "z"): 1000}
    assert leaf_budgets(spark, supply, {}, 1600) == {
        ("a", "en", "x"): 100, ("a", "en", "y"): 300, ("a", "de", None): 400, ("b", "en", "z"): 800}
    assert leaf_budgets(spark, supply, {"domain": {"b": 3.0}}, 2400)[("b", "en", "z")] == 1000


def test_prefixes_of_epochs(spark, documents):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text here").alias("text"),
                                    F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"))
    levels = {"domain": F.lit("all"), "language": F.lit("en"), "source": F.col("source")}
    counts = mixture.mix(rows, levels, {}, epochs=2).groupBy("source", "mix_epoch").count().collect()
    assert {(row.source, row.mix_epoch): row["count"] for row in counts} == {
        ("small", 0): 1000, ("small", 1): 1000, ("large", 0): 2000}
    odd = {"domain": F.col("key"), "language": F.col("lang"), "source": F.col("source")}
    assert mixture.mix(documents, odd, {}).drop("mix_epoch").columns == documents.columns
    assert mixture.mix(documents, odd, {}).count() >= 5
    again = mixture.mix(documents.withColumn("mix_epoch", F.lit("old")), odd, {})
    assert again.columns == [*documents.columns, "mix_epoch"] and again.where("mix_epoch = 0").count() >= 5
    assert mixture.mix(documents.limit(0), odd, {}).count() == 0
