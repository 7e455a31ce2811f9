"""The corpus jobs over a folder of tables, each with the settings it runs with in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import (bpe, codebooks, language, mixture, ranked_search, repeats, secret_spans, simhash, syncmers,
                           token_counts, token_files, topk, toxicity)
from offerlens.llm.common import held_out
from offerlens.session import new_folder
from offerlens.sources.tables import read_table

CRAWL = "src0"
"""The source that holds the general web crawl; all others are curated."""
MIX_WEIGHTS = {
    "domain": {"crawl": 0.4, "curated": 0.6},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, "*": 0.05},
    "source": {"*": 1.0},
}


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a vocabulary file in ``folder`` (environment variable TOKENIZER_DIR if not given)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the domain follows from the source."""
    return {"domain": F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"),
            "language": F.col("lang"), "source": F.col("source")}


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document into token ids, decode these again, and return digests of both."""
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), vocabulary())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), words=4, seed=42, most=4)


def weighted_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a training mixture with target weights by domain, language and source."""
    documents = read_table(spark, sf_dir, "documents")
    mixed = mixture.mix(documents, mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", mixture.tokens_of(F.col("text")).alias("n_tokens"), "mix_epoch")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and its edited text, compared with each other and the next document."""
    return syncmers.compare_neighbours(read_table(spark, sf_dir, "documents"))


def token_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.sized_documents(read_table(spark, sf_dir, "documents"), vocabulary(), limit=1024)


def unrepeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = repeats.without_repeats(read_table(spark, sf_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    documents = read_table(spark, sf_dir, "documents")
    found = secret_spans.find_secrets(documents.select("doc_id", "text"), secret_spans.learn(documents))
    by_pattern = F.filter("secrets", lambda span: span.kind != "tagged")
    kinds = F.transform("secrets", lambda span: span.kind)
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secret_spans.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secret_spans.joined(by_pattern), 256).alias("base_sha256"),
                        secret_spans.joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned without the fifth of them that is held out for testing."""
    documents = read_table(spark, sf_dir, "documents")
    model = language.learn(documents, ~held_out(F.col("doc_id")))
    found = language.identify(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned without the fifth of them that is held out for testing."""
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    weights = toxicity.learn(documents, labels, ~held_out(F.col("doc_id")))
    scored = toxicity.score(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), weights)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight-part codes of every vector, with the error they leave and a digest of the codebooks."""
    coded, books = codebooks.compress(read_table(spark, sf_dir, "embeddings"))
    return codebooks.with_label_errors(coded).select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                                                     F.lit(codebooks.digest(books)).alias("codebooks_sha256"))


def stored_token_ids(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Where every document's token ids lie in the files written to ``target``, and a checksum of them as read back."""
    target = target or new_folder(spark, "token-ids")
    token_files.write_ids(read_table(spark, sf_dir, "documents"), target, vocabulary(name="word_bpe_49k.json"), end=2)
    return token_files.read_ids(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that fit the text of each benchmark item best."""
    return ranked_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=50)
