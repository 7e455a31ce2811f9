"""From raw documents to token ids: the stages of the corpus pipeline.

Every stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``.  ``run`` writes each stage's result as Parquet
to the session's checkpoint folder and reads it again for the next one, so that a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import bpe, language, mixture, secret_spans, simhash
from offerlens.llm.common import checkpoint_folder
from offerlens.llm.queries import MIX_WEIGHTS, mix_levels, vocabulary
from offerlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; a missing ``lang`` is filled in."""
    found = language.identify(docs, language.learn(docs, F.lit(True)))
    return found.filter(~F.col("lang_rejected")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.one_per_group(docs, words=4, seed=42, most=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    hidden = secret_spans.mask_secrets(docs, secret_spans.learn(docs))
    return hidden.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights, repeating documents of short ones."""
    return mixture.mix(docs, mix_levels(), MIX_WEIGHTS).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", hide_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
