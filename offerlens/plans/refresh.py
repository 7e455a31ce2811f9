"""Bring the stored matches up to date with what the matchers find now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.operators import matching
from offerlens.session import written_once
from offerlens.sources import tables

PAIR = matching.PAIR_IDS


def match_changes(found: matching.Found | DataFrame, stored: DataFrame) -> DataFrame:
    """Every pair that is found, stored or both, with its status: new, stale, kept or changed.

    Stored pairs are looked up among the found ones, so that new pairs are never shuffled.
    """
    found = matching.as_found(found)
    stored = written_once(stored.groupBy(*PAIR).agg(F.max("total_match").cast("int").alias("stored_match")))
    hits = written_once(matching.stored_among(found, stored))
    status = (F.when(F.col("total_match").isNull(), "stale").when(F.col("total_match") == F.col("stored_match"), "kept")
              .otherwise("changed"))
    known = stored.join(hits.select(*PAIR, "total_match"), PAIR, "left").withColumn("status", status)
    new = matching.without(found, hits).withColumns({"status": F.lit("new"), "stored_match": F.lit(None).cast("int")})
    columns = [*PAIR, "status", F.col("total_match").cast("int").alias("total_match"), "stored_match"]
    return new.select(*columns).unionByName(known.select(*columns))


def refresh_matches(found: matching.Found | DataFrame, stored: DataFrame, target: str) -> DataFrame:
    """Write the refreshed match table to the folder ``target`` and return what changed.

    The stored table stays as it is, so a stop part-way loses nothing: switch to
    ``target`` once this returned.
    """
    changes = match_changes(found, stored)
    changes.where(F.col("total_match").isNotNull()).select(*PAIR, "total_match").write.parquet(
        tables.table_path(target, schemas.MATCHES))
    return changes
