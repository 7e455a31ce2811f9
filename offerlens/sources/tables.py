"""Stored tables: a folder holding one Parquet table per name.

``offer_configs`` and ``pair_matches`` are plain appends; ``offer_prices`` is
partitioned by ``date`` when this library writes it, so the 30-day look-back of
the compare job prunes whole partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerlens import schemas

PARTITIONS = {schemas.PRICES: ["date"]}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table; selecting columns keeps the scan pruned."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def append_table(df: DataFrame, root: str, name: str) -> None:
    """Append rows to a stored table (one job, committed atomically by Spark).

    A table keeps the layout it has: partition folders beside plain files would hide
    the plain ones from every later read.
    """
    writer = df.write.mode("append")
    parts = PARTITIONS.get(name)
    if parts and is_partitioned(df.sparkSession, root, name, parts[0]):
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(root, name))


def is_partitioned(spark: SparkSession, root: str, name: str, part: str) -> bool:
    """Whether a stored table lies in folders by ``part``; true for a table without any row yet."""
    try:
        first = spark.read.parquet(table_path(root, name)).select("_metadata.file_path").first()
    except AnalysisException:
        return True
    return first is None or f"/{part}=" in first.file_path


def copy_table(spark: SparkSession, src_root: str, dst_root: str, name: str) -> None:
    """Write a stored table into another store, in this library's layout: a file per day, not one per day and task."""
    df = read_table(spark, src_root, name)
    parts = PARTITIONS.get(name)
    writer = (df.repartition(*parts) if parts else df).write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(dst_root, name))


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price history with its columns in their stored order."""
    return read_table(spark, root, schemas.PRICES).select("id_config", "price", "date")


def read_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.CONFIGS).select(*schemas.CONFIG_COLUMNS)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.MATCHES).select("company_conf_id", "competitor_conf_id", "total_match")
