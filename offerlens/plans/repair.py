"""Write stored tables anew without what random ids and repeated runs left in them.

Every function writes a new store folder and leaves the given tables as they are, so a
run that stops part-way loses nothing: callers switch to the new folder once it returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.operators import history
from offerlens.sources import tables

# Price rows with the number of old rows that each one stands for, kept beside the new history.
PRICE_COPIES = "offer_price_copies"

# The repaired price history, in SQL over offer_configs and offer_prices.
REPAIRED_PRICES_SQL = """
WITH kept AS (
  SELECT id_config, min(id_config) OVER (PARTITION BY cpu_model_1, cpu_model_2, cpu_gen, cpu_count, gpu, gpu_count,
    cores, frequency, ram, ram_type, hdd_size, ssd_size, nvme_size, datacenter, provider) AS keep_id
  FROM offer_configs)
SELECT coalesce(k.keep_id, p.id_config) AS id_config, p.price, p.date, count(*) AS copies
FROM offer_prices p LEFT JOIN kept k ON p.id_config = k.id_config
GROUP BY 1, 2, 3
"""


def replaced_ids(configs: DataFrame) -> DataFrame:
    """Stored ids that give way to the lowest id of the same natural key."""
    return (history.duplicate_config_keys(configs).where(F.col("id_config") != F.col("keep_id"))
            .select(F.col("id_config").alias("old_id"), "keep_id"))


def with_kept_ids(rows: DataFrame, replaced: DataFrame, column: str) -> DataFrame:
    """Change the ids in ``column`` to the kept ones; ids without a stored configuration stay."""
    joined = rows.join(replaced, rows[column] == replaced["old_id"], "left")
    return joined.withColumn(column, F.coalesce("keep_id", column)).drop("old_id", "keep_id")


def repaired_prices(prices: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per kept id, price and date; repeats are merged before the join and again after it."""
    merged = with_kept_ids(history.dedupe_price_history(prices), replaced, "id_config")
    return merged.groupBy("id_config", "price", "date").agg(F.sum("copies").alias("copies"))


def repaired_matches(matches: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per company and competitor id, with the larger flag."""
    distinct = matches.groupBy("company_conf_id", "competitor_conf_id").agg(F.max("total_match").alias("total_match"))
    return (with_kept_ids(distinct, replaced, "competitor_conf_id")
            .groupBy("company_conf_id", "competitor_conf_id").agg(F.max("total_match").alias("total_match")))


def write_prices(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Write a price history without repeats to ``target`` and return it with its ``copies``."""
    path = tables.table_path(target, PRICE_COPIES)
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    # Ranges over date and id give each task few dates, and split a date too large for one task.
    (written.select("id_config", "price", "date").repartitionByRange("date", "id_config")
     .write.partitionBy("date").parquet(tables.table_path(target, schemas.PRICES)))
    return written


def compact_prices(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Write the price history of ``store`` to ``target`` without exact repeats."""
    return write_prices(spark, history.dedupe_price_history(tables.read_prices(spark, store)), target)


def repair_store(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Write all three stored tables to ``target``: one id per natural key, and no repeats.

    Returns the new price history with the number of old rows behind each row.  Repairing
    ``target`` again changes nothing.
    """
    configs = tables.read_configs(spark, store)
    replaced = replaced_ids(configs)
    (configs.join(replaced, configs["id_config"] == replaced["old_id"], "left_anti")
     .write.parquet(tables.table_path(target, schemas.CONFIGS)))
    repaired_matches(tables.read_matches(spark, store), replaced).write.parquet(
        tables.table_path(target, schemas.MATCHES))
    return write_prices(spark, repaired_prices(tables.read_prices(spark, store), replaced), target)
