"""Alerts while competitor prices stream in: a matched offer falls below the price of an own product.

Each micro-batch writes the lowest price that it has of every matched offer and day to a
folder of its own; a batch replayed after a restart overwrites it.  The alerts are read from
the lowest prices of all batches, so a late price corrects what was said before, and the
stream holds no state in memory, however long the price history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators.history import is_price

PRICE_SCHEMA = "id_config string, price double, date date"
DAY = "competitor_conf_id string, date date, price double"


def watched_products(own: DataFrame, matches: DataFrame) -> DataFrame:
    """Own products with a price, each with its stored matches."""
    pairs = matches.groupBy("company_conf_id", "competitor_conf_id").agg(F.max("total_match").cast("int").alias("total_match"))
    priced = own.where(F.abs("price") < float("inf")).select(
        F.col("uuid").alias("own_uuid"), F.col("id_config").alias("company_conf_id"), F.col("price").alias("own_price"))
    return priced.join(pairs, "company_conf_id")


def lowest_by_day(prices: DataFrame) -> DataFrame:
    return prices.groupBy("competitor_conf_id", "date").agg(F.min("price").alias("price"))


def matched_prices(prices: DataFrame, matches: DataFrame) -> DataFrame:
    """The real prices of matched offers."""
    matched = matches.select(F.col("competitor_conf_id").alias("id_config")).distinct()
    return prices.where(is_price(F.col("price"))).join(matched, "id_config", "left_semi").select(
        F.col("id_config").alias("competitor_conf_id"), "date", "price")


def start_alerts(spark: SparkSession, landing: str, matches: DataFrame, output: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow the prices that land in ``landing`` and write the lowest price of each day to ``output``."""
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        lowest_by_day(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (matched_prices(reader.parquet(landing), matches).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, output: str, own: DataFrame, matches: DataFrame) -> DataFrame:
    """All alerts as they stand after the newest micro-batch."""
    by_day = Window.partitionBy("competitor_conf_id").orderBy("date")
    days = lowest_by_day(spark.read.schema(DAY).parquet(output)).withColumn("previous_price", F.lag("price").over(by_day))
    below = (F.col("price") < F.col("own_price")) & F.coalesce(F.col("previous_price") >= F.col("own_price"), F.lit(True))
    return (days.join(watched_products(own, matches), "competitor_conf_id").where(below)
            .select("own_uuid", "competitor_conf_id", "date", "company_conf_id", "total_match", "own_price", "price", "previous_price"))
