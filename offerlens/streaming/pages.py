"""Listing pages as a stream: the latest page per slot and the continuous ingest.

Pages land as Parquet files in a folder; the stream reads them in arrival
order.  Both jobs key their work by values in the data (the page slot, the
natural key of a configuration), never by arrival time, so a page that lands
days after it was fetched is handled exactly like one that lands at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens import schemas
from offerlens.operators import feeds
from offerlens.plans import ingest, load
from offerlens.session import tune_session, written_once
from offerlens.sources import tables
from offerlens.sources.pages import PAGE_COLUMNS, clean_provider

PAGE_SCHEMA = ("page_id bigint, provider string, dialect string, region string, page_no int, "
               "fetched_at timestamp, received_at timestamp, http_status int, body string")
SLOT = ["provider", "dialect", "region", "page_no"]


def page_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Pages landing in ``landing`` as a stream, oldest files first."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*PAGE_COLUMNS)


# --- latest page per slot ------------------------------------------------------

def latest_pages_per_slot(pages: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest successful fetch of every page slot.

    The state holds one row per slot (provider, dialect, region, page no.),
    which does not grow with the number of pages, so no watermark is needed
    and no page is ever dropped as late: a late page replaces the stored one
    only if it was fetched later (the larger page id on equal times).
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    best = (ok.groupBy(clean_provider(F.col("provider")).alias("provider"), "dialect", "region", "page_no")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("best")))
    return best.select(*SLOT, F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at"))


def start_latest_pages(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest page per slot under ``output``.

    Complete mode emits the whole (small) slot table each micro-batch; it is
    written to ``output/batch_id=N``, so a batch replayed after a restart
    overwrites its own folder and never adds rows.  ``read_latest_pages``
    reads the newest batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (latest_pages_per_slot(page_stream(spark, landing, files_per_batch)).writeStream
              .outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_pages(spark: SparkSession, output: str) -> DataFrame:
    """The slot table written by the newest micro-batch; those of earlier batches are not read."""
    written = spark.read.parquet(output)
    newest = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == newest).select(*SLOT, "page_id", "fetched_at")


# --- continuous ingest ---------------------------------------------------------

def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed; a stopped one leaves files without the success mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def ingest_batch(outcomes: DataFrame, batch_id: int, store: str, log: str) -> None:
    """Bring what became of one micro-batch of pages into the store, safely repeatable.

    The batch's rows are first computed against the store and written to a
    per-batch log (new configs, rejects, then the price rows, whose presence
    marks the log complete).  Only then are they appended to the store.  A batch
    replayed after a stop finds its log and re-applies it minus what the store
    already holds, so nothing is lost or repeated; a key
    first seen in two batches gets one config, because the second batch finds
    it stored.
    """
    spark = outcomes.sparkSession
    where = f"{log}/batch_id={batch_id}"
    replayed = _complete(spark, f"{where}/prices")
    if not replayed:
        outcomes = written_once(outcomes)
        offers = feeds.readable_offers(outcomes)
        facts = written_once(load.price_facts(offers, tables.read_configs(spark, store)))
        fresh = facts.where("is_new").dropDuplicates(["id_config"]).select(*schemas.CONFIG_COLUMNS)
        fresh.write.mode("overwrite").parquet(f"{where}/configs")
        ingest.refused_rows(outcomes).write.mode("overwrite").parquet(f"{where}/rejects")
        rows = load.new_prices(facts, tables.read_prices(spark, store)).select("id_config", "price", "date")
        rows.write.mode("overwrite").parquet(f"{where}/prices")
    apply_log(spark, where, store, replayed)


def apply_log(spark: SparkSession, where: str, store: str, replayed: bool = True) -> None:
    """Append a batch log's configs, then its prices; of a replayed log, only the rows not stored yet."""
    configs, prices = spark.read.parquet(f"{where}/configs"), spark.read.parquet(f"{where}/prices")
    if replayed:
        configs = written_once(configs.join(tables.read_configs(spark, store).select("id_config"), "id_config", "left_anti"))
        days = prices.select("date").distinct()
        stored = tables.read_prices(spark, store).join(days, "date", "left_semi")
        cond = ((prices["id_config"] == stored["id_config"]) & prices["price"].eqNullSafe(stored["price"])
                & (prices["date"] == stored["date"]))
        prices = written_once(prices.join(stored, cond, "left_anti"))
    if not configs.isEmpty():
        tables.append_table(configs.select(*schemas.CONFIG_COLUMNS), store, schemas.CONFIGS)
    if not prices.isEmpty():
        tables.append_table(prices, store, schemas.PRICES)


def start_ingest(spark: SparkSession, landing: str, store: str, log: str, checkpoint: str,
                 files_per_batch: int | None = None, mode: str = "reference",
                 available_now: bool = True) -> StreamingQuery:
    """Ingest landing pages into ``store`` micro-batch by micro-batch.

    The pages are parsed by the stream itself, whose long plan is built once and not for every micro-batch.
    """
    writer = (feeds.page_outcomes(page_stream(tune_session(spark), landing, files_per_batch), mode).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, store, log)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_prices(spark: SparkSession, log: str) -> DataFrame:
    """All price rows the stream appended, with ``is_new`` for configs it created."""
    prices = spark.read.parquet(f"{log}/*/prices")
    created = spark.read.parquet(f"{log}/*/configs").select("id_config").distinct().withColumn("is_new", F.lit(True))
    return (prices.join(created, "id_config", "left")
            .select("id_config", "price", "date", F.coalesce("is_new", F.lit(False)).alias("is_new")))


def read_ingest_rejects(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.parquet(f"{log}/*/rejects")
