"""Price history: look-back windows, the latest observation per config and data checks.

Every "latest row per key" here is a grouped ``max`` over a struct sort key
instead of a window: the aggregation is partial on the map side, so a config
holding a large share of all price rows is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions.keys import config_id

LOOKBACK_DAYS = 30

# SQL statements of the history jobs over the tables offer_configs and
# offer_prices, with the look-back ending on 2024-12-15.
RECENT_OFFERS_SQL = """
SELECT c.id_config, c.provider, c.cpu_model_1, c.cpu_model_2, c.cpu_gen, c.cpu_count, c.gpu, c.gpu_count,
       c.cores, c.frequency, c.ram, c.ram_type, c.hdd_size, c.ssd_size, c.nvme_size, c.datacenter, p.price, p.date
FROM offer_prices p JOIN offer_configs c ON p.id_config = c.id_config
WHERE p.date BETWEEN DATE '2024-12-15' - INTERVAL 30 DAY AND DATE '2024-12-15'
"""

CURRENT_OFFERS_SQL = """
WITH ranked AS (
  SELECT id_config, price, date,
         row_number() OVER (PARTITION BY id_config ORDER BY date DESC, price ASC NULLS LAST) AS rn
  FROM offer_prices
  WHERE date BETWEEN DATE '2024-12-15' - INTERVAL 30 DAY AND DATE '2024-12-15')
SELECT c.id_config, c.cpu_model_1, cpu_model_2, cpu_gen, cpu_count, gpu, gpu_count, cores, frequency, ram, ram_type, hdd_size, ssd_size, nvme_size, datacenter, provider, r.price, r.date
FROM offer_configs c JOIN ranked r ON c.id_config = r.id_config
WHERE r.rn = 1
"""

LATEST_OFFER_SQL = """
WITH ranked AS (
  SELECT id_config, date, price,
         row_number() OVER (PARTITION BY id_config ORDER BY date DESC, price ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id_config) AS n_obs
  FROM offer_prices)
SELECT id_config, date, price, n_obs FROM ranked WHERE rn = 1
"""

DISTINCT_PRICE_ROWS_SQL = """
SELECT id_config, price, date, count(*) AS copies FROM offer_prices GROUP BY id_config, price, date
"""

ORPHAN_PRICES_SQL = """
SELECT id_config, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM offer_prices
WHERE id_config NOT IN (SELECT id_config FROM offer_configs)
GROUP BY id_config
"""

DUPLICATE_CONFIG_KEYS_SQL = """
WITH keyed AS (
  SELECT id_config, min(id_config) OVER k AS keep_id, count(*) OVER k AS n_ids
  FROM offer_configs
  WINDOW k AS (PARTITION BY cpu_model_1, cpu_model_2, cpu_gen, cpu_count, gpu, gpu_count, cores, frequency, ram, ram_type, hdd_size, ssd_size, nvme_size, datacenter, provider))
SELECT id_config, keep_id, n_ids FROM keyed WHERE n_ids > 1
"""
CONFIG_OUTPUT = ["id_config", "provider"] + [c for c in schemas.KEY_COLUMNS if c != "provider"]


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def in_lookback(prices: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Price rows dated from ``as_of - days`` to ``as_of``, both ends included.

    The bounds are literals, so the predicate reaches the Parquet scan and
    prunes date partitions of a partitioned price table.
    """
    end = _as_date(as_of)
    return prices.where(F.col("date").between(F.date_sub(end, days), end))


def is_price(price: Column) -> Column:
    """Whether a price is positive and finite."""
    return (price > 0) & (price < float("inf"))


def latest_key(date: Column, price: Column) -> Column:
    """Sort key whose maximum is the latest row, then non-NULL, then lowest price (NaN is above all others)."""
    return F.struct(date.alias("d"), price.isNotNull().alias("known"), (~F.isnan(price)).alias("real"),
                    (-price).alias("neg_price"))


def recent_offers(configs: DataFrame, prices: DataFrame, as_of, provider: str | None = None,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every price observation of the look-back joined to its stored configuration."""
    cfg = configs.select(*schemas.CONFIG_COLUMNS)
    if provider is not None:
        cfg = cfg.where(F.col("provider") == provider)
    joined = in_lookback(prices, as_of, days).join(cfg, "id_config")
    return joined.select(*CONFIG_OUTPUT, "price", "date")


def current_offers(configs: DataFrame, prices: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each stored config with its latest price of the look-back (as-of lookup).

    Prices are reduced to one row per config before the join, so the join
    sees at most one row per config whatever the history length.
    """
    latest = (in_lookback(prices, as_of, days)
              .groupBy("id_config")
              .agg(F.max(latest_key(F.col("date"), F.col("price"))).alias("k")))
    latest = latest.select("id_config", (-F.col("k.neg_price")).alias("price"), F.col("k.d").alias("date"))
    return configs.select(*schemas.CONFIG_COLUMNS).join(latest, "id_config").select(*schemas.OFFER_COLUMNS)


def latest_offer(prices: DataFrame) -> DataFrame:
    """Latest date and its price for every config id in the history, with the row count."""
    agg = prices.groupBy("id_config").agg(F.max(latest_key(F.col("date"), F.col("price"))).alias("k"),
                                          F.count(F.lit(1)).alias("n_obs"))
    return agg.select("id_config", F.col("k.d").alias("date"), (-F.col("k.neg_price")).alias("price"), "n_obs")


def dedupe_price_history(prices: DataFrame) -> DataFrame:
    """One row per distinct (id_config, price, date); ``copies`` counts the rows it stands for."""
    return prices.groupBy("id_config", "price", "date").agg(F.count(F.lit(1)).alias("copies"))


def orphan_prices(prices: DataFrame, configs: DataFrame) -> DataFrame:
    """Config ids in the price history that are not stored, with row count and date range."""
    per_id = prices.groupBy("id_config").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.min("date").alias("first_date"),
                                             F.max("date").alias("last_date"))
    return per_id.join(configs.select("id_config"), "id_config", "left_anti")


def duplicate_config_keys(configs: DataFrame) -> DataFrame:
    """Stored ids whose natural key is stored under more than one id, with the id to keep.

    Keys are compared through their hash (NULLs equal, frequency exact); the
    per-key aggregate is partial on the map side, so a key stored under very
    many ids is reduced before the shuffle, and only keys with two or more ids
    are joined back to their ids.
    """
    keyed = configs.select("id_config", config_id().alias("key_id"))
    shared = (keyed.groupBy("key_id")
              .agg(F.min("id_config").alias("keep_id"), F.count(F.lit(1)).alias("n_ids"))
              .where(F.col("n_ids") > 1))
    return keyed.join(shared, "key_id").select("id_config", "keep_id", "n_ids")
