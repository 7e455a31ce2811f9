"""The compare run: own catalog against every provider's current offers, in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions.hardware import aligned_gpu
from offerlens.functions.text import blank_to_null, strip
from offerlens.operators import history, matching
from offerlens.plans import position
from offerlens.session import checkpoint_root
from offerlens.sources import tables

DEFAULT_AS_OF = "2024-12-15"


def corrected_offer_gpus(offers: DataFrame) -> DataFrame:
    """Offer GPU names read as the corrected ingest reads them ."""
    return offers.withColumn("gpu", blank_to_null(aligned_gpu(F.upper(strip(F.col("gpu"))))))


def found_matches(own_cpu: DataFrame, own_gpu: DataFrame, offers: DataFrame, analogs: DataFrame,
                  cpu_mode: str = "reference") -> matching.Found:
    """What both matchers find."""
    return matching.union_matches(matching.cpu_found(own_cpu, offers, cpu_mode), matching.gpu_found(own_gpu, offers, analogs))


def found_pairs(own_cpu: DataFrame, own_gpu: DataFrame, offers: DataFrame, analogs: DataFrame,
                cpu_mode: str = "reference") -> DataFrame:
    """Pairs of both matchers, one row per pair with the larger flag and the provider."""
    return found_matches(own_cpu, own_gpu, offers, analogs, cpu_mode).pairs()


def compare_catalogs(own_cpu: DataFrame, own_gpu: DataFrame, configs: DataFrame, prices: DataFrame,
                     stored: DataFrame, analogs: DataFrame, as_of=DEFAULT_AS_OF,
                     mode: str = "reference") -> DataFrame:
    """New pairs of the run: found pairs minus stored ones, by the mode's rule."""
    offers = history.current_offers(configs, prices, as_of)
    found = found_matches(own_cpu, own_gpu, offers, analogs, mode)
    return matching.new_matches(found, stored, mode)


def run_compare(spark: SparkSession, own_cpu: DataFrame, own_gpu: DataFrame, store: str, analogs: DataFrame,
                as_of=DEFAULT_AS_OF, mode: str = "reference") -> int:
    """Compute the new pairs against a store and append them to its match table.

    The pairs come from names and offers in the checkpoint folder, not from the table that grows.
    """
    checkpoint_root(spark)
    new = compare_catalogs(own_cpu, own_gpu, tables.read_configs(spark, store), tables.read_prices(spark, store),
                           tables.read_matches(spark, store), analogs, as_of, mode)
    n = new.count()
    if n:
        tables.append_table(new.select(*[f.name for f in schemas.MATCH_SCHEMA.fields]), store, schemas.MATCHES)
    return n


def unmatched_own_configs(own: DataFrame, offers: DataFrame, providers: DataFrame, analogs: DataFrame) -> DataFrame:
    """Own products that found no pair at a provider, per provider."""
    hit = position.matched_products(own, offers, analogs).select(F.col("uuid").alias("own_uuid"), "provider")
    everyone = matching.with_each_provider(
        own.select(F.col("uuid").alias("own_uuid"), F.col("id_config").alias("company_conf_id"),
                   (F.col("gpu_count") > 0).alias("has_gpu")), providers)
    return everyone.join(hit, ["own_uuid", "provider"], "left_anti").select(
        "own_uuid", "company_conf_id", "provider", "has_gpu")
