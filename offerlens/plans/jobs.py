"""One runner per query: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``feed_pages``, ``own_servers``,
``own_states``, ``offer_configs``, ``offer_prices``, ``pair_matches``,
``gpu_analogs``, ``plan_pages``).  Runners never change these tables; those that write
the store anew take a target folder, by default a new one beside the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.operators import catalog, feeds, history, matching, nearest, plan_feed, price_levels, trends, value
from offerlens.operators import listing_changes as changes
from offerlens.plans import compare, ingest, load, position, refresh, repair
from offerlens.session import new_folder, tune_session, written_once
from offerlens.sources import html_cards, pages as pages_src, tables

AS_OF = compare.DEFAULT_AS_OF
OFFER_OUT = ["page_id", "pos"] + schemas.OFFER_COLUMNS


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(tune_session(spark), data_dir, name)


def _pages(spark, data_dir):
    return pages_src.read_feed_pages(tune_session(spark), tables.table_path(data_dir, "feed_pages"))


def _configs(spark, data_dir):
    return tables.read_configs(tune_session(spark), data_dir)


def _prices(spark, data_dir):
    return tables.read_prices(tune_session(spark), data_dir)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing pages of a table folder."""
    return _pages(spark, data_dir)


def read_own_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared own catalog (active, non-lab products) of a table folder."""
    return _own(spark, data_dir)


def read_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analogs(spark, data_dir)


def _own(spark, data_dir, cpu_rule="own", gpu_mode="reference"):
    return catalog.prepare_own_catalog(_t(spark, data_dir, "own_servers"), _t(spark, data_dir, "own_states"),
                                       cpu_rule, gpu_mode)


def _current(spark, data_dir, as_of=AS_OF):
    return history.current_offers(_configs(spark, data_dir), _prices(spark, data_dir), as_of)


def _analogs(spark, data_dir):
    return _t(spark, data_dir, "gpu_analogs")


def _both_sides(spark, data_dir, as_of=AS_OF):
    """The own catalog and the current offers, read once for jobs that use both in many places."""
    return written_once(_own(spark, data_dir)), written_once(_current(spark, data_dir, as_of))


# --- sources and validation --------------------------------------------------

def validate_envelopes(spark, data_dir):
    return pages_src.validate_envelopes(_pages(spark, data_dir))


def explode_json_feed(spark, data_dir):
    return pages_src.explode_json_feed(_pages(spark, data_dir))


def extract_html_cards(spark, data_dir):
    return html_cards.extract_html_cards(_pages(spark, data_dir)).drop("provider", "dialect", "fetched_at")


def validate_records(spark, data_dir):
    recs = feeds.json_records(_pages(spark, data_dir))
    return recs.select("page_id", F.col("pos").cast("int").alias("pos"), "dialect",
                       (F.size("errors") == 0).alias("valid"), "errors")


def latest_listing_pages(spark, data_dir):
    return pages_src.latest_listing_pages(_pages(spark, data_dir))


# --- per-field normalization -------------------------------------------------

def _fields(spark, data_dir, dialects=("flat", "base", "sale", "html")):
    return feeds.parsed_fields(_pages(spark, data_dir), "reference", dialects)


def clean_cpu_names(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", "dialect", "cpu_name",
                                           F.col("cpu_count").cast("int").alias("cpu_count"))


def split_cpu_models(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", "cpu_model_1", "cpu_model_2", "cpu_gen",
                                           F.coalesce("model_ok", F.lit(False)).alias("ok"))


def _sizes():
    return [F.col(c).try_cast("int").alias(c) for c in ("hdd_size", "ssd_size", "nvme_size")]


def disks_from_spaced_text(spark, data_dir):
    return _fields(spark, data_dir, ("flat",)).select("page_id", "pos", *_sizes(), "gpu_text",
                                                      F.col("disk_ok").alias("ok"))


def disks_from_compact_text(spark, data_dir):
    return _fields(spark, data_dir, ("base",)).select("page_id", "pos", *_sizes(), F.col("disk_ok").alias("ok"))


def disks_from_items(spark, data_dir):
    return _fields(spark, data_dir, ("sale",)).select("page_id", "pos", *_sizes())


def disks_from_markup(spark, data_dir):
    return _fields(spark, data_dir, ("html",)).select("page_id", "pos", *_sizes())


def normalize_gpus(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", "gpu", F.col("gpu_count").cast("int").alias("gpu_count"))


def normalize_ram(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", F.col("ram").cast("int").alias("ram"), "ram_type")


def normalize_cores_frequency(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", F.col("cores").cast("int").alias("cores"),
                                           F.col("frequency").cast("double").alias("frequency"))


def normalize_prices(spark, data_dir):
    return _fields(spark, data_dir).select("page_id", "pos", F.col("price").cast("double").alias("price"),
                                           "datacenter")


# --- offers ------------------------------------------------------------------

def _offers(spark, data_dir, dialects, mode="reference"):
    return feeds.normalized_offers(_pages(spark, data_dir), mode, dialects).select(*OFFER_OUT)


def normalize_flat_feed(spark, data_dir):
    return _offers(spark, data_dir, ("flat",))


def normalize_base_feed(spark, data_dir):
    return _offers(spark, data_dir, ("base",))


def normalize_sale_feed(spark, data_dir):
    return _offers(spark, data_dir, ("sale",))


def normalize_html_feed(spark, data_dir):
    return _offers(spark, data_dir, ("html",))


def conform_schema(spark, data_dir):
    return _offers(spark, data_dir, ("flat", "base", "sale", "html"))


def ingest_offers(spark, data_dir):
    return ingest.ingest_offers(_pages(spark, data_dir)).select(*OFFER_OUT)


def ingest_offers_corrected(spark, data_dir):
    return ingest.ingest_offers(_pages(spark, data_dir), "corrected").select(*OFFER_OUT)


def ingest_rejects(spark, data_dir):
    return ingest.ingest_rejects(_pages(spark, data_dir))


def strict_ingest(spark, data_dir):
    return ingest.strict_ingest(_pages(spark, data_dir))


def _outcomes(spark, data_dir):
    return written_once(feeds.page_outcomes(_pages(spark, data_dir)))


def listing_changes(spark, data_dir):
    return changes.listing_changes(_outcomes(spark, data_dir))


def listing_lifetimes(spark, data_dir):
    """When each competitor configuration was on offer, gaps included."""
    return changes.listing_lifetimes(_outcomes(spark, data_dir))


def new_provider_feed(spark, data_dir):
    return plan_feed.normalize_plan_feed(_t(spark, data_dir, "plan_pages"))


def stamp_offers(spark, data_dir):
    return ingest.ingest_offers(_pages(spark, data_dir)).select("page_id", "pos", "id_config", "provider", "date")


def union_pages(spark, data_dir):
    return feeds.union_pages(_pages(spark, data_dir)).select("page_id", "pos", "dialect", *schemas.OFFER_COLUMNS)


# --- stored tables and the incremental load ----------------------------------

def _ingested(spark, data_dir):
    return ingest.ingest_offers(_pages(spark, data_dir))


def resolve_config_ids(spark, data_dir):
    return load.resolve_config_ids(_ingested(spark, data_dir), _configs(spark, data_dir)).select(
        "page_id", "pos", "stored_id")


def new_configs(spark, data_dir):
    return load.new_configs(_ingested(spark, data_dir), _configs(spark, data_dir))


def price_facts(spark, data_dir):
    return load.price_facts(_ingested(spark, data_dir), _configs(spark, data_dir)).select(
        "page_id", "pos", "id_config", "price", "date", "is_new")


def load_offers(spark, data_dir):
    return load.load_offers(_ingested(spark, data_dir), _configs(spark, data_dir), _prices(spark, data_dir))


def recent_offers(spark, data_dir):
    return history.recent_offers(_configs(spark, data_dir), _prices(spark, data_dir), AS_OF)


def current_offers(spark, data_dir):
    return _current(spark, data_dir)


def latest_offer(spark, data_dir):
    return history.latest_offer(_prices(spark, data_dir))


def dedupe_price_history(spark, data_dir, target=None):
    return repair.compact_prices(spark, data_dir, target or new_folder(spark, "prices"))


def repair_store(spark, data_dir, target=None):
    return repair.repair_store(spark, data_dir, target or new_folder(spark, "store"))


def price_changes(spark, data_dir):
    return trends.price_changes(_prices(spark, data_dir))


def price_change_points(spark, data_dir):
    """When a configuration's price moved to a new level for good, short promotions aside."""
    return price_levels.price_change_points(_prices(spark, data_dir))


def provider_price_index(spark, data_dir):
    return trends.provider_price_index(_configs(spark, data_dir), _prices(spark, data_dir))


def cheapest_provider_over_time(spark, data_dir, as_of=AS_OF):
    """For each server specification, which competitor was the cheapest, and over which days."""
    return trends.cheapest_provider_over_time(_configs(spark, data_dir), _prices(spark, data_dir), as_of)


def offer_frontier(spark, data_dir, as_of=AS_OF):
    """Current offers that no comparable offer beats on price and hardware at once."""
    return value.offer_frontier(_current(spark, data_dir, as_of))


def hedonic_price_gap(spark, data_dir, as_of=AS_OF):
    """Current offers priced above or below what their hardware suggests."""
    return value.hedonic_price_gap(_current(spark, data_dir, as_of))


def orphan_prices(spark, data_dir):
    return history.orphan_prices(_prices(spark, data_dir), _configs(spark, data_dir))


def duplicate_config_keys(spark, data_dir):
    return history.duplicate_config_keys(_configs(spark, data_dir))


# --- own catalog ---------------------------------------------------------------

def active_catalog(spark, data_dir):
    return catalog.active_catalog(_t(spark, data_dir, "own_servers"), _t(spark, data_dir, "own_states"))


def drop_lab_configs(spark, data_dir):
    return catalog.drop_lab_configs(_t(spark, data_dir, "own_servers"))


def normalize_own_catalog(spark, data_dir):
    return catalog.normalize_own_catalog(_t(spark, data_dir, "own_servers"))


def own_catalog_rejects(spark, data_dir):
    return catalog.own_catalog_rejects(_t(spark, data_dir, "own_servers"))


def prepare_own_catalog(spark, data_dir):
    return _own(spark, data_dir)


def split_by_gpu(spark, data_dir):
    offers = _configs(spark, data_dir).select(F.lit("offer").alias("side"), F.col("id_config").alias("id"),
                                              (F.col("gpu_count") != 0).alias("has_gpu"))
    own = catalog.normalize_own_catalog(_t(spark, data_dir, "own_servers")).select(
        F.lit("own").alias("side"), F.col("uuid").alias("id"), (F.col("gpu_count") != 0).alias("has_gpu"))
    return offers.unionByName(own)


# --- CPU matching stages -----------------------------------------------------

def _cpu_stage(spark, data_dir, stage, extra=(), mode="reference"):
    cpu_rule = "offer" if mode == "corrected" else "own"
    o, r = matching.cpu_sides(_own(spark, data_dir, cpu_rule), _current(spark, data_dir))
    own_ids, offer_ids = ["uuid", "company_conf_id"], ["competitor_conf_id"]
    stages = matching.cpu_stages(matching.each_own(o, ids=own_ids), matching.each_offer(r, ids=offer_ids), mode,
                                 own_ids + offer_ids)
    return stages[stage].select(F.col("uuid").alias("own_uuid"), *own_ids[1:], *offer_ids, "provider", *extra)


def resolve_ram_type(spark, data_dir):
    o, r = matching.cpu_sides(_own(spark, data_dir), _current(spark, data_dir))
    resolved = matching.resolve_ram_type(matching.own_specs(o), matching.offer_specs(r))
    return resolved.join(o.select("uuid", "own_key"), "own_key").select(
        F.col("uuid").alias("own_uuid"), "provider", "match_ram_type")


def block_candidates(spark, data_dir):
    return _cpu_stage(spark, data_dir, "block").select("own_uuid", "company_conf_id", "competitor_conf_id",
                                                       "provider")


def prefer_exact(spark, data_dir):
    return _cpu_stage(spark, data_dir, "exact", ["total_match"]).select(
        "own_uuid", "competitor_conf_id", "provider", F.col("total_match").cast("int"))


def _pairs(df):
    return df.select("own_uuid", "competitor_conf_id", "provider")


def filter_generation(spark, data_dir):
    return _pairs(_cpu_stage(spark, data_dir, "generation"))


def filter_ram_band(spark, data_dir):
    return _pairs(_cpu_stage(spark, data_dir, "ram_band"))


def nearest_ram(spark, data_dir):
    return _cpu_stage(spark, data_dir, "nearest_ram", ["ram_diff"]).select(
        "own_uuid", "competitor_conf_id", "provider", F.col("ram_diff").cast("int"))


def filter_disk_presence(spark, data_dir):
    return _pairs(_cpu_stage(spark, data_dir, "disk_presence"))


def nearest_disks(spark, data_dir):
    return _pairs(_cpu_stage(spark, data_dir, "nearest_disks"))


def prefer_frequency(spark, data_dir):
    return _cpu_stage(spark, data_dir, "frequency", ["total_match"]).select(
        "own_uuid", "competitor_conf_id", "provider", F.col("total_match").cast("int"))


def match_cpu_configs(spark, data_dir):
    return matching.match_cpu_configs(_own(spark, data_dir), _current(spark, data_dir))


def match_cpu_configs_corrected(spark, data_dir):
    return matching.match_cpu_configs(_own(spark, data_dir, "offer"), _current(spark, data_dir), "corrected")


# --- GPU matching stages -----------------------------------------------------

def _gpu_stage(spark, data_dir, stage, gpu_mode="reference"):
    offers = _current(spark, data_dir)
    if gpu_mode == "corrected":
        offers = compare.corrected_offer_gpus(offers)
    o, r = matching.gpu_sides(_own(spark, data_dir, gpu_mode=gpu_mode), offers)
    stages = matching.gpu_stages(matching.own_specs(o, matching.GPU_SPEC), matching.offer_specs(r, matching.GPU_SPEC),
                                 _analogs(spark, data_dir))
    return matching.expand(stages[stage], o, r, ["same_count", "total_match"] if stage == "matched" else ["same_count"])


def gpu_same_model(spark, data_dir):
    return _gpu_stage(spark, data_dir, "same_model").select("own_uuid", "competitor_conf_id", "provider", "same_count")


def gpu_analog_candidates(spark, data_dir):
    return _gpu_stage(spark, data_dir, "analogs").select("own_uuid", "competitor_conf_id", "provider", "same_count")


def prefer_gpu_count(spark, data_dir):
    return _gpu_stage(spark, data_dir, "matched").select("own_uuid", "competitor_conf_id", "provider",
                                                         F.col("total_match").cast("int"))


def match_gpu_configs(spark, data_dir):
    return matching.match_gpu_configs(_own(spark, data_dir), _current(spark, data_dir), _analogs(spark, data_dir))


def match_gpu_configs_corrected(spark, data_dir):
    offers = compare.corrected_offer_gpus(_current(spark, data_dir))
    return matching.match_gpu_configs(_own(spark, data_dir, gpu_mode="corrected"), offers, _analogs(spark, data_dir))


# --- assembling, storing and the whole compare run ---------------------------

def _found(spark, data_dir):
    own, offers = _both_sides(spark, data_dir)
    return compare.found_matches(own, own, offers, _analogs(spark, data_dir))


def union_matches(spark, data_dir):
    return _found(spark, data_dir).pairs()


def new_matches(spark, data_dir):
    return matching.new_matches(_found(spark, data_dir), tables.read_matches(spark, data_dir), "reference")


def new_matches_corrected(spark, data_dir):
    return matching.new_matches(_found(spark, data_dir), tables.read_matches(spark, data_dir), "corrected")


def compare_catalogs(spark, data_dir):
    own = _own(spark, data_dir)
    return compare.compare_catalogs(own, own, _configs(spark, data_dir), _prices(spark, data_dir),
                                    tables.read_matches(spark, data_dir), _analogs(spark, data_dir), AS_OF)


def compare_catalogs_corrected(spark, data_dir):
    return compare.compare_catalogs(_own(spark, data_dir, "offer"), _own(spark, data_dir), _configs(spark, data_dir),
                                    _prices(spark, data_dir), tables.read_matches(spark, data_dir),
                                    _analogs(spark, data_dir), AS_OF, "corrected")


def refresh_matches(spark, data_dir, as_of=AS_OF, target=None):
    """Write the stored matches anew as they are found now, and tell which pairs are new, stale, kept or changed."""
    own, offers = _both_sides(spark, data_dir, as_of)
    found = compare.found_matches(own, own, offers, _analogs(spark, data_dir))
    return refresh.refresh_matches(found, tables.read_matches(spark, data_dir), target or new_folder(spark, "matches"))


def unmatched_own_configs(spark, data_dir, as_of=AS_OF):
    own, offers = _both_sides(spark, data_dir, as_of)
    return compare.unmatched_own_configs(own, offers, _configs(spark, data_dir).select("provider"), _analogs(spark, data_dir))


def closest_offers_by_distance(spark, data_dir, as_of=AS_OF, k=5):
    """For own products without any match at a provider, that provider's ``k`` offers nearest in hardware."""
    own, offers = _both_sides(spark, data_dir, as_of)
    providers = _configs(spark, data_dir).select("provider")
    unmatched = written_once(compare.unmatched_own_configs(own, offers, providers, _analogs(spark, data_dir)))
    return nearest.closest_offers(unmatched, own, offers, k)


def own_price_position(spark, data_dir):
    own, offers = _both_sides(spark, data_dir)
    return position.own_price_position(own, offers, _analogs(spark, data_dir))


def provider_coverage(spark, data_dir):
    own, offers = _both_sides(spark, data_dir)
    return position.provider_coverage(own, offers, _configs(spark, data_dir).select("provider"), _analogs(spark, data_dir))
