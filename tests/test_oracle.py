"""Table jobs compared with their SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from offerlens.operators import catalog, history, trends
from offerlens.plans import jobs, repair
from offerlens.sources import pages

CASES = [
    (jobs.active_catalog, catalog.ACTIVE_CATALOG_SQL),
    (jobs.drop_lab_configs, catalog.NON_LAB_PRODUCTS_SQL),
    (jobs.recent_offers, history.RECENT_OFFERS_SQL),
    (jobs.current_offers, history.CURRENT_OFFERS_SQL),
    (jobs.latest_offer, history.LATEST_OFFER_SQL),
    (jobs.dedupe_price_history, history.DISTINCT_PRICE_ROWS_SQL),
    (jobs.orphan_prices, history.ORPHAN_PRICES_SQL),
    (jobs.duplicate_config_keys, history.DUPLICATE_CONFIG_KEYS_SQL),
    (jobs.latest_listing_pages, pages.LATEST_LISTING_PAGES_SQL),
    (jobs.validate_envelopes, pages.PAGE_ENVELOPES_SQL),
    (jobs.price_changes, trends.PRICE_CHANGES_SQL),
    (jobs.provider_price_index, trends.PRICE_INDEX_SQL),
    (jobs.cheapest_provider_over_time, trends.CHEAPEST_PROVIDER_SQL),
    (jobs.repair_store, repair.REPAIRED_PRICES_SQL),
]
TABLES = ["feed_pages", "own_servers", "own_states", "offer_configs", "offer_prices", "pair_matches", "gpu_analogs"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, runner, sql):
    root = data_dir / folder
    if not root.exists():
        pytest.skip(f"{root} is missing")
    got = runner(spark, str(root))
    columns = got.columns
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root / (name + '.parquet')}')")
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    actual = [tuple(r) for r in got.collect()]
    norm = lambda rows: sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    assert norm(actual) == norm(expected)
