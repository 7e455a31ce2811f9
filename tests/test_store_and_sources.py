"""Plans of a further competitor, refused runs and the repaired store.

All servers, prices and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import page_rows
from offerlens import schemas
from offerlens.operators import feeds, plan_feed
from offerlens.plans import repair
from offerlens.sources import tables
from offerlens.streaming import pages as streams


def plan(**over):
    return {"cpu": {"maker": "Intel", "model": " Xeon Gold 6230 ", "sockets": 2, "cores": "20", "mhz": 2100},
            "memory": {"gb": 128, "type": "ddr4"}, "site": None, "monthly_rub": 24900,
            "drives": [{"kind": "NVMe", "gb": 2000, "count": 2}, {"kind": "nvme", "gb": 500, "count": 1}],
            "gpu": {"model": "GeForce RTX 3060", "count": 1}} | over


def test_plans_become_offers(spark):
    one_word = {"maker": "Intel", "model": "Celeron", "sockets": 1, "cores": 2, "mhz": 2000}
    body = {"plans": [plan(), plan(gpu=None, drives=[]), plan(cpu=one_word), plan(drives=None), plan(memory=None)]}
    pages = page_rows(spark, [(1, " Dorvik", "plans", body), (2, "dorvik", "plans", "{broken")])
    rows = plan_feed.normalize_plan_feed(pages).orderBy("pos").collect()
    assert [(r.pos, r.cpu_model_1, r.cpu_gen, r.cores, r.frequency, r.nvme_size, r.gpu, r.gpu_count, r.provider)
            for r in rows] == [(0, "XEON", "6230", 40, 2.1, 4500, "RTX 3060", 1, "dorvik"),
                               (1, "XEON", "6230", 40, 2.1, 0, None, 0, "dorvik")]
    refused = {r.pos: r.refused for r in plan_feed.refused_plans(pages).collect()}
    assert refused == {2: "cpu", 3: "drives", 4: "memory"}


def test_repair_keeps_every_distinct_row_and_settles(spark, scratch_dir):
    day = dt.date(2024, 5, 1)
    key = ("XEON", None, "1", 1, None, 0, 4, 2.0, 8, None, 0, 0, 0, None, "p")
    old, new, again = (f"{scratch_dir}/{name}" for name in ("old", "new", "again"))
    for rows, schema, name in (
            ([("a", *key), ("b", *key)], schemas.CONFIG_SCHEMA, schemas.CONFIGS),
            ([("a", 1.0, day), ("b", 1.0, day), ("b", None, day), ("gone", 2.0, day)], schemas.PRICE_SCHEMA, schemas.PRICES),
            ([("own", "a", 0), ("own", "b", 1)], schemas.MATCH_SCHEMA, schemas.MATCHES)):
        spark.createDataFrame(rows, schema).write.parquet(tables.table_path(old, name))
    prices = {tuple(r) for r in repair.repair_store(spark, old, new).select("id_config", "price", "copies").collect()}
    assert prices == {("a", 1.0, 2), ("a", None, 1), ("gone", 2.0, 1)}
    assert [tuple(r) for r in tables.read_matches(spark, new).collect()] == [("own", "a", 1)]
    repair.repair_store(spark, new, again)
    for read in (tables.read_configs, tables.read_prices, tables.read_matches):
        assert sorted(map(str, read(spark, new).collect())) == sorted(map(str, read(spark, again).collect()))


def test_ingest_stream_plans_its_parsing_once(spark, scratch_dir, monkeypatch):
    """Micro-batches share one parsing plan, and a key seen in two of them gets one configuration."""
    store, landing, log, checkpoint = (f"{scratch_dir}/{name}" for name in ("store", "landing", "log", "checkpoint"))
    spark.createDataFrame([], schemas.CONFIG_SCHEMA).write.parquet(tables.table_path(store, schemas.CONFIGS))
    spark.createDataFrame([], schemas.PRICE_SCHEMA).write.parquet(tables.table_path(store, schemas.PRICES))
    rec = {"cpu_vendor_short": "Intel Xeon E3-1236", "cpu_cores": 4, "cpu_vendor": "x, 2.6", "memory": 8000,
           "memory_type": "DDR4", "disk_desc": "1 x 1 ТБ HDD"}
    for page_id, price in enumerate(("1000", "2000")):
        page = page_rows(spark, [(page_id, "p", "flat", {"body": [rec | {"price": price}, {}]})])
        page.coalesce(1).write.parquet(f"{landing}/arrival={page_id}")
    plans, parse = [], feeds.page_outcomes
    monkeypatch.setattr(feeds, "page_outcomes", lambda *args: plans.append(args) or parse(*args))
    streams.start_ingest(spark, landing, store, log, checkpoint, files_per_batch=1).awaitTermination()
    assert len(plans) == 1
    assert sorted(r.price for r in tables.read_prices(spark, store).collect()) == [1000.0, 2000.0]
    assert tables.read_configs(spark, store).count() == 1 and streams.read_ingest_rejects(spark, log).count() == 2


def test_python_workers_get_large_pages_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch[["page_id"]].head(1).assign(page_id=len(batch))

    pages = spark.range(0, 64, 1, 1).selectExpr("id AS page_id", "repeat('x', 1000000) AS body")
    found = [row.page_id for row in pages.mapInPandas(sizes, "page_id long").collect()]
    assert sum(found) == 64 and max(found) < 20
