"""Price look-back, latest price per config, the own catalog and the incremental load.

Names follow the known spellings of listings; prices, ids and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from offerlens import schemas
from offerlens.operators import catalog, history
from offerlens.streaming import pages as stream_pages

D = dt.date(2024, 12, 15)


def config_rows(spark, ids):
    row = ("XEON", "E5", "2630V3", 1, None, 0, 8, 2.4, 32, "DDR4", 0, 480, 0, None, "alturo")
    return spark.createDataFrame([(i, *row) for i in ids], schemas.CONFIG_SCHEMA)


def price_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_SCHEMA)


def test_lookback_is_31_days_inclusive(spark):
    prices = price_rows(spark, [("a", 1.0, D - dt.timedelta(days=31)), ("a", 2.0, D - dt.timedelta(days=30)),
                                ("a", 3.0, D), ("a", 4.0, D + dt.timedelta(days=1))])
    got = sorted(r.price for r in history.recent_offers(config_rows(spark, ["a"]), prices, "2024-12-15").collect())
    assert got == [2.0, 3.0]


def test_current_offer_takes_latest_day_lowest_price(spark):
    prices = price_rows(spark, [("a", 5.0, D - dt.timedelta(days=2)), ("a", None, D), ("a", 7.0, D), ("a", 6.0, D),
                                ("a", 6.0, D), ("orphan", 1.0, D), ("old", 1.0, D - dt.timedelta(days=40))])
    rows = history.current_offers(config_rows(spark, ["a", "old"]), prices, "2024-12-15").collect()
    assert [(r.id_config, r.price, r.date) for r in rows] == [("a", 6.0, D)]


def test_a_real_price_comes_before_nan(spark):
    prices = price_rows(spark, [("a", float("nan"), D), ("a", 5.0, D), ("b", None, D), ("b", float("nan"), D)])
    found = {r.id_config: str(r.price) for r in history.latest_offer(prices).collect()}
    assert found == {"a": "5.0", "b": "nan"}
    assert history.current_offers(config_rows(spark, ["a"]), prices, "2024-12-15").first().price == 5.0


def test_latest_offer_keeps_orphans_and_counts_repeats(spark):
    prices = price_rows(spark, [("a", None, D), ("a", None, D), ("b", 2.0, D), ("b", 1.0, D - dt.timedelta(days=1))])
    got = {r.id_config: (r.date, r.price, r.n_obs) for r in history.latest_offer(prices).collect()}
    assert got == {"a": (D, None, 2), "b": (D, 2.0, 2)}


def test_duplicate_keys_and_orphans(spark):
    configs = config_rows(spark, ["b", "a", "c"])
    dup = sorted((r.id_config, r.keep_id, r.n_ids) for r in history.duplicate_config_keys(configs).collect())
    assert dup == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
    prices = price_rows(spark, [("a", 1.0, D), ("x", 1.0, D), ("x", 2.0, D - dt.timedelta(days=3))])
    orphans = [(r.id_config, r.n_rows, r.first_date, r.last_date) for r in history.orphan_prices(prices, configs).collect()]
    assert orphans == [("x", 2, D - dt.timedelta(days=3), D)]


def own_servers(spark, rows):
    schema = ("uuid string, multi_lang_name map<string,string>, cpu_name string, cpu_count int, "
              "cpu_base_freq double, cores_per_cpu int, gpu_name string, gpu_count int, "
              "ram array<struct<size:int,count:int,type:string>>, disk array<struct<size:double,count:int,type:string>>, "
              "price_collection map<string,map<string,double>>")
    return spark.createDataFrame(rows, schema)


def test_own_catalog_rules(spark):
    price = {"RUB": {"month": 10000.0}}
    servers = own_servers(spark, [
        ("u1", {"en": "E-2234 GPU"}, "Intel Xeon E-2234", 1, 3.5, 2, "GPU A2000", 1, [(8, 1, "ddr4")],
         [(256.0, 1, "SSD"), (1.0, 1, "NVME")], price),
        ("u2", {"en": "LAB S LAB."}, "AMD EPYC 7551", 2, 2.0, 32, None, 0, [(32, 4, "DDR4")], [(10.0, 2, "hdd"),
         (20.0, 1, "ssd"), (30.0, 1, "nvme")], {}),
        ("u3", {"ru": "только"}, "Intel Xeon E-2234", 1, 3.5, 4, "", 0, [(8, 1, "DDR4")], [], price),
        ("u4", {"en": "ONE"}, "Intel Celeron", 1, 3.5, 4, "", 0, [(8, 1, "DDR4")], [], price),
    ])
    states = spark.createDataFrame([("u1", 1), ("u2", 2), ("u3", 4), ("u4", 1)], "uuid string, state_id int")
    own = {r.uuid: r for r in catalog.normalize_own_catalog(servers).collect()}
    u1, u2 = own["u1"], own["u2"]
    assert (u1.cpu_model_1, u1.cpu_model_2, u1.cpu_gen, u1.gpu, u1.gpu_count, u1.cores, u1.ram, u1.ram_type) == (
        "XEON", "E", "2234", "RTX A2000", 1, 2, 8, "DDR4")
    assert (u1.hdd_size, u1.ssd_size, u1.nvme_size, u1.price) == (0, 256, 1, 10000.0)
    assert (u2.cpu_model_1, u2.cpu_model_2, u2.cpu_gen, u2.cores, u2.ram, u2.gpu, u2.price) == (
        "EPYC", None, "7551", 64, 128, None, None)
    assert (u2.hdd_size, u2.ssd_size, u2.nvme_size) == (20, 20, 30)
    rejects = {r.uuid: r.reason for r in catalog.own_catalog_rejects(servers).collect()}
    assert rejects == {"u3": "no_english_name", "u4": "cpu_grammar"}
    active = [r.uuid for r in catalog.prepare_own_catalog(servers, states).collect()]
    assert active == ["u1"]


def test_interrupted_write_is_not_complete(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/done")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/stopped")
    assert stream_pages._complete(spark, f"{scratch_dir}/done")
    assert not stream_pages._complete(spark, f"{scratch_dir}/stopped")
    assert not stream_pages._complete(spark, f"{scratch_dir}/never")


def test_own_two_token_names_and_gpu_by_mode(spark):
    price = {"RUB": {"month": 1.0}}
    servers = own_servers(spark, [("w", {"en": "W"}, "Intel Xeon W2255", 1, 3.7, 10, "GPU A2", 1,
                                   [(32, 2, "DDR4")], [(960.0, 2, "SSD")], price)])
    ref = catalog.normalize_own_catalog(servers).collect()[0]
    cor = catalog.normalize_own_catalog(servers, cpu_rule="offer", gpu_mode="corrected").collect()[0]
    assert (ref.cpu_model_1, ref.cpu_model_2, ref.cpu_gen, ref.gpu) == ("XEON", None, "W2255", "GPU A2")
    assert (cor.cpu_model_1, cor.cpu_model_2, cor.cpu_gen, cor.gpu) == ("XEON", "W", "2255", "A2")
