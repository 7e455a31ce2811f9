"""Jobs over stored tables on hand-made rows: price position, coverage, trends, GPU split and corrected runs.

Products, offers and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import page_rows
from offerlens import schemas
from offerlens.operators import feeds, matching, trends
from offerlens.plans import compare, jobs
from test_history import own_servers
from test_matching import BASE, offer_df, own_df
from test_parsing import nested

DAY = dt.date(2024, 12, 1)


def with_prices(df, prices):
    return df.drop("price").join(df.sparkSession.createDataFrame(prices, "id_config string, price double"), "id_config")


def analog_list(spark):
    return spark.createDataFrame([("RTX A5000", "RTX 3090")], "gpu string, analog string")


@pytest.fixture(scope="module")
def sides(spark):
    own = own_df(spark, [{}, {"ram": 48}, {"gpu": "RTX A5000", "gpu_count": 1}, {"cores": 99}])
    offers = with_prices(offer_df(spark, [
        {"id": "same"}, {"id": "dear"}, {"id": "near", "cpu_gen": "4215", "ram": 40}, {"id": "gpu", "gpu": "RTX 3090", "gpu_count": 1},
        {"id": "nan"}, {"id": "b", "cpu_gen": "4116", "ram": 64}]),
        [("same", 900.0), ("dear", 1500.0), ("near", 700.0), ("gpu", 5000.0), ("nan", float("nan")), ("b", None)])
    return own, offers


def test_price_changes_follow_the_lowest_price_of_each_day(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(5)]
    prices = spark.createDataFrame([("a", 10.0, days[0]), ("a", 12.0, days[0]), ("a", None, days[1]), ("a", 10.0, days[2]),
                                    ("a", 8.0, days[3]), ("a", 8.0, days[3]), ("a", float("nan"), days[4]), ("b", 5.0, days[1])],
                                   schemas.PRICE_SCHEMA)
    assert [tuple(r) for r in trends.price_changes(prices).collect()] == [("a", days[3], days[2], 10.0, 8.0, -2.0)]


def test_price_index_links_successive_months(spark):
    on = lambda month, day: dt.date(2024, month, day)
    configs = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "p")], "id_config string, provider string")
    prices = spark.createDataFrame([
        ("a", 99.0, on(1, 3)), ("a", 100.0, on(1, 20)), ("a", 120.0, on(2, 5)), ("a", 60.0, on(3, 1)),
        ("b", 10.0, on(1, 1)), ("b", 30.0, on(2, 1)), ("c", 7.0, on(1, 1)), ("c", 1.0, on(3, 1))], schemas.PRICE_SCHEMA)
    rows = {r.month.month: r for r in trends.provider_price_index(configs, prices).collect()}
    assert sorted(rows) == [2, 3] and (rows[2].n_configs, rows[3].n_configs) == (2, 1)
    assert rows[2].change == pytest.approx(math.sqrt(1.2 * 3)) and rows[3].change == pytest.approx(0.5)
    assert rows[3].index_value == pytest.approx(100 * math.sqrt(3.6) / 2)


def test_split_by_gpu(spark, scratch_dir):
    key = [dict(BASE, datacenter=None, provider="alturo")[c] for c in schemas.KEY_COLUMNS]
    with_gpu = [2 if c == "gpu_count" else v for c, v in zip(schemas.KEY_COLUMNS, key, strict=True)]
    spark.createDataFrame([("plain", *key), ("gpus", *with_gpu)], schemas.CONFIG_SCHEMA).write.parquet(f"{scratch_dir}/offer_configs.parquet")
    server = lambda uuid, gpu, count: (uuid, {"en": uuid}, "Intel Xeon E-2234", 1, 3.5, 4, gpu, count, [(8, 1, "DDR4")], [(1.0, 1, "SSD")], {})
    own_servers(spark, [server("u1", "", 0), server("u2", "GPU A2000", 1), server("u3", None, 0)]).write.parquet(
        f"{scratch_dir}/own_servers.parquet")
    assert {tuple(r) for r in jobs.split_by_gpu(spark, scratch_dir).collect()} == {
        ("offer", "plain", False), ("offer", "gpus", True), ("own", "u1", False), ("own", "u2", True), ("own", "u3", False)}


def test_union_of_one_providers_pages(spark):
    server = nested("Xeon E5-2640v4", 10, "2.4", 16, {"description": "240Gb SSD"}, 1)
    pages = page_rows(spark, [(1, "Brevik ", "base", {"response": [server, server]}), (2, "brevik", "base", {"response": [server]}),
                              (3, "other", "base", {"response": [server]}), (4, "brevik", "base", {"data": [server]})])
    rows = feeds.union_pages(pages).collect()
    assert sorted((r.page_id, r.pos, r.dialect, r.provider) for r in rows) == [
        (1, 0, "base", "brevik"), (1, 1, "base", "brevik"), (2, 0, "base", "brevik")]


def test_generation_stage_compares_amd_model_numbers(spark):
    epyc = {"cpu_model_1": "EPYC", "cpu_model_2": None}
    offers = [dict(epyc, id=number, cpu_gen=number) for number in ("7452", "7401", "7F52")]
    offers += [dict(id="3rd", cpu_gen="4310"), dict(id="2nd", cpu_gen="4214R"), dict(id="none", cpu_gen="4515")]
    own, listed = matching.cpu_sides(own_df(spark, [dict(epyc, cpu_gen="7551"), dict(cpu_gen="4114")]), offer_df(spark, offers))
    kept = matching.cpu_stages(matching.own_specs(own), matching.offer_specs(listed))["generation"]
    assert sorted((r.company_conf_id, r.competitor_conf_id) for r in matching.expand(kept, own, listed).collect()) == [
        ("OWN-0", "7452"), ("OWN-0", "7F52"), ("OWN-1", "2nd")]


def test_corrected_runs_let_spellings_meet(spark):
    offers = compare.corrected_offer_gpus(offer_df(spark, [{"id": "a", "gpu": " rtx 3080 ti", "gpu_count": 1}]))
    own = own_df(spark, [{"gpu": "RTX 3080", "gpu_count": 1}, {"nvme_size": 2000}])
    more = offer_df(spark, [{"id": n, "cpu_gen": "4215", "nvme_size": size} for n, size in (("n500", 500), ("n1900", 1900))])
    both = offers.unionByName(more)
    found = compare.found_pairs(own, own, both, analog_list(spark), "corrected")
    stored = spark.createDataFrame([("OWN-0", "a", 1)], schemas.MATCH_SCHEMA)
    assert {tuple(r) for r in found.select("company_conf_id", "competitor_conf_id", "total_match").collect()} == {
        ("OWN-0", "a", 1), ("OWN-1", "n1900", 0)}
    assert [r.competitor_conf_id for r in matching.new_matches(found, stored, "corrected").collect()] == ["n1900"]
