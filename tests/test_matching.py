"""Staged CPU matching and GPU matching on small hand-built catalogs.

Names follow the known spellings of listings; prices, ids and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.operators import matching
from offerlens.sources import tables

BASE = {"cpu_model_1": "XEON", "cpu_model_2": "SILVER", "cpu_gen": "4214", "cpu_count": 1, "gpu": None,
        "gpu_count": 0, "cores": 12, "frequency": 2.2, "ram": 64, "ram_type": "DDR4", "hdd_size": 0,
        "ssd_size": 480, "nvme_size": 0}


def own_df(spark, rows):
    out = []
    for i, r in enumerate(rows):
        row = dict(BASE, **r)
        out.append((row.pop("uuid", f"u{i}"), row.pop("id_config", f"OWN-{i}"),
                    *[row[c] for c in schemas.OWN_COLUMNS[1:-1]], 1000.0))
    schema = "uuid string, " + ", ".join(f"{c} {schemas.TYPES[c].simpleString()}" for c in schemas.OWN_COLUMNS)
    return spark.createDataFrame(out, schema)


def offer_df(spark, rows):
    out = []
    for i, r in enumerate(rows):
        row = dict(BASE, datacenter=None, provider="alturo", **r)
        out.append((row.pop("id", f"r{i}"), *[row[c] for c in schemas.KEY_COLUMNS], 100.0, dt.date(2024, 12, 1)))
    schema = ", ".join(f"{c} {schemas.TYPES[c].simpleString()}" for c in schemas.OFFER_COLUMNS)
    return spark.createDataFrame(out, schema)


def cpu_matches(spark, own, offers, mode="reference"):
    rows = matching.match_cpu_configs(own_df(spark, own), offer_df(spark, offers), mode).collect()
    return sorted((r.company_conf_id, r.competitor_conf_id, r.total_match) for r in rows)


def test_exact_match_wins(spark):
    own = [{"cpu_gen": "5466", "cores": 24}]
    offers = [{"id": "same", "cpu_gen": "5466", "cores": 24}, {"id": "s1231", "cpu_gen": "1231", "cores": 24},
              {"id": "g5778", "cpu_model_2": "GOLD", "cpu_gen": "5778", "cores": 24},
              {"id": "b4536", "cpu_model_2": "BRONZE", "cpu_gen": "4536", "cores": 24}]
    assert cpu_matches(spark, own, offers) == [("OWN-0", "same", 1)]


def test_nearest_ram_keeps_ties(spark):
    offers = [{"id": f"r{ram}", "ram": ram, "cpu_gen": "4215"} for ram in (48, 80, 128)]
    assert cpu_matches(spark, [{"ram": 64}], offers) == [("OWN-0", "r48", 0), ("OWN-0", "r80", 0)]


def test_ram_band_edges(spark):
    offers = [{"id": f"r{ram}", "ram": ram, "cpu_gen": "4215"} for ram in (95, 96, 160, 161)]
    rows = matching.cpu_stages(*[matching.own_specs(o) if k == 0 else matching.offer_specs(o)
                                 for k, o in enumerate(matching.cpu_sides(own_df(spark, [{"ram": 128}]),
                                                                          offer_df(spark, offers)))])
    kept = rows["ram_band"].select("r_ram").collect()
    assert sorted(r.r_ram for r in kept) == [96, 160]


def test_ram_type_fallback_is_decided_before_the_block(spark):
    offers = [{"id": "ddr4", "ram_type": "DDR4", "cores": 16}, {"id": "unknown", "ram_type": None}]
    assert cpu_matches(spark, [{}], offers) == []


def test_no_backtracking_after_nearest_ram(spark):
    offers = [{"id": "near", "ram": 64, "cpu_gen": "4215", "hdd_size": 1000},
              {"id": "far", "ram": 96, "cpu_gen": "4215"}]
    assert cpu_matches(spark, [{}], offers) == []


def test_split_disk_minima_keep_nothing(spark):
    own = [{"hdd_size": 1000, "ssd_size": 500}]
    offers = [{"id": "a", "cpu_gen": "4215", "hdd_size": 1000, "ssd_size": 900},
              {"id": "b", "cpu_gen": "4215", "hdd_size": 2000, "ssd_size": 500}]
    assert cpu_matches(spark, own, offers) == []


def test_disk_presence_then_minima(spark):
    own = [{"hdd_size": 300, "ssd_size": 200}]
    offers = [{"id": "a", "cpu_gen": "4215", "hdd_size": 250, "ssd_size": 150},
              {"id": "b", "cpu_gen": "4215", "hdd_size": 300, "ssd_size": 0, "nvme_size": 100},
              {"id": "c", "cpu_gen": "4215", "hdd_size": 350, "ssd_size": 250, "nvme_size": 150}]
    assert cpu_matches(spark, own, offers) == [("OWN-0", "a", 0)]


def test_nvme_minimum_by_mode(spark):
    own = [{"nvme_size": 2000}]
    offers = [{"id": "n500", "cpu_gen": "4215", "nvme_size": 500}, {"id": "n1900", "cpu_gen": "4215", "nvme_size": 1900}]
    assert cpu_matches(spark, own, offers) == [("OWN-0", "n500", 0)]
    assert cpu_matches(spark, own, offers, "corrected") == [("OWN-0", "n1900", 0)]


def test_amd_generation_by_mode(spark):
    epyc = {"cpu_model_1": "EPYC", "cpu_model_2": None, "cores": 32}
    own = [dict(epyc, cpu_gen="7551")]
    offers = [dict(epyc, id="g7452", cpu_gen="7452"), dict(epyc, id="g7401", cpu_gen="7401", frequency=2.0)]
    assert cpu_matches(spark, own, offers) == [("OWN-0", "g7452", 0)]
    assert cpu_matches(spark, own, offers, "corrected") == [("OWN-0", "g7401", 0)]


def test_null_tier_matches_exactly(spark):
    epyc = {"cpu_model_1": "EPYC", "cpu_model_2": None, "cpu_gen": "7551", "cores": 32}
    assert cpu_matches(spark, [epyc], [dict(epyc, id="same")]) == [("OWN-0", "same", 1)]


def test_repeated_own_names_give_one_pair(spark):
    own = [{"uuid": "a"}, {"uuid": "b", "ram": 48}]
    offers = [{"id": "same"}, {"id": "r48", "ram": 48, "cpu_gen": "4215"}]
    rows = matching.match_cpu_configs(own_df(spark, [dict(o, id_config="X") for o in own]), offer_df(spark, offers))
    assert sorted((r.company_conf_id, r.competitor_conf_id, r.total_match) for r in rows.collect()) == [
        ("X", "r48", 0), ("X", "same", 1)]


def plainly_matched(own, offers, mode):
    """The staged rules for SILVER and GOLD servers, one own row at a time."""
    sizes, found = ("hdd_size", "ssd_size", "nvme_size"), set()
    for n, mine in enumerate(own):
        left = [o for o in offers if o["cores"] == mine["cores"]]
        known = any(o["ram_type"] == mine["ram_type"] for o in offers)
        left = [o for o in left if o["ram_type"] == (mine["ram_type"] if known else None)]
        exact = [o for o in left if all(o[c] == mine[c] for c in ("cpu_gen", "ram", "frequency", *sizes))]
        if exact:
            found |= {(f"OWN-{n}", o["id"], 1) for o in exact}
            continue
        low, high = (0.5, 2) if mine["ram"] < 128 else (0.75, 1.25)
        left = [o for o in left if (o["cpu_gen"][1] in "12") == (mine["cpu_gen"][1] in "12")
                and low * mine["ram"] <= o["ram"] <= high * mine["ram"]]
        nearest = min((abs(o["ram"] - mine["ram"]) for o in left), default=0)
        left = [o for o in left if abs(o["ram"] - mine["ram"]) == nearest
                and all((o[c] == 0) == (mine[c] == 0) for c in sizes)]

        def apart(offer, size):
            return offer[size] if size == "nvme_size" and mode == "reference" else abs(offer[size] - mine[size])

        least = {c: min((apart(o, c) for o in left), default=0) for c in sizes}
        left = [o for o in left if all(apart(o, c) == least[c] for c in sizes)]
        found |= {(f"OWN-{n}", o["id"], 0) for o in
                  [o for o in left if o["frequency"] == mine["frequency"]] or left}
    return sorted(found)


def test_random_catalogs_match_as_the_rules_say(spark):
    chance = random.Random(11)

    def server():
        return {"cpu_gen": chance.choice(["4114", "4214", "4310"]), "cores": chance.choice([12, 16]),
                "frequency": chance.choice([2.1, 2.2]), "ram": chance.choice([32, 48, 64, 80, 128, 160]),
                "ram_type": chance.choice(["DDR4", "DDR4", None]), "hdd_size": chance.choice([0, 0, 1000, 2000]),
                "ssd_size": chance.choice([240, 480, 960]), "nvme_size": chance.choice([0, 0, 500, 1000])}

    own, offers = [server() for _ in range(60)], [{"id": f"r{n}", **server()} for n in range(300)]
    for mode in ("reference", "corrected"):
        expected = plainly_matched(own, offers, mode)
        assert {flag for *_, flag in expected} == {0, 1}
        assert cpu_matches(spark, own, offers, mode) == expected


ANALOGS = [("GTX 1070", "GTX 1660"), ("RTX A5000", "RTX 3090"), ("RTX A5000", "RTX 3090")]


def gpu_matches(spark, own, offers):
    analogs = spark.createDataFrame(ANALOGS, "gpu string, analog string")
    rows = matching.match_gpu_configs(own_df(spark, own), offer_df(spark, offers), analogs).collect()
    return sorted((r.company_conf_id, r.competitor_conf_id, r.total_match) for r in rows)


def test_gpu_same_model_and_count(spark):
    own = [{"gpu": "GTX 1070", "gpu_count": 4}]
    offers = [{"id": "a", "gpu": "GTX 1660", "gpu_count": 2}, {"id": "b", "gpu": "GTX 1070", "gpu_count": 4},
              {"id": "c", "gpu": "RTX 2070", "gpu_count": 1}, {"id": "d", "gpu": "TESLA T4", "gpu_count": 1},
              {"id": "e", "gpu": "GTX 1070", "gpu_count": 1}]
    assert gpu_matches(spark, own, offers) == [("OWN-0", "b", 1)]


def test_gpu_analogs_when_model_missing(spark):
    own = [{"gpu": "RTX A5000", "gpu_count": 2}, {"gpu": "GTX 1660", "gpu_count": 1}]
    offers = [{"id": "a", "gpu": "RTX 3090", "gpu_count": 1}, {"id": "b", "gpu": "RTX 3090", "gpu_count": 3},
              {"id": "c", "gpu": "GTX 1070", "gpu_count": 1}]
    assert gpu_matches(spark, own, offers) == [("OWN-0", "a", 0), ("OWN-0", "b", 0)]


def test_new_matches_by_mode(spark):
    found = spark.createDataFrame([("A", "1", "p", 1), ("A", "2", "p", 0), ("B", "1", "p", 0), ("B", "2", "p", 0)],
                                  "company_conf_id string, competitor_conf_id string, provider string, total_match int")
    stored = spark.createDataFrame([("A", "1", 1), ("A", "1", 1)],
                                   "company_conf_id string, competitor_conf_id string, total_match int")

    def pairs(mode):
        return sorted((r.company_conf_id, r.competitor_conf_id) for r in matching.new_matches(found, stored, mode).collect())

    assert pairs("reference") == [("B", "2")]
    assert pairs("corrected") == [("A", "2"), ("B", "1"), ("B", "2")]


def above_pairs(df):
    """The steps of a plan that handle single pairs."""
    return df._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]


def test_pairs_are_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(matching, "PACK_ROWS", 3)
    own = own_df(spark, [{"gpu": "GTX 1070", "gpu_count": 1 + n % 2} for n in range(8)])
    offers = offer_df(spark, [{"id": f"g{n}", "gpu": "GTX 1070", "gpu_count": 1} for n in range(20)])
    found = matching.match_gpu_configs(own, offers, spark.createDataFrame(ANALOGS, "gpu string, analog string"))
    assert found.count() == found.distinct().count() == 160
    own_side, offer_side = matching.cpu_sides(own_df(spark, [{}] * 8), offer_df(spark, [{"id": f"r{n}"} for n in range(20)]))
    stages = matching.cpu_stages(matching.each_own(own_side, ids=["uuid"]),
                                 matching.each_offer(offer_side, ids=["competitor_conf_id"]), ids=["uuid", "competitor_conf_id"])
    for pairs in (found, stages["block"], stages["exact"]):
        assert pairs.count() == 160 and "Join" not in above_pairs(pairs) and "Aggregate" not in above_pairs(pairs)


def test_new_matches_are_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(matching, "PACK_ROWS", 3)
    found = spark.createDataFrame([(a, b, "p", 0) for a in "ABCD" for b in "123456789"],
                                  "company_conf_id string, competitor_conf_id string, provider string, total_match int")
    stored = spark.createDataFrame([("A", "1", 1), ("Z", "2", 1)], schemas.MATCH_SCHEMA)
    for mode, expected in (("reference", 24), ("corrected", 35)):
        new = matching.new_matches(found, stored, mode)
        assert new.count() == new.distinct().count() == expected
        assert "Join" not in above_pairs(new) and "Aggregate" not in above_pairs(new)


def test_packs_are_opened_in_more_tasks_than_their_size_asks_for(spark):
    ids = spark.range(30_000).select(F.lit("one").alias("offer_key"), F.col("id").alias("competitor_conf_id"))
    wanted = spark.createDataFrame([("A", "one"), ("B", "one")], "company_conf_id string, offer_key string")
    many = spark.range(30_000).select((F.col("id") % 100).cast("string").alias("offer_key"), F.col("id").alias("competitor_conf_id"))
    assert matching.beside(wanted, matching.packed(ids, "offer_key"), "offer_key").count() == 60_000
    pairs = matching.beside(many.select("offer_key").distinct(), matching.packed(many, "offer_key"), "offer_key")
    assert pairs.select(F.spark_partition_id()).distinct().count() > 6


def test_pairs_of_many_ids_are_stored_in_few_bytes(spark, scratch_dir):
    pairs = spark.range(0, 600_000, 1, 1).select(F.sha2((F.col("id") % 30_000).cast("string"), 256).alias("competitor_conf_id"))
    tables.append_table(pairs, scratch_dir, "pairs")
    assert sum(f.stat().st_size for f in Path(scratch_dir, "pairs.parquet").glob("*.parquet")) < 5_000_000


def test_offers_listed_again_for_equal_products_are_stored_once(spark, scratch_dir):
    pairs = spark.range(0, 2_400_000, 1, 1).select((F.col("id") % 60_000).cast("string").alias("competitor_conf_id"))
    tables.append_table(pairs, scratch_dir, "pairs")
    assert sum(f.stat().st_size for f in Path(scratch_dir, "pairs.parquet").glob("*.parquet")) < 1_000_000
