"""Refreshing the stored matches, and alerts while prices arrive late and in pieces.

Products, offers and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from offerlens import schemas
from offerlens.plans import refresh
from offerlens.sources import tables
from offerlens.streaming import alerts

DAY = dt.date(2024, 5, 1)


def test_refresh_tells_changes_and_settles(spark, scratch_dir):
    found = spark.createDataFrame([("a", "1", 1), ("a", "2", 0), ("b", "1", 1)], schemas.MATCH_SCHEMA)
    stored = spark.createDataFrame([("a", "1", 0), ("a", "1", 1), ("a", "2", 1), ("gone", "9", 0)], schemas.MATCH_SCHEMA)
    changes = refresh.refresh_matches(found, stored, f"{scratch_dir}/new").collect()
    assert {tuple(row) for row in changes} == {("a", "1", "kept", 1, 1), ("a", "2", "changed", 0, 1), ("b", "1", "new", 1, None),
                                               ("gone", "9", "stale", None, 0)}
    written = tables.read_matches(spark, f"{scratch_dir}/new")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, found.collect()))
    again = refresh.refresh_matches(found, written, f"{scratch_dir}/newer")
    assert {row.status for row in again.collect()} == {"kept"} and again.count() == 3


def plain_alerts(prices, own, matches):
    lows = {}
    for offer, price, day in prices:
        if price is not None and 0 < price < float("inf"):
            lows.setdefault(offer, {})[day] = min(price, lows.get(offer, {}).get(day, price))
    rows = set()
    for uuid, name, own_price in own:
        for offer in {offer for company, offer, _ in matches if company == name and own_price is not None}:
            flag, before = max(m for company, other, m in matches if (company, other) == (name, offer)), None
            for day in sorted(lows.get(offer, {})):
                price = lows[offer][day]
                if price < own_price and (before is None or before >= own_price):
                    rows.add((uuid, offer, day, name, flag, own_price, price, before))
                before = price
    return rows


def test_alerts_do_not_depend_on_arrival(spark, scratch_dir):
    chance = random.Random(9)
    prices = [(chance.choice("abcd"), chance.choice([None, -1.0, float("nan"), *map(float, range(5, 15))]),
               DAY + dt.timedelta(days=chance.randrange(40))) for _ in range(300)]
    own = [("u1", "x", 9.0), ("u2", "x", 12.0), ("u3", "y", None), ("u4", "z", 8.0)]
    matches = [("x", "a", 0), ("x", "a", 1), ("x", "b", 0), ("y", "a", 1), ("z", "c", 0), ("z", "missing", 0)]
    products = spark.createDataFrame(own, "uuid string, id_config string, price double")
    pairs = spark.createDataFrame(matches, schemas.MATCH_SCHEMA)
    landing, output, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "days", "checkpoint"))
    for part in range(3):
        some = prices[part * 100:part * 100 + 100]
        spark.createDataFrame(some + some[:5], schemas.PRICE_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival={part}")
        if part:  # the second run starts from the checkpoint of the first
            alerts.start_alerts(spark, landing, pairs, output, checkpoint, files_per_batch=1).awaitTermination()
            seen = plain_alerts(prices[:part * 100 + 100], own, matches)
            assert set(map(tuple, alerts.read_alerts(spark, output, products, pairs).collect())) == seen


def test_alerts_hold_no_state(spark, scratch_dir):
    """The state of an offer would grow with its price history."""
    landing, output, checkpoint = (f"{scratch_dir}/{name}" for name in ("plain-landing", "plain-days", "plain-checkpoint"))
    spark.createDataFrame([("a", 9.0, DAY), ("a", 7.0, DAY), ("other", 5.0, DAY)], schemas.PRICE_SCHEMA).write.parquet(landing)
    pairs = spark.createDataFrame([("x", "a", 1)], schemas.MATCH_SCHEMA)
    alerts.start_alerts(spark, landing, pairs, output, checkpoint).awaitTermination()
    assert [(r.competitor_conf_id, r.price) for r in spark.read.parquet(output).collect()] == [("a", 7.0)]
    assert Path(checkpoint, "offsets").exists() and not Path(checkpoint, "state").exists()
