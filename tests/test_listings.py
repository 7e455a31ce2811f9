"""What successive fetches tell: changes and unbroken times on offer.

Listings and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from offerlens.operators import feeds, listing_changes
from offerlens.operators.intervals import unbroken, with_neighbours

START = dt.datetime(2024, 3, 28, 12)
PAGE = ("page_id bigint, provider string, dialect string, region string, page_no int, fetched_at timestamp, "
        "received_at timestamp, http_status int, body string")


def listing(*servers):
    return json.dumps({"body": [
        {"cpu_vendor_short": f"Intel Xeon E3-{model}", "cpu_cores": 4, "cpu_vendor": "x, 2.6", "memory": 8000,
         "memory_type": "DDR4", "disk_desc": "1 x 1 ТБ HDD", "price": price} for model, price in servers]})


def outcomes(spark, fetches):
    """Fetches are (page id, page number, day, status, body)."""
    at = [START + dt.timedelta(days=day) for _, _, day, _, _ in fetches]
    rows = [(page, " Alturo", "flat", None, number, when, when, status, body)
            for (page, number, _, status, body), when in zip(fetches, at, strict=True)]
    return feeds.page_outcomes(spark.createDataFrame(rows, PAGE), dialects=("flat",))


def test_lifetimes_and_changes(spark):
    fetched = outcomes(spark, [
        (1, 1, 0, 200, listing((1230, 5), (1240, 5), (1230, 9))), (2, 1, 5, 503, None), (3, 1, 10, 200, listing((1240, 7))),
        (4, 1, 12, 200, listing()), (5, 1, 20, 200, listing((1230, 5))), (6, 2, 9, 200, listing((1230, 5))),
        (7, 2, 15, 200, listing((1240, 5))), (8, 2, 15, 200, listing((1250, 5)))])
    models = {row.id_config: row.cpu_gen for row in feeds.readable_offers(fetched).select("id_config", "cpu_gen").collect()}
    day = lambda moment: moment and (moment - START).days
    lives = sorted((models[row.id_config], row.page_id, row.pos, day(row.listed_from), day(row.listed_until))
                   for row in listing_changes.listing_lifetimes(fetched).collect())
    assert lives == sorted([("1230", 1, 0, 0, 15), ("1230", 5, 0, 20, None), ("1240", 1, 1, 0, 12), ("1250", 8, 0, 15, None)])
    changes = sorted((row.page_id, models[row.id_config], row.change, row.old_price, row.new_price)
                     for row in listing_changes.listing_changes(fetched).collect())
    assert changes == sorted([
        (3, "1230", "removed", 5.0, None), (3, "1240", "repriced", 5.0, 7.0), (4, "1240", "removed", 7.0, None),
        (5, "1230", "added", None, 5.0), (7, "1230", "removed", 5.0, None), (7, "1240", "added", None, 5.0),
        (8, "1240", "removed", 5.0, None), (8, "1250", "added", None, 5.0)])


def test_unbroken_times_equal_single_days(spark):
    chance, spans, days = random.Random(4), [], {}
    for _ in range(300):
        key, start = chance.choice(["a", "b", None]), chance.randrange(700)
        length, price = chance.randint(1, 9), chance.randrange(50)
        spans.append((key, START + dt.timedelta(days=start), START + dt.timedelta(days=start + length), price))
        for day in range(start, start + length):
            days.setdefault((key, day), []).append(price)
    expected = set()
    for key, day in days:
        if (key, day - 1) not in days:
            end = next(n for n in range(day, 800) if (key, n) not in days)
            least = min(price for n in range(day, end) for price in days[key, n])
            expected.add((key, START + dt.timedelta(days=day), START + dt.timedelta(days=end), least))
    table = spark.createDataFrame(spans, "key string, start timestamp, stop timestamp, price int")
    assert set(map(tuple, unbroken(table, ["key"], ["price"]).collect())) == expected


def test_neighbours_across_periods(spark):
    rows = [(n % 2, n * n) for n in range(40)]
    table = spark.createDataFrame(rows, "key int, n int")
    found = with_neighbours(table, "key", F.col("n"), F.floor(F.col("n") / 100)).collect()
    assert {(row.n, row.before, row.after) for row in found} == {
        (n * n, (n - 2) ** 2 if n > 1 else None, (n + 2) ** 2 if n < 38 else None) for n in range(40)}
