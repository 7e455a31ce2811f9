"""Lasting price shifts on made-up series, and their cost against every possible choice of levels."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from offerlens import schemas
from offerlens.operators import price_levels

START = dt.date(2024, 3, 1)


def cost(prices, levels, lasting, wobble):
    days = sum(round(min(abs(math.log(p) - math.log(v)) / wobble, 1) * 1e6) for p, v in zip(prices, levels, strict=True))
    return days + lasting * 1_000_000 * sum(a != b for a, b in itertools.pairwise(levels))


def test_levels_cost_the_least():
    chance = random.Random(4)
    for _ in range(60):
        prices = [float(chance.choice([100, 102, 104, 80, 81])) for _ in range(chance.randint(1, 7))]
        lasting = chance.choice([1, 2])
        found = price_levels.fit_levels(np.array(prices), lasting, 0.05).tolist()
        least = min(cost(prices, levels, lasting, 0.05) for levels in itertools.product(sorted(set(prices)), repeat=len(prices)))
        assert abs(cost(prices, found, lasting, 0.05) - least) <= len(prices)


def series(name, prices):
    return [(name, price, START + dt.timedelta(days=2 * n)) for n, price in enumerate(prices)]


def test_only_lasting_shifts_count(spark):
    rows = [
        *series("promotion", [100.0] * 6 + [80.0] * 3 + [100.0] * 6),
        *series("raised", [100.0] * 6 + [80.0] + [100.0] * 2 + [120.0] * 7 + [90.0] + [120.0]),
        *series("there and back", [100.0] * 9 + [50.0] * 9 + [100.0] * 9),
        *series("wobble", [100.0, 101.0] * 10), *series("single", [5.0]), *series("late", [10.0] * 5 + [20.0] * 3),
        *series("odd", [None, float("nan"), 0.0, -1.0, float("inf")] * 5),
        *series("raised", [500.0, None, float("nan")] * 6), (None, 1.0, START), ("no day", 1.0, None)]
    prices = spark.createDataFrame(rows * 2, schemas.PRICE_SCHEMA)
    found = price_levels.price_change_points(prices).collect()
    on = lambda n: START + dt.timedelta(days=2 * n)
    assert sorted(tuple(row) for row in found) == [
        ("raised", on(9), 100.0, 120.0, 9, 20.0),
        ("there and back", on(9), 100.0, 50.0, 9, -50.0), ("there and back", on(18), 50.0, 100.0, 9, 50.0)]
    assert price_levels.price_change_points(prices.limit(0)).count() == 0
    with pytest.raises(ValueError):
        price_levels.price_change_points(prices, lasting=0)
