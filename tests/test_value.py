"""Best-value offers, prices against hardware and nearest offers, against plain versions.

Offers and prices are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from offerlens.operators import value

OFFER = ("id_config string, provider string, cpu_model_1 string, cpu_model_2 string, gpu string, gpu_count int, cores int, "
         "frequency double, ram int, hdd_size int, ssd_size int, nvme_size int, price double")


@pytest.fixture(scope="module")
def offers(spark):
    chance, rows = random.Random(6), []
    for n in range(400):
        gpu = chance.choice([None, None, "A2000", "T4"])
        rows.append((f"r{n:03}", chance.choice(["alturo", "brevik"]), chance.choice(["XEON", "EPYC"]), chance.choice([None, "E5"]), gpu,
                     0 if gpu is None else chance.randint(1, 4), chance.choice([8, 16, 32]), chance.choice([2.1, 2.4, 3.0]),
                     chance.choice([32, 64, 128]), chance.choice([0, 1000]), 480, 0, float(chance.randint(50, 90) * 100)))
    rows += [("copy", *rows[0][1:]), ("no price", *rows[1][1:-1], None), ("nan", *rows[1][1:-1], float("nan")),
             ("no clock", *rows[1][1:7], float("nan"), *rows[1][8:])]
    return spark.createDataFrame(rows, OFFER)


def priced(offers):
    return [row for row in offers.collect() if row.price and math.isfinite(row.price) and math.isfinite(row.frequency)]


@pytest.mark.parametrize("lot", [20_000, 7])
def test_frontier_equals_all_comparisons(offers, lot):
    rows = priced(offers)
    costs = [(row.price, -row.cores, -row.frequency, -row.ram, -row.hdd_size, -row.ssd_size, -row.nvme_size, -row.gpu_count) for row in rows]
    kind = [(row.cpu_model_1, row.cpu_model_2, row.gpu) for row in rows]
    beaten = lambda n: any(kind[m] == kind[n] and costs[m] != costs[n] and all(a <= b for a, b in zip(costs[m], costs[n], strict=True))
                           for m in range(len(rows)))
    expected = {(row.id_config, row.provider, row.price) for n, row in enumerate(rows) if not beaten(n)}
    assert set(map(tuple, value.offer_frontier(offers, lot).collect())) == expected
    assert value.offer_frontier(offers.limit(0)).count() == 0


def test_expected_prices_equal_a_plain_fit(offers):
    rows = priced(offers)
    lines = sorted({(row.cpu_model_1, row.cpu_model_2) for row in rows}, key=str)
    terms = np.array([[row.cores, row.frequency, row.ram, row.hdd_size, row.ssd_size, row.nvme_size,
                       *(float((row.cpu_model_1, row.cpu_model_2) == line) for line in lines),
                       *(row.gpu_count * float(row.gpu == gpu) for gpu in ("A2000", "T4"))] for row in rows])
    level = np.log([row.price for row in rows])
    fitted = np.exp(terms @ np.linalg.lstsq(terms, level, rcond=None)[0])
    found = {row.id_config: row for row in value.hedonic_price_gap(offers).collect()}
    assert len(found) == len(rows)
    for row, expected in zip(rows, fitted, strict=True):
        assert found[row.id_config].expected_price == pytest.approx(expected, rel=1e-8)
        assert found[row.id_config].price_ratio == pytest.approx(row.price / expected, rel=1e-8)
    assert value.hedonic_price_gap(offers.limit(0)).count() == 0
