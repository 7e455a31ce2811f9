"""What competitor offers are worth: the best-value ones, and prices against what the hardware suggests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.history import is_price
from offerlens.session import written_once

SIZES = ["cores", "frequency", "ram", "hdd_size", "ssd_size", "nvme_size"]
COMPARABLE = ["cpu_model_1", "cpu_model_2", "gpu"]
WORTH = ["price", *SIZES, "gpu_count"]
LOT = 20_000
"""Different offers that are compared in one task at most."""


def priced_offers(offers: DataFrame) -> DataFrame:
    """Offers with a positive finite price and a finite clock."""
    return offers.where(is_price(F.col("price")) & (F.abs("frequency") < float("inf")))


# --- best-value offers -----------------------------------------------------------

def _costs(table: pa.Table) -> np.ndarray:
    """What speaks against each offer: its price, and all sizes with a minus."""
    columns = [table[name].to_numpy().astype(float) for name in WORTH]
    return np.column_stack([columns[0], *(-sizes for sizes in columns[1:])])


def _beaten(costs: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which rows some rival undercuts in one value without exceeding them in another."""
    beaten = np.zeros(len(costs), bool)
    for start in range(0, len(rivals), 64):
        some, left = rivals[start:start + 64], np.flatnonzero(~beaten)
        no_worse = (some[None] <= costs[left, None]).all(axis=2)
        beaten[left] = (no_worse & (some[None] < costs[left, None]).any(axis=2)).any(axis=1)
    return beaten


def unbeaten(table: pa.Table) -> pa.Table:
    """The rows that no other row of the table beats.

    By ascending sum of costs, ties by the single costs, an offer can only be beaten by earlier ones.
    """
    costs = _costs(table)
    order = np.lexsort((*costs.T[::-1], costs.sum(axis=1)))
    kept = np.empty((0, costs.shape[1]))
    rows = []
    for start in range(0, len(order), 512):
        some = order[start:start + 512]
        some = some[~_beaten(costs[some], kept)]
        some = some[~_beaten(costs[some], costs[some])]
        kept = np.concatenate([kept, costs[some]])
        rows.append(some)
    return table.take(pa.array(np.concatenate([*rows, np.empty(0, int)]).astype(np.int64)))


def offer_frontier(offers: DataFrame, lot: int = LOT) -> DataFrame:
    """Offers that no comparable offer beats on price and hardware at once.

    Equal offers are one row here.  Comparable offers are dealt into lots, and only the
    unbeaten ones of each lot go on.  These are compared lot by lot again: one that no lot
    beats stays.  So no task holds more than two lots, however many offers are comparable.
    """
    key = F.sha2(F.to_json(F.struct(*COMPARABLE), {"ignoreNullFields": "false"}), 256)
    priced = priced_offers(offers).withColumn("comparable", key)
    values = [F.col(name).cast("double").alias(name) for name in WORTH]
    distinct = priced.select("comparable", *values).distinct()

    def dealt(rows: DataFrame) -> DataFrame:
        lots = rows.groupBy("comparable").agg(F.ceil(F.count(F.lit(1)) / lot).cast("int").alias("lots"))
        return rows.join(lots, "comparable").withColumn("lot", F.pmod(F.xxhash64(*WORTH), F.col("lots")).cast("int"))

    first = dealt(distinct)
    kept = written_once(first.groupBy("comparable", "lot").applyInArrow(unbeaten, first.schema).drop("lot", "lots"))
    second = dealt(kept)
    every = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    asked = second.withColumn("against", every)
    rivals = second.select(*(F.col(c).alias(c) for c in ("comparable", *WORTH)), F.col("lot").alias("against"), every.alias("lot"))

    def survivors(own: pa.Table, other: pa.Table) -> pa.Table:
        return own.filter(pa.array(~_beaten(_costs(own), _costs(other)), pa.bool_()))

    cell = ["comparable", "lot", "against"]
    best = (asked.groupBy(*cell).cogroup(rivals.groupBy(*cell)).applyInArrow(survivors, asked.schema)
            .groupBy("comparable", *WORTH, "lots").agg(F.count(F.lit(1)).alias("stood")).where("stood = lots"))
    return priced.select("id_config", "provider", "comparable", *values).join(
        best.drop("lots", "stood"), ["comparable", *WORTH], "left_semi").select("id_config", "provider", "price")


# --- prices against hardware --------------------------------------------------------

def hedonic_price_gap(offers: DataFrame) -> DataFrame:
    """Each offer's price against the one that a least-squares fit over all offers expects for its hardware.

    The fit explains the logarithm of the price by the sizes, a constant per CPU line and
    the number of GPUs per model.  All it needs are sums of products per CPU line and GPU
    model, which are partly summed up before the shuffle; only these reach the driver.
    """
    rows = written_once(priced_offers(offers).select(
        "id_config", "provider", "price", "cpu_model_1", "cpu_model_2", "gpu", *[F.col(c).cast("double").alias(c) for c in SIZES],
        F.coalesce(F.col("gpu_count"), F.lit(0)).cast("double").alias("gpu_count"), F.log("price").alias("level")))
    # Sizes are taken from their mean in units of their spread, which keeps the sums of products exact enough.
    numbers = [*SIZES, "level"]
    spread = rows.agg(*(F.avg(c).alias(f"mean_{c}") for c in numbers), *(F.stddev_pop(c).alias(f"spread_{c}") for c in numbers)).first()
    if spread["mean_level"] is None:
        return rows.select("id_config", "provider", "price", F.col("price").alias("expected_price"), F.col("price").alias("price_ratio"))
    scaled = {c: (F.col(c) - spread[f"mean_{c}"]) / (spread[f"spread_{c}"] or 1.0) for c in SIZES}
    scaled["level"] = F.col("level") - spread["mean_level"]
    terms = [F.lit(1.0), F.col("gpu_count"), *scaled.values()]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy(*COMPARABLE).agg(*(F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs)).collect()

    lines = sorted({(row.cpu_model_1, row.cpu_model_2) for row in sums}, key=str)
    gpus = sorted({row.gpu for row in sums}, key=str)
    size = len(SIZES) + len(lines) + len(gpus)
    gram, right = np.zeros((size, size)), np.zeros(size)
    for row in sums:
        # Where the line's constant, the GPU count and the sizes stand among all terms.
        at = np.array([len(SIZES) + lines.index((row.cpu_model_1, row.cpu_model_2)), len(SIZES) + len(lines) + gpus.index(row.gpu),
                       *range(len(SIZES))])
        products = np.zeros((len(terms), len(terms)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
        gram[np.ix_(at, at)] += products[:-1, :-1]
        right[at] += products[:-1, -1]
    unit = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    fit = np.linalg.pinv(gram / np.outer(unit, unit), rcond=1e-11, hermitian=True) @ (right / unit) / unit

    spark = offers.sparkSession
    constants = spark.createDataFrame(
        [(*line, float(fit[len(SIZES) + n])) for n, line in enumerate(lines)], "line_1 string, line_2 string, constant double")
    per_gpu = spark.createDataFrame(
        [(gpu, float(fit[len(SIZES) + len(lines) + n])) for n, gpu in enumerate(gpus)], "model string, per_gpu double")
    fitted = F.lit(spread["mean_level"]) + F.col("constant") + F.col("per_gpu") * F.col("gpu_count")
    for value, name in zip(fit.tolist(), SIZES, strict=False):
        fitted += value * scaled[name]
    priced = (rows.join(constants, F.col("cpu_model_1").eqNullSafe(F.col("line_1")) & F.col("cpu_model_2").eqNullSafe(F.col("line_2")))
              .join(per_gpu, F.col("gpu").eqNullSafe(F.col("model"))).withColumn("expected_price", F.exp(fitted)))
    return priced.select("id_config", "provider", "price", "expected_price", (F.col("price") / F.col("expected_price")).alias("price_ratio"))
