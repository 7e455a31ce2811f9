"""Lasting shifts in competitors' prices, told apart from promotions of a few days and small wobbles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.history import is_price

LASTING = 4
"""How many priced days off the level weigh as much as a move to another level."""
WOBBLE = 0.05
"""A price that differs by this share, or by more, is fully off the level."""
UNIT = 1_000_000
SHIFTS = "id_config string, date date, previous_price double, price double, n_days long"


def fit_levels(prices: np.ndarray, lasting: int = LASTING, wobble: float = WOBBLE) -> np.ndarray:
    """The price level that each day of a series belongs to, at the least total cost.

    A day costs its distance to the level, 1 at most, and each move to another level
    costs ``lasting``.  So a promotion is a new level only if it holds for more than twice
    as many days, and a last price if it holds for more than as many.  The best level of a
    stretch is always one of its prices, which makes trying these exact.
    """
    known, at = np.unique(prices, return_inverse=True)
    logs = np.log(known)
    best = np.zeros(len(known), np.int64)
    moved, origin = np.zeros((len(prices), len(known)), bool), np.zeros(len(prices), int)
    for day, price in enumerate(at):
        if day:
            origin[day] = best.argmin()
            move = best[origin[day]] + lasting * UNIT
            moved[day] = move <= best
            best = np.minimum(best, move)
        best = best + np.rint(np.minimum(np.abs(logs - logs[price]) / wobble, 1) * UNIT).astype(np.int64)
    levels, level = np.empty(len(prices)), best.argmin()
    for day in range(len(prices) - 1, -1, -1):
        levels[day] = known[level]
        if moved[day, level]:
            level = origin[day]
    return levels


def price_change_points(prices: DataFrame, lasting: int = LASTING, wobble: float = WOBBLE) -> DataFrame:
    """One row per lasting shift: its first day, the levels before and after, and the priced days the new one holds.

    The lowest price of a day counts; prices that are NULL, not finite or not positive don't.
    A series has one price per calendar day at most, however many rows a configuration has,
    and series of a single price never leave the JVM.
    """
    if lasting < 1 or wobble <= 0:
        raise ValueError("a shift must last a day at least, and the wobble be positive")
    daily = (prices.where(is_price(F.col("price")) & F.col("id_config").isNotNull() & F.col("date").isNotNull())
             .groupBy("id_config", "date").agg(F.min("price").alias("price")))
    series = (daily.groupBy("id_config")
              .agg(F.sort_array(F.collect_list(F.struct("date", "price"))).alias("days"),
                   F.min("price").alias("low"), F.max("price").alias("high"))
              .where("low < high").select("id_config", "days"))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = batch.column("days")
            dates, amounts = days.values.field("date"), days.values.field("price").to_numpy()
            bounds = days.offsets.to_numpy()
            row, first, before, after, held = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)], [np.empty(0)], [np.empty(0, int)]
            for n, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                levels = fit_levels(amounts[start:stop], lasting, wobble)
                turns = np.flatnonzero(np.diff(levels)) + 1
                row.append(np.full(len(turns), n))
                first.append(start + turns)
                before.append(levels[turns - 1])
                after.append(levels[turns])
                held.append(np.diff(turns, append=len(levels)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id_config").take(pa.array(np.concatenate(row))), dates.take(pa.array(np.concatenate(first))),
                 *(pa.array(np.concatenate(values)) for values in (before, after, held))],
                names=["id_config", "date", "previous_price", "price", "n_days"])

    return series.mapInArrow(shifts, SHIFTS).withColumn("change", F.col("price") - F.col("previous_price"))
