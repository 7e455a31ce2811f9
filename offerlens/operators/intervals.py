"""Successive rows and unbroken times, for keys that may hold a large share of all rows.

A key's rows are never sorted in one task as a whole: each period of its time is worked
through apart, and only what is left of the periods meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, key: str, place: Column, period: Column) -> DataFrame:
    """Add ``before`` and ``after``: the ``place`` of the row before and after each one with the same ``key``.

    ``period`` must grow with ``place``.
    """
    placed = rows.withColumns({"_place": place, "_period": period})
    within = Window.partitionBy(key, "_period").orderBy("_place")
    across = Window.partitionBy(key).orderBy("_period")
    periods = placed.groupBy(key, "_period").agg(F.min("_place").alias("first"), F.max("_place").alias("last")).select(
        key, "_period", F.lag("last").over(across).alias("_earlier"), F.lead("first").over(across).alias("_later"))
    return placed.join(periods, [key, "_period"]).withColumns({
        "before": F.coalesce(F.lag("_place").over(within), "_earlier"),
        "after": F.coalesce(F.lead("_place").over(within), "_later"),
    }).drop("_place", "_period", "_earlier", "_later")


def _joined(spans: DataFrame, by: list[str], least: list[str]) -> DataFrame:
    """Spans that touch or overlap as one."""
    in_order = Window.partitionBy(*by).orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    number = F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return spans.withColumn("_apart", apart).withColumn("_number", number).groupBy(*by, "_number").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), *(F.min(c).alias(c) for c in least)).drop("_number")


def unbroken(spans: DataFrame, by: list[str], least: list[str] = ()) -> DataFrame:
    """The unbroken times from ``start`` to before ``stop`` of each key, and the least value of other columns in each.

    Spans that touch or overlap become one.  They are joined within each quarter of a year
    first, and then across quarters.
    """
    quarters = _joined(spans.withColumn("_quarter", F.date_trunc("quarter", "start")), [*by, "_quarter"], least)
    return _joined(quarters.drop("_quarter"), by, least)
