"""Mixing sources to target weights by hierarchical budgeting.

Domains, languages and sources form a tree.  A token budget flows down it by
weight.  What a branch can't fill, because its documents run out even when
repeated ``epochs`` times, goes to its siblings first; only what all of them
together can't take goes up to the next level.  Each source then gives its share
as a prefix of its seeded epochs: whole passes over its documents, then the first
documents of one more pass in an order drawn from the seed.

Everything is DataFrame operations.  Only counts per source, per slice of its
order and the documents of one slice are ever brought together, so one source may
hold most of all rows.

Null names of a level are a branch of their own.  Texts that are null or empty cost
nothing, and a source that has only such texts stays as it is.  Equal rows share a
place in the order and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.common import durable

LEVELS = ("domain", "language", "source")
SLICE_SHIFT = 50
"""A source's order is cut into 4,096 slices, of which only one is looked at row by row."""
SMALL_PLAN = 20_000
"""Sources up to which the plan is sent to every task; beyond, it is joined."""


def tokens_of(text: Column) -> Column:
    """A text's tokens at four bytes each, as byte-level vocabularies need for English."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def weight_of(name: Column, weights: Mapping[str, float], other: float) -> Column:
    chosen = F.lit(float(other))
    for value, weight in weights.items():
        chosen = F.when(name == value, float(weight)).otherwise(chosen)
    return chosen


def share_out(nodes: DataFrame, parent: list[str], budget: Column) -> DataFrame:
    """Split each parent's budget among its children by ``weight``, none above its ``room``: column ``budget``.

    Sorted by room per weight, the children that run full come first; all others
    get the same amount per weight, which is the largest that any place in that
    order would give.
    """
    by_fill = Window.partitionBy(*parent).orderBy(
        F.expr("room / nullif(weight, 0)").asc_nulls_last(), LEVELS[len(parent)])
    before = F.coalesce(F.sum("room").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    rate = (budget - before) / F.when(behind > 0, behind)
    return nodes.withColumn("rate", rate).withColumn(
        "budget", F.least(F.col("room").cast("double"), F.col("weight") * F.coalesce(
            F.max("rate").over(Window.partitionBy(*parent)), F.lit(0.0)))).drop("rate")


def budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float, epochs: int) -> DataFrame:
    """The tokens that each source, given as a struct ``leaf``, is to give from its ``supply``: ``budget``."""
    rows = leaves.select("leaf.*", "supply", (F.col("supply") * epochs).alias("room"))
    above = None
    for depth, level in enumerate(LEVELS):
        path, parent = LEVELS[:depth + 1], LEVELS[:depth]
        named = weights.get(level, {})
        nodes = rows.groupBy(*path).agg(F.sum("room").alias("room"), F.sum("supply").alias("supply")).withColumn(
            "weight", weight_of(F.col(level), named, named.get("*", 1.0)))
        if above is None:
            nodes = nodes.withColumn("above", F.lit(float(total)))
        else:
            nodes = nodes.withColumn("branch", F.struct(*parent)).join(above, "branch")
        shared = share_out(nodes, list(parent), F.col("above"))
        above = shared.select(F.struct(*path).alias("branch"), F.col("budget").alias("above"))
    return shared.select(F.struct(*LEVELS).alias("leaf"), "supply", "budget")


def _place(seed: int, passes: Column, key: Column, tokens: Column) -> Column:
    """A document's place in the order of the pass after ``passes`` whole ones, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), passes, key, tokens), 2)


def limits(facts: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, epochs: int, seed: int) -> DataFrame:
    """Per source: its whole passes and the last place it gives of one more, from ``leaf``, ``key`` and ``tokens``."""
    leaves = facts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
    total = (leaves.agg(F.sum("supply")).first()[0] or 0) * share
    passes = F.coalesce(F.floor(F.expr("budget / nullif(supply, 0)") + 1e-9), F.lit(1)).cast("int")
    plan = durable(budgets(leaves, weights, total, epochs).withColumn("passes", passes).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("passes") * F.col("supply"), F.lit(0.0))))
    placed = facts.join(sized(plan.select("leaf", "passes", "rest")), "leaf").withColumn(
        "place", _place(seed, F.col("passes"), F.col("key"), F.col("tokens"))).withColumn(
        "slice", F.shiftright("place", SLICE_SHIFT))
    slices = placed.groupBy("leaf", "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    through = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice"))
    cut = durable(slices.withColumn("before", through - F.col("tokens")).filter("before <= rest").groupBy("leaf").agg(
        F.max("slice").alias("cut"), F.max("before").alias("before")))
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    within = placed.join(sized(cut), "leaf").filter("slice = cut").withColumn("reached", reached).filter(
        "reached <= rest").groupBy("leaf").agg(F.max("place").alias("within"))
    whole = F.shiftleft("cut", SLICE_SHIFT) - 1
    return plan.join(cut, "leaf", "left").join(within, "leaf", "left").select(
        "leaf", "passes", F.greatest(whole, "within").alias("last_place"))


def sized(side: DataFrame) -> DataFrame:
    """A table per source, sent to every task if it is small and joined by a shuffle if not."""
    return F.broadcast(side) if side.count() <= SMALL_PLAN else side


def mix(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        share: float = 1.0, epochs: int = 2, seed: int = 7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The chosen documents, once for every epoch that takes them, with all their columns and a new ``mix_epoch``.

    ``levels`` gives the column of each level of the tree, ``weights`` the weights
    by name (``*`` for all others, 1 if absent), and ``share`` the size of the
    mixture against all tokens on hand.
    """
    leaf = F.struct(*(levels[level].cast("string").alias(level) for level in LEVELS))
    facts = durable(documents.select(leaf.alias("leaf"), F.col(key).alias("key"), tokens_of(F.col(text)).alias("tokens")))
    plan = durable(limits(facts, weights, share, epochs, seed))
    kept = documents.drop("mix_epoch").columns
    rows = documents.select(F.struct(*kept).alias("row"), leaf.alias("leaf"), F.col(key).alias("key"),
                            tokens_of(F.col(text)).alias("tokens"))
    more = _place(seed, F.col("passes"), F.col("key"), F.col("tokens")) <= F.col("last_place")
    copies = F.col("passes") + F.coalesce(more, F.lit(False)).cast("int")
    return rows.join(sized(plan), "leaf").withColumn("copies", copies).filter("copies > 0").select(
        "row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("mix_epoch"))
