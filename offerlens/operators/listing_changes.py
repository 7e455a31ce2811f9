"""What successive fetches of listing pages say about competitors' offers.

A page slot is one listing page of a provider, fetched again and again.  All functions
take the outcomes of the pages (``feeds.page_outcomes``), so that no page is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators import feeds
from offerlens.operators.intervals import unbroken, with_neighbours

END_OF_TIME = "9999-12-31"


def successive_fetches(outcomes: DataFrame) -> DataFrame:
    """The pages that could be read, empty ones included, with the fetches before and after each in its slot."""
    read = outcomes.where(~F.col("refusal.stage").eqNullSafe("envelope")).select(*feeds.PAGE_KEYS).distinct()
    slot = F.to_json(F.struct("provider", "dialect", "region", "page_no"))
    return with_neighbours(read.withColumn("slot", slot), "slot", F.struct("fetched_at", "page_id"),
                           F.date_trunc("month", "fetched_at"))


def listing_changes(outcomes: DataFrame) -> DataFrame:
    """Configurations added, removed or repriced against the previous usable fetch of the same page slot.

    Each page's offers count once as the newer and once as the older side of a comparison,
    so a single grouping by page and configuration finds every difference.  A configuration
    listed repeatedly has its lowest price and position.
    """
    fetches = successive_fetches(outcomes).select("page_id", F.col("before.page_id").alias("before"),
                                                  F.col("after.page_id").alias("after"))
    listed = feeds.readable_offers(outcomes).groupBy("page_id", "id_config").agg(
        F.min("pos").alias("pos"), F.min("price").alias("price"))
    pairs = F.array(F.struct(F.col("page_id").alias("newer"), F.col("before").alias("older"), F.lit(True).alias("new")),
                    F.struct(F.col("after").alias("newer"), F.col("page_id").alias("older"), F.lit(False).alias("new")))
    sides = (listed.join(fetches, "page_id").select("id_config", "pos", "price", F.inline(pairs))
             .where(F.col("newer").isNotNull() & F.col("older").isNotNull()))
    both = sides.groupBy("newer", "older", "id_config").agg(*[
        F.min(F.when(F.col("new") == new, F.col(column))).alias(f"{side}_{column}")
        for side, new in (("new", True), ("old", False)) for column in ("pos", "price")])
    change = (F.when(F.col("old_pos").isNull(), "added").when(F.col("new_pos").isNull(), "removed")
              .when(~F.col("new_price").eqNullSafe(F.col("old_price")), "repriced"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        F.col("newer").alias("page_id"), "change", F.coalesce("new_pos", "old_pos").alias("pos"),
        F.col("older").alias("previous_page_id"), "id_config", "old_price", "new_price")


def listing_lifetimes(outcomes: DataFrame) -> DataFrame:
    """The unbroken times that each configuration was on offer, and the page and position it was first listed at.

    A page stands until its slot is fetched again, and the last one for good; a
    configuration is on offer while any page that lists it stands.  Failed fetches end nothing.
    """
    forever = F.lit(END_OF_TIME).cast("timestamp")
    standing = successive_fetches(outcomes).select(
        "page_id", F.col("fetched_at").alias("start"), F.coalesce(F.col("after.fetched_at"), forever).alias("stop")
    ).where(F.col("stop") > F.col("start"))
    listed = feeds.readable_offers(outcomes).groupBy("page_id", "id_config", "provider").agg(F.min("pos").alias("pos"))
    spans = listed.join(standing, "page_id").select("id_config", "provider", "start", "stop",
                                                    F.struct("start", "page_id", "pos").alias("first"))
    return unbroken(spans, ["id_config", "provider"], ["first"]).select(
        "first.page_id", "first.pos", "id_config", "provider", F.col("start").alias("listed_from"),
        F.nullif(F.col("stop"), forever).alias("listed_until"))
