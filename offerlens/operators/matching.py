"""Matching the own catalog to competitor offers.

Both matchers work on distinct hardware *specs* rather than rows: the rules depend
only on spec columns, so own rows sharing a spec (names repeat) and offers sharing
a spec are matched once and joined back to their ids at the end.

CPU matching without GPUs, per own spec and provider:

1. tier: ``cpu_model_2`` equal, SILVER and GOLD one tier, NULL equal NULL;
2. RAM type: the own type if the provider has it in the tier, else unknown;
3. block: equal family, sockets and cores (an equi-join);
4. exact: equal model number, RAM, disks and clock wins outright (flag 1);
5. generation rule per family, 6. RAM band then nearest RAM,
7. same disk media then the three disk minima, 8. equal clock if any (flag 0).

Each minimum is taken over the survivors of the step before and ties are
kept; there is no backtracking, so a group may end empty.

Pairs grow with the product of both sides, so they are never shuffled, sorted or written.
Offers travel in packs, and pairs come into being one by one where they are filtered or
summed up (``beside``).  All minima of a group come from a first pass over the pairs; they
are joined to the own side, and a stage is then a filter over the pairs of a second pass.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions.cpu import tier
from offerlens.session import written_once

SPEC = schemas.SPEC_COLUMNS
GPU_SPEC = ["gpu", "gpu_count"]
PAIR_KEY = ["own_key", "provider"]
PAIR_IDS = ["company_conf_id", "competitor_conf_id"]
# Lines whose generation compares the first two characters of the model number.
PREFIX_LINES = ("E3", "E5", "E", "W")
# Lines whose generation compares character 2 by class.
CLASS_LINES = ("SILVER", "GOLD")
CLASS_SETS = (("1", "2"), ("3", "4"))
# Families whose generation compares trailing characters.
AMD_FAMILIES = ("RYZEN", "EPYC")
# Own RAM below this (GB) uses the wide band, else the narrow one.
RAM_BAND_SPLIT = 128
DISKS = ("hdd_size", "ssd_size", "nvme_size")
# What a pair agrees on besides provider, tier and RAM type.
BLOCK = ("cpu_model_1", "cpu_count", "cores")
# Rows that travel together in one pack.
PACK_ROWS = 10_000
# Packed rows for each task that opens packs.
TASK_ROWS = 2_500


def spec_key(cols: list[str]) -> Column:
    """Deterministic key of a spec (NULLs kept distinct from any text)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def own_rows(own: DataFrame, cols: list[str] = SPEC) -> DataFrame:
    return own.select("uuid", F.col("id_config").alias("company_conf_id"), *cols, spec_key(cols).alias("own_key"))


def offer_rows(offers: DataFrame, cols: list[str] = SPEC) -> DataFrame:
    return offers.select(F.col("id_config").alias("competitor_conf_id"), "provider", *cols,
                         spec_key(["provider"] + cols).alias("offer_key"))


def own_specs(rows: DataFrame, cols: list[str] = SPEC) -> DataFrame:
    return each_own(rows, cols).dropDuplicates(["own_key"])


def offer_specs(rows: DataFrame, cols: list[str] = SPEC) -> DataFrame:
    return each_offer(rows, cols).dropDuplicates(["offer_key"])


def each_own(rows: DataFrame, cols: list[str] = SPEC, ids: list[str] = ()) -> DataFrame:
    """The specs of own rows, one row per own row, with the columns ``ids``."""
    return rows.select("own_key", *ids, *[F.col(c).alias("o_" + c) for c in cols])


def each_offer(rows: DataFrame, cols: list[str] = SPEC, ids: list[str] = ()) -> DataFrame:
    """The specs of offers, one row per offer, with the columns ``ids``."""
    return rows.select("offer_key", "provider", *ids, *[F.col(c).alias("r_" + c) for c in cols])


def packed(rows: DataFrame, key: str) -> DataFrame:
    """Rows packed into arrays of about ``PACK_ROWS`` that agree in ``key``, written to the checkpoint folder."""
    rest = [c for c in rows.columns if c != key]
    packs = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / PACK_ROWS).alias("packs"))
    dealt = rows.join(packs, key).withColumn("pack", F.pmod(F.xxhash64(*rest), F.col("packs")))
    return written_once(dealt.groupBy(key, "pack").agg(F.collect_list(F.struct(*rest)).alias("packed")))


def beside(rows: DataFrame, packs: DataFrame, key: str) -> DataFrame:
    """Each row with every packed row that agrees with it in ``key``.

    Only rows and packs are shuffled, and by pack, so that no task gets all pairs of a frequent key.
    """
    wanted = rows.join(packs.select(key, "pack"), key)
    return opened(wanted, packs, key).select(*rows.columns, F.inline("packed"))


def opened(wanted: DataFrame, packs: DataFrame, key: str) -> DataFrame:
    """Rows beside the packs that they name, in a number of tasks that grows with the packed rows.

    Packs are small next to the pairs that they hold, so tasks dealt out by size would be too few.
    """
    rows = packs.agg(F.sum(F.size("packed"))).first()[0] or 0
    tasks = rows // TASK_ROWS + 1
    return wanted.repartition(tasks, key, "pack").join(packs.repartition(tasks, key, "pack"), [key, "pack"])


def with_each_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Pair every row with every competitor.

    The competitor set is a dimension of a handful of names (the distinct
    ``provider`` values), computed once as a scalar subquery with partial
    aggregation and exploded per row, so the plan has no cartesian join and
    nothing of the data's size moves.
    """
    names = providers.select(F.array_sort(F.collect_set("provider"))).scalar()
    return df.select("*", F.explode(names).alias("provider"))


def _ram_types(offers: DataFrame) -> DataFrame:
    """The known RAM types that each provider lists in each CPU tier."""
    return offers.groupBy(F.col("provider").alias("t_provider"), tier(F.col("r_cpu_model_2")).alias("t_tier")).agg(
        F.collect_set("r_ram_type").alias("types"))


def _with_ram_type(df: DataFrame) -> DataFrame:
    """Settle on the own RAM type where it is among ``types``, else on unknown types (NULL)."""
    return df.withColumn("match_ram_type", F.when(F.array_contains("types", F.col("o_ram_type")), F.col("o_ram_type"))
                         ).drop("t_provider", "t_tier", "types")


def resolve_ram_type(own: DataFrame, offers: DataFrame) -> DataFrame:
    """Per own spec and provider, the RAM type to match on (NULL: only unknown types)."""
    own_tier = tier(F.col("o_cpu_model_2"))
    return _with_ram_type(with_each_provider(own, offers).join(
        _ram_types(offers), (F.col("provider") == F.col("t_provider")) & own_tier.eqNullSafe(F.col("t_tier")), "left"))


def _own_blocks(own: DataFrame, offers: DataFrame) -> DataFrame:
    """Own specs at each provider (``at``), with the block of offers that they may match."""
    typed = _with_ram_type(own.withColumn("tier", tier(F.col("o_cpu_model_2"))).join(
        _ram_types(offers).withColumn("at", F.col("t_provider")), F.col("tier").eqNullSafe(F.col("t_tier"))))
    shared = ["o_" + c for c in BLOCK]
    return typed.dropna(subset=["at", *shared]).withColumn("block", _block("at", "tier", "match_ram_type", *shared)).drop(
        "tier", "match_ram_type", *shared)


def _offer_blocks(offers: DataFrame) -> DataFrame:
    shared = ["r_" + c for c in BLOCK]
    return offers.withColumn("tier", tier(F.col("r_cpu_model_2"))).withColumn(
        "block", _block("provider", "tier", "r_ram_type", *shared)).drop(
        "tier", "r_cpu_model_2", "r_ram_type", "r_cpu_gen", *shared)


def _block(*cols: str) -> Column:
    """One text for the values of ``cols``, NULL equal to NULL only."""
    return F.to_json(F.array(*(F.col(c).cast("string") for c in cols)))


def _eq(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def _from_end(text: Column, place: int) -> Column:
    return F.when(F.length(text) >= place, F.substring(text, -place, 1))


def _class(number: Column) -> Column:
    """Class of a model number by its second character; NULL outside the classes."""
    second = F.substring(number, 2, 1)
    return F.when(second.isin(*CLASS_SETS[0]), "class 1").when(second.isin(*CLASS_SETS[1]), "class 2")


def _generation_wanted(mode: str) -> Column:
    """What the first generation rule that fits an own spec asks of an offer; NULL if no offer can meet it."""
    number, line = F.col("o_cpu_gen"), F.col("o_cpu_model_2")
    amd = F.concat(F.lit("second last "), _from_end(number, 2))
    if mode == "corrected":
        amd = F.when(number.rlike("[0-9]$"), F.concat(F.lit("last "), _from_end(number, 1))).otherwise(amd)
    return (F.when(line.isin(*CLASS_LINES) & _class(number).isNotNull(), _class(number))
            .when(line.isin(*PREFIX_LINES), F.concat(F.lit("first "), F.substring(number, 1, 2)))
            .when(F.col("o_cpu_model_1").isin(*AMD_FAMILIES), amd)
            .otherwise("any"))


def _generations_met() -> Column:
    """Everything of what own specs may ask that an offer's model number meets."""
    number = F.col("r_cpu_gen")
    return F.array(F.lit("any"), _class(number), F.concat(F.lit("first "), F.substring(number, 1, 2)),
                   F.concat(F.lit("last "), _from_end(number, 1)), F.concat(F.lit("second last "), _from_end(number, 2)))


def _identity(side: str) -> Column:
    """The values in which the sides of an exact pair agree; NULL if one is unknown."""
    return F.concat(*(F.concat(F.col(side + c).cast("string"), F.lit("/"))
                      for c in ("cpu_gen", "ram", *DISKS, "frequency")))


def _media(side: str) -> Column:
    """Which disk media a spec has."""
    return F.concat(*((F.col(side + c) != 0).cast("string") for c in DISKS))


def _judging(own: DataFrame, offers: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with all that pairs are judged by, worked out once per spec instead of once per pair.

    Offer RAM must lie within ½×–2× of own RAM below 128 GB, else ¾×–1¼×, ends included.
    """
    ram = F.col("o_ram").cast("double")
    small = ram < RAM_BAND_SPLIT
    return (own.withColumns({"o_wants": _generation_wanted(mode), "o_identity": _identity("o_"), "o_media": _media("o_"),
                             "o_ram_from": F.when(small, ram / 2).otherwise(3 * ram / 4),
                             "o_ram_to": F.when(small, ram * 2).otherwise(5 * ram / 4)}),
            offers.withColumns({"r_meets": _generations_met(), "r_identity": _identity("r_"), "r_media": _media("r_")}))


def compared(pairs: DataFrame, mode: str = "reference", also: list[str] = ()) -> DataFrame:
    """How the two sides of each pair differ, with the columns ``also`` as they are.

    Reference mode minimizes the offer's NVMe size, corrected mode the NVMe difference.
    """
    apart = {c: F.abs(F.col("r_" + c) - F.col("o_" + c)) for c in ("ram", *DISKS)}
    if mode != "corrected":
        apart["nvme_size"] = F.col("r_nvme_size")
    return pairs.select(
        "own_key", "offer_key", "provider", "r_ram", *also,
        _eq("o_identity", "r_identity").alias("exact"),
        F.coalesce(F.array_contains("r_meets", F.col("o_wants")), F.lit(False)).alias("generation"),
        F.coalesce(F.col("r_ram").between(F.col("o_ram_from"), F.col("o_ram_to")), F.lit(False)).alias("in_band"),
        _eq("o_media", "r_media").alias("same_media"), _eq("o_frequency", "r_frequency").alias("same_clock"),
        apart["ram"].alias("ram_diff"), *(apart[c].cast("long").alias("by_" + c) for c in DISKS))


def _orders() -> dict[str, Column]:
    """Numbers that sort pairs by RAM difference (below 2**29 GB), then by each disk difference or by clock.

    The last one sorts by the sum of all disk differences and an unequal clock.  A pair at
    all three disk minima at once also has the smallest sum, so among such pairs its
    minimum tells whether one has an equal clock.
    """
    ram = F.shiftleft(F.col("ram_diff").cast("long"), 34)
    disks = {c: F.col("by_" + c) for c in DISKS}
    last = 2 * reduce(Column.__add__, disks.values()) + (~F.col("same_clock")).cast("long")
    return {name: ram + then for name, then in {**disks, "clock": last}.items()}


def cpu_stages(own: DataFrame, offers: DataFrame, mode: str = "reference", ids: list[str] = ()) -> dict[str, DataFrame]:
    """The pairs that each stage of the CPU matcher keeps, in order.

    Both sides hold one row per spec or, to get pairs of products and offers, one per product
    and offer with the columns ``ids``.  All stages but ``block``, ``exact`` and ``matched``
    leave out groups that have an exact pair.
    """
    own, offers = _judging(own, offers, mode)
    packs = packed(_offer_blocks(offers), "block")
    own = written_once(_own_blocks(own, offers))
    near, orders = F.col("in_band") & F.col("generation"), _orders()
    telling = compared(beside(own, packs, "block"), mode).where(F.col("exact") | near)
    least = telling.groupBy("own_key", F.col("provider").alias("at")).agg(
        F.max("exact").alias("any_exact"), F.min(F.when(near, F.col("ram_diff"))).alias("least_ram"),
        *(F.min(F.when(near & F.col("same_media"), order)).alias("least_" + name) for name, order in orders.items()))
    bounded = own.join(least, ["own_key", "at"], "left").withColumn("any_exact", F.coalesce("any_exact", F.lit(False)))
    block = beside(bounded, packs, "block")
    judged = compared(block, mode, [*ids, *(c for c in least.columns if c not in ("own_key", "at"))]).withColumn(
        "total_match", F.col("exact").cast("int"))
    at_least = {name: order == F.col("least_" + name) for name, order in orders.items()}
    steps = {
        "generation": F.col("generation"),
        "ram_band": F.col("in_band"),
        "nearest_ram": F.col("ram_diff") == F.col("least_ram"),
        "disk_presence": F.col("same_media"),
        "nearest_disks": reduce(Column.__and__, (at_least[c] for c in DISKS)),
        "frequency": at_least["clock"],
    }
    stages = {"block": beside(own, packs, "block"), "exact": judged.where(F.col("exact") | ~F.col("any_exact"))}
    kept = ~F.col("any_exact")
    for name, rule in steps.items():
        kept = kept & rule
        stages[name] = judged.where(kept)
    stages["matched"] = judged.where(F.col("exact") | kept)
    return stages


def cpu_sides(own: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Own rows and offers without GPU, keyed by spec."""
    return (own_rows(own.where(F.col("gpu_count") == 0)),
            offer_rows(offers.where(F.col("gpu_count") == 0)))


def expand(spec_pairs: DataFrame, own_side: DataFrame, offer_side: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Join spec-level pairs back to own uuids and offer ids."""
    own_ids = own_side.select(F.col("uuid").alias("own_uuid"), "company_conf_id", "own_key")
    wanted = spec_pairs.select("own_key", "offer_key", "provider", *extra).join(own_ids, "own_key")
    return beside(wanted, packed(offer_side.select("offer_key", "competitor_conf_id"), "offer_key"), "offer_key").select(
        "own_uuid", "company_conf_id", "competitor_conf_id", "provider", *extra)


class Found(NamedTuple):
    """Found pairs before they are written out: each name with the offer specs it matches, and the offers by spec."""

    wanted: DataFrame
    packs: DataFrame

    def pairs(self) -> DataFrame:
        """One row per (company, competitor) pair."""
        return beside(self.wanted, self.packs, "offer_key").select(
            "company_conf_id", "competitor_conf_id", "provider", "total_match")


def found_by_name(spec_pairs: DataFrame, own_side: DataFrame, offer_side: DataFrame) -> Found:
    """Matched spec pairs by company name; where products share a name, the larger flag counts.

    An offer has one spec, so that no pair comes twice.
    """
    wanted = (spec_pairs.select("own_key", "offer_key", "provider", "total_match")
              .join(own_side.select("company_conf_id", "own_key").distinct(), "own_key")
              .groupBy("company_conf_id", "offer_key", "provider").agg(F.max("total_match").cast("int").alias("total_match")))
    return Found(wanted, packed(offer_side.select("offer_key", "competitor_conf_id"), "offer_key"))


def cpu_found(own: DataFrame, offers: DataFrame, mode: str = "reference") -> Found:
    o, r = cpu_sides(own, offers)
    return found_by_name(cpu_stages(own_specs(o), offer_specs(r), mode)["matched"], o, r)


def match_cpu_configs(own: DataFrame, offers: DataFrame, mode: str = "reference") -> DataFrame:
    """Exact-else-closest CPU matches per own server and provider."""
    return cpu_found(own, offers, mode).pairs()


# --- matching with GPUs -----------------------------------------------------

def gpu_sides(own: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Own rows and offers with GPUs, keyed by spec."""
    return (own_rows(own.where(F.col("gpu_count") > 0), GPU_SPEC),
            offer_rows(offers.where(F.col("gpu_count") > 0), GPU_SPEC))


def gpu_stages(own: DataFrame, offers: DataFrame, analogs: DataFrame) -> dict[str, DataFrame]:
    """Spec pairs of the GPU matcher: of the same model, of listed analogs where there are none, and those kept.

    The analog list is directed (own model to substitute) and not transitive; repeated
    entries count once.  Of either kind, pairs with an equal count win if there are any, and
    only those of the same model and count have flag 1.
    """
    listed = analogs.select(F.col("gpu").alias("o_gpu"), F.col("analog").alias("wanted")).distinct()
    wanted = own.withColumns({"wanted": F.col("o_gpu"), "same_model": F.lit(True)}).unionByName(
        own.join(listed, "o_gpu").withColumn("same_model", F.lit(False)))
    rank = 2 * (~F.col("same_model")).cast("int") + (~F.col("same_count")).cast("int")
    pairs = wanted.join(offers, F.col("wanted") == F.col("r_gpu")).withColumn(
        "same_count", _eq("r_gpu_count", "o_gpu_count")).select(
        "own_key", "offer_key", "provider", "same_model", "same_count", rank.alias("rank"))
    best = pairs.groupBy(*PAIR_KEY).agg(F.min("rank").alias("best"))
    judged = pairs.join(best, PAIR_KEY).withColumn("total_match", (F.col("rank") == 0).cast("int"))
    return {"same_model": pairs.where("same_model"), "analogs": judged.where("best >= 2"),
            "matched": judged.where("rank = best")}


def gpu_found(own: DataFrame, offers: DataFrame, analogs: DataFrame) -> Found:
    o, r = gpu_sides(own, offers)
    return found_by_name(gpu_stages(own_specs(o, GPU_SPEC), offer_specs(r, GPU_SPEC), analogs)["matched"], o, r)


def match_gpu_configs(own: DataFrame, offers: DataFrame, analogs: DataFrame) -> DataFrame:
    """Same-model-else-analog GPU matches per own server and provider."""
    return gpu_found(own, offers, analogs).pairs()


# --- assembling and storing -------------------------------------------------

def union_matches(cpu: Found, gpu: Found) -> Found:
    """What both matchers found; a server and an offer are each looked at by one of them only."""
    return Found(cpu.wanted.unionByName(gpu.wanted), cpu.packs.unionByName(gpu.packs))


def as_found(pairs: Found | DataFrame) -> Found:
    """Found pairs for use in several places; they may also be given one by one, with or without their provider."""
    if isinstance(pairs, Found):
        return Found(written_once(pairs.wanted), pairs.packs)
    pairs = pairs if "provider" in pairs.columns else pairs.withColumn("provider", F.lit(None).cast("string"))
    keyed = pairs.withColumn("offer_key", spec_key(["provider", "competitor_conf_id"]))
    return Found(keyed.select("company_conf_id", "offer_key", "provider", "total_match"),
                 packed(keyed.select("offer_key", "competitor_conf_id").distinct(), "offer_key"))


def stored_among(found: Found, stored: DataFrame) -> DataFrame:
    """The found pairs that are stored, with the pack they lie in; looked up from the stored side."""
    places = found.packs.select("offer_key", "pack", F.inline("packed"))
    return (stored.select(*PAIR_IDS).join(places, "competitor_conf_id")
            .join(found.wanted, ["company_conf_id", "offer_key"]))


def without(found: Found, hits: DataFrame) -> DataFrame:
    """The found pairs but for ``hits``, which are taken out of each pack as it is opened."""
    key = ["company_conf_id", "offer_key", "pack"]
    drop = hits.groupBy(*key).agg(F.collect_set("competitor_conf_id").alias("dropped"))
    wanted = found.wanted.join(found.packs.select("offer_key", "pack"), "offer_key").join(drop, key, "left")
    ids = F.col("packed.competitor_conf_id")
    left = F.when(F.col("dropped").isNull(), ids).otherwise(F.array_except(ids, "dropped"))
    return opened(wanted, found.packs, "offer_key").select(
        "company_conf_id", "provider", "total_match", F.explode(left).alias("competitor_conf_id"))


def new_matches(found: Found | DataFrame, stored: DataFrame, mode: str = "reference") -> DataFrame:
    """Found pairs that are not stored yet.

    Corrected mode drops exactly the stored pairs.  Reference mode works per
    provider: when some found pair of a provider is stored, every found pair of
    that provider sharing its company id or its competitor id with such a pair
    is dropped too.  Names and offers are dropped before they are paired.
    """
    found = as_found(found)
    hits = written_once(stored_among(found, stored))
    if mode == "corrected":
        kept = without(found, hits)
    else:
        wanted = found.wanted.join(hits.select("provider", "company_conf_id").distinct(),
                                   ["provider", "company_conf_id"], "left_anti")
        offers = found.packs.select("offer_key", F.inline("packed")).join(
            hits.select("offer_key", "competitor_conf_id").distinct(), ["offer_key", "competitor_conf_id"], "left_anti")
        kept = Found(wanted, packed(offers, "offer_key")).pairs()
    return kept.select(*PAIR_IDS, F.col("total_match").cast("int").alias("total_match"))
