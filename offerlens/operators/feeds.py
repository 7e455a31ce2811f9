"""Per-dialect normalization of listing records into the common offer schema.

Each dialect reader turns records into the same set of parsed field columns plus
``refusal``: the stage that refuses the record or its whole page and the reason
(NULL when the record parses).  A page without records keeps one row without
position.  So offers, refused rows and the pages that were read all come from one
pass over the pages of each dialect.  ``conform`` casts parsed rows to the
18-column offer schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions import cpu, disks, hardware
from offerlens.functions.keys import config_id
from offerlens.functions.text import blank_to_null, keep_rows, num_or_null, replace, strip, token
from offerlens.operators.validate import record_errors
from offerlens.sources.html_cards import page_cards
from offerlens.sources.pages import page_records, utc_day

PAGE_KEYS = ["page_id", "provider", "dialect", "region", "page_no", "fetched_at"]
FIELD_COLUMNS = [
    *PAGE_KEYS, "pos",
    "cpu_name", "cpu_count", "cpu_model_1", "cpu_model_2", "cpu_gen", "model_ok",
    "hdd_size", "ssd_size", "nvme_size", "disk_ok", "gpu_text",
    "gpu", "gpu_count", "cores", "frequency", "ram", "ram_type", "price", "datacenter", "refusal",
]
# Order in which failing fields are reported.
GRAMMAR_STEPS = ["cpu_count", "cpu_name", "disks", "gpu", "ram", "cores_frequency", "price"]
# Literal marker replaced in CPU text before the vendor is stripped.
CPU_MASK = ("xx*", "XX")


def _get(path: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col("rec"), f"$.{path}", kind)


def _keys() -> list[Column]:
    return [*map(F.col, PAGE_KEYS), F.col("pos").cast("int").alias("pos"), F.col("refusal")]


def _grammar(oks: dict[str, str]) -> Column:
    expr = None
    for step in GRAMMAR_STEPS:
        ok = oks.get(step)
        if ok is None:
            continue
        bad = ~F.coalesce(F.col(ok), F.lit(False))
        expr = F.when(bad, F.lit(step)) if expr is None else expr.when(bad, F.lit(step))
    return expr


def _refused(stage: str, reason: Column) -> Column:
    """The stage and the reason of a refusal, NULL without a reason."""
    return F.when(reason.isNotNull(), F.struct(F.lit(stage).alias("stage"), reason.alias("reason")))


def _finish(df: DataFrame, oks: dict[str, str]) -> DataFrame:
    unread = F.when(F.col("pos").isNotNull(), _grammar(oks))
    df = df.withColumn("refusal", F.coalesce("refusal", _refused("grammar", unread)))
    return df.select(*FIELD_COLUMNS)


def _records(pages: DataFrame, dialect: str) -> DataFrame:
    recs = page_records(pages.where(F.col("dialect") == dialect))
    return recs.withColumn("errors", F.when(F.col("pos").isNotNull(), record_errors(F.col("rec"), dialect)))


def _json_common() -> list[Column]:
    """Raw fields shared by the two nested JSON dialects."""
    return [
        _get("hardware.cpu.number_cores", "int").alias("cores"),
        _get("hardware.ram.volume", "int").alias("ram"),
        _get("common.location").alias("datacenter"),
        # The first element is read by path: casting the whole list to an array
        # would copy every element of it.  A JSON null element still counts.
        _get("hardware.cpu.items[0]", "variant").alias("_cpu_item"),
        _get("common.conditions.items[0]", "variant").alias("_cond"),
    ]


def _json_common_stage(df: DataFrame) -> DataFrame:
    df = df.withColumns({
        "_ghz": F.try_variant_get(F.col("_cpu_item"), "$.ghz", "string"),
        "_current": F.variant_get(F.col("_cond"), "$.prices.current", "variant"),
    })
    df = df.withColumns({
        "frequency": num_or_null(F.col("_ghz")),
        "price": F.try_variant_get(F.col("_current"), "$", "double"),
    })
    return df.withColumns({
        "cf_ok": F.col("_cpu_item").isNotNull() & (F.col("_ghz").isNull() | F.col("frequency").isNotNull()),
        "price_ok": F.col("_cond").isNotNull() & F.col("_current").isNotNull(),
        "ram_ok": F.col("ram").isNotNull(),
    })


def flat_fields(recs: DataFrame, mode: str = "reference") -> DataFrame:
    """Flat records: CPU from ``cpu_vendor_short``, disks and GPU from ``disk_desc``."""
    df = recs.select(*_keys(),
                     cpu.strip_vendor(_get("cpu_vendor_short")).alias("_cpu"),
                     _get("disk_desc").alias("_disks"), _get("cpu_vendor").alias("_vendor"),
                     _get("memory", "bigint").alias("_memory"), _get("memory_type").alias("_mtype"),
                     _get("price").alias("_price"), _get("cpu_cores", "int").alias("cores"))
    df = cpu.take_count(df, "_cpu", "cpu_name", "cpu_count", "count_ok")
    df = cpu.split_models(df, "cpu_name", "offer")
    df = disks.spaced_text(df, "_disks", mode)
    df = hardware.flat_gpu(df, "gpu_text", mode)
    df = df.withColumn("_vparts", F.split(F.col("_vendor"), ",", -1))
    freq = num_or_null(strip(replace(F.lower(token(F.split(token(F.col("_vparts"), 1), "-", -1), 0)), "ггц", "")))
    df = df.withColumns({
        "frequency": freq,
        "ram": F.floor(F.col("_memory") / F.lit(1000)).cast("int"),
        "ram_type": hardware.first_word_upper(F.col("_mtype")),
        "price": num_or_null(F.col("_price")),
        "datacenter": F.lit(None).cast("string"),
    })
    df = df.withColumns({
        "cf_ok": (F.size("_vparts") >= 2) & F.col("frequency").isNotNull(),
        "price_ok": F.col("_price").isNull() | F.col("price").isNotNull(),
        "ram_ok": F.col("_memory").isNotNull(),
    })
    return _finish(df, {"cpu_count": "count_ok", "cpu_name": "model_ok", "disks": "disk_ok", "gpu": "gpu_ok",
                        "ram": "ram_ok", "cores_frequency": "cf_ok", "price": "price_ok"})


def base_fields(recs: DataFrame, mode: str = "reference") -> DataFrame:
    """Base records: text CPU description with Xeon/Core added, compact disk text."""
    df = recs.select(*_keys(),
                     cpu.strip_vendor(replace(_get("hardware.cpu.description"), *CPU_MASK)).alias("_cpu"),
                     _get("hardware.hard_drive.description").alias("_disks"), *_json_common())
    df = cpu.take_count(df, "_cpu", "_name0", "cpu_count", "count_ok")
    name = F.col("_name0")
    name = F.when(name.rlike(r"^E\d*-"), F.concat(F.lit("Xeon "), name)).otherwise(name)
    df = df.withColumn("_name1", name)
    df = df.withColumn("cpu_name", F.when(F.col("_name1").rlike(r"^i"), F.concat(F.lit("Core "), F.col("_name1")))
                       .otherwise(F.col("_name1")))
    df = cpu.split_models(df, "cpu_name", "offer")
    df = disks.compact_text(df, "_disks", mode)
    df = _json_common_stage(df).withColumns({
        "gpu_text": F.lit(None).cast("string"), "gpu": F.lit(None).cast("string"), "gpu_count": F.lit(0),
        "ram_type": F.lit(None).cast("string"),
    })
    return _finish(df, {"cpu_count": "count_ok", "cpu_name": "model_ok", "disks": "disk_ok",
                        "ram": "ram_ok", "cores_frequency": "cf_ok", "price": "price_ok"})


def sale_fields(recs: DataFrame, mode: str = "reference") -> DataFrame:
    """Sale records: CPU from the first CPU item, disk item lists, optional graphics."""
    items = F.transform(_get("hardware.hard_drive.items", "array<variant>"), lambda e: F.struct(
        F.try_variant_get(e, "$.name", "string").alias("name"),
        F.try_variant_get(e, "$.volume", "string").alias("volume"),
        F.try_variant_get(e, "$.count", "string").alias("count")))
    graphics = F.variant_get(F.col("rec"), "$.hardware.graphics", "variant")
    df = recs.select(*_keys(), *_json_common(), items.alias("_items"),
                     _get("hardware.cpu.number", "int").alias("cpu_count"),
                     (graphics.isNotNull() & ~F.is_variant_null(graphics)).alias("_has_gpu"),
                     _get("hardware.graphics.items").alias("_gpu_items"),
                     _get("hardware.graphics.number", "int").alias("_gpu_number"),
                     _get("hardware.ram.type").alias("_mtype"))
    df = df.withColumn("_ctoks", F.split(cpu.strip_vendor(replace(
        F.try_variant_get(F.col("_cpu_item"), "$.name", "string"), *CPU_MASK)), " ", -1))
    t = F.col("_ctoks")
    t0, t1, t2 = token(t, 0), token(t, 1), token(t, 2)
    head = F.when(t1.isNotNull(), F.concat(t0, F.lit(" "), t1)).otherwise(t0)
    df = df.withColumns({
        "cpu_name": F.when(t2.isNotNull() & ~t2.contains("GHz"), F.concat(head, F.lit(" "), t2)).otherwise(head),
        "count_ok": F.col("cpu_count").isNotNull(),
    })
    df = cpu.split_models(df, "cpu_name", "offer")
    # A sale name needs three words to be accepted, though two can be split.
    df = df.withColumn("name_ok", F.col("model_ok") & (F.size("_ctoks") >= 3))
    df = disks.sale_items(df, "_items", mode)
    g = hardware.sale_gpu(F.col("_gpu_items"), F.col("_gpu_number"), F.col("_has_gpu"), mode)
    df = _json_common_stage(df).withColumns({
        "gpu_text": F.lit(None).cast("string"), "gpu": g["gpu"], "gpu_count": g["gpu_count"], "gpu_ok": g["ok"],
        "ram_type": hardware.first_word_upper(F.col("_mtype")),
    })
    return _finish(df, {"cpu_count": "count_ok", "cpu_name": "name_ok", "disks": "disk_ok", "gpu": "gpu_ok",
                        "ram": "ram_ok", "cores_frequency": "cf_ok", "price": "price_ok"})


def html_fields(cards: DataFrame, mode: str = "reference") -> DataFrame:
    """HTML cards: CPU after the word сервера, clock and cores from the subtitle, disk markup."""
    df = cards.select(*_keys(), F.split(F.col("title"), "сервера", -1).alias("_tparts"),
                      F.col("subtitle").alias("_sub"), F.col("ram").alias("_ram"), F.col("hdd").alias("_hdd"),
                      F.col("current_price").alias("_price"), F.col("address").alias("datacenter"))
    df = df.withColumn("_cpu", cpu.strip_vendor(token(F.col("_tparts"), 1)))
    df = cpu.take_count(df, "_cpu", "cpu_name", "cpu_count", "count_ok")
    df = cpu.split_models(df, "cpu_name", "offer")
    df = df.withColumn("model_ok", F.col("model_ok") & (F.size("_tparts") >= 2))
    df = disks.markup(df, "_hdd")
    df = hardware.html_ram(df, "_ram")
    df = df.withColumns({
        "cores": F.nullif(F.regexp_extract(F.col("_sub"), r"(\d+) ", 1), F.lit("")).cast("int"),
        "frequency": F.nullif(F.regexp_extract(F.col("_sub"), r"(\d\.\d+)", 1), F.lit("")).cast("double"),
        "price": hardware.html_price(F.col("_price")),
        "gpu_text": F.lit(None).cast("string"), "gpu": F.lit(None).cast("string"), "gpu_count": F.lit(0),
    })
    df = df.withColumns({
        "cf_ok": F.col("cores").isNotNull(),
        "price_ok": F.col("_price").isNotNull() & F.col("datacenter").isNotNull(),
    })
    return _finish(df, {"cpu_count": "count_ok", "cpu_name": "model_ok", "disks": "disk_ok",
                        "ram": "ram_ok", "cores_frequency": "cf_ok", "price": "price_ok"})


READERS = {"flat": flat_fields, "base": base_fields, "sale": sale_fields}


def json_records(pages: DataFrame, dialects=("flat", "base", "sale")) -> DataFrame:
    """The JSON records of the given dialects with their contract errors."""
    recs = reduce(DataFrame.unionByName, [_records(pages, d) for d in dialects])
    return keep_rows(recs.withColumn("_record", F.col("pos").isNotNull()), "_record")


def page_outcomes(pages: DataFrame, mode: str = "reference",
                  dialects=("flat", "base", "sale", "html")) -> DataFrame:
    """What became of every page and record of the given dialects: parsed fields, or a refusal."""
    frames = []
    for d in dialects:
        page = _refused("envelope", F.col("page_refusal"))
        if d == "html":
            frames.append(html_fields(page_cards(pages).withColumn("refusal", page), mode))
        else:
            contract = _refused("contract", F.get(F.col("errors"), 0))
            frames.append(READERS[d](_records(pages, d).withColumn("refusal", F.coalesce(page, contract)), mode))
    return reduce(DataFrame.unionByName, frames)


def parsed_fields(pages: DataFrame, mode: str = "reference",
                  dialects=("flat", "base", "sale", "html")) -> DataFrame:
    """Parsed fields of every contract-valid record of the given dialects."""
    known = F.coalesce(F.col("refusal.stage") == "grammar", F.lit(True)) & F.col("pos").isNotNull()
    return keep_rows(page_outcomes(pages, mode, dialects).withColumn("_known", known), "_known").drop("_known")


def conform(fields: DataFrame, keep=("page_id", "pos")) -> DataFrame:
    """Cast parsed rows to the 18 offer columns (sizes truncated to whole GB)."""
    typed = {
        "cpu_model_1": F.col("cpu_model_1"), "cpu_model_2": F.col("cpu_model_2"),
        "cpu_gen": F.col("cpu_gen"), "cpu_count": F.col("cpu_count").try_cast("int"),
        "gpu": blank_to_null(F.col("gpu")), "gpu_count": F.col("gpu_count").try_cast("int"),
        "cores": F.col("cores").try_cast("int"), "frequency": F.col("frequency").try_cast("double"),
        "ram": F.col("ram").try_cast("int"), "ram_type": blank_to_null(F.col("ram_type")),
        "hdd_size": F.col("hdd_size").try_cast("int"), "ssd_size": F.col("ssd_size").try_cast("int"),
        "nvme_size": F.col("nvme_size").try_cast("int"),
        "datacenter": blank_to_null(strip(F.col("datacenter"))), "provider": F.col("provider"),
        "price": F.col("price").try_cast("double"), "date": utc_day(F.col("fetched_at")),
    }
    staged = fields.select(*keep, *[v.alias(k) for k, v in typed.items()])
    return staged.select(*keep, config_id().alias("id_config"), *schemas.KEY_COLUMNS, "price", "date")


def readable_offers(outcomes: DataFrame, keep=("page_id", "pos")) -> DataFrame:
    """Offer rows of the records that nothing refuses."""
    parsed = outcomes.withColumn("_parsed", F.col("refusal").isNull() & F.col("pos").isNotNull())
    return conform(keep_rows(parsed, "_parsed").drop("_parsed"), keep)


def normalized_offers(pages: DataFrame, mode: str = "reference",
                      dialects=("flat", "base", "sale", "html")) -> DataFrame:
    """Offer rows of the records that pass both the contract and the grammar."""
    return readable_offers(page_outcomes(pages, mode, dialects))


def union_pages(pages: DataFrame, provider: str = "brevik", mode: str = "reference") -> DataFrame:
    """All regional (base) and sale pages of one provider as one offer set."""
    mine = pages.where(F.lower(F.trim("provider")) == provider)
    return readable_offers(page_outcomes(mine, mode, ("base", "sale")), keep=("page_id", "pos", "dialect"))
