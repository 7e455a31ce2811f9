"""The structured dialect of a further competitor, which lists its servers as plans.

Pages hold ``{"plans": [...], "total": n}``.  A plan states its hardware as typed fields:

    {"plan", "cpu": {"maker", "model", "sockets", "cores", "mhz"}, "memory": {"gb", "type"},
     "drives": [{"kind", "gb", "count"}], "gpu": {"model", "count"}, "site", "monthly_rub"}

Cores count one socket and sizes one drive, so both are multiplied here.  Numbers may be
quoted.  A missing GPU means none; a missing memory type, site or price is unknown.  Plans
without a readable CPU, memory size or drive list are refused, as in the other dialects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions import cpu
from offerlens.functions.hardware import first_word_upper
from offerlens.functions.keys import config_id
from offerlens.functions.text import blank_to_null, keep_rows, replace, strip
from offerlens.sources.pages import clean_provider, utc_day

MEDIA = {"hdd_size": "HDD", "ssd_size": "SSD", "nvme_size": "NVME"}


def _get(path: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col("rec"), f"$.{path}", kind)


def _drives() -> Column:
    return F.transform(_get("drives", "array<variant>"), lambda d: F.struct(
        F.upper(strip(F.try_variant_get(d, "$.kind", "string"))).alias("kind"),
        (F.try_variant_get(d, "$.gb", "double")
         * F.coalesce(F.try_variant_get(d, "$.count", "int"), F.lit(1))).alias("gb")))


def _total(kind: str) -> Column:
    """Gigabytes of all drives of one kind."""
    return F.aggregate(F.filter("_drives", lambda d: d["kind"] == kind), F.lit(0.0), lambda total, d: total + d["gb"])


def plan_records(pages: DataFrame) -> DataFrame:
    """Every plan of the fetched pages in offer columns, with ``refused`` naming what it lacks.

    Pages that failed, aren't JSON or lack the list give no rows.
    """
    fetched = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    lists = fetched.select("page_id", "provider", "fetched_at",
                           F.try_variant_get(F.try_parse_json("body"), "$.plans", "array<variant>").alias("plans"))
    recs = lists.select("page_id", clean_provider(F.col("provider")).alias("provider"), "fetched_at",
                        F.posexplode("plans").alias("pos", "rec"))
    raw = recs.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "provider", utc_day(F.col("fetched_at")).alias("date"),
        F.regexp_replace(strip(_get("cpu.model")), r"\s+", " ").alias("_cpu"),
        _get("cpu.sockets", "int").alias("cpu_count"), _get("cpu.cores", "int").alias("_cores"),
        (_get("cpu.mhz", "double") / 1000).alias("frequency"), _get("memory.gb", "int").alias("ram"),
        first_word_upper(strip(_get("memory.type"))).alias("ram_type"), _drives().alias("_drives"),
        blank_to_null(strip(replace(F.upper(_get("gpu.model")), "GEFORCE"))).alias("gpu"),
        _get("gpu.count", "int").alias("_gpus"), blank_to_null(strip(_get("site"))).alias("datacenter"),
        _get("monthly_rub", "double").alias("price"))
    named = cpu.split_models(raw, "_cpu", "offer")
    sizes = {column: _total(kind) for column, kind in MEDIA.items()}
    known = F.forall("_drives", lambda d: d["gb"].isNotNull() & d["kind"].isin(*MEDIA.values()))
    return named.withColumns({
        **sizes,
        "cores": F.col("cpu_count") * F.col("_cores"),
        "gpu_count": F.when(F.col("gpu").isNull(), 0).otherwise(F.coalesce("_gpus", F.lit(1))),
        "refused": F.when(~F.coalesce("model_ok", F.lit(False)) | F.col("cpu_count").isNull()
                          | F.col("_cores").isNull() | F.col("frequency").isNull(), "cpu")
                    .when(F.col("ram").isNull(), "memory")
                    .when(~F.coalesce(known, F.lit(False)), "drives"),
    })


def normalize_plan_feed(pages: DataFrame) -> DataFrame:
    """Every readable plan as one offer row, keyed by page and position."""
    kept = keep_rows(plan_records(pages).withColumn("_read", F.col("refused").isNull()), "_read")
    typed = kept.select("page_id", "pos", "price", "date",
                        *[F.col(c).cast(schemas.TYPES[c]).alias(c) for c in schemas.KEY_COLUMNS])
    return typed.select("page_id", "pos", config_id().alias("id_config"), *schemas.KEY_COLUMNS, "price", "date")


def refused_plans(pages: DataFrame) -> DataFrame:
    """The plans that can't be read, with the part that is missing or unreadable."""
    rows = plan_records(pages).withColumn("_refused", F.col("refused").isNotNull())
    return keep_rows(rows, "_refused").select("page_id", "pos", "provider", "refused")
