"""The company's own catalog: active products, lab configurations and the common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions import cpu, disks, hardware
from offerlens.functions.text import keep_rows

# Product states that are on sale.
ON_SALE_STATES = (1, 2, 4)
# Marker of lab configurations in the English product name.
LAB_MARK = "S LAB."

OWN_OUTPUT = ["uuid"] + schemas.OWN_COLUMNS

# The on-sale catalog in SQL over the tables own_servers and own_states.
ACTIVE_CATALOG_SQL = """
SELECT s.uuid, st.state_id, s.multi_lang_name['en'] AS name_en, s.cpu_name, s.cpu_count, s.cpu_base_freq,
       s.cores_per_cpu, s.gpu_name, s.gpu_count
FROM own_servers s JOIN own_states st ON s.uuid = st.uuid
WHERE st.state_id IN (1, 2, 4)
"""

# Products that are not lab configurations, in SQL over own_servers.
NON_LAB_PRODUCTS_SQL = """
SELECT uuid, multi_lang_name['en'] AS name_en
FROM own_servers
WHERE multi_lang_name['en'] IS NULL OR NOT contains(multi_lang_name['en'], 'S LAB.')
"""


def english_name(col="multi_lang_name"):
    return F.try_element_at(F.col(col), F.lit("en"))


def active_catalog(servers: DataFrame, states: DataFrame, on_sale=ON_SALE_STATES) -> DataFrame:
    """Catalog rows joined to their state, restricted to the on-sale states."""
    live = states.where(F.col("state_id").isin(*on_sale)).select("uuid", "state_id")
    return servers.join(live, "uuid").select(
        "uuid", "state_id", english_name().alias("name_en"), "cpu_name", "cpu_count", "cpu_base_freq",
        "cores_per_cpu", "gpu_name", "gpu_count")


def drop_lab_configs(servers: DataFrame) -> DataFrame:
    """Products whose English name does not mark a lab configuration."""
    named = servers.select("uuid", english_name().alias("name_en"))
    return named.where(F.col("name_en").isNull() | ~F.col("name_en").contains(LAB_MARK))


def own_fields(servers: DataFrame, cpu_rule: str = "own", gpu_mode: str = "reference") -> DataFrame:
    """Parse every product into the common columns plus ``reason`` (NULL when usable).

    ``cpu_rule="offer"`` splits two-token CPU names as offers are split;
    ``gpu_mode="corrected"`` aligns GPU spellings with the offer side.
    """
    df = servers.select(
        "uuid", english_name().alias("id_config"), cpu.strip_vendor(F.col("cpu_name")).alias("_cpu"),
        "cpu_count", F.col("cpu_base_freq").alias("frequency"),
        (F.col("cores_per_cpu") * F.col("cpu_count")).alias("cores"), "gpu_name", F.col("gpu_count").alias("_gn"),
        F.get(F.col("ram"), 0).alias("_ram0"), "disk",
        F.try_element_at(F.try_element_at(F.col("price_collection"), F.lit("RUB")), F.lit("month")).alias("price"))
    df = cpu.split_models(df, "_cpu", cpu_rule)
    df = disks.own_items(df, "disk")
    df = hardware.own_gpu(df, "gpu_name", "_gn", gpu_mode)
    df = df.withColumns({
        "ram": (F.col("_ram0.size") * F.col("_ram0.count")).cast("int"),
        "ram_type": F.upper(F.col("_ram0.type")),
    })
    usable = (F.col("disk_ok") & F.col("gpu_ok") & F.col("ram").isNotNull() & F.col("ram_type").isNotNull()
              & F.col("cpu_count").isNotNull() & F.col("cores").isNotNull())
    df = df.withColumn("reason", F.when(F.col("id_config").isNull(), F.lit("no_english_name"))
                       .when(~F.col("model_ok"), F.lit("cpu_grammar"))
                       .when(~usable, F.lit("bad_value")))
    return df.select("uuid", *[F.col(c).cast(schemas.TYPES.get(c, "string")).alias(c) if c in schemas.TYPES else c
                               for c in schemas.OWN_COLUMNS], "reason")


def normalize_own_catalog(servers: DataFrame, cpu_rule: str = "own", gpu_mode: str = "reference") -> DataFrame:
    """Every usable product in the 15-column own schema, whatever its state."""
    df = own_fields(servers, cpu_rule, gpu_mode).withColumn("_ok", F.col("reason").isNull())
    return keep_rows(df, "_ok").select(*OWN_OUTPUT)


def own_catalog_rejects(servers: DataFrame) -> DataFrame:
    """Products the catalog preparation refuses, with the first fitting reason."""
    df = own_fields(servers).withColumn("_bad", F.col("reason").isNotNull())
    return keep_rows(df, "_bad").select("uuid", "reason")


def prepare_own_catalog(servers: DataFrame, states: DataFrame, cpu_rule: str = "own",
                        gpu_mode: str = "reference", on_sale=ON_SALE_STATES) -> DataFrame:
    """Active, non-lab products in the common own schema."""
    live = states.where(F.col("state_id").isin(*on_sale)).select("uuid")
    active = servers.join(live, "uuid", "left_semi")
    own = normalize_own_catalog(active, cpu_rule, gpu_mode)
    return own.where(~F.col("id_config").contains(LAB_MARK))
