"""Column lists and types shared by every job."""

from pyspark.sql import types as T

# The 15 columns that identify a stored configuration (its natural key).
KEY_COLUMNS = [
    "cpu_model_1", "cpu_model_2", "cpu_gen", "cpu_count", "gpu", "gpu_count",
    "cores", "frequency", "ram", "ram_type", "hdd_size", "ssd_size", "nvme_size",
    "datacenter", "provider",
]

# The 18-column normalized offer.
OFFER_COLUMNS = ["id_config"] + KEY_COLUMNS + ["price", "date"]

# Stored configuration table: the offer without its price and date.
CONFIG_COLUMNS = ["id_config"] + KEY_COLUMNS

# The company's own catalog in the common schema (15 columns).
OWN_COLUMNS = [
    "id_config", "cpu_model_1", "cpu_model_2", "cpu_gen", "cpu_count", "gpu",
    "gpu_count", "cores", "frequency", "ram", "ram_type", "hdd_size", "ssd_size",
    "nvme_size", "price",
]

# Hardware columns both matchers compare.
SPEC_COLUMNS = [
    "cpu_model_1", "cpu_model_2", "cpu_gen", "cpu_count", "cores", "frequency",
    "ram", "ram_type", "hdd_size", "ssd_size", "nvme_size",
]

TYPES = {
    "id_config": T.StringType(),
    "cpu_model_1": T.StringType(),
    "cpu_model_2": T.StringType(),
    "cpu_gen": T.StringType(),
    "cpu_count": T.IntegerType(),
    "gpu": T.StringType(),
    "gpu_count": T.IntegerType(),
    "cores": T.IntegerType(),
    "frequency": T.DoubleType(),
    "ram": T.IntegerType(),
    "ram_type": T.StringType(),
    "hdd_size": T.IntegerType(),
    "ssd_size": T.IntegerType(),
    "nvme_size": T.IntegerType(),
    "datacenter": T.StringType(),
    "provider": T.StringType(),
    "price": T.DoubleType(),
    "date": T.DateType(),
}

OFFER_SCHEMA = T.StructType([T.StructField(c, TYPES[c]) for c in OFFER_COLUMNS])
CONFIG_SCHEMA = T.StructType([T.StructField(c, TYPES[c]) for c in CONFIG_COLUMNS])
PRICE_SCHEMA = T.StructType([
    T.StructField("id_config", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.DateType()),
])
MATCH_SCHEMA = T.StructType([
    T.StructField("company_conf_id", T.StringType()),
    T.StructField("competitor_conf_id", T.StringType()),
    T.StructField("total_match", T.IntegerType()),
])

# Table names inside a store folder.
CONFIGS = "offer_configs"
PRICES = "offer_prices"
MATCHES = "pair_matches"
