"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}

# Settings the staged plans rely on, applied to any session a job is given.
# The matchers chain many NULL-safe predicates over aliased spec columns;
# Catalyst's constraint propagation then enumerates alias combinations and
# spends minutes optimizing a plan that executes in seconds.  Filters are
# still pushed to the scans without it.
#
# Tables of pairs name the same few ids over and over.  Parquet stores an id once and then
# its number only while a task's ids fit the dictionary, by default about 26,000 of them;
# beyond that, or if the first page of a column repeats few ids, it writes the whole id for
# every pair.  Larger dictionaries and pages keep such tables at a byte or two a pair.
# Equal products also repeat the same long list of offers, which Zstandard stores once and
# Snappy, looking back 64 KB only, does not.
#
# Whole listing pages go to Python workers: batches are limited by bytes, not only by rows.
PLAN_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "parquet.dictionary.page.size": str(64 << 20),
    "parquet.page.size": str(16 << 20),
    "parquet.page.row.count.limit": "1000000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def build_session(master: str = "local[*]", app: str = "offerlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf.update(PLAN_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply ``PLAN_CONF`` to a session created elsewhere (idempotent)."""
    for key, value in PLAN_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that read and then append to the same table cut their lineage here, so
    a lost executor recomputes from the checkpoint and never from a table that
    has changed underneath it.  The folder must be set by the cluster (or by the
    caller, as tests do); only a session on a single machine gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        configured = tempfile.mkdtemp(prefix="offerlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written_once(df: DataFrame) -> DataFrame:
    """The rows of ``df`` read from the checkpoint folder, for results that are used several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used yet in the shared checkpoint folder, for tables that a job writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
