"""What the corpus operators share: bounded Arrow chunks, samples and durable results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
"""Text held as Python words at a time; a longer single text is a chunk of its own."""

FACTOR = np.uint64(0x9E3779B97F4A7C15)
"""An odd number close to 2**64 over the golden ratio, which spreads products over all bits."""


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over the whole number, one to one."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near ``limit`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null read as empty."""
    return [value or "" for value in batch.column(column).to_pylist()]


def with_column(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch without column ``drop`` and with ``values`` last."""
    kept = [field for field in batch.schema.names if field != drop]
    return pa.RecordBatch.from_arrays([*(batch.column(field) for field in kept), values], names=[*kept, name])


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; set here only on a single machine that has none."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage through the checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def parts_of(spark: SparkSession) -> int:
    """How many parts the session deals shuffled rows into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(key: Column) -> Column:
    """True for the fifth of all ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


SPOTS = 1 << 30


def sample_spot(key: str) -> Column:
    """A number below ``SPOTS`` by a hash of ``key``; a sample takes the rows below a bound."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SPOTS))


def labelled_sample(rows: DataFrame, key: str, rows_wanted: int) -> DataFrame:
    """About ``rows_wanted`` rows, chosen by a hash of ``key``: the same rows on every run."""
    total = rows.select(key).count()
    share = min(1.0, rows_wanted / max(total, 1))
    return rows.filter(sample_spot(key) < int(share * SPOTS))
