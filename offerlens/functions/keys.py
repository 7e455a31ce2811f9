"""Deterministic configuration ids from the natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.schemas import KEY_COLUMNS, TYPES


def key_struct(cols: list[str] = KEY_COLUMNS) -> Column:
    return F.struct(*[F.col(c).cast(TYPES[c]).alias(c) for c in cols])


def config_id(cols: list[str] = KEY_COLUMNS) -> Column:
    """SHA-256 of the key rendered as JSON with explicit nulls.

    JSON keeps NULL apart from the text ``None`` and from empty text, and the
    same key gives the same id in every run and batch.
    """
    return F.sha2(F.to_json(key_struct(cols), {"ignoreNullFields": "false"}), 256)
