"""Field contracts of the JSON record dialects, checked as column expressions.

A contract is a nested mapping of field name to kind: ``str``, ``int``,
``list``, or a nested contract (an object).  A trailing ``?`` marks an optional
field, which may be missing or null but must have the right shape when given.
Scalars are coerced as a lenient validator would: numbers pass as text and
integer text passes as an integer.  List elements are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONDITIONS = {"items": "list"}
COMMON = {"location": "str", "conditions": CONDITIONS}

CONTRACTS: dict[str, dict] = {
    "flat": {
        "cpu_vendor_short": "str", "cpu_cores": "int", "cpu_vendor": "str", "memory": "int",
        "memory_type": "str", "disk_desc": "str", "price": "str",
    },
    "base": {
        "common": COMMON,
        "hardware": {
            "cpu": {"description": "str", "number_cores": "int", "items": "list"},
            "ram": {"volume": "int"},
            "hard_drive": {"description": "str"},
        },
    },
    "sale": {
        "common": COMMON,
        "hardware": {
            "cpu": {"description": "str", "number": "int", "number_cores": "int", "items": "list"},
            "ram": {"volume": "int", "type": "str"},
            "hard_drive": {"items": "list"},
            "graphics?": {"items": "str", "number": "int"},
        },
    },
}

def is_object(value: Column) -> Column:
    """An object casts to an empty struct without copying any of its fields."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_list(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def _shape_ok(value: Column, kind) -> Column:
    """Shape test by cast, which is cheap; computing a full variant schema is not."""
    if isinstance(kind, dict):
        return is_object(value)
    if kind == "list":
        return is_list(value)
    scalar = ~is_object(value) & ~is_list(value)
    if kind == "str":
        return scalar
    return scalar & F.try_variant_get(value, "$", "bigint").isNotNull()


def _field_checks(rec: Column, contract: dict, prefix: str) -> list[Column]:
    out = []
    for raw_name, kind in contract.items():
        optional = raw_name.endswith("?")
        name = raw_name.rstrip("?")
        path = f"{prefix}.{name}" if prefix else name
        value = F.variant_get(rec, f"$.{path}", "variant")
        absent = value.isNull() | F.is_variant_null(value)
        bad = F.when(absent, F.lit(not optional)).otherwise(~_shape_ok(value, kind))
        out.append(F.when(bad, F.lit(path)))
        if isinstance(kind, dict):
            inner = _field_checks(rec, kind, path)
            # Children are only reported when their parent is a usable object.
            usable = ~absent & _shape_ok(value, kind)
            out.extend(F.when(usable, c) for c in inner)
    return out


def record_errors(rec: Column, dialect: str) -> Column:
    """Sorted dotted paths of the fields that break the dialect's contract."""
    return F.array_sort(F.array_compact(F.array(*_field_checks(rec, CONTRACTS[dialect], ""))))
