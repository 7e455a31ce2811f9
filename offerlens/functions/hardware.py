"""GPU, memory, core, clock and price rules per listing format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.cpu import take_count
from offerlens.functions.text import blank_to_null, replace, strip, token

# Own catalog GPU spelling mapped to the offer spelling.
OWN_GPU_RENAMES = [("GPU A2000", "RTX A2000")]


def aligned_gpu(c: Column) -> Column:
    """An upper-case GPU name as corrected mode reads it: ``GPU A2`` is ``A2``, and the word ``TI`` is dropped."""
    c = F.regexp_replace(F.when(c == "GPU A2", "A2").otherwise(c), r"\bTI\b", "")
    return strip(F.regexp_replace(c, r"\s+", " "))


def flat_gpu(df: DataFrame, src: str = "gpu_text", mode: str = "reference") -> DataFrame:
    """GPU segment of a flat disk text: leading ``N x`` count, GEFORCE dropped.

    Adds ``gpu``, ``gpu_count`` (0 without a segment) and ``gpu_ok``.
    """
    df = take_count(df, src, "_gpu_name", "_gpu_n", "gpu_ok")
    gpu = strip(replace(F.upper(F.col("_gpu_name")), "GEFORCE", ""))
    if mode == "corrected":
        gpu = aligned_gpu(gpu)
    df = df.withColumn("_gpu", blank_to_null(gpu))
    present = F.col(src).isNotNull() & F.col("_gpu").isNotNull()
    return df.withColumns({
        "gpu": F.when(present, F.col("_gpu")),
        "gpu_count": F.when(present, F.col("_gpu_n")).otherwise(F.lit(0)),
        "gpu_ok": F.col(src).isNull() | F.col("gpu_ok"),
    }).drop("_gpu_name", "_gpu_n", "_gpu")


def sale_gpu(items: Column, number: Column, present: Column, mode: str = "reference") -> dict[str, Column]:
    """Sale graphics ``{items, number}``; a missing or null object means no GPU.

    Reference mode deletes ``ATX`` and then ``Ti`` as plain text before
    upper-casing; corrected mode deletes ``TI`` only as a word.
    """
    g = strip(replace(items, "ATX", ""))
    if mode == "corrected":
        g = aligned_gpu(F.upper(g))
    else:
        g = F.upper(strip(replace(g, "Ti", "")))
    g = blank_to_null(g)
    return {
        "gpu": F.when(present, g),
        "gpu_count": F.when(present, number.cast("int")).otherwise(F.lit(0)),
        "ok": ~present | number.isNotNull(),
    }


def own_gpu(df: DataFrame, name: str, count: str, mode: str = "reference") -> DataFrame:
    """Own GPU name: tokens 2-3 after ``Tesla``, else tokens 1-2, upper-cased.

    NULL or empty names mean no GPU (count 0).  A multi-character name with a
    single token is outside the grammar (``gpu_ok`` false).
    """
    df = df.withColumn("_gtoks", F.split(F.col(name), " ", -1))
    toks = F.col("_gtoks")
    tesla = token(toks, 1) == F.lit("Tesla")
    two = F.when(tesla, F.concat(token(toks, 1), F.lit(" "), token(toks, 2))
                 ).otherwise(F.concat(token(toks, 0), F.lit(" "), token(toks, 1)))
    long_name = F.length(F.col(name)) > 1
    g = F.upper(strip(F.when(long_name, two).otherwise(F.col(name))))
    for old, new in OWN_GPU_RENAMES:
        g = replace(g, old, new)
    if mode == "corrected":
        g = aligned_gpu(g)
    empty = F.col(name).isNull() | (F.col(name) == "")
    ok = empty | ~long_name | (token(toks, 1).isNotNull() & (~tesla | token(toks, 2).isNotNull()))
    df = df.withColumn("gpu_ok", ok)
    return df.withColumns({
        "gpu": F.when(~empty & F.col("gpu_ok"), blank_to_null(g)),
        "gpu_count": F.when(empty, F.lit(0)).otherwise(F.col(count)),
    }).drop("_gtoks")


def first_word_upper(c: Column) -> Column:
    """Token 1 of a memory type such as ``DDR4 ECC``, upper-cased; empty is unknown."""
    return blank_to_null(F.upper(token(F.split(c, " ", -1), 0)))


def html_ram(df: DataFrame, src: str) -> DataFrame:
    """``128 ГБ DDR4``: size is the first integer before a space, type the trimmed rest."""
    df = df.withColumn("_rparts", F.split(F.col(src), "ГБ", -1))
    parts = F.col("_rparts")
    size = F.nullif(F.regexp_extract(token(parts, 0), r"(\d+) ", 1), F.lit("")).cast("int")
    df = df.withColumns({"_rsize": size, "_rkind": blank_to_null(strip(token(parts, 1)))})
    df = df.withColumn("ram_ok", F.col(src).isNotNull() & (F.size(parts) >= 2) & F.col("_rsize").isNotNull())
    return df.withColumns({"ram": F.when(F.col("ram_ok"), F.col("_rsize")),
                           "ram_type": F.when(F.col("ram_ok"), F.col("_rkind"))}).drop("_rparts", "_rsize", "_rkind")


def html_price(text: Column) -> Column:
    """``24 500 ₽``: the digits of the price with the spaces between them removed."""
    joined = F.regexp_replace(text, r"(?U)\s", "")
    return F.nullif(F.regexp_extract(joined, r"(\d+)", 1), F.lit("")).cast("double")
