"""CPU name rules: vendor removal, socket count and the family/line/model split.

``strip_vendor`` and ``take_count`` clean the raw listing text; ``split_models``
turns the cleaned name into ``cpu_model_1`` (family, e.g. XEON), ``cpu_model_2``
(line, e.g. E5 or GOLD) and ``cpu_gen`` (model number, e.g. 2630V3).

The multi-step rules are DataFrame stages that add one intermediate column per
step, so every intermediate is computed once per row inside generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import blank_to_null, int_or_null, replace, strip, token

# Vendor words removed from CPU names, in the order they are removed.
VENDOR_WORDS = ["AMD", "Intel"]


def strip_vendor(c: Column) -> Column:
    """Replace each vendor word with a space and trim, one word after the other."""
    for word in VENDOR_WORDS:
        c = strip(replace(c, word, " "))
    return c


def take_count(df: DataFrame, src: str, name: str, count: str, ok: str) -> DataFrame:
    """Split ``2 x Xeon Gold 6348`` in column ``src`` into name and socket count.

    The text splits on a lower-case ``x``; with two or more pieces the first is
    the count and the second the name, otherwise the count is 1.  ``ok`` is
    false when the count piece is not an integer (the count is then NULL).
    """
    tmp = f"_{name}_parts"
    df = df.withColumn(tmp, F.split(F.col(src), "x", -1))
    has = F.size(tmp) > 1
    df = df.withColumns({
        count: F.when(has, int_or_null(token(F.col(tmp), 0))).otherwise(F.lit(1)),
        name: F.when(has, strip(token(F.col(tmp), 1))).otherwise(strip(F.col(src))),
    })
    return df.withColumn(ok, F.col(src).isNotNull() & (~has | F.col(count).isNotNull())).drop(tmp)


def split_models(df: DataFrame, src: str, rule: str = "offer", prefix: str = "") -> DataFrame:
    """Add ``cpu_model_1``, ``cpu_model_2``, ``cpu_gen`` and ``model_ok`` from ``src``.

    Upper-case; a hyphen joins its first two pieces with a space (later pieces
    are lost, spaces inside the second piece removed); then the name splits on
    single spaces.  Three or more tokens give the first three.  With two tokens
    a second token starting with a digit gives ``(t1, NULL, t2)``; otherwise the
    offer rule gives ``(t1, first character of t2, rest of t2)`` and the own
    rule ``(t1, NULL, t2)``.  One token is outside the grammar.
    """
    up, pieces, toks = f"_{prefix}up", f"_{prefix}pieces", f"_{prefix}toks"
    df = df.withColumn(up, F.upper(F.col(src)))
    df = df.withColumn(pieces, F.split(F.col(up), "-", -1))
    joined = F.when(F.size(pieces) > 1, F.concat(token(F.col(pieces), 0), F.lit(" "),
                                                 replace(token(F.col(pieces), 1), " ", ""))
                    ).otherwise(F.col(up))
    df = df.withColumn(toks, F.split(joined, " ", -1))
    t = F.col(toks)
    n = F.size(t)
    t0, t1, t2 = token(t, 0), token(t, 1), token(t, 2)
    digit_first = F.substring(t1, 1, 1).rlike("^[0-9]$")
    if rule == "offer":
        m2_two = F.when(digit_first, F.lit(None).cast("string")).otherwise(F.substring(t1, 1, 1))
        gen_two = F.when(digit_first, t1).otherwise(F.substr(t1, F.lit(2)))
        ok = F.col(src).isNotNull() & ((n > 2) | ((n == 2) & (F.length(t1) > 0)))
    else:
        m2_two = F.lit(None).cast("string")
        gen_two = t1
        ok = F.col(src).isNotNull() & (n >= 2)
    okc = f"{prefix}model_ok"
    df = df.withColumn(okc, ok)
    return df.withColumns({
        f"{prefix}cpu_model_1": F.when(F.col(okc), blank_to_null(t0)),
        f"{prefix}cpu_model_2": F.when(F.col(okc), blank_to_null(F.when(n > 2, t1).otherwise(m2_two))),
        f"{prefix}cpu_gen": F.when(F.col(okc), blank_to_null(F.when(n > 2, t2).otherwise(gen_two))),
    }).drop(up, pieces, toks)


def tier(m2: Column) -> Column:
    """CPU tier: the line, with SILVER and GOLD as one tier."""
    return F.when(m2.isin("SILVER", "GOLD"), F.lit("SILVER|GOLD")).otherwise(m2)
