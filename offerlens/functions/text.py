"""Small string helpers with Python-like semantics, built from Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INT_TEXT = r"(?U)^\s*[+-]?\d+\s*$"
_NUM_TEXT = r"(?U)^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip(c: Column) -> Column:
    """Trim white space at both ends, no-break spaces and newlines included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Empty text means unknown."""
    return F.when(c != "", c)


def int_or_null(c: Column) -> Column:
    """Read integer text (surrounding white space allowed); NULL when it is not one."""
    return F.when(c.rlike(_INT_TEXT), strip(c).try_cast("int"))


def num_or_null(c: Column) -> Column:
    """Read decimal text such as ``2.4`` or ``1e3``; NULL when it is not a number."""
    return F.when(c.rlike(_NUM_TEXT), strip(c).try_cast("double"))


def token(arr: Column, i: int) -> Column:
    """0-based element of an array, NULL when out of range."""
    return F.get(arr, i)


def replace(c: Column, search: str, repl: str = "") -> Column:
    """Literal (non-regex) replacement of every occurrence."""
    return F.replace(c, F.lit(search), F.lit(repl))


def keep_rows(df, condition: str):
    """Keep the rows where boolean column ``condition`` is true.

    Written as a generator rather than ``where`` on purpose: a plain filter is
    pushed below the staged parsing projections and would repeat every parse
    step inside its condition.  A filter on generator output stays on top.
    """
    cols = [F.col(c) for c in df.columns]
    return df.select(F.inline(F.when(F.coalesce(F.col(condition), F.lit(False)), F.array(F.struct(*cols)))))
