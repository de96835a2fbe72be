"""Column expressions for blank text, NaN and first-usable values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.sources.tables import nan_to_null


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null or the empty string. Whitespace, '0' and negatives are not blank."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    """Neither null nor the empty string."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def usable(c: str | Column) -> Column:
    """A double that is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def first_usable(columns: list[str]) -> Column:
    """The first value that is neither null nor NaN among ``columns``."""
    return F.coalesce(*[nan_to_null(F.col(c)) for c in columns])


def first_usable_source(columns: list[str]) -> Column:
    """The name of the column :func:`first_usable` took its value from."""
    expr = None
    for c in columns:
        cond = usable(c)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing whitespace, tabs and line breaks included."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def exact_price(c: Column) -> Column:
    """A price as a decimal, for comparisons at a limit; null if it is too large for one."""
    return c.try_cast("decimal(38,12)")
