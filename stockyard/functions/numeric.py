"""Numeric column expressions: percent change, rounding, NaN handling, ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A sign, digits with at most one point, and an exponent; casts alone also take forms such as "12d".
PLAIN_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so that aggregates skip it instead of ranking it above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def percent_change(start: ColumnOrName, end: ColumnOrName, on_zero: str = "null") -> Column:
    """``(end - start) / start * 100``: subtract, then divide, then multiply.

    A null start or end gives null. A zero start gives null (``on_zero='null'``),
    0 (``'zero'``) or fails the query (``'error'``).
    """
    start, end = _col(start), _col(end)
    change = F.try_divide(end - start, start) * F.lit(100.0)
    if on_zero == "null":
        return change
    if on_zero == "zero":
        return F.when((start == 0) & end.isNotNull(), F.lit(0.0)).otherwise(change)
    if on_zero == "error":
        return F.when((start == 0) & end.isNotNull(),
                      F.raise_error(F.lit("percent change from a zero base")).cast("double")).otherwise(change)
    raise ValueError(f"on_zero must be 'null', 'zero' or 'error', not {on_zero!r}")


def round_to(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of the double.

    Spark's ``round`` on a double rounds ``BigDecimal.valueOf(x)``, the shortest
    decimal that reads back as ``x``, so 1.005 gives 1.01 and 2.675 gives 2.68.
    """
    return F.round(_col(c), digits)


def to_number(c: ColumnOrName, dtype: str = "double") -> Column:
    """Text to a number; text that is not a plain decimal number gives null instead of failing."""
    text = _col(c).cast("string")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))
