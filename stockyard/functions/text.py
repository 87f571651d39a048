"""Text and date column expressions: parsing, splitting, cleaning and formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: ColumnOrName) -> Column:
    """Calendar year of a date, as an integer."""
    return F.year(_col(c)).cast("int")


def parse_date(c: ColumnOrName) -> Column:
    """Year-month-day text to a date; month and day may be unpadded (``2017-1-3``).

    Text that is not a real calendar date in that form gives null.
    """
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(shaped, F.try_to_date(c, "yyyy-M-d"))


def replace_text(c: ColumnOrName, old: str = ",", new: str = " ") -> Column:
    """Replace every occurrence of ``old`` with ``new`` (plain text, not a pattern)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def strip_chars(c: ColumnOrName, chars: str = " \t\r\n") -> Column:
    """Remove the given characters from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def split_fields(c: ColumnOrName, sep: str, names: list[str]) -> Column:
    """Strip a line, split it at ``sep`` and return a struct of the named fields by position.

    Missing trailing fields are null; use ``F.size(F.split(...))`` to check the count.
    """
    parts = F.split(strip_chars(c), re.escape(sep), -1)
    return F.struct(*[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def format_row(cols: list[ColumnOrName], sep: str = "\t") -> Column:
    """Join fields into one line; a null field is written as an empty field."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


_SCI = r"^(-?)([0-9])(?:\.([0-9]+))?E(-?[0-9]+)$"


def plain_decimal(c: ColumnOrName) -> Column:
    """A double as the shortest plain decimal that reads back as the same value.

    No exponent and at least one digit after the point: 50.0, 233.67, 12345678.0.
    Spark prints doubles of 1e7 and above, and below 1e-3, in scientific form;
    those are rewritten by moving the point.
    """
    s = _col(c).cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2),
                      F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""))
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    n = F.length(digits)
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(F.substring(digits, 1, exp + 1))
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(digits.substr(exp + 2, n))
    big = F.concat(sign, int_part, F.lit("."), frac_part)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (F.when(~s.rlike(_SCI), s)
            .when(exp >= 0, big)
            .otherwise(small))
