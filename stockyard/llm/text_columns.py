"""Column expressions on text that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` does this fastest, but also changes other capitals, so only pure ASCII texts go through it.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def whole_text(text: Column) -> Column:
    """``text`` with null as the empty text."""
    return F.coalesce(text, F.lit(""))
