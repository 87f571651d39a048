"""Bounded training samples that do not depend on how a table is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, chosen by a hash of doc_id."""
    share = max(1, rows.count() // size)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(share)) == 0)
