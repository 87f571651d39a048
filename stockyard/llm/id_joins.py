"""Filtering documents by a list of ids without moving their texts where that is possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids are broadcast up to this many (a few dozen MB); beyond it the join shuffles.
BROADCAST_IDS = 1_000_000


def filter_by_id(docs: DataFrame, ids: DataFrame, how: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` with ("left_semi") or without ("left_anti") those whose ``keys`` are in ``ids``."""
    listed = ids.select(*keys).distinct().checkpoint()
    if listed.count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, list(keys), how).select(docs.columns)
