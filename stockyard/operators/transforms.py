"""Row-wise transforms: projection, cleaning, scaling, unions and list expansion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: str | Column, **derived: Column) -> DataFrame:
    """Select and reorder columns, then add derived ones by name."""
    out = df.select(*cols) if cols else df
    return out.withColumns(derived) if derived else out


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns, for example ``adj_close`` from prices."""
    return df.drop(*cols)


def fill_missing(df: DataFrame, cols: list[str], value: str = "N/A") -> DataFrame:
    """Replace nulls in the given string columns with a sentinel text."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def scale_columns(df: DataFrame, cols: list[str], factor: float = 1.1) -> DataFrame:
    """Multiply columns by a constant; nulls stay null."""
    return df.withColumns({c: F.col(c) * F.lit(factor) for c in cols})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def drop_header_rows(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line equal to the header, wherever it occurs (files may be concatenated)."""
    return lines.where(F.col(column) != F.lit(header))


def flatten_history(df: DataFrame, column: str) -> DataFrame:
    """Expand an array-of-structs column back to one row per element, fields as columns."""
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.inline(F.col(column)))
