"""Typed readers for the stored stock tables (one parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices: ticker, open, close, adj_close, low, high, volume, date."""
    return _typed(spark.read.parquet(table_path(folder, "stock_prices")), schemas.PRICES)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Company listings: ticker, exchange, name, sector, industry."""
    return _typed(spark.read.parquet(table_path(folder, "stock_listings")), schemas.LISTINGS)


def read_price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed price files with their file path, line number and arrival time."""
    return _typed(spark.read.parquet(table_path(folder, "price_lines")), schemas.LINES)


def read_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed company files with their file path, line number and arrival time."""
    return _typed(spark.read.parquet(table_path(folder, "listing_lines")), schemas.LINES)
