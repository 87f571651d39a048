"""The whole workflow on CSV files: raw prices and listings in, quotes and both reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.plans.industry_reports import industry_year_peaks
from stockyard.plans.preparation import export_quotes_csv, prepare_quotes
from stockyard.plans.ticker_reports import ticker_year_stats
from stockyard.sources.files import read_csv, read_csv_by_header, write_csv


def quotes_from_csv(spark: SparkSession, prices_path: str, listings_path: str, line_breaks: bool = False) -> DataFrame:
    """Prepared quotes of two raw CSV files, whose columns are found by their headers.

    Set ``line_breaks`` if names or labels may hold some; prices never do.
    """
    return prepare_quotes(read_csv_by_header(spark, prices_path, schemas.PRICES),
                          read_csv_by_header(spark, listings_path, schemas.LISTINGS, line_breaks))


def reports_from_csv(spark: SparkSession, prices_path: str, listings_path: str, output: str,
                     on_zero: str = "zero", mode: str | None = None, line_breaks: bool = False) -> DataFrame:
    """Write ``quotes``, ``ticker_year`` and ``industry_year`` as CSV folders below ``output``.

    Both reports are computed from the written quotes. Returns the rows of both, read
    back, with ``report`` naming theirs and null in the columns that it lacks.
    """
    quotes = export_quotes_csv(quotes_from_csv(spark, prices_path, listings_path, line_breaks), f"{output}/quotes", mode)
    reports = {"ticker_year": (ticker_year_stats(quotes, on_zero), schemas.TICKER_YEAR_STATS),
               "industry_year": (industry_year_peaks(quotes, on_zero=on_zero), schemas.INDUSTRY_REPORT)}
    written = []
    for name, (report, schema) in reports.items():
        write_csv(report, f"{output}/{name}", mode)
        written.append(read_csv(spark, f"{output}/{name}", schema).withColumn("report", F.lit(name)))
    columns = ["report", "ticker", "name", "sector", "industry", "year", "percent_change", "min_price", "max_price", "avg_volume",
               "industry_percent_change", "ticker_max_change", "max_percent_change", "ticker_max_volume", "max_volume"]
    return written[0].unionByName(written[1], allowMissingColumns=True).select(columns)
