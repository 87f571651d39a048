"""Keyed tables kept current as files land: merged daily prices and ticker-year statistics.

A batch of new rows only rewrites the months (prices) or years (statistics) it touches:
their stored rows are merged with the batch into new folders, which then replace the old
ones in one step (see ``tables``). Merging is idempotent, so replaying a batch after a stop
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.text import year_of
from stockyard.operators.joins import anti_join, semi_join
from stockyard.plans.ingestion import CURRENT_COLUMNS, merge_daily_prices
from stockyard.plans.preparation import prepare_quotes
from stockyard.plans.ticker_reports import ticker_year_aggregates
from stockyard.schemas import TICKER_YEAR_STATS
from stockyard.session import checkpoint_root
from stockyard.sources.landed import parse_listing_lines, parse_price_lines
from stockyard.streaming.sources import read_landed_lines
from stockyard.streaming.tables import read_table, rewrite_periods

CURRENT_PRICES = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "close", "adj_close", "low", "high", "volume"]],
    T.StructField("received_at", T.TimestampType()), T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("month", T.IntegerType()),
])

PARSED_HISTORY = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("ticker", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ["open", "close", "adj_close", "low", "high", "volume"]],
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()), T.StructField("year", T.IntegerType()),
])


def merge_into_current_prices(spark: SparkSession, table: str, parsed: DataFrame) -> None:
    """Merge parsed price rows into the current-prices table; the latest arrival wins."""
    checkpoint_root(spark)
    month = F.year("date") * 100 + F.month("date")
    batch = parsed.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).withColumn("month", month).checkpoint()

    def merge(stored: DataFrame, changed: DataFrame) -> DataFrame:
        return merge_daily_prices(stored, changed).withColumn("month", month)

    rewrite_periods(spark, table, CURRENT_PRICES, "month", batch, merge)


def merge_price_files(spark: SparkSession, price_lines: DataFrame, table: str) -> DataFrame:
    """Parse landed lines, merge them into the current-prices table at ``table`` and read it back.

    The returned frame reads the table lazily; evaluate it before merging again.
    """
    merge_into_current_prices(spark, table, parse_price_lines(price_lines))
    return read_table(spark, table, CURRENT_PRICES).select(*CURRENT_COLUMNS)


def stream_daily_prices(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed price files into the current-prices table batch by batch; returns the table."""
    parsed = parse_price_lines(read_landed_lines(spark, landing, files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current_prices(spark, table, batch)

    query = (parsed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, table, CURRENT_PRICES).select(*CURRENT_COLUMNS)


def replace_rows(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], changed: DataFrame) -> None:
    """Replace the rows of a year-partitioned table whose ``keys`` are in ``changed``; other rows stay.

    ``changed`` is checkpointed first, so a streaming batch is computed once.
    """
    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return anti_join(stored, new, keys).unionByName(new)

    checkpoint_root(spark)
    rewrite_periods(spark, table, schema, "year", changed.checkpoint(), merge)


def replace_ticker_years(spark: SparkSession, table: str, changed: DataFrame) -> None:
    """Replace the ticker-years of ``changed`` in the statistics table."""
    replace_rows(spark, table, TICKER_YEAR_STATS, ["ticker", "year"], changed)


def update_ticker_year_stats(spark: SparkSession, state: str, batch: DataFrame, batch_id: int,
                             listing_lines: DataFrame) -> None:
    """Store one batch of parsed price rows and recompute the ticker-years it touches.

    Rows are kept by batch and year, so recomputing a ticker-year reads only the
    years the batch touched; a replayed batch overwrites its own rows.
    """
    rows = f"{state}/prices/batch={batch_id}"
    batch.withColumn("year", year_of("date")).write.mode("overwrite").partitionBy("year").parquet(rows)
    history = spark.read.schema(PARSED_HISTORY).parquet(f"{state}/prices").where(F.col("batch") <= batch_id)
    touched = (history.where(F.col("batch") == batch_id)
               .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
               .select("ticker", "year").distinct())
    years = [r[0] for r in touched.select("year").distinct().collect()]
    affected = semi_join(history.where(F.col("year").isin(years)), touched, ["ticker", "year"])
    recomputed = ticker_year_aggregates(prepare_quotes(affected.drop("batch", "year"),
                                                       parse_listing_lines(listing_lines)))
    replace_ticker_years(spark, f"{state}/stats", recomputed)


def incremental_ticker_year_stats(spark: SparkSession, landing: str, listing_lines: DataFrame, state: str,
                                  checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process the price files that landed since the last run and return the current statistics."""
    stream = read_landed_lines(spark, landing, files_per_trigger)

    def process(lines: DataFrame, batch_id: int) -> None:
        update_ticker_year_stats(spark, state, parse_price_lines(lines), batch_id, listing_lines)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table(spark, f"{state}/stats", TICKER_YEAR_STATS).orderBy("ticker", "year")
