"""Streams over deliveries: bursts of landing files, and prices matched with companies that land in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.landed import classify_price_lines, parse_listing_lines, parse_price_lines
from stockyard.streaming.sources import read_landed_lines

#: Parts that a ticker's price rows are dealt into, so that the join state of a heavily traded one is spread over tasks.
SALTS = 16
#: Lets tasks combine their own sessions before the shuffle; all files share one key.
_MERGE_LOCALLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def stream_delivery_bursts(spark: SparkSession, landing: str, output: str, checkpoint: str, pause: str = "7 days",
                           files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of landing price files, each ended by more than ``pause`` without a new file.

    Bursts are session windows over the arrival times, kept in the query's state, so a
    burst that is still open goes on after a restart. A file that arrives between two bursts can join
    them, and none is dropped for lateness: one small row per burst stays in the state. Each batch
    writes all bursts to a folder of its own below ``output``; the last one is returned.
    """
    lines = classify_price_lines(read_landed_lines(spark, landing, files_per_trigger))
    bursts = lines.groupBy(F.session_window("received_at", pause), F.lit("all").alias("deliveries")).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
        F.count_if(F.col("line_no") == 1).alias("files"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "accepted").alias("accepted"), F.count_if(F.col("kind") == "rejected").alias("rejected"),
    ).drop("session_window", "deliveries")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    before = spark.conf.get(_MERGE_LOCALLY, "false")
    spark.conf.set(_MERGE_LOCALLY, "true")
    try:
        query = (bursts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(_MERGE_LOCALLY, before)
    query.awaitTermination()
    written = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in bursts.schema)}, batch long").parquet(output)
    return written.where(F.col("batch") == written.agg(F.max("batch")).first()[0]).drop("batch")


def stream_match_companies(spark: SparkSession, price_landing: str, company_landing: str, output: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Price rows matched by ticker with company rows while files of both kinds are landing.

    Matches are appended to ``output/matches`` as soon as both sides are there. The join keeps the
    rows of both sides in its state, without a time limit, so either may come first. Price and company
    rows are also kept as tables, from which the price rows whose company never came are told once
    both streams are processed. Returns the matches and, with null company columns, those rows.
    """
    prices = parse_price_lines(read_landed_lines(spark, price_landing, files_per_trigger))
    companies = parse_listing_lines(read_landed_lines(spark, company_landing, files_per_trigger)).withColumnsRenamed(
        {"path": "listing_path", "line_no": "listing_line_no", "received_at": "listed_at"})
    values = ["path", "line_no", "ticker", "date", "open", "close", "low", "high", "volume"]
    labels = ["listing_path", "listing_line_no", "exchange", "name", "sector", "industry"]
    dealt = prices.where("ticker is not null").withColumn("salt", F.pmod(F.xxhash64("path", "line_no"), F.lit(SALTS)).cast("int"))
    everywhere = companies.where("ticker is not null").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    matched = dealt.join(everywhere, ["ticker", "salt"]).select(
        *values, *labels, F.greatest("received_at", "listed_at").alias("matched_at"))

    running = [rows.writeStream.format("parquet").option("path", f"{output}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
               .trigger(availableNow=True).start() for name, rows in (("prices", prices), ("companies", companies), ("matches", matched))]
    for query in running:
        query.awaitTermination()

    def table(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(f"{output}/{name}")

    alone = table("prices", prices).join(table("companies", companies).select("ticker").distinct(), "ticker", "left_anti")
    return table("matches", matched).unionByName(alone.select(values), allowMissingColumns=True)
