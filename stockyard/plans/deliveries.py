"""What landed files said when: returns free of later revisions, and what re-sent files changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.numeric import percent_change
from stockyard.operators.asof import as_of_join, latest_known_before
from stockyard.operators.joins import lookup_join
from stockyard.plans.ingestion import PRICE_VALUES
from stockyard.sources.landed import parse_price_lines

RESENT, ORIGINAL = "-resend.csv", ".csv"


def returns_as_delivered(parsed: DataFrame) -> DataFrame:
    """Each delivered close against the previous close that was known when it arrived.

    Known to a row is what arrived no later than the row itself. Later files add rows but
    never change existing ones, so tests of trading rules on this table can't look ahead.
    Rows without ticker or date or with a close that isn't finite and above 0 are ignored.
    """
    usable = parsed.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & (F.col("close") > 0)
                          & (F.col("close") < float("inf"))).select("path", "line_no", "received_at", "ticker", "date", "close")
    moments = ["ticker", "date", "received_at"]
    last = F.max(F.struct("path", "line_no", "close"))["close"]
    versions = usable.groupBy(*moments).agg(last.alias("previous_close")).checkpoint()
    earlier = latest_known_before(versions, *moments, name="previous_date")
    asked = earlier.where("previous_date is not null").select(
        "ticker", F.col("previous_date").alias("date"), "received_at", F.col("date").alias("of_date"))
    closes = as_of_join(asked, versions, ["ticker", "date"], "received_at", ["previous_close"]).select(
        "ticker", F.col("of_date").alias("date"), "received_at", F.col("date").alias("previous_date"), "previous_close")
    return usable.join(closes, moments, "left").select(
        "path", "line_no", "received_at", "ticker", "date", "close", "previous_date", "previous_close",
        percent_change("previous_close", "close").alias("percent_change"))


def resent_file_changes(lines: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between a re-sent price file and its original.

    Both files are counted in one aggregation over the values of their rows, so equal rows
    cancel out before the shuffle ends. A day that lost one row and gained another counts
    as changed, other rows as inserted or deleted.
    """
    paths = lines.select("path").distinct().checkpoint()
    resent = paths.where(F.col("path").endswith(RESENT)).select(
        F.col("path").alias("resent"), F.concat(F.expr(f"left(path, length(path) - {len(RESENT)})"), F.lit(ORIGINAL)).alias("path"))
    pairs = resent.join(paths, "path", "left_semi")
    sides = pairs.select("path", "resent", F.lit(False).alias("new")).union(
        pairs.select(F.col("resent").alias("path"), "resent", F.lit(True).alias("new"))).checkpoint()
    row = ["ticker", "date", *PRICE_VALUES]
    counted = lookup_join(parse_price_lines(lines).select("path", *row), sides, "path", validate=False).groupBy("resent", *row).agg(
        F.count_if(~F.col("new")).alias("old_copies"), F.count_if("new").alias("new_copies")).where("old_copies != new_copies")
    day = Window.partitionBy("resent", "ticker", "date")
    more = F.col("new_copies") > F.col("old_copies")
    both = F.max(more).over(day) & F.max(~more).over(day)
    change = F.when(both, "changed").when(more, "inserted").otherwise("deleted")
    return counted.select(F.col("resent").alias("path"), change.alias("change"), *row, "old_copies", "new_copies")
