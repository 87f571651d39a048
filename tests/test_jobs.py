"""Command-line jobs write their reports and refuse to overwrite; NaN never wins a report."""

import datetime
import os

import pytest

from stockyard import schemas
from stockyard.plans import jobs, ticker_reports
from stockyard.sources.files import read_csv, write_csv


def test_job_writes_csv_and_refuses_existing_output(spark, small_folder, scratch):
    out = f"{scratch}/stats"
    jobs.JOBS["ticker-year-stats"](spark, jobs_args(small_folder, out))
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    header = open(os.path.join(out, parts[0])).readline().strip()
    assert header == "ticker,name,year,percent_change,min_price,max_price,avg_volume"
    with pytest.raises(Exception):
        jobs.JOBS["ticker-year-stats"](spark, jobs_args(small_folder, out))
    jobs.JOBS["ticker-year-stats"](spark, jobs_args(small_folder, out, mode="overwrite"))


def jobs_args(data, output, mode=None):
    return jobs.parse_arguments(["ticker-year-stats", "--data", data, "--output", output, *(["--mode", mode] if mode else [])])


def run(spark, *argv):
    jobs.JOBS[argv[0]](spark, jobs.parse_arguments(list(argv)))


def test_jobs_from_csv_inputs(spark, scratch):
    day = datetime.date
    prices = spark.createDataFrame([("A", 0.0, 0.0, 1.0, 1.0, 2.0, 5.0, day(2020, 1, 2)), ("A", 0.0, 4.0, 1.0, 1.0, 2.0, 5.0, day(2020, 1, 3))],
                                   schemas.PRICES)
    listings = spark.createDataFrame([("A", "X", "One\ntwo", "S", "I")], schemas.LISTINGS)
    write_csv(prices, f"{scratch}/prices")
    write_csv(listings, f"{scratch}/listings")
    run(spark, "export-quotes", "--input", f"{scratch}/prices", f"{scratch}/listings", "--line-breaks", "--output", f"{scratch}/quotes")
    for rule, expected in (("null", None), ("zero", 0.0)):
        run(spark, "ticker-year-stats", "--input", f"{scratch}/quotes", "--line-breaks", "--on-zero", rule, "--output", f"{scratch}/{rule}")
        row = read_csv(spark, f"{scratch}/{rule}", schemas.TICKER_YEAR_STATS).first()
        assert (row["name"], row.percent_change, row.avg_volume) == ("One\ntwo", expected, 5.0)
    with pytest.raises(Exception, match="zero base"):
        run(spark, "industry-year-peaks", "--input", f"{scratch}/quotes", "--line-breaks", "--on-zero", "error", "--output", f"{scratch}/error")


def test_text_inputs_of_unknown_and_of_known_types(spark, scratch):
    write_csv(spark.createDataFrame([("a", 1, 2.5, None)], "name string, n int, x double, gone string"), f"{scratch}/any")
    run(spark, "describe-csv", "--input", f"{scratch}/any", "--output", f"{scratch}/types")
    types = spark.read.csv(f"{scratch}/types", header=True)
    assert {tuple(r) for r in types.collect()} == {("name", "string"), ("n", "int"), ("x", "double"), ("gone", "string")}
    line = "A|1|2|0.5|3|10|2020-1-2|NYSE|Alder, Inc.|N/A|"
    spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/text")
    run(spark, "quotes-from-text", "--input", f"{scratch}/text", "--separator", "|", "--output", f"{scratch}/table")
    assert tuple(spark.read.parquet(f"{scratch}/table").first()) == (
        "A", 1.0, 2.0, 0.5, 3.0, 10.0, datetime.date(2020, 1, 2), "NYSE", "Alder, Inc.", None, None)


def test_nan_counts_as_missing(spark):
    nan = float("nan")
    d = datetime.date
    rows = [("T", 10.0, nan, 9.0, nan, nan, d(2017, 1, 3), "X", "N", "S", "I"),
            ("T", 10.0, 11.0, 9.0, 12.0, 100.0, d(2017, 1, 4), "X", "N", "S", "I"),
            ("T", 10.0, 12.0, nan, 13.0, 300.0, d(2017, 1, 5), "X", "N", "S", "I")]
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    got = ticker_reports.ticker_year_stats(quotes).first()
    assert (got.percent_change, got.min_price, got.max_price, got.avg_volume) == (9.09, 9.0, 13.0, 200.0)
