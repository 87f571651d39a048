"""Delimited readers: headers, part files, quotes, unpadded dates, the ticker NA; operator cross-checks."""

import datetime
import os

from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators.aggregates import arg_max, group_label, group_totals, member_volume, roll_up_members
from stockyard.operators.joins import join_leaders
from stockyard.operators.ranking import rank_members, rank_rows
from stockyard.operators.transforms import drop_header_rows
from stockyard.functions.numeric import percent_change, round_to
from stockyard.plans import industry_reports
from stockyard.sources.files import scan_csv_inferred, scan_delimited

HEADER = "ticker,exchange,name,sector,industry"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_delimited_reader(spark, scratch):
    # made-up company files: one header-only file and two part files
    folder = f"{scratch}/companies"
    write(folder, "part-0.csv", HEADER + "\n")
    write(folder, "part-1.csv", HEADER + '\nNA,NYSE,"Eltri ""Ostcas"" Fund",N/A,\nAAA,NASDAQ,"Alder, Inc.",Tech,"Oil, Gas"\n')
    write(folder, "part-2.csv", HEADER + "\nBBB,NYSE,Birch,Energy,Oil\n")
    rows = {r.ticker: r for r in scan_delimited(spark, folder, schemas.LISTINGS).collect()}
    assert set(rows) == {"NA", "AAA", "BBB"}
    assert rows["NA"].name == 'Eltri "Ostcas" Fund' and rows["NA"].sector is None and rows["NA"].industry is None
    assert rows["AAA"].name == "Alder, Inc." and rows["AAA"].industry == "Oil, Gas"


def test_dates_and_inferred_types(spark, scratch):
    folder = f"{scratch}/prices"
    write(folder, "p.csv", "ticker,open,close,adj_close,low,high,volume,date\nNA,1.5,2,2,1,2,100,2017-1-3\n"
                           "NA,N/A,2,2,1,2,100.0,2017-01-04\n")
    typed = scan_delimited(spark, folder, schemas.PRICES).collect()
    assert [r.date for r in typed] == [datetime.date(2017, 1, 3), datetime.date(2017, 1, 4)]
    assert typed[1].open is None and typed[0].ticker == "NA"
    inferred = scan_csv_inferred(spark, folder)
    assert dict(inferred.dtypes)["open"] == "double" and inferred.count() == 2


def test_repeated_header_lines_are_dropped(spark, scratch):
    folder = f"{scratch}/joined"
    write(folder, "j.csv", HEADER + "\nAAA,NYSE,A,S,I\n" + HEADER + "\nBBB,NYSE,B,S,I\n")
    lines = drop_header_rows(spark.read.text(folder), HEADER)
    assert sorted(r.value for r in lines.collect()) == ["AAA,NYSE,A,S,I", "BBB,NYSE,B,S,I"]


def test_leader_join_equals_industry_report(spark, small_folder):
    from stockyard.plans import queries
    quotes = queries._quotes(spark, small_folder)
    daily = industry_reports.daily_price_change(quotes).where(F.col("percent_change").isNotNull())
    g = ["sector", "industry", "year"]
    totals = group_totals(quotes.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int")), g) \
        .select(*g, round_to(percent_change("sum_open", "sum_close")).alias("industry_percent_change"))
    gainers = rank_rows(daily, g, "percent_change", ["ticker", "date"]) \
        .select(*g, F.col("ticker").alias("ticker_max_change"),
                round_to("percent_change").alias("max_percent_change"), "rank")
    traded = rank_members(quotes.where(F.col("date").isNotNull()).withColumn("year", F.year("date").cast("int")),
                          g, "ticker", "volume") \
        .select(*g, F.col("ticker").alias("ticker_max_volume"), F.col("total_volume").alias("max_volume"), "rank")
    joined = join_leaders(totals, gainers, traded, g)
    report = industry_reports.industry_year_report(quotes)
    assert sorted(tuple(r) for r in joined.select(*report.columns).collect()) == \
        sorted(tuple(r) for r in report.collect())


def test_member_roll_up_and_labels(spark):
    rows = [("S", "I", 2017, "B", 1.0, 2.0, 10.0, datetime.date(2017, 1, 3)),
            ("S", "I", 2017, "A", 2.0, 3.0, 30.0, datetime.date(2017, 1, 2)),
            ("S", "I", 2017, "A", 4.0, 5.0, 30.0, datetime.date(2017, 2, 2))]
    df = spark.createDataFrame(rows, "sector string, industry string, year int, ticker string, open double, "
                                     "close double, volume double, date date")
    g = ["sector", "industry", "year"]
    assert arg_max(member_volume(df, g), g, "total_volume", "ticker").first()[3:] == ("A", 60.0)
    assert group_label(df, g, "date", "ticker").first()[3] == "A"
    from stockyard.operators.aggregates import period_open_close
    rolled = roll_up_members(period_open_close(df, g), g).first()
    assert (rolled.sum_first_open, rolled.sum_last_close, rolled.sum_volume) == (3.0, 7.0, 70.0)
