"""Parsing landed price and company lines, including malformed ones."""

import datetime

from stockyard.sources.landed import (
    classify_price_lines,
    parse_listing_lines,
    parse_price_lines,
    rejected_listing_lines,
    rejected_price_lines,
)

T0 = datetime.datetime(2019, 1, 2, 0, 0)

# Made-up landed file lines for the tests.
PRICE_LINES = [
    "ticker,open,close,adj_close,low,high,volume,date",
    "NA,9.82,9.77,7.36,9.69,9.86,10554,2000-02-01",
    "NA,9.71,N/A,7.2,9.45,9.73,29484.0,2000-2-2\r",
    "  NA,9.77,9.73,,9.61,9.79,35468,2000-02-03  ",
    "NA,9.87,9.82,7.4,9.76,9.91,34894,2000/02/04",
    "NA,9.99,9.93,7.48,9.92",
    "NA,9.43,1.2.3,7.4,9.33,9.9,12501,2000-03-01",
    "ticker,open,close,adj_close,low,high,volume,date",
    "abc,1e2,-3.5E-1,+4,5,6,7,2000-02-29",
    "XYZ,1,2,3,4,5,6,2001-02-29",
    ",1,2,3,4,5,6,",
    "",
    "   \r",
]

LISTING_LINES = [
    "ticker,exchange,name,sector,industry",
    'AAA,NYSE,"Alder, Inc.",Technology,Software',
    'BBB,NASDAQ,"Eltri ""Ostcas"" Fund",N/A,',
    'CCC,NYSE,"  Spaced Name ",Energy,"Oil, Gas"\r',
    "NA,NASDAQ,Naïve Trust,,",
    'DDD,NYSE,"unclosed,Energy,Oil',
    "EEE,NYSE,too,few",
    "FFF,NYSE,a,b,c,d",
    "",
]


def lines_frame(spark, texts, path="landing/f1.csv"):
    rows = [(path, i + 1, text, T0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no long, line string, received_at timestamp")


def test_price_line_kinds(spark):
    got = {r.line_no: (r.kind, r.reason) for r in classify_price_lines(lines_frame(spark, PRICE_LINES)).collect()}
    assert got[1] == ("header", None) and got[8] == ("header", None)
    assert got[12] == ("blank", None) and got[13] == ("blank", None)
    assert got[2][0] == got[3][0] == got[4][0] == got[9][0] == got[11][0] == "accepted"
    assert got[5] == ("rejected", "bad_date")
    assert got[6] == ("rejected", "field_count")
    assert got[7] == ("rejected", "bad_number")
    assert got[10] == ("rejected", "bad_date")


def test_parsed_price_values(spark):
    rows = {r.line_no: r for r in parse_price_lines(lines_frame(spark, PRICE_LINES)).collect()}
    assert rows[2].ticker == "NA" and rows[2].volume == 10554.0
    assert rows[3].close is None and rows[3].date == datetime.date(2000, 2, 2) and rows[3].volume == 29484.0
    assert rows[4].ticker == "NA" and rows[4].adj_close is None
    assert (rows[9].open, rows[9].close, rows[9].adj_close) == (100.0, -0.35, 4.0)
    assert rows[11].ticker is None and rows[11].date is None
    rejected = {r.line_no: (r.reason, r.line) for r in rejected_price_lines(lines_frame(spark, PRICE_LINES)).collect()}
    assert set(rejected) == {5, 6, 7, 10}


def test_listing_lines(spark):
    df = lines_frame(spark, LISTING_LINES, "landing/companies.csv")
    rows = {r.line_no: r for r in parse_listing_lines(df).collect()}
    assert set(rows) == {2, 3, 4, 5}
    assert rows[2].name == "Alder, Inc."
    assert rows[3].name == 'Eltri "Ostcas" Fund' and rows[3].sector is None and rows[3].industry is None
    assert rows[4].name == "  Spaced Name " and rows[4].industry == "Oil, Gas"
    assert rows[5].ticker == "NA" and rows[5].name == "Naïve Trust"
    assert {r.line_no for r in rejected_listing_lines(df).collect()} == {6, 7, 8}
