"""Golden results on small hand-made inputs: commas, missing labels, duplicate dates, ties, zeros."""

import io

import pandas as pd
import pytest

from stockyard import schemas
from stockyard.operators.joins import DuplicateKeyError
from stockyard.plans import industry_reports, preparation, ticker_reports

# Made-up prices and companies for the tests; no value is real.
PRICES = """ticker,open,close,adj_close,low,high,volume,date
AAA,14,15,14.5,13,16,300,2017-12-29
AAA,8,10,9.5,7,11,100,2017-01-03
AAA,11,12,11.5,10,18,301,2017-06-15
AAA,15,12,11.5,11,15,50,2018-01-02
BBB,20,30,29,19,31,500,2017-01-03
BBB,25,24,23,22,26,100,2017-12-29
CCC,50,40,40,38,52,10,2017-03-01
CCC,40,45,45,39,46,30,2017-09-01
DDD,5,6,6,5,6,70,2017-05-05
EEE,1,2,2,1,2,9,2017-05-05
"""

COMPANIES = """ticker,exchange,name,sector,industry
AAA,NYSE,"Alder, Inc.",TECH,SOFTWARE
BBB,NASDAQ,Birch,TECH,SOFTWARE
CCC,NYSE,Cedar,TECH,"CHIPS, BOARDS"
DDD,NYSE,Dogwood,,
ZZZ,NYSE,Zelkova,ENERGY,OIL
ZZZ,NASDAQ,Zelkova,ENERGY,OIL
"""

EDGE_QUOTES = """ticker,open,close,low,high,volume,date,exchange,name,sector,industry
DUP,11,11,11,11,110,2017-01-03,NYSE,Dup,EDGE,DUPDATE
DUP,10,10,10,10,100,2017-01-03,NYSE,Dup,EDGE,DUPDATE
DUP,22,22,22,22,220,2017-12-29,NYSE,Dup,EDGE,DUPDATE
DUP,20,20,20,20,200,2017-12-29,NYSE,Dup,EDGE,DUPDATE
NUL,4,,3,5,,2017-01-03,NYSE,Nul,EDGE,NULLS
NUL,4,5,4,6,10,2017-02-01,NYSE,Nul,EDGE,NULLS
NUL,5,6,5,7,20,2017-03-01,NYSE,Nul,EDGE,NULLS
NUL,9,9,1,99,999,,NYSE,Nul,EDGE,NULLS
RND,800,800,800,800,1,2017-01-03,NYSE,Rnd,EDGE,ROUND
RND,800,801,800,801,2,2017-12-29,NYSE,Rnd,EDGE,ROUND
TIB,10,11,10,11,5,2017-01-03,NYSE,Tib,EDGE,TIE
TIA,10,11,10,11,5,2017-01-03,NYSE,Tia,EDGE,TIE
ZER,0,0,0,1,10,2017-01-03,NYSE,Zer,EDGE,ZERO
ZER,0,3,0,3,10,2017-12-29,NYSE,Zer,EDGE,ZERO
"""


def frame(spark, text, schema):
    pdf = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
    rows = []
    for rec in pdf.to_dict("records"):
        row = []
        for field in schema.fields:
            v = rec[field.name]
            if v == "":
                row.append(None)
            elif field.dataType.typeName() == "double":
                row.append(float(v))
            elif field.dataType.typeName() == "date":
                row.append(pd.Timestamp(v).date())
            else:
                row.append(v)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def core(spark):
    prices = frame(spark, PRICES, schemas.PRICES)
    companies = frame(spark, COMPANIES, schemas.LISTINGS)
    return prices, companies, preparation.prepare_quotes(prices, companies)


@pytest.fixture()
def edge(spark):
    return frame(spark, EDGE_QUOTES, schemas.QUOTES)


def test_prepare_quotes_core(core):
    _, _, quotes = core
    got = quotes.collect()
    assert len(got) == 9 and len(quotes.columns) == 11
    assert {r.ticker for r in got} == {"AAA", "BBB", "CCC", "DDD"}
    ddd = [r for r in got if r.ticker == "DDD"][0]
    assert (ddd.sector, ddd.industry) == ("N/A", "N/A")
    assert {r.name for r in got if r.ticker == "AAA"} == {"Alder  Inc."}


def test_prepare_quotes_fails_on_priced_duplicate(spark, core):
    prices, companies, _ = core
    doubled = companies.unionByName(companies.where("ticker = 'AAA'"))
    with pytest.raises(DuplicateKeyError):
        preparation.prepare_quotes(prices, doubled)


def test_ticker_year_stats_core(core):
    got = rows(ticker_reports.ticker_year_stats(core[2]))
    assert got == [
        ("AAA", "Alder  Inc.", 2017, 50.0, 7.0, 18.0, 233.67),
        ("AAA", "Alder  Inc.", 2018, 0.0, 11.0, 15.0, 50.0),
        ("BBB", "Birch", 2017, -20.0, 19.0, 31.0, 300.0),
        ("CCC", "Cedar", 2017, 12.5, 38.0, 52.0, 20.0),
        ("DDD", "Dogwood", 2017, 0.0, 5.0, 6.0, 70.0),
    ]


def test_industry_year_stats_core(core):
    assert rows(industry_reports.industry_year_stats(core[2])) == [
        ("N/A", "N/A", 2017, 20.0, "DDD", 20.0, "DDD", 70.0),
        ("TECH", "SOFTWARE", 2017, 16.67, "BBB", 50.0, "AAA", 701.0),
        ("TECH", "CHIPS, BOARDS", 2017, -5.56, "CCC", 12.5, "CCC", 40.0),
        ("TECH", "SOFTWARE", 2018, -20.0, "AAA", -20.0, "AAA", 50.0),
    ]


def test_industry_year_peaks_core(core):
    got = rows(industry_reports.industry_year_peaks(core[2]))
    expected = [
        ("N/A", "N/A", 2017, 20.0, "DDD", 20.0, "DDD", 70.0),
        ("TECH", "SOFTWARE", 2017, 16.6666667, "BBB", 50.0, "BBB", 500.0),
        ("TECH", "CHIPS, BOARDS", 2017, -5.5555556, "CCC", 12.5, "CCC", 30.0),
        ("TECH", "SOFTWARE", 2018, -20.0, "AAA", -20.0, "AAA", 50.0),
    ]
    assert [r[:3] + r[4:] for r in got] == [e[:3] + e[4:] for e in expected]
    assert [round(r[3], 7) for r in got] == [e[3] for e in expected]


def test_industry_year_returns_core(core):
    assert rows(industry_reports.industry_year_returns(core[2])) == [
        ("TECH", "SOFTWARE", 2017, 39.29, "AAA", 87.5, "AAA", 701.0),
        ("N/A", "N/A", 2017, 20.0, "DDD", 20.0, "DDD", 70.0),
        ("TECH", "CHIPS, BOARDS", 2017, -10.0, "CCC", -10.0, "CCC", 40.0),
        ("TECH", "SOFTWARE", 2018, -20.0, "AAA", -20.0, "AAA", 50.0),
    ]


def test_ticker_year_stats_edge(edge):
    assert rows(ticker_reports.ticker_year_stats(edge)) == [
        ("DUP", "Dup", 2017, 120.0, 10.0, 22.0, 157.5),
        ("NUL", "Nul", 2017, 20.0, 3.0, 7.0, 15.0),
        ("RND", "Rnd", 2017, 0.13, 800.0, 801.0, 1.5),
        ("TIA", "Tia", 2017, 0.0, 10.0, 11.0, 5.0),
        ("TIB", "Tib", 2017, 0.0, 10.0, 11.0, 5.0),
        ("ZER", "Zer", 2017, None, 0.0, 3.0, 10.0),
    ]


def test_industry_year_stats_edge(edge):
    assert rows(industry_reports.industry_year_stats(edge)) == [
        ("EDGE", "TIE", 2017, 10.0, "TIA", 10.0, "TIA", 5.0),
        ("EDGE", "ROUND", 2017, 0.06, "RND", 0.13, "RND", 3.0),
        ("EDGE", "DUPDATE", 2017, 0.0, "DUP", 0.0, "DUP", 630.0),
        ("EDGE", "NULLS", 2017, -15.38, "NUL", 25.0, "NUL", 30.0),
        ("EDGE", "ZERO", 2017, None, None, None, "ZER", 20.0),
    ]


def test_on_zero_modes(edge):
    zer = edge.where("ticker = 'ZER'")
    assert rows(ticker_reports.ticker_year_stats(zer, on_zero="zero"))[0][3] == 0.0
    with pytest.raises(Exception):
        ticker_reports.ticker_year_stats(zer, on_zero="error").collect()


def test_history_round_trip(core):
    stats = ticker_reports.ticker_year_aggregates(core[2])
    history = ticker_reports.ticker_yearly_history(stats)
    assert sorted(rows(ticker_reports.history_rows(history))) == sorted(rows(stats))
    aaa = [r for r in history.collect() if r.ticker == "AAA"][0]
    assert [e.year for e in aaa.history] == [2017, 2018]


def test_cross_check_first_last_against_numbering(edge):
    from pyspark.sql import functions as F
    from stockyard.operators.aggregates import conditional_max, first_last
    from stockyard.operators.ranking import number_both_ends
    clean = edge.where("date IS NOT NULL AND close IS NOT NULL AND ticker <> 'DUP'") \
        .withColumn("year", F.year("date"))
    direct = first_last(clean, ["ticker", "year"]).select("ticker", "year", "first_close", "last_close")
    numbered = number_both_ends(clean, ["ticker", "year"], "date")
    flagged = conditional_max(numbered, ["ticker", "year"], "close",
                              {"first_close": F.col("row_asc") == 1, "last_close": F.col("row_desc") == 1})
    assert sorted(rows(direct)) == sorted(rows(flagged.select("ticker", "year", "first_close", "last_close")))
