"""Streaming and incremental jobs end with the same tables as the batch jobs, across restarts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import ingestion
from stockyard.sources.landed import parse_price_lines
from stockyard.streaming import deliveries, incremental, tables

T0 = datetime.datetime(2019, 1, 2)

# Made-up landed files: (path, received_at, lines). The third re-sends part of the first with a revised close.
FILES = [
    ("prices/a.csv", T0, ["ticker,open,close,adj_close,low,high,volume,date",
                          "AAA,1,2,2,1,2,10,2017-01-03", "AAA,2,3,3,2,3,20,2017-06-01", "BAD,x,1,1,1,1,1,2017-01-01",
                          "BBB,5,4,4,4,5,30,2017-01-03", ""]),
    ("prices/b.csv", T0 + datetime.timedelta(days=1), ["ticker,open,close,adj_close,low,high,volume,date",
                                                       "AAA,3,4,4,3,4,30,2018-01-02", "BBB,4,6,6,4,6,10,2017-12-29\r"]),
    ("prices/c.csv", T0 + datetime.timedelta(days=30), ["ticker,open,close,adj_close,low,high,volume,date",
                                                        "AAA,2,3.5,3,2,3.5,20,2017-06-01"]),
]
LISTINGS = ["ticker,exchange,name,sector,industry", 'AAA,NYSE,"Alder, Inc.",Tech,Software', "BBB,NYSE,Birch,,"]


def land(root, files):
    for path, when, lines in files:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(lines))
        os.utime(target, (when.timestamp(), when.timestamp()))


def line_table(spark, files):
    rows = [(path, i + 1, line, when) for path, when, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string, received_at timestamp")


def listing_lines(spark):
    return line_table(spark, [("companies.csv", T0, LISTINGS)])


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_is_order_and_grouping_free(spark, scratch):
    lines = line_table(spark, FILES)
    expected = ingestion.upsert_daily_prices(parse_price_lines(lines))
    cols = expected.columns
    once = rows(incremental.merge_price_files(spark, lines, f"{scratch}/t1"), cols)
    incremental.merge_price_files(spark, lines.where(F.col("path") != "prices/c.csv"), f"{scratch}/t2")
    twice = rows(incremental.merge_price_files(spark, lines.where(F.col("path") == "prices/c.csv"), f"{scratch}/t2"),
                 cols)
    # merging the same files again leaves the table as it was
    again = rows(incremental.merge_price_files(spark, lines.where(F.col("path") == "prices/c.csv"), f"{scratch}/t2"),
                 cols)
    assert once == twice == again == rows(expected, cols)
    revised = [r for r in expected.collect() if r.ticker == "AAA" and r.date == datetime.date(2017, 6, 1)][0]
    assert revised.close == 3.5


@pytest.mark.parametrize("step", ["_switch", "_files"])
def test_a_merge_that_stops_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    lines = line_table(spark, FILES)
    resent = lines.where(F.col("path") == "prices/c.csv")
    before = incremental.merge_price_files(spark, lines.where(F.col("path") != "prices/c.csv"), f"{scratch}/t")
    rows_before = rows(before, before.columns)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, step, stop)
        incremental.merge_price_files(spark, resent, f"{scratch}/t")
    now = tables.read_table(spark, f"{scratch}/t", incremental.CURRENT_PRICES).select(before.columns)
    assert rows(now, now.columns) == rows_before
    after = incremental.merge_price_files(spark, resent, f"{scratch}/t")
    assert rows(after, after.columns) == rows(ingestion.upsert_daily_prices(parse_price_lines(lines)), after.columns) != rows_before


def test_merge_ties_follow_file_order_across_batches(spark, scratch):
    # made-up files landing at the same instant: the later path wins whichever batch brings it
    header = "ticker,open,close,adj_close,low,high,volume,date"
    files = [("p/b.csv", T0, [header, "AAA,1,2,2,1,2,10,2017-01-03"]),
             ("p/a.csv", T0, [header, "AAA,1,9,9,1,9,10,2017-01-03"])]
    lines = line_table(spark, files)
    incremental.merge_price_files(spark, lines.where(F.col("path") == "p/b.csv"), f"{scratch}/t")
    got = incremental.merge_price_files(spark, lines.where(F.col("path") == "p/a.csv"), f"{scratch}/t").collect()
    assert [r.close for r in got] == [2.0]


def test_bursts_go_on_after_a_restart_and_can_be_joined(spark, scratch):
    hours = [0, 24, 24 + 7 * 24, 400, 1000]  # a pause of exactly seven days doesn't end a burst
    files = [(f"p{i}.csv", T0 + datetime.timedelta(hours=h), FILES[0][2] if i != 1 else ["", ""]) for i, h in enumerate(hours)]
    late = ("late.csv", T0 + datetime.timedelta(hours=300), FILES[1][2])

    def run():
        return deliveries.stream_delivery_bursts(spark, f"{scratch}/landing", f"{scratch}/bursts", f"{scratch}/ck", files_per_trigger=2)

    def bursts(landed):
        out = []
        for _, when, lines in sorted(landed, key=lambda f: f[1]):
            if not out or when - out[-1][1] > datetime.timedelta(days=7):
                out.append([when, when, 0, 0, 0, 0])
            good = sum(line[:4] in ("AAA,", "BBB,") for line in lines)
            bad = sum(line.startswith("BAD") for line in lines)
            out[-1] = [out[-1][0], when, *(x + y for x, y in zip(out[-1][2:], (1, len(lines), good, bad)))]
        return [tuple(b) for b in out]

    land(f"{scratch}/landing", files[:4])
    assert sorted(tuple(r) for r in run().collect()) == bursts(files[:4])
    land(f"{scratch}/landing", [files[4], late])
    assert len(bursts(files)) == 3 and len(bursts([*files, late])) == 2
    assert sorted(tuple(r) for r in run().collect()) == bursts([*files, late])


def test_prices_meet_companies_whichever_lands_first(spark, scratch):
    def run():
        got = deliveries.stream_match_companies(spark, f"{scratch}/prices", f"{scratch}/companies", f"{scratch}/out", f"{scratch}/ck", 1)
        return sorted((r.path, r.line_no, r.ticker, r.listing_path, r.listing_line_no, r.name, r.matched_at) for r in got.collect())

    later = T0 + datetime.timedelta(days=900)
    header = LISTINGS[0]
    nameless = ("prices/d.csv", T0, [",1,1,1,1,1,1,2017-01-03"])
    land(f"{scratch}/prices", [FILES[0], nameless])
    land(f"{scratch}/companies", [("one.csv", T0, [header, "AAA,NYSE,Alder,,"])])
    a, b, c = "prices/a.csv", "prices/b.csv", "one.csv"
    alone = ("prices/d.csv", 1, None, None, None, None, None)
    assert run() == [(a, 2, "AAA", c, 2, "Alder", T0), (a, 3, "AAA", c, 2, "Alder", T0), (a, 5, "BBB", None, None, None, None), alone]
    land(f"{scratch}/prices", [FILES[1]])
    land(f"{scratch}/companies", [("two.csv", later, [header, "BBB,NYSE,Birch,,", "BBB,NASDAQ,Birch 2,,", "CCC,NYSE,Cedar,,"])])
    second = FILES[1][1]
    assert run() == [
        (a, 2, "AAA", c, 2, "Alder", T0), (a, 3, "AAA", c, 2, "Alder", T0),
        (a, 5, "BBB", "two.csv", 2, "Birch", later), (a, 5, "BBB", "two.csv", 3, "Birch 2", later), (b, 2, "AAA", c, 2, "Alder", second),
        (b, 3, "BBB", "two.csv", 2, "Birch", later), (b, 3, "BBB", "two.csv", 3, "Birch 2", later), alone]


def batches_of_small_files(landing, checkpoint, run):
    """Number of batches in which ``run`` processes 101 made-up files of one row each."""
    land(landing, [(f"prices/{i}.csv", T0, [f"AAA,1,2,2,1,2,10,2017-01-{i % 28 + 1:02d}"]) for i in range(101)])
    run()
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_small_files_are_matched_with_companies_in_one_batch(spark, scratch):
    land(f"{scratch}/companies", [("one.csv", T0, LISTINGS)])
    assert batches_of_small_files(f"{scratch}/prices", f"{scratch}/ck/matches", lambda: deliveries.stream_match_companies(
        spark, f"{scratch}/prices", f"{scratch}/companies", f"{scratch}/out", f"{scratch}/ck")) == 1


def test_small_files_enter_bursts_in_one_batch(spark, scratch):
    assert batches_of_small_files(f"{scratch}/landing", f"{scratch}/ck", lambda: deliveries.stream_delivery_bursts(
        spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")) == 1


def test_small_files_update_statistics_in_one_batch(spark, scratch):
    assert batches_of_small_files(f"{scratch}/landing", f"{scratch}/ck", lambda: incremental.incremental_ticker_year_stats(
        spark, f"{scratch}/landing", listing_lines(spark), f"{scratch}/state", f"{scratch}/ck")) == 1
