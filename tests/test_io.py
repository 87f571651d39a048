"""CSV and text sinks: exact round trips, header lines, refusal to overwrite."""

import datetime
import os

import pytest

from stockyard import schemas
from stockyard.plans.preparation import export_quotes_csv
from stockyard.sources import files
from stockyard.sources.files import write_text


def test_csv_round_trip_keeps_text_and_numbers(spark, scratch):
    rows = [
        ("NA", 12.350000381469727, None, 0.1, 1e-7, 12345678.0, datetime.date(2017, 1, 3),
         "NYSE", 'Eltri "Ostcas" Fund, Ltd.', "N/A", "  Oil, Gas "),
        ("ÅBC", None, 2.5, float("nan"), 3.0, 1.0, None, "NASDAQ", "Naïve Trust", "", "x"),
    ]
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    back = export_quotes_csv(quotes, f"{scratch}/q").collect()

    def norm(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back)) == sorted(map(norm, rows))
    with pytest.raises(Exception):
        export_quotes_csv(quotes, f"{scratch}/q")
    export_quotes_csv(quotes, f"{scratch}/q", mode="overwrite")
    part = [f for f in os.listdir(f"{scratch}/q") if f.endswith(".csv")][0]
    assert open(f"{scratch}/q/{part}").readline().strip() == ",".join(f.name for f in schemas.QUOTES.fields)


def test_csv_files_do_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 2)
    made_up = [(f"T{i}", 1.0, 1.0, 1.0, 1.0, float(i), None, "NYSE", "two\nlines", "x", "y") for i in range(5)]
    back = export_quotes_csv(spark.createDataFrame(made_up, schemas.QUOTES).coalesce(1), f"{scratch}/q")
    assert sorted(tuple(r) for r in back.collect()) == made_up
    assert len([f for f in os.listdir(f"{scratch}/q") if f.endswith(".csv")]) == 3


def test_text_lines(spark, scratch):
    df = spark.createDataFrame([("A", None, 1.5)], "a string, b string, c double")
    write_text(df, f"{scratch}/t")
    text = "".join(open(f"{scratch}/t/{f}").read() for f in os.listdir(f"{scratch}/t") if f.startswith("part"))
    assert text == "A\t\t1.5\n"
