"""Command-line jobs: read a data folder, run a workload, write its result.

Run as a module, or give this file to ``spark-submit``::

    python -m stockyard.plans.jobs ticker-year-stats --data /data/stocks --output /out/stats

The data folder holds the tables as parquet datasets (``stock_prices``,
``stock_listings``, ``price_lines``, ``listing_lines``). Jobs over quotes also take
``--input``: a CSV file or folder of prepared quotes, or two of raw prices and listings, with
headers that name the columns. Outputs fail if they
exist unless ``--mode overwrite`` is given. Streaming jobs also take a landing
folder and a checkpoint folder and process every file that landed since their
last run.
"""

from __future__ import annotations

import argparse

from stockyard.plans import augmentation, industry_reports, ingestion, preparation, ticker_reports
from stockyard.plans.csv_reports import quotes_from_csv
from stockyard.schemas import QUOTES
from stockyard.session import get_session
from stockyard.sources.files import read_csv_by_header, scan_csv_inferred, scan_delimited, write_csv, write_text
from stockyard.sources.tables import read_listing_lines, read_listings, read_price_lines, read_prices


def _quotes(spark, args):
    """Prepared quotes of the data folder, of a quotes CSV or of raw prices and listings as CSV."""
    if args.input and len(args.input) == 1:
        return read_csv_by_header(spark, args.input[0], QUOTES, args.line_breaks)
    if args.input:
        return quotes_from_csv(spark, *args.input, args.line_breaks)
    return preparation.prepare_quotes(read_prices(spark, args.data), read_listings(spark, args.data))


def prepare(spark, args):
    _quotes(spark, args).write.mode(args.mode or "errorifexists").parquet(args.output)


def export_quotes(spark, args):
    write_csv(_quotes(spark, args), args.output, args.mode)


def describe_csv(spark, args):
    """Columns of any CSV input with the types found in it, as CSV."""
    found = scan_csv_inferred(spark, args.input[0])
    write_csv(spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in found.schema], "column string, type string"),
              args.output, args.mode)


def quotes_from_text(spark, args):
    """Quotes from headerless text whose fields stand in the order of the quotes table, as parquet."""
    quotes = scan_delimited(spark, args.input[0], QUOTES, args.separator, header=False)
    quotes.write.mode(args.mode or "errorifexists").parquet(args.output)

def ticker_year_stats(spark, args):
    write_csv(ticker_reports.ticker_year_stats(_quotes(spark, args), args.on_zero), args.output, args.mode)


def ticker_year_stats_lines(spark, args):
    stats = ticker_reports.ticker_year_aggregates(_quotes(spark, args), args.on_zero)
    write_text(ticker_reports.ticker_year_stats_lines(stats), args.output, mode=args.mode)


def industry_year_stats(spark, args):
    write_csv(industry_reports.industry_year_stats(_quotes(spark, args), on_zero=args.on_zero), args.output, args.mode)


def industry_year_peaks(spark, args):
    write_csv(industry_reports.industry_year_peaks(_quotes(spark, args), on_zero=args.on_zero), args.output, args.mode)


def industry_year_returns(spark, args):
    write_text(industry_reports.industry_year_returns(_quotes(spark, args), on_zero=args.on_zero), args.output, "\t", args.mode)


def augment(spark, args):
    quotes = augmentation.quotes_with_identity(spark, args.data)
    out = augmentation.augment_quotes(quotes, tuple(args.sizes), tuple(args.seeds), args.factor)
    augmentation.write_augmented(out, args.output, args.mode)


def from_files(spark, args):
    lines, listings = read_price_lines(spark, args.data), read_listing_lines(spark, args.data)
    quotes = ingestion.prepare_quotes_from_files(lines, listings)
    ingestion.quarantine(lines, listings, f"{args.output}/quarantine", args.mode or "errorifexists")
    write_csv(ticker_reports.ticker_year_stats(quotes), f"{args.output}/ticker_year_stats", args.mode)
    write_csv(industry_reports.industry_year_stats(quotes), f"{args.output}/industry_year_stats", args.mode)


def stream_prices(spark, args):
    from stockyard.streaming.price_files import stream_price_files
    stream_price_files(spark, args.landing, args.output, args.checkpoint)


def incremental_stats(spark, args):
    from stockyard.streaming.incremental import incremental_ticker_year_stats
    incremental_ticker_year_stats(spark, args.landing, read_listing_lines(spark, args.data), args.output,
                                  args.checkpoint)


JOBS = {
    "prepare": prepare,
    "export-quotes": export_quotes,
    "describe-csv": describe_csv,
    "quotes-from-text": quotes_from_text,
    "ticker-year-stats": ticker_year_stats,
    "ticker-year-stats-lines": ticker_year_stats_lines,
    "industry-year-stats": industry_year_stats,
    "industry-year-peaks": industry_year_peaks,
    "industry-year-returns": industry_year_returns,
    "augment": augment,
    "from-files": from_files,
    "stream-prices": stream_prices,
    "incremental-stats": incremental_stats,
}


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder with the parquet tables")
    parser.add_argument("--input", nargs="+", help="CSV of prepared quotes, or of raw prices and of raw listings, instead of --data")
    parser.add_argument("--line-breaks", action="store_true", help="text in the CSV input may hold line breaks")
    parser.add_argument("--separator", default=",", help="field separator of text input")
    parser.add_argument("--on-zero", choices=["null", "zero", "error"], default="null", help="what a change from a zero base gives")
    parser.add_argument("--output", required=True)
    parser.add_argument("--mode", default=None, help="write mode, e.g. overwrite; default fails if output exists")
    parser.add_argument("--landing", help="folder where price files land (streaming jobs)")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder")
    parser.add_argument("--sizes", type=int, nargs="+", default=[200_000, 400_000])
    parser.add_argument("--seeds", type=int, nargs="+", default=[1, 2])
    parser.add_argument("--factor", type=float, default=1.1)
    args = parser.parse_args(argv)
    if args.input and len(args.input) > 2:
        parser.error("--input takes one or two paths")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = get_session(f"stockyard-{args.job}")
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
