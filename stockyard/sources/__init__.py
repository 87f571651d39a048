"""Readers and writers: parquet tables, CSV and text files, catalog tables, landed lines."""

from stockyard.sources.catalog import create_table, define_view, load_table
from stockyard.sources.files import (
    read_csv,
    scan_csv_inferred,
    scan_delimited,
    write_csv,
    write_text,
)
from stockyard.sources.landed import (
    classify_price_lines,
    parse_listing_lines,
    parse_price_lines,
    rejected_listing_lines,
    rejected_price_lines,
)
from stockyard.sources.tables import (
    read_listing_lines,
    read_listings,
    read_price_lines,
    read_prices,
    table_path,
)

__all__ = [
    "classify_price_lines", "create_table", "define_view", "load_table",
    "parse_listing_lines", "parse_price_lines", "read_csv", "read_listing_lines",
    "read_listings", "read_price_lines", "read_prices", "rejected_listing_lines",
    "rejected_price_lines", "scan_csv_inferred", "scan_delimited", "table_path",
    "write_csv", "write_text",
]
