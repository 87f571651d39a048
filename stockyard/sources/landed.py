"""Parsers for landed price and company files, kept as one row per raw line.

A landed line table has ``path``, ``line_no``, ``line`` and ``received_at``. Parsing
is pure column expressions (split, regular expressions, safe casts), so it runs in
whole-stage generated code and scales with the number of lines; nothing is
collected and no Python runs per row.

Price lines are comma-separated without quotes. Each line is classified as
``blank``, ``header``, ``accepted`` or ``rejected``; rejected lines carry a reason
(``field_count``, ``bad_number`` or ``bad_date``) and go to a quarantine table.
Company lines are quote-aware CSV: a field that starts with a double quote runs
to its closing quote, may hold commas, and ``""`` inside stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.text import parse_date, strip_chars
from stockyard.schemas import LISTING_HEADER, MISSING, PRICE_HEADER

PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
PRICE_NUMBERS = ["open", "close", "adj_close", "low", "high", "volume"]
LISTING_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# One CSV field: a quoted field (doubled quotes inside) or an unquoted one that does
# not start with a quote. Possessive quantifiers keep matching linear on long names.
_CSV_FIELD = r'("(?:[^"]|"")*+"|(?:[^",][^,]*+)?)'
LISTING_LINE_PATTERN = "^" + ",".join([_CSV_FIELD] * len(LISTING_FIELDS)) + "$"


def _missing_to_null(c: Column) -> Column:
    return F.when((c == "") | (c == MISSING), F.lit(None).cast("string")).otherwise(c)


def classify_price_lines(lines: DataFrame) -> DataFrame:
    """Every price line with ``kind``, ``reason`` and its typed fields (null unless accepted).

    Lines are stripped of spaces, tabs and carriage returns at both ends. Empty
    lines and header lines, wherever they occur, are ``blank`` and ``header``.
    A data line must split at commas into exactly 8 fields; empty and ``N/A``
    fields are null; numbers must be decimal numbers and the date a real
    year-month-day date. Each step is its own projection over named columns, so
    the split and the pattern matches run once per line.
    """
    origin = ["path", "line_no", "received_at", "line"]
    stripped = lines.select(*origin, strip_chars(F.col("line"), " \t\r").alias("_s"))
    split = stripped.select("*", F.split(F.col("_s"), ",", -1).alias("_parts"))
    fields = split.select(*origin, "_s", F.size("_parts").alias("_n"),
                          *[_missing_to_null(F.get(F.col("_parts"), i)).alias(f"_raw_{name}")
                            for i, name in enumerate(PRICE_FIELDS)])
    numbers_ok = F.lit(True)
    for name in PRICE_NUMBERS:
        raw = F.col(f"_raw_{name}")
        numbers_ok = numbers_ok & (raw.isNull() | raw.rlike(NUMBER_PATTERN))
    checked = fields.select("*", numbers_ok.alias("_numbers_ok"), parse_date("_raw_date").alias("_date"))
    date_ok = F.col("_raw_date").isNull() | F.col("_date").isNotNull()
    right_count = F.col("_n") == len(PRICE_FIELDS)
    kind = (F.when(F.col("_s") == "", "blank")
            .when(F.col("_s") == PRICE_HEADER, "header")
            .when(right_count & F.col("_numbers_ok") & date_ok, "accepted")
            .otherwise("rejected"))
    reason = (F.when(~right_count, "field_count")
              .when(~F.col("_numbers_ok"), "bad_number")
              .otherwise("bad_date"))
    kinds = checked.select("*", kind.alias("kind"))
    accepted = F.col("kind") == "accepted"
    typed = [F.when(accepted, F.col("_raw_ticker")).alias("ticker")]
    typed += [F.when(accepted, F.col(f"_raw_{n}").try_cast("double")).alias(n) for n in PRICE_NUMBERS]
    typed += [F.when(accepted, F.col("_date")).alias("date")]
    return kinds.select(*origin, "kind", F.when(F.col("kind") == "rejected", reason).alias("reason"), *typed)


def rows_of_kind(classified: DataFrame, kind: str, cols: list[str]) -> DataFrame:
    """The lines of one kind, as a generator emitting zero or one row per line.

    A plain filter on ``kind`` would be pushed below the parsing projections and
    inline the whole classification into it, splitting and matching each line
    many times over; a generator keeps the classification computed once.
    """
    row = F.when(F.col("kind") == kind, F.struct(*[F.col(c) for c in cols]))
    return classified.select(F.inline(F.array_compact(F.array(row))))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Accepted price lines as typed rows with their origin; every accepted line gives a row."""
    return rows_of_kind(classify_price_lines(lines), "accepted",
                        ["path", "line_no", "received_at", *PRICE_FIELDS])


def rejected_price_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: the original line of each rejected price line and why it was refused."""
    return rows_of_kind(classify_price_lines(lines), "rejected",
                        ["path", "line_no", "received_at", "line", "reason"])


def _unquote(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _classify_listing_lines(lines: DataFrame) -> DataFrame:
    origin = ["path", "line_no", "received_at", "line"]
    text = lines.select(*origin, F.regexp_replace(F.col("line"), "\r$", "").alias("_t"))
    kind = (F.when(F.col("_t") == "", "blank")
            .when(F.col("_t") == LISTING_HEADER, "header")
            .when(F.col("_t").rlike(LISTING_LINE_PATTERN), "accepted")
            .otherwise("rejected"))
    kinds = text.select("*", kind.alias("kind"))
    accepted = F.col("kind") == "accepted"
    extracted = kinds.select(*origin, "kind", *[
        F.when(accepted, F.regexp_extract(F.col("_t"), LISTING_LINE_PATTERN, i + 1)).alias(f"_f{i}")
        for i in range(len(LISTING_FIELDS))])
    unquoted = extracted.select(*origin, "kind", *[
        _unquote(F.col(f"_f{i}")).alias(f"_u{i}") for i in range(len(LISTING_FIELDS))])
    return unquoted.select(*origin, "kind", *[
        _missing_to_null(F.col(f"_u{i}")).alias(name) for i, name in enumerate(LISTING_FIELDS)])


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Accepted company lines as listing rows with their origin; values are kept exactly."""
    return rows_of_kind(_classify_listing_lines(lines), "accepted",
                        ["path", "line_no", "received_at", *LISTING_FIELDS])


def rejected_listing_lines(lines: DataFrame) -> DataFrame:
    """Company lines that are not empty, not the header and do not form five CSV fields."""
    return rows_of_kind(_classify_listing_lines(lines), "rejected", ["path", "line_no", "received_at", "line"])
