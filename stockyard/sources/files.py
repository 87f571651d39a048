"""Delimited-text sources and sinks.

Readers turn empty fields and ``N/A`` into null and honour doubled quotes inside
quoted fields. Writers keep leading and trailing spaces, quote fields that need
it and fail when the target exists unless a ``mode`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.text import format_row, plain_decimal

_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "nullValue": "N/A",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-M-d",
}


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header whose column types are inferred; costs an extra pass over the files."""
    return spark.read.options(**_READ_OPTIONS).csv(path, header=True, inferSchema=True)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text read by position into declared types; ``N/A`` and empty fields are null.

    A header line is skipped at the start of each file.
    """
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema, sep=sep, header=header)


#: Rows of one CSV file. Files that may hold line breaks are read whole, each by one task, so none may grow with the table.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str | None = None, partition_by: tuple[str, ...] = ()) -> None:
    """CSV files with one header line each; fails if ``path`` exists unless ``mode`` is given.

    Null is written as an empty field and the empty string as ``""``, so the two
    stay apart when read back with :func:`read_csv`. Each value of ``partition_by``
    gets a folder of its own. No file has more than ``ROWS_PER_FILE`` rows.
    """
    (df.write.mode(mode or "errorifexists").partitionBy(*partition_by)
       .option("header", True)
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Stands in for a quoted empty field while reading, so that it stays apart from null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with declared types.

    An unquoted empty field is null; a quoted empty field (``""``) is the empty string.
    Text may hold line breaks, so each file is read whole, by one task.
    """
    return _restore_empty(_marked_reader(spark).option("multiLine", True).schema(schema).csv(path), schema)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Like :func:`read_csv`, for files whose header names the columns of ``schema`` in any order.

    Further columns are ignored, a missing one fails, and so does a value that is not of its type.
    Large files are split over tasks; set ``line_breaks`` if text may hold some, which reads each file whole.
    """
    text = _marked_reader(spark).option("multiLine", line_breaks).csv(path)
    return _restore_empty(text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), schema)


def _marked_reader(spark: SparkSession) -> DataFrameReader:
    return (spark.read
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", _EMPTY_MARK)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST"))


def _restore_empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       if c in strings else F.col(c) for c in df.columns])


def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str | None = None,
               columns: list[str] | None = None) -> None:
    """One headerless text line per row, fields joined by ``sep`` and nulls left empty.

    Doubles are written as plain decimals (12345678.0, not 1.2345678E7). A
    DataFrame with a single string column ``line`` is written as it is.
    """
    if df.columns == ["line"] and columns is None:
        lines = df
    else:
        kinds = dict(df.dtypes)
        fields = [plain_decimal(c) if kinds[c] in ("double", "float") else c for c in (columns or df.columns)]
        lines = df.select(format_row(fields, sep).alias("line"))
    lines.write.mode(mode or "errorifexists").text(path)
