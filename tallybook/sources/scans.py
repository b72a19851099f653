"""Read a raw file or folder directly into a DataFrame without publishing any output.

Scans are strict by default: they fail on the first malformed record and report its location. With `strict=False`,
malformed records are returned with null values and a `problem`. The load jobs additionally quarantine them.

In a CSV file, a quote that is never properly closed invalidates only its own line, with the problem `stray_quote`.
The same applies if the quoted record would exceed `max_record_bytes`. Later lines are parsed normally. Unless
`encoding` names a code page, invalid UTF-8 gives the problem `encoding`, for every record if it occurs in the header.
If the header has none of the expected columns, every record gets the problem `header`. With `spreadsheets`, each file's
separator and encoding are detected from its header, and formats such as `7.5.2024` and `1 250,50` are accepted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    lit,
    raise_error,
    size,
    when,
)

from tallybook.functions.dates import strict_date
from tallybook.functions.text import UTF_8, fill_template
from tallybook.sources import screening
from tallybook.sources.books import empty_table
from tallybook.sources.csv_files import read_records
from tallybook.sources.delivery import read_validated_files
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.inbox import FolderInbox, TableInbox
from tallybook.sources.layouts import LAYOUTS
from tallybook.sources.splits import MAX_RECORD_BYTES


def scan_invoices(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> DataFrame:
    """Read invoices with their source `file_name` and `record_no`."""
    return _scan_csv(
        spark, path, "invoices", strict, max_record_bytes, encoding, spreadsheets
    )


def scan_clients(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> DataFrame:
    """Read client details with their source `file_name` and `record_no`. IDs are kept as strings."""
    return _scan_csv(
        spark, path, "clients", strict, max_record_bytes, encoding, spreadsheets
    )


def scan_client_history(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> DataFrame:
    """Read client start dates with their source `file_name` and `record_no`."""
    return _scan_csv(
        spark, path, "history", strict, max_record_bytes, encoding, spreadsheets
    )


def scan_issuer(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read issuer details, one row per configuration file."""
    return _scan(spark, path, "config", strict)


def scan_paid_overrides(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Read the invoice numbers marked as paid with their source `file_name`. A missing path yields no rows."""
    if not FileSystem(spark, path).exists(path):
        return _apply_validation(
            read_validated_files(TableInbox(empty_table(spark, "inbox_files")), "paid"),
            strict,
        )
    return _scan(spark, path, "paid", strict)


def scan_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the folder's top-level statement files, regardless of format."""
    return FolderInbox(spark, path, loose_statements=True).statement_lines()


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse YYYY-MM-DD string columns as dates. Empty strings become null and invalid values raise an error."""

    def parse_column(name: str) -> Column:
        text = col(name)
        error = raise_error(
            fill_template("{name} is not a date: {text}", name=lit(name), text=text)
        )
        return when(text != "", coalesce(strict_date(text), error))

    return df.withColumns({name: parse_column(name) for name in columns})


def _scan(spark: SparkSession, path: str, kind: str, strict: bool) -> DataFrame:
    return _apply_validation(
        read_validated_files(FolderInbox(spark, path), kind), strict
    )


def _scan_csv(
    spark: SparkSession,
    path: str,
    kind: str,
    strict: bool,
    max_record_bytes: int,
    encoding: str,
    spreadsheets: bool,
) -> DataFrame:
    inbox = FolderInbox(
        spark,
        path,
        max_record_bytes=max_record_bytes,
        encoding=encoding,
        spreadsheets=spreadsheets,
    )
    has_unknown_header = (
        size(
            array_intersect("header", lit([column.header for column in LAYOUTS[kind]]))
        )
        == 0
    )
    problem = when(
        has_unknown_header & ~col("flaw").eqNullSafe("encoding"), "header"
    ).otherwise(col("problem"))
    records = read_records(inbox, kind, problem.alias("verdict"))
    return _apply_validation(
        records.withColumn("problem", col("verdict")).drop("verdict"), strict
    )


def _apply_validation(df: DataFrame, strict: bool) -> DataFrame:
    return (screening.validate_or_fail(df) if strict else df).drop(
        "received_at", "record"
    )
