"""Structured Streaming jobs that process all available input and return their output table.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new files. Set `every`
to a trigger interval, such as `"1 minute"`, to keep it running. `files_per_batch` limits the size of a micro-batch.

Streaming jobs read the same current tables as batch jobs. If a repair, merge or edit changes previously processed
rows, the job rebuilds its output table (see `streaming.editions`). Static lookup tables are reloaded at each start.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import receivables
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs
from tallybook.streaming import invoices, statements, timesheets
from tallybook.streaming.runner import Streams


def stream_monthly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the monthly revenue report as invoices arrive, with no cutoff for late data."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        source_version = streams.follow(books, "monthly_revenue", "invoices")
        if source_version.is_new:
            books.warn_of_repeated_numbers()
        invoices_df = source_version.read_stream("invoices", files_per_batch)
        table = invoices.maintain_monthly_revenue(streams, invoices_df, books.clients)
    return table.read()


def stream_duplicate_numbers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when a duplicate invoice number arrives, regardless of the time since its first occurrence."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        source_version = streams.follow(books, "duplicate_numbers", "invoices")
        table = invoices.maintain_duplicate_alerts(
            streams, source_version.read_stream("invoices", files_per_batch)
        )
    return table.read()


def stream_invoice_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Generate documents as invoices arrive, keeping one current document per invoice number."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        invoices_df = streams.follow(
            books, "invoice_documents", "invoices"
        ).read_stream("invoices", files_per_batch)
        table = invoices.maintain_invoice_documents(
            streams, invoices_df, books.clients, books.history, books.issuer
        )
    return table.read()


def stream_inbox_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream inbox files and upsert the latest delivered version of each invoice."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        table = invoices.maintain_latest_invoices(
            streams, books.read_stream("inbox_files", files_per_batch)
        )
    return table.read()


def stream_unpaid_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Update the list of unpaid invoices as invoices and bank statements arrive.

    The `open_invoices` table also stores invoices that are not yet due, so the job can be resumed with any `as_of`.
    """
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        source_version = streams.follow(
            books, "unpaid_invoices", "invoices", "statement_lines"
        )
        if source_version.is_new:
            books.warn_of_repeated_numbers()
        invoices_df, lines = (
            source_version.read_stream(t, files_per_batch)
            for t in ("invoices", "statement_lines")
        )
        table = statements.maintain_open_invoices(
            streams, invoices_df, lines, books.paid
        )
    return receivables.exclude_numbers(
        receivables.filter_overdue(table.read(), as_of), books.paid
    ).drop("due_on")


def stream_daily_receipts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals of incoming payments, deduplicating repeated and overlapping statement downloads."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        source_version = streams.follow(books, "daily_receipts", "statement_lines")
        lines = source_version.read_stream("statement_lines", files_per_batch)
        table = statements.maintain_daily_receipts(streams, lines, books.invoices)
    return table.read()


def stream_time_billing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and price incoming time entries, maintaining monthly totals per client."""
    books = Books(spark, input_dir)
    with Streams(Outputs(spark, output_dir), every) as streams:
        source_version = streams.follow(books, "time_billing", "time_log")
        table = timesheets.maintain_time_billing(
            streams, source_version.read_stream("time_log", files_per_batch)
        )
    return table.read()
