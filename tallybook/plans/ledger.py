"""Jobs that build and query the ledger."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import clashes, ledger
from tallybook.session import meanwhile, staged
from tallybook.sources import csv_files
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs


def build_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join invoices, client details and client start dates, and write the result to the ledger table."""
    books = Books(spark, input_dir)
    with books.publishing(output_dir, books.invoices) as outputs:
        return outputs.table("ledger").replace(
            ledger.assemble_ledger(books.invoices, books.clients, books.history)
        )


def duplicate_invoice_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ledger rows with duplicate invoice numbers, and warn if there are any."""
    books = Books(spark, input_dir)
    duplicates = ledger.find_duplicated_invoices(
        books.invoices, books.clients, books.history
    )
    with meanwhile(spark, ledger.warn_of, ledger.get_distinct_numbers(duplicates)):
        return ledger.duplicate_invoice_numbers(duplicates, books.clients)


def renumber_clashing_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_number: int = defaults.FIRST_SPARE_NO,
) -> DataFrame:
    """Assign unused numbers to invoices that are never printed because their number is null or already in use.

    Returns the changed rows. The full renumbered table is stored as `invoices`, which other jobs read along with any
    rows added later. If `output_dir` is not the source directory, any earlier copy there is overwritten.
    """
    books = Books(spark, input_dir)
    target = books.working_copy("invoices", Outputs(spark, output_dir), afresh=True)
    changes = staged(clashes.assign_new_numbers(target.rows, books.paid, first_number))
    target.replace(clashes.renumbered(target.rows, changes))
    return changes


def first_row_per_invoice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate invoice numbers and client keys, returning the row that is printed for each invoice."""
    books = Books(spark, input_dir)
    return ledger.first_row_per_invoice(books.invoices, books.clients, books.history)


def export_yearly_books(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export invoices to CSV partitions in `yearly_books/book=<year>`, and return the data read back from them.

    Replaces any previous export, which is archived under `superseded/`.
    """
    books = Books(spark, input_dir)
    with books.publishing(output_dir, books.invoices) as outputs:
        export_dir = outputs.publish(
            "yearly_books", partial(csv_files.write_yearly_books, books.invoices)
        )
    return csv_files.read_yearly_books(spark, export_dir)


def join_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join invoices to client details, keeping unknown clients and clients without invoices."""
    books = Books(spark, input_dir)
    return ledger.join_clients(books.invoices.drop("recorded_at"), books.clients)


def join_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join the client register to client start dates, keeping unmatched keys from both sides."""
    books = Books(spark, input_dir)
    return ledger.join_history(books.clients, books.history)


def flag_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each invoice row's client has a history record, which the closing note requires."""
    books = Books(spark, input_dir)
    return ledger.flag_history(
        books.invoices.select("row_id", "invoice_no", "client_key"), books.history
    )


def attach_issuer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every invoice row with the issuer's billing details."""
    books = Books(spark, input_dir)
    return ledger.attach_issuer(
        books.invoices.select("row_id", "invoice_no", "amount"), books.issuer
    )


def invoice_by_number(
    spark: SparkSession, input_dir: str, invoice_no: int = defaults.INVOICE_NO
) -> DataFrame:
    """Return all ledger rows for the given invoice number."""
    books = Books(spark, input_dir)
    invoice_rows = ledger.invoice_by_number(books.invoices, invoice_no)
    return ledger.get_invoice_ledger_rows(invoice_rows, books.clients, books.history)


def recent_invoices(
    spark: SparkSession,
    input_dir: str,
    as_of: date = defaults.AS_OF,
    days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """Return the invoice numbers that the weekly document batch would issue."""
    return ledger.get_recent_numbers(Books(spark, input_dir).invoices, as_of, days)
