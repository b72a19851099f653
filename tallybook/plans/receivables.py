"""Jobs that find unpaid invoices by searching the bank statements for their numbers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import receivables
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs

_REPORT_COLUMNS = (
    "row_id",
    "invoice_no",
    "issued_on",
    "due_on",
    "client_key",
    "amount",
)


def unpaid_invoices(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the overdue invoices whose number is neither on the paid list nor in any statement, oldest first."""
    books = Books(spark, input_dir)
    return receivables.unpaid_invoices(
        books.invoices, books.clients, books.paid, books.statement_lines, as_of
    )


def overdue_invoices(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List all overdue invoices and flag those on the paid list, without checking bank statements."""
    books = Books(spark, input_dir)
    return receivables.get_overdue_invoices(books.invoices, books.paid, as_of)


def order_by_issue_date(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List all overdue invoices by issue date, oldest first."""
    return receivables.order_by_issue_date(
        _get_overdue_rows(Books(spark, input_dir), as_of)
    )


def exclude_paid_overrides(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the overdue invoices that are not on the paid list and are therefore expected in a statement."""
    books = Books(spark, input_dir)
    return receivables.exclude_numbers(_get_overdue_rows(books, as_of), books.paid)


def exclude_statement_matches(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the overdue invoices with no statement match, including those manually marked as paid."""
    books = Books(spark, input_dir)
    overdue = _get_overdue_rows(books, as_of)
    return receivables.exclude_numbers(
        overdue, receivables.find_mentioned_numbers(books.statement_lines, overdue)
    )


def receivables_aging(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Aggregate each client's unpaid invoices into aging buckets by days overdue."""
    return receivables.receivables_aging(
        _get_unpaid_rows(Books(spark, input_dir), as_of), as_of
    )


def payment_reminders(
    spark: SparkSession,
    input_dir: str,
    as_of: date = defaults.AS_OF,
    page_size: int = receivables.REMINDER_PAGE_SIZE,
) -> DataFrame:
    """Build paginated payment reminders with each client's address and unpaid invoices."""
    books = Books(spark, input_dir)
    return receivables.payment_reminders(
        _get_unpaid_rows(books, as_of), books.clients, page_size
    )


def payment_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Locate each invoice number in the statements and flag possible false-positive matches."""
    books = Books(spark, input_dir)
    return receivables.find_payment_evidence(books.invoices, books.statement_lines)


def update_paid_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append invoice numbers found in statements to the stored paid list, so old statements can be archived.

    The list is stored as `paid_overrides`. If `output_dir` is the input directory, all other jobs read it.
    """
    books = Books(spark, input_dir)
    entries = receivables.build_paid_list_entries(
        books.invoices, books.paid, books.statement_lines
    )
    table = Outputs(spark, output_dir).table("paid_overrides", key=["invoice_no"])
    table.append(
        receivables.exclude_numbers(entries, table.read())
        if table.exists()
        else entries
    )
    return table.read()


def _get_overdue_rows(books: Books, as_of: date) -> DataFrame:
    return receivables.filter_overdue(books.invoices, as_of).select(*_REPORT_COLUMNS)


def _get_unpaid_rows(books: Books, as_of: date) -> DataFrame:
    return receivables.unpaid_rows(
        books.invoices, books.paid, books.statement_lines, as_of
    )
