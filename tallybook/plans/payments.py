"""Jobs that parse transactions from bank statements and reconcile them by amount and date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallybook import defaults
from tallybook.operators import coverage, offsets, payments, receivables
from tallybook.session import cached
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs


def statement_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse mixed-format statement text into a table of typed, deduplicated transactions."""
    outputs = Outputs(spark, output_dir)
    has_booking_date = col("booked_on").isNotNull()
    with cached(
        payments.parse_lines_with_amount(Books(spark, input_dir).statement_lines)
    ) as parsed_lines:
        undated_lines = parsed_lines.filter(~has_booking_date).select(
            "file_name", "line_no", "line", "copies"
        )
        outputs.quarantine("transactions").replace(
            undated_lines.withColumn("problem", lit("booked_on"))
        )
        return outputs.table("transactions").replace(
            parsed_lines.filter(has_booking_date).drop("line")
        )


def double_counted_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find transactions counted more than once because overlapping statements format them differently."""
    return coverage.double_counted_transactions(Books(spark, input_dir).statement_lines)


def statement_coverage(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find gaps in statement coverage and count the apparently unpaid invoices due in each gap."""
    books = Books(spark, input_dir)
    unpaid = receivables.unpaid_rows(
        books.invoices, books.paid, books.statement_lines, as_of
    )
    return coverage.statement_coverage(
        books.invoices, unpaid, books.statement_lines, as_of
    )


def invoice_settlement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify invoices as open, partially paid, settled or overpaid."""
    return payments.invoice_settlement(*_load_invoices_and_credits(spark, input_dir))


def unmatched_credit_suggestions(
    spark: SparkSession, input_dir: str, days: int = payments.SUGGESTION_DAYS
) -> DataFrame:
    """Return incoming payments with a missing or unknown reference, along with suggested invoice matches."""
    return payments.unmatched_credit_suggestions(
        *_load_invoices_and_credits(spark, input_dir), days
    )


def mistyped_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match payments with a typo in their reference to the intended unpaid invoice."""
    return payments.mistyped_references(*_load_invoices_and_credits(spark, input_dir))


def doubtful_clearances(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return overdue invoices not paid in full that the unpaid report omits because a statement references them."""
    books = Books(spark, input_dir)
    return payments.doubtful_clearances(
        books.invoices, books.paid, books.statement_lines, as_of
    )


def client_account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each client's account statement of dated invoices and payments, with a running balance."""
    return payments.client_account_statements(
        *_load_invoices_and_credits(spark, input_dir)
    )


def monthly_open_receivables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute outstanding and overdue balances as of each month end."""
    books = Books(spark, input_dir)
    credits = payments.get_distinct_credits(books.statement_lines)
    return payments.monthly_open_receivables(books.invoices, books.paid, credits)


def client_payment_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how early or late each client pays."""
    books = Books(spark, input_dir)
    return payments.client_payment_delays(
        books.invoices, payments.parse_credit_lines(books.statement_lines)
    )


def settlement_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the balance of each group of invoices linked by combined or carried-over payments."""
    return payments.settlement_groups(*_load_invoices_and_credits(spark, input_dir))


def offset_overpayments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Offset each client's overpayments and credit notes against its oldest debts; return the remaining balances."""
    books = Books(spark, input_dir)
    return offsets.offset_overpayments(
        books.invoices, books.paid, payments.get_distinct_credits(books.statement_lines)
    )


def _load_invoices_and_credits(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    books = Books(spark, input_dir)
    return books.invoices, payments.get_distinct_credits(books.statement_lines)
