"""Audit and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallybook.operators import audit
from tallybook.session import cached
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs


def ledger_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that would produce an incorrect or incomplete document, and count failures per check."""
    books = Books(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    is_valid = size("failed_checks") == 0
    with cached(audit.with_failed_checks(books.invoices, books.clients)) as checked:
        outputs.table("checked_invoices").replace(
            checked.filter(is_valid).drop("failed_checks")
        )
        quarantined = outputs.quarantine("checked_invoices").replace(
            checked.filter(~is_valid)
        )
    return audit.build_quality_report(quarantined)


def invoice_number_gaps(
    spark: SparkSession, input_dir: str, longest_gap: int = 1000
) -> DataFrame:
    """Find gaps in the invoice number sequence."""
    return audit.invoice_number_gaps(Books(spark, input_dir).invoices, longest_gap)


def out_of_sequence_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find backdated invoices, whose issue date precedes that of the previous invoice number."""
    return audit.out_of_sequence_invoices(Books(spark, input_dir).invoices)


def repeated_client_inflation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in the client register and report the revenue overstated by the join fan-out."""
    books = Books(spark, input_dir)
    return audit.repeated_client_inflation(books.invoices, books.clients)


def double_billing_suspects(
    spark: SparkSession, input_dir: str, within_days: int = 7
) -> DataFrame:
    """Find work that may have been billed twice under different invoice numbers."""
    return audit.double_billing_suspects(Books(spark, input_dir).invoices, within_days)


def unusual_invoice_amounts(
    spark: SparkSession, input_dir: str, min_rows: int = 8, deviations: int = 10
) -> DataFrame:
    """Flag outlier amounts per client, such as those caused by a misplaced decimal point."""
    return audit.unusual_invoice_amounts(
        Books(spark, input_dir).invoices, min_rows, deviations
    )


def monetary_unit_sample(
    spark: SparkSession, input_dir: str, points: int = 200
) -> DataFrame:
    """Draw a deterministic audit sample, weighted by invoice amount."""
    return audit.monetary_unit_sample(Books(spark, input_dir).invoices, points)


def correction_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace credit notes and corrections back to the original invoice and compute its net amount."""
    return audit.correction_chains(Books(spark, input_dir).invoices)


def repeated_statement_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate statement files downloaded under different names."""
    return audit.repeated_statement_files(Books(spark, input_dir).statement_lines)
