"""Approximate jobs that trade a small, known error for much lower compute cost."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import sketches
from tallybook.sources.books import Books


def approx_active_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct clients invoiced per month, quarter and year."""
    return sketches.active_clients(Books(spark, input_dir).invoices)


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice amounts per year."""
    return sketches.estimate_amount_quantiles(Books(spark, input_dir).invoices)


def approx_frequent_services(
    spark: SparkSession, input_dir: str, min_share: float = 0.0035
) -> DataFrame:
    """Estimate the most frequent values in the high-cardinality invoice `description` column."""
    return sketches.estimate_frequent_services(
        Books(spark, input_dir).invoices, min_share
    )


def approx_unpaid_screen(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Screen for unpaid invoices against a very large statement archive. Paid invoices are never flagged."""
    books = Books(spark, input_dir)
    return sketches.screen_unpaid_invoices(
        books.invoices, books.paid, books.statement_lines, as_of
    )
