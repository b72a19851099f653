"""Revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import ledger, revenue
from tallybook.operators.periods import get_latest_periods
from tallybook.sources.books import Books


def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly revenue, filling empty months with zero."""
    books = Books(spark, input_dir)
    return revenue.monthly_revenue(books.invoices, books.clients)


def quarterly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report quarterly revenue in whole CZK, filling empty quarters with zero."""
    books = Books(spark, input_dir)
    return revenue.compute_quarterly_revenue(books.invoices, books.clients)


def yearly_revenue(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Report yearly revenue and the year-over-year change in year-to-date revenue."""
    books = Books(spark, input_dir)
    return revenue.yearly_revenue(books.invoices, books.clients, as_of)


def last_months(
    spark: SparkSession, input_dir: str, count: int = defaults.REPORTED_MONTHS
) -> DataFrame:
    """Report revenue for the latest `count` months in the ledger, oldest first."""
    return get_latest_periods(monthly_revenue(spark, input_dir), count)


def last_quarters(
    spark: SparkSession, input_dir: str, count: int = defaults.REPORTED_QUARTERS
) -> DataFrame:
    """Report revenue for the latest `count` quarters in the ledger, oldest first."""
    return get_latest_periods(quarterly_revenue(spark, input_dir), count)


def revenue_summary(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Summarize revenue for the prior year, current year, latest month and trailing three months."""
    return revenue.revenue_summary(monthly_revenue(spark, input_dir), as_of)


def prior_year_revenue(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Report prior-year revenue in whole CZK."""
    books = Books(spark, input_dir)
    invoices = books.invoices.filter(ledger.in_prior_year(as_of))
    return revenue.compute_total_revenue(invoices, books.clients, "prior_year_revenue")


def current_year_revenue(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Report current-year revenue in whole CZK, including future-dated invoices."""
    books = Books(spark, input_dir)
    invoices = books.invoices.filter(ledger.in_current_year(as_of))
    return revenue.compute_total_revenue(
        invoices, books.clients, "current_year_revenue"
    )


def latest_month_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue for the latest month in the ledger, in whole CZK."""
    return revenue.compute_trailing_revenue(monthly_revenue(spark, input_dir)).select(
        "latest_month_revenue"
    )


def trailing_revenue_sum(
    spark: SparkSession, input_dir: str, months: int = revenue.TRAILING_MONTHS
) -> DataFrame:
    """Report total revenue over the ledger's trailing months in whole CZK."""
    return revenue.compute_trailing_revenue(
        monthly_revenue(spark, input_dir), months
    ).select("trailing_sum")


def trailing_revenue_mean(
    spark: SparkSession, input_dir: str, months: int = revenue.TRAILING_MONTHS
) -> DataFrame:
    """Report mean monthly revenue over the ledger's trailing months in whole CZK, including empty months."""
    return revenue.compute_trailing_revenue(
        monthly_revenue(spark, input_dir), months
    ).select("trailing_mean")


def tax_year_invoices(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the ledger rows that make up prior-year and current-year revenue, for the tax return."""
    books = Books(spark, input_dir)
    return revenue.get_tax_year_invoices(books.invoices, books.clients, as_of)


def prior_year_invoices(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the ledger rows issued in the prior year."""
    return (
        tax_year_invoices(spark, input_dir, as_of)
        .filter(ledger.in_prior_year(as_of))
        .drop("tax_period")
    )


def current_year_invoices(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List the ledger rows with an issue date in the current year or later."""
    return (
        tax_year_invoices(spark, input_dir, as_of)
        .filter(ledger.in_current_year(as_of))
        .drop("tax_period")
    )


def late_entry_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue restatements for closed months caused by late-arriving invoices."""
    return revenue.late_entry_restatements(Books(spark, input_dir).invoices)
