"""Machine learning jobs trained on the accounting data. Forecasts are returned with actuals for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.models import (
    payers,
    payment_timing,
    revenue_forecast,
    segments,
    services,
)
from tallybook.operators import payments
from tallybook.sources.books import Books


def late_payment_risk(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = defaults.TRAINING_CUTOFF,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Predict each invoice's probability of late payment from the payment history."""
    return payment_timing.late_payment_risk(
        _build_payment_history(Books(spark, input_dir)), cutoff, as_of
    )


def payment_date_forecast(
    spark: SparkSession, input_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Forecast when invoices will be paid relative to their due date, for cash flow planning."""
    return payment_timing.payment_date_forecast(
        _build_payment_history(Books(spark, input_dir)), cutoff
    )


def client_revenue_forecast(
    spark: SparkSession, input_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each client's revenue for the next quarter."""
    return revenue_forecast.client_revenue_forecast(
        Books(spark, input_dir).invoices, cutoff
    )


def payer_identification(
    spark: SparkSession, input_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict which client sent a payment, so that payments without a usable reference can be matched."""
    books = Books(spark, input_dir)
    return payers.payer_identification(
        books.invoices, payments.get_distinct_credits(books.statement_lines), cutoff
    )


def client_segments(
    spark: SparkSession, input_dir: str, as_of: date = defaults.AS_OF, count: int = 5
) -> DataFrame:
    """Segment clients by the recency, frequency and monetary value (RFM) of their invoices."""
    return segments.client_segments(Books(spark, input_dir).invoices, as_of, count)


def service_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer service categories from invoice descriptions and report revenue per category."""
    return services.build_service_categories(Books(spark, input_dir).invoices)


def _build_payment_history(books: Books) -> DataFrame:
    credits = payments.parse_credit_lines(books.statement_lines)
    return payments.with_first_payment(
        books.invoices, credits, "client_key", "due_on", "amount"
    )
