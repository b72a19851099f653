"""Price time entries and reconcile them with invoices. Duplicate entries are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    greatest,
    last_day,
    lit,
    when,
    year,
)

from tallybook.functions import durations
from tallybook.functions.dates import wall_clock_seconds
from tallybook.functions.money import coalesce_to_zero, total
from tallybook.operators.ordered import with_row_number, with_preceding_max
from tallybook.operators.relational import filter_not_null, with_computed
from tallybook.schemas import AMOUNT_TYPE
from tallybook.session import checkpoint_to_shared_dir

PAYMENT_TERM_DAYS = 14
BILLED_COLUMNS = ("seconds", "hours", "fee", "label")


def price_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's `seconds` and `fee`."""
    entries_with_seconds = _with_seconds(entries)
    return with_computed(
        entries_with_seconds, fee=durations.fee(col("seconds"), col("hourly_rate"))
    )


def billed(entries: DataFrame) -> DataFrame:
    """Add each entry's `BILLED_COLUMNS`: its duration, its fee and a label showing the calculation."""
    return (
        price_entries(entries)
        .withColumn("hours", durations.decimal_hours(col("seconds")))
        .withColumn(
            "label",
            durations.format_fee_label(col("duration"), col("hours"), col("fee")),
        )
    )


def bill_time_log(time_log: DataFrame) -> DataFrame:
    """Deduplicate the time log and return each entry's duration, fee and label."""
    return billed(
        time_log.select("entry_id", "duration", "hourly_rate").distinct()
    ).select("entry_id", *BILLED_COLUMNS)


def validate_entries(entries: DataFrame) -> DataFrame:
    """Price entries and add a `problem` column naming the first missing or invalid field, or null if billable."""
    required = {
        "duration": "seconds",
        **{name: name for name in ("client_key", "started_at", "hourly_rate", "fee")},
    }
    null_checks = (
        when(col(column).isNull(), problem) for problem, column in required.items()
    )
    return price_entries(entries).withColumn("problem", coalesce(*null_checks))


def filter_billable(entries: DataFrame) -> DataFrame:
    """Return the entries that passed validation."""
    return entries.filter(col("problem").isNull())


def filter_unbillable(entries: DataFrame) -> DataFrame:
    """Return the entries that failed validation, with their original columns and `problem`."""
    return entries.filter(col("problem").isNotNull()).drop("seconds", "fee")


def compute_monthly_time_totals(entries: DataFrame) -> DataFrame:
    """Aggregate the count, seconds and fees of billable entries per client and month."""
    month_end = last_day(col("started_at").cast("date")).alias("period_end")
    return entries.groupBy("client_key", month_end).agg(
        count("*").alias("entry_count"),
        F.sum("seconds").alias("logged_seconds"),
        F.sum("fee").alias("logged_fees"),
    )


def draft_invoices(entries: DataFrame, first_invoice_no: int) -> DataFrame:
    """Draft one invoice per client and month with a positive total, numbered consecutively by month and client."""
    monthly_totals = checkpoint_to_shared_dir(
        compute_monthly_time_totals(entries).filter(col("logged_fees") > 0)
    )
    return with_row_number(
        monthly_totals, "position", order=["period_end", "client_key"]
    ).select(
        "client_key",
        col("period_end").alias("issued_on"),
        (col("position") + (first_invoice_no - 1)).alias("invoice_no"),
        date_add("period_end", PAYMENT_TERM_DAYS).alias("due_on"),
        "entry_count",
        col("logged_fees").cast(AMOUNT_TYPE).alias("amount"),
    )


def logged_versus_invoiced(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare logged fees with invoiced amounts per client and year, aggregating a union to avoid a join."""
    logged = entries.select(
        "client_key", year("started_at").alias("work_year"), "seconds", "fee"
    )
    invoiced = filter_not_null(invoices, "client_key", "issued_on").select(
        "client_key", year("issued_on").alias("work_year"), "amount"
    )
    return (
        logged.unionByName(invoiced, allowMissingColumns=True)
        .groupBy("client_key", "work_year")
        .agg(
            coalesce(F.sum("seconds"), lit(0)).alias("logged_seconds"),
            coalesce(F.sum("fee"), lit(0)).alias("logged_fees"),
            total("amount").alias("invoiced"),
        )
        .withColumn("unbilled", coalesce_to_zero(col("logged_fees") - col("invoiced")))
    )


def overlapping_logged_time(time_log: DataFrame) -> DataFrame:
    """Compute each client's logged seconds, distinct seconds covered, and the overlap that would be double-billed.

    With entries sorted by start time, only time past the running maximum end time is new, which avoids a self-join.
    """
    entries = (
        filter_not_null(time_log, "client_key", "started_at")
        .drop("hourly_rate")
        .distinct()
    )
    intervals = checkpoint_to_shared_dir(
        _with_seconds(entries)
        .filter(col("seconds") > 0)
        .select(
            "client_key",
            "entry_id",
            "seconds",
            wall_clock_seconds(col("started_at")).alias("start"),
        )
    )
    end = col("start") + col("seconds")
    newly_covered = greatest(end - greatest("start", "covered_until"), lit(0))
    return (
        with_preceding_max(
            intervals,
            order=["start", "entry_id"],
            group=["client_key"],
            covered_until=end,
        )
        .groupBy("client_key")
        .agg(
            F.sum("seconds").alias("logged_seconds"),
            F.sum(newly_covered).alias("covered_seconds"),
        )
        .withColumn("overlap_seconds", col("logged_seconds") - col("covered_seconds"))
    )


def _with_seconds(entries: DataFrame) -> DataFrame:
    return with_computed(entries, seconds=durations.duration_seconds(col("duration")))
