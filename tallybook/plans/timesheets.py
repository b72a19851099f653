"""Billing jobs for logged time."""

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import timesheets
from tallybook.session import cached
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs


def bill_time_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each time entry's fee from its duration and hourly rate."""
    return timesheets.bill_time_log(Books(spark, input_dir).time_log)


def duration_seconds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each time entry's duration into seconds."""
    return bill_time_log(spark, input_dir).select("entry_id", "seconds")


def time_entry_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each time entry's fee in whole CZK."""
    return bill_time_log(spark, input_dir).select("entry_id", "fee")


def time_entry_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a label describing each time entry's fee calculation."""
    return bill_time_log(spark, input_dir).select("entry_id", "label")


def draft_invoices_from_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_number: int = defaults.FIRST_DRAFT_NO,
) -> DataFrame:
    """Aggregate logged time into consecutively numbered draft invoices, one per client and month."""
    outputs = Outputs(spark, output_dir)
    with cached(
        timesheets.validate_entries(Books(spark, input_dir).time_log.distinct())
    ) as entries:
        outputs.quarantine("draft_invoices").replace(
            timesheets.filter_unbillable(entries)
        )
        drafts = timesheets.draft_invoices(
            timesheets.filter_billable(entries), first_number
        )
        return outputs.table("draft_invoices").replace(drafts)


def logged_versus_invoiced(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile logged fees with invoiced amounts per client and year to find unbilled work."""
    books = Books(spark, input_dir)
    entries = timesheets.filter_billable(
        timesheets.validate_entries(books.time_log.distinct())
    )
    return timesheets.logged_versus_invoiced(entries, books.invoices)


def overlapping_logged_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find time that would be billed twice because a client's entries overlap."""
    return timesheets.overlapping_logged_time(Books(spark, input_dir).time_log)
