"""Date parsing, period-end and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    hour,
    last_day,
    minute,
    second,
    trunc,
    unix_date,
    when,
)

from tallybook.functions.text import is_full_match

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
INVOICE_DATE_FORMAT = "dd. MM. yyyy"


def strict_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Return null for other formats and invalid dates."""
    return when(is_full_match(text, f"(?!0000){ISO_DATE}"), text.try_cast("date"))


def strict_time(text: Column) -> Column:
    """Parse strict YYYY-MM-DD HH:MM:SS as `timestamp_ntz`. Return null for other formats and invalid timestamps."""
    matches_format = is_full_match(
        text, f"(?!0000){ISO_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    return when(matches_format, text.try_cast("timestamp_ntz"))


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of the calendar quarter."""
    return last_day(add_months(trunc(date_col, "quarter"), 2))


def year_end(date_col: Column | str) -> Column:
    """Return the last day of the calendar year."""
    return last_day(add_months(trunc(date_col, "year"), 11))


def format_invoice_date(date_col: Column | str) -> Column:
    """Format a date for display on invoices, e.g. `05. 03. 2024`."""
    return date_format(date_col, INVOICE_DATE_FORMAT)


def wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole epoch seconds, independent of the session time zone."""
    days = unix_date(timestamp.cast("date")).cast("long")
    return (
        days * 86400
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )
