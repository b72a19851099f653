"""Parse time-tracker durations and calculate fees."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    substring_index,
    try_multiply,
    when,
)

from tallybook.functions.integers import integer_divide

SECONDS_PER_HOUR = 3600

# Maximum length of an `mm:ss` duration. Time trackers omit the hours for short entries.
SHORT_FORM_LENGTH = 5

_FIELD = " *[+-]?[0-9]{1,9} *"
_DURATION_PATTERN = rf"\A{_FIELD}:{_FIELD}:{_FIELD}(?::|\z)"


def normalize_duration(duration: Column) -> Column:
    """Normalise a duration to `h:m:s` by prefixing short-form values with `00:`."""
    return when(
        length(duration) <= SHORT_FORM_LENGTH, concat(lit("00:"), duration)
    ).otherwise(duration)


def duration_seconds(duration: Column) -> Column:
    """Return the total seconds, or null if unparseable. Fields are not range-checked and a fourth field is ignored."""
    text = normalize_duration(duration)
    hours, minutes, seconds = (
        _extract_field(text, position).try_cast("long") for position in (1, 2, 3)
    )
    return when(
        text.rlike(_DURATION_PATTERN), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def decimal_hours(seconds: Column) -> Column:
    """Convert seconds to hours with three decimal places, rounding half away from zero."""
    rounding_offset = when(seconds < 0, -SECONDS_PER_HOUR // 2).otherwise(
        SECONDS_PER_HOUR // 2
    )
    thousandths = integer_divide(seconds * 1000 + rounding_offset, SECONDS_PER_HOUR)
    return (thousandths.cast("decimal(14,0)") * Decimal("0.001")).cast("decimal(18,3)")


def fee(seconds: Column, hourly_rate: Column) -> Column:
    """Calculate the exact fee and truncate it toward zero to whole crowns. Return null on bigint overflow."""
    integer_fee = integer_divide(try_multiply(seconds, hourly_rate), SECONDS_PER_HOUR)
    product = seconds.cast("decimal(13,0)") * hourly_rate
    return coalesce(
        integer_fee,
        ((product - product % SECONDS_PER_HOUR) / SECONDS_PER_HOUR).try_cast("long"),
    )


def format_fee_label(duration: Column, hours: Column, fee_crowns: Column) -> Column:
    """The calculation in words, such as `01:30:00 = 1,5 h = 750 korun`; null without a fee."""
    formatted_hours = regexp_replace(hours.cast("string"), r"\.([0-9]+?)0*$", ",$1")
    return concat(
        normalize_duration(duration),
        lit(" = "),
        formatted_hours,
        lit(" h = "),
        fee_crowns.cast("string"),
        lit(" korun"),
    )


def _extract_field(text: Column, position: int) -> Column:
    return substring_index(substring_index(text, ":", position), ":", -1)
