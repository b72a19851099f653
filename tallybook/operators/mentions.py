"""Find invoice numbers anywhere in statement text without cross joining numbers and lines.

A number is all digits, so every occurrence lies within one digit run. Extracting substrings with the same lengths
as the invoice numbers turns the substring search into an equi-join, at a cost linear in the text size.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    left,
    lit,
    ltrim,
    sequence,
    struct,
    substring,
)

from tallybook.functions.statements import extract_digit_runs
from tallybook.operators.relational import filter_not_null, with_computed

_MAX_NUMBER_LENGTH = len(str(-(2**63)))


class NumberRange(NamedTuple):
    """The bounds and prefixes (`heads`) of the invoice numbers with the same sign and string length."""

    length: int
    lowest: int
    highest: int
    heads: list[str]


def collect_number_ranges(invoices: DataFrame) -> list[NumberRange]:
    """Collect the invoice number ranges. Two signs and 19 digits give at most 38 ranges of up to 900 prefixes each."""
    number = col("invoice_no")
    range_stats = (
        filter_not_null(invoices, "invoice_no")
        .groupBy(F.length(number.cast("string")).alias("length"), number < 0)
        .agg(
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
            collect_set(_number_prefix()).alias("heads"),
        )
    )
    return sorted(
        NumberRange(*row) for row in range_stats.select(*NumberRange._fields).collect()
    )


def extract_mentions(lines: DataFrame, ranges: list[NumberRange]) -> DataFrame:
    """Return one row per occurrence of an in-range number in a `line`, including inside a longer digit run.

    Adds `invoice_no` and `whole`, which flags a match of the entire run, ignoring leading zeros. A substring
    with a leading zero falls below the range for its length, so it is never mistaken for a shorter number.
    """
    if not ranges:
        return _empty_mentions(lines).withColumn("whole", lit(False))
    signed = any(bounds.lowest < 0 for bounds in ranges)
    min_digits = min(bounds.length - (bounds.lowest < 0) for bounds in ranges)
    range_structs = array(
        *(
            struct(
                *(
                    lit(getattr(bounds, name)).cast("long").alias(name)
                    for name in ("length", "lowest", "highest")
                )
            )
            for bounds in ranges
        )
    )
    last_start = F.length("run") - col("length") + 1
    positions = (
        lines.withColumn("run", explode(extract_digit_runs("line", min_digits, signed)))
        .withColumn("significant", greatest(F.length(ltrim("run", lit("-0"))), lit(1)))
        # Slicing binary at an offset takes constant time, whereas a string is scanned from its start for each substring.
        .withColumn("run", col("run").cast("binary"))
        .select("*", inline(range_structs))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
    )
    # Also filter by prefix: a mistyped number can greatly widen a range, but adds only one prefix.
    prefixes = sorted({prefix for bounds in ranges for prefix in bounds.heads})
    candidate = (
        substring("run", col("start"), col("length")).cast("string").try_cast("long")
    )
    is_full_match = (
        (col("start") == last_start)
        & (col("significant") == col("length"))
        & (col("lowest") >= 0)
    )
    return (
        with_computed(positions, invoice_no=candidate)
        .filter(
            col("invoice_no").between(col("lowest"), col("highest"))
            & _number_prefix().isin(prefixes)
        )
        .select(*lines.columns, "invoice_no", is_full_match.alias("whole"))
    )


def extract_whole_mentions(lines: DataFrame, ranges: list[NumberRange]) -> DataFrame:
    """Return one row per line and `invoice_no` matching an entire digit run, within the overall bounds of `ranges`."""
    if not ranges:
        return _empty_mentions(lines)
    min_digits = min(bounds.length for bounds in ranges)
    numbers = array_distinct(
        extract_digit_runs("line", min_digits).try_cast("array<long>")
    )
    min_number = min(bounds.lowest for bounds in ranges)
    max_number = max(bounds.highest for bounds in ranges)
    return lines.withColumn("invoice_no", explode(numbers)).filter(
        col("invoice_no").between(min_number, max_number)
    )


def extract_digit_suffixes(lines: DataFrame) -> DataFrame:
    """Return every suffix of each digit run as `tail`, truncated to the maximum invoice number length.

    A number occurs in the lines if and only if some suffix starts with it, so sorted suffixes support range scans.
    """
    runs = lines.select(
        explode(extract_digit_runs("line", signed=True)).alias("run")
    ).select(col("run").cast("binary"))
    positions = runs.withColumn("start", explode(sequence(lit(1), F.length("run"))))
    return positions.select(
        substring("run", col("start"), _MAX_NUMBER_LENGTH).cast("string").alias("tail")
    )


def find_numbers_in_suffixes(suffixes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a superset, with duplicates, of the numbers in `invoices` that some suffix starts with.

    Numbers are grouped by their first two characters into at most 109 string ranges. Data skipping on the
    sorted suffixes prunes everything outside those ranges from the scan.
    """
    number_str = col("invoice_no").cast("string")
    suffix = col("tail")
    ranges = (
        filter_not_null(invoices, "invoice_no")
        .groupBy(substring(number_str, 1, 2))
        .agg(
            F.min(number_str).alias("first"),
            F.max(number_str).alias("last"),
            collect_set(F.length(number_str)).alias("lengths"),
        )
        .collect()
    )
    # A colon sorts just after the digits.
    in_range = reduce(
        operator.or_,
        (suffix.between(bounds.first, f"{bounds.last}:") for bounds in ranges),
        lit(False),
    )
    lengths = lit(
        sorted({length for bounds in ranges for length in bounds.lengths})
    ).cast("array<int>")
    prefixes = (
        suffixes.filter(in_range)
        .withColumn("length", explode(lengths))
        .select(left(suffix, "length").alias("head"))
    )
    numbers = prefixes.withColumn("invoice_no", col("head").try_cast("long"))
    return numbers.filter(number_str == col("head")).select("invoice_no")


def _number_prefix() -> Column:
    return substring(col("invoice_no").cast("string"), 1, 3)


def _empty_mentions(lines: DataFrame) -> DataFrame:
    """Return an empty result without scanning the lines, for when there are no numbers to search for."""
    return lines.limit(0).withColumn("invoice_no", lit(None).cast("long"))
