"""Data quality checks for the bank statement archive: duplicate transactions and gaps in date coverage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    struct,
    when,
)

from tallybook.functions import statements
from tallybook.functions.money import total
from tallybook.operators.payments import parse_lines_with_amount
from tallybook.operators.relational import filter_not_null, with_computed
from tallybook.schemas import TOTAL_TYPE


def double_counted_transactions(lines: DataFrame) -> DataFrame:
    """Find transactions that appear on multiple distinct lines, with the `excess` amount and the line to keep.

    Lines with the same bank code, date and amount are one transaction; lines without a code are ignored. The
    line with the longest payment reference is kept because it is the most complete.
    """
    lines_with_code = lines.filter(col("line").rlike(statements.BANK_CODE))
    transactions = filter_not_null(
        parse_lines_with_amount(lines_with_code), "booked_on"
    )
    negated_ref_length = -coalesce(length("payment_ref"), lit(0))
    excess = (col("amount") * (col("text_count") - 1)).cast(TOTAL_TYPE)
    return (
        transactions.groupBy(
            statements.bank_code("line").alias("bank_code"), "booked_on", "amount"
        )
        .agg(
            count("*").alias("text_count"),
            F.min(
                struct(
                    negated_ref_length.alias("shortness"),
                    "file_name",
                    "line_no",
                    "payment_ref",
                )
            ).alias("kept"),
        )
        .filter(col("text_count") > 1)
        .select(
            "bank_code",
            "booked_on",
            "amount",
            "text_count",
            excess.alias("excess"),
            "kept.*",
        )
        .drop("shortness")
    )


def get_statement_periods(lines: DataFrame) -> DataFrame:
    """Return the transaction date range (`first_day`, `last_day`) of each file that contains transactions."""
    amount_lines = lines.filter(col("line").rlike(statements.SIGNED_AMOUNT))
    dated = filter_not_null(
        with_computed(amount_lines, booked_on=statements.booked_on("line")), "booked_on"
    )
    return dated.groupBy("file_name").agg(
        F.min("booked_on").alias("first_day"), F.max("booked_on").alias("last_day")
    )


def statement_coverage(
    invoices: DataFrame, unpaid: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return date ranges with and without statement coverage, from the first invoice to `as_of` (exclusive).

    Each range reports the files that overlap it and the `unpaid` rows due within it. Files and invoices are
    pre-aggregated by day, so the unpartitioned window processes at most one row per day.
    """
    start = invoices.agg(F.min("issued_on")).scalar()
    end = lit(as_of - timedelta(days=1))

    def build_event(day: Column, file_delta: int) -> Column:
        return struct(day.alias("day"), lit(file_delta).alias("files"))

    start_event = build_event(greatest("first_day", start), 1)
    end_event = build_event(date_add("last_day", 1), -1)
    events = (
        get_statement_periods(lines)
        .filter(col("last_day") >= start)
        .select(inline(array(start_event, end_event)))
    )
    initial_event = invoices.agg(F.min("issued_on").alias("day"), lit(0).alias("files"))
    due_amounts = unpaid.select(col("due_on").alias("day"), "amount")
    daily_totals = (
        events.union(initial_event)
        .unionByName(due_amounts, allowMissingColumns=True)
        .filter(col("day").between(start, end))
        .groupBy("day")
        .agg(
            F.sum("files").alias("change"),
            count_if(col("files") > 0).alias("file_count"),
            count_if(isnull("files")).alias("unpaid_rows"),
            total("amount").alias("unpaid_amount"),
        )
    )

    day_window = Window.orderBy("day")
    is_covered = col("covered")
    is_range_start = ~is_covered.eqNullSafe(lag(is_covered).over(day_window))
    return (
        daily_totals.withColumn("covered", F.sum("change").over(day_window) > 0)
        .withColumn("until", coalesce(date_sub(lead("day").over(day_window), 1), end))
        .withColumn("first_day", when(is_range_start, col("day")))
        .withColumn("first_day", F.max("first_day").over(day_window))
        .groupBy("first_day")
        .agg(
            F.max("until").alias("last_day"),
            F.max(is_covered).alias("covered"),
            *(F.sum(name).alias(name) for name in ("file_count", "unpaid_rows")),
            total("unpaid_amount").alias("unpaid_amount"),
        )
        .orderBy("first_day")
    )
