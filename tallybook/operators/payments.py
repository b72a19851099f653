"""Bank transaction parsing and reconciliation by amount and date.

Statements often overlap or are downloaded twice, so identical lines are deduplicated into one transaction. A
*credit* is an incoming transaction; it pays the invoice whose number matches its variable symbol (payment reference).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    explode,
    greatest,
    inline,
    last,
    last_day,
    length,
    levenshtein,
    lit,
    median,
    min_by,
    overlay,
    reverse,
    row_number,
    sequence,
    size,
    struct,
    substring,
    transform,
    unix_date,
    when,
)

from tallybook.functions import statements
from tallybook.functions.money import coalesce_to_zero, total, total_if
from tallybook.functions.text import digest
from tallybook.operators import graph, ledger
from tallybook.operators.mentions import collect_number_ranges, extract_whole_mentions
from tallybook.operators.periods import fill_periods
from tallybook.operators.receivables import (
    exclude_numbers,
    filter_mentioned_rows,
    filter_overdue,
)
from tallybook.operators.relational import (
    flag_matches,
    lookup_join,
    filter_not_null,
    with_computed,
)
from tallybook.schemas import AMOUNT_TYPE
from tallybook.session import checkpoint_to_shared_dir

# Lookback window, in days, for suggesting invoices for a credit without a usable reference.
SUGGESTION_DAYS = 90


def parse_lines_with_amount(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse lines that contain an amount, keeping the location of each first occurrence.

    Rows with a non-null `booked_on` are transactions; the rest have no valid date.
    """
    deduplicated = lines.groupBy("line").agg(
        F.min(struct("received_at", "file_name", "line_no")).alias("first"),
        count("*").alias("copies"),
    )
    return filter_not_null(_with_date_and_amount(deduplicated), "amount").select(
        "first.file_name",
        "first.line_no",
        "booked_on",
        "amount",
        statements.payment_ref("line").alias("payment_ref"),
        statements.other_account("line").alias("other_account"),
        "copies",
        "line",
    )


def parse_credit_lines(lines: DataFrame) -> DataFrame:
    """Parse credit lines into `line`, `booked_on`, `amount` and `invoice_no`, keeping duplicates."""
    candidates = lines.select("line").filter(col("line").contains("+"))
    parsed = _with_date_and_amount(
        candidates, invoice_no=statements.extract_invoice_number("line")
    )
    return parsed.filter(col("booked_on").isNotNull() & (col("amount") > 0))


def get_distinct_credits(lines: DataFrame) -> DataFrame:
    """Return distinct credits. Lines are deduplicated first to avoid redundant parsing."""
    return parse_credit_lines(lines.select("line").distinct())


def with_first_payment(
    invoices: DataFrame, credits: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per invoice number with `columns` and `first_paid_on`, the earliest credit date or null."""
    first_payments = credits.groupBy("invoice_no").agg(
        F.min("booked_on").alias("first_paid_on")
    )
    return ledger.deduplicate_invoices(invoices, *columns).join(
        first_payments, "invoice_no", "left"
    )


def invoice_settlement(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each invoice's billed and received amounts, its status, and the date it was paid in full."""
    billed = col("billed")
    received = col("received")
    running_window = Window.partitionBy("invoice_no").orderBy("booked_on")
    status = (
        when(billed <= 0, "nothing_due")
        .when(col("credit_count") == 0, "open")
        .when(received < billed, "partial")
        .when(received == billed, "settled")
        .otherwise("overpaid")
    )
    return (
        ledger.deduplicate_invoices(invoices, "amount")
        .select(
            "invoice_no", coalesce_to_zero("amount").cast(AMOUNT_TYPE).alias("billed")
        )
        .join(_aggregate_daily_credits(credits), "invoice_no", "left")
        .withColumn("covered", F.sum(received).over(running_window) >= billed)
        .groupBy("invoice_no", "billed")
        .agg(
            coalesce(F.sum("credit_count"), lit(0)).alias("credit_count"),
            total(received).alias("received"),
            F.min(when(col("covered"), col("booked_on"))).alias("settled_on"),
        )
        .select(
            "invoice_no",
            "billed",
            "credit_count",
            "received",
            status.alias("status"),
            "settled_on",
        )
    )


def unmatched_credit_suggestions(
    invoices: DataFrame, credits: DataFrame, days: int = SUGGESTION_DAYS
) -> DataFrame:
    """For each unmatched credit, suggest the latest unpaid invoice of the same amount from the preceding `days` days.

    To avoid a many-to-many join, credits and invoices are aggregated into one daily timeline per amount.
    A sliding window over that timeline counts the candidates and selects the suggestion.
    """
    credits = checkpoint_to_shared_dir(credits)
    unmatched = checkpoint_to_shared_dir(
        exclude_numbers(credits, invoices).drop("invoice_no")
    )
    timeline = (
        _find_unmatched_invoices(invoices, credits)
        .withColumnRenamed("issued_on", "booked_on")
        .unionByName(unmatched.drop("line"), allowMissingColumns=True)
        .groupBy("amount", "booked_on")
        .agg(
            count("invoice_no").alias("issued"),
            F.min("invoice_no").alias("lowest_no"),
            bool_or(col("invoice_no").isNull()).alias("has_credit"),
        )
    )
    lookback_window = (
        Window.partitionBy("amount")
        .orderBy(unix_date("booked_on"))
        .rangeBetween(-days, 0)
    )
    suggestions = timeline.select(
        "amount",
        "booked_on",
        "has_credit",
        F.sum("issued").over(lookback_window).alias("candidate_count"),
        last("lowest_no", ignorenulls=True).over(lookback_window).alias("suggested_no"),
    )
    return lookup_join(
        unmatched,
        suggestions.filter("has_credit").drop("has_credit"),
        ["amount", "booked_on"],
    )


def mistyped_references(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Find credits whose unknown reference is one edit away from an unpaid invoice's number.

    The invoice must have the same amount and be issued on or before the booking date. An edit is a single-digit
    substitution, deletion or insertion, or an adjacent transposition. Such numbers are equal after deleting at most
    one digit from each, so candidates come from an equi-join in which each key matches only about 200 numbers.
    """
    credits = checkpoint_to_shared_dir(credits)
    unmatched = checkpoint_to_shared_dir(
        exclude_numbers(ledger.filter_numbered_rows(credits), invoices)
    )
    unmatched = unmatched.withColumnRenamed("invoice_no", "given_no")
    unpaid = lookup_join(
        _find_unmatched_invoices(invoices, credits),
        unmatched.select("amount").distinct(),
        "amount",
        "inner",
    )
    return (
        lookup_join(
            _explode_deletion_variants(unmatched, "given_no"),
            _explode_deletion_variants(unpaid, "invoice_no"),
            ["amount", "shortened"],
        )
        .filter(
            (col("issued_on") <= col("booked_on"))
            & _is_one_edit_apart("given_no", "invoice_no")
        )
        .groupBy("line", "booked_on", "amount", "given_no")
        .agg(
            size(collect_set("invoice_no")).alias("candidate_count"),
            min_by(
                "invoice_no", struct(datediff("booked_on", "issued_on"), "invoice_no")
            ).alias("suggested_no"),
        )
    )


def doubtful_clearances(
    invoices: DataFrame, paid: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Find overdue invoices that count as paid because of a statement mention but are not covered by credits."""
    overdue = filter_overdue(
        ledger.deduplicate_invoices(
            exclude_numbers(invoices, paid), "client_key", "due_on", "amount"
        ),
        as_of,
    )
    received = (
        get_distinct_credits(lines)
        .groupBy("invoice_no")
        .agg(total("amount").alias("received"))
    )
    underpaid = (
        overdue.join(received, "invoice_no", "left")
        .withColumn("received", coalesce_to_zero("received"))
        .filter(col("received") < col("amount"))
    )
    return filter_mentioned_rows(checkpoint_to_shared_dir(underpaid), lines)


def client_account_statements(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each client's daily billed and received amounts with a running balance."""
    valid_invoices = filter_not_null(
        ledger.deduplicate_invoices(invoices, "client_key", "issued_on", "amount"),
        "client_key",
        "issued_on",
    )
    bills = valid_invoices.select(
        "client_key",
        col("issued_on").alias("entry_date"),
        col("amount").alias("billed"),
    )
    receipts = valid_invoices.join(
        _aggregate_daily_credits(credits), "invoice_no"
    ).select("client_key", col("booked_on").alias("entry_date"), "received")
    running_window = Window.partitionBy("client_key").orderBy("entry_date")
    return (
        bills.unionByName(receipts, allowMissingColumns=True)
        .groupBy("client_key", "entry_date")
        .agg(total("billed").alias("billed"), total("received").alias("received"))
        .withColumn(
            "balance",
            coalesce_to_zero(
                F.sum(col("billed") - col("received")).over(running_window)
            ),
        )
    )


def monthly_open_receivables(
    invoices: DataFrame, paid: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return month-end open and overdue receivables from the first issue month to the last.

    Instead of being exploded into one row per month, each invoice emits deltas only for the months in which it is
    issued, becomes overdue or is paid. Balances are the running sums of those deltas.
    """
    receivables = ledger.deduplicate_invoices(
        exclude_numbers(invoices, paid), "issued_on", "due_on", "amount"
    ).filter(col("issued_on").isNotNull() & (col("amount") > 0))
    metric_cols = ("open_invoices", "open_amount", "overdue_amount")
    deltas = (
        _compute_balance_changes(receivables, credits)
        .groupBy("period_end")
        .agg(*(F.sum(name).alias(name) for name in ("issued", *metric_cols)))
    )
    reverse_window = Window.orderBy(desc("period_end"))
    running_window = Window.orderBy("period_end")
    deltas_in_range = deltas.withColumn(
        "issued", F.sum("issued").over(reverse_window)
    ).filter(col("issued") > 0)
    return fill_periods(deltas_in_range).select(
        "period_end",
        F.sum("open_invoices").over(running_window).alias("open_invoices"),
        coalesce_to_zero(F.sum("open_amount").over(running_window)).alias(
            "open_amount"
        ),
        coalesce_to_zero(F.sum("overdue_amount").over(running_window)).alias(
            "overdue_amount"
        ),
    )


def _compute_balance_changes(receivables: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each invoice's balance deltas with the month in which they apply."""
    monthly_credits = credits.groupBy(
        "invoice_no", last_day("booked_on").alias("paid_in")
    ).agg(total("amount").alias("received"))
    payment_window = Window.partitionBy("invoice_no").orderBy("paid_in")
    remaining = col("amount") - coalesce_to_zero(F.sum("received").over(payment_window))
    balances = receivables.join(monthly_credits, "invoice_no", "left").withColumns(
        {
            "is_first": row_number().over(payment_window) == 1,
            "left_before": greatest(remaining + col("received"), lit(0)),
            "left_after": greatest(remaining, lit(0)),
        }
    )

    def build_delta(
        condition: Column,
        month: Column,
        issued=0,
        opened=0,
        open_amount=0,
        overdue_amount=0,
    ) -> Column:
        return struct(
            when(condition, month).alias("period_end"),
            lit(issued).alias("issued"),
            lit(opened).alias("open_invoices"),
            coalesce_to_zero(lit(open_amount)).alias("open_amount"),
            coalesce_to_zero(lit(overdue_amount)).alias("overdue_amount"),
        )

    amount = col("amount")
    is_first = col("is_first")
    reduces_balance = col("left_before") > 0
    has_due_date = col("due_on").isNotNull()
    issue_month = last_day("issued_on")
    overdue_month = greatest(issue_month, last_day(date_add("due_on", 1)))
    balance_delta = col("left_after") - col("left_before")
    closed = (col("left_after") == 0).cast("int")
    deltas = array(
        build_delta(is_first, issue_month, issued=1, opened=1, open_amount=amount),
        build_delta(is_first & has_due_date, overdue_month, overdue_amount=amount),
        build_delta(
            reduces_balance,
            greatest(issue_month, "paid_in"),
            opened=-closed,
            open_amount=balance_delta,
        ),
        build_delta(
            reduces_balance & has_due_date,
            greatest(overdue_month, "paid_in"),
            overdue_amount=balance_delta,
        ),
    )
    return filter_not_null(balances.select(inline(deltas)), "period_end")


def client_payment_delays(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Return per-client statistics on the days between an invoice's due date and its first payment.

    Spark's exact median keeps one counter per distinct value. Delays are whole days, so memory use stays low.
    """
    delays = with_first_payment(invoices, credits, "client_key", "due_on").select(
        "client_key", datediff("first_paid_on", "due_on").alias("delay")
    )
    return (
        filter_not_null(delays, "client_key", "delay")
        .groupBy("client_key")
        .agg(
            count("*").alias("paid_invoices"),
            count_if(col("delay") > 0).alias("late_invoices"),
            avg("delay").alias("mean_delay"),
            median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def daily_receipts(credits: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return daily credit totals and the portion not matched to a known invoice."""
    return (
        flag_matches(
            _aggregate_daily_credits(credits),
            ledger.filter_numbered_rows(invoices),
            "invoice_no",
            "known",
        )
        .groupBy("booked_on")
        .agg(
            F.sum("credit_count").alias("credit_count"),
            total("received").alias("received"),
            total_if(~col("known"), "received").alias("unassigned"),
        )
    )


def settlement_groups(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Return billed and received totals for each group of invoices linked by combined or carried-over payments."""
    mentions = extract_whole_mentions(
        credits.withColumn("credit", digest("line")), collect_number_ranges(invoices)
    )
    matched = lookup_join(
        mentions, ledger.get_distinct_numbers(invoices), "invoice_no", "inner"
    )
    payments = checkpoint_to_shared_dir(
        matched.groupBy("credit", "amount")
        .agg(collect_set("invoice_no").alias("numbers"))
        .select("numbers", array_min("numbers").alias("invoice_no"), "amount")
    )
    components = graph.connected_components(
        payments.select(
            explode("numbers").alias("node"), col("invoice_no").alias("neighbour")
        )
    )
    invoice_totals = (
        ledger.filter_numbered_rows(invoices)
        .select("invoice_no", col("amount").alias("billed"))
        .unionByName(
            payments.select("invoice_no", col("amount").alias("received")),
            allowMissingColumns=True,
        )
        .groupBy(col("invoice_no").alias("group_no"))
        .agg(
            total("billed").alias("billed"),
            count("received").alias("credit_count"),
            total("received").alias("received"),
        )
    )
    return (
        graph.replace_with_root(invoice_totals, "group_no", components)
        .groupBy("group_no")
        .agg(
            count("*").alias("invoice_count"),
            total("billed").alias("billed"),
            F.sum("credit_count").alias("credit_count"),
            total("received").alias("received"),
        )
        .filter(col("invoice_count") > 1)
    )


def _with_date_and_amount(lines: DataFrame, **extra_cols: Column) -> DataFrame:
    return with_computed(
        lines,
        booked_on=statements.booked_on("line"),
        amount=statements.extract_signed_amount("line"),
        **extra_cols
    )


def _find_unmatched_invoices(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Return invoices that no credit references and that have the issue date and amount needed for matching."""
    unpaid = ledger.deduplicate_invoices(
        exclude_numbers(invoices, credits), "issued_on", "amount"
    )
    return filter_not_null(unpaid, "issued_on", "amount")


def _explode_deletion_variants(df: DataFrame, number_col: str) -> DataFrame:
    """Explode `number_col` into `shortened`: the original number and each distinct single-digit deletion."""
    digits = col(number_col).cast("string")
    variants = transform(
        sequence(lit(1), length(digits) + 1),
        lambda pos: overlay(digits, lit(""), pos, 1),
    )
    return df.withColumn("shortened", explode(array_distinct(variants)))


def _is_one_edit_apart(number_col: str, other_col: str) -> Column:
    digits = col(number_col).cast("string")
    other_digits = col(other_col).cast("string")

    def is_transposed(pos: Column) -> Column:
        return overlay(digits, reverse(substring(digits, pos, 2)), pos) == other_digits

    return (levenshtein(digits, other_digits) == 1) | exists(
        sequence(lit(1), length(digits)), is_transposed
    )


def _aggregate_daily_credits(credits: DataFrame) -> DataFrame:
    """Aggregate credits by invoice number and day, reducing even a hot key to one row per day."""
    return credits.groupBy("invoice_no", "booked_on").agg(
        count("*").alias("credit_count"), total("amount").alias("received")
    )
