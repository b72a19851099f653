"""Outstanding invoice detection based on invoice number only.

The invoice number is the payment reference, so an invoice counts as paid if its number is on the manually
maintained paid list or appears anywhere in a bank statement. See `payments` for reconciliation by amount and date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallybook.functions.integers import integer_divide
from tallybook.functions.money import total, total_if
from tallybook.operators import ledger
from tallybook.operators.mentions import extract_mentions, collect_number_ranges
from tallybook.operators.ordered import with_row_number
from tallybook.operators.relational import (
    flag_matches,
    split_into_runs,
    lookup_join,
    repeated,
    explode_runs,
    filter_not_null,
)
from tallybook.session import checkpoint_to_shared_dir, staged, compute_num_tasks

REMINDER_PAGE_SIZE = 25
EVIDENCE_ROWS_PER_TASK = 400_000
UNPAID_COLUMNS = ("issued_on", "client_key", "amount", "invoice_no")


def filter_overdue(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return rows due strictly before `as_of`."""
    return invoices.filter(col("due_on") < as_of)


def get_overdue_invoices(
    invoices: DataFrame, paid: DataFrame, as_of: date
) -> DataFrame:
    """Return overdue rows with `days_overdue` and an `on_paid_list` flag."""
    overdue = filter_overdue(invoices, as_of).select(
        "row_id",
        "invoice_no",
        "client_key",
        "due_on",
        "amount",
        _days_overdue(as_of).alias("days_overdue"),
    )
    return flag_matches(
        overdue, ledger.filter_numbered_rows(paid), "invoice_no", "on_paid_list"
    )


def exclude_numbers(df: DataFrame, numbers: DataFrame) -> DataFrame:
    """Anti-join `df` against `numbers` on `invoice_no`. Rows with a null invoice number are always kept."""
    return lookup_join(
        df, ledger.get_distinct_numbers(numbers), "invoice_no", "left_anti"
    )


def find_mentioned_numbers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a superset of the numbers in `invoices` that appear in `lines`, including duplicates."""
    return extract_mentions(
        lines.select("line"), collect_number_ranges(invoices)
    ).select("invoice_no")


def filter_mentioned_rows(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return rows whose invoice number appears in `lines`."""
    return ledger.filter_by_numbers(df, find_mentioned_numbers(lines, df).distinct())


def unpaid_rows(
    invoices: DataFrame, paid: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return overdue rows with no payment evidence. Both evidence sources are unioned so only one join is needed."""
    overdue = filter_overdue(invoices, as_of)
    return exclude_numbers(
        overdue, paid.select("invoice_no").union(find_mentioned_numbers(lines, overdue))
    )


def order_by_issue_date(df: DataFrame) -> DataFrame:
    """Sort by ascending issue date, nulls last. Tiebreakers let Spark spread a high-volume date across tasks."""
    tiebreakers = (
        name for name in ("invoice_no", "row_id", "run") if name in df.columns
    )
    return df.orderBy(asc_nulls_last("issued_on"), *tiebreakers)


def unpaid_invoices(
    invoices: DataFrame,
    clients: DataFrame,
    paid: DataFrame,
    lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return unpaid ledger rows sorted by issue date."""
    return build_unpaid_list(unpaid_rows(invoices, paid, lines, as_of), clients)


def build_unpaid_list(unpaid: DataFrame, clients: DataFrame) -> DataFrame:
    """Sort the output of `unpaid_rows` by issue date, then replicate each row per matching client register row."""
    joined = lookup_join(unpaid, repeated(clients, "client_key"), "client_key")
    # A sort scans its input twice, first to sample it. This small shuffle prevents the joins from being recomputed.
    sorted_runs = order_by_issue_date(
        split_into_runs(joined.repartition("row_id"), "copies")
    )
    return explode_runs(sorted_runs, "copies").select(*UNPAID_COLUMNS)


def receivables_aging(unpaid: DataFrame, as_of: date) -> DataFrame:
    """Sum each client's unpaid amounts into aging buckets by days overdue."""
    days = _days_overdue(as_of)
    return unpaid.groupBy("client_key").agg(
        count("*").alias("unpaid_rows"),
        total_if(days <= 30).alias("days_1_30"),
        total_if(days.between(31, 60)).alias("days_31_60"),
        total_if(days.between(61, 90)).alias("days_61_90"),
        total_if(days > 90).alias("days_over_90"),
        total("amount").alias("total_due"),
    )


def payment_reminders(
    unpaid: DataFrame, clients: DataFrame, page_size: int = REMINDER_PAGE_SIZE
) -> DataFrame:
    """Build paginated reminders with each client's address and unpaid invoices, longest overdue first."""
    outstanding = checkpoint_to_shared_dir(
        filter_not_null(unpaid, "invoice_no", "client_key")
        .filter(col("amount") > 0)
        .select("client_key", "due_on", "row_id", "invoice_no", "amount")
    )
    sorted_numbers = sort_array(collect_list(struct("position", "invoice_no")))[
        "invoice_no"
    ]
    pages = (
        with_row_number(
            outstanding, "position", order=["due_on", "row_id"], group=["client_key"]
        )
        .groupBy(
            "client_key",
            (integer_divide(col("position") - 1, page_size) + 1)
            .cast("int")
            .alias("page_no"),
        )
        .agg(
            array_join(sorted_numbers.cast("array<string>"), ", ").alias(
                "invoice_numbers"
            ),
            total("amount").alias("page_total"),
        )
    )
    client_totals = outstanding.groupBy("client_key").agg(
        total("amount").alias("client_total")
    )
    debtors = client_totals.join(
        ledger.deduplicate_clients(clients, "client_name", "address"),
        "client_key",
        "left",
    )
    return lookup_join(pages, debtors, "client_key").select(
        "client_key",
        "page_no",
        "client_name",
        "address",
        "invoice_numbers",
        "page_total",
        "client_total",
    )


def find_payment_evidence(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Locate each invoice number in the statements. Numbers found only inside longer numbers are `doubtful`.

    Spark sizes tasks by stored bytes, which greatly underestimates the memory that mentions need, so they are
    repartitioned based on row count. A salted two-stage aggregation avoids skew from frequently mentioned numbers.
    """
    location_cols = ("received_at", "file_name", "line_no")
    mentions = staged(
        extract_mentions(lines, collect_number_ranges(invoices)).select(
            "invoice_no", *location_cols, "whole"
        )
    )
    num_tasks = compute_num_tasks(
        lines.sparkSession, mentions.count() + invoices.count(), EVIDENCE_ROWS_PER_TASK
    )
    partial_aggregates = (
        mentions.withColumn(
            "part",
            pmod(xxhash64("file_name", shiftright("line_no", 10)), lit(num_tasks)),
        )
        .repartition(num_tasks, "invoice_no", "part")
        .groupBy("invoice_no", "part", *location_cols)
        .agg(F.max("whole").alias("whole"))
        .groupBy("invoice_no", "part")
        .agg(
            count("*").alias("lines"),
            count_if("whole").alias("whole"),
            F.min(struct(*location_cols)).alias("first"),
        )
    )
    numbers = ledger.get_distinct_numbers(invoices).withColumn("invoiced", lit(True))
    verdict = when(col("whole_lines") > 0, "found").when(
        col("matching_lines") > 0, "doubtful"
    )
    return (
        partial_aggregates.drop("part")
        .unionByName(numbers, allowMissingColumns=True)
        .repartition(num_tasks, "invoice_no")
        .groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("matching_lines"),
            F.sum("whole").alias("whole_lines"),
            F.min("first").alias("first"),
            F.max("invoiced").alias("invoiced"),
        )
        .filter("invoiced")
        .select(
            "invoice_no",
            coalesce("matching_lines", lit(0)).alias("matching_lines"),
            coalesce("whole_lines", lit(0)).alias("whole_lines"),
            col("first.file_name").alias("first_file"),
            col("first.line_no").alias("first_line_no"),
            verdict.otherwise("none").alias("verdict"),
        )
    )


def build_paid_list_entries(
    invoices: DataFrame, paid: DataFrame, lines: DataFrame
) -> DataFrame:
    """Combine paid list numbers (origin `listed`) with other invoice numbers found in statements (`statement`).

    Only `statement` entries have a `first_seen_at` timestamp.
    """
    first_seen = (
        extract_mentions(
            lines.select("line", "received_at"), collect_number_ranges(invoices)
        )
        .groupBy("invoice_no")
        .agg(
            lit("statement").alias("origin"),
            F.min("received_at").alias("first_seen_at"),
        )
        .join(ledger.get_distinct_numbers(invoices), "invoice_no")
    )
    listed = ledger.get_distinct_numbers(paid).withColumn("origin", lit("listed"))
    return listed.unionByName(
        exclude_numbers(first_seen, paid), allowMissingColumns=True
    )


def _days_overdue(as_of: date) -> Column:
    return datediff(lit(as_of), "due_on")
