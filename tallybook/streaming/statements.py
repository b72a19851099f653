"""Streaming queries over bank statement lines."""

from pyspark.sql import DataFrame

from tallybook.functions.text import digest
from tallybook.operators import ledger, mentions, payments, receivables
from tallybook.operators.relational import filter_not_null
from tallybook.sources.tables import Table
from tallybook.streaming.runner import (
    Streams,
    add_to_totals,
    deduplicate_stream,
    needs_compaction,
)


def maintain_daily_receipts(
    streams: Streams, statement_lines: DataFrame, invoices: DataFrame
) -> Table:
    """Deduplicate credit lines and add them to the daily receipt totals."""
    table = streams.outputs.table("daily_receipts", key=["booked_on"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        add_to_totals(table, payments.daily_receipts(batch_df, invoices), label)

    credits_df = payments.parse_credit_lines(statement_lines).withColumn(
        "line", digest("line")
    )
    streams.start(deduplicate_stream(credits_df, "line"), table, write_batch)
    return table


def maintain_open_invoices(
    streams: Streams,
    invoices: DataFrame,
    statement_lines: DataFrame,
    paid_overrides: DataFrame,
) -> Table:
    """Upsert unpaid invoices that have a due date, overdue or not, and delete those paid by new statement lines.

    A payment may arrive before its invoice, whose number can have any length. Statements are therefore archived as
    sorted suffixes from `extract_digit_suffixes`, and each batch scans only the ranges that could contain its new
    invoice numbers. Suffixes are deduplicated within each batch, and across batches when the archive is compacted.
    """
    table = streams.outputs.table("open_invoices", key=["row_id"])
    archive = streams.outputs.table("statement_digit_tails")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if needs_compaction(archive):
            archive.replace(archive.read().distinct().orderBy("tail"))
        # A replayed batch may append duplicate suffixes, which does not affect the result.
        new_suffixes_df = archive.append(
            mentions.extract_digit_suffixes(batch_df).distinct().orderBy("tail")
        )

        new_invoices_df = filter_not_null(batch_df, "row_id").drop("line")
        paid_numbers_df = paid_overrides.select("invoice_no").union(
            mentions.find_numbers_in_suffixes(archive.read(), new_invoices_df)
        )
        newly_paid_df = None
        if table.exists():
            open_df = table.read()
            newly_paid_df = ledger.filter_by_numbers(
                open_df,
                mentions.find_numbers_in_suffixes(new_suffixes_df, open_df).distinct(),
            )
        table.upsert(
            receivables.exclude_numbers(new_invoices_df, paid_numbers_df),
            remove=newly_paid_df,
            label=label,
        )

    payable_df = filter_not_null(invoices, "due_on").drop("description", "recorded_at")
    streams.start(
        payable_df.unionByName(
            statement_lines.select("line"), allowMissingColumns=True
        ),
        table,
        write_batch,
        [archive],
    )
    return table
