"""Streaming queries over invoices and delivered invoice files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from tallybook.functions.money import total
from tallybook.operators import documents, ledger, merges, revenue
from tallybook.operators.periods import fill_periods
from tallybook.session import checkpoint_to_shared_dir
from tallybook.sources import csv_files, screening
from tallybook.sources.inbox import TableInbox
from tallybook.sources.tables import Table
from tallybook.streaming.runner import Streams


def maintain_monthly_revenue(
    streams: Streams, invoices: DataFrame, clients: DataFrame
) -> Table:
    """Add each batch's revenue to the totals by issue month, upserting changed months and any new empty ones."""
    table = streams.outputs.table("revenue_by_month", key=["period_end"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        increments_df = revenue.compute_monthly_totals(batch_df, clients).drop(
            "ledger_rows"
        )
        stored_df = table.read() if table.exists() else increments_df.limit(0)
        totals_df = (
            increments_df.union(stored_df)
            .groupBy("period_end")
            .agg(total("revenue").alias("revenue"))
        )
        table.upsert(fill_periods(totals_df).subtract(stored_df), label=label)

    streams.start(
        invoices.select("client_key", "issued_on", "amount"), table, write_batch
    )
    return table


def maintain_duplicate_alerts(streams: Streams, invoices: DataFrame) -> Table:
    """Maintain one alert per duplicated invoice number."""
    table = streams.outputs.table("duplicate_number_alerts", key=["invoice_no"])
    compared_fields = struct("issued_on", "client_key", "amount")
    alerts_df = (
        ledger.filter_numbered_rows(invoices)
        .groupBy("invoice_no")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min(compared_fields) != F.max(compared_fields)).alias("conflicting"),
        )
        .filter(col("row_count") > 1)
    )
    streams.start(alerts_df, table, table.upsert)
    return table


def maintain_invoice_documents(
    streams: Streams,
    invoices: DataFrame,
    clients: DataFrame,
    history: DataFrame,
    issuer: DataFrame,
) -> Table:
    """Upsert a document for each invoice number in a batch, rendered from its highest-ranked row so far.

    Each batch first warns if any of its invoice numbers now has duplicates in the ledger.
    """
    table = streams.outputs.documents()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        checkpointed_df = checkpoint_to_shared_dir(batch_df)
        entry_index = explode(sequence(lit(1), least("entries", lit(2))))
        ledger.warn_of_repeated_numbers(
            checkpointed_df.withColumn("entry", entry_index), clients, history
        )
        table.upsert(
            documents.render_documents(
                ledger.with_client_profile(checkpointed_df, clients, history), issuer
            ),
            label=label,
        )

    streams.start(
        ledger.deduplicate_invoices(invoices, entries=count("*")), table, write_batch
    )
    return table


def maintain_latest_invoices(streams: Streams, files: DataFrame) -> Table:
    """Upsert the latest delivered version of each invoice and quarantine invalid records."""
    table = streams.outputs.table("delivered_invoices", key=["invoice_no"])
    quarantine = streams.outputs.quarantine("delivered_invoices")
    records_df = screening.require_value(
        csv_files.read_records(TableInbox(files), "invoices"), "invoice_no"
    )
    streams.start(
        merges.get_latest_invoice_versions(screening.get_valid_rows(records_df)),
        table,
        table.upsert,
    )
    streams.start(
        screening.get_rejected_rows(records_df), quarantine, quarantine.append
    )
    return table
