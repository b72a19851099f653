"""Streaming queries over time entries."""

from pyspark.sql import DataFrame

from tallybook.operators import timesheets
from tallybook.session import cached
from tallybook.sources.tables import Table
from tallybook.streaming.runner import Streams, add_to_totals, deduplicate_stream


def maintain_time_billing(streams: Streams, entries: DataFrame) -> Table:
    """Deduplicate time entries, add billable ones to each client's monthly totals, and quarantine the rest."""
    table = streams.outputs.table("time_totals", key=["client_key", "period_end"])
    quarantine = streams.outputs.quarantine("time_totals", key=["entry_id"])

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(timesheets.validate_entries(batch_df)) as validated_df:
            quarantine.upsert(timesheets.filter_unbillable(validated_df))
            add_to_totals(
                table,
                timesheets.compute_monthly_time_totals(
                    timesheets.filter_billable(validated_df)
                ),
                label,
            )

    streams.start(
        deduplicate_stream(entries, "entry_id"), table, write_batch, [quarantine]
    )
    return table
