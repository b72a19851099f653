"""Merge incoming records into the invoice table, the client register and the time log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallybook.operators.ordered import with_row_number
from tallybook.operators.receivables import exclude_numbers
from tallybook.operators.relational import flag_matches, lookup_join, filter_not_null
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS, TABLE_SCHEMAS
from tallybook.session import staged

# The `origin` of rows merged from an incoming file.
MERGED = "merged"

# Inserted rows get positions above this offset, so they cannot collide with rows entered manually later.
DELIVERED_POSITION_OFFSET = 10**15


def received_as_recorded() -> Column:
    """Use the file's arrival time as the `recorded_at` of an incoming invoice."""
    return col("received_at").alias("recorded_at")


def get_latest_invoice_versions(
    records: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the latest record per invoice number, with its `source_file`, any `extra_columns` and `version_count`."""
    values = struct(
        *INVOICE_FIELDS[1:], col("file_name").alias("source_file"), *extra_columns
    )
    return (
        filter_not_null(records, "invoice_no")
        .groupBy("invoice_no")
        .agg(
            _latest_by_arrival(values).alias("last"), count("*").alias("version_count")
        )
        .select("invoice_no", "last.*", "version_count")
    )


def get_latest_client_versions(records: DataFrame) -> DataFrame:
    """Return the latest details received for each client key."""
    return (
        filter_not_null(records, "client_key")
        .groupBy("client_key")
        .agg(_latest_by_arrival(struct(*CLIENT_DETAILS)).alias("last"))
        .select("client_key", "last.*")
    )


def get_latest_time_entries(records: DataFrame) -> DataFrame:
    """Return a time log with the latest record received for each entry."""
    values = struct(*TABLE_SCHEMAS["time_log"].names[1:])
    return (
        records.groupBy("entry_id")
        .agg(_latest_by_arrival(values).alias("last"))
        .select("entry_id", "last.*")
    )


def with_time_status(records: DataFrame) -> DataFrame:
    """Add each time record's `status`: its `problem` if it has one, else `current` or `superseded`."""
    record_id = struct("file_name", "record_no")
    latest = (
        filter_not_null(records, "entry_id")
        .groupBy("entry_id")
        .agg(_latest_by_arrival(record_id).alias("last"))
    )
    status = coalesce(
        "problem", when(record_id == col("last"), "current").otherwise("superseded")
    )
    return (
        lookup_join(records, latest, "entry_id")
        .withColumn("status", status)
        .drop("last")
    )


def build_invoice_changes(latest: DataFrame, invoices: DataFrame) -> DataFrame:
    """Convert `get_latest_invoice_versions` output to rows for the invoice table's working copy."""
    return _assign_positions(latest, invoices, "invoice_no", "row_id")


def build_client_changes(latest: DataFrame, register: DataFrame) -> DataFrame:
    """Convert `get_latest_client_versions` output to rows for the register's working copy."""
    return _assign_positions(latest, register, "client_key", "client_row")


def build_history_inserts(records: DataFrame, history: DataFrame) -> DataFrame:
    """Build rows to append for records missing from the history's working copy. `origin` identifies the source record."""
    join_keys = ["origin", "client_key", "started_on"]
    records = records.withColumn(
        "origin", concat_ws(", record ", "file_name", "record_no")
    )
    inserts = staged(
        lookup_join(records, history.select(*join_keys), join_keys, "left_anti")
    )
    return _assign_append_positions(
        inserts, history, "history_row", ["file_name", "record_no"]
    ).select(*history.columns)


def merge_invoices(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes, replacing all rows with the same invoice number. Adds `source_file` and `outcome`."""
    unchanged = exclude_numbers(invoices, changes).select(
        *INVOICE_FIELDS, lit("kept").alias("outcome")
    )
    upserted = flag_matches(changes, invoices, "invoice_no", "known").select(
        *INVOICE_FIELDS,
        "source_file",
        when(col("known"), "updated").otherwise("inserted").alias("outcome")
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)


def merge_clients(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into a register that has one row per key. Adds each row's `outcome`."""
    old, new = col("old"), col("new")
    joined = register.select("client_key", struct(*CLIENT_DETAILS).alias("old")).join(
        changes.select("client_key", struct(*CLIENT_DETAILS).alias("new")),
        "client_key",
        "full",
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("details", coalesce(new, old)).select(
        "client_key", "details.*", outcome.alias("outcome")
    )


def _assign_positions(
    changes: DataFrame, table: DataFrame, key: str, position_col: str
) -> DataFrame:
    """Assign each change (one per `key`) the position of the first row it replaces, or a new one for an insert."""
    with_positions = staged(
        changes.join(
            table.groupBy(key).agg(F.min(position_col).alias(position_col)), key, "left"
        )
    )
    inserts = _assign_append_positions(
        with_positions.filter(isnull(position_col)).drop(position_col),
        table,
        position_col,
        [key],
    )
    upserts = filter_not_null(with_positions, position_col).unionByName(inserts)
    return upserts.withColumn("origin", lit(MERGED)).select(*table.columns)


def _assign_append_positions(
    df: DataFrame, table: DataFrame, position_col: str, order_by: Sequence[str]
) -> DataFrame:
    # The filter is pushed down to the scan, which skips files with no position above the offset.
    previous_inserts = table.filter(col(position_col) > DELIVERED_POSITION_OFFSET)
    last_position = (
        previous_inserts.agg(F.max(position_col)).first()[0]
        or DELIVERED_POSITION_OFFSET
    )
    return with_row_number(df, position_col, order_by).withColumn(
        position_col, col(position_col) + last_position
    )


def _latest_by_arrival(values: Column) -> Column:
    return max_by(values, struct("received_at", "file_name", "record_no"))
