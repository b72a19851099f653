"""Inbox ingestion: valid records are stored as typed tables and invalid records are quarantined."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallybook.functions import csv
from tallybook.operators import merges
from tallybook.session import cached
from tallybook.sources import csv_files, json_files, screening
from tallybook.sources.inbox import Inbox
from tallybook.sources.layouts import LAYOUTS
from tallybook.sources.tables import Outputs
from tallybook.sources.working_copies import REVISION_KEYS

log = logging.getLogger(__name__)

# Input tables that can be loaded from CSV, mapped to their file kind and row ordering column.
CSV_TABLES = {
    "invoices": ("invoices", "row_id"),
    "client_register": ("clients", "client_row"),
    "client_history": ("history", "history_row"),
}
DELIVERED_TABLES = (
    *CSV_TABLES,
    "paid_overrides",
    "statement_lines",
    "time_log",
    "issuer_profile",
)

_FILE_KEY = ["file_name"]


def read_validated_files(inbox: Inbox, kind: str) -> DataFrame:
    """Read and validate all files of this kind, returning every row with its validation error, if any."""
    if kind == "paid":
        return json_files.read_paid_lists(inbox)
    if kind == "config":
        return json_files.read_issuer_configs(inbox)
    return csv_files.read_records(inbox, kind)


class DeliveryLoader:
    """Loads one kind of file at a time into `loaded_<kind>` and `quarantine/loaded_<kind>`.

    The tables are keyed by file name, so reloading a file replaces its previous rows, even if it is now empty.
    """

    def __init__(self, inbox: Inbox, outputs: Outputs):
        self._inbox = inbox
        self._outputs = outputs

    def load(self, kind: str) -> DataFrame:
        """Load all files of this kind and return the stored rows, both valid and rejected."""
        return self._store(
            f"loaded_{kind}", kind, read_validated_files(self._inbox, kind)
        )

    def load_changes(self, kind: str, merge_key: str) -> DataFrame:
        """Load and return the valid records to merge on `merge_key`. Records without the key are also quarantined."""
        records = screening.require_value(
            read_validated_files(self._inbox, kind), merge_key
        )
        return screening.get_valid_rows(self._store(f"changed_{kind}", kind, records))

    def load_statements(self) -> DataFrame:
        """Load all statement lines. They are not parsed, so none are rejected."""
        table = self._outputs.table("loaded_statements", _FILE_KEY)
        return table.upsert(
            self._inbox.statement_lines(), remove=self._inbox.file_names("statement")
        )

    def load_records_for(self, name: str) -> DataFrame:
        """Load the valid records to merge into the named table, each with its source file."""
        if name == "statement_lines":
            return self.load_statements()
        kind = "paid" if name == "paid_overrides" else CSV_TABLES[name][0]
        keys = REVISION_KEYS.get(name)
        return (
            self.load_changes(kind, *keys)
            if keys
            else screening.get_valid_rows(self.load(kind))
        )

    def loaded_so_far(self, kind: str) -> DataFrame:
        """Return the valid records from this and all previous loads into the same directory."""
        return self._outputs.table(f"loaded_{kind}").read()

    def load_as_table(self, name: str) -> DataFrame:
        """Load the valid records as a substitute for one of the `DELIVERED_TABLES`.

        The ordering column is a struct of file name and record number, which sorts the same way as a row number.
        """
        if name == "statement_lines":
            return self.load_statements()
        if name == "paid_overrides":
            return screening.get_valid_rows(self.load("paid")).select("invoice_no")
        if name == "time_log":
            return merges.get_latest_time_entries(
                screening.get_valid_rows(self.load("time"))
            )
        if name == "issuer_profile":
            return json_files.get_latest_issuer(
                screening.get_valid_rows(self.load("config"))
            )
        kind, order_column = CSV_TABLES[name]
        records = screening.get_valid_rows(self.load(kind)).withColumnRenamed(
            "received_at", "recorded_at"
        )
        return records.withColumn(order_column, struct("file_name", "record_no")).drop(
            "file_name", "record_no"
        )

    def _store(self, name: str, kind: str, df: DataFrame) -> DataFrame:
        quarantine = self._outputs.quarantine(name, _FILE_KEY)
        file_names = self._inbox.file_names(kind)
        with cached(df):
            valid_df = self._outputs.table(name, _FILE_KEY).upsert(
                screening.get_valid_rows(df), remove=file_names
            )
            rejected_df = quarantine.upsert(
                screening.get_rejected_rows(df), remove=file_names
            )
            if kind in LAYOUTS:
                _warn_on_suspicious_records(
                    df,
                    kind,
                    csv.SEPARATORS if self._inbox.spreadsheets else [csv.COMMA],
                )
        if not rejected_df.isEmpty():
            log.warning(
                "Some delivered input could not be used; see %s", quarantine.path
            )
        return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
            *df.columns
        )


def _warn_on_suspicious_records(
    records: DataFrame, kind: str, separators: Sequence[str]
) -> None:
    """Warn about two input errors that still produce valid CSV and can only be detected heuristically.

    A stray quote may be closed by a later inch mark, and a semicolon-separated file parses as one unknown column.
    """
    is_all_null = coalesce(
        *(col(column.name).cast("string") for column in LAYOUTS[kind])
    ).isNull()
    multi_record_flags = (
        csv.looks_like_multiple_records(
            csv.swap_separator_with_comma(col("record"), lit(separator))
        )
        for separator in separators
    )
    checks = [
        (
            array_contains(array(*multi_record_flags), True),
            "may hide others inside quotes",
            "csv_line_account lists the files",
        ),
        (
            is_all_null,
            "give no value at all",
            "check the header, and that commas separate the fields",
        ),
    ]
    location = struct("file_name", "record_no")
    metrics = (
        struct(count_if(condition), F.min(when(condition, location)))
        for condition, _, _ in checks
    )
    for (count, first_location), (_, message, hint) in zip(
        records.filter(isnull("problem")).agg(*metrics).first(), checks
    ):
        if count:
            log.warning(
                "%d records %s, first in %s, record %d; %s",
                count,
                message,
                *first_location,
                hint,
            )
