"""Build, filter and deduplicate the ledger.

The source tables are maintained by hand, so no key constraints are enforced. Client key joins are exact and null-safe.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    shiftright,
    struct,
)

from tallybook.operators.relational import (
    fan_out_join,
    get_first_per_key,
    flag_matches,
    full_outer_join,
    split_into_runs,
    lookup_join,
    repeated,
    explode_runs,
    cross_join_single_row,
)
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS
from tallybook.session import checkpoint_to_shared_dir, staged

log = logging.getLogger(__name__)

_INVOICE_VALUES = INVOICE_FIELDS[1:]
_LEDGER_KEYS = ("row_id", "client_row", "history_row", "client_key")
LEDGER_COLUMNS = tuple(
    dict.fromkeys((*_LEDGER_KEYS, *INVOICE_FIELDS, *CLIENT_DETAILS, "started_on"))
)

# A block is 4096 consecutive invoice numbers. Broadcasting the maximum number of block IDs takes about 64 MB.
_NUMBER_BLOCK_BITS = 12
_MAX_BROADCAST_BLOCKS = 2_000_000


def join_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Join invoices to client details, keeping invoices of unknown clients and clients without invoices."""
    return full_outer_join(invoices, clients, "client_key", "row_id")


def join_history(clients: DataFrame, history: DataFrame) -> DataFrame:
    """Join clients to their start dates, keeping unmatched rows from both sides."""
    unregistered = lookup_join(
        history, clients.select("client_key").distinct(), "client_key", "left_anti"
    )
    return fan_out_join(clients, history, "client_key", "client_row").unionByName(
        unregistered, allowMissingColumns=True
    )


def assemble_ledger(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the full outer join of invoices, clients and history.

    The client tables are joined first, so invoices are shuffled once, or not at all if that result can be broadcast.
    """
    return join_clients(invoices, join_history(clients, history)).select(
        *LEDGER_COLUMNS
    )


def expand_by_register_rows(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each invoice once per matching register row, as in the ledger. Unmatched invoices appear once."""
    return fan_out_join(invoices, clients, "client_key", "row_id")


def find_duplicate_numbers(df: DataFrame) -> DataFrame:
    """Return the duplicate non-null invoice numbers, with their row count in `copies`."""
    return repeated(filter_numbered_rows(df), "invoice_no")


def find_duplicate_client_keys(clients: DataFrame, history: DataFrame) -> DataFrame:
    """Return keys duplicated in either client table, with `register_rows` and `history_rows` counts of at least 1."""
    registered = clients.select("client_key", lit(True).alias("registered"))
    keys = registered.union(history.select("client_key", lit(False)))
    return (
        keys.groupBy("client_key")
        .agg(
            greatest(count_if("registered"), lit(1)).alias("register_rows"),
            greatest(count_if(~col("registered")), lit(1)).alias("history_rows"),
        )
        .filter(greatest("register_rows", "history_rows") > 1)
    )


def count_ledger_duplicates(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Return invoice numbers duplicated in the ledger, with `ledger_rows` computed from key counts alone."""
    fan_out = coalesce(col("register_rows") * col("history_rows"), lit(1))
    invoice_keys = filter_numbered_rows(invoices).select("invoice_no", "client_key")
    return (
        lookup_join(
            invoice_keys, find_duplicate_client_keys(clients, history), "client_key"
        )
        .groupBy("invoice_no")
        .agg(F.sum(fan_out).alias("ledger_rows"))
        .filter(col("ledger_rows") > 1)
    )


def warn_of_repeated_numbers(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> None:
    """Log a warning if the ledger for these invoices has duplicate numbers. Duplicates never fail a job."""
    warn_of(count_ledger_duplicates(invoices, clients, history))


def warn_of(repeats: DataFrame) -> None:
    """Log a warning if `repeats`, which has one row per duplicate invoice number, is not empty."""
    count, min_number = repeats.agg(F.count("*"), F.min("invoice_no")).first()
    if count:
        hint = "issuing_warnings shows which rows are printed"
        log.warning(
            "%d invoice numbers occur more than once in the ledger, from %d up; %s",
            count,
            min_number,
            hint,
        )


def get_invoice_ledger_rows(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ledger rows for a small set of invoices without building the full ledger."""
    return fan_out_join(
        expand_by_register_rows(invoices, clients), history, "client_key", "row_id"
    ).select(*LEDGER_COLUMNS)


def find_duplicated_invoices(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Stage and return invoices with a duplicate number or duplicate client records, including `history_rows`."""
    df = flag_matches(
        filter_numbered_rows(invoices),
        find_duplicate_numbers(invoices),
        "invoice_no",
        "entered_again",
    )
    df = lookup_join(
        df, find_duplicate_client_keys(clients, history), "client_key"
    ).filter("entered_again OR history_rows > 0")
    return staged(
        df.select(
            "row_id", "invoice_no", "issued_on", "client_key", "amount", "history_rows"
        )
    )


def duplicate_invoice_numbers(duplicates: DataFrame, clients: DataFrame) -> DataFrame:
    """Expand `find_duplicated_invoices` output to ledger rows. Only the register is joined; history supplies a count."""
    with_clients = expand_by_register_rows(duplicates, clients)
    runs = split_into_runs(with_clients, "history_rows").repartition(
        "row_id", "client_row", "run"
    )
    return explode_runs(runs, "history_rows").select(
        "invoice_no", "issued_on", "client_name", "amount"
    )


def filter_numbered_rows(invoices: DataFrame) -> DataFrame:
    """Return the rows with a non-null invoice number."""
    return invoices.filter(col("invoice_no").isNotNull())


def get_distinct_numbers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null invoice numbers."""
    return filter_numbered_rows(df).select("invoice_no").distinct()


def deduplicate_invoices(
    invoices: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Keep the first row per invoice number, ordered by client key (nulls last), then `row_id`.

    Pass only the required `columns` to prune the others from the scan and the shuffle. `aggregates` are
    computed over all rows with the same invoice number.
    """
    df = filter_numbered_rows(invoices).withColumn(
        "keyless", col("client_key").isNull()
    )
    order_by = ["keyless", "client_key", "row_id"]
    return get_first_per_key(
        df,
        "invoice_no",
        order_by,
        columns or ("row_id", *_INVOICE_VALUES),
        **aggregates,
    )


def deduplicate_clients(clients: DataFrame, *columns: str) -> DataFrame:
    """Keep the first register row per client key, with the given `columns` (all details by default)."""
    return get_first_per_key(
        clients, "client_key", ["client_row"], columns or CLIENT_DETAILS
    )


def with_client_details(df: DataFrame, clients: DataFrame, *columns: str) -> DataFrame:
    """Add the given `columns` (all details by default) from the client's first register row."""
    return lookup_join(df, deduplicate_clients(clients, *columns), "client_key")


def get_client_start_dates(history: DataFrame) -> DataFrame:
    """Return `started_on` from the first history row of each client key, even if it is null."""
    return history.groupBy("client_key").agg(
        min_by("started_on", "history_row").alias("started_on")
    )


def with_client_profile(
    df: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the client's first register row, the `started_on` of its first history row, and `has_history`."""
    profiles = (
        clients.unionByName(history, allowMissingColumns=True)
        .groupBy("client_key")
        .agg(
            min_by(struct(*CLIENT_DETAILS), "client_row").alias("details"),
            min_by("started_on", "history_row").alias("started_on"),
            F.min("history_row").alias("history_row"),
        )
    )
    return lookup_join(df, profiles, "client_key").select(
        *df.columns,
        "details.*",
        "started_on",
        col("history_row").isNotNull().alias("has_history"),
    )


def first_row_per_invoice(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the ledger row to print for each invoice number. Both sides are deduplicated before the join."""
    return with_client_profile(deduplicate_invoices(invoices), clients, history)


def flag_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add `has_history`: whether the row's client key exists in the history table."""
    return flag_matches(df, history, "client_key", "has_history")


def attach_issuer(df: DataFrame, issuer: DataFrame) -> DataFrame:
    """Add the details from the single-row `issuer` table to every row."""
    return cross_join_single_row(df, issuer)


def in_prior_year(as_of: date, date_col: str = "issued_on") -> Column:
    """Return whether `date_col` falls in the calendar year before `as_of`."""
    return col(date_col).between(
        date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31)
    )


def in_current_year(as_of: date, date_col: str = "issued_on") -> Column:
    """Return whether `date_col` falls in the year of `as_of` or later, so future-dated invoices are included."""
    return col(date_col) >= date(as_of.year, 1, 1)


def invoice_by_number(invoices: DataFrame, invoice_no: int) -> DataFrame:
    """Return all rows with the given invoice number."""
    return invoices.filter(col("invoice_no") == invoice_no)


def get_recent_numbers(invoices: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return the distinct invoice numbers with a row issued less than `days` days before `as_of`, or after it."""
    return get_distinct_numbers(
        invoices.filter(col("issued_on") > as_of - timedelta(days=days))
    )


def filter_by_numbers(invoices: DataFrame, numbers: DataFrame) -> DataFrame:
    """Return all rows matching the given distinct invoice numbers."""
    return lookup_join(
        filter_numbered_rows(invoices), numbers, "invoice_no", "left_semi"
    )


def get_recent_rows(invoices: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return all rows, regardless of date, for the invoice numbers from `get_recent_numbers`.

    Recent numbers are clustered, so they span few blocks even when there are too many numbers to broadcast.
    Pre-filtering on those blocks keeps nearly all of the invoice table out of the shuffle.
    """
    numbers = checkpoint_to_shared_dir(get_recent_numbers(invoices, as_of, days))
    block = shiftright("invoice_no", _NUMBER_BLOCK_BITS)
    blocks = numbers.select(block.alias("recent_block")).distinct()
    if blocks.count() <= _MAX_BROADCAST_BLOCKS:
        invoices = invoices.join(
            broadcast(blocks), block == col("recent_block"), "left_semi"
        )
    return filter_by_numbers(invoices, numbers)
