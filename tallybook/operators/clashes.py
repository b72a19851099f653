"""Report data omitted from documents due to invoice number collisions, and resolve collisions by renumbering."""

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
    struct,
    when,
)

from tallybook.functions.money import coalesce_to_zero, total
from tallybook.operators import ledger
from tallybook.operators.merges import MERGED
from tallybook.operators.ordered import with_row_number, with_running_totals
from tallybook.operators.relational import lookup_join, filter_not_null
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS
from tallybook.session import staged

# The `origin` of a manually entered row that was assigned a new invoice number.
RENUMBERED = "renumbered"

_COMPARED_COLUMNS = (*INVOICE_FIELDS[1:], *CLIENT_DETAILS, "started_on")


def issuing_warnings(
    invoices: DataFrame, clients: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the printed row, omitted amount and `differing` columns for each number with multiple ledger rows.

    To avoid building the full ledger, each table is aggregated to the min and max of every column. A column
    differs if and only if its min and max differ.
    """
    duplicate_counts = staged(
        ledger.count_ledger_duplicates(invoices, clients, history)
    )
    df = ledger.filter_by_numbers(invoices, duplicate_counts.select("invoice_no"))
    invoice_bounds = {
        f"{bound}_{name}": col(name)
        for name in INVOICE_FIELDS[1:]
        for bound in ("lowest", "highest")
    }
    df = df.withColumns(invoice_bounds)
    client_bounds = _aggregate_min_max(clients, "client_row", CLIENT_DETAILS)
    history_bounds = _aggregate_min_max(history, "history_row", ["started_on"])
    df = lookup_join(
        df,
        client_bounds.join(history_bounds, "key", "full").select("key.client_key", "*"),
        "client_key",
    )

    sort_key = struct(
        isnull("client_key"),
        "client_key",
        "row_id",
        "client_row",
        "history_row",
        "amount",
    )
    differing_columns = (
        when(
            F.min(_wrap_in_struct(f"lowest_{name}"))
            != F.max(_wrap_in_struct(f"highest_{name}")),
            name,
        )
        for name in _COMPARED_COLUMNS
    )
    return (
        df.groupBy("invoice_no")
        .agg(
            F.min(sort_key).alias("printed"),
            total("amount").alias("entered"),
            concat_ws(",", *differing_columns).alias("differing"),
        )
        .join(duplicate_counts, "invoice_no")
        .select(
            "invoice_no",
            "ledger_rows",
            *(f"printed.{name}" for name in ("row_id", "client_row", "history_row")),
            coalesce_to_zero(col("entered") - coalesce_to_zero("printed.amount")).alias(
                "unprinted_amount"
            ),
            "differing",
        )
    )


def assign_new_numbers(
    invoices: DataFrame, paid: DataFrame, first_number: int
) -> DataFrame:
    """Return `old_no` and `new_no` for each row whose number is null or is used by another invoice's document.

    Rows with the same number, client and issue date form one invoice; each unnumbered row is a separate invoice.
    Numbers are assigned oldest invoice first, starting at `first_number` and skipping any in `invoices` or `paid`.
    """
    invoice_keys = ["invoice_no", "client_key", "issued_on"]
    is_unnumbered = isnull("invoice_no")
    is_duplicate = col("entries") > 1
    # A single pass finds both duplicate numbers and numbers already used in the target range.
    deduped = ledger.deduplicate_invoices(
        invoices, "client_key", "issued_on", entries=count("*")
    )
    reserved = staged(
        deduped.filter(is_duplicate | (col("invoice_no") >= first_number))
    )
    duplicates = reserved.filter(is_duplicate).select(
        "invoice_no", struct(*invoice_keys).alias("printed")
    )
    to_renumber = staged(
        lookup_join(
            invoices.select("row_id", *invoice_keys, "amount"), duplicates, "invoice_no"
        )
        .filter(is_unnumbered | (struct(*invoice_keys) != col("printed")))
        .drop("printed")
        .withColumn(
            "invoice",
            struct(*invoice_keys, when(is_unnumbered, col("row_id")).alias("own_row")),
        )
    )
    is_undated = isnull("issued_on").alias("undated")
    pending = to_renumber.groupBy("invoice", is_undated, "issued_on").agg(
        F.min("row_id").alias("row_id")
    )
    ranked = staged(
        with_row_number(
            pending, "turn", order=["undated", "issued_on", "row_id"]
        ).select("invoice", "turn")
    )
    used_numbers = reserved.select("invoice_no").union(paid.select("invoice_no"))
    return lookup_join(
        to_renumber, _with_unused_number(ranked, used_numbers, first_number), "invoice"
    ).select(
        "row_id",
        col("invoice_no").alias("old_no"),
        "new_no",
        "client_key",
        "issued_on",
        "amount",
    )


def renumbered(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `assign_new_numbers` changes to `invoices`. Merged rows keep their `origin`, as they have no other source."""
    joined = invoices.join(changes.select("row_id", "new_no"), "row_id", "left")
    origin = when(
        isnull("new_no") | (col("origin") == MERGED), col("origin")
    ).otherwise(RENUMBERED)
    return joined.withColumns(
        {"invoice_no": coalesce("new_no", "invoice_no"), "origin": origin}
    ).drop("new_no")


def _with_unused_number(
    ranked_invoices: DataFrame, used_numbers: DataFrame, first_number: int
) -> DataFrame:
    """Add `new_no`, the unused number at rank `turn`, without enumerating the unused numbers.

    Each used number with n unused numbers below it adds an offset of one to every rank greater than n.
    """
    used_in_range = staged(
        used_numbers.filter(col("invoice_no") >= first_number).distinct()
    )
    first_shifted_rank = col("invoice_no") - col("rank") - first_number + 2
    ranked_numbers = with_row_number(used_in_range, "rank", order=["invoice_no"])
    offsets = ranked_numbers.groupBy(first_shifted_rank.alias("turn")).agg(
        count("*").alias("push")
    )
    events = ranked_invoices.unionByName(
        staged(offsets), allowMissingColumns=True
    ).withColumn("is_turn", isnull("push"))
    cumulative_offsets = with_running_totals(
        events, ["turn", "is_turn"], pushed=coalesce("push", lit(0))
    )
    new_no = col("turn") + col("pushed") + (first_number - 1)
    return filter_not_null(cumulative_offsets, "invoice").select(
        "invoice", new_no.alias("new_no")
    )


def _aggregate_min_max(
    df: DataFrame, position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each client's min `position_col` and min/max of `columns`, with a struct `key` for null-safe joins."""
    return df.groupBy(struct("client_key").alias("key")).agg(
        F.min(position_col).alias(position_col),
        *(
            F.min(_wrap_in_struct(name))["value"].alias(f"lowest_{name}")
            for name in columns
        ),
        *(
            F.max(_wrap_in_struct(name))["value"].alias(f"highest_{name}")
            for name in columns
        ),
    )


def _wrap_in_struct(column: str) -> Column:
    """Wrap `column` in a struct so that min and max treat null as the lowest value instead of ignoring it."""
    return struct(col(column).alias("value"))
