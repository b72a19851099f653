"""Offset client overpayments against their outstanding balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tallybook.functions.money import coalesce_to_zero, total
from tallybook.operators import ledger
from tallybook.operators.ordered import with_preceding_max, with_running_totals
from tallybook.operators.receivables import exclude_numbers
from tallybook.operators.relational import filter_not_null
from tallybook.session import staged


def offset_overpayments(
    invoices: DataFrame, paid_numbers: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return the `amount` allocated from each overpaid invoice (`from_no`) to each underpaid one (`to_no`), FIFO per client.

    Amounts left to refund have a null `to_no`, and amounts left to collect a null `from_no`. To avoid a pairwise
    join, running totals turn each side into consecutive intervals. Each segment between adjacent boundaries is
    then assigned to the invoice whose interval covers it on each side.
    """
    balances = staged(_compute_balances(invoices, paid_numbers, credits))
    oldest_first = ["undated", "issued_on", "invoice_no"]
    running_totals = with_running_totals(
        balances, oldest_first, ["client_key", "is_surplus"], end=col("size")
    )
    endpoints = array(
        struct(
            coalesce_to_zero(col("end") - col("size")).alias("point"),
            col("invoice_no").alias("begins"),
        ),
        struct(
            coalesce_to_zero("end").alias("point"),
            lit(None).cast("long").alias("begins"),
        ),
    )

    def aggregate_boundary(side_filter: Column) -> Column:
        return F.max(when(side_filter, struct("point", "begins")))

    boundaries = staged(
        running_totals.select("client_key", "is_surplus", inline(endpoints))
        .groupBy("client_key", "point")
        .agg(
            aggregate_boundary(col("is_surplus")).alias("surplus"),
            aggregate_boundary(~col("is_surplus")).alias("debt"),
        )
    )
    segments = with_preceding_max(
        boundaries,
        ["point"],
        ["client_key"],
        start=col("point"),
        giver=col("surplus"),
        taker=col("debt"),
    )
    return filter_not_null(segments, "start").select(
        "client_key",
        col("giver.begins").alias("from_no"),
        col("taker.begins").alias("to_no"),
        coalesce_to_zero(col("point") - col("start")).alias("amount"),
    )


def _compute_balances(
    invoices: DataFrame, paid_numbers: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return each invoice's overpaid or outstanding amount as `size`, excluding those with no client or in `paid_numbers`."""
    deduplicated = ledger.deduplicate_invoices(
        exclude_numbers(invoices, paid_numbers), "client_key", "issued_on", "amount"
    )
    received = credits.groupBy("invoice_no").agg(total("amount").alias("received"))
    balance = coalesce_to_zero("received") - coalesce_to_zero("amount")
    return (
        filter_not_null(deduplicated, "client_key")
        .join(received, "invoice_no", "left")
        .filter(balance != 0)
        .withColumns(
            {
                "undated": isnull("issued_on"),
                "is_surplus": balance > 0,
                "size": F.abs(balance),
            }
        )
        .drop("amount", "received")
    )
