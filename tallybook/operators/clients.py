"""Revenue aggregations by client. Each invoice row is counted once, even if its client has duplicate records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last_day,
    lit,
    row_number,
    try_divide,
    year,
)

from tallybook.functions.dates import quarter_end
from tallybook.functions.integers import integer_divide
from tallybook.functions.money import total, truncate_to_crowns
from tallybook.operators import ledger
from tallybook.operators.ordered import with_running_totals
from tallybook.operators.periods import fill_periods
from tallybook.operators.relational import filter_not_null, cross_join_single_row
from tallybook.operators.revenue import TRAILING_MONTHS
from tallybook.session import checkpoint_to_shared_dir


def compute_client_totals(invoices: DataFrame) -> DataFrame:
    """Compute `invoice_rows` and `revenue` per client key. Null keys form one group."""
    return invoices.groupBy("client_key").agg(
        count("*").alias("invoice_rows"), total("amount").alias("revenue")
    )


def client_size_ranking(invoices: DataFrame) -> DataFrame:
    """Rank all clients by revenue and compute their individual and cumulative shares of the total."""
    client_totals = checkpoint_to_shared_dir(compute_client_totals(invoices))
    ranked = with_running_totals(
        client_totals.withColumns(
            {"descending": -col("revenue"), "keyless": col("client_key").isNull()}
        ),
        order=["descending", "keyless", "client_key"],
        size_rank=lit(1),
        cumulative=col("revenue"),
    )
    grand_total = client_totals.agg(F.sum("revenue").cast("double").alias("overall"))
    return cross_join_single_row(ranked, grand_total).select(
        *client_totals.columns,
        "size_rank",
        try_divide("revenue", "overall").alias("revenue_share"),
        try_divide("cumulative", "overall").alias("cumulative_share"),
    )


def client_monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Return each client's gap-filled monthly revenue with its trailing sum and mean."""
    monthly_revenue = (
        filter_not_null(invoices, "client_key", "issued_on")
        .groupBy("client_key", last_day("issued_on").alias("period_end"))
        .agg(total("amount").alias("revenue"))
    )
    trailing_window = (
        Window.partitionBy("client_key")
        .orderBy("period_end")
        .rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    trailing_sum = F.sum("revenue").over(trailing_window)
    return fill_periods(monthly_revenue, group=["client_key"]).withColumns(
        {
            "trailing_sum": truncate_to_crowns(trailing_sum),
            "trailing_mean": integer_divide(
                trailing_sum, count("*").over(trailing_window)
            ),
        }
    )


def top_clients_per_quarter(
    invoices: DataFrame, clients: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` clients by revenue per quarter. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("period_end").orderBy(
        desc("revenue"), "client_key"
    )
    top_clients = (
        filter_not_null(invoices, "client_key", "issued_on")
        .groupBy(quarter_end("issued_on").alias("period_end"), "client_key")
        .agg(total("amount").alias("revenue"))
        .withColumn("size_rank", row_number().over(rank_window))
        .filter(col("size_rank") <= top_n)
    )
    enriched = ledger.with_client_details(top_clients, clients, "client_name")
    return enriched.select(
        "period_end", "size_rank", "client_key", "client_name", "revenue"
    )


def cohort_revenue(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate active clients and revenue by cohort (client start year) and tenure in years."""
    cohort_members = filter_not_null(
        ledger.get_client_start_dates(history), "client_key", "started_on"
    ).select("client_key", year("started_on").alias("start_year"))
    yearly_revenue = (
        filter_not_null(invoices, "client_key", "issued_on")
        .groupBy("client_key", year("issued_on").alias("issue_year"))
        .agg(total("amount").alias("revenue"))
    )
    cohort_metrics = (
        yearly_revenue.join(cohort_members, "client_key")
        .groupBy("start_year", (col("issue_year") - col("start_year")).alias("tenure"))
        .agg(count("*").alias("active_clients"), total("revenue").alias("revenue"))
    )
    cohort_sizes = cohort_members.groupBy("start_year").agg(
        count("*").alias("cohort_size")
    )
    return cohort_metrics.join(cohort_sizes, "start_year").select(
        "start_year", "tenure", "cohort_size", "active_clients", "revenue"
    )
