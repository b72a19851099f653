"""Revenue reports by period.

Reports are consistent with the ledger, where a client key that is registered twice has its invoices counted twice.
`audit.repeated_client_inflation` reports the resulting overcount.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    lag,
    last_day,
    lit,
    max_by,
    month,
    row_number,
    when,
    year,
)

from tallybook.functions.dates import quarter_end, year_end
from tallybook.functions.integers import integer_divide
from tallybook.functions.money import (
    coalesce_to_zero,
    total,
    total_if,
    truncate_to_crowns,
)
from tallybook.operators import ledger
from tallybook.operators.periods import MONTH, QUARTER, YEAR, fill_periods
from tallybook.operators.relational import lookup_join, repeated
from tallybook.schemas import TOTAL_TYPE

TRAILING_MONTHS = 3


def _compute_weighted_totals(
    invoices: DataFrame, clients: DataFrame, *group_cols: Column
) -> DataFrame:
    """Aggregate `ledger_rows` and `revenue` by client and `group_cols`, skipping invoices without an issue date.

    Pre-aggregating reduces even the largest client to one row per group. Multiplying by the client's register
    row count then reproduces the ledger totals without materialising the ledger.
    """
    totals = (
        invoices.filter(col("issued_on").isNotNull())
        .groupBy("client_key", *group_cols)
        .agg(count("*").alias("ledger_rows"), total("amount").alias("revenue"))
    )
    weight = coalesce("copies", lit(1))
    return lookup_join(
        totals, repeated(clients, "client_key"), "client_key"
    ).withColumns(
        {
            "ledger_rows": col("ledger_rows") * weight,
            "revenue": (col("revenue") * weight).cast(TOTAL_TYPE),
        }
    )


def compute_monthly_totals(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return `ledger_rows` and `revenue` for each month with at least one issued invoice."""
    return (
        _compute_weighted_totals(
            invoices, clients, last_day("issued_on").alias("period_end")
        )
        .groupBy("period_end")
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"), total("revenue").alias("revenue")
        )
    )


def monthly_revenue(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return exact monthly revenue from the first invoice to the last, zero-filling missing months."""
    return fill_periods(
        compute_monthly_totals(invoices, clients).drop("ledger_rows"), MONTH
    )


def compute_quarterly_revenue(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return quarterly revenue in whole crowns from the first invoice to the last, zero-filling missing quarters."""
    quarterly_totals = (
        _compute_weighted_totals(
            invoices, clients, quarter_end("issued_on").alias("period_end")
        )
        .groupBy("period_end")
        .agg(truncate_to_crowns(total("revenue")).alias("revenue"))
    )
    return fill_periods(quarterly_totals, QUARTER)


def yearly_revenue(invoices: DataFrame, clients: DataFrame, as_of: date) -> DataFrame:
    """Return each year's revenue, YTD revenue through the month and day of `as_of`, and year-over-year YTD change."""
    is_ytd = (
        month("issued_on") * 100 + dayofmonth("issued_on")
        <= as_of.month * 100 + as_of.day
    )
    yearly_totals = (
        _compute_weighted_totals(
            invoices,
            clients,
            year_end("issued_on").alias("period_end"),
            is_ytd.alias("to_date"),
        )
        .groupBy("period_end")
        .agg(
            total("revenue").alias("revenue"),
            total_if(col("to_date"), "revenue").alias("to_date_revenue"),
        )
    )
    yoy_change = col("to_date_revenue") - lag("to_date_revenue").over(
        Window.orderBy("period_end")
    )
    return fill_periods(yearly_totals, YEAR).select(
        year("period_end").alias("issue_year"),
        "revenue",
        "to_date_revenue",
        yoy_change.cast(TOTAL_TYPE).alias("to_date_change"),
    )


def compute_total_revenue(
    invoices: DataFrame, clients: DataFrame, output_col: str
) -> DataFrame:
    """Return a single row with the total revenue of dated invoices, in whole crowns, as `output_col`."""
    return _compute_weighted_totals(invoices, clients).agg(
        truncate_to_crowns(total("revenue")).alias(output_col)
    )


def compute_trailing_revenue(
    monthly: DataFrame, months: int = TRAILING_MONTHS, *extra_aggs: Column
) -> DataFrame:
    """Return any `extra_aggs`, followed by the latest month's revenue and the trailing sum and mean over `months`.

    The trailing window ends at the latest invoice month, even if it is in the future; the current date is not used.
    """
    in_window = col("recency") <= months
    trailing_sum = total_if(in_window, "revenue")
    return monthly.withColumn(
        "recency", row_number().over(Window.orderBy(desc("period_end")))
    ).agg(
        *extra_aggs,
        truncate_to_crowns(max_by("revenue", "period_end")).alias(
            "latest_month_revenue"
        ),
        truncate_to_crowns(trailing_sum).alias("trailing_sum"),
        integer_divide(trailing_sum, F.sum(when(in_window, 1))).alias("trailing_mean"),
    )


def revenue_summary(monthly: DataFrame, as_of: date) -> DataFrame:
    """Return a single row of summary metrics for a monthly revenue series, in whole crowns."""
    prior_year_revenue = total_if(ledger.in_prior_year(as_of, "period_end"), "revenue")
    current_year_revenue = total_if(
        ledger.in_current_year(as_of, "period_end"), "revenue"
    )
    return compute_trailing_revenue(
        monthly,
        TRAILING_MONTHS,
        lit(as_of.year - 1).alias("prior_year"),
        truncate_to_crowns(prior_year_revenue).alias("prior_year_revenue"),
        lit(as_of.year).alias("current_year"),
        truncate_to_crowns(current_year_revenue).alias("current_year_revenue"),
    )


def get_tax_year_invoices(
    invoices: DataFrame, clients: DataFrame, as_of: date
) -> DataFrame:
    """Return the ledger rows that make up the prior-year and current-year totals in `revenue_summary`."""
    ledger_rows = ledger.expand_by_register_rows(
        invoices.filter(col("issued_on") >= date(as_of.year - 1, 1, 1)), clients
    )
    tax_period = when(ledger.in_current_year(as_of), "current").otherwise("prior")
    return ledger_rows.select(
        "row_id",
        "client_row",
        tax_period.alias("tax_period"),
        "invoice_no",
        "issued_on",
        "client_name",
        "amount",
    )


def late_entry_restatements(invoices: DataFrame) -> DataFrame:
    """Return the adjustment from late-arriving rows and the restated revenue, per issue month and later entry month."""
    entry_totals = (
        invoices.filter(col("issued_on").isNotNull())
        .groupBy(
            last_day("issued_on").alias("period_end"),
            last_day(col("recorded_at").cast("date")).alias("entry_period_end"),
        )
        .agg(count("*").alias("late_rows"), total("amount").alias("adjustment"))
    )
    running_window = Window.partitionBy("period_end").orderBy("entry_period_end")
    restated = entry_totals.withColumn(
        "restated_revenue", coalesce_to_zero(F.sum("adjustment").over(running_window))
    )
    return restated.filter(col("entry_period_end") > col("period_end"))
