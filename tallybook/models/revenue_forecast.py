"""Forecast each client's revenue for the next quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    explode,
    get,
    lit,
    months_between,
    trunc,
)

from tallybook.functions.money import total_if
from tallybook.operators.relational import filter_not_null
from tallybook.session import checkpoint_to_shared_dir

# Candidate parameters: the weight of the median versus the mean, and a scale factor for seasonality and growth. The
# unscaled mean comes first, so it wins the tie when there is too little history to distinguish the candidates.
FORECAST_PARAM_GRID = [
    (weight, factor)
    for weight in (0.0, 0.5, 1.0)
    for factor in (1.0, 0.9, 1.1, 0.8, 1.2, 0.7)
]
BACKTEST_YEARS = 2


def client_revenue_forecast(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Return each client's `forecast` and `actual` revenue for the three months starting with the month of `cutoff`.

    The forecast is a scaled, weighted average of the mean and median of the client's last four quarters. A grid
    search selects the parameters with the lowest absolute error on the same quarter of the preceding years.
    """
    months_ago = months_between(lit(cutoff.replace(day=1)), trunc("issued_on", "month"))
    quarters_ago = col("quarters_ago")
    quarterly_totals = (
        total_if(quarters_ago == lag).cast("double")
        for lag in range(1, 4 * (BACKTEST_YEARS + 1) + 1)
    )
    clients = checkpoint_to_shared_dir(
        filter_not_null(invoices, "client_key", "issued_on", "amount")
        .withColumn("quarters_ago", ceil(months_ago / 3))
        .groupBy("client_key")
        .agg(
            total_if(quarters_ago == 0).alias("actual"),
            array(*quarterly_totals).alias("past"),
            F.max(quarters_ago).alias("age"),
        )
        .filter(col("age") > 0)
    )

    backtests = clients.select(
        explode(
            array(
                *(F.slice("past", 4 * year, 5) for year in range(1, BACKTEST_YEARS + 1))
            )
        ).alias("then")
    ).select(get("then", 0).alias("outcome"), *_mean_and_median(F.slice("then", 2, 4)))
    errors = backtests.agg(
        *(
            F.sum(F.abs(_forecast(*params) - col("outcome")))
            for params in FORECAST_PARAM_GRID
        )
    ).first()
    best_params, _ = min(
        zip(FORECAST_PARAM_GRID, errors), key=lambda trial: round(trial[1] or 0.0)
    )

    return clients.select(
        "client_key", "actual", *_mean_and_median(F.slice("past", 1, 4))
    ).select("client_key", "actual", _forecast(*best_params).alias("forecast"))


def _mean_and_median(quarters: Column) -> list[Column]:
    annual_total = sum(get(quarters, i) for i in range(4))
    return [
        (annual_total / 4).alias("mean"),
        ((annual_total - array_min(quarters) - array_max(quarters)) / 2).alias(
            "median"
        ),
    ]


def _forecast(median_weight: float, scale_factor: float) -> Column:
    return col("mean") * ((1 - median_weight) * scale_factor) + col("median") * (
        median_weight * scale_factor
    )
