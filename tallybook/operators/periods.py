"""Regular time series. Each has one row per period, so its size depends on the date range, not the data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

MONTH, QUARTER, YEAR = 1, 3, 12


def fill_periods(
    totals: DataFrame, months: int = MONTH, group: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing periods between the first and last `period_end`.

    Each row is exploded to cover the gap after it, so `totals` is computed once and no join is needed.
    """
    next_period_end = lead("period_end").over(
        Window.partitionBy(*group).orderBy("period_end")
    )
    span = coalesce(
        months_between(next_period_end, "period_end").cast("int"), lit(months)
    )
    metric_fields = [
        field for field in totals.schema if field.name not in (*group, "period_end")
    ]
    return (
        totals.withColumn("span", span)
        .withColumn(
            "offset", explode(sequence(lit(0), col("span") - months, lit(months)))
        )
        .select(
            *group,
            last_day(add_months("period_end", "offset")).alias("period_end"),
            *(
                when(col("offset") == 0, col(field.name))
                .otherwise(0)
                .cast(field.dataType)
                .alias(field.name)
                for field in metric_fields
            ),
        )
    )


def get_latest_periods(series: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` periods in chronological order."""
    return series.orderBy(desc("period_end")).limit(count).orderBy("period_end")
