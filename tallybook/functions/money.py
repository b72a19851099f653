"""Exact arithmetic on monetary amounts. Amounts are always decimals and are truncated only once, after summing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallybook.schemas import TOTAL_TYPE


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(amount))


def total_if(condition: Column, amount: str = "amount") -> Column:
    """Compute the `total` aggregate over rows that match the condition."""
    return total(when(condition, col(amount)))


def truncate_to_crowns(amount: Column) -> Column:
    """Truncate the amount toward zero to whole crowns."""
    return amount.cast("long")
