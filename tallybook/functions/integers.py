"""Spark SQL integer operations that the Python API lacks or does not support with column arguments."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals using exact arithmetic, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
