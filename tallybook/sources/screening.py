"""Separate valid rows from rejected ones. Every reader adds `problem` (null if valid) and the raw `record` text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)


def require_value(df: DataFrame, column: str) -> DataFrame:
    """Set `problem` to `missing_<column>` on otherwise valid rows where the column is null."""
    return df.withColumn(
        "problem", coalesce("problem", when(col(column).isNull(), f"missing_{column}"))
    )


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no `problem`."""
    return df.filter(col("problem").isNull()).drop("problem", "record")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the source location, `problem` and raw text of each invalid row."""
    return df.filter(col("problem").isNotNull()).select(
        *_get_location_columns(df), "problem", "record"
    )


def validate_or_fail(df: DataFrame) -> DataFrame:
    """Like `get_valid_rows`, but fail the job on an invalid row and report its source location."""
    error = raise_error(
        concat(
            concat_ws(", record ", *_get_location_columns(df)), lit(": bad "), "problem"
        )
    )
    return df.filter(when(col("problem").isNull(), True).otherwise(error)).drop(
        "problem", "record"
    )


def _get_location_columns(df: DataFrame) -> list[str]:
    return [name for name in ("file_name", "record_no") if name in df.columns]
