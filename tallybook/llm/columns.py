"""Column expressions shared by several corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Join key for matching results back to their source rows, even if two texts share a `doc_id`.
ROW_KEY = ["doc_id", "text_id"]

_SUM_BLOCK = 256


def text_or_empty() -> Column:
    """Return the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, computed from `doc_id` and `text`."""
    return [col("doc_id"), xxhash64("text").alias("text_id")]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Return an array's cumulative sums. Appending copies the array, so long arrays are summed in blocks."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SUM_BLOCK))
        return transform(block_starts, lambda start: F.slice(values, start, _SUM_BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(zero, block_totals), 1, size(blocks))
        sums = zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(prefix_sums(offset, block), 2, _SUM_BLOCK),
        )
        return flatten(sums)

    return let(let(numbers, split_into_blocks), accumulate_blocks)
