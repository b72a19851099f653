"""Skew-resistant joins and row selection helpers."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
)

from tallybook.session import get_parallelism, staged

# A hot key's join output is split into cells of at least CELL_ROWS rows, with at most CELLS_PER_TASK cells per task.
CELL_ROWS = 256
CELLS_PER_TASK = 16
MAX_CELLS = 1 << 16


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the file scan."""
    return df.filter(reduce(operator.and_, map(isnotnull, columns)))


def lookup_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left`, which may have hot keys, to `right` using null-safe equality.

    Spark broadcasts `right` if it is small enough and otherwise splits the skewed partitions of `left`.
    Splitting requires both sides to come directly from a shuffle, but an aggregated `right` would normally
    reuse the partitioning of its aggregation. Null-safe keys are hashed differently from grouping keys, so
    each side gets its own shuffle, unless it is itself the result of a `lookup_join` on the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Run a `lookup_join` against a table with duplicate keys, returning one row per match.

    Duplicate keys produce a large output from a small input, which Spark does not recognise as skew. Both sides
    are therefore counted first, and each hot key's output is split into a grid: each side is salted along its
    own axis and replicated along the other.
    """
    tagged_keys = left.select(key, lit(True).alias("is_row")).union(
        right.select(key, lit(False))
    )
    counts = count_if("is_row").alias("row_count"), count_if(~col("is_row")).alias(
        "copies"
    )
    return _salted_join(
        left, right, key, row_id_col, tagged_keys.groupBy(key).agg(*counts)
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, row_id_col: str, key_counts: DataFrame
) -> DataFrame:
    """Left join with hot keys salted. `key_counts` holds each key's `row_count` in `left` and `copies` in `right`."""
    left_salt_counts, right_salt_counts = _compute_salt_counts(key_counts)
    if not left_salt_counts:
        return lookup_join(left, right, key)

    right, hash_cols, salt_cols = (
        right.withColumn("_matched", lit(True)),
        right.columns,
        [],
    )
    if max(left_salt_counts.values()) > 1:
        left, right = _salt_and_replicate(
            left,
            [row_id_col],
            right,
            "_down",
            _salt_count_for_key(key, left_salt_counts),
        )
        salt_cols.append("_down")
    if max(right_salt_counts.values()) > 1:
        right, left = _salt_and_replicate(
            right,
            hash_cols,
            left,
            "_across",
            _salt_count_for_key(key, right_salt_counts),
        )
        salt_cols.append("_across")
    # A key salted on the right side always has matches, so an empty cell must not produce an unmatched row.
    is_valid = col("_matched") | (_salt_count_for_key(key, right_salt_counts) == 1)
    return (
        lookup_join(left, right, [key, *salt_cols])
        .filter(is_valid)
        .drop(*salt_cols, "_matched")
    )


def _salt_and_replicate(
    df: DataFrame,
    hash_cols: Sequence[str],
    other: DataFrame,
    salt_col: str,
    salt_count: Column,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `df` one salt value, and replicate each row of `other` across all of its key's salts."""
    salted = df.withColumn(salt_col, pmod(F.hash(*hash_cols), salt_count))
    return salted, other.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1)))


def _compute_salt_counts(
    key_counts: DataFrame,
) -> tuple[dict[object, int], dict[object, int]]:
    """Return the left and right salt counts for each hot key, as powers of two.

    At most `max_cells` keys can each exceed 1 / `max_cells` of the output, so no more than that are collected.
    """
    max_cells = min(
        CELLS_PER_TASK * get_parallelism(key_counts.sparkSession), MAX_CELLS
    )
    join_size = col("row_count").cast("double") * col("copies")
    hot_keys = (
        key_counts.filter((col("copies") > 1) & (join_size >= 2 * CELL_ROWS))
        .orderBy(join_size.desc())
        .limit(max_cells)
    )
    left_salt_counts, right_salt_counts = {}, {}
    for value, left_count, right_count in hot_keys.collect():
        salt_bits = int(math.log2(min(left_count * right_count / CELL_ROWS, max_cells)))
        # Square cells minimise row replication.
        left_bits = min(
            max(round((salt_bits + math.log2(left_count / right_count)) / 2), 0),
            salt_bits,
        )
        left_salt_counts[value], right_salt_counts[value] = 1 << left_bits, 1 << (
            salt_bits - left_bits
        )
    return left_salt_counts, right_salt_counts


def _salt_count_for_key(key: str, salt_counts: Mapping[object, int]) -> Column:
    """Look up each row's salt count, defaulting to 1. `isin` uses a hash set, whereas a map needs a linear scan."""
    cases = (
        when(
            col(key).isin(
                [
                    value
                    for value in salt_counts
                    if salt_counts[value] == count and value is not None
                ]
            ),
            count,
        )
        for count in sorted(set(salt_counts.values()) - {1})
    )
    return coalesce(when(isnull(key), salt_counts.get(None, 1)), *cases, lit(1))


def split_into_runs(df: DataFrame, count_col: str) -> DataFrame:
    """Split each row's replication count (1 if null) into numbered runs of at most `CELL_ROWS` for `explode_runs`.

    Shuffling on `run` between the two steps distributes even a single row's copies across the cluster.
    """
    count = coalesce(count_col, lit(1))
    runs = df.withColumn("run", explode(sequence(lit(0), count - 1, lit(CELL_ROWS))))
    return runs.withColumn(count_col, least(count - col("run"), lit(CELL_ROWS)))


def explode_runs(runs: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row from `split_into_runs` by its `count_col` value, preserving order."""
    return runs.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col, "run"
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Perform a null-safe full outer join.

    Spark cannot broadcast a full outer join or split its skewed partitions, so this unions a fan-out join with
    the unmatched rows of `right`. The per-key counts of `left` are computed once and staged with `right`: they
    determine the salt counts and are null for unmatched rows. Staging also tells Spark whether `right` is small.
    """
    row_count = col("_row_count")
    counted = staged(
        lookup_join(right, left.groupBy(key).agg(F.count("*").alias("_row_count")), key)
    )
    matched = counted.filter(row_count.isNotNull())
    unmatched = counted.filter(row_count.isNull())
    key_counts = matched.groupBy(key).agg(
        F.max(row_count).alias("row_count"), F.count("*").alias("copies")
    )
    joined = _salted_join(left, matched.drop("_row_count"), key, row_id_col, key_counts)
    return joined.unionByName(unmatched.drop("_row_count"), allowMissingColumns=True)


def flag_matches(
    left: DataFrame, right: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key exists in `right`. Duplicate keys do not fan out."""
    keys = right.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(left, keys, key).withColumn(flag_col, col(flag_col).isNotNull())


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row count as `copies`."""
    return df.groupBy(key).agg(F.count("*").alias("copies")).filter(col("copies") > 1)


def get_first_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return `columns` from each key's first row, plus any `aggregates`. Hot keys are reduced before the shuffle."""
    first = F.min(struct(*dict.fromkeys((*order, *columns)))).alias("first")
    grouped = df.groupBy(key).agg(
        first, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(key, *(f"first.{name}" for name in columns), *aggregates)


def cross_join_single_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of `single_row_df` to every row. The job fails unless `single_row_df` has exactly one row."""
    empty_error = raise_error(
        lit(
            f"Expected one row with {', '.join(single_row_df.columns)}, but there is none"
        )
    )
    values = coalesce(
        single_row_df.select(struct(*single_row_df.columns)).scalar(), empty_error
    )
    return df.withColumn("_single", values).select(*df.columns, "_single.*")


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark inlines a regular column's expression into every filter that references it. Wrapping the columns
    in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def count_table_rows(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per table with its name in `label_col` and its `row_count`."""
    counts = (
        df.agg(lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
