"""Number the lines and CSV records of files that Spark reads in parallel splits.

Each split is aggregated independently. A window over those aggregates, one row per split, computes the offset and
state carried over from earlier splits, so no file has to be processed by a single task.

The input is a text scan with `uri`, `received_at`, `split`, a `position` that increases within a split, and `value`.
`file_filter` selects files by their `uri` and their first non-empty line (`first_line`).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    is_valid_utf8,
    isnotnull,
    isnull,
    last,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from tallybook.functions import csv
from tallybook.session import staged

# Default record size limit, as a record is a single value in one task. A quote closing beyond it is treated as stray.
MAX_RECORD_BYTES = 64 << 20

_SPLIT = ["uri", "received_at", "split"]
_RECORD = ["uri", "received_at", "record_no"]


def add_line_numbers(text: DataFrame, file_filter: Column) -> DataFrame:
    """Return each `line` with its 1-based `line_no`."""
    lines = _to_lines(text)
    split_stats = lines.groupBy(*_SPLIT).agg(count("*").alias("count"), _first_line())
    offsets = _filter_files(split_stats, file_filter).select(
        *_SPLIT, _exclusive_prefix_sum(col("count"), _file_window()).alias("offset")
    )
    return lines.join(offsets, _SPLIT).withColumn(
        "line_no", col("offset") + row_number().over(_split_window())
    )


def get_first_lines(text: DataFrame) -> DataFrame:
    """Return the first non-empty line of each `uri` as `first_line`, or null. Shuffles only one line per split."""
    split_stats = _to_lines(text).groupBy(*_SPLIT).agg(_first_line())
    first_line = min_by("first_line", when(isnotnull("first_line"), col("split")))
    return split_stats.groupBy("uri").agg(first_line.alias("first_line"))


def count_non_empty_lines(text: DataFrame, file_filter: Column) -> DataFrame:
    """Return the count of non-empty `lines` for each `uri`."""
    split_stats = (
        _to_lines(text)
        .groupBy(*_SPLIT)
        .agg(count_if(_is_non_empty()).alias("lines"), _first_line())
    )
    return (
        _filter_files(split_stats, file_filter)
        .groupBy("uri")
        .agg(F.sum("lines").alias("lines"))
    )


def csv_records(
    text: DataFrame, file_filter: Column, max_record_bytes: int
) -> DataFrame:
    """Return each `record` with its 0-based `record_no` and its `stray_quote` and `bad_bytes` flags.

    Every non-empty line belongs to exactly one record, regardless of split boundaries and the size limit.
    Only multiline records are regrouped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    lines = staged(_assign_lines_to_records(text, file_filter, max_record_bytes))
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))["line"]
    multiline_records = (
        lines.filter("spans")
        .groupBy(*_RECORD, "stray_quote")
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    records = multiline_records.union(
        lines.filter(~col("spans")).select(*multiline_records.columns)
    )
    record = _strip_carriage_return(make_valid_utf8("line"))
    has_bad_bytes = ~is_valid_utf8("line")
    return records.select(
        *_RECORD,
        record.alias("record"),
        "stray_quote",
        has_bad_bytes.alias("bad_bytes"),
    )


def _assign_lines_to_records(
    text: DataFrame, file_filter: Column, max_record_bytes: int
) -> DataFrame:
    """Assign each line a `record_no`, a multiline flag (`spans`) and a `stray_quote` flag.

    Two kinds of state cross a split boundary. Whether an open quoted field is properly closed propagates backward,
    to identify stray quotes. Whether the next split begins inside quotes propagates forward, so each split is
    aggregated for both cases. Files are read once, and both aggregations shuffle a few flags per line but no text.
    """
    line = col("line")
    is_non_empty = col("is_filled")
    line_metadata = {
        "opens": csv.ends_in_quotes(line),
        "closes": csv.closes_record(line),
        "bytes": octet_length(line) + 1,
    }
    lines = staged(
        _to_lines(text).withColumns(line_metadata | {"is_filled": _is_non_empty()})
    )
    selected_splits = _filter_files(
        lines.groupBy(*_SPLIT).agg(_first_line()), file_filter
    )
    later_stops = _find_stops_in_later_splits(lines).join(
        selected_splits, _SPLIT, "left_semi"
    )

    split_stats = (
        _with_line_quote_states(lines.join(later_stops, _SPLIT), max_record_bytes)
        .groupBy(*_SPLIT, "later_stop")
        .agg(
            *(
                max_by(_ends_in_quotes(lit(state)), "position").alias(
                    f"ends_open_{state}"
                )
                for state in (0, 1)
            ),
            *(
                count_if(is_non_empty & ~_begins_in_quotes(lit(state))).alias(
                    f"starts_{state}"
                )
                for state in (0, 1)
            ),
        )
    )
    begins_in_quotes = _begins_in_quotes(lit(0))
    records_started = when(begins_in_quotes, col("starts_1")).otherwise(col("starts_0"))
    split_states = _with_cumulative_quote_state(split_stats, _file_window()).select(
        *_SPLIT,
        "later_stop",
        begins_in_quotes.cast("int").alias("entry"),
        _exclusive_prefix_sum(records_started, _file_window()).alias("offset"),
    )

    starts_record = col("starts")
    is_multiline = ~col("starts") | col("ends_open_0")
    return (
        _with_line_quote_states(lines.join(split_states, _SPLIT), max_record_bytes)
        .withColumn("starts", ~_begins_in_quotes(col("entry")))
        .filter(~starts_record | is_non_empty)
        .withColumn(
            "record_no",
            col("offset")
            + _exclusive_prefix_sum(starts_record, _split_window())
            - (~starts_record).cast("int"),
        )
        .withColumns(
            {"spans": is_multiline, "stray_quote": col("opens") & ~is_multiline}
        )
        .select(*_RECORD, "split", "position", "line", "spans", "stray_quote")
    )


def _with_quote_stops(lines: DataFrame) -> DataFrame:
    """Add each line's `end` byte offset in its split, and a `stop` on lines that close or invalidate an open quote."""
    with_offsets = lines.withColumn(
        "end", _exclusive_prefix_sum(col("bytes"), _split_window()) + col("bytes")
    )
    return with_offsets.withColumn(
        "stop", when(isnotnull("closes"), struct("end", "closes"))
    )


def _find_stops_in_later_splits(lines: DataFrame) -> DataFrame:
    """For each split, find the first stop in the file's later splits, with `end` relative to this split's start."""

    def shift_stop(stop: Column, offset: Column) -> Column:
        return stop.withField("end", stop["end"] + offset)

    split_stats = (
        _with_quote_stops(lines)
        .groupBy(*_SPLIT)
        .agg(F.max("end").alias("size"), F.min("stop").alias("stop"))
    )
    return (
        split_stats.withColumn(
            "start", _exclusive_prefix_sum(col("size"), _file_window())
        )
        .withColumn("stop", shift_stop(col("stop"), col("start")))
        .withColumn("stop", _next_stop(_file_window()))
        .select(*_SPLIT, shift_stop(col("stop"), -col("start")).alias("later_stop"))
    )


def _with_line_quote_states(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Add the per-line state columns used by `_begins_in_quotes`.

    A quote opens a field only if the next stop closes it properly within `max_record_bytes`.
    """
    stop = col("next_stop")
    is_closed = stop["closes"] & (
        stop["end"] - col("end") + col("bytes") <= max_record_bytes
    )
    end_states = {
        "ends_open_0": col("opens") & coalesce(is_closed, lit(False)),
        "ends_open_1": isnull("closes"),
    }
    with_next_stop = _with_quote_stops(lines).withColumn(
        "next_stop", coalesce(_next_stop(_split_window()), "later_stop")
    )
    return _with_cumulative_quote_state(
        with_next_stop.withColumns(end_states), _split_window()
    )


def _next_stop(window: WindowSpec) -> Column:
    return expr("lead(stop) IGNORE NULLS").over(window)


def _with_cumulative_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative state columns used by `_begins_in_quotes`.

    Each step (a line or a split) provides its end state for starting outside (0) and inside (1) quotes.
    A step preserves the state, toggles it, or resets it to a fixed value. The state before a step is therefore
    the value from the last reset, inverted once for each toggle since.
    """
    from_outside = col("ends_open_0")
    from_inside = col("ends_open_1")
    reset_state = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    return steps.withColumn(
        "flips", _exclusive_prefix_sum(from_outside & ~from_inside, window)
    ).withColumn(
        "settled",
        last(reset_state, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def _begins_in_quotes(initial_state: Column) -> Column:
    """Check whether a step begins inside quotes, given that its window starts inside (1) or outside (0) quotes."""
    return (coalesce("settled", initial_state) + col("flips")) % 2 == 1


def _ends_in_quotes(initial_state: Column) -> Column:
    return when(_begins_in_quotes(initial_state), col("ends_open_1")).otherwise(
        col("ends_open_0")
    )


def _to_lines(text: DataFrame) -> DataFrame:
    return text.withColumnRenamed("value", "line")


def _is_non_empty() -> Column:
    return ~col("line").isin("", "\r")


def _strip_carriage_return(line: Column) -> Column:
    """Strip a trailing CR bytewise, since a code page letter followed by CR could be read as one UTF-8 character."""
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def _first_line() -> Column:
    return _strip_carriage_return(
        min_by("line", when(_is_non_empty(), col("position")))
    ).alias("first_line")


def _filter_files(sums: DataFrame, file_filter: Column) -> DataFrame:
    whole_file_window = _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sums.withColumn(
        "first_line", first("first_line", ignorenulls=True).over(whole_file_window)
    ).filter(file_filter)


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value.cast("long")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT).orderBy("position")


def _file_window() -> WindowSpec:
    return Window.partitionBy("uri").orderBy("split")
