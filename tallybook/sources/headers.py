"""Validation of each CSV file's header against the expected columns for its kind.

Loading ignores unknown columns and reads missing ones as null. A header typo, such as `Castka` for
`částka`, therefore nulls out an entire column without rejecting any record.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_prepend,
    col,
    collect_list,
    count,
    exists,
    get,
    inline,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from tallybook.functions import csv
from tallybook.operators.relational import with_computed
from tallybook.sources.inbox import Inbox
from tallybook.sources.layouts import LAYOUTS

READ = "read"
REPEATED = "repeated"
IGNORED = "ignored"
ABSENT = "absent"

# Czech accented letters and their ASCII equivalents.
_ACCENTED = "áčďéěíňóřšťúůýž"
_UNACCENTED = "acdeeinorstuuyz"

# Allow one edit per this many characters. Shorter names allow none; otherwise `id` would match `ič`.
_CHARS_PER_EDIT = 5


def column_account(inbox: Inbox, kind: str) -> DataFrame:
    """Report every actual or expected column of each file of this kind, with its 1-based `position` and `status`.

    The status is `read`, `repeated` (an earlier column with the same name is read instead), `ignored` (unknown or
    empty name) or `absent`. For an ignored column, `probably` suggests the absent column that differs only by case,
    accents, non-letter characters or a typo. `records` counts the records whose field count matches the header, and
    `filled_values` counts those with a non-empty value in this column. Files with no matching records are omitted.
    """
    expected = [column.header for column in LAYOUTS[kind]]
    name = col("column_name")
    position = col("position")
    file_window = Window.partitionBy("file_name")
    known = collect_list(when(name.isin(expected), struct(name, position))).over(
        file_window
    )
    column_stats = _aggregate_non_empty_values(inbox, kind).withColumn("known", known)
    column_stats = column_stats.withColumn(
        "absent", array_except(lit(expected), "known.column_name")
    )

    is_duplicate = exists(
        "known",
        lambda other: (other["column_name"] == name) & (other["position"] < position),
    )
    status = (
        when(is_duplicate, REPEATED).when(name.isin(expected), READ).otherwise(IGNORED)
    )
    suggestion = when(
        ~name.isin(expected),
        get(F.filter("absent", lambda candidate: _is_fuzzy_match(name, candidate)), 0),
    )
    column_entry = _literal_struct(
        name, position, status, col("filled_values"), suggestion
    )
    absent_entries = transform(
        "absent",
        lambda absent_name: _literal_struct(absent_name, None, ABSENT, 0, None),
    )
    entries = when(
        position == 1, array_prepend(absent_entries, column_entry)
    ).otherwise(array(column_entry))
    return column_stats.select(
        lit(kind).alias("file_kind"), "file_name", "records", inline(entries)
    )


def _aggregate_non_empty_values(inbox: Inbox, kind: str) -> DataFrame:
    """Count records and non-empty values per file and column. Partial aggregation keeps the shuffle small."""
    fields = csv.fields(csv.swap_separator_with_comma(col("record"), col("separator")))
    return (
        with_computed(inbox.csv_records(kind), fields=when(isnull("flaw"), fields))
        .filter(size("fields") == size("header"))
        .select("file_name", "header", posexplode("fields").alias("place", "field"))
        .groupBy(
            "file_name",
            (col("place") + 1).alias("position"),
            get("header", "place").alias("column_name"),
        )
        .agg(
            count("*").alias("records"),
            count(csv.field_value(col("field"))).alias("filled_values"),
        )
    )


def _literal_struct(*values: Column | str | int | None) -> Column:
    schema = "struct<column_name: string, position: int, status: string, filled_values: bigint, probably: string>"
    return struct(*map(lit, values)).cast(schema)


def _is_fuzzy_match(name: Column, expected_name: Column) -> Column:
    def normalize(text: Column) -> Column:
        return regexp_replace(
            translate(lower(text), _ACCENTED, _UNACCENTED), "[^a-z]", ""
        )

    return levenshtein(
        normalize(name), normalize(expected_name)
    ) * _CHARS_PER_EDIT <= length(expected_name)
