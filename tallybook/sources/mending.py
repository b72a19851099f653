"""Repair rejected CSV records that have exactly one valid interpretation.

Each rejected record is exploded into every candidate split that fits its header. Each candidate's values are
normalized and validated with the loaders' rules, and the record is repaired if exactly one interpretation remains.
Values are never guessed: a record with a missing field, an extra value or a nonexistent date stays rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallybook.functions import csv
from tallybook.functions.notation import plain_amount
from tallybook.functions.text import is_full_match
from tallybook.operators.relational import lookup_join, filter_not_null, with_computed
from tallybook.session import staged
from tallybook.sources.csv_files import read_records
from tallybook.sources.inbox import Inbox
from tallybook.sources.layouts import LAYOUTS

MENDED = "mended"
SUPERSEDED = "superseded"
AMBIGUOUS = "ambiguous"
UNMENDABLE = "unmendable"

# Upsert key for each file kind. Client history is append-only, so it has none.
_UPSERT_KEYS = {"invoices": "invoice_no", "clients": "client_key", "time": "entry_id"}

_DELIVERY_ORDER = ["received_at", "file_name", "record_no"]


def mend_records(inbox: Inbox, kind: str) -> DataFrame:
    """Try to repair each rejected record of this kind, returning its `problem`, raw `record` text and `verdict`.

    A record with one valid interpretation is `mended`, with its `values` in layout order and the `fixes` applied.
    It is `superseded` instead if a valid or repaired record with the same key arrived later, since merging it would
    overwrite newer data. It is `unmendable` if it has no valid interpretation. It is `ambiguous` if it has several, or
    if the only one treats a comma between digits as part of a text value when it could also be a field separator.
    """
    is_rejected = isnotnull("problem")
    raw_columns = (
        when(is_rejected, col(name)).alias(name)
        for name in ("record", "header", "separator")
    )
    input_records = read_records(inbox, kind, col("header"), col("separator"))
    records = staged(
        input_records.select(
            *_DELIVERY_ORDER, _upsert_key(kind), "problem", *raw_columns
        )
    )
    rejected = records.filter(is_rejected).drop("key")

    candidates = _parse_valid_candidates(
        _generate_candidate_splits(rejected, kind), kind
    ).groupBy(*_DELIVERY_ORDER)
    min_candidate = F.min("reading")
    max_candidate = F.max("reading")
    unique_candidate = when(
        (min_candidate["values"] == max_candidate["values"])
        & ~min_candidate["is_guess"],
        min_candidate,
    ).alias("only")
    repairs = staged(
        candidates.agg(unique_candidate).select(
            *_DELIVERY_ORDER, isnull("only").alias("is_ambiguous"), "only.*"
        )
    )

    keyed_repairs = filter_not_null(repairs, "key").select("key", *_DELIVERY_ORDER)
    versions = lookup_join(
        records.select(*keyed_repairs.columns),
        keyed_repairs.select("key").distinct(),
        "key",
        "left_semi",
    ).union(keyed_repairs)
    latest_by_key = versions.groupBy("key").agg(
        F.max(struct(*_DELIVERY_ORDER)).alias("last")
    )
    verdict = (
        when(isnull("is_ambiguous"), UNMENDABLE)
        .when(col("is_ambiguous"), AMBIGUOUS)
        .when(struct(*_DELIVERY_ORDER) < col("last"), SUPERSEDED)
        .otherwise(MENDED)
    )
    return rejected.join(
        lookup_join(repairs, latest_by_key, "key"), _DELIVERY_ORDER, "left"
    ).select(
        "file_name",
        "record_no",
        "problem",
        verdict.alias("verdict"),
        "fixes",
        "record",
        "values",
    )


def _generate_candidate_splits(rejected: DataFrame, kind: str) -> DataFrame:
    """Generate each candidate split of a record into field `texts` matching its header, with the `fix` it assumes.

    Extra commas must either be trailing or all belong to one value, which is tried at each position (`place`).
    For files with a different separator, the same rules apply to that separator.
    """
    fields = col("fields")
    column_count = size("header")
    position = col("place")
    extra_count = col("surplus")
    problem = col("problem")
    merged_field = col("joined")
    is_original_split = col("place") == 0
    parseable = rejected.filter(~problem.isin("header", "encoding", "blank"))
    separator = col("separator")
    positions = sequence(
        lit(0),
        when(problem.isin("field_count", "stray_quote"), column_count).otherwise(0),
    )
    candidates = (
        with_computed(
            parseable,
            fields=csv.fields(csv.swap_separator_with_comma(col("record"), separator)),
        )
        .select(
            *_DELIVERY_ORDER,
            "problem",
            "header",
            separator,
            "fields",
            (size(fields) - column_count).alias("surplus"),
        )
        .filter(extra_count >= 0)
        .withColumn("place", explode(positions))
    )
    candidates = with_computed(
        candidates,
        joined=when(
            ~is_original_split,
            array_join(F.slice(fields, position, extra_count + 1), ","),
        ),
    )

    with_closing_quote = concat(merged_field, lit('"'))
    has_empty_tail = forall(
        F.slice(fields, column_count + 1, extra_count),
        lambda field: isnull(csv.field_value(field)),
    )
    fix = (
        when(
            problem == "stray_quote",
            when(is_full_match(with_closing_quote, '(?:"[^"]*+")++'), "stray_quote"),
        )
        .when(
            is_original_split,
            when((extra_count > 0) & has_empty_tail, "trailing_commas"),
        )
        .when(_has_literal_commas(merged_field), "unquoted_comma")
    )
    repaired_field = array(
        when(problem == "stray_quote", with_closing_quote).otherwise(merged_field)
    )
    regrouped = concat(
        F.slice(fields, 1, position - 1),
        repaired_field,
        F.slice(fields, position + extra_count + 1, column_count),
    )
    candidate_fields = when(
        is_original_split, F.slice(fields, 1, column_count)
    ).otherwise(regrouped)
    viable_candidates = with_computed(candidates, fix=fix, cut=candidate_fields).filter(
        isnotnull("fix") | is_original_split & (extra_count == 0)
    )
    is_amount = get("header", position - 1).isin(
        [c.header for c in LAYOUTS[kind] if c.tidy is plain_amount]
    )
    is_guess = (
        col("fix").eqNullSafe("unquoted_comma")
        & merged_field.rlike(",(?! )")
        & ~is_amount.eqNullSafe(True)
    )
    field_texts = transform(
        "cut",
        lambda field: csv.swap_separator_with_comma(csv.field_value(field), separator),
    )
    return viable_candidates.filter(~exists("cut", csv.ends_in_quotes)).select(
        *_DELIVERY_ORDER,
        "header",
        "fix",
        is_guess.alias("is_guess"),
        field_texts.alias("texts"),
    )


def _has_literal_commas(text: Column) -> Column:
    """Check that the text is unquoted and each comma is punctuation or precedes one or two decimal places."""
    remainder = regexp_replace(
        replace(text, lit(", "), lit(" ")), r"[0-9],(?:[0-9]{1,2}|-)(?:[^0-9,]|\z)", ""
    )
    return ~text.startswith('"') & ~remainder.contains(",")


def _parse_valid_candidates(candidates: DataFrame, kind: str) -> DataFrame:
    """Return a parsed `reading` struct for each candidate whose values are all valid after normalization."""
    layout = LAYOUTS[kind]
    column_indexes = {
        c.name: (array_position("header", c.header) - 1).cast("int") for c in layout
    }
    df = with_computed(
        candidates,
        **{f"{c.name}_written": get("texts", column_indexes[c.name]) for c in layout},
    )
    df = with_computed(
        df, **{f"{c.name}_text": c.tidy(col(f"{c.name}_written")) for c in layout}
    )
    df = with_computed(df, **{c.name: c.parse(col(f"{c.name}_text")) for c in layout})
    for column in layout:
        is_blank = coalesce(f"{column.name}_text", lit("")) == ""
        df = df.filter(isnotnull(column.name) | is_blank & (not column.required))

    changed_columns = (
        when(col(f"{c.name}_text") != col(f"{c.name}_written"), c.name) for c in layout
    )
    values = array(*(col(c.name).cast("string") for c in layout))
    parsed_candidate = struct(
        values.alias("values"),
        "is_guess",
        concat_ws(",", "fix", *changed_columns).alias("fixes"),
        _upsert_key(kind),
    )
    return df.select(*_DELIVERY_ORDER, parsed_candidate.alias("reading"))


def _upsert_key(kind: str) -> Column:
    return (
        (col(_UPSERT_KEYS[kind]) if kind in _UPSERT_KEYS else lit(None))
        .cast("string")
        .alias("key")
    )
