"""Validation, line count reconciliation and yearly export of the bookkeeper's CSV tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    when,
    year,
)
from pyspark.sql.types import StructField, StructType

from tallybook.functions import csv
from tallybook.operators.relational import with_computed
from tallybook.schemas import TABLE_SCHEMAS
from tallybook.sources.inbox import Inbox
from tallybook.sources.layouts import LAYOUTS, CsvColumn

# A multiline CSV file is not splittable and is read by a single task, so cap the size of exported files.
RECORDS_PER_FILE = 250_000

# RFC 4180. Spark's defaults would escape with backslashes and trim the values.
_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_records(inbox: Inbox, kind: str, *extra_columns: Column) -> DataFrame:
    """Parse all records of a file kind into typed columns, matched by header name, plus a `problem` column.

    `problem` is an error detected by the inbox, `field_count` or the name of the first malformed column. Invalid
    records have all values set to null. Empty and missing fields are null, which is valid unless the column is
    required. `extra_columns` may reference the columns of `Inbox.csv_records`.

    Spreadsheets export unused rows as separators only; these get the problem `blank`.
    """
    layout = LAYOUTS[kind]
    fields = col("fields")
    header = col("header")
    separator = col("separator")
    field_indexes = {
        c.name: (array_position(header, c.header) - 1).cast("int") for c in layout
    }
    records = (
        with_computed(
            inbox.csv_records(kind),
            fields=csv.fields(csv.swap_separator_with_comma(col("record"), separator)),
        )
        .withColumns(
            {f"{c.name}_text": get(fields, field_indexes[c.name]) for c in layout}
        )
        .withColumns(
            {f"{c.name}_text": csv.field_value(col(f"{c.name}_text")) for c in layout}
        )
    )
    if inbox.spreadsheets:
        records = _normalize_formats(records, layout)
    records = with_computed(
        records, **{c.name: c.parse(col(f"{c.name}_text")) for c in layout}
    )

    malformed = (
        when(isnull(c.name) & (isnotnull(f"{c.name}_text") | c.required), c.name)
        for c in layout
    )
    problem = coalesce(
        "flaw", when(size(fields) != size(header), "field_count"), *malformed
    )
    return records.withColumn("problem", problem).select(
        "file_name",
        "record_no",
        *(when(col("problem").isNull(), col(c.name)).alias(c.name) for c in layout),
        "problem",
        "received_at",
        "record",
        *extra_columns,
    )


def _normalize_formats(records: DataFrame, layout: tuple[CsvColumn, ...]) -> DataFrame:
    raw_columns = {
        f"{c.name}_written": csv.swap_separator_with_comma(
            col(f"{c.name}_text"), col("separator")
        )
        for c in layout
    }
    normalized_columns = {
        f"{c.name}_tidied": c.tidy(col(f"{c.name}_written")) for c in layout
    }
    text_columns = {
        f"{c.name}_text": nullif(f"{c.name}_tidied", lit("")) for c in layout
    }
    error = coalesce("flaw", when(array_join("fields", "") == "", "blank"))
    return with_computed(
        with_computed(records, **raw_columns), **normalized_columns
    ).withColumns(text_columns | {"flaw": error})


def line_account(inbox: Inbox, kind: str) -> DataFrame:
    """Reconcile the line counts of each file of this kind. Header-only files are omitted.

    `lines` counts non-empty lines independently of parsing. Each belongs to the header, an accepted record or a
    rejected record, so `unaccounted_lines` is 0. Two stray quotes can form a valid quoted value that hides entire
    records, so `record_like_lines` counts the lines inside quotes whose field count matches the header.
    """
    record = col("record")
    header = col("header")
    problem = col("problem")

    def is_record_like(line: Column, index: Column) -> Column:
        fields = csv.fields(csv.swap_separator_with_comma(line, col("separator")))
        return (index > 0) & (size(header) > 1) & (size(fields) == size(header))

    lines = when(record.contains("\n"), csv.split_non_empty_lines(record)).otherwise(
        array(record)
    )
    quoted_header = concat(lit('"'), array_join(header, '","', ""), lit('"'))
    records = read_records(
        inbox,
        kind,
        size(lines).alias("own_lines"),
        size(F.filter(lines, is_record_like)).alias("record_like_lines"),
        size(csv.split_non_empty_lines(quoted_header)).alias("header_lines"),
    )
    metrics = {
        "accepted_records": count_if(problem.isNull()),
        "accepted_lines": F.sum(when(problem.isNull(), col("own_lines"))),
        "rejected_records": count(problem),
        "rejected_lines": F.sum(when(problem.isNotNull(), col("own_lines"))),
        "stray_quotes": count_if(problem == "stray_quote"),
        "record_like_lines": F.sum("record_like_lines"),
    }
    file_metrics = records.groupBy("file_name", "header_lines").agg(
        *(metrics[name].alias(name) for name in metrics)
    )
    accounted_lines = (
        coalesce("header_lines", lit(1)) + col("accepted_lines") + col("rejected_lines")
    )
    return (
        inbox.line_counts(kind)
        .filter(col("lines") > 1)
        .join(file_metrics, "file_name", "left")
        .fillna(0, list(metrics))
        .withColumns(
            {
                "file_kind": lit(kind),
                "unaccounted_lines": col("lines") - accounted_lines,
            }
        )
        .select("file_kind", "file_name", "lines", *metrics, "unaccounted_lines")
    )


def write_records(records: DataFrame, folder: str) -> None:
    """Write each record's `values` as CSV with the header of its `file_kind`, so `folder` can be used as an inbox."""
    for kind, layout in LAYOUTS.items():
        columns = (
            get("values", index).alias(column.header)
            for index, column in enumerate(layout)
        )
        df = records.filter(col("file_kind") == kind).select(*columns)
        df.write.options(**_EXPORT_DIALECT).csv(folder, mode="append", quoteAll=True)


def write_yearly_books(invoices: DataFrame, folder: str) -> None:
    """Write the invoices as CSV, partitioned by issue year into `book=<year>` and `book=undated`."""
    book = coalesce(year("issued_on").cast("string"), lit("undated"))
    df = invoices.select(
        *(col(c.name).alias(c.header) for c in LAYOUTS["invoices"]), book.alias("book")
    )
    df.write.partitionBy("book").options(
        maxRecordsPerFile=RECORDS_PER_FILE, **_EXPORT_DIALECT
    ).csv(folder)


def read_yearly_books(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_yearly_books` as one DataFrame, including the `book` partition column."""
    layout = LAYOUTS["invoices"]
    schema = StructType(
        [
            StructField(c.header, TABLE_SCHEMAS["invoices"][c.name].dataType)
            for c in layout
        ]
    )
    reader = spark.read.schema(schema.add("book", "string")).options(
        multiLine=True, **_EXPORT_DIALECT
    )
    return reader.csv(folder, mode="FAILFAST").select(
        "book", *(col(c.header).alias(c.name) for c in layout)
    )
