"""Read raw input files from a table or a folder and split them into records and lines."""

import codecs
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    url_decode,
    when,
)

from tallybook.functions import csv
from tallybook.functions.text import (
    UTF_8,
    decode_bytes,
    first_match,
    is_full_match,
    strip_byte_order_mark,
)
from tallybook.operators.relational import lookup_join
from tallybook.session import staged
from tallybook.sources import splits
from tallybook.sources.books import Books
from tallybook.sources.filesystem import FileSystem, get_input_files
from tallybook.sources.layouts import (
    KNOWN_HEADERS,
    LAYOUTS,
    detect_file_kind,
    detect_separator,
)

# File name pattern for each kind of file in a bookkeeper's folder. The first match takes precedence.
FILE_NAME_PATTERNS = {
    "statement": r"vypisy/[^/]+|vypis[^/]*",
    "history": r"(klienti_zacatek|zacatky)[^/]*\.csv",
    "clients": r"klienti[^/]*\.csv",
    "invoices": r"faktury[^/]*\.csv",
    "time": r"hodiny[^/]*\.csv",
    "paid": r"zaplaceno[^/]*\.json",
    "config": r"konfigurace[^/]*\.json",
}

# Default encoding of Czech spreadsheet exports when UTF-8 is not selected.
SPREADSHEET_CODE_PAGE = "cp1250"

# Repartitioning keeps a file's consecutive records together in blocks of 2**_RUN_BITS.
_RUN_BITS = 10


class Inbox(Protocol):
    """Source of raw input files.

    Unless noted otherwise, each method returns `file_name` and `received_at` in addition to the columns it lists.

    With `spreadsheets`, CSV files may be spreadsheet exports: each file's separator is detected from its header,
    and values may use any unambiguous format.
    """

    spreadsheets: bool

    def file_names(self, kind: str) -> DataFrame:
        """Return only `file_name` for every candidate file of this kind, including empty files."""

    def whole_files(self, kind: str) -> DataFrame:
        """Return each file's content as `file_text`, for non-splittable formats."""

    def csv_records(self, kind: str) -> DataFrame:
        """Return a 1-based `record_no`, the raw `record`, its file's `separator` and `header`, and any fatal `flaw`.

        `flaw` is `header` if the file's header is unusable, and `stray_quote` if the record is a line that opens a
        quote that is never properly closed. Such a line does not affect how later lines are parsed. `encoding`
        takes precedence over both, and means that the record or the header contains invalid UTF-8.
        """

    def line_counts(self, kind: str) -> DataFrame:
        """Return only `file_name` and the count of non-empty `lines`, ignoring CSV quoting."""

    def statement_lines(self) -> DataFrame:
        """Return each bank statement `line` with its 1-based `line_no`."""


def open_inbox(
    spark: SparkSession,
    folder: str,
    loose_statements: bool = False,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> Inbox:
    """Open an inbox over the folder's `inbox_files` and `time_files` tables, or over its files if neither exists."""
    books = Books(spark, folder)
    tables = [books.read("inbox_files")] if books.has("inbox_files") else []
    if books.has("time_files"):
        tables.append(books.read("time_files").withColumn("file_kind", lit("time")))
    if tables:
        return TableInbox(reduce(DataFrame.unionByName, tables), spreadsheets)
    return FolderInbox(
        spark,
        books.folder,
        loose_statements,
        encoding=encoding,
        spreadsheets=spreadsheets,
    )


class TableInbox:
    """Inbox backed by a table or stream with one row per file.

    Each file is a single value, so one task has to split it. Downstream work is distributed across the cluster.
    """

    def __init__(self, files: DataFrame, spreadsheets: bool = False):
        self._files = files
        self.spreadsheets = spreadsheets

    def file_names(self, kind: str) -> DataFrame:
        return self.whole_files(kind).select("file_name")

    def whole_files(self, kind: str) -> DataFrame:
        return self._files.filter(col("file_kind") == kind).select(
            "file_name", "received_at", "file_text"
        )

    def csv_records(self, kind: str) -> DataFrame:
        text = strip_byte_order_mark(col("file_text"))
        header = get("records", 0)
        first_line = first_match(text, r"[^\r\n]+")
        separator = col("separator")
        return (
            self.whole_files(kind)
            .withColumn(
                "separator",
                detect_separator(first_line) if self.spreadsheets else lit(csv.COMMA),
            )
            .select(
                "file_name",
                "received_at",
                separator,
                csv.records(csv.swap_separator_with_comma(text, separator)).alias(
                    "records"
                ),
            )
            .withColumns(
                {
                    "header": csv.parse_header_names(header),
                    "fits": ~csv.ends_in_quotes(header),
                }
            )
            # With a non-outer explode, Spark would add a non-empty filter that splits each file two more times.
            .select("*", posexplode_outer("records").alias("record_no", "record"))
            .drop("records")
            .filter(col("record_no") > 0)
            .withColumn("record_no", col("record_no").cast("long"))
            .repartition("file_name", shiftright("record_no", _RUN_BITS))
            .withColumn("flaw", _structural_error(csv.ends_in_quotes(col("record"))))
            .withColumn(
                "record", csv.swap_separator_with_comma(col("record"), separator)
            )
            .drop("fits")
        )

    def line_counts(self, kind: str) -> DataFrame:
        lines = csv.split_non_empty_lines(strip_byte_order_mark(col("file_text")))
        return self.whole_files(kind).select(
            "file_name", size(lines).cast("long").alias("lines")
        )

    def statement_lines(self) -> DataFrame:
        text = strip_byte_order_mark(col("file_text"))
        lines = regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)
        return (
            self.whole_files("statement")
            .select(
                "file_name", "received_at", posexplode(lines).alias("index", "line")
            )
            .select(
                "file_name",
                (col("index").cast("long") + 1).alias("line_no"),
                "line",
                "received_at",
            )
            .repartition("file_name", shiftright("line_no", _RUN_BITS))
        )


class FolderInbox:
    """Inbox backed by a folder of UTF-8 files or a single file.

    CSV and statement files of any size are read in parallel splits.

    Each file has exactly one kind, regardless of which job reads it. The kind comes from the file name
    (`FILE_NAME_PATTERNS`). Other top-level files, such as `2023.csv`, are classified by content: a CSV file by its
    header, a JSON object as a configuration, and any other JSON as a paid list. Records get the flaw `header` if the
    file name contradicts the header. If neither identifies a kind, they are read as invoices with the same flaw.
    With `loose_statements`, every top-level file is treated as a statement unless its name or header matches
    another kind. As usual in Spark, names starting with `_` or `.` are skipped.

    `max_record_bytes` limits the size of a multiline record assembled by one task. A quote that closes beyond the
    limit is treated as a stray quote, so the limit can split one record into several but never drops a line.

    `encoding` applies to CSV files only and may name a code page such as cp1250. With `spreadsheets`, an extra pass
    reads the CSV headers to detect each file's dialect. A file is read as UTF-8 if the accented letters in its header
    are valid UTF-8, and otherwise in the given code page, falling back to `SPREADSHEET_CODE_PAGE`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        loose_statements: bool = False,
        max_record_bytes: int = splits.MAX_RECORD_BYTES,
        encoding: str = UTF_8,
        spreadsheets: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._loose_statements = loose_statements
        self._max_record_bytes = max_record_bytes
        self._encoding = encoding
        self._code_page = (
            SPREADSHEET_CODE_PAGE if codecs.lookup(encoding).name == UTF_8 else encoding
        )
        self._dialects: dict[str, DataFrame] = {}
        self.spreadsheets = spreadsheets
        # A URI's scheme, host and escaping can be written in several ways, so match the folder prefix by path depth.
        depth = FileSystem(spark, folder).absolute(folder).rstrip("/").count("/")
        self._folder_pattern = rf"\A(?>[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/)"

    def file_names(self, kind: str) -> DataFrame:
        return self._listed(kind).select(self._file_name())

    def whole_files(self, kind: str) -> DataFrame:
        raw_files = self._text(kind, wholetext=True)
        contents = raw_files.select(
            self._file_name(), "received_at", col("value").alias("file_text")
        )
        listing = self._listed(kind).select("uri", self._file_name())
        files = listing.join(contents, "file_name", "left").fillna({"file_text": ""})
        detected_kind = when(
            col("file_text").rlike(r"\A\uFEFF?\s*\{"), "config"
        ).otherwise("paid")
        return files.filter(self._is_named(kind) | (detected_kind == kind)).drop("uri")

    def csv_records(self, kind: str) -> DataFrame:
        records = splits.csv_records(
            self._csv_lines(kind), self._is_csv_of(kind), self._max_record_bytes
        )
        matches_kind = coalesce(
            detect_file_kind(col("header")) == kind, self._is_named(kind)
        )
        # Stage the headers so their size is known. Unless there are very many, the join avoids shuffling the records.
        headers = staged(
            self._with_dialect(records.filter(col("record_no") == 0), kind)
            .withColumn("header", csv.parse_header_names(col("record")))
            .withColumns(
                {
                    "fits": matches_kind & ~col("stray_quote"),
                    "garbled": col("bad_bytes"),
                }
            )
            .select("uri", self._file_name(), "separator", "header", "fits", "garbled")
        )
        with_headers = lookup_join(records.filter(col("record_no") > 0), headers, "uri")
        flaw = when(col("garbled") | col("bad_bytes"), "encoding").otherwise(
            _structural_error(col("stray_quote"))
        )
        raw_records = with_headers.withColumns(
            {
                "flaw": flaw,
                "record": csv.swap_separator_with_comma(
                    col("record"), col("separator")
                ),
            }
        )
        return raw_records.drop("uri", "fits", "garbled", "stray_quote", "bad_bytes")

    def line_counts(self, kind: str) -> DataFrame:
        counts = splits.count_non_empty_lines(
            self._csv_lines(kind), self._is_csv_of(kind)
        )
        return counts.select(self._file_name(), "lines")

    def statement_lines(self) -> DataFrame:
        # A bank's header may also contain "částka", so a file is a bookkeeping CSV only if all its columns are known.
        is_bookkeeping_csv = forall(
            csv.parse_header_names(col("first_line")),
            lambda name: name.isin(KNOWN_HEADERS),
        )
        file_filter = self._is_named("statement") | ~coalesce(
            is_bookkeeping_csv, lit(False)
        )
        lines = splits.add_line_numbers(self._text("statement"), file_filter)
        return lines.select(self._file_name(), "line_no", "line", "received_at")

    def _scan(self, kind: str, **options: str | bool) -> DataFrame:
        if extension := _extension(kind):
            options["pathGlobFilter"] = "*." + "".join(
                f"[{letter}{letter.upper()}]" for letter in extension
            )
        # Recursive lookup disables partition discovery; the file name patterns filter out unwanted subfolders.
        return self._spark.read.text(self._folder, recursiveFileLookup=True, **options)

    def _listed(self, kind: str) -> DataFrame:
        return get_input_files(self._scan(kind)).filter(self._may_be(kind, col("uri")))

    def _text(self, kind: str, **options: str | bool) -> DataFrame:
        uri = col("_metadata.file_path")
        return (
            self._scan(kind, **options)
            .filter(self._may_be(kind, uri))
            .select(
                uri.alias("uri"),
                col("_metadata.file_modification_time")
                .cast("timestamp_ntz")
                .alias("received_at"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("position"),
                "value",
            )
        )

    def _csv_lines(self, kind: str) -> DataFrame:
        """Return the lines as UTF-8, made comma-separated with `swap_separator_with_comma`."""
        lines = self._text(kind, lineSep="\n")
        raw = col("value")
        if not self.spreadsheets:
            return lines.withColumn("value", decode_bytes(raw, self._encoding))
        with_commas = csv.swap_separator_with_comma(
            self._in_own_encoding(raw), col("separator")
        )
        return (
            self._with_dialect(lines, kind)
            .withColumn("value", with_commas)
            .select(*lines.columns)
        )

    def _with_dialect(self, df: DataFrame, kind: str) -> DataFrame:
        """Add each file's `separator` and, for spreadsheet exports, its `in_code_page` encoding flag."""
        if not self.spreadsheets:
            return df.withColumn("separator", lit(csv.COMMA))
        if kind not in self._dialects:
            header = col("first_line")
            use_configured_encoding = is_full_match(header, r"\p{ASCII}*+") & (
                self._code_page == self._encoding
            )
            self._dialects[kind] = staged(
                splits.get_first_lines(self._text(kind, lineSep="\n"))
                .withColumn(
                    "in_code_page", use_configured_encoding | ~is_valid_utf8(header)
                )
                .select(
                    "uri",
                    "in_code_page",
                    detect_separator(self._in_own_encoding(header)).alias("separator"),
                )
            )
        return lookup_join(df, self._dialects[kind], "uri")

    def _in_own_encoding(self, raw: Column) -> Column:
        return when(col("in_code_page"), decode_bytes(raw, self._code_page)).otherwise(
            raw
        )

    def _is_named(self, kind: str) -> Column:
        return col("uri").rlike(self._in_folder(_name_pattern(kind)))

    def _is_csv_of(self, kind: str) -> Column:
        detected_kind = detect_file_kind(csv.parse_header_names(col("first_line")))
        return self._is_named(kind) | (coalesce(detected_kind, lit("invoices")) == kind)

    def _may_be(self, kind: str, uri: Column) -> Column:
        """Check whether the file name matches this kind, or the file has to be classified by content."""
        patterns = [_name_pattern(kind)]
        if _extension(kind) or self._loose_statements:
            patterns.append(rf"(?!(?:{'|'.join(FILE_NAME_PATTERNS.values())})\z)[^/]+")
        return uri.rlike(self._in_folder("|".join(patterns)))

    def _in_folder(self, name_pattern: str) -> str:
        return rf"(?i){self._folder_pattern}(?:{name_pattern})\z"

    def _file_name(self) -> Column:
        """Decode `uri` to a path relative to the folder. A plus sign is literal, not an encoded space."""
        relative_path = regexp_extract("uri", f"{self._folder_pattern}(.*)", 1)
        return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias(
            "file_name"
        )


def _name_pattern(kind: str) -> str:
    earlier_patterns = list(FILE_NAME_PATTERNS.values())[
        : list(FILE_NAME_PATTERNS).index(kind)
    ]
    return (
        "".join(rf"(?!(?:{pattern})\z)" for pattern in earlier_patterns)
        + f"(?:{FILE_NAME_PATTERNS[kind]})"
    )


def _extension(kind: str) -> str | None:
    return None if kind == "statement" else "csv" if kind in LAYOUTS else "json"


def _structural_error(has_stray_quote: Column) -> Column:
    return when(~col("fits"), "header").when(has_stray_quote, "stray_quote")
