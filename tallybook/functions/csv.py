"""Split RFC 4180 text stored in a column into records and fields.

Spark's CSV reader binds columns by position and exposes neither record numbers nor field counts, which makes it
unsuitable for validating hand-edited files. The patterns use possessive quantifiers, so matching takes linear time.

A quote opens a quoted field only at the start of the field. The field may span multiple lines if its closing quote
directly precedes a comma or line ending. Otherwise the opening quote is treated as unmatched: its line becomes a
separate record for which `ends_in_quotes` is true, and the next line starts a new record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    concat,
    decode,
    encode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    replace,
    reverse,
    size,
    substring,
    transform,
    when,
)

# Supported field separators. Spreadsheets use a semicolon or tab in locales with a decimal comma.
COMMA = ","
SEPARATORS = (COMMA, ";", "\t")

_QUOTED = '(?:"[^"]*+")*+'
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"[^"]*+\z'

_LINE_END = r"\r?(?:\n|\z)"
_LINE = r"(?:[^\r\n]++|\r(?!\n|\z))++"
_QUOTED_IN_LINE = r'(?:"[^"\n]*+")*+'
_FIELD_IN_LINE = rf'{_QUOTED_IN_LINE}(?!")(?:[^,\r\n]++|\r(?!\n|\z))*+'
_FIELD = rf"(?>{_FIELD_IN_LINE}|{_QUOTED}(?=,|{_LINE_END}))"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?={_LINE_END})"

# Match a line with an unmatched quote together with following lines that leave it open, to avoid rescanning them.
_QUOTED_CONTINUATION_LINE = rf'(?:[^"\n]++|"")*+(?:",(?:{_FIELD_IN_LINE},)*+{_QUOTED_IN_LINE}"[^"\n]*+)?+(?=\n|\z)'
_UNCLOSED_LINES = rf"[^\n]++(?:\n{_QUOTED_CONTINUATION_LINE})*+"


def swap_separator_with_comma(text: Column, separator: Column) -> Column:
    """Swap commas and `separator` in the text. Applying the swap twice restores the original.

    This lets files using any of the `SEPARATORS` be parsed as comma-separated. Invalid UTF-8 bytes are preserved.
    """
    pair = concat(separator, lit(COMMA))
    swapped = call_function(
        "translate", decode(text.cast("binary"), "ISO-8859-1"), pair, reverse(pair)
    )
    return when(separator == COMMA, text).otherwise(
        encode(swapped, "ISO-8859-1").cast("string")
    )


def ends_in_quotes(text: Column) -> Column:
    """Check whether a line or record that starts outside quotes ends inside an unclosed quoted field."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def closes_record(line: Column) -> Column:
    """Check whether a line that starts inside quotes ends the record validly. Return null if the record continues."""
    prefixed = concat(lit('"'), line)
    is_malformed = prefixed.rlike(rf'\A{_QUOTED}(?![",]|{_LINE_END})')
    return when(
        line.contains('"'),
        when(is_malformed, False).when(~prefixed.rlike(_ENDS_IN_QUOTES), True),
    )


def split_non_empty_lines(text: Column) -> Column:
    """Split text into non-empty lines, without line endings."""
    return regexp_extract_all(text, lit(_LINE), 0)


def records(text: Column) -> Column:
    """Split a file's text into records, without line endings. Every non-empty line belongs to exactly one record."""

    def split_if_unclosed(chunk: Column) -> Column:
        return when(ends_in_quotes(chunk), split_non_empty_lines(chunk)).otherwise(
            array(chunk)
        )

    chunks = regexp_extract_all(
        text, lit(f"(?!{_LINE_END})(?:{_RECORD}|{_UNCLOSED_LINES})"), 0
    )
    return flatten(transform(chunks, split_if_unclosed))


def fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_QUOTED}[^,]*+)"), 1)


def looks_like_multiple_records(record: Column) -> Column:
    """Check whether a record has multiple lines and fields, and each line has the same field count as the record."""
    field_count = size(fields(record))
    line_field_counts = array_distinct(
        transform(split_non_empty_lines(record), lambda line: size(fields(line)))
    )
    return when(
        record.contains("\n"),
        (field_count > 1) & (line_field_counts == array(field_count)),
    ).otherwise(False)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(~field.isin("", '""'), when(is_quoted, unquoted).otherwise(field))


def format_csv_record(values: Column) -> Column:
    """Format an array of strings as a CSV record, quoting only where needed. Nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return array_join(transform(values, quote_if_needed), ",", "")


def parse_header_names(record: Column) -> Column:
    """Parse the column names from a header record."""
    return transform(fields(record), field_value)
