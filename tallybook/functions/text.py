"""Text matching, trimming and line-wrapping expressions."""

import codecs
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    shiftright,
    substr,
    substring_index,
    translate,
    unhex,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
UTF_8 = "utf-8"

# Manual line break marker for names and descriptions, and the length above which text is wrapped automatically.
LINE_BREAK_MARKER = "///"
WRAP_THRESHOLD = 60


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match or one of its capture groups, or null if there is none.

    Spark returns an empty string for no match, and a failed cast of that incurs an exception for every row.
    """
    return nullif(regexp_extract(text, pattern, group), lit(""))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return regexp_extract(text, r"(?Us)\A\s*+(.*\S)", 1)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode raw bytes from a text scan using `encoding`: UTF-8 or a single-byte code page that extends ASCII.

    Spark does not support Central European code pages, so bytes are read as Latin-1 and mapped to the right characters.
    """
    if codecs.lookup(encoding).name == UTF_8:
        return raw
    decoder = codecs.getincrementaldecoder(encoding)
    target_chars = "".join(
        decoder("replace").decode(bytes([byte])) for byte in range(256)
    )
    latin1_chars = bytes(range(256)).decode("latin-1")
    if (
        len(target_chars) != len(latin1_chars)
        or target_chars[:128] != latin1_chars[:128]
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte code page that extends ASCII."
        )
    return translate(
        decode(raw.cast("binary"), "ISO-8859-1"), latin1_chars[128:], target_chars[128:]
    )


def printed(value: Column) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def fill_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    Nulls are rendered as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat_ws("", *parts)


def replace_line_break_markers(text: Column) -> Column:
    """Replace line break markers with newlines and strip each segment. Text without markers is unchanged."""
    pattern = rf"(?U)(?:(?<!\s)\s++)?{LINE_BREAK_MARKER}\s*+"
    return when(
        text.contains(LINE_BREAK_MARKER), regexp_replace(strip(text), pattern, "\n")
    ).otherwise(text)


def wrap_description(text: Column) -> Column:
    """Wrap a description at its line break markers.

    Long text without markers is wrapped after the first colon or, if there is none, after half of its words.
    """
    after_colon = substr(text, instr(text, ":") + 1)
    wrapped_at_colon = concat(
        strip(substring_index(text, ":", 1)), lit(":\n"), strip(after_colon)
    )

    word_count = length(text) - length(replace(text, lit(" "))) + 1
    midpoint = shiftright(word_count, 1)
    wrapped_at_midpoint = concat(
        _words(text, midpoint), lit("\n"), _words(text, midpoint - word_count)
    )

    return (
        when(
            text.contains(LINE_BREAK_MARKER) | (length(text) <= WRAP_THRESHOLD),
            replace_line_break_markers(text),
        )
        .when(text.contains(":"), wrapped_at_colon)
        .otherwise(wrapped_at_midpoint)
    )


def _words(text: Column, count: Column) -> Column:
    """Return the first `count` space-separated words, counting from the end if `count` is negative."""
    return call_function("substring_index", text, lit(" "), count)


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of the text, for use as a compact key when only equality matters."""
    return unhex(sha2(text, 256))
