"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallybook.llm.columns import ROW_KEY, WHITE_SPACE, let, row_key, text_or_empty
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.relational import lookup_join, with_computed
from tallybook.session import staged

# Use two 64-bit hashes, because a single hash would collide among the trillions of lines in a large corpus.
_LINE_HASH_COLUMNS = ["line_hash", "line_rehash"]


def dedup_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove lines duplicated across documents from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalised line with at least `min_length`
    characters that occurs in at least `min_documents` documents is kept only in the highest `doc_id` containing it.
    Only hashes and positions are shuffled to find the duplicates.

    All rows are returned, and empty input returns an empty DataFrame. A null or empty text counts as one empty line;
    nulls stay null, and a text with every line removed becomes empty. Cost is linear in text length. Rows with the
    same `doc_id` count as one document, as do all rows with a null `doc_id`, which rank lowest. Other columns pass
    through, but existing `n_lines` and `n_dropped` columns are overwritten.
    """
    dropped_positions = broadcast_if_small(
        _dropped_positions(docs, min_length, min_documents), 4 * size("dropped")
    )
    rows = lookup_join(
        docs.select(struct("*").alias("doc"), "text", *row_key()),
        dropped_positions,
        ROW_KEY,
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    is_unchanged = col("dropped").isNull()
    doc = (
        col("doc")
        .withField(
            "text",
            when(is_unchanged, col("text")).otherwise(
                let(_split_lines(), join_kept_lines)
            ),
        )
        .withField("n_lines", size(_split_lines()).cast("long"))
        .withField(
            "n_dropped", when(is_unchanged, 0).otherwise(size("dropped")).cast("long")
        )
    )
    return rows.select(doc.alias("doc")).select("doc.*")


def _dropped_positions(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return the zero-based positions of the lines to remove as `dropped`, for each text that has any."""
    lines = docs.select(*row_key(), "text").select(
        *ROW_KEY, posexplode(_split_lines()).alias("position", "line")
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    hashed_lines = staged(
        with_computed(lines, key=_normalise_line(col("line")))
        .filter(length("key") >= min_length)
        .select(*ROW_KEY, "position", *hashes)
    )
    duplicate_lines = (
        hashed_lines.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    return (
        lookup_join(
            hashed_lines,
            broadcast_if_small(duplicate_lines),
            _LINE_HASH_COLUMNS,
            "inner",
        )
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _normalise_line(line: Column) -> Column:
    """Lowercase A-Z and trim surrounding whitespace.

    `lower` is much faster than `translate` but also changes non-ASCII letters, so it is only used on ASCII lines.
    """
    is_ascii = octet_length(line) == length(line)
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower(line)).otherwise(translated)
    return btrim(lowercased, lit(WHITE_SPACE))
