"""Bottom-k sketches: the k smallest hashes of a text's word shingles, in ascending order.

A sketch is a uniform sample of the distinct shingles. Sampling is consistent across texts, so two sketches estimate
the overlap of their texts. A sketch with fewer than k hashes holds the full set, and all estimates from it are exact.
Sketches used in the same expression must have been built with the same k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallybook.llm.columns import let, text_or_empty, words
from tallybook.operators.relational import with_computed

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Texts are sketched in chunks of this many shingles, and the partial results are merged.
SHINGLES_PER_CHUNK = 4096

_HASH_LIMIT = (1 << 63) - 1


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `sketch` and estimated `distinct_shingles` count, without a shuffle.

    Null or empty text produces an empty sketch. Long text is sketched in chunks, without truncation. Rows are
    processed independently, so duplicate rows and null `doc_id` values are preserved, and identical texts get
    identical sketches. Other columns are ignored, and empty input produces empty output.
    """
    sketched = with_computed(
        docs.select("doc_id", "text"), sketch=sketch(text_or_empty(), k, shingle_words)
    )
    return sketched.select(
        "doc_id",
        "sketch",
        estimate_distinct_count(col("sketch"), k).alias("distinct_shingles"),
    )


def merge_sketches_by_group(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` values within each group, such as a book's chapters or a source's documents.

    Each task keeps only its k smallest hashes per group before the shuffle, so groups can be arbitrarily large.
    A null key forms its own group. Null sketches, empty sketches and duplicate rows add no hashes, but their group
    is retained. Other columns are ignored, and empty input produces empty output.
    """
    rank_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
    hashes = sketches.select(*keys, explode_outer("sketch").alias("sketch"))
    bottom_k = hashes.withColumn("_rank", dense_rank().over(rank_window)).filter(
        col("_rank") <= k
    )
    return bottom_k.groupBy(*keys).agg(
        sort_array(collect_set("sketch")).alias("sketch")
    )


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build a text's sketch from its word hashes. A text shorter than one shingle counts as a single shingle."""
    empty_sketch = array().cast("array<long>")

    def sketch_tokens(tokens: Column) -> Column:
        num_shingles = greatest(size(tokens) - (shingle_words - 1), lit(1))

        def hash_shingle(start: Column) -> Column:
            return _hashed(
                *(get(tokens, start + offset) for offset in range(shingle_words))
            )

        def add_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + SHINGLES_PER_CHUNK, num_shingles) - 1
            )
            return merge(acc, transform(starts, hash_shingle), k)

        merged = aggregate(
            sequence(lit(0), num_shingles - 1, lit(SHINGLES_PER_CHUNK)),
            empty_sketch,
            add_chunk,
        )
        return when(size(tokens) > 0, merged).otherwise(empty_sketch)

    return let(transform(words(text), lambda word: xxhash64(word)), sketch_tokens)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles. A smaller k-th hash implies a higher cardinality."""
    return when(size(hashes) < k, size(hashes)).otherwise(
        (k - 1) * float(_HASH_LIMIT) / _sketch_threshold(hashes, k)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch in both inputs. Two empty texts score 1."""

    def overlap_ratio(union: Column) -> Column:
        intersection_size = size(array_intersect(array_intersect(left, right), union))
        return coalesce(try_divide(intersection_size, size(union)), lit(1.0))

    return let(merge(left, right, k), overlap_ratio)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also appear in `reference`.

    Return 1 for an empty query, and null if the query is so much smaller that none of its hashes fall within
    the range covered by the `reference` sketch.
    """
    sample_size = size(
        F.filter(query, lambda value: value <= _sketch_threshold(reference, k))
    )
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(query, reference)), sample_size)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _hashed(*word_hashes: Column) -> Column:
    return shiftrightunsigned(xxhash64(*word_hashes), 1)


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the threshold up to which a sketch contains every hash of its text."""
    return when(size(hashes) >= k, hashes[k - 1]).otherwise(_HASH_LIMIT)
