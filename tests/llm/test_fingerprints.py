"""Test that sketches merge exactly and their estimates approximate the metrics of the full shingle sets."""

import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import array, col, concat, lit, shiftrightunsigned, xxhash64

from tallybook.llm import fingerprints
from tallybook.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    fingerprint_documents,
    merge_sketches_by_group,
    estimate_jaccard,
    sketch,
)
from tests.llm.support import documents, get_executed_plan, with_clashing_columns
from tests.support import collect_tuples


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def estimates(spark, pairs: list[tuple[str, str]]) -> list[tuple]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    sketches = texts.select(*(sketch(col(name)).alias(name) for name in "ab"))
    a, b = col("a"), col("b")
    return collect_tuples(
        sketches.select(
            estimate_jaccard(a, b),
            estimate_containment(a, b),
            estimate_distinct_count(a),
        )
    )


def test_estimates_are_exact_for_small_texts(spark):
    expected = {
        ("a b c d e f", "a\tb  c d e\ng h"): (1 / 4, 1 / 2, 2),
        ("a a a a a a a a", "a a a a a"): (1, 1, 1),
        ("two words", "two words"): (1, 1, 1),
        ("ab c", "a bc"): (0, 0, 1),
        ("", " "): (1, 1, 0),
        ("", "word"): (0, 1, 0),
    }
    assert estimates(spark, list(expected)) == list(expected.values())


def test_estimates_for_large_texts_are_close_and_unbiased(spark):
    # Each pair has 2,000 and 3,000 shingles, of which 1,000 are shared.
    pairs = [
        (make_numbered_words(start, 2004), make_numbered_words(start + 1000, 3004))
        for start in range(0, 300_000, 10_000)
    ]
    for actual, expected in zip(zip(*estimates(spark, pairs)), (0.25, 0.5, 2000)):
        assert fmean(actual) == pytest.approx(expected, rel=0.08)
        assert actual == pytest.approx([expected] * len(pairs), rel=0.5)


def test_chunked_sketch_of_long_text_keeps_globally_smallest_hashes(spark):
    num_words = 5 * fingerprints.SHINGLES_PER_CHUNK + 7
    shingle = array(
        *(xxhash64(concat(lit("w"), col("id") + offset)) for offset in range(5))
    )
    hashes = spark.range(num_words - 4).select(shiftrightunsigned(xxhash64(shingle), 1))
    sorted_hashes = sorted(value for (value,) in collect_tuples(hashes))
    docs = documents(spark, [(1, make_numbered_words(0, num_words))])
    assert (
        fingerprint_documents(docs).first().sketch
        == sorted_hashes[: fingerprints.SKETCH_SIZE]
    )
    assert fingerprint_documents(docs, k=num_words).first().sketch == sorted_hashes


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    chunks = [(1, make_numbered_words(start, 304)) for start in (0, 300, 600, 600)] + [
        (2, None)
    ]
    merged = merge_sketches_by_group(
        fingerprint_documents(documents(spark, chunks)), ["doc_id"]
    )
    expected = fingerprint_documents(
        documents(spark, [(1, make_numbered_words(0, 904)), (2, "")])
    )
    assert dict(collect_tuples(merged)) == dict(
        collect_tuples(expected, "doc_id", "sketch")
    )
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(merged))


def test_preserves_null_empty_and_duplicate_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, None), (1, ""), (2, "a b"), (2, "a b")])
    )
    result = fingerprint_documents(docs)
    counts = Counter(
        (row.doc_id, tuple(row.sketch), row.distinct_shingles)
        for row in result.collect()
    )
    assert (
        sorted(counts.values()) == [1, 1, 2]
        and counts[None, (), 0] == counts[1, (), 0] == 1
    )
    assert not re.search("Python|InArrow", get_executed_plan(result))
    assert fingerprint_documents(documents(spark, [])).isEmpty()
