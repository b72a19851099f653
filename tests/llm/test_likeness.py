"""Test that each document is paired with the next and that estimates approximate the exact Jaccard similarity."""

import hashlib
import random

import pytest
from pyspark.sql.functions import concat, lit

from tallybook.llm.likeness import compare_with_edited, compare_with_next
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_tuples


def jaccard(*texts: str) -> float:
    word_lists = [text.encode().split() for text in texts]
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    )
    return len(a & b) / len(a | b)


def assert_matches_reference(spark, texts: dict[int, str | None]) -> None:
    paired = compare_with_next(with_clashing_columns(documents(spark, texts.items())))
    result = compare_with_edited(
        paired.withColumn("edited", concat("next_text", "text"))
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)

    ordered_texts = [texts[doc_id] or "" for doc_id in sorted(texts)]
    fingerprints = {}
    for row, text, next_text in zip(
        sorted(result), ordered_texts, ordered_texts[1:] + ordered_texts[:1]
    ):
        edited = next_text + text
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert row.near_edited == pytest.approx(jaccard(text, edited), abs=0.2)
        assert row.near_next == pytest.approx(jaccard(text, next_text), abs=0.2)
        assert fingerprints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprints.setdefault(edited, row.edited_fingerprint)
            == row.edited_fingerprint
        )


def test_sample_corpus_matches_reference(spark):
    assert_matches_reference(
        spark, {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    )


@pytest.mark.parametrize(
    "doc_ids", [[], [7], [-(2**63), -65, -1, 0, 1, 63, 64, 65, 5000, 2**40, 2**63 - 1]]
)
def test_edge_case_texts_and_sparse_ids_match_reference(spark, doc_ids):
    rng = random.Random(1)
    texts = [
        "😀 é " * 40,
        None,
        "",
        "x",
        *(generate_text(rng, 4**exponent) for exponent in range(1, 8)),
    ]
    assert_matches_reference(spark, dict(zip(doc_ids, texts)))


def test_handles_null_ids_duplicate_ids_and_null_edited_text(spark):
    paired = compare_with_next(
        documents(spark, [(100, "c"), (None, "a"), (100, "b"), (100, "b"), (300, None)])
    )
    assert collect_multiset(paired, "text", "next_text") == dict.fromkeys(
        zip(["a", "b", "b", "c", ""], ["b", "b", "c", "", "a"]), 1
    )
    report = compare_with_edited(paired.withColumn("edited", lit(None).cast("string")))
    assert collect_tuples(
        report.filter("near_edited > 0"), "doc_id", "near_edited"
    ) == [(300, 1)]
