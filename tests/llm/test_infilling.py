"""Test that fill-in-the-middle examples match a reference implementation and round-trip. Texts here are synthetic."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from tallybook.llm import jobs, jobs_sql
from tallybook.llm.infilling import (
    LINE_PATTERN,
    SentinelTokens,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    get_sample_dir,
    with_clashing_columns,
)
from tests.support import collect_multiset

TEXT_FRAGMENTS = [
    "ab",
    "Z",
    " ",
    "\n",
    "\0",
    "é",
    "ÿ",
    "e\u0301",
    "😀",
    "\\0",
    "<",
    ">",
    "<P",
    "S>",
    "<M",
    "<m>",
    "9",
]


def example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    hash_key = f"1:{'' if doc_id is None else doc_id}"
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(hash_key.encode()).hexdigest()
    *split_hashes, rate_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_hash % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if order_hash % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(2000)
    ]
    texts = [
        None,
        "",
        "a<P>",
        "<S>",
        "b<M>c",
        generate_text(rng, 300_000),
        "x" * 1_000_000,
        "\n" * 200_000,
        *random_texts,
    ]
    return [
        *enumerate(texts),
        (None, "no id at all"),
        (-5, "below zero"),
        (2**63 - 1, "the last"),
        (9, texts[9]),
    ]


def test_edge_case_rows_match_reference_and_round_trip(spark):
    rows = make_edge_case_rows()
    result = fill_in_middle(
        with_clashing_columns(documents(spark, rows)).withColumn("order", lit("extra"))
    )
    expected = Counter(example(*row) for row in rows)
    assert collect_multiset(result) == expected
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )
    restored = result.select("doc_id", restore_text(col("text"), col("form")))
    assert collect_multiset(restored) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("pattern", [LINE_PATTERN, r"[a-z]+\n"])
def test_supports_custom_unit_pattern_sentinels_and_rates(spark, pattern):
    text = "one\n2 two\nthree\nend"
    sentinels = SentinelTokens("<fim_prefix>", "<fim_suffix>", "<fim_middle>")
    docs = documents(spark, [(doc_id, text) for doc_id in range(100)])
    result = fill_in_middle(
        docs,
        rate_percent=100,
        spm_percent=100,
        seed=7,
        unit_pattern=pattern,
        markers=sentinels,
    )
    rows = result.withColumn(
        "restored", restore_text(col("text"), col("form"), sentinels)
    ).collect()
    assert {(row.form, row.restored, row.text[:12]) for row in rows} == {
        ("spm", text, "<fim_suffix>")
    }
    split_offsets = {
        offset
        for row in rows
        for offset in (row.prefix_chars, row.prefix_chars + row.middle_chars)
    }
    assert split_offsets == {0, 4, 10, 16} | (
        {19} if pattern == LINE_PATTERN else set()
    )


def test_sample_corpus_matches_reference_sql_without_shuffle(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.INFILLING_EXAMPLES).fetchall()
    result = jobs.infilling_examples(spark, get_sample_dir())
    assert collect_multiset(result) == Counter(
        expected
    ) and "Exchange" not in get_executed_plan(result)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    docs = documents(spark, [])
    assert fill_in_middle(docs).isEmpty()
    for settings in (
        {"markers": SentinelTokens(prefix="<M>")},
        {"markers": SentinelTokens(prefix="aa")},
        {"unit_pattern": "a*"},
    ):
        with pytest.raises(ValueError):
            fill_in_middle(docs, **settings)
