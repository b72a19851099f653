"""Tests for WARC round trips and capture index ordering. The corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import math
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tallybook.llm import jobs, warc_format
from tallybook.llm.capture_index import (
    INDEX_ORDER,
    loser_tree_merge,
    merge_index,
    url_key,
)
from tallybook.llm.warc import fetch_payloads, read_captures, write_archives
from tests.llm.support import get_sample_dir, read_sample_rows, with_clashing_columns
from tests.support import collect_multiset, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_captures(pages: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    latest_page_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda page: page[0] or -1)
    }
    captures = Counter()
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_revisit_bytes and page_id != latest_page_ids[payload]
        )
        type_and_reference = (
            ("revisit", latest_page_ids[payload]) if is_revisit else ("response", None)
        )
        captures[page_id, len(payload), digest, *type_and_reference] += 1
    return captures


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    bodies = [
        None,
        "",
        "<p>žluťoučký 😀</p>",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ]
    rows = [
        (page_id, f"https://example.org/{page_id % 5}", bodies[page_id % 4])
        for page_id in range(1, 30)
    ]
    long_page = (
        40,
        "http://example.org/a b\r\nWARC-Type: revisit",
        random.Random(1).randbytes(1_000_000).hex(),
    )
    return [
        *rows,
        rows[0],
        long_page,
        (41, None, "alone"),
        (41, None, "alone"),
        (None, "", bodies[2]),
    ]


def test_edge_case_pages_round_trip_across_multiple_archives(spark, pages, tmp_path):
    archive_dir = tmp_path / "web archives"
    pages_df = with_clashing_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA)
    ).coalesce(1)
    archives = write_archives(pages_df, str(archive_dir), archive_bytes=3000)
    captures = read_captures(archives)

    assert collect_multiset(captures, *CAPTURE_COLUMNS) == expected_captures(pages)
    assert archives.count() == len(list(archive_dir.iterdir())) > 2
    expected_payloads = {page_id: (text or "").encode() for page_id, _, text in pages}
    fetched = collect_tuples(fetch_payloads(captures))
    assert len(fetched) == 6 and all(
        payload == expected_payloads[page_id] for page_id, payload in fetched
    )
    urls = {row.url for row in captures.collect()}
    assert {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < urls

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and decompressed.count("žluťoučký".encode()) == 1
    )


def test_small_payloads_can_skip_deduplication_and_timestamps_are_utc(
    spark, pages, tmp_path, nothing_is_small
):
    # The following hour falls in a daylight saving time gap in the session time zone.
    captured_at = lit(datetime(2024, 3, 31, 2, 30, 5, 999, tzinfo=UTC))
    archives = write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(tmp_path),
        captured_at,
        min_revisit_bytes=1,
    )
    captures = read_captures(archives)
    assert collect_multiset(captures, *CAPTURE_COLUMNS) == expected_captures(
        pages, min_revisit_bytes=1
    )
    assert set(collect_tuples(captures, "date")) == {("2024-03-31T02:30:05Z",)}


def test_empty_table_produces_empty_index(spark, tmp_path):
    assert merge_index(
        read_captures(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        )
    ).isEmpty()


def test_detects_corrupt_records(spark, tmp_path):
    record = warc_format.build_compressed_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:WRONG"}, b"body", 1
    )
    two_record_member = gzip.compress(gzip.decompress(record) * 2)
    for corrupt_bytes, expected_error in [
        (record[:-3], "ends inside"),
        (two_record_member, "exactly one"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            list(warc_format.records(io.BytesIO(corrupt_bytes)))
    Path(tmp_path, "a.warc.gz").write_bytes(record)
    with pytest.raises(Exception, match="contradicts its digest"):
        read_captures(
            spark.createDataFrame([(f"{tmp_path}/a.warc.gz",)], "archive string")
        )


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_uses_one_comparison_per_level():
    comparisons = Counter()

    class CountingInt(int):
        def __lt__(self, other: int) -> bool:
            comparisons["made"] += 1
            return int(self) < int(other)

    runs = [
        [CountingInt(value) for value in range(start, 6400, 64)] for start in range(64)
    ]
    assert list(loser_tree_merge(runs)) == list(range(6400))
    assert comparisons["made"] <= 6400 * math.log2(64) + 63


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com/a?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://user@example.com:80": "com,example)/",
        "http://blog.example.com:8080/A/?": "com,example,blog:8080)/a/",
        "http://example.com?q": "com,example)/?q",
        "No URL": "no url",
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(collect_tuples(urls.select("url", url_key(col("url"))))) == expected


def test_index_is_globally_sorted_and_splits_hot_url_across_partitions(spark):
    rng = random.Random(2)
    urls = (
        ["http://hot.example.org/"] * 25
        + [f"http://example.org/{name}" for name in (*range(45), "😀", "￿")]
        + [None]
    )
    rows = [
        (rng.choice(urls), f"20{rng.randint(10, 24)}-01-01T00:00:00Z", f"id{i}")
        for i in range(3000)
    ]
    captures = spark.createDataFrame(
        [*rows, rows[0], (None, None, None)],
        "url string, date string, record_id string",
    )

    index_df = merge_index(with_clashing_columns(captures), range_captures=200)
    index_rows = index_df.withColumn("task", spark_partition_id()).collect()

    keys = [
        tuple(row[name] for name in INDEX_ORDER)
        for row in sorted(index_rows, key=lambda row: row.index_position)
    ]
    assert len(keys) == 3002 and keys == sorted(keys) and keys[0] == ("", "", "")
    assert max(Counter(row.task for row in index_rows).values()) < 400


def test_sample_pages_produce_expected_captures(spark):
    expected = expected_captures(
        [tuple(row.values()) for row in read_sample_rows("pages")]
    )
    assert (
        collect_multiset(jobs.archived_pages(spark, get_sample_dir()), *CAPTURE_COLUMNS)
        == expected
    )
