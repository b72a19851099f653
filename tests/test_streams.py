"""Test that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.operators.mentions import (
    extract_digit_suffixes,
    find_numbers_in_suffixes,
)
from tallybook.plans import streams
from tallybook.session import configured, staged
from tallybook.sources.books import Books
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.tables import CommitLog, Outputs
from tallybook.streaming.invoices import maintain_duplicate_alerts
from tallybook.streaming.runner import STATE_SETTINGS, Streams
from tests import awkward_books
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    records,
    get_reference_sql,
    collect_tuples,
    write_books,
)

STREAM_SOURCE_TABLES = {
    "stream_monthly_revenue": ["invoices"],
    "stream_duplicate_numbers": ["invoices"],
    "stream_invoice_documents": ["invoices"],
    "stream_inbox_upsert": ["inbox_files"],
    "stream_unpaid_invoices": ["invoices", "statement_lines"],
    "stream_daily_receipts": ["statement_lines"],
    "stream_time_billing": ["time_log"],
}


def write_input_batch(books_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = books_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    temp_file = table_dir / ".arriving"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    # Backdate each file's mtime to a year before the previous file's, as if restored from an archive.
    file_count = len(list(table_dir.iterdir()))
    os.utime(temp_file, (0, time.time() - file_count * 365 * 86400))
    temp_file.rename(table_dir / f"part-{file_count}.parquet")


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_matches_batch_result_with_out_of_order_input_and_crashes(
    spark, tmp_path, output_dir, monkeypatch, job
):
    tables = awkward_books.tables(seed=2)
    stream_inputs = {name: tables.pop(name) for name in STREAM_SOURCE_TABLES[job]}
    books_dir = write_books(tmp_path, **tables)
    for rows in stream_inputs.values():
        random.Random(4).shuffle(rows)

    def write_batches_and_run(*batch_indices: int):
        for name, rows in stream_inputs.items():
            for batch_index in batch_indices:
                write_input_batch(tmp_path, name, rows[batch_index::3])
        return getattr(streams, job)(spark, books_dir, output_dir, files_per_batch=1)

    # Crash once just before a batch is committed, and once after the commit but before Spark checkpoints it.
    crash_after_commit = {"stream batch 0": False, "stream batch 1": True}
    original_add = CommitLog.add

    def add_or_crash(self, mode, write, **kwargs):
        if kwargs["label"] not in crash_after_commit or "quarantine" in self.path:
            return original_add(self, mode, write, **kwargs)
        if crash_after_commit.pop(kwargs["label"]):
            original_add(self, mode, write, **kwargs)
        raise OSError("power cut")

    monkeypatch.setattr(CommitLog, "add", add_or_crash)
    monkeypatch.setattr("tallybook.streaming.runner.MAX_PENDING_WRITES", 1)
    for batch_indices in ((0, 1), ()):
        with pytest.raises(StreamingQueryException, match="power cut"):
            write_batches_and_run(*batch_indices)
    assert_matches_sql(write_batches_and_run(2), books_dir, get_reference_sql(job))


def test_statement_line_marks_invoice_paid_regardless_of_arrival_order(
    spark, tmp_path, output_dir
):
    def ingest_and_get_unpaid(numbers: list[int], line: str) -> list[tuple]:
        write_input_batch(
            tmp_path,
            "invoices",
            [{"row_id": n, "invoice_no": n, "due_on": "2024-01-01"} for n in numbers],
        )
        write_input_batch(tmp_path, "statement_lines", [{"line": line}])
        return sorted(
            collect_tuples(
                streams.stream_unpaid_invoices(spark, str(tmp_path), output_dir),
                "invoice_no",
            )
        )

    assert ingest_and_get_unpaid([2400000001, 2400000002], "účet 9955599/0100") == [
        (2400000001,),
        (2400000002,),
    ]
    assert ingest_and_get_unpaid([555, 556], "VS:002400000001") == [
        (556,),
        (2400000002,),
    ]


def test_unpaid_invoice_is_reported_once_due(spark, tmp_path, output_dir):
    invoices = records(
        "invoice_no due_on", (11, "2024-07-01"), (22, "2024-07-01"), (33, "2024-09-01")
    )
    write_input_batch(tmp_path, "invoices", invoices)
    write_input_batch(tmp_path, "statement_lines", [{"line": "VS:22"}])
    assert streams.stream_unpaid_invoices(spark, str(tmp_path), output_dir).isEmpty()
    overdue_df = streams.stream_unpaid_invoices(
        spark, str(tmp_path), output_dir, as_of=date(2024, 8, 1)
    )
    assert collect_tuples(overdue_df, "invoice_no") == [(11,)]


def test_statement_suffix_lookup_pushes_down_range_filter(spark):
    suffixes_df = staged(
        extract_digit_suffixes(
            make_df(spark, "statement_lines", [{"line": "VS:0024001 a 924003-7"}])
        )
    )
    invoices_df = make_df(
        spark, "invoices", [{"invoice_no": number} for number in (24001, 24002, -7)]
    )
    matches_df = find_numbers_in_suffixes(suffixes_df, invoices_df)
    assert sorted(collect_tuples(matches_df)) == [(-7,), (-7,), (24,), (24001,)]
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(tail,24001)"
            in matches_df._jdf.queryExecution().executedPlan().toString()
        )


def test_stream_lists_output_table_once_and_compacts_it(
    spark, tmp_path, output_dir, monkeypatch
):
    for row_id in range(5):
        write_input_batch(tmp_path, "invoices", [{"row_id": row_id, "invoice_no": 7}])
    glob_calls, original_glob = [], FileSystem.glob
    monkeypatch.setattr(
        FileSystem,
        "glob",
        lambda self, pattern: glob_calls.append(pattern)
        or original_glob(self, pattern),
    )
    monkeypatch.setattr("tallybook.streaming.runner.MAX_PENDING_WRITES", 2)
    alerts_df = streams.stream_duplicate_numbers(
        spark, str(tmp_path), output_dir, files_per_batch=1
    )
    assert collect_tuples(alerts_df, "row_count") == [(5,)]
    assert [
        Path(pattern).relative_to(output_dir).parts[0] for pattern in glob_calls
    ] == [
        "editions",
        "duplicate_number_alerts",
    ]
    assert (
        Outputs(spark, output_dir).table("duplicate_number_alerts").write_count() <= 3
    )


def test_unbillable_entries_are_quarantined_once(spark, tmp_path, output_dir):
    columns = "entry_id client_key started_at duration hourly_rate"
    entries = records(
        columns,
        (1, "alfa", "2024-01-05", "1:00:00", 500),
        (2, "alfa", "2024-01-05", "n/a", 500),
    )
    for _ in range(2):
        write_input_batch(tmp_path, "time_log", entries)
    totals_df = streams.stream_time_billing(
        spark, str(tmp_path), output_dir, files_per_batch=1
    )
    quarantined_df = Outputs(spark, output_dir).quarantine("time_totals").read()
    assert collect_tuples(totals_df, "entry_count", "logged_fees") == [(1, 500)]
    assert collect_tuples(quarantined_df, "entry_id", "problem") == [(2, "duration")]


def test_upsert_quarantines_records_with_invalid_or_missing_invoice_number(
    spark, tmp_path, output_dir
):
    write_input_batch(
        tmp_path,
        "inbox_files",
        [{"file_kind": "invoices", "file_text": "číslo,popis\n1,a\nx,b\n,c\n"}],
    )
    streams.stream_inbox_upsert(spark, str(tmp_path), output_dir)
    quarantined_df = Outputs(spark, output_dir).quarantine("delivered_invoices").read()
    assert sorted(collect_tuples(quarantined_df, "record_no", "problem")) == [
        (2, "invoice_no"),
        (3, "missing_invoice_no"),
    ]


def test_running_stream_emits_duplicate_alert_without_restart(
    spark, tmp_path, output_dir
):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_input_batch(tmp_path, "invoices", [{"row_id": 1, "invoice_no": 7}])
    with Streams(Outputs(spark, output_dir), every="200 milliseconds") as runner:
        alerts_table = maintain_duplicate_alerts(
            runner, Books(spark, str(tmp_path)).read_stream("invoices")
        )
        wait_until(alerts_table.exists)
        write_input_batch(
            tmp_path, "invoices", [{"row_id": 2, "invoice_no": 7, "amount": 1}]
        )
        wait_until(lambda: not alerts_table.read().isEmpty())
        runner.stop()
    assert collect_tuples(alerts_table.read()) == [(7, 2, 1, 2, True)]


def test_stream_without_input_returns_empty_table_and_restores_session(spark, tmp_path):
    (tmp_path / "invoices.parquet").mkdir()
    assert streams.stream_duplicate_numbers(spark, str(tmp_path)).isEmpty()
    assert not spark.streams.active and not any(
        spark.conf.get(key, None) for key in STATE_SETTINGS
    )
