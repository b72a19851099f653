"""Tests that closing the books resumes after a failure without recomputing committed outputs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.plans.closing import OUTPUTS, close_books_run
from tallybook.plans.closing_sql import CLOSE_BOOKS_RUN, PUBLISHED_TABLES
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.tables import Outputs
from tests.support import assert_matches_sql, collect_tuples, write_books


def list_committed_writes(output_dir: str) -> list[str]:
    return sorted(
        marker.parts[-3] for marker in Path(output_dir).glob("*/commit=*/_commit.json")
    )


def test_interrupted_run_resumes_idempotently(
    spark, awkward, output_dir, monkeypatch, caplog
):
    original_create_text = FileSystem.create_text

    def fail_before_ledger_commit(self, path, text):
        if "/build_ledger/" in path:
            raise OSError("power cut")
        original_create_text(self, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "create_text", fail_before_ledger_commit)
        close_books_run(spark, awkward, output_dir)
    assert "build_ledger" not in list_committed_writes(output_dir)

    for _ in range(2):
        assert_matches_sql(
            close_books_run(spark, awkward, output_dir), awkward, CLOSE_BOOKS_RUN
        )
        assert list_committed_writes(output_dir) == sorted(OUTPUTS)
    for name, sql in PUBLISHED_TABLES.items():
        assert_matches_sql(Outputs(spark, output_dir).table(name).read(), awkward, sql)
    assert "occur more than once" in caplog.text


def test_new_date_or_changed_input_rebuilds_output(spark, tmp_path, output_dir):
    def run_unpaid_invoices(as_of: date) -> list[tuple]:
        return collect_tuples(
            close_books_run(
                spark, str(tmp_path), output_dir, as_of, jobs=["unpaid_invoices"]
            )
        )

    write_books(
        tmp_path,
        invoices=[{"invoice_no": 5, "due_on": "2024-03-01"}],
        client_register=[],
        statement_lines=[],
    )
    assert run_unpaid_invoices(date(2024, 3, 1)) == [("unpaid_invoices", 0)]
    assert run_unpaid_invoices(date(2024, 3, 2)) == [("unpaid_invoices", 1)]
    write_books(tmp_path, paid_overrides=[{"invoice_no": 5}])
    assert run_unpaid_invoices(date(2024, 3, 2)) == [("unpaid_invoices", 0)]


def test_invalid_input_raises_before_any_write(spark, tmp_path, output_dir):
    data_dir = write_books(
        tmp_path, invoices=[], client_register=[], statement_lines=[]
    )
    pq.write_table(pa.table({"entry_id": ["1"]}), tmp_path / "time_log.parquet")

    with pytest.raises(
        ValueError,
        match="issuer_profile is missing.*entry_id is string.*duration is missing",
    ):
        close_books_run(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="Choose jobs"):
        close_books_run(spark, data_dir, output_dir, jobs=["payroll"])
    assert not any(Path(output_dir).iterdir())
