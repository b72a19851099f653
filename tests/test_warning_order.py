"""Tests that the duplicate invoice number warning is logged before any output is committed, even when delayed."""

import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook import cli
from tallybook.operators import ledger as ledger_operators
from tallybook.plans import closing, documents, inbox, ledger, streams, upkeep
from tests.awkward_books import ISSUER
from tests.support import make_arrow_table, write_books


@pytest.fixture
def books(tmp_path) -> str:
    return write_books(
        tmp_path,
        invoices=[{"invoice_no": 1, "issued_on": "2024-06-14", "client_key": "alfa"}]
        * 2,
        client_register=[],
        statement_lines=[],
        issuer_profile=[ISSUER],
        inbox_files=[
            {"file_kind": "clients", "file_text": "odběratel,sídlo\nalfa,Cheb\n"}
        ],
    )


@pytest.mark.parametrize(
    ("job", "table", "overlaps"),
    [
        (documents.invoice_documents, "invoice_documents", True),
        (documents.recent_invoice_documents, "invoice_documents", True),
        (
            partial(documents.invoice_document_by_number, invoice_no=1),
            "invoice_documents",
            False,
        ),
        (inbox.reissue_changed_documents, "invoice_documents", False),
        (
            partial(closing.close_books_run, jobs=["recent_invoice_documents"]),
            "recent_invoice_documents",
            True,
        ),
        (upkeep.apply_inbox_run, "invoice_documents", True),
        (ledger.build_ledger, "ledger", True),
        (streams.stream_invoice_documents, "invoice_documents", False),
        (streams.stream_monthly_revenue, "revenue_by_month", False),
    ],
)
def test_commit_waits_for_delayed_warning(
    spark, books, output_dir, monkeypatch, job, table, overlaps
):
    table_dir = Path(output_dir, table)
    commits_before_warning = []

    def delayed_warning(*_) -> None:
        deadline = time.monotonic() + 120
        while overlaps and not any(table_dir.glob("commit=*/_SUCCESS")):
            assert time.monotonic() < deadline
            time.sleep(0.1)
        time.sleep(1 if overlaps else 4)
        commits_before_warning.append(list(table_dir.glob("commit=*/_commit.json")))

    monkeypatch.setattr(ledger_operators.log, "warning", delayed_warning)
    job(spark, books, output_dir)
    assert commits_before_warning == [[]] and any(
        table_dir.glob("commit=*/_commit.json")
    )


def test_stream_warns_of_duplicate_invoice_number_across_runs(
    spark, tmp_path, output_dir, caplog
):
    books_dir = write_books(tmp_path, client_register=[], issuer_profile=[ISSUER])
    warned = []
    (tmp_path / "invoices.parquet").mkdir()
    for row_id in (1, 2):
        batch = make_arrow_table("invoices", [{"row_id": row_id, "invoice_no": 7}])
        pq.write_table(batch, tmp_path / "invoices.parquet" / f"{row_id}.parquet")
        streams.stream_invoice_documents(spark, books_dir, output_dir)
        warned.append("occur more than once" in caplog.text)
    assert warned == [False, True]


def test_cli_report_warns_of_duplicate_invoice_numbers(
    spark, books, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["last_months", books])
    assert "1 invoice numbers occur more than once" in caplog.text
