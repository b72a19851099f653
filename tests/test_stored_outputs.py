"""Test the outputs that jobs persist, including their behavior on reruns."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from tallybook.plans import audit, documents, ledger, payments, receivables, timesheets
from tallybook.sources.tables import Outputs
from tests.awkward_books import ISSUER
from tests.support import collect_multiset, query, records, collect_tuples, write_books


@pytest.fixture
def outputs(spark, output_dir) -> Outputs:
    return Outputs(spark, output_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ledger.build_ledger, "ledger"),
        (documents.invoice_documents, "invoice_documents"),
        (documents.recent_invoice_documents, "invoice_documents"),
        (payments.statement_transactions, "transactions"),
        (timesheets.draft_invoices_from_time, "draft_invoices"),
        (receivables.update_paid_list, "paid_overrides"),
    ],
)
def test_rerun_is_idempotent(spark, awkward, outputs, job, table):
    first, second = (
        collect_multiset(job(spark, awkward, outputs.folder)) for _ in range(2)
    )
    assert first == second == collect_multiset(outputs.table(table).read())


@pytest.mark.parametrize(
    "job",
    [
        documents.invoice_documents,
        documents.recent_invoice_documents,
        partial(documents.invoice_document_by_number, invoice_no=1),
        documents.invoice_pdf_export,
        documents.issuing_warnings,
    ],
)
def test_document_jobs_warn_when_client_join_duplicates_invoice_number(
    spark, tmp_path, caplog, job
):
    invoices = [{"invoice_no": 1, "issued_on": "2024-06-14", "client_key": "alfa"}]
    clients = [{"client_key": "alfa"}] * 2
    books_dir = write_books(
        tmp_path, invoices=invoices, client_register=clients, issuer_profile=[ISSUER]
    )
    assert job(spark, books_dir).count() == 1 and "occur more than once" in caplog.text


@pytest.mark.parametrize("job", [ledger.build_ledger, ledger.duplicate_invoice_numbers])
@pytest.mark.parametrize("numbers", [(1, 2, None, None), (1, 1)])
def test_warns_only_for_duplicate_non_null_invoice_numbers(
    spark, tmp_path, caplog, job, numbers
):
    job(
        spark,
        write_books(
            tmp_path,
            invoices=[{"invoice_no": number} for number in numbers],
            client_register=[],
        ),
    )
    assert ("occur more than once" in caplog.text) == (numbers == (1, 1))


def test_document_upsert_preserves_other_documents(spark, tmp_path, outputs):
    def write_invoice_books(name: str, *invoices: tuple) -> str:
        rows = records("invoice_no issued_on client_key", *invoices)
        return write_books(
            tmp_path / name, invoices=rows, client_register=[], issuer_profile=[ISSUER]
        )

    old_dir = write_invoice_books(
        "old", (1, "2022-01-01", "old"), (2, "2023-01-01", "old"), (3, None, "old")
    )
    new_dir = write_invoice_books(
        "new",
        (1, "2021-01-01", "new"),
        (2, "2025-03-09", "new"),
        (3, "2025-03-08", "new"),
    )
    documents.invoice_documents(spark, old_dir, outputs.folder)
    documents.invoice_document_by_number(spark, new_dir, outputs.folder, invoice_no=1)
    documents.recent_invoice_documents(
        spark, new_dir, outputs.folder, as_of=date(2025, 3, 10), days=2
    )
    assert documents.invoice_document_by_number(
        spark, new_dir, outputs.folder, invoice_no=99
    ).isEmpty()

    stored_rows = sorted(collect_tuples(outputs.documents().read()))
    assert [row[:3] for row in stored_rows] == [
        (1, 2021, "1_new"),
        (2, 2025, "2_new"),
        (3, None, "3_old"),
    ]
    assert all(body.endswith("\n\n") for *_, body in stored_rows)
    assert any(
        Path(outputs.documents().path).glob("commit=*/issue_year=2022/*.parquet")
    )


@pytest.mark.parametrize(
    ("issuers", "complaint"),
    [([], "there is none"), ([ISSUER] * 2, "More than one row")],
)
def test_invoice_documents_requires_exactly_one_issuer(
    spark, tmp_path, outputs, issuers, complaint
):
    books_dir = write_books(
        tmp_path,
        invoices=[{"invoice_no": 1}],
        client_register=[],
        issuer_profile=issuers,
    )
    with pytest.raises(Exception, match=complaint):
        documents.invoice_documents(spark, books_dir, outputs.folder)
    assert not outputs.documents().exists()


def test_paid_list_is_append_only(spark, tmp_path, outputs):
    def run_update(name: str, paid_invoice_no: int, line: str) -> list[tuple]:
        books_dir = write_books(
            tmp_path / name,
            invoices=[{"invoice_no": number} for number in (11, 22, 33, 44)],
            paid_overrides=[{"invoice_no": paid_invoice_no}],
            statement_lines=[{"line": line}],
        )
        return sorted(
            collect_tuples(
                receivables.update_paid_list(spark, books_dir, outputs.folder),
                "invoice_no",
                "origin",
            )
        )

    assert run_update("first", 11, "VS:22") == [(11, "listed"), (22, "statement")]
    assert run_update("second", 22, "11 a 33") == [
        (11, "listed"),
        (22, "statement"),
        (33, "statement"),
    ]


def test_paid_status_persists_after_statements_are_removed(spark, tmp_path):
    invoices = [
        {"invoice_no": number, "due_on": "2024-01-01"} for number in (11, 22, 33, 44)
    ]
    books_dir = write_books(
        tmp_path,
        invoices=invoices,
        client_register=[],
        paid_overrides=[{"invoice_no": 11}],
        statement_lines=[{"line": "VS:22"}],
    )
    receivables.update_paid_list(spark, books_dir, books_dir)
    write_books(tmp_path, statement_lines=[])
    assert collect_tuples(
        receivables.unpaid_invoices(spark, books_dir), "invoice_no"
    ) == [(33,), (44,)]
    write_books(tmp_path, paid_overrides=[{"invoice_no": 44}])
    assert collect_tuples(
        receivables.unpaid_invoices(spark, books_dir), "invoice_no"
    ) == [(33,)]


def test_invoice_renumbering_is_idempotent(spark, awkward, outputs):
    first, second = (
        collect_multiset(
            ledger.renumber_clashing_invoices(spark, awkward, outputs.folder)
        )
        for _ in range(2)
    )
    renumbered_df = outputs.table("invoices").read()
    assert first == second and collect_multiset(renumbered_df, "row_id") == Counter(
        query(awkward, "SELECT row_id FROM invoices")
    )
    assert renumbered_df.filter("invoice_no IS NULL").isEmpty()
    assert ledger.renumber_clashing_invoices(spark, outputs.folder).isEmpty()


def test_every_invoice_row_either_passes_or_is_quarantined(spark, awkward, outputs):
    report = dict(
        collect_tuples(
            audit.ledger_quality_report(spark, awkward, outputs.folder),
            "check_name",
            "failed_rows",
        )
    )
    valid_df = outputs.table("checked_invoices").read()
    quarantined_df = outputs.quarantine("checked_invoices").read()
    assert collect_multiset(valid_df, "row_id") + collect_multiset(
        quarantined_df, "row_id"
    ) == Counter(query(awkward, "SELECT row_id FROM invoices"))
    assert (
        Counter(
            name
            for row in quarantined_df.collect()
            for name in (*row.failed_checks, "any")
        )
        == report
    )


def test_lines_with_an_amount_but_no_valid_date_are_quarantined(
    spark, tmp_path, outputs
):
    lines = [
        {"line": line}
        for line in ("2024-02-29;+1,00", "2023-02-29;+1,00", "-1,00", "2024-02-29")
    ]
    transactions_df = payments.statement_transactions(
        spark, write_books(tmp_path, statement_lines=lines), outputs.folder
    )
    assert collect_tuples(transactions_df, "line_no") == [(1,)]
    assert sorted(
        collect_tuples(outputs.quarantine("transactions").read(), "line_no")
    ) == [(2,), (3,)]


def test_unbillable_entries_are_quarantined(spark, tmp_path, outputs):
    entry = {
        "client_key": "alfa",
        "started_at": "2024-01-05",
        "duration": "2:00:00",
        "hourly_rate": 500,
    }
    time_log = [
        entry,
        *(entry | {column: None} for column in entry),
        entry | {"hourly_rate": 2**63 - 1},
    ]
    books_dir = write_books(tmp_path, time_log=time_log)
    drafts_df = timesheets.draft_invoices_from_time(
        spark, books_dir, outputs.folder, first_number=42
    )
    assert collect_tuples(drafts_df) == [
        ("alfa", date(2024, 1, 31), 42, date(2024, 2, 14), 1, 1000)
    ]
    quarantined_df = outputs.quarantine("draft_invoices").read()
    assert sorted(collect_tuples(quarantined_df, "entry_id", "problem")) == list(
        enumerate([*entry, "fee"], 2)
    )


def test_yearly_export_overwrites_previous_export(spark, tmp_path, output_dir):
    invoice = {
        "invoice_no": 1,
        "issued_on": "2023-05-06",
        "description": ' a,"b" ',
        "amount": 5,
    }
    ledger.export_yearly_books(
        spark, write_books(tmp_path / "old", invoices=[invoice]), output_dir
    )
    (csv_path,) = Path(output_dir).glob("yearly_books/book=2023/*.csv")
    assert csv_path.read_text("utf-8").splitlines() == [
        "číslo,vystavení,splatnost,odběratel,popis,částka",
        '1,2023-05-06,,," a,""b"" ",5.00',
    ]
    rerun_df = ledger.export_yearly_books(
        spark, write_books(tmp_path / "new", invoices=[{}]), output_dir
    )
    assert collect_tuples(rerun_df) == [("undated", *[None] * 6)]
    assert collect_tuples(
        spark.read.csv(f"{output_dir}/yearly_books", header=True), "book"
    ) == [("undated",)]


def test_yearly_export_round_trips_special_characters(spark, tmp_path):
    tokens = [
        "",
        " ",
        "\t",
        '"',
        ",",
        "\\",
        "\n",
        "\0",
        "#",
        "a",
        chr(0xFEFF),
        chr(0x2028),
    ]
    texts = sorted({a + b + c for a in tokens for b in tokens for c in tokens} - {""})
    books_dir = write_books(
        tmp_path, invoices=[{"client_key": text, "description": text} for text in texts]
    )
    exported_df = ledger.export_yearly_books(spark, books_dir)
    assert collect_multiset(exported_df, "client_key", "description") == Counter(
        zip(texts, texts)
    )
