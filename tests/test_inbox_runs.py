"""Tests for merging the daily inbox into the books, including interrupted runs. The input files are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallybook.operators.impact import CHANGED_TABLES
from tallybook.plans import documents, receivables
from tallybook.plans.upkeep import apply_inbox_run
from tallybook.session import configured
from tallybook.sources.books import Books
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.tables import Outputs
from tests.awkward_books import ISSUER
from tests.support import (
    collect_multiset,
    records,
    collect_tuples,
    write_books,
    write_files,
)

INBOX_FILES = {
    "faktury.csv": (
        "číslo,vystavení,splatnost,odběratel,částka\n"
        "7101,2024-05-01,2024-07-01,alfa,10\n7107,2024-05-01,2024-05-15,alfa,10\n"
        "7108,2024-06-01,2024-06-10,alfa,80\nx,,,,\n"
    ),
    "klienti.csv": "odběratel,sídlo\nbeta,Zlín\n",
    "zacatky.csv": "odběratel,začátek\ngama,2020-01-01\ngama,2021-01-01\n",
    "zaplaceno.json": "[7104]",
    "zaplaceno_vadné.json": "[7106",
    "vypisy/červen.txt": "VS:007105\nVS:007105\n",
}

# (invoice number, document change, unpaid before, unpaid after, duplicated). 7106 is untouched; 7107 is redelivered unchanged.
EXPECTED_AFFECTED_INVOICES = [
    (7101, "changed", True, False, False),
    (7102, "changed", True, True, False),
    (7103, "changed", False, False, True),
    (7104, "same", True, False, False),
    (7105, "same", True, False, False),
    (7108, "new", False, True, False),
]
EXPECTED_ROW_COUNTS = {
    "invoices": 8,
    "client_register": 4,
    "client_history": 2,
    "paid_overrides": 1,
    "statement_lines": 3,
}


@pytest.fixture
def books(tmp_path) -> str:
    client_keys = ["alfa", "beta", "gama", "alfa", "alfa", "alfa", "alfa"]
    invoice_rows = (
        (invoice_no, client_key, "2024-05-01", "2024-05-15", 10)
        for invoice_no, client_key in enumerate(client_keys, 7101)
    )
    client_rows = (
        ("alfa", "Cheb"),
        ("alfa", "Aš"),
        ("beta", "Brno"),
        (None, "Most"),
        (None, "Louny"),
    )
    return write_books(
        tmp_path / "books",
        invoices=records(
            "invoice_no client_key issued_on due_on amount", *invoice_rows
        ),
        client_register=records("client_key address", *client_rows),
        statement_lines=[{"file_name": "vypisy/červen.txt", "line": "VS:7103"}],
        issuer_profile=[ISSUER],
    )


@pytest.fixture
def inbox_dir(tmp_path) -> str:
    return write_files(tmp_path / "inbox", INBOX_FILES)


def affected(report_df) -> list[tuple]:
    return sorted(collect_tuples(report_df.drop("document_name", "body")))


def assert_applied_once(spark, books_dir: str) -> None:
    assert {
        name: Books(spark, books_dir).read(name).count() for name in CHANGED_TABLES
    } == EXPECTED_ROW_COUNTS
    unpaid_df = Outputs(spark, books_dir).table("unpaid_report").read()
    assert collect_multiset(unpaid_df) == collect_multiset(
        receivables.unpaid_invoices(spark, books_dir)
    )
    assert collect_multiset(unpaid_df, "invoice_no") == Counter(
        [(7102,), (7106,), (7107,), (7108,)]
    )


def test_run_writes_complete_tables_to_separate_output_dir(
    spark, books, inbox_dir, output_dir, caplog
):
    outputs = Outputs(spark, output_dir)
    for _ in range(2):
        assert (
            affected(apply_inbox_run(spark, books, output_dir, inbox_dir))
            == EXPECTED_AFFECTED_INVOICES
        )
    assert_applied_once(spark, output_dir)
    assert sorted(collect_tuples(outputs.documents().read(), "invoice_no")) == [
        (7101,),
        (7102,),
        (7103,),
        (7108,),
    ]
    assert collect_tuples(outputs.quarantine("changed_invoices").read(), "record") == [
        ("x,,,,",)
    ]
    assert collect_tuples(outputs.quarantine("loaded_paid").read(), "record") == [
        ("[7106",)
    ]
    assert "1 invoice numbers occur more than once" in caplog.text
    assert Books(spark, books).invoices.count() == 7


def test_run_avoids_shuffling_document_text_and_writes_zstd_files(
    spark, books, inbox_dir, output_dir, monkeypatch
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path, **kwargs):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        assert (
            affected(apply_inbox_run(spark, books, output_dir, inbox_dir))
            == EXPECTED_AFFECTED_INVOICES
        )

    last_stage, earlier_stages = plans["affected"].split("Exchange hashpartitioning", 1)
    assert "DODAVATEL" in last_stage and "DODAVATEL" not in earlier_stages
    file_metadata = map(pq.read_metadata, Path(output_dir).rglob("part-*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_run_does_not_sort_documents_or_affected_rows_by_year(
    spark, books, inbox_dir, output_dir, monkeypatch
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path, **kwargs):
        original_parquet(writer, path, **kwargs)
        if path.endswith("/affected"):
            plans["affected"] = (
                writer._df._jdf.queryExecution().executedPlan().toString()
            )
        if "/invoice_documents/" in path:
            # A sort added by the writer appears only in the write command's plan.
            spark.read.parquet(path).createOrReplaceTempView("stored")
            writer._df.createOrReplaceTempView("issued")
            plans["documents"] = (
                spark.sql("EXPLAIN INSERT INTO stored BY NAME SELECT * FROM issued")
                .first()
                .plan
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    assert (
        affected(apply_inbox_run(spark, books, output_dir, inbox_dir))
        == EXPECTED_AFFECTED_INVOICES
    )
    assert "WriteFiles" in plans["documents"] and "Sort" not in plans["documents"]
    assert "Sort [issue_year" not in plans["affected"]


def test_documents_are_stored_once_across_many_years_including_null(
    spark, tmp_path, output_dir
):
    dated_rows = [
        (invoice_no, "alfa", f"{1950 + invoice_no % 50}-05-01")
        for invoice_no in range(100)
    ]
    edge_case_rows = [
        (100, "alfa", None),
        (100, "alfa", "2024-05-01"),
        (None, "alfa", "2024-05-01"),
        (101, None, None),
    ]
    csv_by_kind = {
        "clients": "odběratel,sídlo\nalfa,Cheb\n",
        "invoices": "číslo,částka\n102,10\n",
    }
    books_dir = write_books(
        tmp_path,
        invoices=records(
            "invoice_no client_key issued_on", *dated_rows, *edge_case_rows
        ),
        client_register=[],
        statement_lines=[],
        issuer_profile=[ISSUER],
        inbox_files=[
            {"file_name": kind, "file_kind": kind, "file_text": text}
            for kind, text in csv_by_kind.items()
        ],
    )
    report_df = apply_inbox_run(spark, books_dir, output_dir)
    stored_df = Outputs(spark, output_dir).documents().read()
    expected_years = [(invoice_no, 1950 + invoice_no % 50) for invoice_no in range(100)]
    assert collect_multiset(stored_df, "invoice_no", "issue_year") == Counter(
        [*expected_years, (100, None), (102, None)]
    )
    assert collect_multiset(stored_df.drop("issue_year")) == collect_multiset(
        report_df, "invoice_no", "document_name", "body"
    )


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, books, inbox_dir, monkeypatch
):
    documents.invoice_documents(spark, books, books)
    original_create_text = FileSystem.create_text
    second_commit = "commit=0000000002"
    failure_points = [
        "/inbox_runs/",
        f"/client_history/{second_commit}",
        "/invoice_documents/",
        f"/inbox_runs/{second_commit}",
    ]

    def create_text_or_fail(self, path, text):
        if failure_points and failure_points[0] in path:
            raise OSError(f"power cut at {failure_points.pop(0)}")
        original_create_text(self, path, text)

    monkeypatch.setattr(FileSystem, "create_text", create_text_or_fail)
    while failure_points:
        with pytest.raises(OSError, match="power cut"):
            apply_inbox_run(spark, books, books, inbox_dir)
    assert (
        affected(apply_inbox_run(spark, books, books, inbox_dir))
        == EXPECTED_AFFECTED_INVOICES
    )
    assert collect_multiset(
        Outputs(spark, books).documents().read()
    ) == collect_multiset(documents.invoice_documents(spark, books))

    assert apply_inbox_run(spark, books, books, inbox_dir).isEmpty()
    assert_applied_once(spark, books)
    Path(inbox_dir, "zaplaceno_vadné.json").write_text("[7106]")
    assert affected(apply_inbox_run(spark, books, books, inbox_dir)) == [
        (7106, "same", True, False, False)
    ]
