"""All jobs read a consistent, up-to-date view of the books across manual edits, repairs and merges."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallybook.plans import inbox, ledger, revenue, streams, upkeep
from tallybook.session import configured
from tallybook.sources.books import Books
from tallybook.sources.tables import CommitLog, Outputs
from tallybook.sources.working_copies import EditConflictError
from tallybook.streaming.editions import BooksRevisedError
from tests.awkward_books import ISSUER
from tests.support import (
    make_arrow_table,
    collect_multiset,
    records,
    collect_tuples,
    write_books,
    write_files,
)

# Rows 1 and 2 share an invoice number. The inbox file updates invoice 20 and inserts invoice 40.
INITIAL_ROWS = [
    (1, 10, "alfa", 1),
    (2, 10, "beta", 2),
    (3, 20, "alfa", 4),
    (4, 30, "alfa", 8),
]
CORRECTIONS = (
    "číslo,vystavení,odběratel,částka\n20,2024-05-01,alfa,16\n40,2024-05-01,alfa,32\n"
)
REVISED_ROWS = [
    (1, 10, 1, "entered"),
    (2, 900, 2, "renumbered"),
    (None, 20, 16, "merged"),
    (4, 30, 8, "entered"),
    (None, 40, 32, "merged"),
]


def invoices(*rows: tuple) -> list[dict]:
    dates = {"issued_on": "2024-05-01", "due_on": "2024-05-15"}
    return [
        row | dates for row in records("row_id invoice_no client_key amount", *rows)
    ]


def write_invoice_file(books: str, file_stem: str, *rows: tuple) -> None:
    Path(books, "invoices.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("invoices", invoices(*rows)),
        Path(books, "invoices.parquet", f"{file_stem}.parquet"),
    )


def write_initial_books(folder: Path) -> str:
    inbox_rows = [{"file_kind": "invoices", "file_text": CORRECTIONS}]
    books = write_books(
        folder,
        client_register=[],
        statement_lines=[],
        issuer_profile=[ISSUER],
        inbox_files=inbox_rows,
    )
    write_invoice_file(books, "first", *INITIAL_ROWS)
    return books


def apply_corrections(spark, books: str) -> None:
    ledger.renumber_clashing_invoices(spark, books, books, first_number=900)
    inbox.merge_invoice_corrections(spark, books, books)


def book(spark, books: str) -> Counter:
    return collect_multiset(
        upkeep.current_book(spark, books),
        "source_row",
        "invoice_no",
        "amount",
        "origin",
    )


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> str:
    books = write_initial_books(tmp_path_factory.mktemp("revised"))
    apply_corrections(spark, books)
    return books


@pytest.fixture
def books(original, tmp_path) -> str:
    """Copy the repaired and merged books to a new directory and return its path."""
    return str(shutil.copytree(original, tmp_path / "books"))


def test_source_table_is_not_read_when_files_are_unchanged(spark, original):
    assert book(spark, original) == Counter(REVISED_ROWS)
    assert not any(
        "invoices.parquet" in path
        for path in Books(spark, original).invoices.inputFiles()
    )


@pytest.mark.parametrize("in_the_same_file", [False, True])
def test_new_rows_are_appended_without_overwriting(spark, books, in_the_same_file):
    new_rows = [(5, 20, "alfa", 64), (6, None, None, 128)]
    write_invoice_file(
        books,
        *(("first", *INITIAL_ROWS) if in_the_same_file else ("second",)),
        *new_rows,
    )
    assert book(spark, books) == Counter(
        [*REVISED_ROWS, (5, 20, 64, "entered"), (6, None, 128, "entered")]
    )
    assert collect_multiset(
        upkeep.current_book(spark, books).filter("number_repeated"), "invoice_no"
    ) == {(20,): 2}
    assert revenue.revenue_summary(spark, books).first().current_year_revenue == 251
    assert set(collect_multiset(Books(spark, books).invoices, "row_id").values()) == {1}


def test_reapplying_corrections_is_incremental_and_adds_no_duplicates(spark, books):
    inbox.merge_invoice_corrections(spark, books, books)
    write_invoice_file(books, "second", (5, 30, "gama", 64))
    inbox.merge_invoice_corrections(spark, books, books)
    latest_append = sorted(Path(books, "invoices").glob("commit=*-append-*"))[-1]
    assert pq.read_table(latest_append, partitioning=None)["row_id"].to_pylist() == [5]

    apply_corrections(spark, books)
    Outputs(spark, books).table("invoices").compact()
    assert book(spark, books) == Counter([*REVISED_ROWS, (5, 901, 64, "renumbered")])


def test_manual_updates_and_deletes_are_applied(spark, books):
    write_invoice_file(books, "first", (1, 10, "alfa", 100), *INITIAL_ROWS[1:3])
    expected = Counter([(1, 10, 100, "entered"), *REVISED_ROWS[1:3], REVISED_ROWS[4]])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert book(spark, books) == expected
    inbox.merge_invoice_corrections(spark, books, books)
    assert book(spark, books) == expected


@pytest.mark.parametrize(
    ("row_id", "edited"),
    [(2, [(2, 10, "beta", 3)]), (3, [(3, 20, "alfa", 5)]), (3, [])],
    ids=str,
)
def test_editing_job_modified_row_raises_conflict_until_reverted(
    spark, books, row_id, edited
):
    write_invoice_file(
        books, "first", *(row for row in INITIAL_ROWS if row[0] != row_id), *edited
    )
    for job in (revenue.revenue_summary, streams.stream_duplicate_numbers):
        with pytest.raises(
            EditConflictError,
            match=f"1 hand-kept rows of invoices, from row_id {row_id} up",
        ):
            job(spark, books)
    write_invoice_file(books, "first", *INITIAL_ROWS)
    assert book(spark, books) == Counter(REVISED_ROWS)


def test_copy_in_another_directory_picks_up_new_rows_on_next_merge(
    spark, books, output_dir
):
    inbox.merge_invoice_corrections(spark, books, output_dir)
    write_invoice_file(books, "second", (5, 50, "alfa", 64))
    inbox.merge_invoice_corrections(spark, books, output_dir)
    books_copy = write_books(Path(output_dir), client_register=[])
    assert book(spark, books_copy) == Counter([*REVISED_ROWS, (5, 50, 64, "entered")])


def test_clients_added_after_merge_are_included(spark, tmp_path):
    register = records("client_key address", ("alfa", "Cheb"), ("alfa", "Aš"))
    inbox_rows = [{"file_kind": "clients", "file_text": "odběratel,sídlo\nbeta,Zlín\n"}]
    books = write_books(tmp_path, client_register=register, inbox_files=inbox_rows)
    inbox.merge_client_updates(spark, books, books)
    write_books(
        tmp_path, client_register=[*register, {"client_key": "gama", "address": "Brno"}]
    )

    expected = [("alfa", "Cheb"), ("beta", "Zlín"), ("gama", "Brno")]
    assert (
        sorted(collect_tuples(Books(spark, books).clients, "client_key", "address"))
        == expected
    )
    assert (
        sorted(
            collect_tuples(
                inbox.merge_client_updates(spark, books, books), "client_key", "address"
            )
        )
        == expected
    )
    assert (
        sorted(collect_tuples(Books(spark, books).clients, "client_key", "address"))
        == expected
    )


@pytest.mark.parametrize(
    ("job", "column", "stages"),
    [
        (streams.stream_monthly_revenue, "revenue", [[15], [59], [123]]),
        (streams.stream_duplicate_numbers, "invoice_no", [[10], [], [40]]),
        (
            streams.stream_unpaid_invoices,
            "amount",
            [[1, 2, 4, 8], [1, 2, 8], [1, 2, 8, 64]],
        ),
        (
            streams.stream_invoice_documents,
            "invoice_no",
            [[10, 20, 30], *[[10, 20, 30, 40, 900]] * 2],
        ),
    ],
)
def test_stream_rebuilds_after_revision_then_resumes(
    spark, tmp_path, output_dir, job, column, stages
):
    books, actual = write_initial_books(tmp_path), []
    for step in (
        lambda: None,
        lambda: apply_corrections(spark, books),
        lambda: write_invoice_file(books, "second", (5, 40, "alfa", 64)),
    ):
        step()
        actual.append(
            sorted(
                value
                for (value,) in collect_tuples(job(spark, books, output_dir), column)
            )
        )
    assert actual == stages
    assert len(list(Path(output_dir).glob("editions/*/commit=*-replace-*"))) == 2


def test_stream_detects_edit_and_recovers_from_crashes_during_rebuild(
    spark, tmp_path, output_dir, monkeypatch
):
    def run_report() -> list[tuple]:
        return collect_tuples(
            streams.stream_monthly_revenue(spark, books, output_dir), "revenue"
        )

    def add_and_crash(self, mode, write, **kwargs):
        if "batch" not in str(kwargs["label"]) or not crash_points:
            return original_add(self, mode, write, **kwargs)
        if crash_points.pop() == "after":
            original_add(self, mode, write, **kwargs)
        raise OSError("power cut")

    books = write_initial_books(tmp_path)
    crash_points = ["after", "before"]
    original_add = CommitLog.add
    assert run_report() == [(15,)]
    write_invoice_file(books, "first", (1, 10, "alfa", 100), *INITIAL_ROWS[1:])
    monkeypatch.setattr(CommitLog, "add", add_and_crash)
    for committed_revenue in (15, 114):
        with pytest.raises(Exception, match="power cut"):
            run_report()
        assert collect_tuples(
            Outputs(spark, output_dir).table("revenue_by_month").read(), "revenue"
        ) == [(committed_revenue,)]
    assert run_report() == [(114,)]


def test_running_stream_fails_on_concurrent_source_edit(
    spark, tmp_path, output_dir, monkeypatch
):
    def add_and_edit(self, mode, write, **kwargs):
        commit_dir = original_add(self, mode, write, **kwargs)
        if kwargs["label"]:
            write_invoice_file(books, "first", *INITIAL_ROWS[1:])
        return commit_dir

    books = write_initial_books(tmp_path)
    original_add = CommitLog.add
    monkeypatch.setattr(CommitLog, "add", add_and_edit)
    monkeypatch.setattr("tallybook.streaming.runner.CHECK_SECONDS", 1)
    with pytest.raises(BooksRevisedError):
        streams.stream_duplicate_numbers(
            spark, books, output_dir, every="200 milliseconds"
        )


def test_streams_process_imported_books_and_subsequent_appends(
    spark, tmp_path, output_dir
):
    files = {
        "faktury.csv": CORRECTIONS,
        "vypisy/květen.txt": "2024-05-02;+16,00;VS:20\n",
        "hodiny.csv": "záznam,odběratel,zahájení,hms,sazba\n1,alfa,2024-05-01 08:00:00,2:00:00,500\n",
    }
    books = str(tmp_path / "books")
    inbox.import_books(spark, write_files(tmp_path / "raw", files), books)
    assert collect_tuples(
        streams.stream_monthly_revenue(spark, books, output_dir), "revenue"
    ) == [(48,)]
    assert streams.stream_daily_receipts(spark, books, output_dir).count() == 1
    assert collect_tuples(
        streams.stream_time_billing(spark, books, output_dir), "logged_fees"
    ) == [(1000,)]

    write_invoice_file(books, "later", (3, 50, "alfa", 64))
    assert collect_tuples(
        streams.stream_monthly_revenue(spark, books, output_dir), "revenue"
    ) == [(112,)]
    write_invoice_file(books, "clashing", (2, 60, "alfa", 1))
    with pytest.raises(EditConflictError):
        Books(spark, books).read("invoices")
