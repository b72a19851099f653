"""Tests for loading and merging inbox files. The malformed files in these tests are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date

import pytest

from tallybook.operators.merges import DELIVERED_POSITION_OFFSET
from tallybook.plans import documents, inbox, revenue, timesheets
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS
from tallybook.session import configured
from tallybook.sources import scans, splits
from tallybook.sources.books import Books
from tallybook.sources.inbox import FolderInbox, TableInbox
from tallybook.sources.tables import Outputs
from tests import awkward_books
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    query,
    records,
    get_reference_sql,
    collect_tuples,
    write_books,
    write_files,
)

LOADERS = {
    "invoices": inbox.load_invoice_files,
    "clients": inbox.load_client_files,
    "history": inbox.load_history_files,
    "paid": inbox.load_paid_lists,
    "statement": inbox.load_statement_files,
    "config": inbox.load_issuer_configs,
}
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def read_delivered_files(books_dir: str, kind: str) -> dict[str, str]:
    return dict(
        query(
            books_dir,
            f"SELECT file_name, file_text FROM inbox_files WHERE file_kind = '{kind}'",
        )
    )


@pytest.mark.parametrize("kind", LOADERS)
def test_folder_load_with_small_splits_matches_reference_sql(
    spark, awkward, tmp_path, kind
):
    files = read_delivered_files(awkward, kind)
    nested_files = {
        f"{subfolder}/{name}": text
        for subfolder in ("starší", "rok=2023")
        for name, text in files.items()
    }
    inbox_dir = write_files(tmp_path / "došlá pošta", files | nested_files)
    with configured(spark, SMALL_SPLITS):
        assert_matches_sql(
            LOADERS[kind](spark, inbox_dir),
            awkward,
            get_reference_sql(LOADERS[kind].__name__),
        )


def test_statement_line_numbers_are_preserved_across_splits(spark, tmp_path):
    lines = [f"řádek {line_no}" * (line_no % 4) for line_no in range(1, 600)]
    text = "".join(
        line + ("\r\n", "\r", "\r\n", "\n")[line_no % 4]
        for line_no, line in enumerate(lines, 1)
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = collect_tuples(
            scans.scan_statements(spark, write_files(tmp_path, {"archiv": text})),
            "line_no",
            "line",
        )
    assert sorted(actual) == list(enumerate(lines, 1))


def test_parsed_records_match_python_csv_reader(spark, awkward):
    expected = {}
    for name, text in read_delivered_files(awkward, "invoices").items():
        rows = [
            row
            for row in csv.reader(
                io.StringIO(text.removeprefix(awkward_books.BOM), newline="")
            )
            if row
        ]
        for record_no, row in enumerate(rows[1:], 1):
            expected[name, record_no] = (
                len(row) == len(rows[0]),
                dict(zip(rows[0], row)).get("popis") or None,
            )

    loaded_rows = inbox.load_invoice_files(spark, awkward).collect()

    assert len(loaded_rows) == len(expected)
    for row in loaded_rows:
        field_count_matches, description = expected[row.file_name, row.record_no]
        assert (row.problem != "field_count", row.description) == (
            field_count_matches,
            None if row.problem else description,
        )


def test_long_files_and_fields_do_not_overflow_regex_stack(spark, tmp_path):
    count = 30_000
    text = "číslo,popis\n" + '1,"a\nb"\n' * count + '2,"' + 'ž""' * count + '"'
    files = records(
        "file_name file_kind file_text",
        ("a", "invoices", text),
        ("b", "paid", str(list(range(count)))),
    )
    books_dir = write_books(tmp_path, inbox_files=files)
    assert collect_multiset(
        inbox.load_invoice_files(spark, books_dir), "description"
    ) == {("a\nb",): count, ('ž"' * count,): 1}
    assert inbox.load_paid_lists(spark, books_dir).count() == count


def test_records_after_unclosed_quote_are_loaded(spark, tmp_path):
    text = 'číslo,popis\n1,"bez konce\n2,druhá\n3,třetí\n'
    books_dir = write_books(
        tmp_path / "table", inbox_files=[{"file_kind": "invoices", "file_text": text}]
    )
    for source in (books_dir, write_files(tmp_path / "folder", {"2024.csv": text})):
        loaded_rows = collect_tuples(
            inbox.load_invoice_files(spark, source), "invoice_no", "description"
        )
        assert {(2, "druhá"), (3, "třetí")} < set(loaded_rows)


def test_reloading_file_replaces_its_loaded_and_quarantined_records(
    spark, tmp_path, output_dir, caplog
):
    first_dir = write_files(
        tmp_path / "first",
        {"a.csv": "číslo\n1\nx\n", "b.csv": "číslo\n2\n", "c.csv": "číslo\n3\n"},
    )
    second_dir = write_files(
        tmp_path / "second", {"a.csv": "číslo\n1\n4\n", "b.csv": "číslo\n2,\n"}
    )
    outputs = Outputs(spark, output_dir)

    inbox.load_invoice_files(spark, first_dir, output_dir)
    assert collect_tuples(outputs.quarantine("loaded_invoices").read()) == [
        ("a.csv", 2, "invoice_no", "x")
    ]
    assert "could not be used" in caplog.text

    inbox.load_invoice_files(spark, second_dir, output_dir)
    assert sorted(
        collect_tuples(outputs.table("loaded_invoices").read(), "invoice_no")
    ) == [(1,), (3,), (4,)]
    assert collect_tuples(outputs.quarantine("loaded_invoices").read()) == [
        ("b.csv", 1, "field_count", "2,")
    ]


@pytest.mark.parametrize(
    ("kind", "text", "problem"),
    [
        ("paid", "[1, 2", "list_of_numbers"),
        ("config", '{"podnikatel": {"jméno": "A"}}', "issuer_company_id"),
    ],
)
def test_invalid_json_file_is_quarantined_with_raw_text(
    spark, tmp_path, output_dir, kind, text, problem
):
    LOADERS[kind](spark, write_files(tmp_path, {"a.json": text}), output_dir)
    assert collect_tuples(
        Outputs(spark, output_dir).quarantine(f"loaded_{kind}").read()
    ) == [("a.json", problem, text)]


def test_incremental_statement_load_does_not_duplicate_rows(
    spark, tmp_path, output_dir
):
    for files in ({"a.txt": "1\n1\n"}, {"b.html": "2"}):
        inbox.load_statement_files(spark, write_files(tmp_path, files), output_dir)
    stored_df = Outputs(spark, output_dir).table("loaded_statements").read()
    assert sorted(collect_tuples(stored_df, "file_name", "line")) == [
        ("a.txt", "1"),
        ("a.txt", "1"),
        ("b.html", "2"),
    ]


@pytest.mark.parametrize(
    "job", [inbox.load_history_files, inbox.load_paid_lists, inbox.documents_from_files]
)
def test_missing_files_produce_empty_result(spark, tmp_path, job):
    assert job(
        spark, write_files(tmp_path, {"faktury.csv": "číslo,vystavení\n1,2024-06-14\n"})
    ).isEmpty()


def test_scans_are_strict_by_default(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "faktury.csv": "číslo,vystavení\n1,\n2,2024-02-30\n",
            "zaplaceno.json": "[1, null]",
        },
    )
    with pytest.raises(Exception, match="faktury.csv, record 2: bad issued_on"):
        scans.scan_invoices(spark, f"{tmp_path}/faktury.csv").collect()
    with pytest.raises(Exception, match="zaplaceno.json: bad list_of_numbers"):
        scans.scan_paid_overrides(spark, f"{tmp_path}/zaplaceno.json").collect()
    permissive_df = scans.scan_invoices(spark, str(tmp_path), strict=False)
    assert sorted(
        collect_tuples(permissive_df, "record_no", "invoice_no", "problem")
    ) == [(1, 1, None), (2, None, "issued_on")]
    assert scans.scan_paid_overrides(spark, f"{tmp_path}/absent.json").isEmpty()


def test_parse_dates(spark):
    def parse(*texts: str | None) -> list[tuple]:
        return collect_tuples(
            scans.parse_dates(
                spark.createDataFrame([(text,) for text in texts], "day string"),
                ["day"],
            )
        )

    assert parse("2024-02-29", "", None) == [(date(2024, 2, 29),), (None,), (None,)]
    with pytest.raises(Exception, match="day is not a date: 2023-02-29"):
        parse("2023-02-29")


@pytest.mark.parametrize(
    ("job", "kind", "key", "columns"),
    [
        (inbox.merge_invoice_corrections, "invoices", "invoice_no", INVOICE_FIELDS),
        (
            inbox.merge_client_updates,
            "clients",
            "client_key",
            ("client_key", *CLIENT_DETAILS),
        ),
    ],
)
def test_merge_is_idempotent(spark, awkward, output_dir, job, kind, key, columns):
    outputs = Outputs(spark, output_dir)
    first_result, second_result = (
        collect_multiset(job(spark, awkward, output_dir), *columns) for _ in range(2)
    )
    books = Books(spark, output_dir)
    stored_df = (
        books.invoices
        if kind == "invoices"
        else books.clients.filter("client_key IS NOT NULL")
    )
    assert first_result == second_result == collect_multiset(stored_df, *columns)
    position_counts = collect_multiset(stored_df, stored_df.columns[0])
    assert set(position_counts.values()) == {1} and (None,) not in position_counts

    null_key_sql = f"SELECT file_name, record_no FROM ({get_reference_sql(LOADERS[kind].__name__)}) WHERE {key} IS NULL"
    quarantined_df = outputs.quarantine(f"changed_{kind}").read()
    assert collect_multiset(quarantined_df, "file_name", "record_no") == Counter(
        query(awkward, null_key_sql)
    )


def test_reissuing_replaces_only_changed_documents(spark, awkward, output_dir):
    before = dict(
        collect_tuples(
            documents.invoice_documents(spark, awkward, output_dir),
            "invoice_no",
            "body",
        )
    )
    changed = dict(
        collect_tuples(
            inbox.reissue_changed_documents(spark, awkward, output_dir),
            "invoice_no",
            "body",
        )
    )
    stored = collect_tuples(
        Outputs(spark, output_dir).documents().read(), "invoice_no", "body"
    )
    assert 0 < len(changed) < len(before)
    assert sorted(stored) == sorted((before | changed).items())


def test_reverting_address_updates_stored_document(spark, tmp_path, output_dir):
    def reissue_with_address(address: str) -> tuple[int, str]:
        books_dir = write_books(
            tmp_path / address,
            invoices=[{"invoice_no": 1, "client_key": "alfa"}],
            client_register=[{"client_key": "alfa", "address": "Cheb"}],
            issuer_profile=[awkward_books.ISSUER],
            inbox_files=[
                {
                    "file_kind": "clients",
                    "file_text": f"odběratel,sídlo\nalfa,{address}\n",
                }
            ],
        )
        changed_count = inbox.reissue_changed_documents(
            spark, books_dir, output_dir
        ).count()
        return changed_count, Outputs(spark, output_dir).documents().read().first().body

    (update_count, updated_body), (revert_count, reverted_body) = reissue_with_address(
        "Zlín"
    ), reissue_with_address("Cheb")
    assert (update_count, revert_count) == (1, 0)
    assert "Zlín" in updated_body and reverted_body == updated_body.replace(
        "Zlín", "Cheb"
    )


def test_downstream_jobs_read_merged_invoices_and_clients(spark, tmp_path):
    corrections = "číslo,vystavení,odběratel,částka\n2,2024-05-01,alfa,20\n3,2024-05-01,beta,300\n"
    books_dir = write_books(
        tmp_path,
        invoices=records(
            "invoice_no issued_on client_key amount",
            (1, "2024-05-01", "alfa", 1),
            (2, "2024-05-01", "alfa", 7),
        ),
        client_register=[{"client_key": "alfa"}] * 2,
        inbox_files=records(
            "file_name file_kind file_text",
            ("a", "invoices", corrections),
            ("b", "clients", "odběratel\nbeta"),
        ),
    )
    assert revenue.revenue_summary(spark, books_dir).first().current_year_revenue == 16
    inbox.merge_invoice_corrections(spark, books_dir, books_dir)
    inbox.merge_client_updates(spark, books_dir, books_dir)
    assert revenue.revenue_summary(spark, books_dir).first().current_year_revenue == 321
    client_rows = sorted(
        collect_tuples(Books(spark, books_dir).clients, "client_row", "client_key")
    )
    assert client_rows == [(1, "alfa"), (DELIVERED_POSITION_OFFSET + 1, "beta")]


def test_file_kind_detection_is_consistent_across_scans(spark, tmp_path):
    files = {
        "2023.csv": "číslo,odběratel\n1,alfa\n",
        "noví.CSV": "\nodběratel,název\nbeta,Beta\n",
        "klienti_omylem.csv": "číslo,odběratel,částka\n2,gama,5\n",
        "banka.csv": "datum,účet\n2024-01-01,1\n",
    }
    inbox_dir = write_files(tmp_path, files)
    invoices_df, clients_df = (
        scan(spark, inbox_dir, strict=False)
        for scan in (scans.scan_invoices, scans.scan_clients)
    )
    assert sorted(collect_tuples(invoices_df, "file_name", "problem")) == [
        ("2023.csv", None),
        ("banka.csv", "header"),
    ]
    assert sorted(collect_tuples(clients_df, "file_name", "problem")) == [
        ("klienti_omylem.csv", "header"),
        ("noví.CSV", None),
    ]
    assert set(
        collect_tuples(scans.scan_statements(spark, inbox_dir), "file_name")
    ) == {("banka.csv",)}


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    descriptions = [
        f"{'kabel ' * 30}{item}"
        for item in ('monitor 24"', "myš", "stůl", 'monitor 27"', "židle")
    ]
    text = "číslo,popis\n" + "".join(
        f"{invoice_no},{text}\n" for invoice_no, text in enumerate(descriptions)
    )
    books_dir = write_books(
        tmp_path / "table", inbox_files=[{"file_kind": "invoices", "file_text": text}]
    )
    with configured(spark, SMALL_SPLITS):
        for source in (
            books_dir,
            write_files(tmp_path / "folder", {"faktury.csv": text}),
        ):
            loaded_df = inbox.load_invoice_files(spark, source)
            assert sorted(
                collect_tuples(loaded_df, "invoice_no", "description")
            ) == list(enumerate(descriptions))


def test_table_and_folder_inboxes_split_randomly_quoted_csv_identically(
    spark, tmp_path
):
    rng = random.Random(1)
    fragments = ['"', ',"', '""', ",", "\n", "\n", "\r\n", "x" * 40, "y\n" * 90]
    files = {
        f"faktury{i}.csv": "číslo\n" + "".join(rng.choices(fragments, k=25))
        for i in range(40)
    }
    inbox_rows = [
        {"file_name": name, "file_kind": "invoices", "file_text": text}
        for name, text in files.items()
    ]
    inboxes = TableInbox(make_df(spark, "inbox_files", inbox_rows)), FolderInbox(
        spark, write_files(tmp_path, files)
    )
    with configured(spark, SMALL_SPLITS):
        table_records, folder_records = (
            collect_multiset(
                source.csv_records("invoices"), "file_name", "record_no", "record"
            )
            for source in inboxes
        )
    assert table_records == folder_records


def test_folder_is_scanned_only_once(spark, tmp_path, monkeypatch):
    executions, original_staged = [], splits.staged
    monkeypatch.setattr(
        splits,
        "staged",
        lambda df: executions.append(df._jdf.queryExecution()) or original_staged(df),
    )
    scanned_df = scans.scan_invoices(
        spark, write_files(tmp_path, {"faktury.csv": 'číslo,popis\n4,"a\nb"\n'})
    )
    assert collect_tuples(scanned_df, "record_no", "description") == [(1, "a\nb")]
    assert (
        sum(
            execution.executedPlan().toString().count("FileScan text")
            for execution in executions
        )
        == 1
    )


@pytest.mark.parametrize(
    ("kind", "name", "filled", "emptied"),
    [
        ("paid", "zaplaceno.json", "[1]", "[]"),
        ("invoices", "2024.csv", "číslo\n1\n", ""),
        ("statement", "a.txt", "1", ""),
    ],
)
def test_reloading_emptied_file_deletes_its_rows(
    spark, tmp_path, output_dir, kind, name, filled, emptied
):
    table = Outputs(spark, output_dir).table(
        "loaded_statements" if kind == "statement" else f"loaded_{kind}"
    )
    for text, expected_count in ((filled, 1), (emptied, 0)):
        LOADERS[kind](spark, write_files(tmp_path, {name: text}), output_dir)
        assert table.read().count() == expected_count


def test_time_exports_are_billed_once_and_merged_into_time_log(spark, tmp_path):
    books_dir = write_books(
        tmp_path / "books",
        time_log=[{"entry_id": 1, "duration": "1:00:00", "hourly_rate": 100}],
    )
    export_csv = (
        "sazba,záznam,hms\n600,7,1:00:00\n600,007,0:30:00\n600,,1:00:00\nx,8,1:00:00\n"
    )
    for _ in range(2):
        billed_df = inbox.time_billing_from_files(
            spark, write_files(tmp_path / "raw", {"červen.csv": export_csv}), books_dir
        )
    expected = [
        (1, "superseded", None),
        (2, "current", 300),
        (3, "entry_id", None),
        (4, "hourly_rate", None),
    ]
    assert sorted(collect_tuples(billed_df, "record_no", "status", "fee")) == expected
    assert sorted(collect_tuples(timesheets.time_entry_fees(spark, books_dir))) == [
        (1, 100),
        (7, 300),
    ]
    assert collect_tuples(
        Outputs(spark, books_dir).table("priced_time").read(), "entry_id", "fee"
    ) == [(7, 300)]
    assert Outputs(spark, books_dir).quarantine("loaded_time").read().count() == 2
