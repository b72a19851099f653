"""Test reading spreadsheet CSV exports with per-file separators and encodings. All files are synthetic."""

import csv
import io
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tallybook.functions.csv import SEPARATORS
from tallybook.plans import inbox, upkeep
from tallybook.session import configured
from tallybook.sources import scans
from tallybook.sources.books import Books
from tallybook.sources.csv_files import line_account, read_records
from tallybook.sources.delivery import DeliveryLoader
from tallybook.sources.inbox import FolderInbox, TableInbox
from tallybook.sources.mending import mend_records
from tallybook.sources.tables import Outputs
from tests.awkward_books import ISSUER
from tests.support import (
    collect_multiset,
    make_df,
    collect_tuples,
    write_books,
    write_files,
)
from tests.test_encodings import save_file
from tests.test_stray_quotes import SMALL_SPLITS, to_inbox_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def written(rows: list[tuple], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    return buffer.getvalue()


def held(spark, text: str) -> TableInbox:
    return TableInbox(
        make_df(spark, "inbox_files", to_inbox_rows({"faktury.csv": text})),
        spreadsheets=True,
    )


@pytest.mark.parametrize("settings", [None, SMALL_SPLITS, SMALL_SPLITS | NO_BROADCAST])
def test_random_values_round_trip_across_mixed_dialects(spark, tmp_path, settings):
    rng = random.Random(3)
    tokens = [*SEPARATORS, '"', '";"', "\n", "\r\n", " ", "šťáva", "Ž" * 90]
    texts, expected = {}, Counter()
    for i, (separator, encoding) in enumerate(
        product(SEPARATORS, ["utf-8", "utf-8-sig", "cp1250"])
    ):
        name = f"{i}.csv"
        rows = [
            tuple("".join(rng.choices(tokens, k=4)) for _ in range(3)) for _ in range(8)
        ]
        texts[name] = "\r\n" * 200 * (i % 2) + written(
            [("sídlo", "odběratel", "název"), *rows], separator
        )
        save_file(tmp_path, name, texts[name].encode(encoding))
        expected.update(
            (name, record_no, *row, None) for record_no, row in enumerate(rows, 1)
        )
    if settings is None:
        source = TableInbox(
            make_df(spark, "inbox_files", to_inbox_rows(texts, "clients")),
            spreadsheets=True,
        )
    else:
        source = FolderInbox(spark, str(tmp_path), spreadsheets=True)
    with configured(spark, settings or {}):
        clients_df = read_records(source, "clients")
    assert (
        collect_multiset(
            clients_df,
            "file_name",
            "record_no",
            "address",
            "client_key",
            "client_name",
            "problem",
        )
        == expected
    )


def test_parses_locale_formats_and_quarantines_malformed_records_verbatim(
    spark, tmp_path, output_dir
):
    valid_lines = [
        "číslo;vystavení;popis;částka",
        "1;7.5.2024;tisk, vazba;1 250,50 Kč",
        '2; ;"a;b";-3,5',
    ]
    malformed_lines = {
        '3;;"bez konce, A4;10': "stray_quote",
        "2,3E+09;;x;1": "invoice_no",
        "5;3/4/2024;x;1": "issued_on",
        "6;;x;1,250": "amount",
        "7,,x,1": "field_count",
        ";;;": "blank",
    }
    inbox_dir = save_file(
        tmp_path,
        "faktury.csv",
        "\r\n".join([*valid_lines, *malformed_lines]).encode()
        + b"\r\n9;;Lhotk\xe1;1,5",
    )
    loaded_df = DeliveryLoader(
        FolderInbox(spark, inbox_dir, spreadsheets=True), Outputs(spark, output_dir)
    ).load("invoices")
    assert sorted(
        collect_tuples(
            loaded_df.filter("problem IS NULL"),
            "invoice_no",
            "issued_on",
            "description",
            "amount",
        )
    ) == [
        (1, date(2024, 5, 7), "tisk, vazba", Decimal("1250.50")),
        (2, None, "a;b", Decimal("-3.50")),
    ]
    quarantined = collect_tuples(
        Outputs(spark, output_dir).quarantine("loaded_invoices").read(),
        "record",
        "problem",
    )
    assert dict(quarantined) == malformed_lines | {"9;;Lhotk�;1,5": "encoding"}


def test_explicit_encoding_applies_unless_utf8_is_detected(spark, tmp_path):
    save_file(tmp_path, "faktury1.csv", "číslo;popis\n1;šťáva".encode("iso-8859-2"))
    save_file(tmp_path, "faktury2.csv", "splatnost;popis\n;šťáva".encode("iso-8859-2"))
    save_file(tmp_path, "faktury3.csv", "číslo;popis\n3;šťáva".encode())
    save_file(tmp_path, "faktury4.csv", b"\r\n")
    scanned_df = scans.scan_invoices(
        spark, str(tmp_path), encoding="iso-8859-2", spreadsheets=True
    )
    assert collect_tuples(scanned_df, "description") == [("šťáva",)] * 3


def test_decodes_cp1250_header_ending_in_utf8_lead_byte(spark, tmp_path):
    inbox_dir = save_file(
        tmp_path, "klienti.csv", "poznámka;ič\r\nx;007\r\n".encode("cp1250")
    )
    assert collect_tuples(
        scans.scan_clients(spark, inbox_dir, spreadsheets=True), "company_id"
    ) == [("007",)]


def test_scan_rejects_records_when_header_has_no_known_columns(spark, tmp_path):
    texts = "číslo;částka\n1;10\n2;1,5\n", "3,10\n4,20\n", "číslo,\n5,\n"
    files = {f"faktury{i}.csv": text for i, text in enumerate(texts, 1)}
    lenient_df = scans.scan_invoices(spark, write_files(tmp_path, files), strict=False)
    assert collect_multiset(lenient_df, "invoice_no", "problem") == {
        (None, "header"): 3,
        (5, None): 1,
    }
    with pytest.raises(Exception, match="faktury[12].csv, record [12]: bad header"):
        scans.scan_invoices(spark, str(tmp_path)).collect()


def test_record_repair_uses_detected_separator(spark):
    text = 'číslo;popis;částka\n1;"tisk, A4; vazba;10,5\n2;tisk; vazba;20\n3;tisk;1250;50\n4;x;1,5;;\n;;\n'
    assert sorted(
        collect_tuples(
            mend_records(held(spark, text), "invoices"),
            "record_no",
            "verdict",
            "values",
        )
    ) == [
        (1, "mended", ["1", None, None, None, "tisk, A4; vazba", "10.50"]),
        (2, "mended", ["2", None, None, None, "tisk; vazba", "20.00"]),
        (3, "unmendable", None),
        (4, "mended", ["4", None, None, None, "x", "1.50"]),
        (5, "unmendable", None),
    ]


def test_finds_records_inside_quoted_fields_using_detected_separator(
    spark, output_dir, caplog
):
    source = held(
        spark, 'číslo;popis;částka\n1;"bez konce;10\n2;tisk;20,5\n3;monitor 24";30\n'
    )
    assert collect_tuples(
        line_account(source, "invoices"), "record_like_lines", "unaccounted_lines"
    ) == [(2, 0)]
    DeliveryLoader(source, Outputs(spark, output_dir)).load("invoices")
    assert "1 records may hide others inside quotes" in caplog.text


def test_import_books_handles_mixed_dialects(spark, tmp_path, output_dir):
    save_file(
        tmp_path,
        "faktury.csv",
        "číslo;odběratel;částka\r\n1;žula;10,5\r\n;;\r\n".encode("cp1250"),
    )
    save_file(
        tmp_path,
        "zacatky.csv",
        "odběratel\tzačátek\nžula\t1. 2. 2020\n".encode("utf-8-sig"),
    )
    save_file(tmp_path, "hodiny.csv", "záznam,odběratel,sazba\n7,žula,300\n".encode())
    inbox.import_books(spark, str(tmp_path), output_dir, spreadsheets=True)
    books = Books(spark, output_dir)
    assert collect_tuples(books.invoices, "invoice_no", "client_key", "amount") == [
        (1, "žula", Decimal("10.50"))
    ]
    assert collect_tuples(books.history, "client_key", "started_on") == [
        ("žula", date(2020, 2, 1))
    ]
    assert collect_tuples(books.time_log, "entry_id", "client_key", "hourly_rate") == [
        (7, "žula", 300)
    ]


def test_inbox_spreadsheet_updates_existing_invoice(spark, tmp_path, output_dir):
    existing_invoices = [{"invoice_no": 1, "client_key": "žula", "amount": 10}]
    tables = {
        "invoices": existing_invoices,
        "client_register": [],
        "statement_lines": [],
        "issuer_profile": [ISSUER],
    }
    books_dir = write_books(tmp_path / "books", **tables)
    inbox_dir = save_file(
        tmp_path,
        "faktury.csv",
        "číslo;odběratel;částka\r\n1;žula;12,5\r\n".encode("cp1250"),
    )
    upkeep.apply_inbox_run(spark, books_dir, output_dir, inbox_dir, spreadsheets=True)
    assert collect_tuples(
        Books(spark, output_dir).invoices, "invoice_no", "amount"
    ) == [(1, Decimal("12.50"))]
