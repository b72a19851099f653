"""Test that a quote that is never properly closed invalidates only its own line. All malformed files are synthetic."""

import random
from collections import Counter

import pytest

from tallybook.plans import inbox
from tallybook.session import configured
from tallybook.sources import scans
from tallybook.sources.inbox import FolderInbox, TableInbox
from tallybook.sources.splits import MAX_RECORD_BYTES
from tallybook.sources.tables import Outputs
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    get_reference_sql,
    collect_tuples,
    write_books,
    write_files,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def quote_state_after(line: str, state: str) -> str:
    """Return the parser state after `line`. `carried` means inside a quoted field continued from an earlier line."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "": "plain"},
        "plain": {",": "start", "": "plain"},
        "quoted": {'"': "after quote", "": "quoted"},
        "after quote": {'"': "quoted", ",": "start", "": "plain"},
        "carried": {'"': "after carried quote", "": "carried"},
        "after carried quote": {'"': "carried", ",": "start", "": "broken"},
        "broken": {"": "broken"},
    }
    for char in line.removesuffix("\r"):
        state = transitions[state].get(char, transitions[state][""])
    return "carried" if state == "quoted" else state


def parse_with_backtracking(text: str, max_bytes: int) -> list[tuple[str, str | None]]:
    lines, records = text.split("\n"), []
    while lines:
        consumed = 1
        state = quote_state_after(lines[0], "start")
        while state == "carried" and consumed < len(lines):
            consumed, state = consumed + 1, quote_state_after(
                lines[consumed], "carried"
            )
        has_stray_quote = (
            state in ("carried", "broken")
            or consumed > 1
            and len("\n".join(lines[:consumed]).encode()) >= max_bytes
        )
        consumed = 1 if has_stray_quote else consumed
        if record := "\n".join(lines[:consumed]).removesuffix("\r"):
            records.append((record, "stray_quote" if has_stray_quote else None))
        del lines[:consumed]
    return records


def to_inbox_rows(files: dict[str, str], kind: str = "invoices") -> list[dict]:
    return [
        {"file_name": name, "file_kind": kind, "file_text": text}
        for name, text in files.items()
    ]


def make_csv_with_stray_quote(penultimate_description: str) -> str:
    valid_lines = "".join(f"{number},práce {number},10\n" for number in range(2, 200))
    return f'číslo,popis,částka\n1,"bez konce,10\n{valid_lines}200,{penultimate_description},10\n201,"dva\nřádky",10\n'


@pytest.mark.parametrize("max_bytes", [None, MAX_RECORD_BYTES, 400, 30])
def test_record_splitting_matches_backtracking_parser_on_random_input(
    spark, tmp_path, max_bytes
):
    rng = random.Random(max_bytes or 0)
    tokens = [
        '"',
        ',"',
        ',"',
        '",',
        '"\n',
        '"\r\n',
        '""',
        '","',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "ž" * 20,
        "y\n" * 120,
    ]
    files = {
        f"faktury{i}.csv": "číslo\n" + "".join(rng.choices(tokens, k=60))
        for i in range(25)
    }
    if max_bytes is None:
        source = TableInbox(make_df(spark, "inbox_files", to_inbox_rows(files)))
    else:
        source = FolderInbox(
            spark, write_files(tmp_path, files), max_record_bytes=max_bytes
        )
    with configured(spark, SMALL_SPLITS):
        records_df = source.csv_records("invoices")
    assert collect_multiset(
        records_df, "file_name", "record_no", "record", "flaw"
    ) == Counter(
        (name, record_no, *record)
        for name, text in files.items()
        for record_no, record in enumerate(
            parse_with_backtracking(text, max_bytes or MAX_RECORD_BYTES)[1:], 1
        )
    )


@pytest.mark.parametrize(
    ("written", "read", "max_bytes", "splitting"),
    [
        ('"tisk, vazba"', "tisk, vazba", MAX_RECORD_BYTES, {}),
        ('"tisk, vazba"', "tisk, vazba", MAX_RECORD_BYTES, SMALL_SPLITS),
        ("tisk", "tisk", 2000, SMALL_SPLITS),
        ('monitor 24"', 'monitor 24"', 2000, {}),
        ('monitor 24"', 'monitor 24"', 2000, SMALL_SPLITS),
    ],
)
def test_reads_all_invoices_after_stray_quote(
    spark, tmp_path, written, read, max_bytes, splitting
):
    inbox_dir = write_files(
        tmp_path, {"faktury.csv": make_csv_with_stray_quote(written)}
    )
    with configured(spark, splitting):
        scanned_df = scans.scan_invoices(
            spark, inbox_dir, strict=False, max_record_bytes=max_bytes
        )
    assert sorted(
        collect_tuples(scanned_df, "record_no", "invoice_no", "description", "problem")
    ) == [
        (1, None, None, "stray_quote"),
        *((number, number, f"práce {number}", None) for number in range(2, 200)),
        (200, 200, read, None),
        (201, 201, "dva\nřádky", None),
    ]


def test_preserves_multiline_address_between_stray_quotes(spark, tmp_path, output_dir):
    address = 'Dům "U Lva"\r\n' + "patro, dveře\r\n\r\n" * 40 + "Praha"
    escaped = address.replace('"', '""')
    files = {
        "klienti.csv": f'odběratel,sídlo\r\nalfa,"Cheb\r\nbeta,Aš\r\ngama,"{escaped}"\r\n"delta,Zlín\r\néta,Brno'
    }
    books_dir = write_books(
        tmp_path / "table", inbox_files=to_inbox_rows(files, "clients")
    )
    for source in (books_dir, write_files(tmp_path / "folder", files)):
        with configured(spark, SMALL_SPLITS):
            valid_df = inbox.load_client_files(spark, source, output_dir).filter(
                "problem IS NULL"
            )
        assert sorted(collect_tuples(valid_df, "client_key", "address")) == [
            ("beta", "Aš"),
            ("gama", address),
            ("éta", "Brno"),
        ]
        quarantined = collect_tuples(
            Outputs(spark, output_dir)
            .quarantine("loaded_clients")
            .read()
            .drop("file_name")
        )
        assert sorted(quarantined) == [
            (1, "stray_quote", 'alfa,"Cheb'),
            (4, "stray_quote", '"delta,Zlín'),
        ]


def test_strict_scan_raises_on_stray_quote_and_lenient_scan_continues(spark, tmp_path):
    text = 'odběratel,začátek\nalfa,2020-01-01\n"beta,2021-01-01\ngama,2022-01-01\n"delta, s.r.o.",2023-01-01\n'
    inbox_dir = write_files(tmp_path, {"zacatky.csv": text})
    with pytest.raises(Exception, match="zacatky.csv, record 2: bad stray_quote"):
        scans.scan_client_history(spark, inbox_dir).collect()
    lenient_rows = collect_tuples(
        scans.scan_client_history(spark, inbox_dir, strict=False),
        "record_no",
        "client_key",
    )
    assert sorted(lenient_rows) == [
        (1, "alfa"),
        (2, None),
        (3, "gama"),
        (4, "delta, s.r.o."),
    ]


def test_splits_file_with_unclosed_quote_on_every_line_in_single_pass(spark):
    text = "číslo,popis\n" + '1","export bez vnějších uvozovek\n' * 200_000
    records_df = TableInbox(
        make_df(spark, "inbox_files", to_inbox_rows({"a": text}))
    ).csv_records("invoices")
    assert collect_tuples(records_df.groupBy("flaw").count()) == [
        ("stray_quote", 200_000)
    ]


@pytest.mark.parametrize(
    ("last_but_one", "warned"), [('monitor 24"', True), ("tisk", False)]
)
def test_load_warns_when_two_stray_quotes_form_valid_quoted_field(
    spark, tmp_path, caplog, last_but_one, warned
):
    files = to_inbox_rows({"faktury.csv": make_csv_with_stray_quote(last_but_one)})
    inbox.load_invoice_files(spark, write_books(tmp_path, inbox_files=files))
    assert (
        "1 records may hide others inside quotes, first in faktury.csv, record 1;"
        in caplog.text
    ) == warned


def test_header_join_uses_broadcast_to_avoid_shuffling_records(spark, tmp_path):
    scanned_df = scans.scan_invoices(
        spark, write_files(tmp_path, {"faktury.csv": "číslo\n1\n"})
    )
    assert (
        "BroadcastHashJoin" in scanned_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_line_reconciliation_counts_all_lines_and_records_inside_quoted_fields(
    spark, tmp_path
):
    files = {
        "faktury_a.csv": make_csv_with_stray_quote("tisk"),
        "faktury_b.csv": make_csv_with_stray_quote('monitor 24"'),
        "faktury_c.csv": '"číslo,popis\n1,a\n\n2,b\n',
        "faktury_d.csv": 'číslo,"dlouhá\npoznámka"\r\n\r\nx,"a\r\n\r\nb"\r\n',
        "faktury_e.csv": "číslo\n",
    }
    books_dir = write_books(
        tmp_path / "table", inbox_files=to_inbox_rows(files), time_files=[]
    )
    for source in (write_files(tmp_path / "folder", files), books_dir):
        line_counts_df = inbox.csv_line_account(spark, source)
        assert sorted(collect_tuples(line_counts_df.drop("file_kind"))) == [
            ("faktury_a.csv", 203, 200, 201, 1, 1, 1, 0, 0),
            ("faktury_b.csv", 203, 2, 202, 0, 0, 0, 199, 0),
            ("faktury_c.csv", 3, 0, 0, 2, 2, 0, 0, 0),
            ("faktury_d.csv", 4, 0, 0, 1, 2, 0, 0, 0),
        ]
    assert_matches_sql(line_counts_df, books_dir, get_reference_sql("csv_line_account"))
    assert_matches_sql(
        inbox.load_invoice_files(spark, books_dir),
        books_dir,
        get_reference_sql("load_invoice_files"),
    )
