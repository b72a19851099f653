"""Check that rejected records are repaired only when the fix is unambiguous. The malformed records are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tallybook.plans.inbox import mend_rejected_records
from tallybook.plans.upkeep import apply_inbox_run
from tallybook.sources import scans
from tallybook.sources.books import Books
from tests.awkward_books import ISSUER
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_reference_sql,
    collect_tuples,
    write_books,
)

HEADERS = {
    "invoices": "číslo,vystavení,splatnost,odběratel,popis,částka",
    "clients": "sídlo,odběratel,název,poznámka",
    "history": "odběratel,začátek",
    "time": "záznam,odběratel,zahájení,hms,sazba",
}

# Each case is (malformed record, expected verdict, applied fixes, repaired record).
CASES = {
    "invoices": [
        ('1,,,a,"bez konce,10', "mended", "stray_quote", "1,,,a,bez konce,10.00"),
        (
            '2,,,a,"tisk, ""A4"", vazba,10',
            "mended",
            "stray_quote",
            '2,,,a,"tisk, ""A4"", vazba",10.00',
        ),
        (
            "3,,,a,tisk, vazba, dovoz,10",
            "mended",
            "unquoted_comma",
            '3,,,a,"tisk, vazba, dovoz",10.00',
        ),
        ("4,,,a,tisk,1250,50", "mended", "unquoted_comma,amount", "4,,,a,tisk,1250.50"),
        (
            '5,,,a,"dva\nřádky",10,,""',
            "mended",
            "trailing_commas",
            '5,,,a,"dva\nřádky",10.00',
        ),
        (
            "FA-6,7. 5. 2024,2024-6-1,a,x,",
            "mended",
            "invoice_no,issued_on,due_on",
            "6,2024-05-07,2024-06-01,a,x,",
        ),
        (
            '7.0, ,,a,x,"−1 250,- Kč"',
            "mended",
            "invoice_no,issued_on,amount",
            "7,,,a,x,-1250.00",
        ),
        ("8,,,a,kabel 12,34,50", "ambiguous", None, None),
        ("9,,,a,x,10,navíc", "unmendable", None, None),
        ("10,,,a,x", "unmendable", None, None),
        ("11,3/4/2024,,a,x,10", "unmendable", None, None),
        ("12,30.2.2024,,a,x,10", "unmendable", None, None),
        ("13,,,a,x,1.250", "unmendable", None, None),
        ("14,,,a,x,12 50", "unmendable", None, None),
        ("15.0,,,a,stará,10", "superseded", "invoice_no", "15,,,a,stará,10.00"),
        ("16.0,,,a,stará,10", "superseded", "invoice_no", "16,,,a,stará,10.00"),
        ("016.0,,,a,nová,10", "mended", "invoice_no", "16,,,a,nová,10.00"),
    ],
    "clients": [
        ("Dlouhá 5, Brno,alfa,Alfa,", "ambiguous", None, None),
        (
            "Dlouhá 5, Brno,alfa,Alfa,x",
            "mended",
            "unquoted_comma",
            'alfa,Alfa,,,"Dlouhá 5, Brno"',
        ),
        ("Aš,beta,Beta,volat, psát", "mended", "unquoted_comma", "beta,Beta,,,Aš"),
        ("Aš, gama, Gama, a.s.,x", "ambiguous", None, None),
        ('"Krátká 1, Aš",delta,Delta,x,navíc', "unmendable", None, None),
    ],
    "history": [
        ("alfa,1.2.2020", "mended", "started_on", "alfa,2020-02-01"),
        ("alfa,2021-01-01 00:00:00", "mended", "started_on", "alfa,2021-01-01"),
        ("beta,jaro 2019", "unmendable", None, None),
        ('"gama,2022-01-01', "mended", "stray_quote", "gama,2022-01-01"),
    ],
    "time": [
        (
            "1,a,31.3.2024 2:30,1:00,300 Kč",
            "mended",
            "started_at,hourly_rate",
            "1,a,2024-03-31 02:30:00,1:00,300",
        ),
        (
            "2,a,2024-01-01T10:00:00,1:00,",
            "mended",
            "started_at",
            "2,a,2024-01-01 10:00:00,1:00,",
        ),
        (
            "5,a,,1:00,1\N{NO-BREAK SPACE}200\N{NARROW NO-BREAK SPACE}Kč",
            "mended",
            "hourly_rate",
            "5,a,,1:00,1200",
        ),
        ("3,a,2024-01-01,1:00,300", "unmendable", None, None),
        ("4,a,,1:00,0,5", "ambiguous", None, None),
        (",a,,1:00,300", "unmendable", None, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def make_file_row(
        name: str, kind: str, lines: list[str], received_at: str = "2024-06-02"
    ) -> dict:
        text = "\n".join([HEADERS[kind], *lines])
        return {
            "file_name": name,
            "file_kind": kind,
            "file_text": text,
            "received_at": received_at,
        }

    *files, time_file = (
        make_file_row(kind, kind, [case[0] for case in cases])
        for kind, cases in CASES.items()
    )
    earlier_file = make_file_row("z", "invoices", ["1,,,a,dřívější,10"], "2024-06-01")
    later_file = make_file_row("a", "invoices", ["015,,,a,pozdější,10"], "2024-06-03")
    books_dir = write_books(
        tmp_path_factory.mktemp("inbox"),
        inbox_files=[*files, earlier_file, later_file],
        time_files=[time_file],
    )
    output_dir = str(tmp_path_factory.mktemp("output"))
    return mend_rejected_records(spark, books_dir, output_dir), books_dir, output_dir


@pytest.mark.parametrize("kind", CASES)
def test_rejected_records_get_expected_verdicts_and_repairs(run, kind):
    verdicts_df = run[0].filter(f"file_kind = '{kind}'").orderBy("record_no")
    assert (
        collect_tuples(verdicts_df, "record", "verdict", "fixes", "mended_record")
        == CASES[kind]
    )


def test_repair_results_match_reference_sql(run):
    assert_matches_sql(run[0], run[1], get_reference_sql("mend_rejected_records"))


def test_repaired_output_is_valid_inbox_without_superseded_records(spark, run):
    with ThreadPoolExecutor() as pool:
        readers = scans.scan_invoices, scans.scan_clients, scans.scan_client_history
        invoices_df, clients_df, history_df = pool.map(
            lambda scan: scan(spark, f"{run[2]}/mended"), readers
        )
    assert sorted(
        collect_tuples(invoices_df, "invoice_no", "issued_on", "description", "amount")
    ) == [
        (1, None, "bez konce", 10),
        (2, None, 'tisk, "A4", vazba', 10),
        (3, None, "tisk, vazba, dovoz", 10),
        (4, None, "tisk", Decimal("1250.50")),
        (5, None, "dva\nřádky", 10),
        (6, date(2024, 5, 7), "x", None),
        (7, None, "x", -1250),
        (16, None, "nová", 10),
    ]
    assert collect_multiset(clients_df, "client_key", "address") == Counter(
        [("alfa", "Dlouhá 5, Brno"), ("beta", "Aš")]
    )
    assert collect_multiset(history_df, "client_key") == Counter(
        [("alfa",), ("alfa",), ("gama",)]
    )


def test_repaired_records_are_merged_without_overwriting_newer_versions(
    spark, run, tmp_path
):
    invoices = [
        {"invoice_no": 1, "description": "dřívější"},
        {"invoice_no": 15, "description": "pozdější"},
    ]
    books_dir = write_books(
        tmp_path,
        invoices=invoices,
        client_register=[],
        statement_lines=[],
        issuer_profile=[ISSUER],
    )
    affected_df = apply_inbox_run(spark, books_dir, books_dir, f"{run[2]}/mended")
    expected_changes = {1: "changed"} | dict.fromkeys([2, 3, 4, 5, 6, 7, 16], "new")
    assert (
        dict(collect_tuples(affected_df, "invoice_no", "document_change"))
        == expected_changes
    )
    descriptions = dict(
        collect_tuples(Books(spark, books_dir).invoices, "invoice_no", "description")
    )
    assert (descriptions[1], descriptions[15], descriptions[16]) == (
        "bez konce",
        "pozdější",
        "nová",
    )
