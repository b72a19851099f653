"""End-to-end tests on a sole trader's synthetic raw files, checked against hand-calculated results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallybook import cli
from tallybook.operators import timesheets
from tallybook.operators.documents import build_payment_payloads
from tallybook.plans import documents, inbox, ledger, receivables, revenue
from tallybook.sources import scans
from tallybook.sources.tables import Table
from tests.awkward_books import ISSUER
from tests.support import make_df, collect_tuples, write_books, write_files

INPUT_FILES = {
    "faktury.csv": """\
číslo,vystavení,splatnost,odběratel,popis,částka
2024001,2024-01-31,2024-02-14,alfa,Konzultace,4000.00
2024002,2024-04-10,2024-04-24,beta,Školení,1200.75
2024002,2024-04-11,2024-04-25,alfa,Duplicitní číslo,300.00
2024003,2024-06-01,2024-06-15,gama,Neznámý klient,700.00
2024004,2024-06-08,2024-06-22,beta,Dobropis,-200.00
2024005,2024-06-09,2024-06-23,alfa,Podpora,900.00
""",
    "2023.csv": """\
částka,číslo,vystavení,splatnost,odběratel,popis
1000,2023001,2023-11-15,2023-11-29,alfa,Audit
2500.5,2023002,2023-12-31,2024-01-14,beta,Návrh /// Tisk
""",
    "klienti.csv": """\
odběratel,název,ič,dič,sídlo
alfa,Alfa s.r.o. /// účtárna,"00123456","CZ00123456","Hlavní 1, Brno"
beta,"Beta ""Plus"" a.s.","87654321",,"Dolní 2, Praha"
delta,Delta,"11111111",,"Luční 3, Zlín"
epsilon,Epsilon,"22222222",,"Polní 4, Cheb"
""",
    "klienti_zacatek_spoluprace.csv": "odběratel,začátek\nalfa,2021-03-01\nzeta,2020-01-01\n",
    "hodiny.csv": "záznam,odběratel,zahájení,hms,sazba\n1,alfa,2024-06-03 09:00:00,1:30:00,600\n",
    "zaplaceno.json": '["2023001", 999]',
    "konfigurace.json": """{"podnikatel": {
        "jméno": "Studio Příklad", "ič": "01234567", "sídlo": "Horní 3, Brno", "účet": "1000000005/0100",
        "banka": "Testovací banka", "výchozí_měna": "Kč", "důchod": "2030-01-31"}}""",
    "vypisy/a.csv": "2024-02-10,VS:002024001,4000,2024",
    "vypisy/b.html": "002<td>2023 002</td>",
}

EXPECTED_DOCUMENT = """\
FAKTURA Č. 2024005
==================

DATUM VYSTAVENÍ
09. 06. 2024

DODAVATEL
Studio Příklad
Horní 3, Brno
IČ: 01234567
(Není plátce DPH.)

ODBĚRATEL
Alfa s.r.o.
účtárna
Hlavní 1, Brno
IČ: 00123456
DIČ: CZ00123456

DODANÉ SLUŽBY
Podpora ---> 900.00 Kč

█ Celkem k úhradě: 900.00 Kč
█ Číslo účtu: 1000000005/0100 (Testovací banka)
█ Variabilní symbol: 2024005
█ Datum splatnosti: 23. 06. 2024

Děkuji a těším se na další spolupráci.
Začali jsme s ní před 3 lety, do důchodu mi zbývá 5 let a 7 měsíců:
2021 ▓▓▓▓▒▒▒▒▒▒ 2030"""

EXPECTED_UNPAID = [
    (date(2023, 12, 31), "beta", Decimal("2500.50"), 2023002),
    (date(2024, 4, 10), "beta", Decimal("1200.75"), 2024002),
    (date(2024, 4, 11), "alfa", Decimal("300.00"), 2024002),
]


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("raw"), INPUT_FILES)


@pytest.fixture(scope="module")
def books(spark, raw_folder, tmp_path_factory) -> str:
    books_dir = str(tmp_path_factory.mktemp("imported"))
    inbox.import_books(spark, raw_folder, books_dir)
    return books_dir


def test_ledger(spark, books):
    assert (
        ledger.join_clients(spark, books).count(),
        ledger.build_ledger(spark, books).count(),
    ) == (10, 11)
    assert collect_tuples(
        ledger.duplicate_invoice_numbers(spark, books), "invoice_no"
    ) == [(2024002,), (2024002,)]
    deduplicated = collect_tuples(
        ledger.first_row_per_invoice(spark, books), "invoice_no", "client_key", "amount"
    )
    assert len(deduplicated) == 7 and (2024002, "alfa", 300) in deduplicated


def test_revenue(spark, books):
    months = collect_tuples(revenue.last_months(spark, books))
    assert [amount for _, amount in months] == [
        1000,
        2500.5,
        4000,
        0,
        0,
        1500.75,
        0,
        1400,
    ]
    assert (months[0][0], months[3][0]) == (date(2023, 11, 30), date(2024, 2, 29))
    expected_quarters = [
        (date(2023, 12, 31), 3500),
        (date(2024, 3, 31), 4000),
        (date(2024, 6, 30), 2900),
    ]
    assert collect_tuples(revenue.last_quarters(spark, books)) == expected_quarters
    assert collect_tuples(revenue.revenue_summary(spark, books)) == [
        (2023, 3500, 2024, 6900, 1400, 2900, 966)
    ]
    assert collect_tuples(revenue.revenue_summary(spark, books, date(2023, 1, 1)))[0][
        :4
    ] == (2022, 0, 2023, 10401)


def test_unpaid_invoices_are_sorted_by_issue_date(spark, books, raw_folder):
    assert collect_tuples(receivables.unpaid_invoices(spark, books)) == EXPECTED_UNPAID
    assert (
        collect_tuples(inbox.unpaid_report_from_files(spark, raw_folder))
        == EXPECTED_UNPAID
    )


def test_renders_recent_invoice_documents(spark, books, raw_folder):
    expected = [(2024005, 2024, "2024005_alfa", EXPECTED_DOCUMENT)]
    assert collect_tuples(documents.recent_invoice_documents(spark, books)) == expected
    assert collect_tuples(inbox.documents_from_files(spark, raw_folder)) == expected


def test_retirement_countdown_pluralization(spark, books):
    countdowns = [
        text
        for _, text in sorted(
            collect_tuples(documents.retirement_countdown(spark, books))
        )
    ]
    assert countdowns[:3] == ["6 let a 2 měsíce", "6 let a 1 měsíc", "6 let"]


def test_bill_time_log_parses_durations_and_computes_fees(spark):
    cases = [
        ("01:30:00", 500, 5400, 750, "01:30:00 = 1,5 h = 750 korun"),
        ("10:00:00", 1, 36000, 10, "10:00:00 = 10,0 h = 10 korun"),
        ("1:30", 500, 90, 12, "00:1:30 = 0,025 h = 12 korun"),
        ("1:2:3", 600, 62, 10, "00:1:2:3 = 0,017 h = 10 korun"),
        ("11:00", 300, 660, 55, "00:11:00 = 0,183 h = 55 korun"),
        ("0:75:00", 400, 4500, 500, "0:75:00 = 1,25 h = 500 korun"),
        ("0:-9", 700, -9, -1, "00:0:-9 = -0,003 h = -1 korun"),
        ("30:00", 2**63 - 1, 1800, 2**62 - 1, f"00:30:00 = 0,5 h = {2**62 - 1} korun"),
        ("30:00", None, 1800, None, None),
        ("100:00", 500, None, None, None),
    ]
    time_log_df = make_df(
        spark,
        "time_log",
        [{"duration": case[0], "hourly_rate": case[1]} for case in cases],
    )
    billed_df = timesheets.bill_time_log(time_log_df).orderBy("entry_id")
    assert collect_tuples(billed_df, "seconds", "fee", "label") == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize(
    ("account", "payload"),
    [
        # Example Czech account from the IBAN registry.
        (
            "19-2000145399/0800",
            "SPD*1.0*ACC:CZ6508000000192000145399*AM:1234.50*X-VS:7",
        ),
        ("19-2000145399/800", None),
        ("19-2000145399/0800\n", None),
    ],
)
def test_payment_payload(spark, account, payload):
    invoices_df = make_df(spark, "invoices", [{"invoice_no": 7, "amount": "1234.5"}])
    issuer_df = make_df(spark, "issuer_profile", [ISSUER | {"account": account}])
    assert collect_tuples(build_payment_payloads(invoices_df, issuer_df)) == [
        (7, payload)
    ]


def test_cli_prints_or_saves_result(spark, books, output_dir, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["unpaid_invoices", books, "--as-of", "2024-06-16"])
    assert "2024003" in capsys.readouterr().out

    options = [
        "--as-of",
        "2024-06-15",
        "--output-dir",
        output_dir,
        "--save",
        f"{output_dir}/counts",
    ]
    cli.main(
        [
            "close_books_run",
            books,
            "--jobs",
            "last_months",
            "last_quarters",
            "bill_time_log",
            *options,
        ]
    )
    counts = sorted(collect_tuples(Table(spark, f"{output_dir}/counts").read()))
    assert counts == [("bill_time_log", 1), ("last_months", 8), ("last_quarters", 3)]


@pytest.mark.parametrize(
    ("command", "missing"),
    [
        ("revenue_summary", "--as-of"),
        ("invoice_document_by_number", "--output-dir and --invoice-no"),
        ("pdfs_from_files --output-dir out", "--as-of"),
        ("invoice_pdf_export", "--output-dir"),
    ],
)
def test_cli_reports_missing_required_options(capsys, command, missing):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "books"])
    assert capsys.readouterr().err.endswith(f"needs {missing}\n")


def test_cli_generates_pdf_from_raw_files(spark, raw_folder, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "pdfs_from_files",
            raw_folder,
            "--output-dir",
            output_dir,
            "--invoice-no",
            "2024005",
        ]
    )
    assert [file.name for file in Path(output_dir).rglob("*.pdf")] == [
        "2024005_alfa.pdf"
    ]


def test_client_and_history_scans_ignore_invoice_files(spark, raw_folder, tmp_path):
    assert scans.scan_clients(spark, raw_folder).count() == 4
    assert scans.scan_client_history(spark, raw_folder).count() == 2
    write_books(
        tmp_path, client_register=[{"client_key": "alfa", "client_name": "Alfa"}]
    )
    merged_df = inbox.merge_client_updates(
        spark, write_files(tmp_path, {"2023.csv": INPUT_FILES["2023.csv"]})
    )
    assert collect_tuples(merged_df, "client_name", "outcome") == [
        ("Alfa", "unchanged")
    ]
