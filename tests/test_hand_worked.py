"""Test audit, payment and reporting jobs against hand-calculated results on small synthetic datasets."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tallybook.cli import JOBS
from tests.awkward_books import ISSUER
from tests.support import records, collect_tuples, write_books


class Case(NamedTuple):
    """A job's inputs and expected rows, with dates as strings. `columns` selects what to compare (default: all)."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = ""
    options: dict = {}
    ordered: bool = False


def invoices(columns: str, *rows: tuple) -> dict[str, list[dict]]:
    return {"invoices": records(columns, *rows)}


def make_client_register(*keys: str | None) -> dict[str, list[dict]]:
    return {
        "client_register": [
            {"client_key": key, "client_name": f"Name {i % 2}"}
            for i, key in enumerate(keys)
        ]
    }


def history(*rows: tuple) -> dict[str, list[dict]]:
    return {"client_history": records("client_key started_on", *rows)}


def statement(*lines: str) -> dict[str, list[dict]]:
    return {"statement_lines": [{"line": line} for line in lines]}


def paid(*numbers: int) -> dict[str, list[dict]]:
    return {"paid_overrides": [{"invoice_no": number} for number in numbers]}


# 701 is paid late in two parts, one of them downloaded twice; 702 is overpaid early; 703 is open; 704 is a credit note.
PAYMENTS = invoices(
    "invoice_no client_key issued_on due_on amount",
    (701, "a", "2024-01-10", "2024-01-20", 100),
    (702, "a", "2024-02-05", "2024-02-29", 50),
    (703, "a", "2024-03-01", "2024-03-31", 70),
    (704, "b", "2024-03-01", "2024-03-31", -5),
) | statement(
    "2024-01-25;+40,00;1/0100;VS:00701",
    "2024-01-25;+40,00;1/0100;VS:00701",
    "2024-02-05;+60,00;VS:701",
    "2024-02-27;+80,00;VS:702",
    "2024-03-02;-70,00;VS:703",
    "2024-02-30;+70,00;VS:703",
)

# Maps each description to its expected wrapped text. The first has 60 characters and the second 61.
WRAPPED_DESCRIPTIONS = {
    f"{'a' * 29}: {'b' * 29}": f"{'a' * 29}: {'b' * 29}",
    f"{'a' * 29}: {'b' * 30}": f"{'a' * 29}:\n{'b' * 30}",
    f"{'ž' * 30} {'😀' * 29}": f"{'ž' * 30} {'😀' * 29}",
    f"{'ž' * 30} {'😀' * 30}": f"{'ž' * 30}\n{'😀' * 30}",
    f" Web : {'b' * 50}: od 9:00 ": f"Web:\n{'b' * 50}: od 9:00",
    f"jedna dvě tři čtyři {'p' * 50}": f"jedna dvě\ntři čtyři {'p' * 50}",
    f"dvě  mezery {'x' * 50}": f"dvě \nmezery {'x' * 50}",
    "x" * 61: "\n" + "x" * 61,
    " sazba /// tisk///": "sazba\ntisk\n",
    f"{'a' * 60}: b /// c": f"{'a' * 60}: b\nc",
    None: "",
}
CZK_ISSUER_TABLES = {
    "issuer_profile": [ISSUER | {"account": "19-2/0800", "currency": "Kč"}]
}
BILLED = invoices(
    "client_key issued_on amount",
    ("a", "2023-12-31", "10.50"),
    ("a", "2024-02-01", 20),
    ("a", "2024-03-31", "29.50"),
    ("b", "2024-03-01", 20),
    ("b", "2024-03-02", None),
    ("c", None, None),
    (None, "2024-03-01", 20),
)

CASES = {
    "wrap_descriptions": Case(
        invoices("invoice_no description", *enumerate(WRAPPED_DESCRIPTIONS)),
        list(enumerate(WRAPPED_DESCRIPTIONS.values())),
    ),
    "payment_requests": Case(
        invoices(
            "invoice_no client_key amount",
            *[
                (1, None, 5),
                (1, "b", 10),
                (1, "a", 20),
                (1, "a", 30),
                (2, "a", None),
                (2, "a", 40),
                (None, "a", 50),
            ],
        )
        | CZK_ISSUER_TABLES,
        [(1, "19-2/0800", 20), (2, "19-2/0800", None)],
    ),
    "join_history": Case(
        make_client_register("a", "a", None, "only registered")
        | history(
            ("a", "2020-01-01"), ("a", None), (None, "2021-01-01"), ("A", "2022-01-01")
        ),
        [
            *((client_row, "a", 1, "2020-01-01") for client_row in (1, 2)),
            *((client_row, "a", 2, None) for client_row in (1, 2)),
            (3, None, 3, "2021-01-01"),
            (4, "only registered", None, None),
            (None, "A", 4, "2022-01-01"),
        ],
        "client_row client_key history_row started_on",
    ),
    "flag_history": Case(
        invoices("client_key", ("a",), (None,), ("undated",), ("A",), ("",))
        | history(
            ("a", "2020-01-01"),
            ("a", "2021-01-01"),
            (None, "2020-01-01"),
            ("undated", None),
        ),
        [(1, True), (2, True), (3, True), (4, False), (5, False)],
        "row_id has_history",
    ),
    "invoice_by_number": Case(
        invoices("invoice_no client_key", (7, "a"), (8, "a"), (7, "unknown"))
        | make_client_register("a", "b", "a")
        | history(("a", None), ("a", None), ("b", None)),
        [(1, 1, 1), (1, 1, 2), (1, 3, 1), (1, 3, 2), (3, None, None)],
        "row_id client_row history_row",
        {"invoice_no": 7},
    ),
    "client_size_ranking": Case(
        BILLED,
        [
            ("a", 3, 60, 1, 0.6, 0.6),
            ("b", 2, 20, 2, 0.2, 0.8),
            (None, 1, 20, 3, 0.2, 1),
            ("c", 1, 0, 4, 0, 1),
        ],
    ),
    "client_monthly_revenue": Case(
        BILLED,
        [
            ("a", "2023-12-31", 10.5, 10, 10),
            ("a", "2024-01-31", 0, 10, 5),
            ("a", "2024-02-29", 20, 30, 10),
            ("a", "2024-03-31", 29.5, 49, 16),
            ("b", "2024-03-31", 20, 20, 20),
        ],
    ),
    "top_clients_per_quarter": Case(
        invoices(
            "client_key issued_on amount",
            *((key, "2024-01-01", 5) for key in "kjihgfedcba"),
            *[
                ("k", "2024-03-31", 1),
                ("a", "2024-10-01", None),
                (None, "2024-01-01", 99),
                ("j", None, 99),
            ],
        )
        | make_client_register("k", "k"),
        [
            ("2024-03-31", 1, "k", "Name 0", 6),
            *(
                ("2024-03-31", rank, key, None, 5)
                for rank, key in enumerate("abcdefghi", 2)
            ),
            ("2024-12-31", 1, "a", None, 0),
        ],
    ),
    "cohort_revenue": Case(
        BILLED
        | history(
            ("a", "2024-01-01"),
            ("a", "2010-01-01"),
            ("b", "2024-12-31"),
            ("d", "2024-05-05"),
            ("c", None),
        ),
        [(2024, -1, 3, 1, 10.5), (2024, 0, 3, 2, 69.5)],
    ),
    "client_entity_groups": Case(
        BILLED
        | {
            "client_register": records(
                "client_key company_id vat_id",
                *[
                    ("c", "01", None),
                    ("b", "01", ""),
                    ("b", None, "CZ1"),
                    ("a", "", "CZ1"),
                ],
                *[("d", "1", ""), ("e", "CZ1", "CZ2"), (None, "01", "CZ2")],
            )
        },
        [
            ("a", "a", 3, 80),
            ("b", "a", 3, 80),
            ("c", "a", 3, 80),
            ("d", "d", 1, 0),
            ("e", "e", 1, 0),
        ],
    ),
    "multi_item_invoices": Case(
        invoices(
            "row_id invoice_no client_key due_on description amount",
            *[
                (9, 1, None, "2024-02-01", "tisk", "2.5"),
                (3, 1, None, "2024-03-01", "sazba", 10),
            ],
            *[
                (5, 1, None, None, None, None),
                (6, 1, "b", None, "vazba", None),
                (7, None, None, None, "nic", 1),
            ],
        )
        | CZK_ISSUER_TABLES,
        [
            (
                1,
                None,
                None,
                "2024-02-01",
                3,
                12.5,
                "sazba ---> 10.00 Kč\n --->  Kč\ntisk ---> 2.50 Kč",
            ),
            (1, "b", None, None, 1, 0, "vazba --->  Kč"),
        ],
    ),
    "revenue_report_from_files": Case(
        {
            "inbox_files": records(
                "file_name file_kind file_text",
                (
                    "1",
                    "invoices",
                    "vystavení,odběratel,částka\n2024-01-31,a,10\n2024-04-31,a,99\n,a,99\n",
                ),
                ("2", "invoices", "částka,vystavení\n2.50,2024-03-01\n,2024-03-02\n"),
                ("3", "clients", "odběratel\na\na\n"),
            )
        },
        [("2024-01-31", 2, 20), ("2024-02-29", 0, 0), ("2024-03-31", 2, 2.5)],
    ),
    "late_entry_restatements": Case(
        invoices(
            "issued_on recorded_at amount",
            *[
                ("2024-01-15", "2023-12-01", 1),
                ("2024-01-15", "2024-01-31 23:59:59", 2),
            ],
            *[
                ("2024-01-31", "2024-02-01", 4),
                ("2024-01-01", "2024-02-29 23:59:59", None),
            ],
            *[
                ("2024-01-15", "2024-05-05", -8),
                ("2024-02-15", "2024-02-16", 16),
                (None, "2024-05-05", 32),
            ],
        ),
        [
            ("2024-01-31", "2024-02-29", 2, 4, 7),
            ("2024-01-31", "2024-05-31", 1, -8, -1),
        ],
    ),
    "logged_versus_invoiced": Case(
        BILLED
        | {
            "time_log": records(
                "entry_id client_key started_at duration hourly_rate",
                *[(1, "a", "2024-01-01", "1:00:00", 100)] * 2,
                *[
                    (2, "a", "2024-12-31 23:00:00", "1:30", 100),
                    (3, "a", "2023-01-01", "n/a", 100),
                ],
                *[
                    (4, "d", "2022-01-01", "0:30:00", 15),
                    (5, None, "2024-01-01", "1:00:00", 100),
                ],
            )
        },
        [
            ("a", 2023, 0, 0, 10.5, -10.5),
            ("a", 2024, 3690, 102, 49.5, 52.5),
            ("b", 2024, 0, 0, 20, -20),
        ]
        + [("d", 2022, 1800, 7, 0, 7)],
    ),
    "double_counted_transactions": Case(
        statement(
            *["2024-01-05;ABCDEFGH;+10,00;VS:7"] * 2,
            *[
                "<td>2024-01-05</td> ABCDEFGHI +10,00 VS:007",
                "2024-01-05 ABCDEFGH +10,00",
            ],
            *["2024-01-05;ZZZZZZZZ;+10,00;VS:7", "2024-01-06;ABCDEFGH;+10,00"],
            *["2024-01-07 POPLATEK -2,50", "2024-01-07;POPLATEK;-2,50"],
            *["2024-01-08 abcdefgh +1,00", "2024-01-08;abcdefgh;+1,00"],
        ),
        [
            ("ABCDEFGH", "2024-01-05", 10, 3, 20, 3, "007"),
            ("POPLATEK", "2024-01-07", -2.5, 2, -2.5, 7, None),
        ],
        "bank_code booked_on amount text_count excess line_no payment_ref",
    ),
    "statement_coverage": Case(
        invoices(
            "invoice_no issued_on due_on amount",
            *[
                (771, "2024-01-10", "2024-01-09", 1),
                (772, None, "2024-02-10", 2),
                (773, None, "2024-02-11", 4),
            ],
            *[
                (773, None, "2024-02-29", None),
                (774, None, "2024-02-20", 8),
                (775, None, "2024-02-20", 16),
            ],
        )
        | paid(774)
        | {
            "statement_lines": records(
                "file_name line",
                *[
                    ("old", "2024-01-09 +1,00"),
                    ("a", "2024-01-31 -1,00"),
                    ("a", "2023-12-01 +1,00"),
                ],
                *[
                    ("b", "2024-02-01 +1,00"),
                    ("b", "2024-02-10 +1,00"),
                    ("b", "2024-02-20 VS:775"),
                ],
                *[
                    ("c", "2024-03-01 +1,00"),
                    ("copy of c", "2024-03-01 +1,00"),
                    ("ahead", "2024-06-15 +1,00"),
                ],
            )
        },
        [
            ("2024-01-10", "2024-02-10", True, 2, 1, 2),
            ("2024-02-11", "2024-02-29", False, 0, 2, 4),
            ("2024-03-01", "2024-03-01", True, 2, 0, 0),
            ("2024-03-02", "2024-06-14", False, 0, 0, 0),
        ],
        ordered=True,
    ),
    "ledger_quality_report": Case(
        invoices(
            "invoice_no issued_on due_on client_key description amount",
            (1, "2024-01-02", "2024-01-02", "a", "sound", 1),
            (2, "2024-01-02", "2024-01-01", "A", "", 20),
            (2, "2024-01-02", "2024-01-03", "a", "", 300),
            (None, None, None, None, None, None),
        )
        | make_client_register("a"),
        [
            *((f"null_{name}", 1, 0) for name in ("invoice_no", "issued_on", "due_on")),
            *(
                (f"null_{name}", 1, 0)
                for name in ("client_key", "description", "amount")
            ),
            *(
                ("due_before_issue", 1, 20),
                ("repeated_number", 2, 320),
                ("unknown_client", 1, 20),
                ("any", 3, 320),
            ),
        ],
    ),
    "invoice_number_gaps": Case(
        invoices("invoice_no", (1,), (2,), (2,), (4,), (1005,), (2007,), (None,)),
        [(3, 3, 1), (5, 1004, 1000)],
    ),
    "out_of_sequence_invoices": Case(
        invoices(
            "invoice_no issued_on",
            *(
                (1, "2024-03-10"),
                (2, "2023-12-31"),
                (5, "2024-03-20"),
                (5, "2024-03-07"),
                (6, "2024-03-07"),
                (7, None),
            ),
        ),
        [(5, "2024-03-07", 1, "2024-03-10", 3)],
    ),
    "repeated_client_inflation": Case(
        invoices(
            "client_key issued_on amount",
            ("a", "2024-01-01", 10),
            ("a", None, 99),
            ("b", "2024-01-01", 7),
        )
        | make_client_register("a", "a", "a", None, "b", None),
        [("a", 3, 2, 1, 20), (None, 2, 1, 0, 0)],
    ),
    "double_billing_suspects": Case(
        invoices(
            "invoice_no issued_on client_key description amount",
            *(
                (number, f"2024-01-{day:02d}", "a", "Audit", 5)
                for number, day in ((1, 1), (2, 8), (2, 8), (3, 16))
            ),
            (4, "2024-01-16", "a", "audit", 5),
        ),
        [(2, 2, "a", 5, 1, 7)],
    ),
    "unusual_invoice_amounts": Case(
        invoices(
            "client_key amount",
            *(("a", amount) for amount in (98, 99, 99, 100, 101, 102, 110, 111)),
            *(("too few", amount) for amount in (98, 99, 99, 100, 101, 102, 999)),
        ),
        [(8, None, "a", 111, 100, 1)],
    ),
    "monetary_unit_sample": Case(
        invoices("amount", (1,), (1,), (-50,), (3,), (395,)),
        [(1, None, 1, 1, 1), (4, None, 3, 5, 2), (5, None, 395, 400, 197)],
    ),
    "correction_chains": Case(
        invoices(
            "invoice_no description amount",
            *((1, "Audit", 100), (2, "Dobropis č. 001", -30), (3, "Oprava č. 2", None)),
            *((4, "Viz č. 5", 9), (5, "Č. 1", 9)),
        ),
        [(1, None, 1, 0, 70), (2, 1, 1, 1, 70), (3, 2, 1, 2, 70)],
    ),
    "repeated_statement_files": Case(
        {
            "statement_lines": [
                {"file_name": name, "received_at": f"2024-01-0{day}", "line": line}
                for name, day, lines in zip(
                    "abcde", (2, 1, 1, 3, 3), ("xy", "xy", "xy", "yx", "xyy")
                )
                for line in lines
            ]
        },
        [("a", "b", 2), ("c", "b", 2)],
    ),
    "statement_transactions": Case(
        PAYMENTS,
        [
            (1, 40, "00701", "1/0100", 2),
            (3, 60, "701", None, 1),
            (4, 80, "702", None, 1),
            (5, -70, "703", None, 1),
        ],
        "line_no amount payment_ref other_account copies",
    ),
    "invoice_settlement": Case(
        PAYMENTS,
        [
            (701, 100, 2, 100, "settled", "2024-02-05"),
            (702, 50, 1, 80, "overpaid", "2024-02-27"),
            (703, 70, 0, 0, "open", None),
            (704, -5, 0, 0, "nothing_due", None),
        ],
    ),
    "doubtful_clearances": Case(PAYMENTS, [(703, "a", "2024-03-31", 70, 0)]),
    "client_account_statements": Case(
        PAYMENTS,
        [
            ("a", "2024-01-10", 100, 0, 100),
            ("a", "2024-01-25", 0, 40, 60),
            ("a", "2024-02-05", 50, 60, 50),
            ("a", "2024-02-27", 0, 80, -30),
            ("a", "2024-03-01", 70, 0, 40),
            ("b", "2024-03-01", -5, 0, -5),
        ],
    ),
    "monthly_open_receivables": Case(
        PAYMENTS,
        [("2024-01-31", 1, 60, 60), ("2024-02-29", 0, 0, 0), ("2024-03-31", 1, 70, 0)],
    ),
    "client_payment_delays": Case(PAYMENTS, [("a", 2, 1, 1.5, 1.5, 5)]),
    "offset_overpayments": Case(
        invoices(
            "invoice_no client_key issued_on amount",
            *(
                (1, "a", None, 40),
                (2, "a", "2024-02-01", 30),
                (3, "a", "2024-01-01", 20),
                (4, "a", "2024-03-01", -25),
            ),
            *(
                (5, "a", "2024-04-01", 10),
                (6, "a", "2020-01-01", 999),
                (7, "b", None, -8),
                (8, None, None, 8),
            ),
        )
        | paid(6)
        | statement("2024-04-02;+45,00;VS:5"),
        [
            ("a", 4, 3, 20),
            ("a", 4, 2, 5),
            ("a", 5, 2, 25),
            ("a", 5, 1, 10),
            ("a", None, 1, 30),
            ("b", 7, None, 8),
        ],
    ),
    "unmatched_credit_suggestions": Case(
        invoices(
            "invoice_no issued_on amount",
            *((1, "2024-01-01", 5), (2, "2024-01-02", 5)),
            *((4, "2024-04-01", 5), (3, "2024-04-01", 5), (5, "2024-04-02", 5)),
        )
        | statement("2024-04-01;+5,00;VS:99", "2024-04-01;+6,00"),
        [(5, 3, 3), (6, 0, None)],
        "amount candidate_count suggested_no",
    ),
    # A digit substitution, deletion, insertion and transposition, then two references at edit distance 2.
    "mistyped_references": Case(
        invoices("invoice_no issued_on amount", (2400001357, "2024-01-01", 5))
        | statement(
            *(
                f"2024-01-09;+5,00;VS:{ref}"
                for ref in (2400001857, 240001357, 24000013507, 2400001537)
            ),
            *(f"2024-01-09;+5,00;VS:{ref}" for ref in (2400003579, 2400003517)),
        ),
        [(ref, 2400001357) for ref in (2400001857, 240001357, 24000013507, 2400001537)],
        "given_no suggested_no",
    ),
    "settlement_groups": Case(
        invoices(
            "invoice_no amount", (701, 10), (702, 20), (702, 20), (703, None), (704, 40)
        )
        | statement(
            "2024-01-01;+30,00;VS:701;také 0702",
            "2024-01-02;+5,00;VS:703 a 702",
            "2024-01-03;+40,00;VS:704;97039",
        ),
        [(701, 3, 50, 2, 35)],
    ),
    "receivables_aging": Case(
        invoices(
            "invoice_no due_on amount",
            *(
                (None, "2024-06-15", 1000),
                (None, "2024-05-16", 1),
                (None, "2024-05-15", 2),
                (None, "2024-03-17", 4),
            ),
            *(
                (None, "2024-03-16", 8),
                (77, "2024-03-16", 1000),
                (88, "2024-03-16", 1000),
            ),
        )
        | paid(77)
        | statement("1889"),
        [(None, 4, 1, 2, 4, 8, 15)],
    ),
    "payment_reminders": Case(
        invoices(
            "invoice_no client_key due_on amount",
            *((3, "a", "2024-02-01", 1), (2, "a", "2024-02-01", 2)),
            *((9, "a", "2024-01-01", 4), (4, "a", "2024-01-01", -8)),
            (5, "unknown", "2024-01-01", 16),
        )
        | make_client_register("a", "a")
        | statement(),
        [
            ("a", 1, "Name 0", None, "9, 3", 5, 7),
            ("a", 2, "Name 0", None, "2", 2, 7),
            ("unknown", 1, None, None, "5", 16, 16),
        ],
        options={"page_size": 2},
    ),
    "order_by_issue_date": Case(
        invoices(
            "invoice_no issued_on due_on",
            *((1, None, "2024-01-01"), (2, "2023-05-01", "2024-01-01")),
            *((3, "2022-05-01", "2024-06-14"), (4, "2020-01-01", None)),
        ),
        [(3,), (2,), (1,)],
        "invoice_no",
        ordered=True,
    ),
    "unpaid_invoices": Case(
        invoices(
            "invoice_no client_key issued_on due_on",
            (1, "a", None, "2024-01-01"),
            (2, "b", "2023-05-01", "2024-01-01"),
        )
        | make_client_register("a", "a", *["b"] * 600)
        | statement(),
        [(2,)] * 600 + [(1,)] * 2,
        "invoice_no",
        ordered=True,
    ),
    "yearly_revenue": Case(
        invoices(
            "client_key issued_on amount",
            *(
                ("a", "2022-06-15", 10),
                ("b", "2022-06-16", 1),
                ("b", "2024-01-01", 7),
                ("b", None, 99),
            ),
        )
        | make_client_register("a", "a"),
        [(2022, 21, 20, None), (2023, 0, 0, -20), (2024, 7, 7, 7)],
    ),
    "overlapping_logged_time": Case(
        {
            "time_log": records(
                "entry_id client_key started_at duration",
                *[(1, "a", "2024-01-01T23:00", "2:00:00")] * 2,
                (2, "a", "2024-01-01T23:30", "10:00"),
                (3, "a", "2024-01-02T01:00", "1:00:00"),
                (4, "a", "2024-01-02T01:00", "n/a"),
            )
        },
        [("a", 11_400, 10_800, 600)],
    ),
    "issuing_warnings": Case(
        invoices(
            "invoice_no client_key amount",
            *(
                (1, None, 5),
                (1, "once", 7),
                (2, "twice", 9),
                (3, "once", 4),
                (3, "once", 4),
                (4, "once", 1),
            ),
        )
        | make_client_register("once", "twice", "twice"),
        [
            (1, 2, 2, 1, None, 5, "client_key,amount,client_name"),
            (2, 2, 3, 2, None, 0, "client_name"),
            (3, 2, 4, 1, None, 4, ""),
        ],
    ),
    "renumber_clashing_invoices": Case(
        invoices(
            "invoice_no client_key issued_on",
            *((1, "b", "2024-02-01"), (1, "a", "2024-02-01"), (1, "b", "2024-02-01")),
            *((None, "a", None), (None, "a", None)),
            *((1, "a", "2024-01-01"), (100, "a", None), (103, "a", None)),
        )
        | paid(102),
        [(6, 1, 101), (1, 1, 104), (3, 1, 104), (4, None, 105), (5, None, 106)],
        "row_id old_no new_no",
        options={"first_number": 100},
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job: str, folder: str) -> list[tuple]:
        rows = collect_tuples(
            JOBS[job](spark, folder, **CASES[job].options), *CASES[job].columns.split()
        )
        return [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        folders = {
            job: write_books(tmp_path_factory.mktemp(job), **CASES[job].tables)
            for job in jobs
        }
        yield {
            job: pool.submit(run_job, job, folder) for job, folder in folders.items()
        }


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_calculated_results(results, job):
    normalize = list if CASES[job].ordered else Counter
    assert normalize(results[job].result()) == normalize(CASES[job].expected)
