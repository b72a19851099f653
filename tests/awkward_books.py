"""Generate small test books dense with edge cases. All data, including the malformed files, is synthetic.

Values are sampled from short lists to produce duplicate keys, boundary dates and frequent nulls.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BOM = chr(0xFEFF)
NFD_CLIENT_KEY = "c" + chr(0x30C) + "esk" + "a" + chr(0x301)

REGISTERED_KEYS = [
    "alfa",
    "beta",
    "česká",
    "Beta",
    "delta",
    "",
    "😀",
    "ž",
    "ab",
    "epsilon",
    "zeta",
    None,
]
UNREGISTERED_KEYS = [
    " ALFA ",
    "alfa2",
    "lfa",
    "bexa",
    NFD_CLIENT_KEY,
    "😁",
    "ba",
    "zcela jiný",
    chr(0xFFFD),
]
INVOICE_NUMBERS = [
    *range(2400000001, 2400000040),
    *(2400001041, 2400002042, 2400002044, 16383, 16390, 17385, 32767, 32768),
    *(0, 7, 77, 2024, 400000001, 24000000011, -5, -2400000003, 2**63 - 1, -(2**63)),
]
DAYS = [
    *(
        "2021-02-28",
        "2022-12-31",
        "2023-01-01",
        "2023-06-15",
        "2023-06-16",
        "2023-12-31",
        "2024-01-01",
    ),
    *(
        "2024-02-29",
        "2024-03-16",
        "2024-03-17",
        "2024-04-15",
        "2024-04-16",
        "2024-05-15",
        "2024-05-16",
    ),
    *(
        "2024-05-31",
        "2024-06-08",
        "2024-06-09",
        "2024-06-14",
        "2024-06-15",
        "2024-11-30",
        "2031-07-04",
    ),
]
AMOUNTS = [
    "100.00",
    "100.00",
    "100.00",
    "101.50",
    "99.99",
    "250.75",
    "0.00",
    "-100.99",
    "0.01",
    "98765.43",
]
DESCRIPTIONS = [
    *(
        "Audit",
        "Audit",
        "Audit",
        "",
        " ",
        "///",
        "a////b",
        "a//////b",
        f"{NO_BREAK_SPACE}a\t/// b{WIDE_SPACE}\n",
    ),
    *(
        "x" * 60,
        "x" * 61,
        "😀" * 60,
        "😀" * 61,
        " " * 61,
        "slovo " * 11,
        "a  b " * 13,
        ":" + "y" * 60,
    ),
    *(
        "Projekt : " + "práce " * 9 + ": konec ",
        "z" * 61 + ":",
        'uvozovky "a", čárka\nřádek \\ \\" #',
        '"',
        "null",
    ),
]
CLIENT_NAMES = [
    *(
        "Alfa Stavby a Doprava s.r.o.",
        " alfa stavby a doprava s.r.o. /// účtárna",
        "Alfa Stavby a Doprava s.r.o",
    ),
    *(
        "Alfa Stavby a Doprava a.s.",
        "aaa",
        "aaaa",
        "ab",
        "",
        "/// jen oddělení",
        "😀😀😀 Žluťoučký",
        None,
    ),
]
DURATIONS = [
    *(
        "01:30:00",
        "1:30",
        "1:2:3",
        "11:00",
        "0:75:00",
        "100:00",
        "n/a",
        "",
        "-1:00:00",
        " 2:15:00 ",
        "+1:-5:+7",
    ),
    *(
        "01:30:00:12",
        "1:30:",
        "00:00:09",
        "0:0:-1",
        "0:00:00",
        "26:00:00",
        "01:00:00\n",
        "١:٠٠:٠٠",
        None,
    ),
    *("999999999:0:0", "1234567890:0:0", "\t1:00:00", "01:20:30.5"),
]
ISSUER = {
    "issuer_name": "Studio {Příklad} %s",
    "issuer_company_id": "01234567",
    "issuer_address": "Horní 3, Brno",
    "account": "1000000005/0100",
    "bank": "Testovací banka",
    "currency": "Kč",
    "retires_on": "2030-01-31",
}
PAID_LISTS = [
    *(
        '[7, "7", "007"]',
        "[]",
        " [\r\n 2400000002 ,\t0 ] ",
        '["2400000003"]',
        "",
        "[7",
        "[7, null]",
        "[7.0]",
    ),
    *(
        "[-7]",
        "[07]",
        '["7 "]',
        "[[7]]",
        "7",
        '{"a": [7]}',
        "[7] 8",
        "[7,]",
        "[true]",
        f"[{10**18}]",
        "['7']",
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    invoices = [_random_invoice(rng, row_id=7 * i - 300) for i in range(240)]
    invoices[0] |= {"amount": "9999999999999999.99", "client_key": "zcela jiný"}
    entries = [_random_time_entry(rng, entry_id) for entry_id in range(200)]
    return {
        "invoices": rng.sample(invoices, len(invoices)),
        "client_register": [
            _random_client(rng, row) for row in rng.sample(range(100), 24)
        ],
        "client_history": [
            _random_history_row(rng, row) for row in rng.sample(range(100), 18)
        ],
        "paid_overrides": [
            {"invoice_no": rng.choice([*INVOICE_NUMBERS, 999])} for _ in range(9)
        ],
        "statement_lines": _random_statements(rng),
        "time_log": entries + rng.sample(entries, 30),
        "inbox_files": _inbox(rng),
        "issuer_profile": [ISSUER],
        "time_files": _random_time_files(rng),
    }


def _random_choice_or_none(rng: random.Random, values: list) -> object:
    return rng.choice(values) if rng.random() < 0.92 else None


def _random_invoice(rng: random.Random, row_id: int) -> dict:
    invoice_no = _random_choice_or_none(
        rng, [*INVOICE_NUMBERS, *range(2400003000, 2400003080)]
    )
    amended_no = (invoice_no or 0) - rng.choice([1, 1, 1, 2, 0, -1])
    corrections = [
        f"Dobropis č. {amended_no}",
        f"Č. 7, č. 00{amended_no} a č. 7",
        f"č. {'9' * 30}",
    ]
    return {
        "row_id": row_id,
        "invoice_no": invoice_no,
        "issued_on": _random_choice_or_none(rng, DAYS),
        "due_on": _random_choice_or_none(rng, DAYS),
        "client_key": rng.choice(["alfa"] * 10 + REGISTERED_KEYS + UNREGISTERED_KEYS),
        "description": _random_choice_or_none(
            rng, rng.choice([DESCRIPTIONS, ["Audit"], corrections])
        ),
        "amount": _random_choice_or_none(rng, AMOUNTS),
        "recorded_at": rng.choice(DAYS) + rng.choice(["T00:00", "T23:59:59.999999"]),
    }


def _random_client(rng: random.Random, client_row: int) -> dict:
    ids = ["", None, None, "001", "01", "002", "003", "004", "005", "006", "007", "008"]
    return {
        "client_row": client_row,
        "client_key": rng.choice(REGISTERED_KEYS),
        "client_name": rng.choice(CLIENT_NAMES),
        "company_id": rng.choice(ids + [None] * 12),
        "vat_id": rng.choice(ids + [None] * 12),
        "address": _random_choice_or_none(rng, ["Hlavní 1, Brno", "Dolní 2", ""]),
    }


def _random_history_row(rng: random.Random, history_row: int) -> dict:
    key = rng.choice([*REGISTERED_KEYS, "alfa2", "jen v historii"])
    return {
        "history_row": history_row,
        "client_key": key,
        "started_on": _random_choice_or_none(rng, ["2019-05-05", *DAYS[:8]]),
    }


def _random_time_entry(rng: random.Random, entry_id: int) -> dict:
    # The first start time is just before the daylight saving time gap in Europe/Prague.
    start = rng.choice([datetime(2024, 3, 31, 1), datetime(2023, 12, 31, 22)])
    return {
        "entry_id": entry_id,
        "client_key": rng.choice(REGISTERED_KEYS),
        "started_at": _random_choice_or_none(
            rng,
            [
                start + timedelta(minutes=30 * step, microseconds=step)
                for step in range(8)
            ],
        ),
        "duration": rng.choice(DURATIONS),
        "hourly_rate": _random_choice_or_none(rng, [300, 500, 777, 0, -100]),
    }


def _random_statement_line(rng: random.Random) -> str:
    day = date.fromisoformat(rng.choice(DAYS)) + timedelta(
        days=rng.choice([-1, 0, 0, 1, 90, 91])
    )
    booked_on = rng.choice(
        [str(day)] * 12 + [f"2023-02-30 {day}", f"0000-01-01 {day}", f"1{day}9", ""]
    )
    amount = rng.choice(
        ["+100,00"] * 4
        + ["+50,00", "+250,759", "+0,00", "-100,00", "-1,00 +9,00", "100,00", ""]
    )
    invoice_no = rng.choice(INVOICE_NUMBERS[::2])
    other_no = rng.choice(range(2400003000, 2400003060))
    reference = rng.choice(
        [f"VS:{invoice_no}"] * 3
        + [f"VS:000{invoice_no}", f"VS:9{invoice_no}9", "VS:" + "8" * 25, "VS:", ""]
    )
    message = rng.choice(
        [
            "",
            "",
            "",
            f"také {other_no}",
            f"také 0{other_no} a {other_no + 1}",
            f"VS:{other_no}",
        ]
    )
    return ";".join(
        [
            booked_on,
            amount,
            rng.choice(["123/0100", "19-456/08001", ""]),
            reference,
            message,
        ]
    )


def _random_statements(rng: random.Random) -> list[dict]:
    files = {
        f"vypis_{i}.csv": [_random_statement_line(rng) for _ in range(20)]
        for i in range(6)
    }
    files |= {
        "kopie_b.csv": files["vypis_0.csv"],
        "kopie_a.csv": files["vypis_0.csv"],
        "pozpátku.csv": files["vypis_1.csv"][::-1],
        "překryv.csv": files["vypis_2.csv"][5:] + files["vypis_3.csv"][:5],
        "dvojice_a.txt": ["a", "a", ""],
        "dvojice_b.txt": ["b", "b", ""],
        "dvojice_c.txt": ["a", "a", ""],
        "rozdělené.txt": [
            "24000",
            "00004",
            "2400000006 2400000006",
            str(2**63 - 1),
            str(-(2**63)),
        ],
    }
    return [
        {
            "file_name": name,
            "line_no": i * len(name),
            "line": line,
            "received_at": rng.choice(DAYS[:3]),
        }
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]


def _random_csv_text(rng: random.Random, columns: dict[str, list]) -> str:
    header = rng.sample(
        [*columns, "poznámka"], rng.choice([len(columns), len(columns) + 1])
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", BOM]) + rng.choice(["", line_end]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 12, 12])):
        fields = [
            _random_choice_or_none(rng, columns.get(name, ["x"])) for name in header
        ]
        writer.writerow(rng.choice([fields] * 12 + [fields[1:], [*fields, ""]]))
        buffer.write(rng.choice(["", "", "", line_end]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _make_config_variants() -> list[str]:
    issuer = {
        "jméno": "Dílna",
        "ič": "007",
        "sídlo": "",
        "účet": "19-2/0800",
        "banka": "B",
        "výchozí_měna": "€",
    }
    valid_json = json.dumps(
        {"podnikatel": issuer | {"důchod": "2024-06-10"}, "skript": {"QR": "False"}}
    )
    overrides = [{"důchod": day} for day in ("", None, "2030-02-30", "2030-1-1")] + [
        {"banka": None},
        {},
    ]
    variants = [
        json.dumps({"podnikatel": issuer | override}, indent=2, ensure_ascii=False)
        for override in overrides
    ]
    return [
        *variants,
        valid_json,
        valid_json[:-1],
        valid_json + "}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "{}",
        "null",
        "",
    ]


def _inbox(rng: random.Random) -> list[dict]:
    days = DAYS * 3 + [
        "2023-02-29",
        "2024-6-1",
        " 2024-06-10",
        "0000-01-01",
        "2024-06-10\n",
    ]
    keys = [*REGISTERED_KEYS, "nový", " alfa"]
    invoices = {
        "číslo": [*INVOICE_NUMBERS[:50], "007", "7a", "9" * 19, " 7", "-5"],
        "vystavení": days,
        "splatnost": days,
        "odběratel": keys,
        "popis": [*DESCRIPTIONS, "konec\r\nřádku", "\n\n"],
        "částka": AMOUNTS * 4
        + ["5", "-0.5", "1,50", "1.234", "+5", "1e3", ".5", "9" * 17],
    }
    clients = {
        "odběratel": keys,
        "název": CLIENT_NAMES,
        "ič": ["001", "002"],
        "dič": ["CZ001"],
        "sídlo": ['Dům "U lípy", 1'],
    }
    statements = [
        "",
        BOM,
        "\n",
        "a",
        f"{BOM}a\r\n\r\nb\rc\n\n",
        f"a{BOM}\x0b{chr(0x2028)}b\r",
        _random_statement_line(rng),
    ]
    texts = {
        ("invoices", "faktury_{}.csv"): [
            "",
            BOM,
            *(_random_csv_text(rng, invoices) for _ in range(14)),
        ],
        ("clients", "klienti {}+%.csv"): [
            _random_csv_text(rng, clients) for _ in range(4)
        ],
        ("history", "zacatky_{}.csv"): [
            _random_csv_text(rng, {"odběratel": keys, "začátek": days})
            for _ in range(4)
        ],
        ("paid", "zaplaceno_{}.json"): PAID_LISTS,
        ("statement", "vypis_{}.txt"): statements,
        ("config", "konfigurace_{}.json"): _make_config_variants(),
    }
    return [
        {
            "file_name": name_template.format(i),
            "file_kind": kind,
            "received_at": rng.choice(DAYS[:2]),
            "file_text": text,
        }
        for (kind, name_template), files in texts.items()
        for i, text in enumerate(files)
    ]


def _random_time_files(rng: random.Random) -> list[dict]:
    start_times = [
        "2024-03-31 02:30:00",
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
    ] * 8
    start_times += [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00",
        "2024-01-01",
    ]
    entries = {
        "záznam": [*range(25), "007", "-1", "x", "9" * 19],
        "odběratel": REGISTERED_KEYS,
        "zahájení": start_times,
        "hms": DURATIONS,
        "sazba": [300, 777, 0, -100] * 4 + ["-0", "+5", "1.5", "9" * 9, "9" * 10],
    }
    return [
        {
            "file_name": f"export_{i}.csv",
            "received_at": rng.choice(DAYS[:2]),
            "file_text": text,
        }
        for i, text in enumerate(
            ["", *(_random_csv_text(rng, entries) for _ in range(16))]
        )
    ]
