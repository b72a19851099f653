"""Non-UTF-8 encodings and non-comma delimiters in CSV files are always detected. All test files are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallybook.plans import inbox
from tallybook.session import configured
from tallybook.sources import scans
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs
from tests.support import collect_tuples, write_files
from tests.test_stray_quotes import SMALL_SPLITS

INVOICES_CSV = (
    "číslo,splatnost,popis,částka\r\n1,2024-01-31,tisk,10\r\n2,2024-02-29,úprava,20\r\n"
)


def save_file(folder: Path, name: str, content: bytes) -> str:
    (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("encoding", ["cp1250", "utf-16"])
def test_wrong_encoding_is_rejected_instead_of_dropping_columns(
    spark, tmp_path, encoding
):
    folder = save_file(tmp_path, "faktury.csv", INVOICES_CSV.rstrip().encode(encoding))
    permissive_df = scans.scan_invoices(spark, folder, strict=False)
    assert sorted(collect_tuples(permissive_df, "record_no", "amount", "problem")) == [
        (1, None, "encoding"),
        (2, None, "encoding"),
    ]
    with pytest.raises(Exception, match="faktury.csv, record [12]: bad encoding"):
        scans.scan_invoices(spark, folder).collect()


def test_only_misencoded_line_is_quarantined(spark, tmp_path, output_dir):
    content = (
        "odběratel,sídlo\r\nalfa,Aš\r\n".encode()
        + "beta,Lhotká\r\n".encode("cp1250")
        + b"gama,Brno\r\n"
    )
    loaded_df = inbox.load_client_files(
        spark, save_file(tmp_path, "klienti.csv", content), output_dir
    )
    assert sorted(collect_tuples(loaded_df, "record_no", "address")) == [
        (1, "Aš"),
        (2, None),
        (3, "Brno"),
    ]
    quarantined_df = Outputs(spark, output_dir).quarantine("loaded_clients").read()
    assert collect_tuples(quarantined_df) == [
        ("klienti.csv", 2, "encoding", "beta,Lhotk\ufffd")
    ]


@pytest.mark.parametrize("encoding", ["cp1250", "iso-8859-2", "cp852"])
def test_explicit_code_page_is_decoded_across_splits(spark, tmp_path, encoding):
    address = "Příliš žluťoučký kůň,\nÚPĚL ĎÁBELSKÉ ÓDY\nTĚŠÍN"
    text = "odběratel,sídlo\n" + "".join(
        f'č{number},"{address}"\n' for number in range(40)
    )
    with configured(spark, SMALL_SPLITS):
        clients_df = scans.scan_clients(
            spark,
            save_file(tmp_path, "2024.csv", text.encode(encoding)),
            encoding=encoding,
        )
    expected = [(number + 1, f"č{number}", address) for number in range(40)]
    assert (
        sorted(collect_tuples(clients_df, "record_no", "client_key", "address"))
        == expected
    )


def test_imports_books_with_explicit_code_page(spark, tmp_path, output_dir):
    inbox.import_books(
        spark,
        save_file(tmp_path, "faktury.csv", INVOICES_CSV.encode("cp1250")),
        output_dir,
        "cp1250",
    )
    imported_rows = collect_tuples(
        Books(spark, output_dir).invoices, "invoice_no", "description", "amount"
    )
    assert sorted(imported_rows) == [
        (1, "tisk", Decimal(10)),
        (2, "úprava", Decimal(20)),
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_unsupported_encoding_raises(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="code page"):
        scans.scan_invoices(
            spark, save_file(tmp_path, "faktury.csv", b""), encoding=encoding
        )


@pytest.mark.parametrize(("separator", "warned"), [(";", True), (",", False)])
def test_load_warns_about_records_with_no_parsed_values(
    spark, tmp_path, caplog, separator, warned
):
    inbox.load_invoice_files(
        spark,
        write_files(tmp_path, {"faktury.csv": INVOICES_CSV.replace(",", separator)}),
    )
    assert (
        "2 records give no value at all, first in faktury.csv, record 1;" in caplog.text
    ) == warned
