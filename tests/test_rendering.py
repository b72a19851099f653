"""Verify QR codes and PDFs using decoders that are independent of the writers."""

import json
import re
import tarfile
import zlib
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from tallybook.plans import documents, inbox
from tallybook.plans.inbox_sql import PDF_CONTENTS_FROM_FILES
from tallybook.sources.json_files import ISSUER_DETAILS
from tests.awkward_books import ISSUER
from tests.support import assert_matches_sql, records, collect_tuples, write_books

# From ISO/IEC 18004: format bits for each mask at error correction level M, and the mask patterns.
QR_FORMAT_BITS = [0x5412, 0x5125, 0x5E7C, 0x5B4B, 0x45F9, 0x40CE, 0x4F97, 0x4AA0]
QR_MASKS = [
    lambda i, j: (i + j) % 2 == 0,
    lambda i, j: i % 2 == 0,
    lambda i, j: j % 3 == 0,
    lambda i, j: (i + j) % 3 == 0,
    lambda i, j: (i // 2 + j // 3) % 2 == 0,
    lambda i, j: (i * j) % 6 == 0,
    lambda i, j: (i * j) % 6 < 3,
    lambda i, j: (i + j + (i * j) % 3) % 2 == 0,
]
QR_FINDER_PATTERN = [
    "1111111",
    "1000001",
    "1011101",
    "1011101",
    "1011101",
    "1000001",
    "1111111",
]


def decode_qr(modules: np.ndarray) -> str:
    """Decode a version 4-M QR code, validating its function patterns and error correction codewords."""
    rows = ["".join(map(str, row)) for row in modules.astype(int)]
    for top, left in ((0, 0), (0, 26), (26, 0)):
        assert [
            row[left : left + 7] for row in rows[top : top + 7]
        ] == QR_FINDER_PATTERN
    assert rows[7][:8] == rows[7][25:] == rows[25][:8] == "0" * 8
    assert [row[24:29] for row in rows[24:29]] == [
        "11111",
        "10001",
        "10101",
        "10001",
        "11111",
    ]
    assert rows[6][7:26] == "".join(row[6] for row in rows[7:26]) == "01" * 9 + "0"

    column = "".join(row[8] for row in rows)
    format_bits = rows[8][:6] + rows[8][7:9] + column[7] + column[5::-1]
    assert format_bits == column[:25:-1] + rows[8][25:] and column[25] == "1"
    mask = QR_MASKS[QR_FORMAT_BITS.index(int(format_bits, 2))]

    def is_data_module(i: int, j: int) -> bool:
        in_corner = (i < 9 and (j < 9 or j > 24)) or (i > 24 and j < 9)
        return not (in_corner or 6 in (i, j) or (24 <= i <= 28 and 24 <= j <= 28))

    bits = ""
    for pair_index, right in enumerate([*range(32, 7, -2), 5, 3, 1]):
        for i in range(33) if pair_index % 2 else range(32, -1, -1):
            bits += "".join(
                str(int(rows[i][j]) ^ mask(i, j))
                for j in (right, right - 1)
                if is_data_module(i, j)
            )
    assert bits[800:] == "0" * 7
    codewords = [int(bits[offset : offset + 8], 2) for offset in range(0, 800, 8)]
    blocks = codewords[::2], codewords[1::2]
    assert not any(
        compute_syndrome(block, power) for block in blocks for power in range(18)
    )

    data = "".join(f"{byte:08b}" for block in blocks for byte in block[:32])
    assert data[:4] == "0010"
    length, data, values = int(data[4:13], 2), data[13:], []
    for _ in range(length // 2):
        values, data = [*values, *divmod(int(data[:11], 2), 45)], data[11:]
    if length % 2:
        values, data = [*values, int(data[:6], 2)], data[6:]
    assert re.fullmatch("0{4,11}(1110110000010001)*(11101100)?", data)
    return "".join(
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ $%*+-./:"[value] for value in values
    )


def compute_syndrome(block: list[int], power: int) -> int:
    syndrome = 0
    for byte in block:
        for _ in range(power):
            syndrome = (syndrome << 1) ^ (0x11D if syndrome & 0x80 else 0)
        syndrome ^= byte
    return syndrome


def parse_svg_modules(svg: str) -> np.ndarray:
    path = ElementTree.fromstring(svg).find("{http://www.w3.org/2000/svg}path")
    modules = np.zeros((33, 33), dtype=bool)
    for x, y, length in (
        map(int, run) for run in re.findall(r"M(\d+) (\d+)h(\d+)", path.get("d"))
    ):
        modules[y, x : x + length] = True
    return modules


def read_pdf(
    content: bytes, deflated: bool = True
) -> tuple[list[list[str]], np.ndarray | None]:
    """Parse a PDF via its cross-reference table and return each page's text lines and the QR matrix, if any."""
    pdf_text = content.decode("latin-1")
    xref = pdf_text[int(re.search(r"startxref\n(\d+)\n%%EOF\n$", pdf_text)[1]) :]
    assert pdf_text.startswith("%PDF-") and xref.startswith("xref\n")
    objects = {}
    for object_id, offset in enumerate(re.findall(r"(\d{10}) 00000 n \n", xref), 1):
        assert pdf_text.startswith(f"{object_id} 0 obj\n", int(offset))
        objects[str(object_id)] = pdf_text[int(offset) :]

    pages, qr_matrix = [], None
    for page_id in re.findall(r"(\d+) 0 R", re.search(r"/Kids\[(.*?)\]", pdf_text)[1]):
        assert re.search(r"/MediaBox\[(.*?)\]", objects[page_id])[1] == "0 0 595 842"
        contents = objects[re.search(r"/Contents (\d+)", objects[page_id])[1]]
        header = re.search(r"/Length (\d+)>>\nstream\n", contents)
        assert contents.startswith("\nendstream", header.end() + int(header[1]))
        assert ("/FlateDecode" in contents[: header.start()]) == deflated
        raw_stream = contents[header.end() :][: int(header[1])].encode("latin-1")
        stream = (zlib.decompress(raw_stream) if deflated else raw_stream).decode(
            "cp1252"
        )
        pages.append(
            [
                extract_line_text(line)
                for line in stream.split("\n")
                if line.startswith("T* ")
            ]
        )
        if image := re.search(r" ID\n([0-9a-f]+)>", stream):
            qr_matrix = (
                np.unpackbits(np.frombuffer(bytes.fromhex(image[1]), np.uint8)).reshape(
                    33, 40
                )[:, :33]
                == 0
            )
    return pages, qr_matrix


def extract_line_text(operators: str) -> str:
    spans = re.findall(r"/ActualText<(\w+)>.*? EMC|\(((?:\\.|[^\\()])*)\)Tj", operators)
    return "".join(
        bytes.fromhex(actual).decode("utf-16") + re.sub(r"\\(.)", r"\1", literal)
        for actual, literal in spans
    )


def test_qr_images_decode_to_invoice_payloads(spark, awkward):
    payloads = dict(collect_tuples(documents.payment_qr_payloads(spark, awkward)))
    images = dict(
        collect_tuples(documents.payment_qr_images(spark, awkward), "invoice_no", "svg")
    )
    assert {
        invoice_no: svg and decode_qr(parse_svg_modules(svg))
        for invoice_no, svg in images.items()
    } == payloads
    assert None in payloads.values() and any(payloads.values())


def test_pdfs_contain_full_document_text_and_qr_code(spark, awkward, output_dir):
    results = documents.invoice_pdf_export(spark, awkward, output_dir).collect()
    expected = {
        row.invoice_no: row
        for row in documents.invoice_documents(spark, awkward).collect()
    }
    payloads = dict(collect_tuples(documents.payment_qr_payloads(spark, awkward)))

    assert sorted(result.invoice_no for result in results) == sorted(expected)
    for result in results:
        document = expected[result.invoice_no]
        pdf_path = Path(output_dir, "pdf", result.path)
        pages, qr_matrix = read_pdf(pdf_path.read_bytes())
        assert pdf_path.name == f"{document.document_name}.pdf"
        assert "".join("".join(pages[0]).split()) == "".join(document.body.split())
        assert (None if qr_matrix is None else decode_qr(qr_matrix)) == payloads[
            result.invoice_no
        ]


def test_pdf_export_continues_after_write_failure(spark, tmp_path, output_dir, caplog):
    invoices = records(
        "invoice_no client_key amount",
        (1, "../a", 5),
        (2, "x" * 400, 5),
        (3, None, None),
    )
    books_dir = write_books(
        tmp_path, invoices=invoices, client_register=[], issuer_profile=[ISSUER]
    )

    errors = dict(
        collect_tuples(
            documents.invoice_pdf_export(spark, books_dir, output_dir),
            "invoice_no",
            "error",
        )
    )

    assert [invoice_no for invoice_no, error in errors.items() if error] == [2]
    assert sorted(path.name for path in Path(output_dir).rglob("*.pdf")) == [
        "1_..%2Fa.pdf",
        "3_.pdf",
    ]
    assert "could not be written" in caplog.text


def test_pdf_export_filters_by_invoice_number_or_recent_days(spark, tmp_path):
    invoices = records("invoice_no issued_on", (1, "2024-06-08"), (2, "2024-06-09"))
    books_dir = write_books(
        tmp_path, invoices=invoices, client_register=[], issuer_profile=[ISSUER]
    )
    assert collect_tuples(
        documents.invoice_pdf_export(spark, books_dir, invoice_no=1), "path"
    ) == [("0/1_.pdf",)]
    assert collect_tuples(
        documents.invoice_pdf_export(spark, books_dir, days=7), "path"
    ) == [("0/2_.pdf",)]


def test_pdf_export_omits_qr_codes_when_disabled(spark, tmp_path, output_dir):
    invoices = [{"invoice_no": 1, "amount": 5}]
    books_dir = write_books(
        tmp_path, invoices=invoices, client_register=[], issuer_profile=[ISSUER]
    )
    (result,) = documents.invoice_pdf_export(
        spark, books_dir, output_dir, qr_codes=False
    ).collect()
    _, qr_matrix = read_pdf(Path(output_dir, "pdf", result.path).read_bytes())
    assert qr_matrix is None and not result.has_qr


def read_archived_files(output_dir: str) -> dict[tuple[str, str], bytes]:
    """Return the contents of each archived file, keyed by (relative archive path, member name)."""
    pdf_dir, files = Path(output_dir, "pdf"), {}
    for path in pdf_dir.rglob("*.tar.gz"):
        with tarfile.open(path) as archive:
            files |= {
                (str(path.relative_to(pdf_dir)), member.name): archive.extractfile(
                    member
                ).read()
                for member in archive
            }
    return files


def test_archived_pdfs_match_standalone_pdfs(spark, awkward, output_dir):
    standalone = {
        row.invoice_no: row
        for row in documents.invoice_pdf_export(spark, awkward, output_dir).collect()
    }
    results = documents.invoice_pdf_export(
        spark, awkward, output_dir, archives=True
    ).collect()
    files = read_archived_files(output_dir)

    assert sorted(result.invoice_no for result in results) == sorted(
        standalone
    ) and len(files) == len(standalone)
    for result in results:
        expected = standalone[result.invoice_no]
        content = files[result.path, result.file_name]
        pages, qr_matrix = read_pdf(content, deflated=False)
        expected_pages, expected_qr_matrix = read_pdf(
            Path(output_dir, "pdf", expected.path).read_bytes()
        )
        assert pages == expected_pages and np.array_equal(qr_matrix, expected_qr_matrix)
        assert result.asDict() == expected.asDict() | {
            "path": result.path,
            "byte_count": len(content),
        }


def test_archive_export_skips_failed_pdfs_and_preserves_earlier_archives(
    spark, tmp_path, output_dir
):
    invoices = records(
        "invoice_no client_key amount",
        (1, "../a", 5),
        (2, "x" * 400, 5),
        (3, None, None),
    )
    books_dir = write_books(
        tmp_path, invoices=invoices, client_register=[], issuer_profile=[ISSUER]
    )

    results_df = documents.invoice_pdf_export(
        spark, books_dir, output_dir, archives=True
    )
    documents.invoice_pdf_export(
        spark, books_dir, output_dir, invoice_no=1, archives=True
    )

    assert collect_tuples(
        results_df.filter("error IS NOT NULL"), "invoice_no", "path"
    ) == [(2, None)]
    first = "export-1/1.tar.gz"
    second = "export-2/1.tar.gz"
    assert sorted(read_archived_files(output_dir)) == [
        (first, "1_..%2Fa.pdf"),
        (first, "3_.pdf"),
        (second, "1_..%2Fa.pdf"),
    ]


@pytest.mark.parametrize("books", ["sample_books", "awkward", "empty_books"])
def test_pdfs_from_files_matches_reference_sql(spark, request, books):
    books_dir = request.getfixturevalue(books)
    assert_matches_sql(
        inbox.pdfs_from_files(spark, books_dir).drop("status"),
        books_dir,
        PDF_CONTENTS_FROM_FILES,
    )


def test_pdfs_from_files_reports_status_and_rerun_preserves_other_pdfs(
    spark, tmp_path, output_dir, caplog
):
    config = json.dumps({"podnikatel": dict.fromkeys(ISSUER_DETAILS, "19-2/0800")})
    invoices = "číslo,vystavení,odběratel,popis,částka\n1,2024-06-14,a,Návrh,5\n2,2024-06-14,a,😀,5\n"
    invoices += f"3,2024-06-14,{'x' * 400},,5"
    files = records(
        "file_name file_kind file_text",
        ("a", "config", config),
        ("b", "invoices", invoices),
    )
    books_dir = write_books(tmp_path, inbox_files=files)

    statuses = sorted(
        collect_tuples(
            inbox.pdfs_from_files(spark, books_dir, output_dir), "invoice_no", "status"
        )
    )
    rerun_df = inbox.pdfs_from_files(
        spark, books_dir, output_dir, invoice_no=1, qr_codes=False
    )

    assert statuses == [(1, "written"), (2, "lossy"), (3, "failed")]
    assert (
        "could not be written" in caplog.text
        and "cannot show every character" in caplog.text
    )
    assert collect_tuples(rerun_df, "pdf_name", "qr_payload") == [("1_a.pdf", None)]
    has_qr = {
        path.name: read_pdf(path.read_bytes())[1] is not None
        for path in Path(output_dir).rglob("*.pdf")
    }
    assert has_qr == {"1_a.pdf": False, "2_a.pdf": True}
