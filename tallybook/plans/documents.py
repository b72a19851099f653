"""Jobs for invoice documents and payment requests. Jobs that issue documents warn about duplicate numbers first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tallybook import defaults
from tallybook.operators import clashes, documents, ledger
from tallybook.rendering import export
from tallybook.session import meanwhile
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs


def invoice_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render the full text of every invoice and overwrite the document table."""
    books = Books(spark, input_dir)
    with books.publishing(output_dir, books.invoices) as outputs:
        return outputs.documents().replace(_build_documents(books.invoices, books))


def write_invoice_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all invoice documents and return the document and character counts per year partition."""
    stored_documents = invoice_documents(spark, input_dir, output_dir)
    return stored_documents.groupBy("issue_year").agg(
        count("*").alias("documents"), F.sum(length("body")).alias("characters")
    )


def recent_invoice_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """Upsert the weekly batch of recent invoice documents, leaving other stored documents unchanged."""
    books = Books(spark, input_dir)
    recent_invoices = ledger.get_recent_rows(books.invoices, as_of, days)
    with books.publishing(output_dir, recent_invoices) as outputs:
        return outputs.documents().upsert(_build_documents(recent_invoices, books))


def invoice_document_by_number(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    invoice_no: int = defaults.INVOICE_NO,
) -> DataFrame:
    """Render and upsert one invoice's document. Returns no rows if the invoice number is not found."""
    books = Books(spark, input_dir)
    books.warn_of_repeated_numbers(ledger.invoice_by_number(books.invoices, invoice_no))
    document = documents.get_document_by_number(
        books.invoices, books.clients, books.history, books.issuer, invoice_no
    )
    return Outputs(spark, output_dir).documents().upsert(document)


def invoice_pdf_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    invoice_no: int | None = None,
    days: int | None = None,
    as_of: date = defaults.AS_OF,
    qr_codes: bool = True,
    archives: bool | None = None,
) -> DataFrame:
    """Export invoices as A4 PDFs with payment QR codes, optionally filtered to `invoice_no` or the last `days` days.

    Returns one status row per invoice, with either the file path relative to `<output_dir>/pdf` and any unsupported
    characters, or the failure reason.

    If `archives` is true, the PDFs are packed into `.tar.gz` files and each path points to an archive. This is the
    default when exporting more than 50,000 invoice rows, as that many small files waste most of their disk space.
    """
    books = Books(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    invoices = books.invoices
    if invoice_no is not None:
        invoices = ledger.invoice_by_number(invoices, invoice_no)
    if days is not None:
        invoices = ledger.get_recent_rows(invoices, as_of, days)
    books.warn_of_repeated_numbers(invoices)
    printable = documents.build_printable_documents(
        invoices, books.clients, books.history, books.issuer, qr_codes
    )
    row_count = ledger.filter_numbered_rows(invoices).count()
    if archives is None:
        archives = row_count > export.MAX_LOOSE_PDFS
    return export.publish_pdfs(printable, outputs, row_count if archives else None)


def issuing_warnings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the printed row, conflicting columns and unbilled amount for each duplicate invoice number."""
    books = Books(spark, input_dir)
    with meanwhile(
        spark,
        ledger.warn_of_repeated_numbers,
        books.invoices,
        books.clients,
        books.history,
    ):
        return clashes.issuing_warnings(books.invoices, books.clients, books.history)


def payment_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the account, amount and variable symbol for each invoice's QR code."""
    books = Books(spark, input_dir)
    return documents.payment_requests(books.invoices, books.issuer)


def payment_qr_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the Short Payment Descriptor (SPD) payload for each invoice's QR code."""
    books = Books(spark, input_dir)
    return documents.build_payment_payloads(books.invoices, books.issuer)


def payment_qr_images(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each invoice's payment QR code as SVG. Invoices with no amount due get no image."""
    return export.qr_images(payment_qr_payloads(spark, input_dir))


def multi_item_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each invoice's rows into a list of line items with a total."""
    books = Books(spark, input_dir)
    return documents.multi_item_invoices(books.invoices, books.issuer)


def document_text_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each invoice's formatted client name, description, dates and heading underline."""
    invoices = _with_client_name(
        Books(spark, input_dir), "description", "issued_on", "due_on"
    )
    return documents.select_text_fields(
        invoices,
        "name_text",
        "description_text",
        "issued_text",
        "due_text",
        "underline",
    )


def split_marked_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each invoice's client name with line break markers replaced by newlines."""
    return documents.select_text_fields(
        _with_client_name(Books(spark, input_dir)), "name_text"
    )


def wrap_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each invoice's line-wrapped description."""
    invoices = ledger.deduplicate_invoices(
        Books(spark, input_dir).invoices, "description"
    )
    return documents.select_text_fields(invoices, "description_text")


def format_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each invoice's formatted issue and due dates."""
    invoices = ledger.deduplicate_invoices(
        Books(spark, input_dir).invoices, "issued_on", "due_on"
    )
    return documents.select_text_fields(invoices, "issued_text", "due_text")


def document_headings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview each invoice's document name and heading underline."""
    invoices = ledger.deduplicate_invoices(
        Books(spark, input_dir).invoices, "client_key"
    )
    return documents.select_text_fields(invoices, "document_name", "underline")


def thank_you_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each invoice's thank-you note with the client tenure, retirement countdown and progress bar."""
    return _build_notes(spark, input_dir).select("invoice_no", "note")


def client_tenure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the client's tenure as of each invoice's issue date."""
    return _build_notes(spark, input_dir).select("invoice_no", "tenure")


def retirement_countdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the time from each invoice's issue date to the issuer's retirement."""
    return _build_notes(spark, input_dir).select("invoice_no", "countdown")


def tenure_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each invoice's progress bar of client tenure and years until the issuer's retirement."""
    return _build_notes(spark, input_dir).select("invoice_no", "bar")


def _build_documents(invoices: DataFrame, books: Books) -> DataFrame:
    return documents.invoice_documents(
        invoices, books.clients, books.history, books.issuer
    )


def _with_client_name(books: Books, *columns: str) -> DataFrame:
    invoices = ledger.deduplicate_invoices(books.invoices, "client_key", *columns)
    return ledger.with_client_details(invoices, books.clients, "client_name")


def _build_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    books = Books(spark, input_dir)
    return documents.build_thank_you_notes(books.invoices, books.history, books.issuer)
