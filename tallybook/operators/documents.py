"""Render invoice documents and their payment requests in bulk using column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    contains,
    count,
    isnotnull,
    length,
    lit,
    repeat,
    sort_array,
    struct,
    when,
    year,
)

from tallybook.functions import banking, notes
from tallybook.functions.dates import format_invoice_date
from tallybook.functions.money import total
from tallybook.functions.text import (
    fill_template,
    printed,
    replace_line_break_markers,
    wrap_description,
)
from tallybook.operators import ledger
from tallybook.operators.relational import (
    lookup_join,
    filter_not_null,
    with_computed,
    cross_join_single_row,
)
from tallybook.schemas import CLIENT_DETAILS
from tallybook.session import checkpoint_to_shared_dir

# Invoice templates for an issuer that is not registered for VAT.
DOCUMENT_NAME = "{invoice_no}_{client_key}"
HEADING = "FAKTURA Č. {invoice_no}"
ITEM = "{description} ---> {amount} {currency}"
ADDRESSEE = """\
{name}
{address}
IČ: {company_id}
DIČ: {vat_id}"""
BODY = """\
{heading}
{underline}

DATUM VYSTAVENÍ
{issued_text}

DODAVATEL
{issuer_name}
{issuer_address}
IČ: {issuer_company_id}
(Není plátce DPH.)

ODBĚRATEL
{addressee}

DODANÉ SLUŽBY
{item}

█ Celkem k úhradě: {amount} {currency}
█ Číslo účtu: {account} ({bank})
█ Variabilní symbol: {invoice_no}
█ Datum splatnosti: {due_text}

{note}"""

_BEFORE_ADDRESSEE = "\nODBĚRATEL\n"
_AFTER_ADDRESSEE = "\n\nDODANÉ SLUŽBY\n"


def build_text_fields() -> dict[str, Column]:
    """Build expressions for the formatted client name, description, dates, heading underline and document name."""
    return {
        "name_text": printed(replace_line_break_markers(col("client_name"))),
        "description_text": printed(wrap_description(col("description"))),
        "issued_text": printed(format_invoice_date("issued_on")),
        "due_text": printed(format_invoice_date("due_on")),
        "underline": repeat(lit("="), length(fill_template(HEADING))),
        "document_name": fill_template(DOCUMENT_NAME),
    }


def select_text_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Select `invoice_no` and the requested fields from `build_text_fields`."""
    fields = build_text_fields()
    return df.select("invoice_no", *(fields[name].alias(name) for name in field_names))


def build_thank_you_notes(
    invoices: DataFrame, history: DataFrame, issuer: DataFrame
) -> DataFrame:
    """Build each invoice's closing `note` and its three components: `tenure`, `countdown` and `bar`."""
    df = lookup_join(
        ledger.deduplicate_invoices(invoices, "client_key", "issued_on"),
        ledger.get_client_start_dates(history),
        "client_key",
    )
    started_on = col("started_on")
    issued_on = col("issued_on")
    retires_on = col("retires_on")
    return ledger.attach_issuer(df, issuer.select("retires_on")).select(
        "invoice_no",
        notes.client_tenure(started_on, issued_on).alias("tenure"),
        notes.retirement_countdown(issued_on, retires_on).alias("countdown"),
        notes.tenure_bar(started_on, issued_on, retires_on).alias("bar"),
        notes.thank_you_note(started_on, issued_on, retires_on).alias("note"),
    )


def render_documents(
    df: DataFrame, issuer: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Render a document for each row of `ledger.first_row_per_invoice`. Nulls render as empty strings."""
    # Sort before rendering so the writer does not have to sort the large document bodies.
    sorted_df = ledger.attach_issuer(
        _with_issue_year(df, "issued_on").sortWithinPartitions("issue_year"), issuer
    )
    return sorted_df.select(
        "invoice_no", "issue_year", *_render_name_and_body(), *extra_columns
    )


def render_document_versions(df: DataFrame, issuer: DataFrame) -> DataFrame:
    """Replace each invoice's `old` and `new` ledger row structs with their rendered `document_name` and `body`.

    Null versions stay null. Also adds the `issue_year` of the new version.
    """
    df = ledger.attach_issuer(_with_issue_year(df, "new.issued_on"), issuer)
    for version in ("old", "new"):
        document = when(isnotnull(version), struct(*_render_name_and_body()))
        rendered = with_computed(df.select("*", f"{version}.*"), text=document)
        df = rendered.withColumn(version, col("text")).select(*df.columns)
    return df.drop(*issuer.columns)


def invoice_documents(
    invoices: DataFrame, clients: DataFrame, history: DataFrame, issuer: DataFrame
) -> DataFrame:
    """Render one document per invoice number."""
    return render_documents(
        ledger.first_row_per_invoice(invoices, clients, history), issuer
    )


def get_document_by_number(
    invoices: DataFrame,
    clients: DataFrame,
    history: DataFrame,
    issuer: DataFrame,
    invoice_no: int,
) -> DataFrame:
    """Return the document for `invoice_no`, if any. The client is resolved first so every scan is a point lookup."""
    invoice_rows = ledger.invoice_by_number(invoices, invoice_no)
    invoice = ledger.deduplicate_invoices(invoice_rows, "client_key").first()
    client_filter = col("client_key").eqNullSafe(
        invoice.client_key if invoice else None
    )
    return invoice_documents(
        invoice_rows,
        clients.filter(client_filter),
        history.filter(client_filter),
        issuer,
    )


def build_printable_documents(
    invoices: DataFrame,
    clients: DataFrame,
    history: DataFrame,
    issuer: DataFrame,
    qr_codes: bool = True,
) -> DataFrame:
    """Return `invoice_documents` with a payment QR code `payload`, which is null when `qr_codes` is False."""
    df = _with_payload(ledger.first_row_per_invoice(invoices, clients, history), issuer)
    return render_documents(
        df, issuer, when(lit(qr_codes), col("payload")).alias("payload")
    )


def find_changed_documents(
    invoices: DataFrame,
    clients: DataFrame,
    history: DataFrame,
    issuer: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Return the documents whose text changes when `updates` (one row per client key) replace the client details.

    Client details appear only in the addressee block, so they are compared once per client. Only the invoices
    of clients whose block changed are resolved and rendered.
    """
    old_addressees = ledger.with_client_details(
        updates.select("client_key"), clients
    ).select("client_key", _render_addressee().alias("printed_before"))
    joined = filter_not_null(updates, "client_key").join(old_addressees, "client_key")
    changed_clients = joined.filter(_render_addressee() != col("printed_before"))
    return render_documents(
        _apply_client_updates(invoices, history, changed_clients), issuer
    )


def rerender_outdated_documents(
    invoices: DataFrame,
    history: DataFrame,
    issuer: DataFrame,
    updates: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    """Re-render the `stored` documents whose addressee block does not match the client details in `updates`."""
    df = _apply_client_updates(
        invoices, history, filter_not_null(updates, "client_key")
    )
    addressee_block = concat(
        lit(_BEFORE_ADDRESSEE), _render_addressee(), lit(_AFTER_ADDRESSEE)
    )
    outdated = df.join(stored.select("invoice_no", "body"), "invoice_no").filter(
        ~contains("body", addressee_block)
    )
    return render_documents(outdated, issuer)


def payment_requests(invoices: DataFrame, issuer: DataFrame) -> DataFrame:
    """Return the variable symbol (payment reference), account and amount due for each invoice."""
    df = ledger.attach_issuer(
        ledger.deduplicate_invoices(invoices, "amount"), issuer.select("account")
    )
    return df.select(col("invoice_no").alias("variable_symbol"), "account", "amount")


def build_payment_payloads(invoices: DataFrame, issuer: DataFrame) -> DataFrame:
    """Build each invoice's payment QR code payload, or null if it cannot be paid by QR code."""
    return _with_payload(
        ledger.deduplicate_invoices(invoices, "amount"), issuer
    ).select("invoice_no", "payload")


def multi_item_invoices(invoices: DataFrame, issuer: DataFrame) -> DataFrame:
    """Aggregate rows with the same number, client and issue date into one invoice with multiple line items."""
    line_items = collect_list(struct("row_id", fill_template(ITEM).alias("text")))
    return (
        ledger.attach_issuer(
            ledger.filter_numbered_rows(invoices), issuer.select("currency")
        )
        .groupBy("invoice_no", "client_key", "issued_on")
        .agg(
            F.min("due_on").alias("due_on"),
            count("*").alias("item_count"),
            total("amount").alias("total"),
            array_join(sort_array(line_items)["text"], "\n").alias("items_text"),
        )
    )


def _apply_client_updates(
    invoices: DataFrame, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the deduplicated invoices of the updated clients, joined with their new details."""
    start_dates = ledger.get_client_start_dates(history)
    profiles = checkpoint_to_shared_dir(
        updates.select("client_key", *CLIENT_DETAILS).join(
            start_dates, "client_key", "left"
        )
    )
    affected_numbers = ledger.get_distinct_numbers(
        lookup_join(invoices, profiles.select("client_key"), "client_key", "inner")
    )
    return lookup_join(
        ledger.deduplicate_invoices(
            ledger.filter_by_numbers(invoices, affected_numbers)
        ),
        profiles,
        "client_key",
        "inner",
    )


def _with_issue_year(df: DataFrame, date_col: str) -> DataFrame:
    """Add `issue_year`, the partition column for stored documents."""
    return df.withColumn("issue_year", year(date_col))


def _render_name_and_body() -> tuple[Column, Column]:
    fields = build_text_fields()
    body = fill_template(
        BODY,
        heading=fill_template(HEADING),
        addressee=_render_addressee(),
        item=fill_template(ITEM, description=fields["description_text"]),
        note=notes.thank_you_note(
            col("started_on"), col("issued_on"), col("retires_on")
        ),
        **fields,
    )
    return fields["document_name"].alias("document_name"), body.alias("body")


def _render_addressee() -> Column:
    return fill_template(ADDRESSEE, name=replace_line_break_markers(col("client_name")))


def _with_payload(df: DataFrame, issuer: DataFrame) -> DataFrame:
    with_iban = cross_join_single_row(
        df, issuer.select(banking.iban(col("account")).alias("iban"))
    )
    payload = banking.payment_payload(col("iban"), col("amount"), col("invoice_no"))
    return with_iban.withColumn("payload", payload).drop("iban")
