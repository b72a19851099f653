"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)

INVOICE_FIELDS = (
    "invoice_no",
    "issued_on",
    "due_on",
    "client_key",
    "description",
    "amount",
)
CLIENT_DETAILS = ("client_name", "company_id", "vat_id", "address")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "invoices": _build_schema(
        row_id=LongType(),
        invoice_no=LongType(),
        issued_on=DateType(),
        due_on=DateType(),
        client_key=StringType(),
        description=StringType(),
        amount=AMOUNT_TYPE,
        recorded_at=TimestampNTZType(),
    ),
    "client_register": _build_schema(
        client_row=LongType(),
        client_key=StringType(),
        client_name=StringType(),
        company_id=StringType(),
        vat_id=StringType(),
        address=StringType(),
    ),
    "client_history": _build_schema(
        history_row=LongType(), client_key=StringType(), started_on=DateType()
    ),
    "paid_overrides": _build_schema(invoice_no=LongType()),
    "statement_lines": _build_schema(
        file_name=StringType(),
        line_no=LongType(),
        line=StringType(),
        received_at=TimestampNTZType(),
    ),
    "time_log": _build_schema(
        entry_id=LongType(),
        client_key=StringType(),
        started_at=TimestampNTZType(),
        duration=StringType(),
        hourly_rate=LongType(),
    ),
    "inbox_files": _build_schema(
        file_name=StringType(),
        file_kind=StringType(),
        received_at=TimestampNTZType(),
        file_text=StringType(),
    ),
    "time_files": _build_schema(
        file_name=StringType(), received_at=TimestampNTZType(), file_text=StringType()
    ),
    "issuer_profile": _build_schema(
        issuer_name=StringType(),
        issuer_company_id=StringType(),
        issuer_address=StringType(),
        account=StringType(),
        bank=StringType(),
        currency=StringType(),
        retires_on=DateType(),
    ),
}
