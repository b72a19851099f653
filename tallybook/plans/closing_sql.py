"""DuckDB reference queries for the tables published by the closing run and their row counts."""

from tallybook.plans import (
    documents_sql,
    ledger_sql,
    receivables_sql,
    revenue_sql,
    timesheets_sql,
)

PUBLISHED_TABLES = {
    "build_ledger": ledger_sql.BUILD_LEDGER,
    "duplicate_invoice_numbers": ledger_sql.DUPLICATE_INVOICE_NUMBERS,
    "unpaid_invoices": receivables_sql.UNPAID_INVOICES,
    "recent_invoice_documents": documents_sql.RECENT_INVOICE_DOCUMENTS,
    "revenue_summary": revenue_sql.REVENUE_SUMMARY,
    "last_months": revenue_sql.LAST_MONTHS,
    "last_quarters": revenue_sql.LAST_QUARTERS,
    "payment_requests": documents_sql.PAYMENT_REQUESTS,
    "bill_time_log": timesheets_sql.BILL_TIME_LOG,
}

CLOSE_BOOKS_RUN = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({sql})"
    for name, sql in PUBLISHED_TABLES.items()
)
