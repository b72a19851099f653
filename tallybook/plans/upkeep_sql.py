"""DuckDB SQL equivalents of the upkeep jobs' results."""

from tallybook.plans.documents_sql import INVOICE_DOCUMENTS
from tallybook.plans.inbox_sql import (
    LAST_INVOICE_VERSIONS,
    LOAD_HISTORY_FILES,
    LOAD_PAID_LISTS,
    LOAD_STATEMENT_FILES,
    MERGE_CLIENT_UPDATES,
)
from tallybook.plans.ledger_sql import DUPLICATE_INVOICE_NUMBERS
from tallybook.plans.receivables_sql import UNPAID_INVOICES

IS_DUPLICATE_NUMBER = f"coalesce(invoice_no IN (SELECT invoice_no FROM ({DUPLICATE_INVOICE_NUMBERS})), false)"

# Assumes that no job has revised the book.
CURRENT_BOOK = f"""
SELECT row_id AS source_row, * EXCLUDE (row_id, recorded_at), 'entered' AS origin, {IS_DUPLICATE_NUMBER} AS number_repeated
FROM invoices"""

_INVOICE_STATUS = f"""
SELECT *, coalesce(invoice_no IN (SELECT invoice_no FROM ({UNPAID_INVOICES})), false) AS unpaid,
       {IS_DUPLICATE_NUMBER} AS number_repeated
FROM ({INVOICE_DOCUMENTS})"""

APPLY_INBOX_RUN = f"""
WITH correction AS ({LAST_INVOICE_VERSIONS}),
new_invoices AS (
    FROM invoices ANTI JOIN correction USING (invoice_no)
    UNION ALL BY NAME SELECT * EXCLUDE (source_file, version_count) FROM correction),
new_register AS (
    FROM client_register WHERE client_key IS NULL
    UNION ALL BY NAME SELECT * EXCLUDE (outcome) FROM ({MERGE_CLIENT_UPDATES})),
new_history AS (
    SELECT row_number() OVER (ORDER BY history_row NULLS LAST, file_name, record_no) AS place, client_key, started_on
    FROM (FROM client_history UNION ALL BY NAME FROM ({LOAD_HISTORY_FILES}) WHERE problem IS NULL)),
new_paid AS (FROM paid_overrides UNION ALL SELECT invoice_no FROM ({LOAD_PAID_LISTS}) WHERE NOT malformed),
new_lines AS (FROM statement_lines UNION ALL BY NAME FROM ({LOAD_STATEMENT_FILES})),
earlier AS ({_INVOICE_STATUS}),
later AS (
    WITH invoices AS (FROM new_invoices), client_register AS (FROM new_register),
         client_history AS (SELECT place AS history_row, client_key, started_on FROM new_history),
         paid_overrides AS (FROM new_paid), statement_lines AS (FROM new_lines)
    {_INVOICE_STATUS})
SELECT invoice_no,
       CASE WHEN e.body IS NULL THEN 'new'
            WHEN e.document_name <> l.document_name OR e.body <> l.body THEN 'changed' ELSE 'same' END
           AS document_change,
       l.document_name, l.body, coalesce(e.unpaid, false) AS was_unpaid, l.unpaid AS is_unpaid, l.number_repeated
FROM later l LEFT JOIN earlier e USING (invoice_no) WHERE document_change <> 'same' OR was_unpaid <> is_unpaid"""
