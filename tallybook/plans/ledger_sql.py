"""DuckDB reference queries for the ledger jobs."""

from tallybook import defaults
from tallybook.plans.shared_sql import AS_OF, INVOICE_CTE, PRINTED_ROW_CTE

JOIN_CLIENTS = """
SELECT i.* EXCLUDE (recorded_at) REPLACE (coalesce(i.client_key, c.client_key) AS client_key),
       c.* EXCLUDE (client_key)
FROM invoices i FULL JOIN client_register c ON c.client_key IS NOT DISTINCT FROM i.client_key"""

JOIN_HISTORY = """
SELECT c.* REPLACE (coalesce(c.client_key, h.client_key) AS client_key), history_row, started_on
FROM client_register c FULL JOIN client_history h ON h.client_key IS NOT DISTINCT FROM c.client_key"""

BUILD_LEDGER = f"""
SELECT row_id, client_row, history_row, coalesce(l.client_key, h.client_key) AS client_key, invoice_no,
       issued_on, due_on, description, amount, client_name, company_id, vat_id, address, started_on
FROM ({JOIN_CLIENTS}) l FULL JOIN client_history h ON h.client_key IS NOT DISTINCT FROM l.client_key"""

DUPLICATE_INVOICE_NUMBERS = f"""
SELECT invoice_no, issued_on, client_name, amount FROM ({BUILD_LEDGER})
WHERE invoice_no IS NOT NULL QUALIFY count(*) OVER (PARTITION BY invoice_no) > 1"""

FIRST_ROW_PER_INVOICE = f"WITH {PRINTED_ROW_CTE} SELECT * FROM printed_row"

EXPORT_YEARLY_BOOKS = """
SELECT coalesce(year(issued_on)::VARCHAR, 'undated') AS book, invoice_no, issued_on, due_on,
       nullif(client_key, '') AS client_key, nullif(description, '') AS description, amount
FROM invoices"""

FLAG_HISTORY = """
SELECT row_id, invoice_no, client_key,
       EXISTS (FROM client_history h WHERE h.client_key IS NOT DISTINCT FROM i.client_key) AS has_history
FROM invoices i"""

ATTACH_ISSUER = "SELECT row_id, invoice_no, amount, p.* FROM invoices LEFT JOIN issuer_profile p ON true"

INVOICE_BY_NUMBER = (
    f"SELECT * FROM ({BUILD_LEDGER}) WHERE invoice_no = {defaults.INVOICE_NO}"
)

RECENT_INVOICES = f"""
SELECT DISTINCT invoice_no FROM invoices
WHERE invoice_no IS NOT NULL AND issued_on > {AS_OF} - {defaults.RECENT_DAYS}"""

RENUMBER_CLASHING_INVOICES = f"""
WITH {INVOICE_CTE}, moved AS (
    SELECT r.*, if(r.invoice_no IS NULL, r.row_id,
                   min(r.row_id) OVER (PARTITION BY r.invoice_no, r.client_key, r.issued_on)) AS first_row
    FROM invoices r LEFT JOIN invoice i USING (invoice_no)
    WHERE r.invoice_no IS NULL
       OR r.client_key IS DISTINCT FROM i.client_key OR r.issued_on IS DISTINCT FROM i.issued_on),
used AS (SELECT invoice_no FROM invoices UNION ALL SELECT invoice_no FROM paid_overrides),
unused AS (
    SELECT invoice_no AS new_no, row_number() OVER (ORDER BY invoice_no) AS turn
    FROM (SELECT {defaults.FIRST_SPARE_NO} + unnest(range(2 * count(*))) AS invoice_no FROM used)
    ANTI JOIN used USING (invoice_no))
SELECT row_id, invoice_no AS old_no, new_no, client_key, issued_on, amount
FROM (SELECT *, dense_rank() OVER (ORDER BY issued_on NULLS LAST, first_row) AS turn FROM moved)
JOIN unused USING (turn)"""
