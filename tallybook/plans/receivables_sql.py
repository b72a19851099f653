"""DuckDB reference queries for the receivables jobs."""

from tallybook.plans.shared_sql import AS_OF, CLIENT_CTE, MENTION_CTE, UNPAID_CTE

UNPAID_INVOICES = f"""
WITH {UNPAID_CTE}
SELECT issued_on, u.client_key, amount, invoice_no
FROM unpaid u LEFT JOIN client_register c ON c.client_key IS NOT DISTINCT FROM u.client_key
ORDER BY issued_on NULLS LAST"""

OVERDUE_INVOICES = f"""
SELECT row_id, invoice_no, client_key, due_on, amount, ({AS_OF} - due_on)::INT AS days_overdue,
       EXISTS (FROM paid_overrides p WHERE p.invoice_no = i.invoice_no) AS on_paid_list
FROM invoices i WHERE due_on < {AS_OF}"""

ORDER_BY_ISSUE_DATE = f"""
SELECT row_id, invoice_no, issued_on, due_on, client_key, amount FROM invoices WHERE due_on < {AS_OF}
ORDER BY issued_on NULLS LAST"""

EXCLUDE_PAID_OVERRIDES = (
    f"SELECT * FROM ({ORDER_BY_ISSUE_DATE}) ANTI JOIN paid_overrides USING (invoice_no)"
)

EXCLUDE_STATEMENT_MATCHES = f"""
WITH {MENTION_CTE} SELECT * FROM ({ORDER_BY_ISSUE_DATE}) ANTI JOIN mention ON digits = invoice_no::VARCHAR"""

RECEIVABLES_AGING = f"""
WITH {UNPAID_CTE}
SELECT client_key, count(*) AS unpaid_rows,
       coalesce(sum(amount) FILTER (age BETWEEN 1 AND 30), 0)::DECIMAL(28, 2) AS days_1_30,
       coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 2) AS days_31_60,
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 2) AS days_61_90,
       coalesce(sum(amount) FILTER (age > 90), 0)::DECIMAL(28, 2) AS days_over_90,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_due
FROM (SELECT *, {AS_OF} - due_on AS age FROM unpaid) GROUP BY 1"""

PAYMENT_REMINDERS = f"""
WITH {UNPAID_CTE}, {CLIENT_CTE}, owed AS (
    SELECT *, ((row_number() OVER (PARTITION BY client_key ORDER BY due_on, row_id) - 1) // 25 + 1)::INT AS page_no,
           sum(amount) OVER (PARTITION BY client_key) AS owed_in_all
    FROM unpaid WHERE invoice_no IS NOT NULL AND client_key IS NOT NULL AND amount > 0)
SELECT client_key, page_no, client_name, address,
       string_agg(invoice_no::VARCHAR, ', ' ORDER BY due_on, row_id) AS invoice_numbers,
       sum(amount)::DECIMAL(28, 2) AS page_total, owed_in_all::DECIMAL(28, 2) AS client_total
FROM owed LEFT JOIN client USING (client_key) GROUP BY ALL"""

PAYMENT_EVIDENCE = f"""
WITH {MENTION_CTE}, number AS (SELECT DISTINCT invoice_no FROM invoices WHERE invoice_no IS NOT NULL),
hit AS (
    SELECT invoice_no, file_name, line_no, m.received_at,
           list_contains([try_cast(run AS BIGINT) FOR run IN regexp_extract_all(line, '[0-9]+')], invoice_no) AS whole
    FROM number JOIN mention m ON digits = invoice_no::VARCHAR JOIN statement_lines USING (file_name, line_no))
SELECT invoice_no, count(line_no) AS matching_lines, count(*) FILTER (whole) AS whole_lines,
       first(file_name ORDER BY received_at, file_name, line_no) AS first_file,
       first(line_no ORDER BY received_at, file_name, line_no) AS first_line_no,
       CASE WHEN matching_lines = 0 THEN 'none' WHEN whole_lines = 0 THEN 'doubtful' ELSE 'found' END AS verdict
FROM number LEFT JOIN hit USING (invoice_no) GROUP BY 1"""

UPDATE_PAID_LIST = f"""
WITH {MENTION_CTE}
SELECT DISTINCT invoice_no, 'listed' AS origin, NULL::TIMESTAMP AS first_seen_at FROM paid_overrides
UNION ALL
SELECT invoice_no, 'statement', min(received_at)
FROM invoices ANTI JOIN paid_overrides USING (invoice_no) JOIN mention ON digits = invoice_no::VARCHAR
GROUP BY 1"""
