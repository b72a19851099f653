"""DuckDB reference queries for the audit jobs."""

from tallybook.plans.shared_sql import INVOICE_CTE

LEDGER_QUALITY_REPORT = """
WITH verdict AS (
    UNPIVOT (
        SELECT row_id, amount, invoice_no IS NULL AS null_invoice_no, issued_on IS NULL AS null_issued_on,
               due_on IS NULL AS null_due_on, client_key IS NULL AS null_client_key,
               description IS NULL AS null_description, amount IS NULL AS null_amount,
               due_on < issued_on AS due_before_issue,
               count(invoice_no) OVER (PARTITION BY invoice_no) > 1 AS repeated_number,
               client_key IS NOT NULL
                   AND NOT EXISTS (FROM client_register c WHERE c.client_key = i.client_key) AS unknown_client
        FROM invoices i)
    ON COLUMNS(* EXCLUDE (row_id, amount)) INTO NAME check_name VALUE failed),
failure AS (SELECT DISTINCT row_id, amount, unnest([check_name, 'any']) AS check_name FROM verdict WHERE failed)
SELECT check_name, count(row_id) AS failed_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS failed_amount
FROM (SELECT unnest(['null_invoice_no', 'null_issued_on', 'null_due_on', 'null_client_key', 'null_description',
                     'null_amount', 'due_before_issue', 'repeated_number', 'unknown_client', 'any']) AS check_name)
LEFT JOIN failure USING (check_name) GROUP BY 1"""

INVOICE_NUMBER_GAPS = """
SELECT (n + 1)::BIGINT AS gap_from, (next_n - 1)::BIGINT AS gap_to, (next_n - n - 1)::BIGINT AS missing_count
FROM (SELECT n, lead(n) OVER (ORDER BY n) AS next_n FROM (SELECT DISTINCT invoice_no::HUGEINT AS n FROM invoices))
WHERE next_n - n - 1 BETWEEN 1 AND 1000"""

OUT_OF_SEQUENCE_INVOICES = """
SELECT *, lag(invoice_no) OVER in_year AS previous_no, lag(issued_on) OVER in_year AS previous_issued_on,
       (previous_issued_on - issued_on)::INT AS days_back
FROM (SELECT invoice_no, min(issued_on) AS issued_on FROM invoices WHERE invoice_no IS NOT NULL GROUP BY 1)
WINDOW in_year AS (PARTITION BY year(issued_on) ORDER BY invoice_no) QUALIFY days_back > 0"""

REPEATED_CLIENT_INFLATION = """
WITH repeated AS (
    SELECT client_key, count(*) AS register_rows,
           count(DISTINCT (client_name, company_id, vat_id, address)) AS variants
    FROM client_register GROUP BY 1 HAVING count(*) > 1)
SELECT r.*, count(row_id) AS invoice_rows,
       (coalesce(sum(amount), 0) * (register_rows - 1))::DECIMAL(28, 2) AS overstated_revenue
FROM repeated r LEFT JOIN invoices i ON i.client_key IS NOT DISTINCT FROM r.client_key AND issued_on IS NOT NULL
GROUP BY 1, 2, 3"""

DOUBLE_BILLING_SUSPECTS = """
SELECT row_id, invoice_no, client_key, amount, lag(invoice_no) OVER same_work AS earlier_no,
       (issued_on - lag(issued_on) OVER same_work)::INT AS days_apart
FROM invoices
WHERE invoice_no IS NOT NULL AND issued_on IS NOT NULL AND client_key IS NOT NULL AND description IS NOT NULL
  AND amount > 0
WINDOW same_work AS (PARTITION BY client_key, description, amount ORDER BY issued_on, row_id)
QUALIFY earlier_no <> invoice_no AND days_apart <= 7"""

UNUSUAL_INVOICE_AMOUNTS = """
WITH kept AS (FROM invoices WHERE client_key IS NOT NULL AND amount > 0),
middle AS (
    SELECT client_key, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM kept GROUP BY 1 HAVING count(*) >= 8),
spread AS (
    SELECT client_key, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS median_deviation
    FROM kept JOIN middle USING (client_key) GROUP BY 1, 2)
SELECT row_id, invoice_no, client_key, amount, median_amount, median_deviation
FROM kept JOIN spread USING (client_key)
WHERE median_deviation > 0 AND abs(amount - median_amount) > 10 * median_deviation::DECIMAL(28, 2)"""

MONETARY_UNIT_SAMPLE = """
WITH running AS (
    SELECT row_id, invoice_no, amount, (sum(amount) OVER (ORDER BY row_id))::DECIMAL(28, 2) AS cumulative_amount
    FROM invoices WHERE amount > 0),
mark AS (SELECT (2 * unnest(generate_series(1, 200)) - 1) * sum(amount) AS scaled FROM running)
SELECT running.*, count(*)::INT AS hits
FROM running JOIN mark ON scaled > 400 * (cumulative_amount - amount) AND scaled <= 400 * cumulative_amount
GROUP BY ALL"""

CORRECTION_CHAINS = rf"""
WITH RECURSIVE {INVOICE_CTE}, linked AS (
    SELECT i.invoice_no, p.invoice_no AS parent_no, i.amount
    FROM invoice i
    LEFT JOIN invoice p ON p.invoice_no = try_cast(regexp_extract(i.description, 'č\. ([0-9]+)', 1) AS BIGINT)
                       AND p.invoice_no < i.invoice_no),
chain AS (
    SELECT *, invoice_no AS root_no, 0 AS depth FROM linked WHERE parent_no IS NULL
    UNION ALL
    SELECT linked.*, root_no, depth + 1 FROM linked JOIN chain ON chain.invoice_no = linked.parent_no)
SELECT invoice_no, parent_no, root_no, depth,
       coalesce(sum(amount) OVER (PARTITION BY root_no), 0)::DECIMAL(28, 2) AS net_amount
FROM chain QUALIFY count(*) OVER (PARTITION BY root_no) > 1"""

REPEATED_STATEMENT_FILES = """
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrived, file_name) AS original_file,
       len(content) AS line_count
FROM (SELECT file_name, list(line ORDER BY line_no) AS content, min(received_at) AS arrived
      FROM statement_lines GROUP BY 1)
QUALIFY file_name <> original_file"""
