"""DuckDB reference queries for the payment jobs."""

from tallybook.plans.shared_sql import (
    AS_OF,
    CREDIT_CTE,
    INVOICE_CTE,
    MENTION_CTE,
    PARSED_LINE_CTE,
    UNPAID_CTE,
)

STATEMENT_TRANSACTIONS = f"""
WITH {PARSED_LINE_CTE}
SELECT file_name, line_no, booked_on, amount, payment_ref,
       nullif(regexp_extract(line, '[0-9]+/[0-9]{{4}}'), '') AS other_account,
       count(*) OVER (PARTITION BY line) AS copies
FROM statement_lines JOIN parsed_line USING (line) WHERE booked_on IS NOT NULL AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line ORDER BY received_at, file_name, line_no) = 1"""

DOUBLE_COUNTED_TRANSACTIONS = f"""
WITH coded AS (
    SELECT *, nullif(regexp_extract(line, '[A-Z]{{8}}'), '') AS bank_code
    FROM ({STATEMENT_TRANSACTIONS}) JOIN statement_lines USING (file_name, line_no))
SELECT bank_code, booked_on, amount, count(*) OVER movement AS text_count,
       (amount * (text_count - 1))::DECIMAL(28, 2) AS excess, file_name, line_no, payment_ref
FROM coded WHERE bank_code IS NOT NULL WINDOW movement AS (PARTITION BY bank_code, booked_on, amount)
QUALIFY text_count > 1
    AND row_number() OVER (movement ORDER BY length(payment_ref) DESC NULLS LAST, file_name, line_no) = 1"""

STATEMENT_COVERAGE = f"""
WITH {PARSED_LINE_CTE}, {UNPAID_CTE}, period AS (
    SELECT min(booked_on) AS opens, max(booked_on) AS closes FROM statement_lines JOIN parsed_line USING (line)
    WHERE booked_on IS NOT NULL AND amount IS NOT NULL GROUP BY file_name),
calendar AS (
    SELECT d, EXISTS (FROM period WHERE d BETWEEN opens AND closes) AS covered,
           d - (row_number() OVER (PARTITION BY EXISTS (FROM period WHERE d BETWEEN opens AND closes) ORDER BY d))::INT
               AS island
    FROM (SELECT unnest(generate_series(min(issued_on), {AS_OF} - 1, INTERVAL 1 DAY))::DATE AS d FROM invoices)),
run AS (SELECT min(d) AS first_day, max(d) AS last_day, covered FROM calendar GROUP BY covered, island)
SELECT *, (SELECT count(*) FROM period WHERE opens <= last_day AND closes >= first_day) AS file_count,
       (SELECT count(*) FROM unpaid WHERE due_on BETWEEN first_day AND last_day) AS unpaid_rows,
       (SELECT coalesce(sum(amount), 0) FROM unpaid WHERE due_on BETWEEN first_day AND last_day)::DECIMAL(28, 2)
           AS unpaid_amount
FROM run"""

INVOICE_SETTLEMENT = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}, running AS (
    SELECT *, sum(amount) OVER (PARTITION BY invoice_no ORDER BY booked_on) AS so_far FROM credit),
bill AS (SELECT invoice_no, coalesce(amount, 0)::DECIMAL(18, 2) AS billed FROM invoice)
SELECT invoice_no, billed, count(line) AS credit_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS received,
       CASE WHEN billed <= 0 THEN 'nothing_due' WHEN credit_count = 0 THEN 'open'
            WHEN received < billed THEN 'partial' WHEN received = billed THEN 'settled' ELSE 'overpaid' END AS status,
       min(booked_on) FILTER (so_far >= billed) AS settled_on
FROM bill LEFT JOIN running USING (invoice_no) GROUP BY 1, 2"""

UNMATCHED_CREDIT_SUGGESTIONS = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}
SELECT line, booked_on, c.amount, count(i.invoice_no) AS candidate_count,
       first(i.invoice_no ORDER BY issued_on DESC, i.invoice_no) AS suggested_no
FROM (FROM credit ANTI JOIN invoice USING (invoice_no)) c
LEFT JOIN (FROM invoice ANTI JOIN credit USING (invoice_no)) i
       ON i.amount = c.amount AND issued_on <= booked_on AND issued_on >= booked_on - 90
GROUP BY 1, 2, 3"""

MISTYPED_REFERENCES = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}, pair AS (
    SELECT line, booked_on, c.amount, c.invoice_no AS given_no, i.invoice_no, issued_on,
           c.invoice_no::VARCHAR AS a, i.invoice_no::VARCHAR AS b
    FROM (FROM credit ANTI JOIN invoice USING (invoice_no)) c
    JOIN (FROM invoice ANTI JOIN credit USING (invoice_no)) i ON i.amount = c.amount AND issued_on <= booked_on)
SELECT line, booked_on, amount, given_no, count(*)::INT AS candidate_count,
       first(invoice_no ORDER BY issued_on DESC, invoice_no) AS suggested_no
FROM pair
WHERE damerau_levenshtein(a, b) = 1
GROUP BY 1, 2, 3, 4"""

DOUBTFUL_CLEARANCES = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}, {MENTION_CTE}
SELECT invoice_no, client_key, due_on, i.amount, coalesce(sum(c.amount), 0)::DECIMAL(28, 2) AS received
FROM invoice i ANTI JOIN paid_overrides USING (invoice_no) LEFT JOIN credit c USING (invoice_no)
WHERE due_on < {AS_OF} AND invoice_no::VARCHAR IN (SELECT digits FROM mention)
GROUP BY 1, 2, 3, 4 HAVING received < i.amount"""

CLIENT_ACCOUNT_STATEMENTS = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}, kept AS (FROM invoice WHERE client_key IS NOT NULL AND issued_on IS NOT NULL),
daily AS (
    SELECT client_key, entry_date, coalesce(sum(debit), 0)::DECIMAL(28, 2) AS billed,
           coalesce(sum(receipt), 0)::DECIMAL(28, 2) AS received
    FROM (SELECT client_key, issued_on AS entry_date, amount AS debit, NULL AS receipt FROM kept
          UNION ALL
          SELECT client_key, booked_on, NULL, credit.amount FROM kept JOIN credit USING (invoice_no))
    GROUP BY 1, 2)
SELECT *, (sum(billed - received) OVER (PARTITION BY client_key ORDER BY entry_date))::DECIMAL(28, 2) AS balance
FROM daily"""

MONTHLY_OPEN_RECEIVABLES = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE},
kept AS (FROM invoice ANTI JOIN paid_overrides USING (invoice_no) WHERE issued_on IS NOT NULL AND amount > 0),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(issued_on)), max(issued_on), INTERVAL 1 MONTH)))
           AS period_end
    FROM kept),
still_open AS (
    SELECT period_end, k.invoice_no, due_on,
           k.amount - coalesce(sum(c.amount) FILTER (booked_on <= period_end), 0) AS remainder
    FROM months JOIN kept k ON issued_on <= period_end LEFT JOIN credit c USING (invoice_no)
    GROUP BY 1, 2, 3, k.amount HAVING remainder > 0)
SELECT period_end, count(remainder) AS open_invoices, coalesce(sum(remainder), 0)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(remainder) FILTER (due_on < period_end), 0)::DECIMAL(28, 2) AS overdue_amount
FROM months LEFT JOIN still_open USING (period_end) GROUP BY 1"""

CLIENT_PAYMENT_DELAYS = f"""
WITH {INVOICE_CTE}, {CREDIT_CTE}, delays AS (
    SELECT client_key, min(booked_on) - due_on AS delay FROM invoice JOIN credit USING (invoice_no)
    WHERE client_key IS NOT NULL AND due_on IS NOT NULL GROUP BY invoice_no, client_key, due_on)
SELECT client_key, count(*) AS paid_invoices, count(*) FILTER (delay > 0) AS late_invoices,
       avg(delay) AS mean_delay, median(delay) AS median_delay, max(delay)::INT AS max_delay
FROM delays GROUP BY 1"""

SETTLEMENT_GROUPS = f"""
WITH RECURSIVE {CREDIT_CTE}, named AS (
    SELECT DISTINCT line, amount, invoice_no
    FROM (SELECT line, amount, try_cast(unnest(regexp_extract_all(line, '[0-9]+')) AS BIGINT) AS invoice_no FROM credit)
    SEMI JOIN invoices USING (invoice_no)),
reach AS (
    SELECT invoice_no, invoice_no AS other FROM named
    UNION
    SELECT reach.invoice_no, b.invoice_no FROM reach JOIN named a ON a.invoice_no = other JOIN named b USING (line)),
member AS (SELECT invoice_no, min(other) AS group_no FROM reach GROUP BY 1 HAVING count(*) > 1),
bills AS (
    SELECT group_no, count(DISTINCT invoice_no) AS invoice_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed
    FROM member JOIN invoices USING (invoice_no) GROUP BY 1),
receipts AS (
    SELECT group_no, count(*) AS credit_count, sum(amount)::DECIMAL(28, 2) AS received
    FROM (SELECT DISTINCT group_no, line, amount FROM member JOIN named USING (invoice_no)) GROUP BY 1)
SELECT * FROM bills JOIN receipts USING (group_no)"""

# Join each client's overpayments to its outstanding balances on overlapping running-total ranges.
# Each side ends with an unbounded range with a null invoice number to capture any unallocated amount.
OFFSET_OVERPAYMENTS = f"""
WITH {INVOICE_CTE}, balance AS (
    SELECT client_key, invoice_no, issued_on, received > billed AS is_surplus, abs(received - billed) AS size
    FROM invoice JOIN ({INVOICE_SETTLEMENT}) USING (invoice_no) ANTI JOIN paid_overrides USING (invoice_no)
    WHERE client_key IS NOT NULL AND received <> billed),
stretch AS (
    SELECT client_key, is_surplus, invoice_no,
           sum(size) OVER (PARTITION BY client_key, is_surplus ORDER BY issued_on NULLS LAST, invoice_no) AS upper,
           upper - size AS lower
    FROM balance
    UNION ALL
    SELECT client_key, side, NULL, NULL, coalesce(sum(size) FILTER (is_surplus = side), 0)
    FROM (SELECT *, unnest([true, false]) AS side FROM balance) GROUP BY 1, 2)
SELECT client_key, s.invoice_no AS from_no, d.invoice_no AS to_no,
       (least(s.upper, d.upper) - greatest(s.lower, d.lower))::DECIMAL(28, 2) AS amount
FROM stretch s JOIN stretch d USING (client_key) WHERE s.is_surplus AND NOT d.is_surplus AND amount > 0"""
