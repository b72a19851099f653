"""DuckDB reference queries for the time-billing jobs."""

from tallybook import defaults
from tallybook.plans.shared_sql import BILLABLE_CTE, PRICED_ENTRY_CTE

BILL_TIME_LOG = f"""
WITH {PRICED_ENTRY_CTE}
SELECT entry_id, seconds, (sign(seconds) * ((abs(seconds) * 1000 + 1800) // 3600) * 0.001)::DECIMAL(18, 3) AS hours,
       fee, prefixed || ' = ' || replace(hours::DOUBLE::VARCHAR, '.', ',') || ' h = ' || fee || ' korun' AS label
FROM priced_entry"""

DURATION_SECONDS = f"SELECT entry_id, seconds FROM ({BILL_TIME_LOG})"
TIME_ENTRY_FEES = f"SELECT entry_id, fee FROM ({BILL_TIME_LOG})"
TIME_ENTRY_LABELS = f"SELECT entry_id, label FROM ({BILL_TIME_LOG})"

DRAFT_INVOICES_FROM_TIME = f"""
WITH {BILLABLE_CTE}
SELECT client_key, last_day(started_at) AS issued_on,
       {defaults.FIRST_DRAFT_NO} - 1 + row_number() OVER (ORDER BY issued_on, client_key) AS invoice_no,
       issued_on + 14 AS due_on, count(*) AS entry_count, sum(fee)::DECIMAL(18, 2) AS amount
FROM billable GROUP BY 1, 2 HAVING sum(fee) > 0"""

LOGGED_VERSUS_INVOICED = f"""
WITH {BILLABLE_CTE}, logged AS (
    SELECT client_key, year(started_at)::INT AS work_year, sum(seconds) AS seconds, sum(fee) AS fees
    FROM billable GROUP BY 1, 2),
billed AS (
    SELECT client_key, year(issued_on)::INT AS work_year, sum(amount) AS amount
    FROM invoices WHERE client_key IS NOT NULL AND issued_on IS NOT NULL GROUP BY 1, 2)
SELECT client_key, work_year, coalesce(seconds, 0)::BIGINT AS logged_seconds,
       coalesce(fees, 0)::BIGINT AS logged_fees, coalesce(amount, 0)::DECIMAL(28, 2) AS invoiced,
       (logged_fees - invoiced)::DECIMAL(28, 2) AS unbilled
FROM logged FULL JOIN billed USING (client_key, work_year)"""

# Sweep-line algorithm over start and end events: an interval is covered while at least one entry is active.
OVERLAPPING_LOGGED_TIME = f"""
WITH {PRICED_ENTRY_CTE}, edge AS (
    SELECT client_key, unnest([began, began + seconds]) AS moment, unnest([1, -1]) AS step
    FROM (SELECT *, epoch(date_trunc('second', started_at))::BIGINT AS began FROM priced_entry)
    WHERE seconds > 0 AND client_key IS NOT NULL AND started_at IS NOT NULL),
stretch AS (
    SELECT client_key, sum(step) OVER in_time AS running, lead(moment) OVER in_time - moment AS length
    FROM edge WINDOW in_time AS (PARTITION BY client_key ORDER BY moment))
SELECT client_key, sum(length * running)::BIGINT AS logged_seconds, sum(length)::BIGINT AS covered_seconds,
       logged_seconds - covered_seconds AS overlap_seconds
FROM stretch WHERE running > 0 GROUP BY 1"""
