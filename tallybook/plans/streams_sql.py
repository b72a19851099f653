"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from tallybook.plans.documents_sql import INVOICE_DOCUMENTS
from tallybook.plans.inbox_sql import LAST_INVOICE_VERSIONS
from tallybook.plans.revenue_sql import MONTHLY_REVENUE
from tallybook.plans.shared_sql import BILLABLE_CTE, CREDIT_CTE, UNPAID_CTE

STREAM_MONTHLY_REVENUE = MONTHLY_REVENUE
STREAM_INVOICE_DOCUMENTS = INVOICE_DOCUMENTS
STREAM_INBOX_UPSERT = LAST_INVOICE_VERSIONS

STREAM_DUPLICATE_NUMBERS = """
SELECT invoice_no, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT (issued_on, client_key, amount)) > 1 AS conflicting
FROM invoices WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

STREAM_UNPAID_INVOICES = f"WITH {UNPAID_CTE} SELECT row_id, invoice_no, issued_on, client_key, amount FROM unpaid"

STREAM_DAILY_RECEIPTS = f"""
WITH {CREDIT_CTE}
SELECT booked_on, count(*) AS credit_count, sum(amount)::DECIMAL(28, 2) AS received,
       coalesce(sum(amount) FILTER (NOT assigned), 0)::DECIMAL(28, 2) AS unassigned
FROM (SELECT *, EXISTS (FROM invoices i WHERE i.invoice_no = credit.invoice_no) AS assigned FROM credit)
GROUP BY 1"""

STREAM_TIME_BILLING = f"""
WITH {BILLABLE_CTE}
SELECT client_key, last_day(started_at) AS period_end, count(*) AS entry_count,
       sum(seconds)::BIGINT AS logged_seconds, sum(fee)::BIGINT AS logged_fees
FROM billable GROUP BY 1, 2"""
