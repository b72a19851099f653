"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from tallybook import defaults

AS_OF = f"DATE '{defaults.AS_OF}'"

INVOICE_CTE = """invoice AS (
    SELECT * FROM invoices WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY client_key NULLS LAST, row_id) = 1)"""

CLIENT_CTE = """client AS (
    SELECT * FROM client_register QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY client_row) = 1)"""

HISTORY_CTE = """history AS (
    SELECT * FROM client_history QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY history_row) = 1)"""

PRINTED_ROW_CTE = f"""{INVOICE_CTE}, {CLIENT_CTE}, {HISTORY_CTE}, printed_row AS (
    SELECT invoice_no, i.* EXCLUDE (invoice_no, recorded_at), client_name, company_id, vat_id, address, started_on,
           history_row IS NOT NULL AS has_history
    FROM invoice i
    LEFT JOIN client c ON c.client_key IS NOT DISTINCT FROM i.client_key
    LEFT JOIN history h ON h.client_key IS NOT DISTINCT FROM i.client_key)"""

REVENUE_ROWS_CTE = """counted AS (
    SELECT i.*, client_row, client_name
    FROM invoices i LEFT JOIN client_register c ON c.client_key IS NOT DISTINCT FROM i.client_key
    WHERE issued_on IS NOT NULL)"""

MONTHLY_CTE = f"""{REVENUE_ROWS_CTE}, monthly AS (
    SELECT last_day(m) AS period_end, count(issued_on) AS ledger_rows,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT unnest(generate_series(date_trunc('month', min(issued_on)), max(issued_on), INTERVAL 1 MONTH)) AS m
          FROM counted)
    LEFT JOIN counted ON date_trunc('month', issued_on) = m
    GROUP BY m)"""

# Candidate invoice numbers: every substring of up to 20 characters from each digit sequence.
MENTION_CTE = """mention AS (
    SELECT DISTINCT file_name, line_no, received_at, substr(run, place, size) AS digits
    FROM (SELECT *, unnest(generate_series(1, least(20, length(run) - place + 1))) AS size
          FROM (SELECT *, unnest(generate_series(1, length(run))) AS place
                FROM (SELECT * EXCLUDE (line), unnest(regexp_extract_all(line, '-?[0-9]+')) AS run
                      FROM statement_lines))))"""

UNPAID_CTE = f"""{MENTION_CTE}, unpaid AS (
    SELECT * FROM invoices i
    WHERE due_on < {AS_OF}
      AND NOT EXISTS (FROM paid_overrides p WHERE p.invoice_no = i.invoice_no)
      AND NOT EXISTS (FROM mention WHERE digits = i.invoice_no::VARCHAR))"""


def parse_date_sql(expr: str) -> str:
    """Return a SQL expression that parses `expr` as a strict YYYY-MM-DD date, yielding NULL if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


PARSED_LINE_CTE = f"""parsed_line AS (
    SELECT line, {parse_date_sql("date_text")} AS booked_on,
           try_cast(replace(regexp_extract(line, '[+-][0-9]{{1,12}},[0-9]{{2}}'), ',', '.') AS DECIMAL(18, 2))
               AS amount,
           nullif(regexp_extract(line, 'VS:([0-9]+)', 1), '') AS payment_ref
    FROM (SELECT DISTINCT line, regexp_extract(line, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS date_text
          FROM statement_lines))"""

CREDIT_CTE = f"""{PARSED_LINE_CTE}, credit AS (
    SELECT line, booked_on, amount, try_cast(payment_ref AS BIGINT) AS invoice_no
    FROM parsed_line WHERE booked_on IS NOT NULL AND amount > 0)"""

PRICED_ENTRY_CTE = """priced_entry AS (
    SELECT *, try_cast(seconds::HUGEINT * hourly_rate // 3600 AS BIGINT) AS fee
    FROM (SELECT *,
                 CASE WHEN len([f FOR f IN fields[:3] IF regexp_full_match(f, ' *[+-]?[0-9]{1,9} *')]) = 3
                      THEN fields[1]::BIGINT * 3600 + fields[2]::BIGINT * 60 + fields[3]::BIGINT END AS seconds
          FROM (SELECT *, if(length(duration) <= 5, '00:' || duration, duration) AS prefixed,
                       string_split(prefixed, ':') AS fields
                FROM (SELECT DISTINCT * FROM time_log))))"""

BILLABLE_CTE = f"""{PRICED_ENTRY_CTE}, billable AS (
    SELECT * FROM priced_entry WHERE fee IS NOT NULL AND client_key IS NOT NULL AND started_at IS NOT NULL)"""
