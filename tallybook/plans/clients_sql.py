"""DuckDB reference queries for the client reports. The matching queries use brute force."""

from tallybook.plans.shared_sql import CLIENT_CTE, HISTORY_CTE

CLIENT_SIZE_RANKING = """
WITH totals AS (
    SELECT client_key, count(*) AS invoice_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM invoices GROUP BY 1)
SELECT *, row_number() OVER by_size AS size_rank,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       (sum(revenue) OVER by_size)::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM totals WINDOW by_size AS (ORDER BY revenue DESC, client_key NULLS LAST)"""

CLIENT_MONTHLY_REVENUE = """
WITH months AS (
    SELECT client_key,
           unnest(generate_series(date_trunc('month', min(issued_on)), max(issued_on), INTERVAL 1 MONTH)) AS m
    FROM invoices WHERE client_key IS NOT NULL GROUP BY 1),
series AS (
    SELECT months.client_key, last_day(m) AS period_end, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM months LEFT JOIN invoices i ON i.client_key = months.client_key AND date_trunc('month', issued_on) = m
    GROUP BY 1, 2)
SELECT *, trunc(sum(revenue) OVER lately)::BIGINT AS trailing_sum,
       trunc(sum(revenue) OVER lately)::BIGINT // count(*) OVER lately AS trailing_mean
FROM series WINDOW lately AS (PARTITION BY client_key ORDER BY period_end ROWS 2 PRECEDING)"""

TOP_CLIENTS_PER_QUARTER = f"""
WITH {CLIENT_CTE}, totals AS (
    SELECT last_day(date_trunc('quarter', issued_on) + INTERVAL 2 MONTH) AS period_end, client_key,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM invoices WHERE client_key IS NOT NULL AND issued_on IS NOT NULL GROUP BY 1, 2)
SELECT period_end, (row_number() OVER (PARTITION BY period_end ORDER BY revenue DESC, client_key))::INT AS size_rank,
       client_key, client_name, revenue
FROM totals LEFT JOIN client USING (client_key) QUALIFY size_rank <= 10"""

COHORT_REVENUE = f"""
WITH {HISTORY_CTE}, member AS (
    SELECT client_key, year(started_on)::INT AS start_year, count(*) OVER (PARTITION BY start_year) AS cohort_size
    FROM history WHERE client_key IS NOT NULL AND started_on IS NOT NULL)
SELECT start_year, (year(issued_on) - start_year)::INT AS tenure, cohort_size,
       count(DISTINCT client_key) AS active_clients, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM invoices JOIN member USING (client_key) WHERE issued_on IS NOT NULL GROUP BY 1, 2, 3"""

# DuckDB measures edit distance in bytes, so this query checks for a single code point edit explicitly.
UNKNOWN_CLIENT_SUGGESTIONS = """
WITH stray AS (
    SELECT client_key, count(*) AS invoice_rows, lower(trim(nfc_normalize(client_key), ' ')) AS a
    FROM invoices ANTI JOIN client_register USING (client_key) WHERE client_key IS NOT NULL GROUP BY 1),
known AS (SELECT client_key AS suggested_key, lower(trim(nfc_normalize(client_key), ' ')) AS b FROM client_register),
near AS (
    SELECT client_key, suggested_key, (a <> b)::INT AS edit_distance
    FROM stray JOIN known ON abs(length(a) - length(b)) <= 1
    WHERE list_bool_or([left(a, n) = left(b, n)
                        AND (a[n + 2:] IN (b[n + 2:], b[n + 1:]) OR a[n + 1:] = b[n + 2:])
                        FOR n IN range(length(a) + 1)])
    QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY edit_distance, suggested_key) = 1)
SELECT client_key, invoice_rows, suggested_key, edit_distance FROM stray LEFT JOIN near USING (client_key)"""

CLIENT_ENTITY_GROUPS = """
WITH RECURSIVE holder AS (
    SELECT client_key, unnest(['company ' || nullif(company_id, ''), 'vat ' || nullif(vat_id, '')]) AS id
    FROM client_register WHERE client_key IS NOT NULL),
reach AS (
    SELECT client_key, client_key AS other FROM holder
    UNION
    SELECT reach.client_key, b.client_key FROM reach JOIN holder a ON a.client_key = other JOIN holder b USING (id)),
billed AS (SELECT client_key AS other, sum(amount) AS revenue FROM invoices GROUP BY 1)
SELECT client_key, min(other) AS entity_key, count(*) AS entity_size,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS entity_revenue
FROM reach LEFT JOIN billed USING (other) GROUP BY 1"""

SIMILAR_CLIENT_NAMES = f"""
WITH {CLIENT_CTE}, trigram AS (
    SELECT client_key, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT client_key, list_distinct([substr(name, n, 3) FOR n IN range(1, length(name) - 1)]) AS trigrams
          FROM (SELECT client_key, lower(trim(split_part(client_name, '///', 1), ' ')) AS name FROM client)))
SELECT a.client_key AS key_a, b.client_key AS key_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigram a JOIN trigram b ON a.trigram = b.trigram AND a.client_key < b.client_key
GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
