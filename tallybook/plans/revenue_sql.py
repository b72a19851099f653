"""DuckDB reference queries for the revenue reports."""

from tallybook.plans.shared_sql import AS_OF, REVENUE_ROWS_CTE, MONTHLY_CTE

MONTHLY_REVENUE = f"WITH {MONTHLY_CTE} SELECT period_end, revenue FROM monthly"

QUARTERLY_REVENUE = f"""
WITH {MONTHLY_CTE}
SELECT last_day(date_trunc('quarter', period_end) + INTERVAL 2 MONTH) AS period_end,
       trunc(sum(revenue))::BIGINT AS revenue
FROM monthly GROUP BY 1"""

YEARLY_REVENUE = f"""
WITH {REVENUE_ROWS_CTE}, yearly AS (
    SELECT y::INT AS issue_year, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(amount) FILTER (strftime(issued_on, '%m-%d') <= strftime({AS_OF}, '%m-%d')), 0)
               ::DECIMAL(28, 2) AS to_date_revenue
    FROM (SELECT unnest(generate_series(year(min(issued_on)), year(max(issued_on)))) AS y FROM counted)
    LEFT JOIN counted ON year(issued_on) = y
    GROUP BY y)
SELECT *, (to_date_revenue - lag(to_date_revenue) OVER (ORDER BY issue_year))::DECIMAL(28, 2) AS to_date_change
FROM yearly"""

LAST_MONTHS = f"SELECT * FROM (FROM ({MONTHLY_REVENUE}) ORDER BY period_end DESC LIMIT 12) ORDER BY period_end"

LAST_QUARTERS = f"SELECT * FROM (FROM ({QUARTERLY_REVENUE}) ORDER BY period_end DESC LIMIT 4) ORDER BY period_end"

REVENUE_SUMMARY = f"""
WITH {MONTHLY_CTE}, latest AS (FROM monthly ORDER BY period_end DESC LIMIT 3)
SELECT (year({AS_OF}) - 1)::INT AS prior_year,
       trunc(coalesce(sum(amount) FILTER (year(issued_on) = year({AS_OF}) - 1), 0))::BIGINT AS prior_year_revenue,
       year({AS_OF})::INT AS current_year,
       trunc(coalesce(sum(amount) FILTER (year(issued_on) >= year({AS_OF})), 0))::BIGINT AS current_year_revenue,
       (SELECT trunc(arg_max(revenue, period_end))::BIGINT FROM latest) AS latest_month_revenue,
       (SELECT trunc(coalesce(sum(revenue), 0))::BIGINT FROM latest) AS trailing_sum,
       (SELECT (trunc(sum(revenue))::HUGEINT // count(*))::BIGINT FROM latest) AS trailing_mean
FROM counted"""

PRIOR_YEAR_REVENUE = f"SELECT prior_year_revenue FROM ({REVENUE_SUMMARY})"
CURRENT_YEAR_REVENUE = f"SELECT current_year_revenue FROM ({REVENUE_SUMMARY})"
LATEST_MONTH_REVENUE = f"SELECT latest_month_revenue FROM ({REVENUE_SUMMARY})"
TRAILING_REVENUE_SUM = f"SELECT trailing_sum FROM ({REVENUE_SUMMARY})"
TRAILING_REVENUE_MEAN = f"SELECT trailing_mean FROM ({REVENUE_SUMMARY})"

TAX_YEAR_INVOICES = f"""
WITH {REVENUE_ROWS_CTE}
SELECT row_id, client_row, if(year(issued_on) < year({AS_OF}), 'prior', 'current') AS tax_period,
       invoice_no, issued_on, client_name, amount
FROM counted WHERE year(issued_on) >= year({AS_OF}) - 1"""

PRIOR_YEAR_INVOICES = f"SELECT * EXCLUDE (tax_period) FROM ({TAX_YEAR_INVOICES}) WHERE tax_period = 'prior'"
CURRENT_YEAR_INVOICES = f"SELECT * EXCLUDE (tax_period) FROM ({TAX_YEAR_INVOICES}) WHERE tax_period = 'current'"

LATE_ENTRY_RESTATEMENTS = """
WITH late AS (
    SELECT last_day(issued_on) AS period_end, last_day(recorded_at) AS entry_period_end, count(*) AS late_rows,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS adjustment
    FROM invoices WHERE last_day(recorded_at) > last_day(issued_on) GROUP BY 1, 2)
SELECT *, (SELECT coalesce(sum(amount), 0) FROM invoices
           WHERE last_day(issued_on) = period_end AND recorded_at::DATE <= entry_period_end
          )::DECIMAL(28, 2) AS restated_revenue
FROM late"""
