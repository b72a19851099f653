"""Approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallybook.plans import estimates
from tallybook.plans.shared_sql import UNPAID_CTE
from tests.support import assert_matches_sql, query, collect_tuples, write_books


@pytest.fixture(params=["sample_books", "awkward", "empty_books"])
def books(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_clients(spark, books):
    exact = query(
        books,
        """SELECT grain, last_day(date_trunc(grain, issued_on) + to_months(months - 1)), count(*),
                  count(DISTINCT client_key)
           FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain, unnest([1, 3, 12]) AS months FROM invoices)
           WHERE client_key IS NOT NULL AND issued_on IS NOT NULL GROUP BY 1, 2""",
    )
    estimated = collect_tuples(estimates.approx_active_clients(spark, books))
    for (*period, estimate), (*exact_period, exact_count) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert period == exact_period
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_amount_quantiles(spark, books):
    sql = """SELECT year(issued_on), list(amount ORDER BY amount) FROM invoices
             WHERE issued_on IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""
    amounts_by_year = dict(query(books, sql))
    estimated = collect_tuples(estimates.approx_amount_quantiles(spark, books))
    assert sorted(row[0] for row in estimated) == sorted(amounts_by_year)
    for year, count, *quantiles in estimated:
        amounts = amounts_by_year[year]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (probability + 0.002) * count + 1
            assert bisect_right(amounts, amount) >= (probability - 0.002) * count - 1


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    low = Decimal("-1234567890123456.78")
    high = Decimal("9999999999999999.99")
    invoices = [
        {"issued_on": "2024-01-01", "amount": amount}
        for amount in (low, low, low, high)
    ]
    result_df = estimates.approx_amount_quantiles(
        spark, write_books(tmp_path, invoices=invoices)
    )
    assert collect_tuples(result_df) == [(2024, 4, low, high, high)]


def assert_frequent_services(spark, books):
    counts = dict(
        query(
            books,
            "SELECT description, count(*) FROM invoices WHERE description NOTNULL GROUP BY 1",
        )
    )
    row_count = sum(counts.values())
    estimated = dict(collect_tuples(estimates.approx_frequent_services(spark, books)))
    assert {
        description
        for description, count in counts.items()
        if count >= 0.004 * row_count
    } <= estimated.keys()
    for description, estimate in estimated.items():
        assert counts[description] >= 0.003 * row_count
        assert abs(estimate - counts[description]) <= 0.001 * row_count


def test_frequent_services(spark, books):
    assert_frequent_services(spark, books)


def test_frequent_services_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    descriptions = (
        "často" if i % 250 == 0 else "občas" if i % 350 == 1 else f"č. {i}"
        for i in range(80_000)
    )
    assert_frequent_services(
        spark,
        write_books(
            tmp_path, invoices=({"description": text} for text in descriptions)
        ),
    )


def test_unpaid_screen_has_no_false_positives_or_negatives(spark, books):
    sql = f"WITH {UNPAID_CTE} SELECT row_id, invoice_no, client_key, amount FROM unpaid"
    assert_matches_sql(estimates.approx_unpaid_screen(spark, books), books, sql)
