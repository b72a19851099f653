"""Compare models with simple baselines on held-out data and check for data leakage."""

import math
import os
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from tallybook.plans import predictions
from tallybook.plans.shared_sql import CREDIT_CTE, INVOICE_CTE
from tests.support import connect, query, records, collect_tuples, write_books

CUTOFF = "DATE '2024-01-01'"
PAYABLE = f"""{INVOICE_CTE}, {CREDIT_CTE}, payable AS (
    SELECT invoice_no, client_key, due_on, paid_on, paid_on - due_on AS delay, coalesce(delay > 0, true) AS late
    FROM invoice LEFT JOIN (SELECT invoice_no, min(booked_on) AS paid_on FROM credit GROUP BY 1) USING (invoice_no)
    WHERE amount > 0 AND due_on IS NOT NULL)"""

# Minimum sample size for comparing errors; smaller samples are dominated by noise.
MIN_ROWS = 500


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward", "empty_books"])
def books(request) -> str:
    if request.param.startswith("sf"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return request.getfixturevalue(request.param)


def write_modified_books(books_dir: str, output_dir: Path, **sql_by_table: str) -> str:
    with connect(books_dir) as connection:
        for name in ("invoices", "statement_lines"):
            connection.sql(sql_by_table.get(name, f"FROM {name}")).write_parquet(
                str(output_dir / f"{name}.parquet")
            )
    return str(output_dir)


def assert_error_within(
    max_ratio: float, power: int, predicted: list[tuple], baseline: list[tuple]
) -> None:
    """Assert that model error is at most max_ratio times baseline error. Both lists hold (key, actual, prediction)."""
    assert sorted(row[:2] for row in predicted) == sorted(row[:2] for row in baseline)
    assert all(math.isfinite(row[2]) for row in predicted)
    if len(predicted) >= MIN_ROWS:
        model_error, baseline_error = (
            fmean(abs(float(row[1]) - row[2]) ** power for row in rows)
            for rows in (predicted, baseline)
        )
        print(f"error relative to the simple rule: {model_error / baseline_error:.3f}")
        assert model_error <= max_ratio * baseline_error


def test_late_payment_risk_against_smoothed_client_rate_baseline(spark, books):
    baseline = query(
        books,
        f"""WITH {PAYABLE}, training AS (FROM payable WHERE due_on < {CUTOFF})
        SELECT invoice_no, late, (coalesce(k, 0) + (SELECT avg(late::INT) FROM training)) / (coalesce(n, 0) + 1)
        FROM payable p LEFT JOIN (SELECT client_key, count(*) AS n, sum(late::INT) AS k FROM training GROUP BY 1) t
               ON t.client_key IS NOT DISTINCT FROM p.client_key
        WHERE due_on BETWEEN {CUTOFF} AND DATE '2024-06-14'""",
    )
    predicted = collect_tuples(predictions.late_payment_risk(spark, books))
    assert_error_within(1.05, 2, predicted, baseline)
    assert all(0 <= risk <= 1 for _, _, risk in predicted)


def test_payment_date_forecast_against_client_median_baseline(spark, books):
    baseline = query(
        books,
        f"""WITH {PAYABLE}, training AS (FROM payable WHERE due_on < {CUTOFF} AND paid_on < {CUTOFF})
        SELECT invoice_no, delay, coalesce(usual, (SELECT median(delay) FROM training))
        FROM payable p LEFT JOIN (SELECT client_key, median(delay) AS usual FROM training GROUP BY 1) t
               ON t.client_key IS NOT DISTINCT FROM p.client_key
        WHERE due_on >= {CUTOFF} AND paid_on IS NOT NULL""",
    )
    assert_error_within(
        1.2,
        1,
        collect_tuples(predictions.payment_date_forecast(spark, books)),
        baseline,
    )


def test_revenue_forecast_against_prior_year_quarterly_mean_baseline(spark, books):
    baseline = query(
        books,
        f"""SELECT client_key, coalesce(sum(amount) FILTER (date_trunc('quarter', issued_on) = {CUTOFF}), 0),
                   coalesce(sum(amount) FILTER (year(issued_on) = 2023), 0)::DOUBLE / 4
        FROM invoices WHERE client_key IS NOT NULL AND amount IS NOT NULL
        GROUP BY 1 HAVING min(issued_on) < {CUTOFF}""",
    )
    assert_error_within(
        1.1,
        1,
        collect_tuples(predictions.client_revenue_forecast(spark, books)),
        baseline,
    )


def test_payer_identification_against_most_frequent_client_baseline(spark, books):
    baseline = query(
        books,
        f"""WITH {INVOICE_CTE}, {CREDIT_CTE}, labelled AS (
            SELECT line, booked_on, client_key, nullif(regexp_extract(line, '[0-9]+/[0-9]{{4}}'), '') AS account
            FROM credit LEFT JOIN invoice USING (invoice_no)),
        training AS (FROM labelled WHERE booked_on < {CUTOFF} AND client_key IS NOT NULL),
        commonest AS (
            SELECT account, client_key AS guess FROM training GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, client_key) = 1)
        SELECT line, client_key, guess, client_key IN (SELECT client_key FROM training)
        FROM labelled LEFT JOIN commonest USING (account) WHERE booked_on >= {CUTOFF} ORDER BY line""",
    )
    predicted = collect_tuples(
        predictions.payer_identification(spark, books).orderBy("line")
    )
    assert [row[:2] for row in predicted] == [row[:2] for row in baseline]
    correct_flags = [
        (row[2] == key, baseline_key == key)
        for row, (_, key, baseline_key, in_training) in zip(predicted, baseline)
        if in_training
    ]
    if len(correct_flags) >= MIN_ROWS:
        model_accuracy, baseline_accuracy = np.mean(correct_flags, axis=0)
        print(f"accuracy {model_accuracy:.3f} against {baseline_accuracy:.3f}")
        assert model_accuracy >= baseline_accuracy


def test_segments_are_compact_and_clients_are_assigned_to_nearest_centroid(
    spark, books
):
    expected_rfm = query(
        books,
        """SELECT client_key, DATE '2024-06-15' - max(issued_on), count(*), sum(amount) FROM invoices
        WHERE client_key IS NOT NULL AND amount > 0 AND issued_on <= DATE '2024-06-15' GROUP BY 1""",
    )
    clients = collect_tuples(predictions.client_segments(spark, books))
    assert sorted(row[:4] for row in clients) == sorted(expected_rfm)
    assert {row[4] for row in clients} <= set(range(5))
    if len(clients) >= 50:
        log_rfm = np.log1p(np.array([row[1:4] for row in clients], dtype=float))
        features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
        labels = np.array([row[4] for row in clients])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        assert (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_clients_share_one_segment(spark, tmp_path):
    invoices = [
        {"client_key": key, "issued_on": "2024-01-01", "amount": "0.10"}
        for key in "abc"
    ]
    segments_df = predictions.client_segments(
        spark, write_books(tmp_path, invoices=invoices)
    )
    assert len(set(collect_tuples(segments_df, "segment"))) == 1


def test_service_categories_preserve_row_count_and_total_revenue(spark, books):
    categories = collect_tuples(
        predictions.service_categories(spark, books), "invoice_rows", "revenue"
    )
    totals = sum(row_count for row_count, _ in categories), sum(
        revenue for _, revenue in categories
    )
    assert [totals] == query(
        books, "SELECT count(*), coalesce(sum(amount), 0) FROM invoices"
    )


def test_activities_with_same_objects_share_one_category(spark, tmp_path):
    objects_by_activities = {
        ("Návrh", "Návrh", "Tisk"): ("loga", "plakátu"),
        ("Údržba", "Údržba", "Vývoj"): ("webu", "e-shopu"),
    }
    descriptions = [
        f"{activity} {obj} {suffix}"
        for activities, objects in objects_by_activities.items()
        for activity in activities
        for obj in objects
        for suffix in ("", "podle zadání", "/// druhá etapa 2024")
    ]
    books_dir = write_books(
        tmp_path,
        invoices=[
            {"description": text, "amount": 10} for text in (*descriptions, None)
        ],
    )
    assert sorted(
        collect_tuples(
            predictions.service_categories(spark, books_dir),
            "category",
            "activities",
            "revenue",
        )
    ) == [
        ("(other)", None, 10),
        ("návrh", "návrh, tisk", 180),
        ("údržba", "údržba, vývoj", 180),
    ]


def test_rare_service_gets_separate_category(spark, tmp_path):
    common_rows = [
        {"description": text, "amount": 1} for text in ("Návrh loga", "Údržba webu")
    ] * 3000
    rare_rows = [
        {"description": text, "amount": 9000}
        for text in ("Restaurování fresky",) * 2 + ("Čištění fresky",)
    ]
    categories_df = predictions.service_categories(
        spark, write_books(tmp_path, invoices=common_rows + rare_rows)
    )
    assert ("restaurování, čištění", 3, 27000) in collect_tuples(
        categories_df, "activities", "invoice_rows", "revenue"
    )


def test_late_payment_risk_learns_amount_effect_from_small_training_set(
    spark, tmp_path
):
    due_dates = [
        *(f"{2021 + i // 24}-{i // 2 % 12 + 1:02d}-10" for i in range(50)),
        "2024-02-01",
        "2024-02-01",
    ]
    invoices = [
        {"invoice_no": i, "due_on": due_on, "amount": 104 if i % 2 else 100}
        for i, due_on in enumerate(due_dates)
    ]
    lines = [
        {"line": f"{due_on};+100,00;VS:{i}"}
        for i, due_on in enumerate(due_dates)
        if i % 2 == 0
    ]
    books_dir = write_books(tmp_path, invoices=invoices, statement_lines=lines)
    risk_by_invoice = dict(
        collect_tuples(
            predictions.late_payment_risk(spark, books_dir), "invoice_no", "risk"
        )
    )
    assert risk_by_invoice[51] > risk_by_invoice[50]


@pytest.mark.parametrize(
    "job", [predictions.late_payment_risk, predictions.payment_date_forecast]
)
def test_credits_after_cutoff_do_not_leak_into_payment_predictions(
    spark, sample_books, tmp_path, job
):
    shift_dates_sql = "SELECT * REPLACE (replace(line, '2024-', '2028-') AS line) FROM statement_lines"
    before, after = (
        {
            invoice_no: prediction
            for invoice_no, _, prediction in collect_tuples(job(spark, books_dir))
        }
        for books_dir in (
            sample_books,
            write_modified_books(
                sample_books, tmp_path, statement_lines=shift_dates_sql
            ),
        )
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_invoices_after_cutoff_do_not_leak_into_revenue_forecast(
    spark, sample_books, tmp_path
):
    pre_cutoff_dir = write_modified_books(
        sample_books, tmp_path, invoices=f"FROM invoices WHERE issued_on < {CUTOFF}"
    )
    before_df, after_df = (
        predictions.client_revenue_forecast(spark, books_dir)
        for books_dir in (sample_books, pre_cutoff_dir)
    )
    assert dict(collect_tuples(before_df, "client_key", "forecast")) == dict(
        collect_tuples(after_df, "client_key", "forecast")
    )


def test_payer_is_identified_by_account_or_name_not_payment_reference(spark, tmp_path):
    lines = [
        *(f"2023-05-0{day};+1,00;111/0100;Pekárna Klas;VS:1" for day in (1, 2, 3)),
        *(f"2023-05-0{day};+1,00;222/0100;Pekárna Vločka;VS:2" for day in (1, 2, 3)),
        "2024-02-01;+1,00;111/0100;Vločka;VS:2",
        "2024-02-02;+1,00;999/0100;PEKÁRNA VLOČKA;VS:1",
        "2024-02-03;+1,00;999/0100;Pekárna;VS:1",
        "2024-02-04;+1,00;VS:111/0100",
    ]
    invoices = records("invoice_no client_key", (1, "klas"), (2, "vločka"))
    books_dir = write_books(
        tmp_path, invoices=invoices, statement_lines=[{"line": line} for line in lines]
    )
    result_df = predictions.payer_identification(spark, books_dir).orderBy("line")
    assert collect_tuples(result_df, "predicted_key") == [
        ("klas",),
        ("vločka",),
        (None,),
        (None,),
    ]
