"""Close the books by running all routine jobs as one resumable pipeline."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallybook import defaults
from tallybook.operators import documents, ledger, receivables, revenue, timesheets
from tallybook.operators.periods import get_latest_periods
from tallybook.operators.relational import count_table_rows
from tallybook.session import run_concurrently, meanwhile
from tallybook.sources.books import Books, empty_table
from tallybook.sources.tables import Outputs

log = logging.getLogger(__name__)


class Output(NamedTuple):
    reads: tuple[str, ...]
    build: Callable[[Books, date], DataFrame]


def _build_ledger(books: Books, _: date) -> DataFrame:
    return ledger.assemble_ledger(books.invoices, books.clients, books.history)


def _build_duplicates_report(books: Books, _: date) -> DataFrame:
    duplicates = ledger.find_duplicated_invoices(
        books.invoices, books.clients, books.history
    )
    return ledger.duplicate_invoice_numbers(duplicates, books.clients)


def _build_revenue_summary(books: Books, as_of: date) -> DataFrame:
    return revenue.revenue_summary(
        revenue.monthly_revenue(books.invoices, books.clients), as_of
    )


def _build_monthly_report(books: Books, _: date) -> DataFrame:
    return get_latest_periods(
        revenue.monthly_revenue(books.invoices, books.clients), defaults.REPORTED_MONTHS
    )


def _build_quarterly_report(books: Books, _: date) -> DataFrame:
    return get_latest_periods(
        revenue.compute_quarterly_revenue(books.invoices, books.clients),
        defaults.REPORTED_QUARTERS,
    )


def _build_unpaid_report(books: Books, as_of: date) -> DataFrame:
    return receivables.unpaid_invoices(
        books.invoices, books.clients, books.paid, books.statement_lines, as_of
    )


def _build_recent_documents(books: Books, as_of: date) -> DataFrame:
    recent_invoices = ledger.get_recent_rows(
        books.invoices, as_of, defaults.RECENT_DAYS
    )
    return documents.invoice_documents(
        recent_invoices, books.clients, books.history, books.issuer
    )


def _build_payment_requests(books: Books, _: date) -> DataFrame:
    return documents.payment_requests(books.invoices, books.issuer)


def _build_priced_time_log(books: Books, _: date) -> DataFrame:
    return timesheets.bill_time_log(books.time_log)


_REVENUE_TABLES = ("invoices", "client_register")
_LEDGER_TABLES = (*_REVENUE_TABLES, "client_history")

OUTPUTS = {
    "build_ledger": Output(_LEDGER_TABLES, _build_ledger),
    "duplicate_invoice_numbers": Output(_LEDGER_TABLES, _build_duplicates_report),
    "unpaid_invoices": Output(
        (*_REVENUE_TABLES, "paid_overrides", "statement_lines"), _build_unpaid_report
    ),
    "recent_invoice_documents": Output(
        (*_LEDGER_TABLES, "issuer_profile"), _build_recent_documents
    ),
    "revenue_summary": Output(_REVENUE_TABLES, _build_revenue_summary),
    "last_months": Output(_REVENUE_TABLES, _build_monthly_report),
    "last_quarters": Output(_REVENUE_TABLES, _build_quarterly_report),
    "payment_requests": Output(("invoices", "issuer_profile"), _build_payment_requests),
    "bill_time_log": Output(("time_log",), _build_priced_time_log),
}


def close_books_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    jobs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Publish the routine reports as tables and return their row counts.

    Inputs are validated before any write, and duplicate invoice number warnings are emitted before any table is
    published. Each table is labelled with its as-of date and input versions, so a rerun builds only missing or
    stale tables.
    """
    jobs = list(dict.fromkeys(jobs))
    if not jobs or not OUTPUTS.keys() >= set(jobs):
        raise ValueError(f"Choose jobs from {', '.join(OUTPUTS)}; got {jobs}")
    books = Books(spark, input_dir)
    input_tables = sorted({table for job in jobs for table in OUTPUTS[job].reads})
    books.check(input_tables)
    versions = books.versions(input_tables)

    def warn_of_duplicates() -> None:
        tables = (
            books.read(name) if name in input_tables else empty_table(spark, name)
            for name in _LEDGER_TABLES
        )
        ledger.warn_of_repeated_numbers(*tables)

    def publish(outputs: Outputs, job: str) -> DataFrame:
        table = outputs.table(job)
        label = f"as of {as_of} from {[versions[name] for name in OUTPUTS[job].reads]}"
        if table.last_label() == label:
            log.info("%s is up to date", job)
            return table.read()
        log.info("Building %s", job)
        return table.replace(OUTPUTS[job].build(books, as_of), label)

    with meanwhile(spark, warn_of_duplicates) as duplicate_check:
        published = run_concurrently(
            spark,
            partial(publish, Outputs(spark, output_dir, gate=duplicate_check)),
            jobs,
        )
    return count_table_rows(published, "output_name")
