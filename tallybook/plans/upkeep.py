"""Jobs that keep the books up to date as rows are entered manually and new files are delivered."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from tallybook import defaults
from tallybook.operators import impact, ledger, merges, receivables
from tallybook.operators.impact import CHANGED_TABLES, Tables
from tallybook.operators.relational import flag_matches, lookup_join
from tallybook.schemas import INVOICE_FIELDS
from tallybook.session import run_concurrently, configured, meanwhile, staged
from tallybook.sources.books import Books
from tallybook.sources.delivery import DeliveryLoader
from tallybook.sources.inbox import open_inbox
from tallybook.sources.tables import APPEND, REPLACE, CommitLog, Outputs
from tallybook.sources.working_copies import REVISION_KEYS

log = logging.getLogger(__name__)

_RUN_INPUT_TABLES = (*CHANGED_TABLES, "issuer_profile")

# A run stores the full books and each document twice. zstd compresses this text much better than Spark's default codec.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Documents are partitioned by year. With one open writer per year, a task avoids sorting the document bodies, which
# takes many times their stored size. A task only falls back to sorting its remaining rows once it sees this many years.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def current_book(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current invoice book as all jobs read it, with each row's origin and a duplicate-number flag.

    `origin` is `entered` (manual entry), `renumbered` (by a repair) or `merged` (from a delivered file). For the first
    two, `source_row` identifies the row in the manually maintained table.
    """
    books = Books(spark, input_dir)
    invoices = books.working_copy("invoices").rows
    duplicates = staged(
        ledger.count_ledger_duplicates(invoices, books.clients, books.history)
    )
    ledger.warn_of(duplicates)
    source_row = when(col("origin") != merges.MERGED, col("row_id")).alias("source_row")
    return flag_matches(
        invoices.select(source_row, *INVOICE_FIELDS, "origin"),
        duplicates,
        "invoice_no",
        "number_repeated",
    )


def apply_inbox_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    spreadsheets: bool = False,
) -> DataFrame:
    """Merge an inbox into the books, refresh the documents and the unpaid list, and return the affected invoices.

    The inbox (a table or files) is read from `inbox_dir`, which defaults to `input_dir`. Invoices and clients are
    upserted by number or key; history, paid numbers and statements are appended. The updated books are written to
    `output_dir`, which may be the input directory and can then be used as any job's `input_dir`. With `spreadsheets`,
    CSV files are read as spreadsheet exports, each with its own separator and encoding.

    All changes are first written to the `inbox_runs` journal. If a run is interrupted after that, the next run
    completes it from the journal, so no row is lost or duplicated and the report is the same. No other job may modify
    the books in between.
    """
    books = Books(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    books.check(_RUN_INPUT_TABLES)
    loader = DeliveryLoader(
        open_inbox(spark, inbox_dir or input_dir, spreadsheets=spreadsheets), outputs
    )
    with configured(spark, _COMPRESSION_SETTINGS | _CONCURRENT_WRITER_SETTINGS):
        entry_dir = _resume_and_run(books, loader, outputs, as_of)
    return spark.read.parquet(f"{entry_dir}/affected").drop("issue_year")


def _resume_and_run(
    books: Books, loader: DeliveryLoader, outputs: Outputs, as_of: date
) -> str:
    """Resume any interrupted run, execute this one unless already applied, and return its journal entry directory."""
    spark = books.spark
    delivered = run_concurrently(spark, loader.load_records_for, CHANGED_TABLES)
    request = {
        "label": f"inbox {_fingerprint(delivered)} as of {as_of}",
        "books": books.versions(_RUN_INPUT_TABLES),
    }

    journal = CommitLog(spark, outputs.path("inbox_runs"))
    entries = journal.live()
    last_request = journal.details(entries[0]) if entries else None
    was_interrupted = len(entries) == 1
    if was_interrupted:
        log.info("Finishing the run that was stopped")
        _apply_run_journal(journal, outputs)
    if last_request != request and not (
        was_interrupted and last_request["label"] == request["label"]
    ):
        old_books = _sync_output_books(Books(spark, books.folder), outputs)
        journal.add(
            REPLACE,
            partial(_write_run_journal, spark, old_books, delivered, as_of),
            **request,
        )
        _apply_run_journal(journal, outputs)
    return journal.live()[0]


def _sync_output_books(books: Books, outputs: Outputs) -> dict[str, DataFrame]:
    """Sync the books in the output directory with the input books. This changes no row that a job would read."""

    def sync_and_read(name: str) -> DataFrame:
        if name in REVISION_KEYS:
            return books.working_copy(name, outputs).store()
        if not books.lie_in(outputs.folder) and books.has(name):
            _sync_table(books, outputs, name)
        return Books(books.spark, outputs.folder).read(name)

    return run_concurrently(
        books.spark,
        sync_and_read,
        [*_RUN_INPUT_TABLES, *filter(books.has, ["time_log"])],
    )


def _sync_table(books: Books, outputs: Outputs, name: str) -> None:
    """Copy a table to the outputs. If a copy exists, append only the missing rows; the issuer profile is replaced."""
    source_df = books.read(name)
    table = outputs.table(name)
    label = f"copy of {books.versions([name])[name]}"
    if label in table.labels():
        return
    if table.exists() and name != "issuer_profile":
        table.append(
            lookup_join(
                source_df,
                table.read().select(*source_df.columns),
                source_df.columns,
                "left_anti",
            ),
            label,
        )
    else:
        table.replace(source_df, label)


def _write_run_journal(
    spark: SparkSession, books: Tables, delivered: Tables, as_of: date, folder: str
) -> None:
    """Write each table's changeset, the affected invoices and the new unpaid list, without modifying the books."""

    def materialize(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def write_changeset(name: str) -> DataFrame:
        return materialize(
            name, impact.build_changeset(name, books[name], delivered[name])
        )

    changesets = run_concurrently(spark, write_changeset, CHANGED_TABLES)
    paid_numbers = impact.find_paid_numbers(books, changesets, as_of)
    new_books = impact.after(books, changesets)
    unpaid = receivables.exclude_numbers(
        receivables.filter_overdue(new_books["invoices"], as_of), paid_numbers
    )
    with meanwhile(
        spark,
        materialize,
        "unpaid",
        unpaid.select("row_id", *receivables.UNPAID_COLUMNS),
    ):
        materialize(
            "affected",
            impact.find_affected_invoices(
                books, changesets, paid_numbers, books["issuer_profile"], as_of
            ),
        )


def _apply_run_journal(journal: CommitLog, outputs: Outputs) -> None:
    """Apply the journaled run, starting with the books. Tables that already have the run's label are skipped."""
    spark, folder = outputs.spark, journal.live()[0]
    label = f"inbox run {folder.rpartition('=')[2]}"

    def apply_changeset(name: str) -> DataFrame:
        table = outputs.table(name, REVISION_KEYS.get(name, ()))
        changeset = spark.read.parquet(f"{folder}/{name}")
        if label not in table.labels() and not changeset.isEmpty():
            (table.upsert if table.key else table.append)(changeset, label=label)
        return changeset

    run_concurrently(spark, apply_changeset, CHANGED_TABLES)
    books = Books(spark, outputs.folder)
    with books.publishing(outputs.folder) as published:
        changed_documents = spark.read.parquet(f"{folder}/affected").filter(
            col("document_change") != "same"
        )
        published.documents().upsert(
            changed_documents.select(
                "invoice_no", "issue_year", "document_name", "body"
            )
        )
        unpaid = receivables.build_unpaid_list(
            spark.read.parquet(f"{folder}/unpaid"), books.clients
        )
        published.table("unpaid_report").replace(unpaid)
    journal.add(APPEND, lambda _: None, label="finished")


def _fingerprint(tables: Tables) -> str:
    """Return a content hash of the tables that is independent of row order."""
    hashes = (
        df.select(xxhash64(lit(name), to_json(struct("*"))))
        for name, df in tables.items()
    )
    return str(
        reduce(DataFrame.union, hashes)
        .toDF("hash")
        .agg(F.sum(col("hash").cast("decimal(38, 0)")))
        .first()[0]
    )
