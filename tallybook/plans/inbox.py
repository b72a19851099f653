"""Jobs that ingest and process raw inbox files.

`input_dir` contains either the `inbox_files` and `time_files` tables or the raw files; see `sources.inbox`.
With `spreadsheets`, a job accepts spreadsheet CSV exports and detects each file's delimiter and encoding.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from tallybook import defaults
from tallybook.functions.csv import format_csv_record
from tallybook.functions.text import UTF_8
from tallybook.operators import (
    documents,
    ledger,
    merges,
    receivables,
    revenue,
    timesheets,
)
from tallybook.operators.ordered import with_row_number
from tallybook.operators.periods import fill_periods
from tallybook.operators.relational import (
    flag_matches,
    count_table_rows,
    filter_not_null,
)
from tallybook.rendering import export
from tallybook.schemas import CLIENT_DETAILS, TABLE_SCHEMAS
from tallybook.session import run_concurrently, staged
from tallybook.sources import csv_files, headers, mending
from tallybook.sources.books import Books, empty_table
from tallybook.sources.delivery import CSV_TABLES, DELIVERED_TABLES, DeliveryLoader
from tallybook.sources.inbox import open_inbox
from tallybook.sources.layouts import LAYOUTS
from tallybook.sources.tables import Outputs

_LEDGER_TABLES = ("invoices", "client_register", "client_history")
_ONE_ROW_PER_CLIENT = "one row per client"


def load_invoice_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load invoice CSV files into a typed table, validating numbers, dates and amounts."""
    return _load_records(spark, input_dir, output_dir, "invoices")


def load_client_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load client CSV files into a table, keeping IDs as strings."""
    return _load_records(spark, input_dir, output_dir, "clients")


def load_history_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the optional history CSV files containing each client's start date."""
    return _load_records(spark, input_dir, output_dir, "history")


def load_paid_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON lists of invoice numbers marked as paid, and flag malformed lists."""
    paid_numbers = _load_records(spark, input_dir, output_dir, "paid")
    return paid_numbers.withColumn("malformed", col("problem").isNotNull()).drop(
        "problem"
    )


def load_statement_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bank statements of any text format as numbered lines, ready for reconciliation."""
    loader = DeliveryLoader(
        open_inbox(spark, input_dir, loose_statements=True), Outputs(spark, output_dir)
    )
    return loader.load_statements().drop("received_at")


def load_issuer_configs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read and validate the issuer's billing details in JSON configuration files."""
    configs = _load_records(spark, input_dir, output_dir, "config")
    return configs.withColumn("is_valid", col("problem").isNull()).drop("problem")


def csv_line_account(
    spark: SparkSession, input_dir: str, spreadsheets: bool = False
) -> DataFrame:
    """Reconcile line counts for each inbox CSV file, and report possible records embedded in quoted fields."""
    source = open_inbox(spark, input_dir, spreadsheets=spreadsheets)
    reports = run_concurrently(spark, partial(csv_files.line_account, source), LAYOUTS)
    return reduce(DataFrame.union, reports.values())


def csv_column_account(
    spark: SparkSession, input_dir: str, spreadsheets: bool = False
) -> DataFrame:
    """Report the read, ignored and missing columns of each inbox CSV file, and any likely header typos."""
    source = open_inbox(spark, input_dir, spreadsheets=spreadsheets)
    reports = run_concurrently(spark, partial(headers.column_account, source), LAYOUTS)
    return reduce(DataFrame.union, reports.values())


def mend_rejected_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> DataFrame:
    """Classify every rejected CSV record and repair those with an unambiguous fix.

    Repairs cover stray quotes, unquoted and trailing commas, and non-standard number, date and amount formats.
    Repaired records that no later delivery supersedes are written as CSV files to `<output_dir>/mended`. The source
    tables are not modified: review the result, then pass that directory to `apply_inbox_run` as its inbox, and to
    `time_billing_from_files` for the time entries.
    """
    source = open_inbox(spark, input_dir, encoding=encoding, spreadsheets=spreadsheets)
    by_kind = run_concurrently(spark, partial(mending.mend_records, source), LAYOUTS)
    tagged_dfs = (
        records.select(lit(kind).alias("file_kind"), "*")
        for kind, records in by_kind.items()
    )
    classified = staged(reduce(DataFrame.union, tagged_dfs))
    repaired = classified.filter(col("verdict") == mending.MENDED)
    Outputs(spark, output_dir).publish(
        "mended", partial(csv_files.write_records, repaired)
    )
    return classified.withColumn(
        "mended_record", format_csv_record(col("values"))
    ).drop("values")


def revenue_report_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the monthly revenue report from raw invoice and client files."""
    outputs = Outputs(spark, output_dir)
    tables = _load_delivered_books(
        spark, input_dir, outputs, "invoices", "client_register"
    )
    report = fill_periods(
        revenue.compute_monthly_totals(tables["invoices"], tables["client_register"])
    )
    return outputs.table("revenue_report").replace(report)


def unpaid_report_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Write the unpaid report from raw invoices, clients, paid lists and statements; return it oldest first."""
    outputs = Outputs(spark, output_dir)
    tables = _load_delivered_books(
        spark,
        input_dir,
        outputs,
        "invoices",
        "client_register",
        "paid_overrides",
        "statement_lines",
    )
    report = outputs.table("unpaid_report").replace(
        receivables.unpaid_invoices(*tables.values(), as_of)
    )
    return receivables.order_by_issue_date(report)


def documents_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    days: int = defaults.RECENT_DAYS,
) -> DataFrame:
    """Generate the weekly document batch from raw config and ledger files; empty if there is no issuer."""
    outputs = Outputs(spark, output_dir)
    tables = _load_delivered_books(
        spark, input_dir, outputs, *_LEDGER_TABLES, "issuer_profile"
    )
    invoices, clients, history, issuer = tables.values()
    recent_invoices = ledger.get_recent_rows(invoices, as_of, days).filter(
        issuer.exists()
    )
    return outputs.documents().upsert(
        documents.invoice_documents(recent_invoices, clients, history, issuer)
    )


def pdfs_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    days: int = defaults.RECENT_DAYS,
    invoice_no: int | None = None,
    qr_codes: bool = True,
    spreadsheets: bool = False,
) -> DataFrame:
    """Render PDFs with payment QR codes from raw config and ledger files, for the last `days` or one `invoice_no`.

    Files are written under `<output_dir>/pdf`; none are generated without an issuer. A document's `status` is
    `failed` if its file could not be written, `lossy` if a character cannot be rendered, and otherwise `written`.
    """
    outputs = Outputs(spark, output_dir)
    tables = _load_delivered_books(
        spark,
        input_dir,
        outputs,
        *_LEDGER_TABLES,
        "issuer_profile",
        spreadsheets=spreadsheets
    )
    invoices, clients, history, issuer = tables.values()
    if invoice_no is None:
        invoices = ledger.get_recent_rows(invoices, as_of, days)
    else:
        invoices = ledger.invoice_by_number(invoices, invoice_no)
    issuable = invoices.filter(issuer.exists())
    printable = staged(
        documents.build_printable_documents(
            issuable, clients, history, issuer, qr_codes
        )
    )
    export_results = printable.join(
        export.publish_pdfs(printable, outputs), "invoice_no"
    )

    duplicates = ledger.count_ledger_duplicates(invoices, clients, history)
    status = (
        when(isnotnull("error"), "failed")
        .when(isnotnull("lost_characters"), "lossy")
        .otherwise("written")
    )
    return flag_matches(
        export_results, duplicates, "invoice_no", "number_repeated"
    ).select(
        "invoice_no",
        concat("document_name", lit(".pdf")).alias("pdf_name"),
        "body",
        col("payload").alias("qr_payload"),
        "number_repeated",
        status.alias("status"),
    )


def time_billing_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    spreadsheets: bool = False,
) -> DataFrame:
    """Build a deduplicated, priced time log from a time tracker's overlapping CSV exports.

    Returns every record with its `status`; only the latest version of an entry is `current` and priced. Entries
    from this and all earlier runs are written to `time_log`, which other jobs read, and to `priced_time`.
    """
    outputs = Outputs(spark, output_dir)
    loader = DeliveryLoader(
        open_inbox(spark, input_dir, spreadsheets=spreadsheets), outputs
    )
    records = merges.with_time_status(loader.load("time"))
    time_log = outputs.table("time_log").replace(
        merges.get_latest_time_entries(loader.loaded_so_far("time"))
    )
    outputs.table("priced_time").replace(timesheets.bill_time_log(time_log))

    billed_cols = (
        when(col("status") == "current", col(name)).alias(name)
        for name in timesheets.BILLED_COLUMNS
    )
    return timesheets.billed(records).select(
        "file_name",
        "record_no",
        *TABLE_SCHEMAS["time_log"].names,
        "status",
        *billed_cols
    )


def import_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    encoding: str = UTF_8,
    spreadsheets: bool = False,
) -> DataFrame:
    """Ingest raw files into the input tables for all other jobs, and return each table's row count.

    Afterwards `output_dir` can serve as any job's `input_dir`. For CSV files in a directory, `encoding` may be a code
    page such as cp1250. With `spreadsheets`, each file's delimiter and encoding are detected from its header.
    """
    outputs = Outputs(spark, output_dir)
    tables = _load_delivered_books(
        spark,
        input_dir,
        outputs,
        *DELIVERED_TABLES,
        encoding=encoding,
        spreadsheets=spreadsheets
    )

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        row_number_col = TABLE_SCHEMAS[name].names[0]
        if name in CSV_TABLES:
            df = with_row_number(
                df.withColumnRenamed(row_number_col, "place"),
                row_number_col,
                order=["place"],
            )
        return outputs.table(name).replace(df.select(*TABLE_SCHEMAS[name].names))

    return count_table_rows(
        run_concurrently(spark, write_table, DELIVERED_TABLES), "table_name"
    )


def merge_invoice_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected inbox invoices into a stored copy of the invoice table; return the merged table.

    The inbox is read from `inbox_dir`, defaulting to `input_dir`. The copy is stored as `invoices`. If `output_dir`
    is the source directory, all other jobs read this copy along with any rows added later.
    """
    outputs = Outputs(spark, output_dir)
    target = Books(spark, input_dir).working_copy("invoices", outputs)
    existing = target.store()
    records = DeliveryLoader(
        open_inbox(spark, inbox_dir or input_dir), outputs
    ).load_changes("invoices", "invoice_no")
    latest = merges.get_latest_invoice_versions(records, merges.received_as_recorded())
    target.table.upsert(merges.build_invoice_changes(latest, existing))
    return merges.merge_invoices(existing, latest)


def merge_client_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert client details from the inbox into a stored register with one row per client; return the register.

    The inbox is read from `inbox_dir`, defaulting to `input_dir`. The register is stored as `client_register`. If
    `output_dir` is the source directory, all other jobs read it along with any rows added later. The stored table
    also retains the first row with a null key, which is used to address invoices with a null client key.
    """
    outputs = Outputs(spark, output_dir)
    target = Books(spark, input_dir).working_copy("client_register", outputs)
    if not target.is_stored or target.table.last_label() != _ONE_ROW_PER_CLIENT:
        deduplicated = ledger.deduplicate_clients(
            target.rows, "client_row", *CLIENT_DETAILS, "origin"
        )
        target.replace(deduplicated.select(*target.rows.columns), _ONE_ROW_PER_CLIENT)
    updates = merges.build_client_changes(
        _load_client_changes(spark, inbox_dir or input_dir, outputs), target.rows
    )
    changes = target.table.upsert(updates, label=_ONE_ROW_PER_CLIENT)
    return merges.merge_clients(filter_not_null(target.rows, "client_key"), changes)


def reissue_changed_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reissue and return only the documents changed by incoming client updates, leaving the rest in place.

    A stored document changed by an earlier delivery is also refreshed if this one reverts to the register's values.
    """
    books = Books(spark, input_dir)
    with books.publishing(output_dir, books.invoices) as outputs:
        updates = _load_client_changes(spark, input_dir, outputs)
        table = outputs.documents()
        changed = documents.find_changed_documents(
            books.invoices, books.clients, books.history, books.issuer, updates
        )
        if not table.exists():
            return table.upsert(changed)
        changed = staged(changed)
        outdated = documents.rerender_outdated_documents(
            books.invoices, books.history, books.issuer, updates, table.read()
        )
        table.upsert(
            changed.unionByName(receivables.exclude_numbers(outdated, changed))
        )
        return changed


def _load_records(
    spark: SparkSession, input_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    return (
        DeliveryLoader(open_inbox(spark, input_dir), Outputs(spark, output_dir))
        .load(kind)
        .drop("received_at", "record")
    )


def _load_delivered_books(
    spark: SparkSession,
    input_dir: str,
    outputs: Outputs,
    *table_names: str,
    **read_options: str | bool
) -> dict[str, DataFrame]:
    tables = run_concurrently(
        spark,
        DeliveryLoader(
            open_inbox(spark, input_dir, **read_options), outputs
        ).load_as_table,
        table_names,
    )
    ledger_tables = (
        tables[name] if name in tables else empty_table(spark, name)
        for name in _LEDGER_TABLES
    )
    ledger.warn_of_repeated_numbers(*ledger_tables)
    return tables


def _load_client_changes(
    spark: SparkSession, input_dir: str, outputs: Outputs
) -> DataFrame:
    loader = DeliveryLoader(open_inbox(spark, input_dir), outputs)
    return merges.get_latest_client_versions(
        loader.load_changes("clients", "client_key")
    )
