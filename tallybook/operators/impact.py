"""What a delivery does to the books: the rows it brings, and the invoices whose document or payment it changes.

Books and changes are both mappings from the names of the `CHANGED_TABLES` to DataFrames.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    getbit,
    isnull,
    lit,
    struct,
    when,
)

from tallybook.operators import documents, ledger, merges, receivables
from tallybook.operators.relational import (
    flag_matches,
    lookup_join,
    repeated,
    filter_not_null,
)
from tallybook.schemas import CLIENT_DETAILS, INVOICE_FIELDS
from tallybook.session import staged

Tables = Mapping[str, DataFrame]

CHANGED_TABLES = (
    "invoices",
    "client_register",
    "client_history",
    "paid_overrides",
    "statement_lines",
)

# A change to these tables replaces all rows with its key. To the others it only adds.
_UPSERT_KEYS = {"invoices": "invoice_no", "client_register": "client_key"}


def build_changeset(name: str, table: DataFrame, records: DataFrame) -> DataFrame:
    """The rows with which sound delivered `records` change the named table. Records that it holds add nothing."""
    if name == "invoices":
        return merges.build_invoice_changes(
            merges.get_latest_invoice_versions(records, merges.received_as_recorded()),
            table,
        )
    if name == "client_register":
        return _build_register_changeset(
            table,
            merges.build_client_changes(
                merges.get_latest_client_versions(records), table
            ),
        )
    if name == "client_history":
        return merges.build_history_inserts(records, table)
    if name == "paid_overrides":
        listed = receivables.exclude_numbers(
            ledger.get_distinct_numbers(records), table
        )
        return listed.withColumns(
            {"origin": lit("listed"), "first_seen_at": lit(None).cast("timestamp_ntz")}
        )
    same_line = ["file_name", "line_no", "line"]
    # Few delivered files bear the name of an archived one. Staged, they have a known size, and the archive stays put.
    delivered = records.select("file_name").distinct()
    names = staged(
        repeated(
            table.select("file_name").distinct().union(delivered), "file_name"
        ).select("file_name")
    )
    namesakes = lookup_join(table, names, "file_name", "left_semi")
    return lookup_join(
        records, namesakes.select(*same_line), same_line, "left_anti"
    ).select(*table.columns)


def after(books: Tables, changes: Tables) -> dict[str, DataFrame]:
    """The books with the changes in place."""

    def kept(name: str) -> DataFrame:
        key = _UPSERT_KEYS.get(name)
        return (
            lookup_join(books[name], changes[name].select(key), key, "left_anti")
            if key
            else books[name]
        )

    return {
        name: kept(name).union(change.select(*books[name].columns))
        for name, change in changes.items()
    }


def find_paid_numbers(books: Tables, changes: Tables, as_of: date) -> DataFrame:
    """The numbers that count as paid after the change, each with whether it did so `before`.

    The statement archive is searched once, for the old and the delivered invoices together.
    """
    like = staged(
        receivables.filter_overdue(
            books["invoices"].unionByName(changes["invoices"]), as_of
        ).select("invoice_no")
    )

    def signs(tables: Tables, before: bool) -> DataFrame:
        mentioned = receivables.find_mentioned_numbers(tables["statement_lines"], like)
        return (
            tables["paid_overrides"]
            .select("invoice_no")
            .union(mentioned)
            .withColumn("before", lit(before))
        )

    both = signs(books, before=True).union(signs(changes, before=False))
    return staged(both.groupBy("invoice_no").agg(F.max("before").alias("before")))


def find_affected_invoices(
    books: Tables, changes: Tables, signs: DataFrame, issuer: DataFrame, as_of: date
) -> DataFrame:
    """The new document of each number whose document or unpaid state the change alters, and how it does.

    Documents are composed only for the numbers that the change can reach: its own, those of its clients, and
    those whose payment it brings. Their old and new rows meet first, so that no text is shuffled or sorted.
    """
    new_books = after(books, changes)
    unpaid = staged(
        _compare_unpaid_status(books["invoices"], changes["invoices"], signs, as_of)
    )

    clients = (
        changes["client_register"]
        .select("client_key")
        .union(changes["client_history"].select("client_key"))
    )
    of_clients = lookup_join(
        books["invoices"], staged(clients.distinct()), "client_key", "left_semi"
    ).select("invoice_no")
    flipped = unpaid.filter(col("was_unpaid") != col("is_unpaid")).select("invoice_no")
    reached = staged(
        ledger.get_distinct_numbers(
            changes["invoices"].select("invoice_no").union(of_clients).union(flipped)
        )
    )
    repeats = ledger.count_ledger_duplicates(*_get_ledger_tables(new_books, reached))

    flags = ["was_unpaid", "is_unpaid", "number_repeated"]
    versions = (
        reached.join(_get_printed_rows(books["invoices"], "old"), "invoice_no", "left")
        .join(_get_printed_rows(changes["invoices"], "new"), "invoice_no", "left")
        .join(unpaid, "invoice_no", "left")
        .join(
            repeats.select("invoice_no", lit(True).alias("number_repeated")),
            "invoice_no",
            "left",
        )
        .fillna(False, flags)
    )
    document_change = (
        when(isnull("old"), "new")
        .when(col("old") != col("new"), "changed")
        .otherwise("same")
    )
    return (
        documents.render_document_versions(
            _with_clients(versions, books, new_books), issuer
        )
        .withColumn("document_change", document_change)
        .filter(
            (col("document_change") != "same") | (col("was_unpaid") != col("is_unpaid"))
        )
        .select(
            "invoice_no",
            "document_change",
            "issue_year",
            "new.document_name",
            "new.body",
            *flags
        )
    )


def _get_printed_rows(invoices: DataFrame, name: str) -> DataFrame:
    values = INVOICE_FIELDS[1:]
    return ledger.deduplicate_invoices(invoices, *values).select(
        "invoice_no", struct(*values).alias(name)
    )


def _with_clients(versions: DataFrame, books: Tables, new_books: Tables) -> DataFrame:
    """Complete the `old` and the `new` row with their client's profile. Without a new row, the old one stays."""
    old = col("old")
    new = coalesce("new", "old")
    rows = versions
    profile = (*CLIENT_DETAILS, "started_on")
    for name, invoice, tables in (
        ("old_client", old, books),
        ("new_client", new, new_books),
    ):
        keyed = rows.withColumn("client_key", invoice["client_key"])
        joined = ledger.with_client_profile(
            keyed, tables["client_register"], tables["client_history"]
        )
        rows = joined.select(*rows.columns, struct(*profile).alias(name))

    def completed(invoice: Column, client: str) -> Column:
        values = (invoice[name].alias(name) for name in INVOICE_FIELDS[1:])
        return when(
            invoice.isNotNull(),
            struct(*values, *(col(client)[name].alias(name) for name in profile)),
        )

    both = {"old": completed(old, "old_client"), "new": completed(new, "new_client")}
    return rows.withColumns(both).select(*versions.columns)


def _build_register_changeset(register: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivered clients, and the first row of every other key that repeats, which leaves one row per key."""
    repeating = lookup_join(
        filter_not_null(register, "client_key"),
        repeated(register, "client_key"),
        "client_key",
        "inner",
    )
    firsts = ledger.deduplicate_clients(
        repeating, "client_row", *CLIENT_DETAILS, "origin"
    )
    return delivered.unionByName(firsts.join(delivered, "client_key", "left_anti"))


def _compare_unpaid_status(
    book: DataFrame, delivered: DataFrame, signs: DataFrame, as_of: date
) -> DataFrame:
    """The numbers that are unpaid before or after the change, as `was_unpaid` and `is_unpaid`, in one shuffle."""
    facts = {
        "was_overdue": receivables.filter_overdue(book, as_of),
        "replaced": delivered,
        "comes_overdue": receivables.filter_overdue(delivered, as_of),
        "was_paid": signs.filter("before"),
        "gets_paid": signs.filter(~col("before")),
    }
    tagged = (
        rows.select("invoice_no", lit(1 << at).alias("fact"))
        for at, rows in enumerate(facts.values())
    )
    is_overdue = when(col("replaced"), col("comes_overdue")).otherwise(
        col("was_overdue")
    )
    return (
        ledger.filter_numbered_rows(reduce(DataFrame.union, tagged))
        .groupBy("invoice_no")
        .agg(bit_or("fact").alias("facts"))
        .withColumns(
            {name: getbit("facts", lit(at)) == 1 for at, name in enumerate(facts)}
        )
        .select(
            "invoice_no",
            (col("was_overdue") & ~col("was_paid")).alias("was_unpaid"),
            (is_overdue & ~col("was_paid") & ~col("gets_paid")).alias("is_unpaid"),
        )
        .filter("was_unpaid OR is_unpaid")
    )


def _get_ledger_tables(
    books: Tables, numbers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        ledger.filter_by_numbers(books["invoices"], numbers),
        books["client_register"],
        books["client_history"],
    )
