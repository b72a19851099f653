"""Tests for atomic table writes."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error

from tallybook.sources.tables import Table
from tests.support import make_df, records, collect_tuples


@pytest.fixture
def rows(spark):
    def make_invoices_df(*values: tuple) -> DataFrame:
        return make_df(
            spark, "invoices", records("client_key invoice_no", *values)
        ).select("invoice_no", "client_key")

    return make_invoices_df


@pytest.fixture
def table(spark, output_dir) -> Table:
    return Table(
        spark, f"{output_dir}/a table", key=["client_key"], partition_by=["invoice_no"]
    )


def content(df: DataFrame) -> list[tuple]:
    return sorted(collect_tuples(df, "client_key", "invoice_no"), key=str)


def test_replace_preserves_snapshot_isolation(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", None)))
    assert content(snapshot_df) == [("a", 1)]
    assert content(table.read()) == [("b", None)]
    assert table.read().dtypes == [("invoice_no", "bigint"), ("client_key", "string")]


def test_upsert_replaces_all_rows_for_key_across_partitions(table, rows):
    table.upsert(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    upserted_df = table.upsert(
        rows(("a", 3), (None, 3)), remove=rows(("a", 0), ("b", 0))
    )
    table.append(rows(("b", 4)))
    assert content(upserted_df) == [("a", 3), (None, 3)]
    assert content(table.read()) == [("a", 3), ("b", 4), ("c", 1), (None, 3)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)), label="first")
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            rows(("b", 2)).withColumn(
                "client_key", raise_error(lit("executor lost")).cast("string")
            )
        )
    # Simulate a crash just before the commit, which leaves data files without a commit marker.
    rows(("c", 3)).write.parquet(f"{table.path}/commit=0000000002-replace-00000000")

    assert (content(table.read()), table.last_label()) == ([("a", 1)], "first")
    table.upsert(rows(("d", 4)))
    assert content(table.read()) == [("a", 1), ("d", 4)]


def test_compaction_preserves_rows_partitioning_and_label(spark, table, rows):
    table.upsert(rows(("a", 1), ("b", 1)))
    table.upsert(rows(("a", 2)), label="second")
    Table(spark, table.path).compact()

    latest_commit = max(Path(table.path).glob("commit=*"))
    assert (
        content(spark.read.parquet(str(latest_commit)))
        == content(table.read())
        == [("a", 2), ("b", 1)]
    )
    assert (latest_commit / "invoice_no=2").is_dir() and table.last_label() == "second"


def test_read_raises_for_missing_table_and_preserves_empty_table_schema(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows())
    assert table.read().dtypes == rows().dtypes and table.read().isEmpty()
