"""Test helpers for building small accounting datasets and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.cli import JOBS
from tallybook.schemas import TABLE_SCHEMAS

ROW_NUMBER_COLUMNS = ("row_id", "client_row", "history_row", "entry_id", "line_no")
COLUMN_DEFAULTS = {
    "recorded_at": "2024-06-01",
    "received_at": "2024-06-01",
    "file_name": "vypis.csv",
}
DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table, parsing string dates and amounts and filling in omitted row numbers and defaults."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])

    def resolve_value(row: dict, row_num: int, field: pa.Field) -> object:
        value = row.get(
            field.name,
            (
                row_num
                if field.name in ROW_NUMBER_COLUMNS
                else COLUMN_DEFAULTS.get(field.name)
            ),
        )
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(field.type):
            return (date if pa.types.is_date(field.type) else datetime).fromisoformat(
                value
            )
        return value

    typed_rows = [
        {field.name: resolve_value(row, i, field) for field in schema}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_books(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(data_dir: Path, files: dict[str, str]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(text.encode())
    return str(data_dir)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the directory's input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_reference_sql(job: str) -> str | None:
    """Return the query from the job's companion `_sql` module, or None if it has no exact SQL equivalent."""
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module), job.upper(), None) if find_spec(module) else None
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query, ignoring row order and rounding error in doubles."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_schema = [
            (name, str(dtype).lower())
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    assert [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ] == expected_schema

    def mask_floats(row: tuple) -> tuple:
        return tuple("double" if isinstance(value, float) else value for value in row)

    actual = collect_tuples(result)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"

    expected_by_key = {mask_floats(row): row for row in expected}
    for row in actual:
        for value, expected_value in zip(row, expected_by_key[mask_floats(row)]):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), row
