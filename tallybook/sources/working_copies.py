"""Manually maintained tables that jobs also modify.

Repair and merge jobs store their result alongside the manually maintained source table and never modify the source.
Each result records a merge base (`basis`): the source's files at that time and a hash of each of their rows. The
current table is then a three-way merge of the source, the stored table and that merge base:

- If the source files are unchanged, the stored table is current, and the source is listed but not scanned.
- Otherwise, rows in the changed files are compared with the merge base. Manual inserts, updates and deletes are
  applied to the current table.
- If a job has changed the same row, neither version takes precedence, and reading raises `EditConflictError`.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from tallybook.operators.relational import filter_not_null
from tallybook.schemas import TABLE_SCHEMAS
from tallybook.session import staged
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.tables import Table

# Upsert keys for rows delivered to the tables that jobs revise. Each table's first column is its row position.
REVISION_KEYS = {
    "invoices": ["invoice_no"],
    "client_register": ["client_key"],
    "client_history": [],
}

# The `origin` of a row that no job has changed.
ORIGIN_ENTERED = "entered"

# Maximum directories per merge base under `basis/`. The table's latest commit lists them, and all are required.
MAX_BASIS_PARTS = 16


class EditConflictError(ValueError):
    """Raised when manual edits conflict with a job's changes to the same rows."""


class Source(NamedTuple):
    """Manually maintained `rows` with their `origin` and `file` fingerprint, plus the fingerprints of all `files`."""

    rows: DataFrame
    files: frozenset[int]


class WorkingCopy:
    """Merged view of a stored `table` and its manually maintained `source`. At least one must exist.

    `rows` is the current table, including each row's `origin`. `is_stored` is true if `table` is up to date with it.
    Nothing is written to the books unless `store` or `replace` is called.
    """

    def __init__(self, name: str, table: Table, source: Source | None):
        self.table = table
        self._source = source
        self._name = name
        self._columns = TABLE_SCHEMAS[name].names
        self._position = TABLE_SCHEMAS[name].names[0]
        self._basis_parts = []
        self._basis_files = frozenset()
        self._basis_rows = None
        self._additions: DataFrame | None = None
        self.is_stored = table.exists()
        if not self.is_stored:
            self.rows = source.rows.drop("file")
            return

        stored_df = table.read()
        origin = (
            coalesce("origin", lit(ORIGIN_ENTERED))
            if "origin" in stored_df.columns
            else lit(ORIGIN_ENTERED)
        )
        self.rows = stored_df.select(*self._columns, origin.alias("origin"))
        if source is not None:
            self._read_basis()
            if source.files != self._basis_files:
                self._apply_hand_changes()

    def store(self) -> DataFrame:
        """Bring the stored table up to date and return its rows. Insert-only changes are written as an append."""
        if self._additions is not None:
            self._write_basis()
            self.table.append(self._additions)
        elif not self.is_stored:
            self.replace(self.rows)
        self.rows, self.is_stored, self._additions = (
            WorkingCopy(self._name, self.table, None).rows,
            True,
            None,
        )
        return self.rows

    def replace(self, revised_df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the stored table with `revised_df`, a full revision of the current `rows`."""
        if not self.is_stored:
            self._write_basis()
        self.table.basis = self.table.basis or self.table.last_detail("basis")
        self.rows, self.is_stored, self._additions = (
            self.table.replace(revised_df, label),
            True,
            None,
        )
        return self.rows

    def _apply_hand_changes(self) -> None:
        position_col = self._position
        base_hash = col("row_hash")
        source_hash = col("now")
        source_df = self._of_files(
            self._source.rows, self._source.files - self._basis_files
        )
        removed_files = self._basis_files - self._source.files
        base_df = self._of_files(self._basis_rows, removed_files).drop("file")
        hashes_df = source_df.select(position_col, self._row_hash().alias("now")).join(
            base_df, position_col, "full"
        )
        changes_df = staged(hashes_df.filter(~base_hash.eqNullSafe(source_hash)))

        # Most changes are appends, so this range filter skips nearly all of the stored table.
        min_position, max_position = changes_df.agg(
            F.min(position_col), F.max(position_col)
        ).first()
        in_range_df = self.rows.filter(
            col(position_col).between(lit(min_position), lit(max_position))
        )
        three_way_df = changes_df.join(
            in_range_df.select(position_col, self._row_hash().alias("held")),
            position_col,
            "left",
        )
        conflict_position = when(
            ~col("held").eqNullSafe(base_hash) & ~col("held").eqNullSafe(source_hash),
            col(position_col),
        )
        conflict_count, first_conflict, matched_count = three_way_df.agg(
            count(conflict_position), F.min(conflict_position), count("held")
        ).first()
        if conflict_count:
            raise EditConflictError(
                f"{conflict_count} hand-kept rows of {self._name}, from {position_col} {first_conflict} up, contradict what a job has "
                f"stored in {self.table.path}. Put them back as they were, and deliver the change as a correction."
            )

        # If files were only added, all their rows are changes, so readers can skip the semi join.
        upserts_df = filter_not_null(source_df.drop("file"), position_col)
        if removed_files:
            upserts_df = upserts_df.join(changes_df, position_col, "left_semi")
        unchanged_df = (
            self.rows.join(changes_df, position_col, "left_anti")
            if matched_count
            else self.rows
        )
        self.rows, self.is_stored, self._additions = (
            unchanged_df.unionByName(upserts_df),
            False,
            None if matched_count else upserts_df,
        )

    def _read_basis(self) -> None:
        """Load the merge base. If there is none, e.g. after an import, all source rows are treated as new."""
        spark = self.rows.sparkSession
        part_ids = self.table.last_detail("basis")
        self._basis_rows = self._hashed(self._source.rows).limit(0)
        if part_ids:
            self._basis_parts = part_ids.split(",")
            *earlier_dirs, latest_dir = map(self._basis_folder, self._basis_parts)
            self._basis_files = frozenset(
                json.loads(
                    FileSystem(spark, latest_dir).read_text(f"{latest_dir}/_files.json")
                )
            )
            self._basis_rows = spark.read.schema(self._basis_rows.schema).parquet(
                *earlier_dirs, latest_dir
            )

    def _write_basis(self) -> None:
        """Hash only the rows of new source files and write them as an additional part of the merge base.

        The merge base takes effect once the table's next commit references it. Earlier parts are read and
        compacted into the new one only if a file was removed or `MAX_BASIS_PARTS` is exceeded.
        """
        hashes_df = self._hashed(
            self._of_files(self._source.rows, self._source.files - self._basis_files)
        )
        part_ids = [*self._basis_parts, uuid.uuid4().hex]
        if self._basis_files - self._source.files or len(part_ids) > MAX_BASIS_PARTS:
            hashes_df = hashes_df.union(
                self._of_files(self._basis_rows, self._source.files & self._basis_files)
            )
            part_ids = part_ids[-1:]
        self.table.basis = ",".join(part_ids)
        part_dir = self._basis_folder(part_ids[-1])
        hashes_df.write.parquet(part_dir)
        FileSystem(hashes_df.sparkSession, part_dir).create_text(
            f"{part_dir}/_files.json", json.dumps([*self._source.files])
        )

    def _basis_folder(self, part_id: str) -> str:
        return f"{self.table.path}/basis/{part_id}"

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.select("file", self._position, self._row_hash().alias("row_hash"))

    def _row_hash(self) -> Column:
        """Hash all columns plus null flags. `xxhash64` skips nulls and could miss a value moving to a null column."""
        return xxhash64(*self._columns, *map(isnull, self._columns))

    @staticmethod
    def _of_files(df: DataFrame, fingerprints: frozenset[int]) -> DataFrame:
        return df.filter(col("file").isin(sorted(fingerprints)))
