"""Output tables with atomic commits.

A plain Parquet directory supports neither atomic overwrites nor upserts. Each write therefore goes to a new
subdirectory, `commit=<number>-<mode>-<id>`, and becomes visible only once its commit marker is written. A failed
job leaves the table unchanged, readers are isolated from writes, and no data is ever deleted. Concurrent writers
to the same table are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallybook.operators.relational import lookup_join
from tallybook.session import new_scratch_path
from tallybook.sources.filesystem import FileSystem

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

CommitHook = Callable[[], object]

_COMMIT_MARKER = "_commit.json"
_TOMBSTONE_COLUMN = "row_removed"


class CommitLog:
    """Log of the committed writes to one directory.

    With `sole_writer`, the directory is listed once and later commits are tracked in memory, so micro-batches do
    not slow down as the log grows. `gate` is a pre-commit hook: a write is committed only after it returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sole_writer: bool = False,
        gate: CommitHook = lambda: None,
    ):
        self.path = path
        self._gate = gate
        self._files = FileSystem(spark, path)
        self._sole_writer = sole_writer
        self._known: list[str] | None = None

    def live(self) -> list[str]:
        """Return the commit directories of the current snapshot: the latest replace and all later commits."""
        if self._known is None or not self._sole_writer:
            commit_dirs = [
                marker.rpartition("/")[0]
                for marker in self._files.glob(f"{self.path}/commit=*/{_COMMIT_MARKER}")
            ]
            replace_indices = [
                i
                for i, commit_dir in enumerate(commit_dirs)
                if self.mode(commit_dir) == REPLACE
            ]
            self._known = commit_dirs[max(replace_indices, default=0) :]
        return self._known

    def details(self, commit_dir: str) -> dict[str, Any]:
        return json.loads(self._files.read_text(f"{commit_dir}/{_COMMIT_MARKER}"))

    def add(self, mode: str, write_fn: Callable[[str], None], **metadata: Any) -> str:
        """Call `write_fn` on a new commit directory, commit it, and return its path."""
        live_commits = self.live()
        commit_number = max(map(self.number, live_commits), default=0) + 1
        commit_dir = (
            f"{self.path}/commit={commit_number:010d}-{mode}-{uuid.uuid4().hex[:8]}"
        )
        write_fn(commit_dir)
        self._gate()
        self._files.create_text(f"{commit_dir}/{_COMMIT_MARKER}", json.dumps(metadata))
        self._known = [commit_dir] if mode == REPLACE else [*live_commits, commit_dir]
        return commit_dir

    @classmethod
    def number(cls, commit_dir: str) -> int:
        return int(cls._name_parts(commit_dir)[0])

    @classmethod
    def mode(cls, commit_dir: str) -> str:
        return cls._name_parts(commit_dir)[1]

    @staticmethod
    def _name_parts(commit_dir: str) -> list[str]:
        return commit_dir.rpartition("/commit=")[2].split("-")


class Table:
    """A Parquet table. Upserts match on `key`, which need not be unique.

    Every write reads back and returns the rows it stored. An optional `label` lets a restarted job detect work it
    has already committed. `basis` identifies the source data and carries over until the table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sole_writer: bool = False,
        gate: CommitHook = lambda: None,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path, sole_writer, gate)
        self._is_outdated = False
        self.basis: str | None = None
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        return self.write_count() > 0

    def write_count(self) -> int:
        """Return the number of commits a reader has to merge."""
        return 0 if self._is_outdated else len(self._commits.live())

    def last_detail(self, name: str) -> Any:
        live_commits = self._commits.live()
        return (
            self._commits.details(live_commits[-1]).get(name) if live_commits else None
        )

    def last_label(self) -> str | None:
        return self.last_detail("label")

    def labels(self) -> set[str | None]:
        """Return the labels of all commits in the current snapshot."""
        return {
            self._commits.details(commit_dir)["label"]
            for commit_dir in self._commits.live()
        }

    def start_afresh(self) -> None:
        """Treat the table as missing so the next write replaces it. Readers see the old snapshot until then."""
        self._is_outdated = True

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        live_commits = self._commits.live()
        if not live_commits:
            raise FileNotFoundError(f"No finished table at {self.path}")
        metadata = self._commits.details(live_commits[-1])
        schema = StructType.fromJson(metadata["schema"])
        if not any(CommitLog.mode(commit_dir) == UPSERT for commit_dir in live_commits):
            return self._scan(live_commits, schema)

        stored_df = self._scan(
            live_commits,
            StructType(list(schema))
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add("commit", "string"),
        )
        last_upserts_df = (
            stored_df.filter(col("commit").contains(UPSERT))
            .groupBy(*metadata["key"])
            .agg(F.max("commit").alias("last_upsert"))
        )
        is_current = col(_TOMBSTONE_COLUMN).isNull() & (
            col("commit") >= coalesce("last_upsert", "commit")
        )
        return (
            lookup_join(stored_df, last_upserts_df, metadata["key"])
            .filter(is_current)
            .select(*schema.names)
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(REPLACE, df, df.schema, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(APPEND, df, df.schema, label)

    def upsert(
        self, df: DataFrame, remove: DataFrame | None = None, label: str | None = None
    ) -> DataFrame:
        """Delete stored rows whose key is in `df` or `remove`, then insert `df`. Only the changes are written."""
        if not self.exists():
            return self.replace(df, label)
        changes_df = df
        if remove is not None:
            tombstones_df = remove.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN))
            changes_df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(UPSERT, changes_df, df.schema, label)

    def compact(self) -> DataFrame:
        """Rewrite the current snapshot as a single commit, making the earlier commit directories obsolete."""
        df = self.read()
        metadata = self._commits.details(self._commits.live()[-1])
        self.key, self.partition_by, self.basis = (
            metadata["key"],
            metadata["partition_by"],
            metadata.get("basis"),
        )
        return self.replace(df, metadata["label"])

    def _write(
        self, mode: str, df: DataFrame, schema: StructType, label: str | None
    ) -> DataFrame:
        mode = REPLACE if self._is_outdated else mode
        commit_dir = self._commits.add(
            mode,
            lambda target_dir: df.write.parquet(
                target_dir, partitionBy=self.partition_by or None
            ),
            schema=schema.jsonValue(),
            key=self.key,
            partition_by=self.partition_by,
            label=label,
            basis=self.basis
            or (None if mode == REPLACE else self.last_detail("basis")),
        )
        self._is_outdated = False
        if _TOMBSTONE_COLUMN not in df.columns:
            return self._scan([commit_dir], schema)
        return (
            self._scan([commit_dir], df.schema)
            .filter(col(_TOMBSTONE_COLUMN).isNull())
            .drop(_TOMBSTONE_COLUMN)
        )

    def _scan(self, commit_dirs: list[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*commit_dirs).select(*schema.names)


class Outputs:
    """The root directory for job output tables. Defaults to a new per-run path in the shared directory."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        sole_writer: bool = False,
        gate: CommitHook = lambda: None,
    ):
        self.spark = spark
        self._gate = gate
        self._sole_writer = sole_writer
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "run")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(
            self.spark,
            self.path(name),
            key,
            partition_by,
            self._sole_writer,
            self._gate,
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a staging path, then move it to `name` as a plain directory that other tools can read.

        The previous version is archived under `superseded/`. It stays in place if the run fails while writing.
        """
        fs = FileSystem(self.spark, self.folder)
        version = f"{name}-{uuid.uuid4().hex[:8]}"
        write_fn(self.path(f"_unfinished-{version}"))
        self._gate()
        if fs.exists(self.path(name)):
            fs.move(self.path(name), self.path(f"superseded/{version}"))
        fs.move(self.path(f"_unfinished-{version}"), self.path(name))
        return self.path(name)

    def quarantine(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return the quarantine table for `name`, which holds rejected input and the rejection reasons."""
        return self.table(f"quarantine/{name}", key)

    def documents(self) -> Table:
        """Return the table with one current document per invoice, shared by all issuing jobs."""
        return self.table(
            "invoice_documents", key=["invoice_no"], partition_by=["issue_year"]
        )
