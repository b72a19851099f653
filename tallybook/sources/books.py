"""The input tables of one issuer, read with their declared schemas."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tallybook.operators.ledger import warn_of_repeated_numbers
from tallybook.operators.relational import lookup_join
from tallybook.schemas import TABLE_SCHEMAS
from tallybook.session import meanwhile
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.tables import CommitLog, Outputs, Table
from tallybook.sources.working_copies import (
    ORIGIN_ENTERED,
    REVISION_KEYS,
    Source,
    WorkingCopy,
)

OPTIONAL_TABLES = ("client_history", "paid_overrides")

# Tables that jobs append to, mapped to the key on which a stored row overrides a manually maintained one.
_APPEND_KEYS = {"paid_overrides": "invoice_no", "time_log": "entry_id"}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema. Spark optimizes away joins with it."""
    nulls = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS[name]
    )
    return spark.range(0).select(*nulls).limit(0)


def file_fingerprint() -> Column:
    """Return a hash of the metadata of a row's source file, which changes when the file is rewritten."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def read_file_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from `path` with the named table's schema."""
    # By default, Spark ignores files last modified more than a week before the newest file it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Books:
    """A directory of tables, each manually maintained (`<name>.parquet`), stored by a job (`<name>`), or both.

    If both exist, invoices, clients and history are the stored rows plus later manual edits (see `working_copies`).
    A stored paid list, time log or statement archive is unioned with the manual one, and a stored issuer profile
    overrides the manual one. The client history and the paid list are optional and read as empty if missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        self._listings: dict[str, frozenset[int]] = {}

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @cached_property
    def clients(self) -> DataFrame:
        return self.read("client_register")

    @cached_property
    def history(self) -> DataFrame:
        return self.read("client_history")

    @cached_property
    def paid(self) -> DataFrame:
        return self.read("paid_overrides")

    @cached_property
    def statement_lines(self) -> DataFrame:
        return self.read("statement_lines")

    @cached_property
    def time_log(self) -> DataFrame:
        return self.read("time_log")

    @cached_property
    def issuer(self) -> DataFrame:
        return self.read("issuer_profile")

    def has(self, name: str) -> bool:
        return self._is_plain(name) or self._is_stored(name)

    def lie_in(self, folder: str) -> bool:
        """Return whether `folder` resolves to the same URI as the books' directory."""
        return self._files.uri(self.folder) == FileSystem(self.spark, folder).uri(
            folder
        )

    def read(self, name: str) -> DataFrame:
        """Read the current table. Raises `EditConflictError` if a row was changed both by a job and manually."""
        manual_df = self._plain(name) if self._is_plain(name) else None
        if self._is_stored(name):
            if name in REVISION_KEYS:
                return self.working_copy(name).rows.drop("origin")
            stored_df = self._stored(name).read().select(*TABLE_SCHEMAS[name].names)
            if manual_df is None or name == "issuer_profile":
                return stored_df
            key = _APPEND_KEYS.get(name)
            return stored_df.unionByName(
                lookup_join(manual_df, stored_df.select(key), key, "left_anti")
                if key
                else manual_df
            )
        if manual_df is not None:
            return manual_df
        if name in OPTIONAL_TABLES:
            return empty_table(self.spark, name)
        raise FileNotFoundError(f"{self.folder} has no table {name}")

    def working_copy(
        self, name: str, outputs: Outputs | None = None, afresh: bool = False
    ) -> WorkingCopy:
        """Return the table's working copy, here or in `outputs`. `afresh` resets a copy in another directory."""
        table = (outputs or Outputs(self.spark, self.folder)).table(
            name, REVISION_KEYS[name]
        )
        is_other_dir = outputs is not None and not self.lie_in(outputs.folder)
        if is_other_dir and afresh:
            table.start_afresh()
        if is_other_dir and self._is_stored(name):
            version = self.versions([name])[name]
            versioned_df = self.working_copy(name).rows.withColumn(
                "file", lit(version).cast("long")
            )
            source = Source(versioned_df, frozenset([version]))
        elif self._is_plain(name):
            fingerprints = self.files(name)
            source = Source(
                self._plain(name).withColumns(
                    {"origin": lit(ORIGIN_ENTERED), "file": file_fingerprint()}
                ),
                fingerprints,
            )
        elif table.exists():
            source = None
        else:
            empty_df = self.read(name).withColumns(
                {"origin": lit(ORIGIN_ENTERED), "file": lit(None).cast("long")}
            )
            source = Source(empty_df, frozenset())
        return WorkingCopy(name, table, source)

    def files(self, name: str) -> frozenset[int]:
        """Return the `file_fingerprint` of each file in the manually maintained table, cached on first use.

        Collecting them is safe because Spark already holds the file listing on the driver.
        """
        if name not in self._listings and self._is_plain(name):
            fingerprints = (
                self._listed([self._parquet(name)]).select(file_fingerprint()).collect()
            )
            self._listings[name] = frozenset(
                fingerprint for (fingerprint,) in fingerprints
            )
        return self._listings.setdefault(name, frozenset())

    def revision(self, name: str) -> str | None:
        """Return the name of the stored table's latest commit, or None if there is no stored table."""
        return (
            CommitLog(self.spark, f"{self.folder}/{name}").live()[-1].split("/")[-1]
            if self._is_stored(name)
            else None
        )

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream only the manually maintained rows. Use `streaming.editions` for the full current table."""
        # A glob pattern allows the path to be a single file or not exist yet, which a file stream otherwise rejects.
        return read_file_stream(
            self.spark, name, f"{self.folder}/{{{name}.parquet}}", files_per_batch
        )

    def warn_of_repeated_numbers(self, invoices: DataFrame | None = None) -> None:
        """Warn about duplicate numbers in the ledger of `invoices` (default: all). Duplicates never fail a job."""
        clients = (
            self.clients
            if self.has("client_register")
            else empty_table(self.spark, "client_register")
        )
        if self.has("invoices"):
            warn_of_repeated_numbers(
                self.invoices if invoices is None else invoices, clients, self.history
            )

    @contextmanager
    def publishing(
        self, output_dir: str | None, invoices: DataFrame | None = None
    ) -> Iterator[Outputs]:
        """Yield outputs that are written while `warn_of_repeated_numbers` runs but only visible once it finishes."""
        with meanwhile(
            self.spark, self.warn_of_repeated_numbers, invoices
        ) as wait_for_check:
            yield Outputs(self.spark, output_dir, gate=wait_for_check)

    def check(self, names: Iterable[str]) -> None:
        """Validate the tables, raising a ValueError that lists any missing tables and missing or mistyped columns."""
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise ValueError(
                f"The books in {self.folder} cannot be used: {'; '.join(errors)}"
            )

    def versions(self, names: Sequence[str]) -> dict[str, int]:
        """Return a fingerprint per table that changes when one of its files is added, removed or rewritten."""
        candidate_paths = {
            name: (self._parquet(name), f"{self.folder}/{name}") for name in names
        }
        paths = {
            name: list(filter(self._files.exists, candidate_paths[name]))
            for name in names
        }
        fingerprint = file_fingerprint().alias("stamp")
        existing_names = filter(self.has, names)
        fingerprint_dfs = (
            self._listed(paths[name]).select(lit(name).alias("name"), fingerprint)
            for name in existing_names
        )
        table_versions = (
            reduce(DataFrame.union, fingerprint_dfs)
            .groupBy("name")
            .agg(bit_xor("stamp"))
            .collect()
        )
        return dict.fromkeys(names, 0) | dict(table_versions)

    def _problems(self, name: str) -> list[str]:
        if not self.has(name):
            return [] if name in OPTIONAL_TABLES else [f"{name} is missing"]
        df = (
            self.spark.read.parquet(self._parquet(name))
            if self._is_plain(name)
            else self.read(name)
        )
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[name]
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]

    def _listed(self, paths: list[str]) -> DataFrame:
        """Return one row per file. The binaryFile source only opens a file if its content is selected."""
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )

    def _plain(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._parquet(name))

    def _is_plain(self, name: str) -> bool:
        return self._files.exists(self._parquet(name))

    def _is_stored(self, name: str) -> bool:
        return (
            self._files.exists(f"{self.folder}/{name}") and self._stored(name).exists()
        )

    def _parquet(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stored(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")
