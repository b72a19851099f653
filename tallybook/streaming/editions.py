"""Streaming reads from tables that are not append-only.

A file stream only detects new files. A job's streams are therefore tied to an *edition* of their source tables,
which stays valid as long as files are only added. A repair, merge or manual edit invalidates it, and the next run
starts a new edition: it replays the current table from the beginning and rebuilds its outputs.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallybook.sources.books import (
    Books,
    empty_table,
    file_fingerprint,
    read_file_stream,
)
from tallybook.sources.tables import APPEND, REPLACE, CommitLog


class BooksRevisedError(RuntimeError):
    """Raised when rows that a running stream has already processed have changed."""


class Edition:
    """The edition of the given tables recorded at `path`, or a new one if that is missing or no longer valid."""

    def __init__(self, books: Books, table_names: Sequence[str], path: str):
        self._books = books
        self._names = table_names
        self._record = CommitLog(books.spark, path, sole_writer=True)
        # List files before reading, so a file that arrives in between is not recorded as already read.
        states = self._states(books)
        live_commits = self._record.live()
        current_dfs = {name: books.read(name) for name in table_names}
        self._seen = (
            self._record.details(live_commits[-1])["tables"] if live_commits else None
        )
        self.is_new = not self._goes_on_in(states)

        def write_initial_snapshots(commit_dir: str) -> None:
            for name in table_names:
                if self._has_start(CommitLog.number(commit_dir), states[name]):
                    snapshot_df = (
                        current_dfs[name]
                        if states[name]["revision"]
                        else empty_table(books.spark, name)
                    )
                    snapshot_df.write.parquet(f"{commit_dir}/{name}")

        if self.is_new:
            self._record.add(
                REPLACE, write_initial_snapshots, tables=states, label=None
            )
            self._seen = states
        self._remember(states)
        self._folder = self._record.live()[0]
        self.number = CommitLog.number(self._folder)

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table as of the start of the edition, plus files later added to its manually maintained source."""
        state = self._record.details(self._folder)["tables"][name]
        stream_df = self._books.read_stream(name, files_per_batch)
        if not self._has_start(self.number, state):
            return stream_df
        if state["revision"] and state["files"]:
            stream_df = stream_df.filter(~file_fingerprint().isin(state["files"]))
        return read_file_stream(
            self._books.spark, name, f"{self._folder}/{name}", files_per_batch
        ).union(stream_df)

    def check(self) -> None:
        """Raise `BooksRevisedError` if the edition is no longer valid; otherwise record any new files."""
        states = self._states(Books(self._books.spark, self._books.folder))
        if not self._goes_on_in(states):
            raise BooksRevisedError(
                f"The books in {self._books.folder} were revised. Start the job again to catch up."
            )
        self._remember(states)

    def _states(self, books: Books) -> dict[str, dict[str, Any]]:
        return {
            name: {"revision": books.revision(name), "files": sorted(books.files(name))}
            for name in self._names
        }

    def _goes_on_in(self, states: dict[str, dict[str, Any]]) -> bool:
        return self._seen is not None and all(
            previous["revision"] == states[name]["revision"]
            and set(previous["files"]) <= set(states[name]["files"])
            for name, previous in self._seen.items()
        )

    def _remember(self, states: dict[str, dict[str, Any]]) -> None:
        if states != self._seen:
            self._record.add(APPEND, lambda commit_dir: None, tables=states, label=None)
            self._seen = states

    @staticmethod
    def _has_start(edition_number: int, state: dict[str, Any]) -> bool:
        """Return whether the table has an initial snapshot in this edition.

        Stored tables are streamed from a snapshot. Editions after the first always have one, even if it is empty,
        so that the first micro-batch runs.
        """
        return edition_number > 1 or state["revision"] is not None
