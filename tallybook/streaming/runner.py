"""Run streaming queries that write to tables with exactly-once semantics."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, first, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybook.session import configured
from tallybook.sources.books import Books
from tallybook.sources.tables import Outputs, Table
from tallybook.streaming.editions import Edition

# Without a watermark, state grows with the input, so keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_PENDING_WRITES = 50

# How often a long-running job checks whether the books were revised.
CHECK_SECONDS = 60


class Streams:
    """Manage one job's streaming queries, storing each checkpoint alongside its output table.

    By default, queries process the available data and terminate. With a trigger interval `every` (such as
    `"1 minute"`), they run until stopped. Exiting the `with` block awaits termination; if one fails, all are stopped.
    """

    def __init__(self, outputs: Outputs, every: str | None = None):
        self.outputs = Outputs(outputs.spark, outputs.folder, sole_writer=True)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._queries: list[StreamingQuery] = []
        self._sinks: list[tuple[StructType, Table, Callable[..., object]]] = []
        self._edition: Edition | None = None

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            active_queries, checked_at = (
                [] if exc_type else self._queries
            ), time.monotonic()
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                if self._edition and (
                    not active_queries or time.monotonic() - checked_at >= CHECK_SECONDS
                ):
                    self._edition.check()
                    checked_at = time.monotonic()
        finally:
            self.stop()
        for schema, table, write_batch in self._sinks:
            # A stream without input never runs a batch, but its output table should still be created.
            if not exc_type and not table.exists():
                write_batch(self.outputs.spark.createDataFrame([], schema), label=None)

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def follow(self, books: Books, job_name: str, *table_names: str) -> Edition:
        """Bind the job's streams to an edition of the given tables and return it for reading."""
        self._edition = Edition(
            books, table_names, self.outputs.path(f"editions/{job_name}")
        )
        return self._edition

    def start(
        self,
        stream_df: DataFrame,
        table: Table,
        write_batch: Callable[..., object],
        side_outputs: Sequence[Table] = (),
    ) -> None:
        """Call `write_batch(batch_df, label=...)` for each micro-batch; it must commit to `table` with that label.

        Spark may replay the last batch after a restart, and the label shows whether it was already committed. In
        editions after the first, batch 0 overwrites `table` and `side_outputs`, the other tables `write_batch` updates.
        """
        edition_suffix = (
            f"-edition-{self._edition.number}"
            if self._edition and self._edition.number > 1
            else ""
        )

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            label = f"stream{edition_suffix} batch {batch_id}"
            if table.last_label() == label:
                # A replayed batch must still be evaluated, or the stream's state would not advance.
                batch_df.write.format("noop").mode("append").save()
                return
            if edition_suffix and batch_id == 0:
                for stale_table in (table, *side_outputs):
                    stale_table.start_afresh()
            # Stateful streams disable adaptive query execution, but joins on the batch need it to handle skewed keys.
            with configured(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                if needs_compaction(table):
                    table.compact()
                write_batch(batch_df, label=label)

        self._sinks.append((stream_df.schema, table, write_batch))
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_idempotently)
            .trigger(**self._trigger)
        )
        spark = stream_df.sparkSession
        missing_settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with configured(spark, missing_settings):
            self._queries.append(
                writer.start(checkpointLocation=f"{table.path}/_stream{edition_suffix}")
            )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per `key_col` value, in the batch where it first appears. Duplicates must be identical.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if and only if the first and last batches containing it are the same.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(key_col)
        .agg(
            *(first(name).alias(name) for name in stream_df.columns if name != key_col),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*stream_df.columns)
    )


def needs_compaction(table: Table) -> bool:
    """Return whether the table has accumulated enough commits to slow down reads."""
    return table.write_count() > MAX_PENDING_WRITES


def add_to_totals(table: Table, increments_df: DataFrame, label: str) -> None:
    """Add the measures in `increments_df` to the stored totals for each key and upsert the result."""
    if table.exists():
        measure_types = {
            name: data_type
            for name, data_type in increments_df.dtypes
            if name not in table.key
        }
        stored_df = table.read().select(
            *table.key, struct(*measure_types).alias("stored")
        )
        sum_exprs = {
            name: (col(name) + coalesce(f"stored.{name}", lit(0))).cast(
                measure_types[name]
            )
            for name in measure_types
        }
        increments_df = (
            increments_df.join(stored_df, table.key, "left")
            .withColumns(sum_exprs)
            .drop("stored")
        )
    table.upsert(increments_df, label=label)
