"""Read the corpus tables and prepare the lookup tables that are joined to them."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
)

from tallybook.operators.ordered import with_running_totals
from tallybook.session import staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BROADCAST_BYTES = 48 << 20
_BYTES_PER_FIELD = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def broadcast_if_small(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Stage `df` and add a broadcast hint if its estimated size is at most `BROADCAST_BYTES`.

    Broadcasting a small lookup table avoids shuffling the texts. A large one falls back to a shuffle join with the
    same result. `variable_bytes` is the per-row size of any string and array columns.
    """
    staged_df = staged(df)
    row_bytes = lit(_BYTES_PER_FIELD * len(staged_df.columns))
    if variable_bytes is not None:
        row_bytes += coalesce(variable_bytes, lit(0))
    estimated_bytes = staged_df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(staged_df) if estimated_bytes <= BROADCAST_BYTES else staged_df


def with_storage_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and add `position` (zero-based global row index) and `part` (position of the file's first row).

    Spark numbers output files in partition order but reads them back largest first. This recovers the original
    order without shuffling the rows. Input that is not read directly from Parquet files is staged first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            *columns,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("position"),
        )
    except AnalysisException:
        return with_storage_position(staged(df.select(*columns)), *columns)
    file_stats = staged(
        indexed_df.groupBy("file").agg(
            count("*").alias("rows"), F.max("position").alias("last")
        )
    )
    if not file_stats.filter(col("rows") != col("last") + 1).isEmpty():
        return with_storage_position(staged(df.select(*columns)), *columns)

    # Sort by path length first, because part numbers outgrow their zero padding at 100,000 files.
    running_totals = with_running_totals(
        file_stats.withColumn("length", length("file")),
        ["length", "file"],
        end=col("rows"),
    )
    file_offsets = broadcast_if_small(
        running_totals.select("file", (col("end") - col("rows")).alias("part")),
        octet_length("file"),
    )
    return indexed_df.join(file_offsets, "file").select(
        *columns, (col("part") + col("position")).alias("position"), "part"
    )
