"""Helpers for building small test corpora. All generated texts and languages are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ta", "wa", "hi"],
    "bb": ["str", "ung", "ich", "ßen", "öl", "keit", "zw", "ber"],
    "cc": ["до", "ра", "ни", "ке", "жу", "ст", "вы", "ло"],
}

# Column names used internally by the operators.
CLASHING_NAMES = (
    *(
        "doc",
        "text_id",
        "key",
        "line",
        "position",
        "dropped",
        "size",
        "lot",
        "epoch",
        "finish",
        "label",
        "score",
    ),
    *(
        "verdict",
        "content",
        "class_id",
        "loses",
        "spans",
        "sketch",
        "start",
        "ids",
        "shard",
        "payload",
        "a.b",
    ),
)

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        os.path.join(get_sample_dir(scale), f"{table}.parquet")
    ).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
