"""Draw a size-limited, class-balanced sample of labelled texts for training a classifier."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallybook.llm.columns import text_or_empty
from tallybook.llm.tables import broadcast_if_small
from tallybook.session import staged

_SAMPLING_HASH_RANGE = 1 << 53


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> pa.Table:
    """Sample up to `max_rows` untruncated texts totalling at most `max_bytes`, as `text`, `label` and `label_rows`.

    `labels` has the columns `doc_id` and `label`; rows with a null in either are dropped. The sample has roughly the
    same number of texts per label, or all texts for a rare label, and `label_rows` is the label's row count before
    sampling. The selection and its order depend only on the IDs and the seed. Rows that share a `doc_id` are
    deduplicated, keeping the one that sorts first.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").agg(count("*").alias("label_rows"))
    # Scale a uniform hash by the label's row count, so about n rows per label have a sampling key below n.
    sampling_key = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
        * col("label_rows")
    )
    sampled_labels = (
        labels.join(
            broadcast_if_small(label_counts, octet_length(col("label").cast("string"))),
            "label",
        )
        .withColumn("lot", sampling_key)
        .filter(col("lot") < 2 * max_rows)
        .orderBy("lot", "doc_id", "label")
        .limit(max_rows)
    )
    examples = staged(
        docs.join(broadcast(sampled_labels.select("doc_id")), "doc_id", "left_semi")
        .select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct("lot", "label", "label_rows", "text")).alias("example"))
        .select("doc_id", "example.*")
    )

    excluded_ids, remaining_bytes = [], max_bytes
    for _, doc_id, text_bytes in sorted(
        examples.select("lot", "doc_id", octet_length("text")).collect()
    ):
        if text_bytes > remaining_bytes:
            excluded_ids.append(doc_id)
        else:
            remaining_bytes -= text_bytes
    sample = examples.filter(~col("doc_id").isin(excluded_ids)).toArrow()
    return sample.sort_by([("lot", "ascending"), ("doc_id", "ascending")]).select(
        ["text", "label", "label_rows"]
    )
