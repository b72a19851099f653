"""Turn raw documents into packed training sequences: `python corpus_pipeline.py <input_dir> <output_dir>`.

Each stage consumes the full output of the previous one. Every result is written to Parquet before the next stage
reads it, so losing an executor recomputes at most part of one stage. All stages except the last return only the
`documents` columns. Empty input produces empty output. See each stage's underlying operator for how it handles
nulls, long texts, ties and duplicate rows.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, desc, length

from tallybook.llm import settings
from tallybook.llm.jaccard_join import jaccard_join, keep_cluster_representatives
from tallybook.llm.language import (
    fit_language_model,
    identify_languages,
    count_dropped_by_language,
)
from tallybook.llm.lines import dedup_lines
from tallybook.llm.mixing import build_fair_queue, build_document_mix
from tallybook.llm.packing import pack_documents
from tallybook.llm.tables import DOCUMENT_COLUMNS, read_table
from tallybook.session import build_session, new_scratch_path

log = logging.getLogger(__name__)

MAX_REPORTED_LANGUAGES = 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in the input.

    A missing `lang` is filled with the prediction. If no row is labelled, all texts containing a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    identified_df = identify_languages(docs, model).filter(
        col("score") >= settings.MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more documents and recompute `n_chars`. Rows are kept even if left empty."""
    return _recompute_char_counts(dedup_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return keep_cluster_representatives(
        docs.select(*DOCUMENT_COLUMNS), jaccard_join(docs, count_links=False)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights. Each row appears zero to two times; empty texts are dropped.

    Each source's last document is truncated to meet its target, and `n_chars` is recomputed. Rows are in mix order.
    """
    queue = build_fair_queue(
        docs, settings.WEIGHT_CYCLE, settings.BUDGET_SHARE, settings.MAX_EPOCHS
    )
    return _recompute_char_counts(
        build_document_mix(docs.select(*DOCUMENT_COLUMNS), queue)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack its chunks into sequences. Null text is treated as empty.

    `sequence_id` follows the stored row order, so any contiguous range of sequences preserves the mix proportions.
    """
    return pack_documents(docs, keep_order=True).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is written under its name in `output_dir`, which must not contain a previous run and defaults
    to a new directory under `spark.checkpoint.dir`. Logs the languages with the most drops in the first stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        input_df = docs
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
        if stage is keep_known_languages:
            _log_dropped_by_language(count_dropped_by_language(input_df, docs))
    return docs


def _log_dropped_by_language(counts_df: DataFrame) -> None:
    for lang, total, dropped in counts_df.orderBy(desc("dropped"), "lang").take(
        MAX_REPORTED_LANGUAGES
    ):
        log.warning(
            "Language ID dropped %d of the %d documents labelled %s",
            dropped,
            total,
            lang,
        )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a text corpus."
    )
    parser.add_argument("input_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
