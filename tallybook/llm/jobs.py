"""Jobs that apply each corpus operator to a full table in an input directory, using the production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from tallybook.llm import settings, whitening
from tallybook.llm.bpe import decode_documents, encode_documents, load_vocabulary
from tallybook.llm.capture_index import merge_index
from tallybook.llm.columns import text_or_empty
from tallybook.llm.infilling import fill_in_middle, restore_text
from tallybook.llm.jaccard_join import jaccard_join
from tallybook.llm.language import fit_language_model, identify_languages
from tallybook.llm.lines import dedup_lines
from tallybook.llm.mixing import build_fair_queue, count_admitted_words
from tallybook.llm.neighbours import build_index, search_index
from tallybook.llm.packing import pack_documents
from tallybook.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tallybook.llm.tables import read_table
from tallybook.llm.toxicity import fit_toxicity_model, score_toxicity
from tallybook.llm.warc import read_captures, write_archives
from tallybook.operators.relational import with_computed
from tallybook.session import new_scratch_path


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    docs = read_table(spark, input_dir, "documents")
    return count_admitted_words(
        build_fair_queue(
            docs, settings.WEIGHT_CYCLE, settings.BUDGET_SHARE, settings.MAX_EPOCHS
        )
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, using models trained without the `held_out` documents."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = settings.held_out()
    model = fit_toxicity_model(
        docs, labels.filter(~held_out), fit_language_model(docs.filter(~held_out))
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the pattern-based matches."""
    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and its number of directly linked documents."""
    return jaccard_join(read_table(spark, input_dir, "documents"))


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the `held_out` documents."""
    docs = read_table(spark, input_dir, "documents")
    held_out = settings.held_out()
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(
    spark: SparkSession, input_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each one whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_every == 0)
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, by default to the shared scratch directory, and return the capture index read from the files."""
    archives = write_archives(
        read_table(spark, input_dir, "pages"),
        archive_dir or new_scratch_path(spark, "archives"),
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return merge_index(read_captures(archives)).select(
        *record_columns, "url_key", "timestamp"
    )


def line_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, with a digest of the deduplicated text."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def bpe_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    vocabulary = load_vocabulary(tokenizer_path)
    encoded = encode_documents(read_table(spark, input_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, num_components: int = settings.COMPONENTS
) -> DataFrame:
    """Return each embedding's whitened coordinate on each leading component, with fit diagnostics."""
    quantized = whitening.quantize_embedding(
        col("raw"), settings.GRID_STEPS, settings.GRID_OFFSET
    )
    raw_embeddings = read_table(spark, input_dir, "embeddings").select(
        "vec_id", col("embedding").alias("raw")
    )
    embeddings = with_computed(raw_embeddings, embedding=quantized).drop("raw")
    vectors = whitening.deduplicate_vectors(embeddings)
    model = whitening.fit_whitening(vectors, num_components)

    deviation = whitening.scaled_deviation(col("embedding"), model)
    rows = with_computed(whitening.whiten(embeddings, model), deviation=deviation)
    return rows.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def infilling_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split and format, with digests of the output and the restored text."""
    return fill_in_middle(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )
