"""Text similarity from `fingerprints`: compare each document with the next one and with an edited version of itself."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lead,
    length,
    lit,
    posexplode,
    sha2,
    shiftright,
)

from tallybook.llm import fingerprints
from tallybook.llm.columns import text_or_empty
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.ordered import with_previous
from tallybook.operators.relational import lookup_join, with_computed
from tallybook.session import staged

# Documents are paired within ranges of 2 ** ID_RANGE_BITS consecutive ids.
ID_RANGE_BITS = 6


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text` and `sketch`, the `next_text` by id, and their estimated similarity `near_next`.

    The last document wraps around to the first, so a single document is compared with itself. Texts are shuffled
    once, partitioned into small id ranges, with no global sort.

    Null texts are treated as empty, and long texts are sketched in full. A null `doc_id` sorts first, and rows with
    the same `doc_id`, including duplicates, are ordered by text. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    sketch = col("sketch")
    range_window = Window.partitionBy("stretch").orderBy("is_guest", "doc_id", "text")
    return (
        with_computed(
            _assign_id_ranges(docs).repartition("stretch"),
            sketch=fingerprints.sketch(col("text")),
        )
        .withColumns(
            {
                "next_text": lead("text").over(range_window),
                "next_sketch": lead(sketch).over(range_window),
            }
        )
        .filter(~col("is_guest"))
        .withColumn(
            "near_next", fingerprints.estimate_jaccard(sketch, col("next_sketch"))
        )
        .select("doc_id", "text", "sketch", "next_text", "near_next")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Compare each text with its edited version, without a shuffle.

    Expects the output of `compare_with_next` with an added `edited` column. Returns both fingerprints as hex, the
    original text's length, a digest of the edited text, their estimated similarity `near_edited`, the fraction of the
    original that is `contained_in_edited`, and the original's `distinct_shingles`.

    A null `edited` is treated as empty. Rows are processed independently, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    sketch = col("sketch")
    edited_sketch = col("edited_sketch")
    versions = docs.select(
        "doc_id",
        "text",
        "sketch",
        "near_next",
        coalesce("edited", lit("")).alias("edited"),
    )
    return with_computed(
        versions, edited_sketch=fingerprints.sketch(col("edited"))
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch_to_hex(sketch).alias("fingerprint"),
        fingerprints.sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
        fingerprints.estimate_jaccard(sketch, edited_sketch).alias("near_edited"),
        "near_next",
        fingerprints.estimate_containment(sketch, edited_sketch).alias(
            "contained_in_edited"
        ),
        fingerprints.estimate_distinct_count(sketch).alias("distinct_shingles"),
    )


def _assign_id_ranges(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges, replicating each range's first document to the previous range as `is_guest`."""
    id_range = coalesce(
        shiftright(col("doc_id").cast("long"), ID_RANGE_BITS), lit(-(1 << 62))
    )
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), id_range.alias("stretch")
    )
    first_ids = staged(texts.groupBy("stretch").agg(F.min("doc_id").alias("doc_id")))
    last_range = first_ids.agg(F.max("stretch")).first()[0]
    previous_ranges = with_previous(first_ids, ["stretch"]).select(
        "doc_id", coalesce("previous.stretch", lit(last_range)).alias("host")
    )
    exploded_ranges = posexplode(array_compact(array("stretch", "host"))).alias(
        "seat", "stretch"
    )
    assignments = lookup_join(
        texts, broadcast_if_small(previous_ranges), "doc_id"
    ).select("doc_id", "text", exploded_ranges)
    return assignments.withColumn("is_guest", col("seat") == 1).drop("seat")
