"""Cluster free-text descriptions into service categories without a predefined vocabulary or number of categories.

A description usually starts with an *activity* ("design", "proofreading"). Activities that co-occur with the same
words ("logo", "poster") form one category. All activities and their words are included, with no frequency cutoff.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
)

from tallybook.functions.money import total
from tallybook.functions.text import digest
from tallybook.operators.graph import find_roots
from tallybook.operators.ordered import with_running_totals
from tallybook.operators.relational import fan_out_join, lookup_join, filter_not_null
from tallybook.session import staged

MIN_SIMILARITY = 0.5
UNCLASSIFIED = "(other)"

# Maximum number of activities and keywords listed per category in the report. Does not affect the clustering.
MAX_LISTED_TERMS = 5

# Tolerance on similarity bounds, so that rounding errors cannot prune a pair exactly at the threshold.
_EPSILON = 1e-6


def build_service_categories(invoices: DataFrame) -> DataFrame:
    """Return the row count, revenue, top activities and top keywords for each service category.

    Every invoice row belongs to exactly one category.
    """
    words = regexp_extract_all(
        lower(coalesce("description", lit(""))), lit(r"\p{L}[\p{L}\p{M}-]{2,}"), 0
    )
    descriptions = staged(
        invoices.groupBy(array_distinct(words).alias("words")).agg(
            count("*").alias("rows"), total("amount").alias("revenue")
        )
    )
    vocabulary = staged(
        descriptions.select("rows", posexplode("words").alias("place", "word"))
        .groupBy("word")
        .agg(
            F.sum("rows").alias("word_rows"),
            F.sum(when(col("place") == 0, col("rows"))).alias("openings"),
        )
    )
    classified = staged(_with_activity(descriptions, vocabulary))
    activity_totals = staged(
        classified.groupBy("activity").agg(
            F.sum("rows").alias("invoice_rows"), total("revenue").alias("revenue")
        )
    )
    vectors = staged(_build_activity_vectors(classified, activity_totals, vocabulary))

    roots = find_roots(staged(_find_parent_activities(vectors))).select(
        col("node").alias("activity"), "root"
    )
    members = activity_totals.join(roots, "activity", "left").withColumn(
        "category", coalesce("root", "activity")
    )
    keywords = _list_top_values(
        vectors.withColumnRenamed("activity", "category"), "word", "weight", "keywords"
    )
    return (
        members.groupBy("category")
        .agg(
            count("activity").alias("activity_count"),
            F.sum("invoice_rows").alias("invoice_rows"),
            total("revenue").alias("revenue"),
        )
        .join(
            _list_top_values(members, "activity", "invoice_rows", "activities"),
            "category",
            "left",
        )
        .join(keywords, "category", "left")
        .fillna({"category": UNCLASSIFIED})
        .select(
            "category",
            "activities",
            "keywords",
            "activity_count",
            "invoice_rows",
            "revenue",
        )
    )


def _with_activity(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `activity`: the word in each description that is most likely to start a description, or null if none."""
    keyed = descriptions.withColumn("wording", digest(array_join("words", " ")))
    tokens = keyed.select("wording", explode("words").alias("word"))
    negative_start_rate = -col("openings") / (col("word_rows") + 1)
    activities = (
        lookup_join(tokens, filter_not_null(vocabulary, "openings"), "word", "inner")
        .groupBy("wording")
        .agg(min_by("word", struct(negative_start_rate, "word")).alias("activity"))
    )
    return keyed.join(activities, "wording", "left").drop("wording")


def _build_activity_vectors(
    classified: DataFrame, activity_totals: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build an L2-normalised weight vector per activity from the words that co-occur with it more than by chance.

    Boilerplate such as "as agreed" is equally common across activities, so it gets almost no weight.
    """
    total_rows = activity_totals.agg(F.sum("invoice_rows")).first()[0] or 0
    cooccurrences = (
        classified.select("activity", "rows", explode("words").alias("word"))
        .filter(col("word") != col("activity"))
        .groupBy("activity", "word")
        .agg(F.sum("rows").alias("rows"))
    )
    term_frequency = col("rows") / col("invoice_rows")
    weight = term_frequency * log(term_frequency * total_rows / col("word_rows"))
    weighted = (
        lookup_join(
            lookup_join(cooccurrences, activity_totals, "activity"), vocabulary, "word"
        )
        .select("activity", "invoice_rows", "word", weight.alias("weight"))
        .filter(col("weight") > 0)
    )
    norms = weighted.groupBy("activity").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    return (
        lookup_join(weighted, norms, "activity")
        .withColumn("weight", col("weight") / col("length"))
        .drop("length")
    )


def _find_parent_activities(vectors: DataFrame) -> DataFrame:
    """Link each activity (`node`) to the most similar of the more frequent activities (`parent`).

    The cosine similarity must be at least `MIN_SIMILARITY`. The result matches an all-pairs comparison. When row
    counts tie, the activity that sorts first by name is treated as more frequent.
    """
    weights = vectors.select("activity", "word", "weight")
    candidates = filter_not_null(
        fan_out_join(
            weights, staged(_generate_candidate_pairs(vectors)), "activity", "word"
        ),
        "parent",
    )
    return (
        lookup_join(
            candidates,
            weights.toDF("parent", "word", "their_weight"),
            ["parent", "word"],
            "inner",
        )
        .groupBy(col("activity").alias("node"), "parent")
        .agg(F.round(F.sum(col("weight") * col("their_weight")), 9).alias("similarity"))
        .filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("node")
        .agg(max_by("parent", struct("similarity", "parent")).alias("parent"))
    )


def _generate_candidate_pairs(vectors: DataFrame) -> DataFrame:
    """Pair each `activity` with more frequent `parent` candidates using prefix filtering, with no false negatives.

    All vectors order their words by descending document frequency, and a word's `reach` is the L2 norm of the prefix
    up to and including it. The cosine similarity of two vectors is at most the product of their prefix norms at the
    last shared word (Cauchy-Schwarz). Words with a small prefix norm, which are the frequent ones, can therefore be
    excluded from the join.
    """
    threshold = MIN_SIMILARITY - _EPSILON
    word_rarities = vectors.groupBy("word").agg((-count("*")).alias("rarity"))
    ranked = staged(lookup_join(vectors, word_rarities, "word"))
    prefixes = staged(
        with_running_totals(
            ranked, ["rarity", "word"], ["activity"], squares=col("weight") ** 2
        )
        .select("word", "activity", "invoice_rows", sqrt("squares").alias("reach"))
        .filter(col("reach") >= threshold)
    )
    return (
        fan_out_join(
            prefixes,
            prefixes.toDF("word", "parent", "their_rows", "their_reach"),
            "word",
            "activity",
        )
        .filter(
            "their_rows > invoice_rows OR (their_rows = invoice_rows AND parent < activity)"
        )
        .filter(col("reach") * col("their_reach") >= threshold)
        .select("activity", "parent")
        .distinct()
    )


def _list_top_values(
    df: DataFrame, value_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Return the top `MAX_LISTED_TERMS` values per `category` by `score_col`, comma-separated in `output_col`."""
    ranked = df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("category").orderBy(desc(score_col), value_col)
        ),
    )
    sorted_values = sort_array(collect_list(struct("rank", value_col)))[value_col]
    return (
        ranked.filter(col("rank") <= MAX_LISTED_TERMS)
        .groupBy("category")
        .agg(array_join(sorted_values, ", ").alias(output_col))
    )
