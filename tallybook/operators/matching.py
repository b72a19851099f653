"""Client entity resolution: match keys by edit distance, shared IDs or name similarity."""

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    overlay,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tallybook.functions.integers import bit_mask, integer_divide
from tallybook.functions.money import total
from tallybook.functions.text import LINE_BREAK_MARKER, digest
from tallybook.operators import graph, ledger
from tallybook.operators.relational import lookup_join, filter_not_null
from tallybook.session import checkpoint_to_shared_dir

# Names with more trigrams than this are indexed by single trigrams, as they would produce too many pairs.
LONG_NAME = 128

# Keys that share a name are salted into tiles of about this size, so a skewed name is spread across tasks.
KEYS_PER_TILE = 512


def suggest_client_keys(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return invoiced keys missing from the register, each with the nearest registered key within edit distance 1.

    A deletion index avoids pairwise comparison. Each registered key is indexed as is and with each character
    deleted; an unknown key probes only the entries that a key at distance 0 or 1 would produce.
    """
    registered = filter_not_null(clients, "client_key").select("client_key").distinct()
    invoiced = (
        filter_not_null(invoices, "client_key")
        .groupBy("client_key")
        .agg(F.count("*").alias("invoice_rows"))
    )
    keys = invoiced.join(
        registered.withColumn("registered", lit(True)), "client_key", "full"
    )
    keys = checkpoint_to_shared_dir(
        keys.withColumn("folded", _normalize_key(col("client_key")))
    )

    normalized, pos = col("folded"), col("at")
    deletion_variant = overlay(normalized, lit(""), pos, 1)
    in_bounds = pos.between(1, length(normalized))
    positions = keys.withColumn("at", explode(sequence(lit(0), length(normalized) + 1)))

    deletion_index = (
        positions.where(col("registered") & (pos <= length(normalized)))
        .groupBy(
            pos.alias("gap"),
            when(in_bounds, deletion_variant).otherwise(normalized).alias("rest"),
        )
        .agg(F.min("client_key").alias("suggested_key"))
    )

    def build_probe(
        condition: Column, deleted_pos: Column | int, variant: Column, distance: int
    ) -> Column:
        return when(
            condition,
            struct(
                lit(deleted_pos).alias("gap"),
                variant.alias("rest"),
                lit(distance).alias("edit_distance"),
            ),
        )

    exact = build_probe(pos == 0, 0, normalized, 0)
    substitution = build_probe(in_bounds, pos, deletion_variant, 1)
    insertion = build_probe(in_bounds, 0, deletion_variant, 1)
    deletion = build_probe(pos > 0, pos, normalized, 1)
    probes = positions.where(col("registered").isNull()).select(
        "client_key",
        "invoice_rows",
        inline(array_compact(array(exact, substitution, insertion, deletion))),
    )
    candidate = when(
        col("suggested_key").isNotNull(), struct("edit_distance", "suggested_key")
    )
    return (
        lookup_join(probes, deletion_index, ["gap", "rest"])
        .groupBy("client_key", "invoice_rows")
        .agg(F.min(candidate).alias("best"))
        .select(
            "client_key", "invoice_rows", "best.suggested_key", "best.edit_distance"
        )
    )


def _normalize_key(key: Column) -> Column:
    """Normalize the key to Unicode NFC, trim and lowercase it. Uses a UDF as Spark has no built-in normalization."""

    @pandas_udf("string")
    def normalize(keys: pd.Series) -> pd.Series:
        return keys.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize(key)


def client_entity_groups(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Map each registered key to a business entity, grouping keys that share a company or VAT ID."""
    register = filter_not_null(clients, "client_key")
    exploded_ids = posexplode(array("company_id", "vat_id")).alias("kind", "id")
    ids = register.select("client_key", exploded_ids).where(col("id") != "")
    # Linking each key to the minimum key with the same ID connects the group with one edge per key.
    min_keys = ids.groupBy("kind", "id").agg(F.min("client_key").alias("neighbour"))
    components = graph.connected_components(
        lookup_join(ids, min_keys, ["kind", "id"]).select(
            col("client_key").alias("node"), "neighbour"
        )
    )

    revenue = invoices.groupBy("client_key").agg(F.sum("amount").alias("revenue"))
    keys = (
        register.select("client_key")
        .distinct()
        .withColumn("entity_key", col("client_key"))
    )
    keys = checkpoint_to_shared_dir(
        graph.replace_with_root(
            keys.join(revenue, "client_key", "left"), "entity_key", components
        )
    )
    entities = keys.groupBy("entity_key").agg(
        F.count("*").alias("entity_size"), total("revenue").alias("entity_revenue")
    )
    return lookup_join(keys.drop("revenue"), entities, "entity_key")


def find_similar_client_names(clients: DataFrame, min_similarity: float) -> DataFrame:
    """Return all key pairs whose names have a trigram Jaccard similarity of at least `min_similarity` (exact join).

    Keys with the same trigram set share a `spelling` hash, which is matched once and expanded to keys at the end.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1; got {min_similarity}"
        )
    name = col("name")
    trigrams = transform(
        sequence(lit(1), length(name) - 2), lambda pos: substring(name, pos, 3)
    )
    keys = checkpoint_to_shared_dir(
        ledger.deduplicate_clients(
            filter_not_null(clients, "client_key"), "client_name"
        )
        .withColumn(
            "name", lower(trim(substring_index("client_name", LINE_BREAK_MARKER, 1)))
        )
        .where(length(name) >= 3)
        .select("client_key", sort_array(array_distinct(trigrams)).alias("trigrams"))
        .withColumn("spelling", digest(array_join("trigrams", "")))
    )
    spellings = checkpoint_to_shared_dir(
        _sort_trigrams_by_frequency(
            keys.groupBy("spelling", "trigrams").agg(F.count("*").alias("keys"))
        )
    )

    threshold = Fraction(min_similarity).limit_denominator()
    intersection_size = F.size(array_intersect("trigrams", "other_trigrams"))
    union_size = F.size("trigrams") + F.size("other_trigrams") - col("shared")
    other_spellings = spellings.select("spelling", "trigrams").toDF(
        "other", "other_trigrams"
    )
    similar_pairs = (
        lookup_join(
            lookup_join(
                _generate_candidate_pairs(spellings, threshold), spellings, "spelling"
            ),
            other_spellings,
            "other",
        )
        .withColumn("shared", intersection_size)
        .where(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "spelling",
            "keys",
            "other",
            (col("shared") / union_size).alias("similarity"),
        )
    )
    identical_pairs = spellings.where(col("keys") > 1).select(
        "spelling", "keys", "spelling", lit(1.0)
    )
    return _expand_to_key_pairs(
        checkpoint_to_shared_dir(similar_pairs.union(identical_pairs)),
        keys.select("spelling", "client_key"),
    )


def _sort_trigrams_by_frequency(spellings: DataFrame) -> DataFrame:
    """Sort each spelling's trigrams by ascending frequency across all spellings."""
    occurrences = spellings.select(
        "spelling", "keys", explode("trigrams").alias("trigram")
    )
    return (
        lookup_join(occurrences, occurrences.groupBy("trigram").count(), "trigram")
        .groupBy("spelling", "keys")
        .agg(
            sort_array(collect_list(struct("count", "trigram")))["trigram"].alias(
                "trigrams"
            )
        )
    )


def _generate_candidate_pairs(spellings: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate (`spelling`, `other`) pairs using prefix filtering.

    Similar sets differ in so few trigrams that their two rarest shared trigrams fall in a short prefix of both
    (Xiao et al. 2008; Wang et al. 2012). Frequent trigrams, such as those of legal forms, never reach the join.
    Each trigram also flips one bit of a 64-bit bitmap. The Hamming distance between bitmaps is a lower bound on
    the symmetric difference, which prunes nearly all remaining false positives in the join (Sandes et al. 2020).
    """
    size = F.size("trigrams")
    overlap_ratio = threshold / (1 + threshold)
    shorter = _generate_signatures(
        spellings, _ceil_fraction(size, 2 * overlap_ratio), pairs=size <= LONG_NAME
    )
    min_overlap = _ceil_fraction(size, threshold)
    longer = _generate_signatures(
        spellings, min_overlap, pairs=min_overlap <= LONG_NAME
    )

    required_overlap = _ceil_fraction(col("size") + col("other_size"), overlap_ratio)
    in_order = (col("size") < col("other_size")) | (
        (col("size") == col("other_size")) & (col("spelling") < col("other"))
    )
    hamming_distance = bit_count(col("bitmap").bitwiseXOR(col("other_bitmap")))
    return (
        shorter.join(
            longer.toDF(
                "signature", "other", "other_bitmap", "other_size", "other_reach"
            ),
            "signature",
        )
        .where(
            hamming_distance <= col("size") + col("other_size") - 2 * required_overlap
        )
        .where(in_order & (least("reach", "other_reach") >= required_overlap))
        .select("spelling", "other")
        .distinct()
    )


def _generate_signatures(
    spellings: DataFrame, min_overlap: Column, pairs: Column
) -> DataFrame:
    """Hash the trigram pairs or single trigrams in the prefix for `min_overlap`. `reach` is the overlap's upper bound."""
    size = F.size("trigrams")
    first = col("first")
    last = col("last")
    bitmap = aggregate(
        "trigrams",
        lit(0).cast("long"),
        lambda acc, trigram: acc.bitwiseXOR(bit_mask(F.hash(trigram))),
    )
    return (
        spellings.withColumn("bitmap", bitmap)
        .withColumn(
            "last", explode(sequence(lit(0), least(size - min_overlap + 1, size - 1)))
        )
        .withColumn("first", explode(sequence(when(pairs, 0).otherwise(last), last)))
        .where((first < last) | (size > LONG_NAME) | (min_overlap < 2))
        .select(
            xxhash64(get("trigrams", first), get("trigrams", last)).alias("signature"),
            "spelling",
            "bitmap",
            size.alias("size"),
            (size - last + (first < last).cast("int")).alias("reach"),
        )
    )


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Compute `ceil(count * ratio)` using integer arithmetic."""
    return integer_divide(
        count.cast("long") * ratio.numerator + ratio.denominator - 1, ratio.denominator
    ).cast("int")


def _expand_to_key_pairs(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Expand pairs of spellings to pairs of client keys."""
    num_tiles = ceil(col("keys") / KEYS_PER_TILE)
    matched = lookup_join(
        keys, pairs.select("spelling", "keys").distinct(), "spelling", "inner"
    )
    salted = matched.select(
        "spelling", "client_key", pmod(xxhash64("client_key"), num_tiles).alias("tile")
    )
    replicated = lookup_join(
        keys.toDF("other", "other_key"), pairs, "other", "inner"
    ).withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    return (
        salted.join(replicated, ["spelling", "tile"])
        .where(
            (col("spelling") != col("other")) | (col("client_key") < col("other_key"))
        )
        .select(
            least("client_key", "other_key").alias("key_a"),
            greatest("client_key", "other_key").alias("key_b"),
            "similarity",
        )
    )
