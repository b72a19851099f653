"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in pseudorandom order, once per epoch. A copy's virtual finish time is its source's
cumulative word count, including that copy, divided by the source's target. Sorting all copies by finish time
interleaves the sources so that every prefix of the mix has the target proportions; the mix ends at the budget. The
copy that crosses its source's target is truncated, so every source finishes at time 1 regardless of document length.

Both running totals are range-partitioned, so neither a large source nor the full queue is processed by a single task.
Neither shuffles the document text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallybook.llm.columns import ROW_KEY, WHITE_SPACE, WORD, row_key, text_or_empty
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.ordered import with_row_number, with_running_totals
from tallybook.operators.relational import lookup_join, repeated
from tallybook.session import get_parallelism, staged

Weights = Mapping[str | None, float] | Sequence[float]

# Minimum and maximum words per partition when sorting the mix. Within these limits, partitions match the parallelism.
PART_WORDS = (1 << 16, 1 << 24)

_DOCUMENT_KEY = [*ROW_KEY, "source"]


def build_fair_queue(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and `epoch`, with that copy's `words`, `finish` time and `admitted` flag.

    The budget is `budget_share` times the total word count. `weights` is either a mapping from source to weight
    (default 0) or a sequence assigned round-robin to the sources in code point order. Each source's `target` is
    capped at `max_epochs` times its `source_size`, and any shortfall is redistributed to the others by weight. Each
    source contributes its target, rounded down to a whole word. Only its last copy may be truncated (`words` < `size`).

    A null source is treated as a separate source and comes last in round-robin order. Null or empty texts have `size`
    0 and are never admitted. A text longer than its source's target is truncated to the target. Ties in finish time
    are broken by a seeded hash, so results are deterministic. Duplicate rows are queued once per occurrence, and
    `doc_id` may be null. Other columns are ignored, and empty input produces an empty queue.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and at least one epoch."
        )

    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes = staged(
        docs.select(*row_key(), "source", size.alias("size")).withColumn(
            "lot", xxhash64(lit(seed), *_DOCUMENT_KEY)
        )
    )
    sources = staged(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = broadcast_if_small(
        _with_targets(_with_weights(sources, weights), budget, max_epochs),
        octet_length("source"),
    )

    size, quota = col("size"), floor("target")
    total_quota = targets.agg(F.sum(quota)).first()[0] or 0
    prior_words = col("epoch") * col("source_size") + col("queued") - size
    is_eligible = (size > 0) & (quota > 0)

    queued_docs = with_running_totals(
        doc_sizes, ["lot", "doc_id"], ["source"], queued=size, place=lit(1)
    )
    copies = staged(
        lookup_join(queued_docs, targets, "source")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "words",
            when(prior_words < quota, least(size, quota - prior_words)).otherwise(size),
        )
        .withColumn("finish", when(is_eligible, (prior_words + col("words")) / quota))
        .drop("queued")
    )
    queue = with_running_totals(
        copies, ["finish", "lot", "doc_id"], mix_words=when(is_eligible, col("words"))
    )
    return queue.withColumn(
        "admitted", is_eligible & (col("mix_words") <= total_quota)
    ).drop("lot")


def count_admitted_words(queue: DataFrame) -> DataFrame:
    """Aggregate `build_fair_queue` output per document, counting its admitted `copies` and words (`taken`)."""
    admitted_words = F.sum(when(col("admitted"), col("words")).otherwise(0))
    return (
        queue.groupBy("doc_id", "size", "source_size", "target", "source", "place")
        .agg(admitted_words.alias("taken"), count_if("admitted").alias("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def build_document_mix(docs: DataFrame, queue: DataFrame) -> DataFrame:
    """Return the rows of `docs` with all their columns, once per admitted copy, in queue order.

    A truncated copy keeps its `text` through the last admitted word. Partition IDs are derived from queue position,
    so no range sampling is needed and output files are numbered in mix order.

    Rows with the same `doc_id`, `source` and `text` are interchangeable; `doc_id` and `source` may be null.
    Null and empty texts are excluded, and empty input produces an empty result.
    """
    join_keys = {
        "doc_id": coalesce("doc_id", lit(0)),
        "row_hash": xxhash64(*_DOCUMENT_KEY),
    }
    word_limit = when(col("words") < col("size"), col("words")).alias("cut_to")
    copies = staged(
        queue.withColumns(join_keys).select(
            *join_keys, "epoch", "admitted", "mix_words", word_limit
        )
    )
    admitted = copies.filter("admitted").drop("epoch", "admitted")
    total_words = admitted.agg(F.max("mix_words")).first()[0] or 1
    max_partitions, min_partitions = (
        -(-total_words // partition_words) for partition_words in PART_WORDS
    )
    num_partitions = max(
        min(get_parallelism(docs.sparkSession), max_partitions), min_partitions
    )

    rows = (
        docs.select(struct("*").alias("doc"), *row_key(), "source")
        .withColumns(join_keys)
        .select(*join_keys, "doc")
    )
    duplicate_hashes = broadcast_if_small(
        repeated(copies.filter(col("epoch") == 0), "row_hash")
    )
    if not duplicate_hashes.isEmpty():
        deduplicated = rows.join(
            duplicate_hashes, "row_hash", "left_semi"
        ).dropDuplicates(list(join_keys))
        rows = rows.join(duplicate_hashes, "row_hash", "left_anti").unionByName(
            deduplicated
        )
    return (
        rows.join(admitted.hint("shuffle_hash"), list(join_keys))
        .select(
            "mix_words",
            col("doc")
            .withField("text", _truncate_to_words(col("doc.text"), col("cut_to")))
            .alias("doc"),
        )
        .repartitionById(
            num_partitions,
            ((col("mix_words") - 1) / total_words * num_partitions).cast("int"),
        )
        .sortWithinPartitions("mix_words")
        .select("doc.*")
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate `text` after `num_words` words, or return it unchanged if `num_words` is null."""
    pattern = concat(
        lit(rf"\A(?:[{WHITE_SPACE}]*+{WORD}+){{"), num_words.cast("string"), lit("}+")
    )
    return when(num_words.isNull(), text).otherwise(regexp_substr(text, pattern))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        weight = when(isnull("source"), weights.get(None)).otherwise(
            try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked = with_row_number(
        sources.withColumn("unnamed", isnull("source")), "rank", ["unnamed", "source"]
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return staged(ranked.select("source", "source_size", weight.alias("weight")))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling, in a single pass over any number of sources.

    Sources are exhausted in order of capacity per unit weight. For each source, assume all earlier ones are
    exhausted and divide the remaining budget by the remaining weight. None of these rates exceeds the true water
    level and one equals it, so the level is their maximum.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    weighted_sources = sources.filter(weight > 0).withColumn("depth", capacity / weight)
    total_weight = weighted_sources.agg(F.sum(weight)).first()[0] or 0.0
    running_totals = with_running_totals(
        weighted_sources, ["depth", "source"], dry_supply=capacity, dry_weight=weight
    )
    rate = try_divide(
        budget - (col("dry_supply") - capacity),
        total_weight - (col("dry_weight") - weight),
    )
    level = running_totals.agg(F.max(rate)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        least(capacity.cast("double"), weight * level).alias("target"),
    )
