"""Similarity self-join of a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature for each text, and collapse exact duplicates into one representative.
2. Hash representatives that match on a signature band into the same LSH bucket.
3. Assign each one to a size-bounded block of its largest bucket. Two blocks that share a bucket form a tile, so a
   large cluster of near-duplicates is spread over many tasks and each candidate pair belongs to exactly one tile.
4. Within a tile, compare signatures a few hashes at a time, and prune a pair once the posterior probability that it
   reaches the threshold falls below the tolerance (Satuluri and Parthasarathy's BayesLSH-Lite).
5. Fetch only the texts that still have a candidate pair, and verify those pairs exactly within their tile.

Pairs are never materialized as rows: a tile emits one link count and one spanning forest edge per text.

Counting all links requires every tile, which is quadratic in a cluster's blocks. Clustering alone needs fewer tiles.
The first pass compares each block only with itself and a few guests: texts sampled from its bucket and replicated to
all of that bucket's blocks, which connects mutual near-duplicates into one cluster. The second pass compares the texts
still outside a bucket's dominant cluster with all other texts in that bucket.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tallybook.llm import minhash
from tallybook.llm.batches import map_text_batches
from tallybook.llm.columns import ROW_KEY, row_key, text_or_empty
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.graph import connected_components, replace_with_root
from tallybook.operators.relational import fan_out_join, get_first_per_key, lookup_join
from tallybook.session import staged

# Target shingles per block. Each text adds a fixed overhead, which also bounds the number of texts per block.
BLOCK_SHINGLES = 1 << 20
_SHINGLES_PER_TEXT = 1 << 11

# Texts replicated to each block of a bucket: up to this many whose primary bucket it is, and as many other members.
GUESTS = 4

_TILE = ["low_block", "high_block"]


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `n_links` and `n_copies` for each input row.

    Two rows are linked if their sets of lowercased word shingles have a Jaccard similarity greater than or equal to
    `threshold`. `n_links` counts a row's links, `n_copies` counts the rows with the same words (including itself),
    and `class_id` is the lowest `doc_id` in its connected component. There are no false positives. The false negative
    rate is a few per million at the threshold, and far lower above it. Results are never truncated: `block_shingles`
    only controls task size. With `count_links=False`, `n_links` is omitted and the same clusters are computed in time
    linear in the size of a group of mutual near-duplicates. Texts that are similar to such a group but fall below
    the threshold must still be compared with all of its members.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are duplicates of each other.
    Long texts are not truncated. Repeated rows count as duplicates, and rows with the same `doc_id` share a cluster.
    Rows with a null `doc_id` are excluded from matching and have no cluster or links. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
        )
    texts = docs.select(*row_key(), text_or_empty().alias("text")).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    signed = staged(_compute_signatures(texts, shingle_words))
    representatives = staged(
        signed.filter(isnotnull("doc_id"))
        .groupBy("content")
        .agg(
            F.min(struct(*ROW_KEY, "shingles", "signature")).alias("first"),
            count("*").alias("n_copies"),
        )
        .select("content", "first.*", "n_copies")
    )
    placed = _assign_blocks(
        _assign_primary_buckets(representatives, minhash.band_width(threshold)),
        block_shingles,
    )
    required_matches = minhash.required_matches(threshold, tolerance)

    def find_links(seats: DataFrame) -> DataFrame:
        candidates = staged(_prune_tiles(seats, representatives, required_matches))
        return staged(_verify_tiles(candidates, texts, threshold, shingle_words))

    if count_links:
        return _build_clusters(
            signed,
            representatives,
            find_links(_assign_to_tiles(placed, _get_block_pairs(placed, "buckets"))),
        )
    verified_links = find_links(_seat_with_guests(placed))
    unresolved = _get_unresolved_texts(placed, verified_links)
    if not unresolved.isEmpty():
        placed = _assign_blocks(unresolved, block_shingles)
        verified_links = verified_links.union(
            find_links(
                _assign_to_tiles(
                    placed,
                    _symmetrize_pairs(_get_block_pairs(placed, "foreign_buckets")),
                )
            )
        )
    return _build_clusters(signed, representatives, verified_links).drop("n_links")


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per `jaccard_join` cluster, preserving all columns.

    If the representative `doc_id` has several rows, one with the lowest text is kept. All rows with a null `doc_id`
    are kept.
    """
    duplicate_ids = broadcast_if_small(
        clusters.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(
            (F.min("class_id") < col("doc_id")).alias("loses"),
            (count("*") > 1).alias("repeats"),
        )
        .filter(col("loses") | col("repeats"))
        .drop("repeats")
    )
    rows = docs.select("doc_id", "text", struct("*").alias("doc"))
    deduplicated_representatives = (
        rows.join(
            broadcast_if_small(duplicate_ids.filter(~col("loses"))),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(min_by("doc", text_or_empty()).alias("doc"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("doc.*")
        .union(deduplicated_representatives.select("doc.*"))
    )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's `shingles` count, MinHash `signature`, and a `content` hash shared by exact duplicates."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = minhash.shingle_hashes(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "content": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "shingles": np.diff(offsets),
                    "signature": [
                        row.tobytes()
                        for row in minhash.compute_minhash_signatures(hashes, offsets)
                    ],
                }
            )

    return map_text_batches(
        texts,
        hash_batches,
        "doc_id long, text_id long, content binary, shingles long, signature binary",
    )


def _assign_primary_buckets(representatives: DataFrame, band_width: int) -> DataFrame:
    """Return the texts that share LSH `buckets`, with the largest as the primary bucket (`home`, of size `crowd`).

    Texts with the same `known` cluster are never compared. Each text starts as a singleton cluster.
    """
    band_bytes = band_width * minhash.SIGNATURE_DTYPE.itemsize
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.NUM_HASHES // band_width)
    )
    load = (col("shingles") + _SHINGLES_PER_TEXT).alias("load")
    bucket_members = representatives.select(
        *ROW_KEY, load, explode(array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = broadcast_if_small(
        bucket_members.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return staged(
        bucket_members.join(bucket_sizes, "bucket")
        .groupBy(*ROW_KEY, "load")
        .agg(
            F.max(struct("crowd", "bucket")).alias("fullest"),
            collect_list("bucket").alias("buckets"),
        )
        .withColumns(
            {
                "home": col("fullest.bucket"),
                "crowd": col("fullest.crowd"),
                "known": xxhash64(*ROW_KEY),
            }
        )
        .drop("fullest")
    )


def _assign_blocks(bucketed_texts: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each text to a size-bounded `block` by salting its primary bucket (`home`)."""
    block_counts = bucketed_texts.groupBy("home").agg(
        ceil(F.sum("load") / block_shingles).alias("blocks")
    )
    salt = pmod(xxhash64(*ROW_KEY), coalesce("blocks", lit(1)))
    large_buckets = broadcast_if_small(block_counts.filter(col("blocks") > 1))
    return (
        bucketed_texts.join(large_buckets, "home", "left")
        .withColumn("block", xxhash64("home", salt))
        .drop("blocks")
    )


def _seat_with_guests(placed: DataFrame) -> DataFrame:
    """Build one tile per block, containing the block's texts and the guests sampled from its primary bucket.

    Guests with the same primary bucket connect that bucket's blocks. The other guests are taken from the largest
    primary buckets, and connect this bucket to those.
    """
    text_metadata = struct("crowd", "home", *ROW_KEY, "known", "block")
    bucket_samples = (
        placed.withColumn("bucket", explode("buckets"))
        .groupBy(
            "bucket", col("home") == col("bucket"), pmod(F.hash(*ROW_KEY), lit(GUESTS))
        )
        .agg(F.max(text_metadata).alias("guest"))
        .select(col("bucket").alias("home"), "guest")
    )
    replicas = (
        placed.select("home", "block")
        .distinct()
        .join(bucket_samples, "home")
        .filter("guest.block != block")
    )
    assignments = placed.select(text_metadata.alias("guest"), "block").union(
        replicas.select("guest", "block")
    )
    tile_columns = (col("block").alias(name) for name in _TILE)
    return assignments.select(
        *(f"guest.{name}" for name in (*ROW_KEY, "known")),
        *tile_columns,
        lit(True).alias("is_low"),
    )


def _get_unresolved_texts(placed: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return the texts in `buckets` that span multiple `known` clusters and multiple blocks, each with a new `home`.

    Any pair that could still merge two clusters includes a text outside its bucket's dominant cluster, and that text
    lists the bucket in `foreign_buckets`. Such texts share one `home` per dominant cluster, so they fill few blocks.
    """
    components = connected_components(_get_forest_edges(verified_links))
    clustered = staged(
        replace_with_root(
            placed.withColumn("known", col("doc_id")), "known", components
        )
    )
    bucket_members = clustered.select(
        *ROW_KEY, "load", "known", "block", explode("buckets").alias("bucket")
    )
    bucket_cluster_stats = bucket_members.groupBy("bucket", "known").agg(
        count("*").alias("share"),
        F.min("block").alias("low_block"),
        F.max("block").alias("high_block"),
    )
    is_unresolved = (count("*") > 1) & (F.min("low_block") != F.max("high_block"))
    unresolved_buckets = (
        lookup_join(
            bucket_cluster_stats,
            clustered.groupBy("known").agg(count("*").alias("class_size")),
            "known",
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("share", "class_size", "known")).alias("main"),
            is_unresolved.alias("is_open"),
        )
        .filter("is_open")
    )
    is_outside_dominant = col("known") != col("main.known")
    return staged(
        lookup_join(bucket_members, unresolved_buckets, "bucket", "inner")
        .groupBy(*ROW_KEY, "load", "known")
        .agg(
            xxhash64(F.max("main")["known"], F.max(is_outside_dominant)).alias("home"),
            collect_list("bucket").alias("buckets"),
            collect_list(when(is_outside_dominant, col("bucket"))).alias(
                "foreign_buckets"
            ),
        )
    )


def _get_block_pairs(placed: DataFrame, buckets_column: str) -> DataFrame:
    """Pair each `block` with every `other` block, itself included, that contains a `bucket` from its `buckets_column`.

    A large bucket expands a few rows into many block pairs, so its cross product is spread across tasks.
    """
    left_blocks = placed.select(
        "block", explode(buckets_column).alias("bucket")
    ).distinct()
    right_blocks = placed.select(
        col("block").alias("other"), explode("buckets").alias("bucket")
    ).distinct()
    return (
        fan_out_join(left_blocks, right_blocks, "bucket", "block")
        .filter(isnotnull("other"))
        .select("block", "other", "bucket")
    )


def _symmetrize_pairs(block_pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("other").alias("block"), col("block").alias("other"))
    return block_pairs.select(
        inline(array(struct("block", "other"), reversed_pair)), "bucket"
    )


def _assign_to_tiles(placed: DataFrame, block_pairs: DataFrame) -> DataFrame:
    """Return one row per text and tile it is compared in; `is_low` indicates which of the two blocks it belongs to.

    Blocks are paired before texts are joined, so a text is replicated once per paired block, not once per bucket.
    """
    tiles = block_pairs.groupBy("block", "other").agg(
        collect_set("bucket").alias("in_common")
    )
    return (
        placed.join(tiles, "block")
        .filter(arrays_overlap("buckets", "in_common"))
        .select(
            *ROW_KEY,
            "known",
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
            (col("block") <= col("other")).alias("is_low"),
        )
    )


def _prune_tiles(
    seats: DataFrame, representatives: DataFrame, required: list[int]
) -> DataFrame:
    """Prune each tile's candidate pairs and return the texts that still have one.

    `partners` is a bitmap over the tile's remaining texts, in row key order.
    """
    passthrough_columns = [*_TILE, *ROW_KEY, "n_copies"]

    def prune(tile: pa.Table) -> pa.Table:
        tile = _sort_by_row_key(tile)
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), minhash.SIGNATURE_DTYPE
        ).reshape(len(tile), -1)
        is_low = tile["is_low"].to_numpy()
        cluster_ids = tile["known"].to_numpy()
        is_same_block = tile["low_block"][0] == tile["high_block"][0]
        left, right = np.nonzero(
            np.triu((is_low[:, None] != is_low) | is_same_block, 1)
            & (cluster_ids[:, None] != cluster_ids)
        )
        left, right = minhash.prune_candidate_pairs(signatures, left, right, required)

        candidate_mask = np.zeros((len(tile), len(tile)), bool)
        candidate_mask[left, right] = True
        row_indices = np.flatnonzero(
            candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
        )
        bitmaps = [
            row.tobytes()
            for row in np.packbits(candidate_mask[row_indices][:, row_indices], axis=1)
        ]
        return (
            tile.select(passthrough_columns)
            .take(row_indices)
            .append_column("partners", pa.array(bitmaps, pa.binary()))
        )

    tiles = seats.join(
        representatives.select(*ROW_KEY, "n_copies", "signature"), ROW_KEY
    ).groupBy(*_TILE)
    return tiles.applyInArrow(
        prune,
        ", ".join(
            [*(f"{name} long" for name in passthrough_columns), "partners binary"]
        ),
    )


def _verify_tiles(
    candidates: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, returning one row per linked text and tile.

    `links` counts the rows the text links to in that tile, and `root` is the lowest id in its component there.
    """

    def verify(tile: pa.Table) -> pa.Table:
        tile = _sort_by_row_key(tile)
        bitmaps = np.frombuffer(
            b"".join(tile["partners"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
        shingles = minhash.shingle_hashes(tile["text"].combine_chunks(), shingle_words)
        is_link = minhash.jaccard(*shingles, left, right) >= threshold
        src = np.append(left[is_link], right[is_link])
        dst = np.append(right[is_link], left[is_link])

        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, tile["n_copies"].to_numpy()[dst])
        roots = tile["doc_id"].take(_label_connected_components(len(tile), src, dst))
        return pa.table(
            {
                **{name: tile[name] for name in ROW_KEY},
                "links": link_counts,
                "root": roots,
            }
        ).filter(link_counts > 0)

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(*ROW_KEY).distinct()), ROW_KEY, "left_semi"
    ).dropDuplicates(ROW_KEY)
    tiles = candidate_texts.join(candidates, ROW_KEY).groupBy(*_TILE)
    return tiles.applyInArrow(
        verify, "doc_id long, text_id long, links long, root long"
    )


def _build_clusters(
    signed: DataFrame, representatives: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Merge the per-tile spanning forests into clusters and propagate each representative's results to its duplicates."""
    link_counts = verified_links.groupBy(*ROW_KEY).agg(F.sum("links").alias("links"))
    content_stats = representatives.join(link_counts, ROW_KEY, "left").select(
        "content",
        col("doc_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        "n_copies",
    )
    content_hash = when(isnotnull("doc_id"), col("content")).alias("content")
    rows = staged(
        lookup_join(
            signed.select("doc_id", content_hash), content_stats, "content"
        ).drop("content")
    )

    min_cluster_ids = get_first_per_key(
        rows, "doc_id", ["class_id"], ["class_id"]
    ).withColumnRenamed("class_id", "neighbour")
    same_id_edges = lookup_join(rows, min_cluster_ids, "doc_id").select(
        col("class_id").alias("node"), "neighbour"
    )
    clusters = replace_with_root(
        rows,
        "class_id",
        connected_components(_get_forest_edges(verified_links).union(same_id_edges)),
    )
    return clusters.fillna({"n_links": 0, "n_copies": 1}).select(
        "doc_id", "class_id", "n_links", "n_copies"
    )


def _get_forest_edges(verified_links: DataFrame) -> DataFrame:
    return verified_links.select(
        col("doc_id").alias("node"), col("root").alias("neighbour")
    )


def _sort_by_row_key(tile: pa.Table) -> pa.Table:
    return tile.sort_by([(name, "ascending") for name in ROW_KEY])


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its connected component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
