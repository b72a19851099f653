"""Approximate nearest neighbour search by cosine similarity, merging the results of one HNSW graph per shard.

Vectors are hash-partitioned into shards by ID, so clusters and heavily duplicated vectors do not cause skew. During
a search, each task loads a bounded set of shards and then streams all queries through them. The index is therefore
shuffled only once, regardless of the number of queries.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    concat_ranges,
)
from tallybook.llm.hnsw import NO_NODE, PROBED_NEIGHBOURS, Graph
from tallybook.llm.tables import broadcast_if_small
from tallybook.session import staged

# Approximate per-shard limits on vectors and on total values (vectors * dimensions). Larger shards only help with
# clustered vectors: otherwise, the required beam width grows in proportion to the shard size.
SHARD_VECTORS = 1 << 13
SHARD_VALUES = 1 << 23

HOST_BYTES = 192 << 20

_INDEX_SCHEMA = (
    "dimensions int, shard long, degree long, beam long, bytes long, "
    "vectors binary, neighbours binary, vec_ids binary, id_bounds binary"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESCORE_BATCH_VALUES = 1 << 21

SearchResults = tuple[np.ndarray, ...]


class _Shard(NamedTuple):
    vectors: np.ndarray
    norms: np.ndarray
    graph: Graph
    beam: int
    vec_ids: np.ndarray
    id_bounds: np.ndarray


def build_index(
    embeddings: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    degree: int = 16,
    beam: int = 64,
    recall: float = 0.95,
) -> DataFrame:
    """Build an index with one row per shard of up to roughly `shard_vectors` vectors, storable as a regular table.

    Each row holds flat arrays: the distinct `vectors`, the graph's `neighbours`, and each vector's `vec_ids`, with
    offsets in `id_bounds`. Duplicate vectors share one node so they cannot displace other edges. Each shard is
    calibrated against brute-force search and stores the `beam` width needed to reach `recall`. Every valid row of
    `embeddings` is indexed; see `search_index` for which rows are excluded.
    """
    if degree < 2 or beam < degree:
        raise ValueError(
            "A graph needs a degree of at least 2, and a beam at least as wide."
        )

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        vec_ids = rows["vec_id"].to_numpy()
        vectors, nodes = np.unique(_to_scaled_matrix(rows), axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[permutation]
        nodes = np.argsort(permutation)[nodes.reshape(-1)]
        node_id_pairs = np.unique(np.column_stack([nodes, vec_ids]), axis=0)
        graph = Graph.build(_l2_normalize(vectors), degree, beam)
        arrays = {
            "vectors": vectors,
            "neighbours": graph.neighbours,
            "vec_ids": node_id_pairs[:, 1],
            "id_bounds": lengths_to_offsets(np.bincount(node_id_pairs[:, 0])),
        }
        metadata = {
            "dimensions": pa.array(key[:1]),
            "shard": pa.array(key[1:]),
            "degree": [degree],
            "beam": [graph.beam_for(recall, beam)],
            "bytes": [sum(values.nbytes for values in arrays.values())],
        }
        return pa.table(
            metadata | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    valid_rows = _filter_valid_embeddings(embeddings)
    shard_size = least(lit(shard_vectors), ceil(SHARD_VALUES / col("dimensions")))
    shard_counts = broadcast_if_small(
        valid_rows.groupBy("dimensions").agg(
            ceil(count("*") / shard_size).alias("shards")
        )
    )
    sharded = valid_rows.join(shard_counts, "dimensions").withColumn(
        "shard", pmod(xxhash64("vec_id"), col("shards"))
    )
    return staged(
        sharded.groupBy("dimensions", "shard").applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 0,
    host_bytes: int = HOST_BYTES,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries and embeddings have the columns `vec_id` and `embedding`. The score is the exact cosine similarity in
    double precision, ties are broken by ascending `vec_id`, and a query's own ID is excluded. A `beam` wider than the
    shards' calibrated width improves recall. Each task loads about `host_bytes` of shards and receives the queries once.

    Rows with a null ID are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate IDs are deduplicated, keeping the highest score.
    Other columns are ignored, and the result is empty if `queries` or `index` is empty.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: list[_Shard] = []
        for (_, is_query), group in groupby(_split_batches_by_key(batches), _batch_key):
            if is_query:
                yield from (
                    pa.record_batch(list(results), _SEARCH_RESULT_SCHEMA)
                    for results in _search_all(shards, group, k, beam)
                )
            else:
                shards = [
                    _deserialize_shard(row)
                    for batch in group
                    for row in batch.to_pylist()
                ]

    spark = index.sparkSession
    target_tasks = greatest(
        ceil(F.sum("bytes") / host_bytes), lit(spark.sparkContext.defaultParallelism)
    )
    task_counts = broadcast_if_small(
        index.groupBy("dimensions").agg(
            least(target_tasks, count("*")).cast("int").alias("hosts")
        )
    )
    assigned_shards = index.join(task_counts, "dimensions").withColumn(
        "host", (col("shard") % col("hosts")).cast("int")
    )
    partition_ids = explode(sequence(lit(0), col("hosts") - 1))
    replicated_queries = (
        _filter_valid_embeddings(queries)
        .join(task_counts, "dimensions")
        .withColumn("host", partition_ids)
    )
    limit_arrow_batch_size(spark)
    candidates = (
        assigned_shards.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(task_counts.agg(F.max("hosts")).first()[0] or 1, "host")
        .sortWithinPartitions("dimensions", asc_nulls_first("vec_id"))
        .mapInArrow(search_partition, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )

    # Each task emits only its local top k per query, regardless of how many shards it holds.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return rows.where(isnotnull("vec_id") & is_finite & is_nonzero).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that all rows in each output batch share the same `_batch_key`."""
    for batch in filter(len, batches):
        key_changes = np.diff(batch["dimensions"]) | np.diff(
            np.asarray(batch["vec_id"].is_valid(), int)
        )
        for start, end in pairwise([0, *(np.flatnonzero(key_changes) + 1), len(batch)]):
            yield batch.slice(start, end - start)


def _batch_key(rows: pa.RecordBatch) -> tuple[int, bool]:
    """Return the vector dimension and whether the batch holds queries rather than shards."""
    return rows["dimensions"][0].as_py(), rows["vec_id"][0].is_valid


def _deserialize_shard(row: dict) -> _Shard:
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dimensions"])
    graph = Graph(
        _l2_normalize(vectors),
        np.frombuffer(row["neighbours"], np.int32),
        row["degree"],
    )
    vec_ids, id_offsets = (
        np.frombuffer(row[name], np.int64) for name in ("vec_ids", "id_bounds")
    )
    return _Shard(
        vectors,
        np.linalg.norm(vectors, axis=1),
        graph,
        row["beam"],
        vec_ids,
        id_offsets,
    )


def _search_all(
    shards: list[_Shard], batches: Iterable[pa.RecordBatch], k: int, beam: int
) -> Iterator[SearchResults]:
    """Yield the top `k` results per query across all shards. Queries must be sorted by ID.

    A batch's last ID may continue in the next batch, so its results are buffered and merged with that batch's.
    """
    pending: list[SearchResults] = []
    for batch in batches:
        results = _merged(
            [*pending, *(_search_shard(shard, batch, k, beam) for shard in shards)], k
        )
        is_last_query = results[0] == batch["vec_id"][-1].as_py()
        yield tuple(column[~is_last_query] for column in results)
        pending = [tuple(column[is_last_query] for column in results)]
    yield from pending


def _search_shard(
    shard: _Shard, batch: pa.RecordBatch, k: int, beam: int
) -> SearchResults:
    """Search the graph in single precision, then rerank all candidates by exact cosine similarity."""
    vectors, norms, graph, shard_beam, vec_ids, id_offsets = shard
    beam = max(beam, shard_beam * max(k, PROBED_NEIGHBOURS) // PROBED_NEIGHBOURS, k + 1)
    results = []
    chunk_size = max(1, _RESCORE_BATCH_VALUES // (beam * max(vectors.shape[1], 64)))
    for start in range(0, batch.num_rows, chunk_size):
        chunk = batch.slice(start, chunk_size)
        queries = _to_scaled_matrix(pa.table(chunk))
        candidates = graph.search(_l2_normalize(queries), beam)
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        nodes = candidates[candidates != NO_NODE]
        scores = (queries[query_idx] * vectors[nodes]).sum(axis=1) / (
            np.linalg.norm(queries, axis=1)[query_idx] * norms[nodes]
        )
        # A node's IDs are sorted and share one score, so the first k + 1 suffice even if one is the query's own ID.
        id_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        query_ids = np.repeat(chunk["vec_id"].to_numpy()[query_idx], id_counts)
        results.append(
            _select_top_k(
                query_ids,
                vec_ids[concat_ranges(id_offsets[nodes], id_counts)],
                np.repeat(scores, id_counts),
                k,
            )
        )
    return _merged(results, k)


def _merged(partial_results: Iterable[SearchResults], k: int) -> SearchResults:
    return _select_top_k(*map(np.concatenate, zip(*partial_results)), k)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> SearchResults:
    """Return the `k` highest-scoring distinct IDs per query, excluding self-matches."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    is_first = np.append(
        True, (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    )[: len(order)]
    order = order[is_first & (query_ids != vec_ids)[order]]
    order = order[np.lexsort((vec_ids[order], -scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], vec_ids[order], scores[order]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow when values are squared.
    """
    values = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
