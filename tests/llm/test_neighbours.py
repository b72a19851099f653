"""Test that HNSW search has high recall against brute-force search and returns exact scores."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import jobs
from tallybook.llm.hnsw import NO_NODE, Graph
from tallybook.llm.neighbours import build_index, search_index
from tallybook.session import configured
from tests.llm.support import get_sample_dir, read_sample_rows, with_clashing_columns
from tests.support import collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_recall(
    results: list, vectors: np.ndarray, query_ids: range, min_recall: float
) -> None:
    """Check the ranks, cosine scores and recall@5 of search results. Row i of `vectors` must have ID i."""
    neighbours = defaultdict(list)
    unit_vectors = l2_normalize(vectors)
    for query_id, rank, vec_id, score in sorted(results):
        assert rank == len(neighbours[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
        neighbours[query_id].append((-score, vec_id))
    assert neighbours.keys() == set(query_ids) and all(
        len(top_k) == 5 and top_k == sorted(top_k) for top_k in neighbours.values()
    )

    ground_truth = {
        query_id: np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
        for query_id in query_ids
    }
    hits = sum(
        vec_id in ground_truth[query_id]
        for query_id, top_k in neighbours.items()
        for _, vec_id in top_k
    )
    assert hits >= min_recall * 5 * len(query_ids)


def test_graph_on_tight_clusters_has_valid_layers_and_high_recall():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = l2_normalize(
        centres[rng.integers(30, size=3100)] + rng.normal(0, 0.02, (3100, 16))
    )
    indexed, queries = np.split(vectors.astype(np.float32), [3000])
    graph = Graph.build(indexed, degree=8, beam=32)

    assert [layer.shape for layer in graph.layers] == [
        (3000, 16),
        (375, 8),
        (46, 8),
        (5, 8),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE]
            assert (
                0 < len(neighbours) == len(set(neighbours))
                and node not in neighbours
                and neighbours.max() < len(layer)
            )
    ground_truth = np.argsort(-queries @ indexed.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, graph.search(queries, 24))
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("nodes", [1, 2, 5, 40])
def test_beam_wider_than_graph_returns_all_nodes_nearest_first(nodes):
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(nodes + 3, 6))).astype(
        np.float32
    )
    indexed, queries = np.split(vectors, [nodes])
    result = Graph.build(indexed, degree=4, beam=16).search(queries, 50)
    assert result[:, :nodes].tolist() == np.argsort(-queries @ indexed.T).tolist()
    assert (result[:, nodes:] == NO_NODE).all()


@pytest.mark.parametrize(("shard_vectors", "shards"), [(400, 4), (50, 30)])
def test_merges_results_across_shards_and_query_batches(
    spark, nothing_is_small, shard_vectors, shards
):
    vectors = np.random.default_rng(2).normal(size=(1500, 24))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(df, shard_vectors)
    indexed_ids = [
        vec_id
        for shard in index.collect()
        for vec_id in np.frombuffer(shard.vec_ids, np.int64)
    ]
    assert sorted(indexed_ids) == list(range(1500))
    assert index.count() == shards
    queries = df.filter("vec_id % 10 = 0")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "61"}):
        assert_recall(
            collect_tuples(search_index(index, queries.union(queries))),
            vectors,
            range(0, 1500, 10),
            0.97,
        )


def test_high_dimensional_unclustered_vectors_widen_beam_and_index_is_shuffled_once(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).normal(size=(8000, 256))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(8000), "embedding": list(vectors)})
    )
    index = build_index(df)
    df_class = type(df)
    shuffle_counts = []
    assert index.select("beam").first().beam > 128

    def repartition_spy(input_df, *args):
        shuffle_counts.append(
            collect_tuples(input_df.selectExpr("count(vectors)", "count(embedding)"))[0]
        )
        return original_repartition(input_df, *args)

    original_repartition = df_class.repartitionById
    monkeypatch.setattr(df_class, "repartitionById", repartition_spy)
    assert_recall(
        collect_tuples(search_index(index, df.filter("vec_id % 50 = 0"))),
        vectors,
        range(0, 8000, 50),
        0.95,
    )
    search_index(index, df)
    assert shuffle_counts == [(1, 160), (1, 8000)]


def test_ties_between_duplicate_vectors_resolve_to_smallest_ids(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = build_index(df, shard_vectors=300)
    result = search_index(index, df.filter("vec_id IN (3, 600)")).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in result.collect()] == [0, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (4, [1.0, 2.0, 3.0]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*valid, *invalid, (None, [1.0, 0.0])], EMBEDDINGS_SCHEMA)
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1),
    ]
    assert np.array(
        sorted(collect_tuples(search_index(build_index(df), df)))
    ) == pytest.approx(np.array(expected))


def test_empty_input_returns_no_neighbours(spark):
    df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(df), df).isEmpty()


def test_recall_on_sample_embeddings(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = jobs.nearest_neighbours(spark, get_sample_dir("sf0.1"))
    assert_recall(collect_tuples(result), vectors, range(0, len(rows), 50), 0.95)
