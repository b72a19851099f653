"""Test that the Jaccard join with `count_links=False` matches brute-force clustering with far fewer comparisons."""

import random
from itertools import combinations

import pytest

from tallybook.llm import jaccard_join as join
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import collect_multiset

# About five texts per block.
SMALL_BLOCKS = 11_000


def changed(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def brute_force_classes(texts: list[str]) -> list[tuple[int, int]]:
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (left, left_set), (right, right_set) in combinations(enumerate(shingles), 2):
        if cluster_ids[left] != cluster_ids[right] and len(
            left_set & right_set
        ) >= 0.8 * len(left_set | right_set):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def test_clusters_with_chains_and_outliers_match_brute_force(spark, nothing_is_small):
    rng = random.Random(15)
    original = generate_text(rng, 200)
    texts = [
        changed(rng, original, num_changes)
        for num_changes in [1] * 60 + [4] * 25 + [6] * 25
    ]
    texts += [changed(rng, outlier, 2) for outlier in texts[-35:]]
    for _ in range(8):
        texts.append(changed(rng, texts[-1], 3))
    texts += [texts[0], "", ""]
    rng.shuffle(texts)

    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, original)])
    )
    result = join.jaccard_join(docs, block_shingles=SMALL_BLOCKS, count_links=False)

    assert result.columns == ["doc_id", "class_id", "n_copies"]
    expected = dict.fromkeys(brute_force_classes(texts), 1) | {
        (0, 0): 2,
        (None, None): 1,
    }
    assert collect_multiset(result, "doc_id", "class_id") == expected


@pytest.mark.parametrize(("changes", "fewest_homes"), [(1, 2), (4, 5)])
def test_tile_rows_scale_linearly_with_cluster_size(
    spark, monkeypatch, changes, fewest_homes
):
    rng = random.Random(16)
    original = generate_text(rng, 400)
    outliers = [(-i, changed(rng, original, 16)) for i in range(1, 6)]
    near_duplicates = [
        (doc_id, changed(rng, original, changes)) for doc_id in range(2000)
    ]
    row_counts = {}
    bucket_counts = {}
    original_prune = join._prune_tiles
    original_assign = join._seat_with_guests

    def prune_spy(tile_rows, *args):
        row_counts[size] = row_counts.get(size, 0) + tile_rows.count()
        return original_prune(tile_rows, *args)

    def assign_spy(bucketed_docs):
        bucket_counts[size] = (
            bucketed_docs.filter("doc_id >= 0").select("home").distinct().count()
        )
        return original_assign(bucketed_docs)

    monkeypatch.setattr(join, "_prune_tiles", prune_spy)
    monkeypatch.setattr(join, "_seat_with_guests", assign_spy)
    for size in (1000, 2000):
        docs = documents(spark, [*outliers, *near_duplicates[:size]])
        result = join.jaccard_join(
            docs, block_shingles=4 * SMALL_BLOCKS, count_links=False
        )
        assert collect_multiset(result, "class_id") == {(0,): size} | {
            (doc_id,): 1 for doc_id, _ in outliers
        }
        assert row_counts[size] <= 4 * size and bucket_counts[size] >= fewest_homes
    assert row_counts[2000] <= 2.2 * row_counts[1000]
