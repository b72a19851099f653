"""Test that the Jaccard join finds the same links and clusters as a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import jobs, minhash
from tallybook.llm.jaccard_join import jaccard_join, keep_cluster_representatives
from tests.llm.support import (
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}


def brute_force_jaccard_join(
    texts: dict[int, str | None], threshold: float = 0.8, shingle_size: int = 5
) -> Counter:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    link_counts, clusters = Counter(), {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            link_counts.update((a, b))
            if b not in clusters[a]:
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    return Counter(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts
    )


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)

    def replace_words(text: str, num_changes: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), num_changes):
            words[i] = generate_text(rng, 1, "bb")
        return " ".join(words)

    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    corpus = [
        *(replace_words(original, rng.randint(0, 4)) for _ in range(90)),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}"
            for _ in range(40)
        ),
        *(make_numbered_words(8 * step, 100) for step in range(25)),
        *(generate_text(rng, rng.randint(1, 80), "cc") for _ in range(40)),
        *(long_text, replace_words(long_text, 100), long_text[: len(long_text) // 2]),
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "A  B\nc d e f g h",
            "two words",
            "two words",
            None,
            "",
            " \n",
        ),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_clusters_chains_ties_and_long_texts_match_brute_force(spark, texts):
    result = jaccard_join(with_clashing_columns(documents(spark, texts.items())))
    assert collect_multiset(
        result, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(texts)


def test_finds_all_links_with_small_tiles_shuffle_joins_and_custom_parameters(
    spark, texts, nothing_is_small
):
    result = jaccard_join(
        documents(spark, texts.items()),
        threshold=0.6,
        shingle_words=3,
        block_shingles=20_000,
    )
    assert collect_multiset(
        result, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(texts, 0.6, 3)


def test_clustering_and_deduplication_handle_duplicate_and_null_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (None, "same"),
        (3, "left"),
        (5, "left"),
        (5, "right"),
        (4, "right"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clusters = jaccard_join(docs)
    expected = (
        [(1, 1, 2, 3)] * 2
        + [(2, 1, 2, 3), (None, None, 0, 1)]
        + [(doc_id, 3, 1, 2) for doc_id in (3, 4, 5, 5)]
    )
    assert collect_multiset(clusters) == Counter(expected)

    deduplicated = keep_cluster_representatives(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        [(1, "same"), (None, "same"), (3, "left")]
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_required_matches_per_round_is_where_posterior_crosses_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int, num_hashes: int) -> float:
        likelihood = grid**matches * (1 - grid) ** (num_hashes - matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    for round_number, min_matches in enumerate(minhash.required_matches(0.8, 1e-6), 1):
        num_hashes = round_number * minhash.HASHES_PER_ROUND
        assert (
            compute_posterior(min_matches - 1, num_hashes)
            < 1e-6
            <= compute_posterior(min_matches, num_hashes)
        )


@pytest.mark.parametrize(
    ("shift", "similarity", "survivors"), [(10, 0.8, 2000), (45, 1 / 3, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, similarity, survivors
):
    texts = [
        make_numbered_words(start + offset, 94)
        for start in range(0, 400_000, 200)
        for offset in (0, shift)
    ]
    hashes, bounds = minhash.shingle_hashes(pa.array(texts), 5)
    signatures = minhash.compute_minhash_signatures(hashes, bounds)
    left = np.arange(0, len(texts), 2)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)

    assert set(minhash.jaccard(hashes, bounds, left, left + 1)) == {similarity}
    assert match_rates.mean() == pytest.approx(similarity, abs=0.005)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.NUM_HASHES, rel=0.15
    )
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, minhash.required_matches(0.8, 1e-6)
            )[0]
        )
        == survivors
    )


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_jaccard_join(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    )
    assert (
        collect_multiset(
            jobs.near_duplicate_classes(spark, get_sample_dir()),
            "doc_id",
            "class_id",
            "n_links",
        )
        == expected
    )
