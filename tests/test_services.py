"""Check service categories against a brute-force pairwise comparison of activities. All descriptions are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from tallybook.models.services import (
    MIN_SIMILARITY,
    _find_parent_activities,
    build_service_categories,
)
from tests.support import make_df, collect_tuples

Profiles = dict[str, dict[str, float]]


def l2_normalize(weights: dict[str, float]) -> dict[str, float]:
    return {
        word: weight / math.hypot(*weights.values()) for word, weight in weights.items()
    }


def brute_force_parents(
    profiles: Profiles, row_counts: dict[str, int]
) -> dict[str, str]:
    parents = {}
    for node, weights in profiles.items():
        candidates = [
            (
                round(
                    sum(
                        weight * other_weights.get(word, 0)
                        for word, weight in weights.items()
                    ),
                    9,
                ),
                other,
            )
            for other, other_weights in profiles.items()
            if (-row_counts[other], other) < (-row_counts[node], node)
        ]
        similarity, parent = max(candidates, default=(0, None))
        if similarity >= MIN_SIMILARITY:
            parents[node] = parent
    return parents


def find_parents_with_spark(
    spark, profiles: Profiles, row_counts: dict[str, int]
) -> dict[str, str]:
    rows = [
        (activity, row_counts[activity], *entry)
        for activity in profiles
        for entry in profiles[activity].items()
    ]
    profiles_df = spark.createDataFrame(
        rows, "activity string, invoice_rows long, word string, weight double"
    )
    return dict(collect_tuples(_find_parent_activities(profiles_df), "node", "parent"))


def test_skewed_description_does_not_split_similar_activities(spark):
    counts = Counter(
        {("návrh", "loga"): 100, ("návrh", "plakátu"): 20, ("návrh", "letáku"): 20}
    )
    counts.update(
        dict.fromkeys(product(("tisk", "úprava"), ("loga", "plakátu", "letáku")), 10)
    )
    counts.update(dict.fromkeys(product(("údržba", "vývoj"), ("webu", "e-shopu")), 25))
    assert counts.total() == 3 * counts["návrh", "loga"]

    row_counts, word_counts = (Counter(words) for words in zip(*counts.elements()))
    weights = defaultdict(dict)
    for (activity, word), count in counts.items():
        share = count / row_counts[activity]
        if (weight := share * math.log(share * counts.total() / word_counts[word])) > 0:
            weights[activity][word] = weight
    parents = brute_force_parents(
        {activity: l2_normalize(words) for activity, words in weights.items()},
        row_counts,
    )
    expected = Counter()
    for root, count in row_counts.items():
        while root in parents:
            root = parents[root]
        expected[root] += 10 * count

    invoices_df = make_df(
        spark,
        "invoices",
        ({"description": " ".join(words), "amount": 10} for words in counts.elements()),
    )
    categories = collect_tuples(
        build_service_categories(invoices_df), "category", "activities", "revenue"
    )
    assert {category: revenue for category, _, revenue in categories} == expected
    assert ("tisk", "tisk, úprava", 600) in categories


@pytest.mark.parametrize("vocabulary", [12, 200])
def test_parents_match_brute_force_for_frequent_and_rare_words(spark, vocabulary):
    rng = random.Random(vocabulary)
    words, frequencies = zip(
        *((f"word{rank}", 1 / rank) for rank in range(1, vocabulary + 1))
    )
    row_counts = {f"activity{i}": rng.randint(1, 20) for i in range(300)}
    profiles = {
        activity: l2_normalize(
            {
                word: rng.uniform(0.1, 1)
                for word in rng.choices(words, frequencies, k=rng.randint(1, 15))
            }
        )
        for activity in row_counts
    }
    assert find_parents_with_spark(spark, profiles, row_counts) == brute_force_parents(
        profiles, row_counts
    )


def test_similarity_threshold_is_inclusive_after_rounding(spark):
    similarities = {
        "exact": MIN_SIMILARITY,
        "rounded": MIN_SIMILARITY - 4e-10,
        "lower": MIN_SIMILARITY - 1e-8,
    }
    profiles = {
        name: {"logo": weight, f"{name}-only": math.sqrt(1 - weight**2)}
        for name, weight in similarities.items()
    }
    parents = find_parents_with_spark(
        spark,
        profiles | {"design": {"logo": 1.0}},
        dict.fromkeys(similarities, 1) | {"design": 2},
    )
    assert parents == {"exact": "design", "rounded": "design"}
