"""Check that indexed searches return the same results as brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallybook.operators import matching, receivables
from tests.support import make_df, collect_tuples

SIGNED_NUMBERS = st.from_regex("-?[012]{1,6}", fullmatch=True).map(int)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SIGNED_NUMBERS, min_size=20, unique=True),
    st.lists(st.text("012-٢ x", max_size=40), min_size=3),
)
def test_invoice_number_search_matches_substring_search(spark, numbers, texts):
    invoices_df = make_df(
        spark, "invoices", [{"invoice_no": number} for number in numbers]
    )
    lines_df = make_df(spark, "statement_lines", [{"line": text} for text in texts])

    unmatched_df = receivables.exclude_numbers(
        invoices_df, receivables.find_mentioned_numbers(lines_df, invoices_df)
    )

    expected = [
        (number,)
        for number in sorted(numbers)
        if not any(str(number) in text for text in texts)
    ]
    assert sorted(collect_tuples(unmatched_df, "invoice_no")) == expected


def test_finds_invoice_number_at_end_of_long_digit_sequence(spark):
    invoices_df = make_df(spark, "invoices", [{"invoice_no": 2400000007}])
    lines_df = make_df(
        spark, "statement_lines", [{"line": "9" * 1_000_000 + "2400000007"}]
    )
    assert collect_tuples(
        receivables.find_payment_evidence(invoices_df, lines_df), "verdict"
    ) == [("doubtful",)]


def test_payment_evidence_is_exact_and_partitions_scale_with_mentions(
    spark, monkeypatch
):
    monkeypatch.setattr(receivables, "EVIDENCE_ROWS_PER_TASK", 400)
    numbers = [*range(5000, 8000), 9001, 9002]
    invoices_df = make_df(
        spark, "invoices", [{"invoice_no": number} for number in (*numbers, 5000, None)]
    )
    texts = (f"VS:{number} 3{number} 39001" for number in range(5000, 8000))
    rows = [
        {"file_name": "a", "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]

    evidence_df = receivables.find_payment_evidence(
        invoices_df, make_df(spark, "statement_lines", rows)
    )
    actual = collect_tuples(evidence_df.withColumn("task", spark_partition_id()))

    expected_paid = [
        (number, 1, 1, "a", number - 4999, "found") for number in range(5000, 8000)
    ]
    expected_unconfirmed = [
        (9001, 3000, 0, "a", 1, "doubtful"),
        (9002, 0, 0, None, None, "none"),
    ]
    assert sorted(row[:-1] for row in actual) == expected_paid + expected_unconfirmed
    assert max(Counter(row[-1] for row in actual).values()) <= 200


def make_mutated_names(rng: random.Random) -> list[str]:
    """Generate groups of near-duplicate names, with lengths on both sides of the threshold for using single trigrams."""
    names = []
    for length in (4, 6, 7, 9, 14, 25, 40, 120, 130, 140, 160, 400):
        name = "".join(rng.choices("abcčdefghijklmnoprřstuvzž😀", k=length))
        for _ in range(12):
            start = rng.randrange(length)
            insertion = "".join(rng.choices("xy", k=rng.randrange(3)))
            edited = (
                name[:start]
                + insertion
                + name[start + rng.randrange(1 + length // 6) :]
            )
            names.append(
                rng.choice(
                    [edited, name + insertion, name[rng.randrange(1 + length // 4) :]]
                )
            )
    return names


@pytest.mark.parametrize("threshold", [0.8, 0.5, 0.25])
def test_similar_names_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(matching, "KEYS_PER_TILE", 4)
    names = (
        make_mutated_names(random.Random(7))
        + ["stejné jméno"] * 30
        + ["stejné jméno."] * 9
    )
    trigrams = {
        f"k{i:03}": {name[n : n + 3] for n in range(len(name) - 2)}
        for i, name in enumerate(names)
    }
    clients_df = make_df(
        spark,
        "client_register",
        [{"client_key": k, "client_name": n} for k, n in zip(trigrams, names)],
    )

    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(trigrams.items(), 2)
        if x and y
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]

    assert (
        sorted(
            collect_tuples(matching.find_similar_client_names(clients_df, threshold))
        )
        == expected
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_key_suggestions_match_brute_force_edit_distance(spark):
    rng = random.Random(11)
    keys = sorted(
        {"".join(rng.choices("aBž😀", k=rng.randrange(6))) for _ in range(300)}
    )
    registered_keys = rng.sample(keys, 25)
    expected = []
    for key in (key for key in keys if key not in registered_keys):
        distance, nearest = min(
            (edit_distance(key, candidate), candidate) for candidate in registered_keys
        )
        expected.append(
            (key, 1, nearest, distance) if distance <= 1 else (key, 1, None, None)
        )

    suggestions_df = matching.suggest_client_keys(
        make_df(spark, "invoices", [{"client_key": key} for key in keys]),
        make_df(
            spark, "client_register", [{"client_key": key} for key in registered_keys]
        ),
    )

    assert sorted(collect_tuples(suggestions_df)) == expected
