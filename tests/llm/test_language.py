"""Test language identification: training on a bounded sample and predicting on held-out texts."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallybook.llm import jobs
from tallybook.llm.language import (
    ORDER,
    LanguageModel,
    fit_language_model,
    identify_languages,
    normalized_ngram_features,
)
from tallybook.llm.sampling import balanced_sample
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(6)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 20)
    ]
    return [
        *rows,
        rows[0],
        (300, None, "dd"),
        (301, "123", "dd"),
        (302, "text", None),
        (None, "text", "dd"),
    ]


@pytest.fixture(scope="module")
def model(spark, examples) -> LanguageModel:
    return fit_language_model(
        with_clashing_columns(documents(spark, examples)), landmarks=64
    )


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"  {text}    "
        return {
            padded[i : i + size]
            for size in range(1, ORDER + 1)
            for i in range(len(padded) - size + 1)
        }

    texts = ["banana bandana", "ananas", "дорани"]
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / (len(extract_ngrams(a)) * len(extract_ngrams(b))) ** 0.5
            for b in texts
        ]
        for a in texts
    ]
    features = normalized_ngram_features([texts[0].upper(), *texts[1:]])
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-6)


def test_fit_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    rng = random.Random(20)
    # Texts this short are identical to their excerpts, so each counts twice in training.
    train_texts, test_texts = (
        [generate_text(rng, 6, lang)[:24] for lang in [*SYLLABLES] * count]
        for count in (8, 3)
    )
    targets = np.tile(np.eye(3), (8, 1))
    features = normalized_ngram_features(train_texts)
    coefficients = np.linalg.solve(
        features @ features.T + 0.1 / 2 * np.eye(len(train_texts)), targets
    )
    fitted, expected = (
        np.clip(normalized_ngram_features(texts) @ features.T @ coefficients, 0, 1)
        for texts in (train_texts, test_texts)
    )
    lower_quartiles = np.array(
        [np.quantile(fitted[language::3, language], 0.25) for language in range(3)]
    )

    model = fit_language_model(
        documents(spark, zip(range(24), train_texts, [*SYLLABLES] * 8)), ridge=0.1
    )
    labels, scores = model.predict(test_texts)
    assert model.outputs(test_texts)[0] == pytest.approx(expected, abs=1e-3)
    assert labels == [list(SYLLABLES)[index] for index in expected.argmax(axis=1)]
    assert scores == pytest.approx(
        np.minimum(expected.max(axis=1) / lower_quartiles[expected.argmax(axis=1)], 1),
        abs=1e-3,
    )


def test_exact_tie_resolves_to_first_language(model):
    tied_model = LanguageModel(
        ("first", "second"), model.weights[:, [0, 0]], np.ones(2)
    )
    assert tied_model.predict(["kalomi napu"])[0] == ["first"]


def test_classifies_unseen_texts_of_any_length(model):
    rng = random.Random(7)
    cases = [
        (lang, generate_text(rng, num_words, lang))
        for lang in SYLLABLES
        for num_words in (3, 30, 30_000)
    ]
    labels, scores = model.predict([text for _, text in cases])
    assert model.languages == ("aa", "bb", "cc")
    assert labels == [lang for lang, _ in cases] and scores.min() > 0.5


def test_mixed_text_is_classified_by_dominant_language_not_prefix(model):
    rng = random.Random(8)
    labels, scores = model.predict(
        [f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 9000, 'cc')}"]
    )
    assert labels == ["cc"] and scores[0] == pytest.approx(0.75, abs=0.1)


def test_preserves_edge_case_rows_and_input_columns(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, "kalomi napu"),
        (3, "kalomi napu"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = identify_languages(docs, model)
    assert set(result.columns) == {*docs.columns, "lang_pred"}
    actual = collect_multiset(result.select("doc_id", "lang_pred", col("score") > 0))
    assert actual == {
        (None, "und", False): 1,
        (1, "und", False): 1,
        (2, "und", False): 1,
        (3, "aa", True): 2,
    }


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert empty_model.predict(["kalomi"])[0] == ["und"]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_fit_is_independent_of_partitioning(spark, examples, model, nothing_is_small):
    refitted_model = fit_language_model(
        documents(spark, examples[::-1], partitions=7), landmarks=64
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_sample_is_balanced_and_respects_row_and_byte_limits(spark, examples):
    docs = documents(spark, [*examples[:240], (999, "long " * 10_000, "ee")])
    sample = balanced_sample(
        docs, docs.withColumnRenamed("lang", "label"), max_rows=45, max_bytes=20_000
    ).to_pylist()
    counts = Counter(row["label"] for row in sample)
    assert (
        len(sample) == 44 and sum(len(row["text"].encode()) for row in sample) <= 20_000
    )
    assert counts.keys() == SYLLABLES.keys() and min(counts.values()) >= 8
    assert {row["label"]: row["label_rows"] for row in sample} == {
        "aa": 200,
        "bb": 20,
        "cc": 20,
    }


def test_held_out_accuracy_on_sample_corpus(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    result = jobs.predicted_languages(spark, get_sample_dir()).collect()
    assert len(result) == len(true_labels) and all(
        0 <= row.score <= 1 for row in result
    )
    assert (
        fmean(
            row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
        )
        >= 0.98
    )
