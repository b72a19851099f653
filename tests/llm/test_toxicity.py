"""Tests that the classifier detects toxic words and phrases anywhere in held-out texts. The insults are synthetic."""

import json
import random
import uuid
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallybook.llm import convnet, jobs
from tallybook.llm.language import fit_language_model
from tallybook.llm.toxicity import (
    DECISION_THRESHOLD,
    ToxicityModel,
    fit_threshold,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_tuples

INSULTS = {"aa": ["grubnik", "snarfle"], "cc": ["хрюмза", "бздык"]}
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_containing(rng: random.Random, phrase: str, language: str = "aa") -> str:
    prefix, suffix = (
        generate_text(rng, rng.randint(0, 40), language) for _ in range(2)
    )
    return f"{prefix} {phrase} {suffix}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(9)
    cases = [
        (doc_id, rng.choice(list(INSULTS)), int(doc_id % 5 == 0))
        for doc_id in range(600)
    ]
    rows = [
        (
            doc_id,
            make_text_containing(rng, toxic * rng.choice(INSULTS[lang]), lang),
            lang,
        )
        for doc_id, lang, toxic in cases
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], (600, None), (601, "unlabelled")])
    )
    labels = [
        *((doc_id, toxic) for doc_id, _, toxic in cases),
        (0, 1),
        (600, 0),
        (601, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        fit_language_model(docs),
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    batch = convnet.encode(pa.array(["one two three four", "two five", ""]))
    labels = np.array([1, 0, 0])
    initial = convnet.train(batch, labels, 0, rng)
    net = convnet.ConvNet(
        *(
            weights.astype(np.float64)
            for weights in (initial.embeddings, *initial.dense_weights)
        )
    )
    net.embeddings[batch.buckets[:-1]] = rng.normal(
        size=(*batch.buckets[:-1].shape, convnet.DIMENSIONS)
    )
    net.filter_bias += 0.05

    def estimate_grad(weights: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            weights[index] += step
            losses.append(np.logaddexp(0, (1 - 2 * labels) * net.logits(batch)).mean())
        return (losses[0] - losses[1]) / 2e-6

    dense_grads, rows, row_grads = net.gradients(batch, labels)
    for weights, grad in zip(net.dense_weights, dense_grads):
        last_idx = (-1,) * weights.ndim
        assert np.reshape(grad, weights.shape)[last_idx] == pytest.approx(
            estimate_grad(weights, last_idx), abs=1e-6
        )
    for row in set(rows):
        assert row_grads[rows == row, 3].sum() == pytest.approx(
            estimate_grad(net.embeddings, (row, 3)), abs=1e-6
        )


def test_logits_match_naive_loop_implementation(model):
    net = model.net
    encoded = convnet.encode(
        pa.array(["", "grubnik", make_text_containing(random.Random(21), "snarfle")])
    )
    for text, logit in zip(encoded.texts, net.logits(encoded)):
        vectors = [
            sum(net.embeddings[row] for row in encoded.buckets[word]) for word in text
        ]
        expected = net.output_bias + net.output[-1] * np.log1p(len(text) / 256)
        for filter_idx, width in enumerate(
            np.repeat(convnet.WIDTHS, convnet.FILTERS_PER_WIDTH)
        ):
            kernel, starts = net.filters[filter_idx].reshape(
                -1, convnet.DIMENSIONS
            ), range(len(text) - 2)
            responses = [
                sum(kernel[offset] @ vectors[start + offset] for offset in range(width))
                for start in starts
            ]
            for rank, peak in enumerate(
                sorted(responses, reverse=True)[: convnet.PEAKS]
            ):
                expected += net.output[rank * len(net.filters) + filter_idx] * max(
                    peak + net.filter_bias[filter_idx], 0
                )
        assert logit == pytest.approx(expected, abs=1e-4)


@pytest.fixture
def encoded_texts(monkeypatch, tmp_path):
    """Return a function listing the texts encoded by Spark tasks so far, as one set per stage in stage order."""
    original_encode = convnet.encode

    def spy_encode(texts):
        if task_context := TaskContext.get():
            (tmp_path / uuid.uuid4().hex).write_text(
                json.dumps([task_context.stageId(), texts.to_pylist()])
            )
        return original_encode(texts)

    def get_texts_by_stage() -> list[set[str]]:
        texts_by_stage = defaultdict(set)
        for stage, texts in (
            json.loads(file.read_text()) for file in tmp_path.iterdir()
        ):
            texts_by_stage[stage].update(texts)
        return [texts_by_stage[stage] for stage in sorted(texts_by_stage)]

    monkeypatch.setattr(convnet, "encode", spy_encode)
    return get_texts_by_stage


def test_fit_uses_every_labelled_text_in_large_dataset(spark, model, encoded_texts):
    texts = [
        f"kalomi napu{doc_id} {'grubnik' * (doc_id % 10 == 0)}"
        for doc_id in range(12_000)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int("grubnik" in text)) for doc_id, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    fitted_model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels, model.languages, steps=20
    )
    counted_texts, train_texts, calibration_texts = encoded_texts()
    assert (
        counted_texts == train_texts == set(texts) - calibration_texts
        and len(calibration_texts) == 2400
    )
    assert (
        fitted_model.scores(pa.array(["kalomi napu grubnik", "kalomi napu"]))
        >= DECISION_THRESHOLD
    ).tolist() == [True, False]


def test_one_epoch_visits_every_example(monkeypatch):
    labels = (np.arange(500) < 7).astype(int)
    seen = set()
    original_gradients = convnet.ConvNet.gradients

    def spy_gradients(net, batch, batch_labels):
        seen.update(map(id, batch.texts))
        return original_gradients(net, batch, batch_labels)

    monkeypatch.setattr(convnet.ConvNet, "gradients", spy_gradients)
    examples = convnet.encode(pa.array([f"napu{i}" for i in range(500)]))
    convnet.train(
        examples, labels, convnet.steps_per_epoch(labels), np.random.default_rng(0)
    )
    assert seen == set(map(id, examples.texts))


def test_learns_class_with_fewer_examples_than_shards_regardless_of_row_order(
    spark, model
):
    rng = random.Random(23)
    rows = [
        (doc_id, make_text_containing(rng, "grubnik" if doc_id < 3 else ""))
        for doc_id in range(100)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 3)) for doc_id in range(100)], LABELS_SCHEMA
    )
    texts = pa.array([text for _, text in rows])
    scores, reordered_scores = (
        fit_toxicity_model(
            docs, labels, model.languages, shard_examples=17, steps=60
        ).scores(texts)
        for docs in (documents(spark, rows), documents(spark, rows[::-1], partitions=7))
    )
    assert scores.tolist() == reordered_scores.tolist()
    assert (scores >= DECISION_THRESHOLD).tolist() == [True] * 3 + [False] * 97


@pytest.mark.parametrize(("clean", "spared"), [(3, 0), (30, 6)])
def test_calibration_excludes_training_rows_and_toxic_label_takes_precedence(
    spark, model, encoded_texts, clean, spared
):
    rng = random.Random(22)
    texts = [
        make_text_containing(rng, "grubnik" if doc_id < 3 else "")
        for doc_id in range(3 + clean)
    ]
    labels = spark.createDataFrame(
        [*((doc_id, 0) for doc_id in range(3 + clean)), (0, 1), (1, 1), (2, 1)],
        LABELS_SCHEMA,
    )
    fitted_model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels, model.languages, steps=100
    )
    counted_texts, train_texts, calibration_texts = (
        encoded_texts() if spared else [*encoded_texts(), set()]
    )
    assert counted_texts == train_texts and train_texts | calibration_texts == set(
        texts
    )
    assert not train_texts & calibration_texts and len(calibration_texts) == spared
    assert (fitted_model.scores(pa.array(texts)) >= DECISION_THRESHOLD).tolist() == [
        True
    ] * 3 + [False] * clean


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    rng = random.Random(10)
    labels = np.arange(1000) % 2
    texts = [
        make_text_containing(rng, "soggy turnip" if label else "turnip soggy")
        for label in labels
    ]
    net = convnet.train(
        convnet.encode(pa.array(texts[:800])),
        labels[:800],
        400,
        np.random.default_rng(0),
    )
    assert (
        (net.logits(convnet.encode(pa.array(texts[800:]))) > 0) == labels[800:]
    ).mean() >= 0.95


def test_distinguishes_single_from_repeated_word_occurrences():
    rng = random.Random(13)
    labels, texts = np.arange(1000) % 2, []
    for label in labels:
        insertions = rng.sample(["turnip", *(["turnip" if label else ""] * 3)], 4)
        texts.append(
            " ".join(
                f"{generate_text(rng, 10)} ka lo {insertion} mi na"
                for insertion in insertions
            )
        )
    net = convnet.train(
        convnet.encode(pa.array(texts[:800])),
        labels[:800],
        400,
        np.random.default_rng(0),
    )
    assert (
        (net.logits(convnet.encode(pa.array(texts[800:]))) > 0) == labels[800:]
    ).mean() >= 0.95


def test_k_max_pooling_is_independent_of_chunk_boundaries(model, monkeypatch):
    rng = random.Random(14)
    encoded = convnet.encode(
        pa.array(
            [
                f"grubnik {generate_text(rng, n_words)} snarfle"
                for n_words in range(90, 100)
            ]
        )
    )
    expected = model.net.logits(encoded)
    monkeypatch.setattr(convnet, "_POSITIONS_PER_PRODUCT", 7)
    assert model.net.logits(encoded) == pytest.approx(expected, abs=1e-4)


def test_detects_insult_anywhere_in_long_text(model):
    long_text = generate_text(random.Random(11), 60_000)
    texts = [
        long_text,
        f"{long_text} „Grubnik!“",
        f"SNARFLE,{long_text}",
        "дорани хрюмза",
        "дорани кежу",
    ]
    assert (model.scores(pa.array(texts)) >= DECISION_THRESHOLD).tolist() == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_score_depends_only_on_text_and_language_threshold(model):
    texts = ["kalomi napu", "дорани кежу"]
    scores = model.scores(pa.array(texts))
    assert [model.scores(pa.array([text]))[0] for text in texts] == scores.tolist()
    assert model.thresholds.keys() >= INSULTS.keys()

    strict_model = ToxicityModel(
        model.net,
        model.languages,
        {**model.thresholds, "cc": -50.0},
        model.common_threshold,
    )
    assert strict_model.scores(pa.array(texts)).tolist() == pytest.approx(
        [scores[0], 1]
    )


def test_calibration_recovers_shift_and_falls_back_to_prior_without_examples():
    rng = np.random.default_rng(1)
    logits = rng.normal(2, 3, 5000)
    toxic = rng.random(5000) < convnet.sigmoid(logits - 2)
    assert fit_threshold(
        logits, toxic, np.ones(5000), prior=0, pull=0.5
    ) == pytest.approx(2, abs=0.15)
    assert fit_threshold(
        logits, toxic, np.zeros(5000), prior=-1, pull=0.5
    ) == pytest.approx(-1)


def test_scoring_preserves_null_empty_and_duplicate_rows(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(None, None), (1, ""), (2, "grubnik"), (2, "grubnik")])
    )
    assert collect_multiset(score_toxicity(docs, model), "doc_id", "predicted") == {
        (None, 0): 1,
        (1, 0): 1,
        (2, 1): 2,
    }
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_class_is_missing(spark, model, labels):
    docs = documents(spark, [(1, "grubnik")])
    untrained_model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), model.languages
    )
    assert collect_tuples(score_toxicity(docs, untrained_model)) == [(1, 0.0, 0)]


def test_held_out_accuracy_on_sample_corpus(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    result = jobs.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert fmean(row.held_out for row in result) == pytest.approx(1 / 3, abs=0.02)
    assert confusion[1, 1] >= 0.85 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    mutations = {
        "documents": lambda row: {"lang": "xx", "source": None},
        "labels": lambda row: {"toxic": 1 - row["toxic"]},
    }
    for table, mutation in mutations.items():
        rows = read_sample_rows(table, "sf0.001")
        rows = [
            (
                row | mutation(row)
                if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
                else row
            )
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{table}.parquet")
    assert collect_multiset(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == collect_multiset(jobs.toxicity_scores(spark, get_sample_dir("sf0.001")))
