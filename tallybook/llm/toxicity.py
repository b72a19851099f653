"""Score texts for toxicity using a convolutional classifier with thresholds calibrated per language.

A `LanguageModel` detects the language from the text itself, so a score depends only on the text.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from tallybook.llm import convnet
from tallybook.llm.batches import limit_arrow_batch_size, map_text_batches
from tallybook.llm.columns import text_or_empty
from tallybook.llm.language import LanguageModel
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.ordered import with_row_number
from tallybook.session import staged

# The score assigned to a text whose logit equals its language's threshold.
DECISION_THRESHOLD = 0.7

# Every Nth example of each label is held out from training to calibrate the thresholds.
CALIBRATION_EVERY = 5

# L2 penalty that shrinks each language's threshold towards the common one, in log loss per squared logit.
_SHRINKAGE = 0.5

# Logits and weight deltas are quantized to integer multiples of these units before aggregation. Integer sums do not
# depend on the order in which tasks finish.
_LOGIT_UNIT = 2.0**-8
_WEIGHT_UNIT = 2.0**-16


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier and its logit thresholds. `net` is None if there was not enough training data."""

    net: convnet.ConvNet | None
    languages: LanguageModel
    thresholds: Mapping[str, float]
    common_threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.net is None:
            return np.zeros(len(texts))
        languages, _ = self.languages.predict(texts.to_pylist())
        thresholds = np.array(
            [
                self.thresholds.get(language, self.common_threshold)
                for language in languages
            ]
        )
        margins = self.net.logits(convnet.encode(texts)) - thresholds
        return convnet.sigmoid(
            margins + math.log(DECISION_THRESHOLD / (1 - DECISION_THRESHOLD))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    language_model: LanguageModel,
    shard_examples: int = 8192,
    shard_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the full `docs.text`. No text is collected to the driver.

    The network is initialized from word counts over all training examples. These are split into shards of at most
    roughly `shard_examples` texts and `shard_bytes` bytes. Each shard trains a copy for `steps` steps or one epoch,
    whichever is longer, and the weights are averaged. Every fifth example of each label is held out to calibrate
    the thresholds; the fewer of these there are, the closer the thresholds stay to the uncalibrated one.

    Null labels and labels without a matching document are ignored, and any nonzero value means toxic. For a duplicate
    `doc_id`, a toxic label takes precedence and the lexicographically smallest text is used. Unless both classes
    remain, the model scores every text 0. The model does not depend on row order or partitioning.
    """
    ranked_labels = _rank_within_labels(docs, labels, seed)
    is_calibration = col("number") % CALIBRATION_EVERY == 0
    label_totals = (
        ranked_labels.filter(~is_calibration)
        .groupBy("label")
        .agg(count("*"), F.sum("bytes"))
        .collect()
    )
    if len(label_totals) < 2:
        return ToxicityModel(None, language_model, {}, 0.0)

    _, counts, sizes = zip(*sorted(label_totals))
    num_shards = min(
        max(
            math.ceil(sum(counts) / shard_examples), math.ceil(sum(sizes) / shard_bytes)
        ),
        max(counts),
    )
    examples = _join_texts(ranked_labels, docs)
    train_df = examples.filter(~is_calibration)
    initial_net = convnet.initialize_network(
        _aggregate_embedding_usage(train_df), np.random.default_rng(seed)
    )
    net = _train_and_average_shards(
        initial_net,
        _assign_shards(train_df, counts, num_shards),
        num_shards,
        steps,
        seed,
    )
    return ToxicityModel(
        net,
        language_model,
        *_calibrate(net, language_model, examples.filter(is_calibration)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, the toxicity `score` of its full text from 0 to 1, and the `predicted` label.

    `predicted` is 1 if the score is at least `DECISION_THRESHOLD`. Null text is treated as empty, which scores low.
    Rows are processed independently without a shuffle, so duplicate rows and null `doc_id` values are preserved.
    Other columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored_df = map_text_batches(texts, score_batches, "doc_id long, score double")
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def fit_threshold(
    logits: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: float,
    pull: float,
) -> float:
    """Find the logit at which toxic and clean are equally likely.

    Uses bisection to minimize weighted log loss, with an L2 penalty of strength `pull` on the distance from `prior`.
    """
    low, high = prior - 50, prior + 50
    for _ in range(40):
        middle = (low + high) / 2
        gradient = weights @ (labels - convnet.sigmoid(logits - middle)) + 2 * pull * (
            middle - prior
        )
        low, high = (low, middle) if gradient > 0 else (middle, high)
    return (low + high) / 2


def _rank_within_labels(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    """Rank labelled documents in seeded random order within each label.

    Returns each document's `label`, one-based rank (`number`), text size (`bytes`) and row count (`copies`).
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") != 0).cast("int").alias("label"))
        .dropna()
    )
    doc_stats = docs.groupBy("doc_id").agg(
        coalesce(F.max(octet_length("text")), lit(0)).alias("bytes"),
        count("*").alias("copies"),
    )
    hashed_df = staged(
        doc_labels.join(doc_stats, "doc_id").withColumn(
            "lot", xxhash64(lit(seed), "doc_id")
        )
    )
    return staged(
        with_row_number(
            hashed_df, "number", order=["lot", "doc_id"], group=["label"]
        ).drop("lot")
    )


def _join_texts(ranked_labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each labelled document's `label`, `number` and `text`. Only duplicate `doc_id`s need an aggregation."""

    def attach_text(labels: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        return texts.join(
            broadcast_if_small(labels.select("doc_id", "label", "number")), "doc_id"
        ).drop("doc_id")

    unique_df = attach_text(ranked_labels.filter(col("copies") == 1))
    duplicates_df = ranked_labels.filter(col("copies") > 1)
    if duplicates_df.isEmpty():
        return unique_df
    return unique_df.unionByName(
        attach_text(duplicates_df)
        .groupBy("label", "number")
        .agg(F.min("text").alias("text"))
    )


def _aggregate_embedding_usage(examples: DataFrame) -> np.ndarray:
    """Sum `convnet.count_embedding_usage` over all examples."""

    def count_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, convnet.BUCKETS + 1), np.int64)
        for batch in batches:
            counts += convnet.count_embedding_usage(
                convnet.encode(batch["text"]), batch["label"].to_numpy()
            )
        rows = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"row": rows, "clean": counts[0, rows], "toxic": counts[1, rows]}
        )

    partial_counts = map_text_batches(
        examples.select("text", "label"), count_usage, "row int, clean long, toxic long"
    )
    rows, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("row")
        .sum("clean", "toxic")
        .toArrow()
        .columns
    )
    totals = np.zeros((2, convnet.BUCKETS + 1), np.int64)
    totals[:, rows] = sums
    return totals


def _assign_shards(
    train_df: DataFrame, label_counts: tuple[int, ...], num_shards: int
) -> DataFrame:
    """Assign each label's examples to a `shard` round-robin, replicating them if there are fewer than shards."""
    train_index = col("number") - 1 - floor(col("number") / CALIBRATION_EVERY)
    label_count = when(col("label") == 0, label_counts[0]).otherwise(label_counts[1])
    return train_df.withColumn(
        "shard",
        explode(sequence(train_index % num_shards, lit(num_shards - 1), label_count)),
    )


def _train_and_average_shards(
    initial_net: convnet.ConvNet,
    sharded_df: DataFrame,
    num_shards: int,
    steps: int,
    seed: int,
) -> convnet.ConvNet:
    """Train a copy of `initial_net` on each shard and average the weights. Only changed weight rows are shuffled."""
    delta_cols = [f"change_{i}" for i in range(convnet.DIMENSIONS)]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("label", "ascending"), ("number", "ascending")])
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        weights = initial_net.to_rows()
        num_steps = max(steps, convnet.steps_per_epoch(labels))
        convnet.run_gradient_descent(
            initial_net.with_rows(weights),
            convnet.encode(shard["text"]),
            labels,
            num_steps,
            rng,
        )
        weights -= initial_net.to_rows()
        deltas = np.rint(weights / _WEIGHT_UNIT).astype(np.int32)
        rows = np.flatnonzero(deltas.any(axis=1)).astype(np.int32)
        return pa.table(
            {
                "row": rows,
                **{name: deltas[rows, i] for i, name in enumerate(delta_cols)},
            }
        )

    limit_arrow_batch_size(sharded_df.sparkSession)
    mean_deltas = (
        sharded_df.withColumn("shard", col("shard").cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            train_shard, ", ".join(f"{name} int" for name in ("row", *delta_cols))
        )
        .groupBy("row")
        .agg(
            *(
                (F.sum(name) * _WEIGHT_UNIT / num_shards).cast("float").alias(name)
                for name in delta_cols
            )
        )
        .toArrow()
    )
    mean_weights = initial_net.to_rows()
    mean_weights[mean_deltas["row"].to_numpy()] += np.column_stack(
        [mean_deltas[name].to_numpy() for name in delta_cols]
    )
    return initial_net.with_rows(mean_weights)


def _calibrate(
    net: convnet.ConvNet, language_model: LanguageModel, calibration_df: DataFrame
) -> tuple[dict[str, float], float]:
    """Fit the per-language and common thresholds from a histogram of logits.

    The size of the collected histogram depends on the range of the logits rather than the number of examples.
    """

    def predict_logits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, _ = language_model.predict(batch["text"].to_pylist())
            quantized_logits = np.rint(
                net.logits(convnet.encode(batch["text"])) / _LOGIT_UNIT
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "language": pa.array(languages, pa.string()),
                    "units": quantized_logits,
                    "label": batch["label"],
                }
            )

    logits_df = map_text_batches(
        calibration_df.select("text", "label"),
        predict_logits,
        "language string, units long, label int",
    )
    histogram = logits_df.groupBy(*logits_df.columns).count().toArrow()
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in logits_df.columns]
    )
    languages, quantized_logits, labels, weights = (
        column.to_numpy() for column in sorted_histogram.columns
    )
    logits = quantized_logits * _LOGIT_UNIT
    common_threshold = fit_threshold(
        logits, labels, weights, prior=0.0, pull=_SHRINKAGE / 100
    )

    def fit_language_threshold(mask: np.ndarray) -> float:
        return fit_threshold(
            logits[mask], labels[mask], weights[mask], common_threshold, _SHRINKAGE
        )

    return {
        language: fit_language_threshold(languages == language)
        for language in set(languages)
    }, common_threshold
