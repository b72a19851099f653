"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, of all lengths up to `ORDER`, that two strings
share, normalized so that a string's self-similarity is 1. A one-vs-rest ridge regression per language is fitted on
the kernel values against a few hundred landmark strings (the Nystrom approximation).

A long text contains nearly every n-gram, so texts are scored in windows and the outputs averaged. The more similar
the languages are, the lower all outputs become, so each score is normalized by its language's baseline output.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, struct

from tallybook.llm.batches import limit_arrow_batch_size, slice_text_batches
from tallybook.llm.columns import text_or_empty
from tallybook.llm.sampling import balanced_sample
from tallybook.operators.relational import flag_matches, with_computed

UNDETERMINED = "und"

ORDER = 3
FEATURE_BITS = 14
WINDOW_CHARS = 2048

# Landmarks per language, with the total capped to keep the landmark matrix within 128 MB.
LANDMARKS_PER_LANGUAGE = 8
MAX_LANDMARKS = 2048

# A language's baseline is this quantile of the outputs on its training examples, bounded below by the floor.
BASELINE_QUANTILE = 0.25
BASELINE_FLOOR = 0.1

_WINDOWS_PER_BATCH = 64
_EXCERPT_CHARS = (24, 48, 96, 192)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has one row per hashed n-gram and one column per language. `usual_outputs` holds each language's baseline.

    The kernel against the landmarks is a product of presence matrices, `X @ L.T`, and the outputs are
    `(X @ L.T) @ alpha`. The model stores `L.T @ alpha`, so scoring a batch of windows takes one matrix product
    regardless of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    usual_outputs: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's highest-output language and its score: that output divided by the baseline, capped at 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        outputs, letter_counts = self.outputs(texts)
        best_indices = outputs.argmax(axis=1)
        labels = [
            self.languages[language] if count else UNDETERMINED
            for language, count in zip(best_indices, letter_counts)
        ]
        return labels, np.minimum(
            outputs.max(axis=1) / self.usual_outputs[best_indices], 1
        )

    def outputs(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language regression outputs and its letter count.

        Window outputs are clipped to [0, 1] and averaged, weighted by letter count.
        """
        windows, text_indices = _split_into_windows(texts)
        outputs = np.zeros((len(texts), len(self.languages)))
        total_letters = np.zeros(len(texts))
        for batch, features, scale, letter_counts in iter_ngram_feature_batches(
            windows
        ):
            window_outputs = np.clip((features @ self.weights) * scale[:, None], 0, 1)
            np.add.at(
                outputs, text_indices[batch], window_outputs * letter_counts[:, None]
            )
            np.add.at(total_letters, text_indices[batch], letter_counts)
        return outputs / np.maximum(total_letters, 1)[:, None], total_letters


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4096,
    max_bytes: int = 24 << 20,
    landmarks: int = 256,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`, on a sample of at most `max_examples` whole texts and `max_bytes`.

    `landmarks` is a minimum that is raised when there are many languages; landmarks are drawn round-robin across
    languages. Rows with a null `doc_id`, a null `lang` or no letters are ignored. If no rows remain, the model is empty.
    """
    sample = balanced_sample(
        docs,
        docs.select("doc_id", col("lang").alias("label")),
        max_examples,
        max_bytes,
        seed,
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    if not sample.num_rows:
        return LanguageModel(
            (), np.zeros((1 << FEATURE_BITS, 0), np.float32), np.ones(0)
        )
    languages, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)

    texts = sample["text"].to_pylist()
    rng = np.random.default_rng(seed)
    windows, text_indices, sample_weights = _training_windows(texts, rng)
    landmarks = max(
        landmarks, min(LANDMARKS_PER_LANGUAGE * len(languages), MAX_LANDMARKS)
    )
    basis = normalized_ngram_features(
        [
            windows[i]
            for i in _stratified_permutation(
                classes[text_indices], sample_weights, rng
            )[:landmarks]
        ]
    )
    targets = np.eye(len(languages))[classes[text_indices]]

    gram = ridge * (basis @ basis.T).astype(np.float64)
    moments = np.zeros((len(basis), len(languages)))
    for batch, features, scale, _ in iter_ngram_feature_batches(windows):
        kernel = (features @ basis.T) * scale[:, None]
        gram += (kernel.T * sample_weights[batch]) @ kernel
        moments += (kernel.T * sample_weights[batch]) @ targets[batch]
    coefficients = np.linalg.lstsq(gram, moments, rcond=1e-7)[0]
    model = LanguageModel(
        tuple(languages),
        basis.T @ coefficients.astype(np.float32),
        np.ones(len(languages)),
    )

    outputs, _ = model.outputs(texts)
    baselines = [
        np.quantile(outputs[classes == language, language], BASELINE_QUANTILE)
        for language in range(len(languages))
    ]
    return replace(model, usual_outputs=np.maximum(baselines, BASELINE_FLOOR))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1] to `docs`, based on each full text and without a shuffle.

    Null texts, texts without letters, and all texts under an empty model get `und` with score 0. A mixed-language
    text gets the language that covers most of its letters, with roughly that fraction as its score. Exact ties go to
    the first language in code point order. Rows are processed independently, so duplicate rows and nulls in other
    columns pass through unchanged. Existing `lang_pred` and `score` columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = with_computed(
        docs.select(struct("*").alias("doc"), "text"), verdict=_predict_language(model)
    )
    doc = (
        col("doc")
        .withField("lang_pred", col("verdict.lang_pred"))
        .withField("score", col("verdict.score"))
    )
    return rows.select(doc.alias("doc")).select("doc.*")


def count_dropped_by_language(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count total `documents` and `dropped` rows for each `lang` in `before`, including null, that lost rows to a filter.

    Rows are matched on `doc_id`, so rows with the same id, or a null id, all count as kept if any of them is. Empty
    input returns no rows.
    """
    rows = flag_matches(before.select("doc_id", "lang"), after, "doc_id", "kept")
    aggregates = F.count("*").alias("documents"), count_if(~col("kept")).alias(
        "dropped"
    )
    return rows.groupBy("lang").agg(*aggregates).filter(col("dropped") > 0)


def normalized_ngram_features(windows: Sequence[str]) -> np.ndarray:
    """Return one L2-normalized feature row per window, so that the dot product of two rows is their kernel value."""
    batches = iter_ngram_feature_batches(windows)
    return np.vstack(
        [
            features * scale[:, None].astype(np.float32)
            for _, features, scale, _ in batches
        ]
    )


def iter_ngram_feature_batches(
    windows: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's slice of `windows`, binary matrix of hashed n-grams, row scale factors and letter counts.

    Letters are lowercased and all other characters are treated as spaces. Space padding also separates the windows.
    """
    padding = " " * (ORDER - 1)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        padded = [f"{padding}{window.lower()}{padding} " for window in windows[batch]]
        lengths = np.array([len(window) for window in padded])
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        is_letter = _IS_LETTER.take(code_points)
        code_points = code_points * is_letter + np.uint32(1)

        features = np.zeros((len(padded), 1 << FEATURE_BITS), np.float32)
        row_starts = np.repeat(np.arange(len(padded)) << FEATURE_BITS, lengths)
        hashes = np.zeros(len(row_starts), np.uint32)
        for offset in range(ORDER):
            hashes = (
                (hashes >> 15) ^ hashes ^ code_points[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            features.reshape(-1)[row_starts + (hashes >> (32 - FEATURE_BITS))] = 1
        letter_counts = np.add.reduceat(
            is_letter, np.cumsum(lengths) - lengths, dtype=np.int32
        )
        yield batch, features, features.sum(axis=1).astype(
            np.float64
        ) ** -0.5, letter_counts


def _split_into_windows(texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """Split each text into equal windows of at most `WINDOW_CHARS`, and return them with their source text indices."""
    window_counts = [-(-len(text) // WINDOW_CHARS) for text in texts]
    windows = [
        text[len(text) * i // num_windows : len(text) * (i + 1) // num_windows]
        for text, num_windows in zip(texts, window_counts)
        for i in range(num_windows)
    ]
    return windows, np.repeat(np.arange(len(texts)), window_counts)


def _training_windows(
    texts: Sequence[str], rng: np.random.Generator
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the training windows with their source text indices and sample weights.

    A text's windows have a total weight of 1. One random excerpt per text is added to represent short inputs.
    """
    windows, text_indices = _split_into_windows(texts)
    sample_weights = 1 / np.bincount(text_indices)[text_indices]
    for text, length in zip(texts, rng.choice(_EXCERPT_CHARS, len(texts))):
        start = rng.integers(max(len(text) - length, 0) + 1)
        windows.append(text[start : start + length])
    return (
        windows,
        np.append(text_indices, np.arange(len(texts))),
        np.append(sample_weights, np.ones(len(texts))),
    )


def _stratified_permutation(
    classes: np.ndarray, sample_weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a weighted random permutation of all indices, interleaved round-robin across classes."""
    shuffled = np.lexsort((rng.exponential(1 / sample_weights), classes))
    rank_in_class = np.arange(len(classes)) - np.searchsorted(
        classes[shuffled], classes[shuffled]
    )
    return shuffled[np.argsort(rank_in_class, kind="stable")]


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(_to_record_batches(text_arrays)):
            labels, scores = model.predict(batch["text"].to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), pa.array(scores)],
                ["lang_pred", "score"],
            )

    return predict(text_or_empty())


def _to_record_batches(text_arrays: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"text": texts}) for texts in text_arrays)
