"""A small convolutional network over hashed word embeddings (based on Kim, 2014), with its training loop.

Filters of several widths are convolved over a text's word vectors. Each keeps its top activations across the text
(k-max pooling; Kalchbrenner et al., 2014), and a linear layer maps those and the text length to a logit.
As a result, a single explicit insult is detected in a long, otherwise harmless text, while ambiguous words count
only if they occur more often than expected by chance for a text of that length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybook.llm.batches import (
    from_bytes,
    hash_strings,
    split_words,
    slice_text_batches,
    to_bytes,
)

BUCKETS = 1 << 19
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_BYTES = (4, 6, 8)
PEAKS = 4

_SPAN = max(WIDTHS)
_STIR = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS_PER_PRODUCT = 1 << 14
_LENGTH_UNIT = 256
# Narrow filters are stored at full width, with their trailing weights masked to zero.
_FILTER_MASK = (
    np.arange(_SPAN * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)
_PUNCTUATION_AS_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…"

_BATCH_TEXTS = 32
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.3


class EncodedTexts(NamedTuple):
    """Texts as arrays of word IDs, plus the embedding rows that are summed to form each word's vector.

    Each text is padded at both ends with word ID -1, whose rows stay zero, so even an empty text has `PEAKS` windows.
    """

    texts: list[np.ndarray]
    buckets: np.ndarray


def encode(texts: pa.Array | pa.ChunkedArray) -> EncodedTexts:
    """Tokenize texts and hash each word to two embedding rows (to tolerate a collision) plus one per stem length."""
    padded = []
    buckets = []
    padding = np.full(max(_SPAN - 1, PEAKS), -1, np.int32)
    for batch in slice_text_batches(pa.table({"text": texts}).to_batches()):
        data, offsets = to_bytes(batch["text"])
        words = split_words(from_bytes(_PUNCTUATION_AS_SPACE[data], offsets))
        word_ids = words.codes + sum(map(len, buckets))
        padded += [
            np.concatenate([padding, word_ids[start:end], padding])
            for start, end in pairwise(words.bounds)
        ]

        trimmed = pc.utf8_trim(words.distinct, _OTHER_PUNCTUATION)
        hashes = hash_strings(trimmed)
        buckets.append(
            (
                np.column_stack([hashes, hashes >> 32, *_stem_hashes(trimmed)])
                % BUCKETS
            ).astype(np.int32)
        )
    return EncodedTexts(
        padded,
        np.vstack([*buckets, np.full((1, 2 + len(STEM_BYTES)), BUCKETS, np.int32)]),
    )


@dataclass
class ConvNet:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, encoded: EncodedTexts) -> np.ndarray:
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in encoded.buckets.T)
        peaks = [self._peaks(vectors.take(text, axis=0))[0] for text in encoded.texts]
        features = self._features(
            np.reshape(peaks, (-1, PEAKS, len(self.filters))), encoded.texts
        )
        return (features.astype(np.float64) * self.output).sum(
            axis=1
        ) + self.output_bias

    def gradients(
        self, batch: EncodedTexts, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss gradients for `dense_weights`, the affected embedding rows and their gradients.

        Only the windows selected by k-max pooling receive a gradient.
        """
        rows = []
        for text in batch.texts:
            buckets = batch.buckets[text]
            _, starts = self._peaks(
                sum(self.embeddings.take(column, axis=0) for column in buckets.T)
            )
            rows.append(buckets[starts[..., None] + np.arange(_SPAN)])
        rows = np.array(rows)
        windows = (
            self.embeddings.take(rows, axis=0)
            .sum(axis=-2)
            .reshape(len(rows), PEAKS, *self.filters.shape)
        )
        features = self._features((windows * self.filters).sum(axis=-1), batch.texts)

        logit_grads = (
            sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)
        peak_grads = (logit_grads[:, None] * self.output * (features > 0))[
            :, :-1
        ].reshape(windows.shape[:-1])
        filter_grads = (peak_grads[..., None] * windows).sum(axis=(0, 1)) * _FILTER_MASK
        dense_grads = [
            filter_grads,
            peak_grads.sum(axis=(0, 1)),
            logit_grads @ features,
            logit_grads.sum(),
        ]
        word_grads = (peak_grads[..., None] * self.filters).reshape(
            *rows.shape[:-1], 1, DIMENSIONS
        )
        non_padding = rows != BUCKETS
        return (
            dense_grads,
            rows[non_padding],
            np.broadcast_to(word_grads, (*rows.shape, DIMENSIONS))[non_padding],
        )

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def to_rows(self) -> np.ndarray:
        """Copy all weights into rows of width `DIMENSIONS`: the embeddings, then the zero-padded dense weights."""
        dense = np.concatenate([weights.ravel() for weights in self.dense_weights])
        return np.vstack(
            [
                self.embeddings,
                np.pad(dense, (0, -len(dense) % DIMENSIONS)).reshape(-1, DIMENSIONS),
            ]
        )

    def with_rows(self, rows: np.ndarray) -> "ConvNet":
        """Return a network of the same shape whose weights are views of `rows`, using the `to_rows` layout."""
        all_weights = [self.embeddings, *self.dense_weights]
        parts = np.split(
            rows.reshape(-1), np.cumsum([weights.size for weights in all_weights])
        )
        return ConvNet(
            *(part.reshape(weights.shape) for part, weights in zip(parts, all_weights))
        )

    def _features(self, peaks: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
        """Build the linear layer's input for each text: pooled activations after ReLU, followed by log length."""
        pooled = np.maximum(peaks + self.filter_bias, 0).reshape(
            len(texts), len(self.output) - 1
        )
        return np.column_stack(
            [pooled, np.log1p([len(text) / _LENGTH_UNIT for text in texts])]
        )

    def _peaks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `PEAKS` activations of one padded text and their window offsets, one column per filter."""
        num_windows, chunks = len(vectors) - _SPAN + 1, []
        for start in range(0, num_windows, _POSITIONS_PER_PRODUCT):
            end = min(start + _POSITIONS_PER_PRODUCT, num_windows)
            windows = np.concatenate(
                [vectors[start + offset : end + offset] for offset in range(_SPAN)],
                axis=1,
            )
            peaks, window_starts = _pop_top_activations(self.filters @ windows.T)
            chunks.append((peaks, start + window_starts))
        if len(chunks) == 1:
            return chunks[0]
        peaks, window_starts = map(np.vstack, zip(*chunks))
        peaks, indices = _pop_top_activations(peaks.T)
        return peaks, np.take_along_axis(window_starts, indices, axis=0)


def train(
    examples: EncodedTexts, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> ConvNet:
    """Train a new network on in-memory examples."""
    return run_gradient_descent(
        initialize_network(count_embedding_usage(examples, labels), rng),
        examples,
        labels,
        steps,
        rng,
    )


def steps_per_epoch(labels: np.ndarray) -> int:
    """Return the number of steps `run_gradient_descent` needs to see every example."""
    return -(-int(np.bincount(labels).max()) // (_BATCH_TEXTS // 2))


def run_gradient_descent(
    net: ConvNet,
    examples: EncodedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> ConvNet:
    """Fit `net` in place on class-balanced mini-batches. Both labels must be present.

    Dense weights are updated with Adam, and the few embedding rows used by each batch with plain SGD.
    """
    samplers = [
        _cycle_shuffled(np.flatnonzero(labels == label), rng) for label in (0, 1)
    ]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in net.dense_weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = np.array(
            [i for sampler in samplers for i in islice(sampler, _BATCH_TEXTS // 2)]
        )
        batch = EncodedTexts(
            [examples.texts[i] for i in batch_indices], examples.buckets
        )
        dense_grads, rows, row_grads = net.gradients(batch, labels[batch_indices])
        lr_scale = 1 - step / (steps + 1)
        for weights, grad, m, v in zip(
            net.dense_weights, dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                lr_scale
                * _LEARNING_RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-3)
            )
        np.subtract.at(
            net.embeddings,
            rows,
            (lr_scale * _EMBEDDING_RATE * row_grads).astype(np.float32),
        )
    return net


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _cycle_shuffled(indices: np.ndarray, rng: np.random.Generator) -> Iterator[int]:
    """Yield the indices indefinitely, reshuffling on every pass."""
    while len(indices):
        yield from rng.permutation(indices)


def _pop_top_activations(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's top `PEAKS` values in place. Return values and indices as columns, highest value first."""
    rows = np.arange(len(activations))
    peaks = np.empty((PEAKS, len(rows)), activations.dtype)
    indices = np.empty((PEAKS, len(rows)), np.int64)
    for peak, index in zip(peaks, indices):
        activations.argmax(axis=1, out=index)
        peak[:], activations[rows, index] = activations[rows, index], -np.inf
    return peaks, indices


def _stem_hashes(words: pa.Array) -> list[np.ndarray]:
    """Hash each word's prefix at every byte length in `STEM_BYTES`. These stems generalize to unseen word forms."""
    data, offsets = to_bytes(words)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    hash_state = np.ones(len(words), np.uint64)
    hashes = []
    for i in range(max(STEM_BYTES)):
        hash_state = (
            hash_state + data.take(starts + i, mode="clip") * (i < lengths)
        ) * _STIR
        hashes.append(hash_state >> 40)
    return [hashes[length - 1] for length in STEM_BYTES]


def count_embedding_usage(examples: EncodedTexts, labels: np.ndarray) -> np.ndarray:
    """Count the texts that use each embedding row, per label. Counts are additive across disjoint sets of texts."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for text, label in zip(examples.texts, labels):
        counts[label, examples.buckets[text]] += 1
    return counts


def initialize_network(counts: np.ndarray, rng: np.random.Generator) -> ConvNet:
    """Seed embedding dimension 0 with log odds from `count_embedding_usage`, and weight every filter toward it.

    Max pooling only propagates gradients to the top-scoring word. With random initialization, that is rarely the
    informative word among hundreds, and the network memorizes the training examples instead.
    """
    embeddings = rng.standard_normal((BUCKETS + 1, DIMENSIONS), np.float32)
    embeddings *= 0.01
    embeddings[:BUCKETS, 0], embeddings[BUCKETS] = _log_odds_lower_bound(counts), 0
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
    filters[:, 0] += 0.3
    return ConvNet(
        embeddings,
        filters.astype(np.float32),
        np.zeros(len(filters), np.float32),
        np.append(rng.normal(0.1, 0.1, PEAKS * len(filters)) / PEAKS, 0).astype(
            np.float32
        ),
        np.array([-1], np.float32),
    )


def _log_odds_lower_bound(counts: np.ndarray) -> np.ndarray:
    """Return each row's log odds ratio for label 1 versus all rows, minus two standard errors and floored at 0."""
    negatives = counts[0, :BUCKETS] + 1
    positives = counts[1, :BUCKETS] + 1e-9
    overall_odds = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    return np.maximum(
        np.log(positives / negatives / overall_odds)
        - 2 * np.sqrt(1 / positives + 1 / negatives),
        0,
    )
