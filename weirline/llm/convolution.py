"""A convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the word, its prefixes and its suffix, so inflected forms
share parameters. The network applies convolution filters of several widths, followed by global max pooling and a
logistic output layer.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.arrays import (
    lengths_to_offsets,
    build_byte_classes,
    concat_ranges,
    mix64,
    split_words,
    to_utf8_buffers,
)

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 12
EMBEDDING_DIM = 12

# A single hash collision would make a harmless word look toxic wherever it appears, so the hash space is very large.
# Only buckets that are frequent enough to train are stored; all other embeddings are zero.
_NUM_HASH_BUCKETS = 1 << 31
_MAX_EMBEDDING_ROWS = 1 << 17
_MIN_DOC_FREQUENCY = 3

# Byte lengths of the prefixes (positive) and suffixes (negative) hashed in addition to the whole word.
_AFFIX_LENGTHS = (4, 5, 6, -4)
_FEATURES_PER_WORD = 1 + len(_AFFIX_LENGTHS)

_BYTE_CLASSES = build_byte_classes([*range(0x21), *string.punctuation.encode()])
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_POSITIONS_AT_ONCE = 1 << 14

_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 0.001


def _affix_hashes(spellings: pa.Array, size: int) -> np.ndarray:
    data, offsets = to_utf8_buffers(spellings)
    first, last = offsets[:-1], offsets[1:] - 1
    packed = np.full(len(spellings), size & 0xFF, np.uint64)
    for step in range(abs(size)):
        position = first + step if size > 0 else last - step
        packed = packed << np.uint64(8) | data.take(position, mode="clip") * (
            step <= last - first
        )
    return mix64(packed)


class Hashed(NamedTuple):
    """Tokenised texts as a `stream` of indices into `buckets`, which has one row of feature hashes per distinct token.

    `bounds` holds each text's offsets in the stream. Texts end in padding (-1) so that no filter spans two texts.
    """

    buckets: np.ndarray
    stream: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Hashed":
        """Tokenise on ASCII whitespace and punctuation, then lowercase and hash the tokens."""
        words = split_words(texts, _BYTE_CLASSES)
        words = words._replace(
            spellings=pc.utf8_lower(words.spellings.cast(pa.large_utf8())).cast(
                pa.large_binary()
            )
        )
        hashes = [
            words.spelling_hashes(),
            *(_affix_hashes(words.spellings, size) for size in _AFFIX_LENGTHS),
        ]
        buckets = (np.stack(hashes, axis=1) % _NUM_HASH_BUCKETS).astype(np.int32)
        offsets = lengths_to_offsets(words.counts + _MAX_KERNEL_WIDTH)
        stream = np.full(offsets[-1], -1, np.int32)
        stream[concat_ranges(offsets[:-1], words.counts)] = words.ids
        return cls(buckets, stream, offsets)

    def text(self, index: int) -> np.ndarray:
        """Return the token ids of one text, including its padding."""
        return self.stream[self.bounds[index] : self.bounds[index + 1]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sliding_windows(embedded: np.ndarray) -> np.ndarray:
    """Return one row per window position, concatenating the embeddings of the words in that window."""
    num_windows = len(embedded) - _MAX_KERNEL_WIDTH + 1
    return np.concatenate(
        [embedded[shift : shift + num_windows] for shift in range(_MAX_KERNEL_WIDTH)],
        axis=1,
    )


def _filter_mask() -> np.ndarray:
    """Return a mask of the window entries within each filter's kernel width."""
    return (
        np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
    )


class ConvNet(NamedTuple):
    """Model weights. `embeddings` has a row for each of the sorted `buckets`, plus a final zero row for unknown ones."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, hashed: Hashed) -> np.ndarray:
        """Return the `embeddings` indices to sum for each distinct token, with a final entry for padding."""
        indices = (
            pc.index_in(pa.array(hashed.buckets.ravel()), pa.array(self.buckets))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.append(indices, [-1] * _FEATURES_PER_WORD)
            .astype(np.int32)
            .reshape(-1, _FEATURES_PER_WORD)
        )

    def _pooled(self, vectors: np.ndarray, text: np.ndarray) -> np.ndarray:
        starts = range(0, len(text) - _MAX_KERNEL_WIDTH + 1, _POSITIONS_AT_ONCE)
        chunks = (
            vectors.take(
                text[start : start + _POSITIONS_AT_ONCE + _MAX_KERNEL_WIDTH - 1], axis=0
            )
            for start in starts
        )
        return np.max(
            [
                (self.filters @ _sliding_windows(chunk).T).max(axis=1)
                for chunk in chunks
            ],
            axis=0,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each non-null text, without truncation."""
        hashed = Hashed.of(texts)
        vectors = sum(
            self.embeddings.take(indices, axis=0) for indices in self.rows_of(hashed).T
        )
        pooled = np.array(
            [self._pooled(vectors, hashed.text(index)) for index in range(len(texts))],
            np.float64,
        )
        return _sigmoid(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(
        self, embedding_ids: np.ndarray, label: float
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return one text's log-loss gradients for the last four fields, then embedding indices and their gradients.

        Max pooling backpropagates each filter's gradient only to the window with the highest activation.
        """
        windows = _sliding_windows(
            sum(self.embeddings.take(indices, axis=0) for indices in embedding_ids.T)
        )
        activations = self.filters @ windows.T
        argmax = activations.argmax(axis=1)
        pooled = np.maximum(activations.max(axis=1) + self.filter_bias, 0)
        error = _sigmoid(pooled @ self.output + self.output_bias) - label
        activation_grads = error * self.output * (pooled > 0)
        layer_grads = [
            activation_grads[:, None] * windows[argmax] * _filter_mask(),
            activation_grads,
            error * pooled,
            error,
        ]
        word_grads = (activation_grads[:, None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        return (
            layer_grads,
            embedding_ids[argmax[:, None] + np.arange(_MAX_KERNEL_WIDTH)].ravel(),
            np.repeat(word_grads, _FEATURES_PER_WORD, axis=0),
        )


def _iter_texts(parts: Sequence[Hashed]) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (part_id, part.text(index))
        for part_id, part in enumerate(parts)
        for index in range(len(part.bounds) - 1)
    )


def _count_examples(
    parts: Sequence[Hashed], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted buckets frequent enough to store, with their overall and positive document frequencies."""
    buckets = np.sort(
        pc.unique(
            pa.chunked_array([part.buckets.ravel() for part in parts], pa.int32())
        )
    )
    counts_by_label = np.zeros((2, len(buckets)), np.int32)
    label_iter = iter(labels)
    for part in parts:
        bucket_indices = np.searchsorted(buckets, part.buckets)
        for index, label in zip(range(len(part.bounds) - 1), label_iter):
            # NumPy increments a repeated index only once, so each bucket is counted once per document.
            counts_by_label[
                label, bucket_indices[part.text(index)[:-_MAX_KERNEL_WIDTH]]
            ] += 1
    counts = counts_by_label.sum(axis=0)
    most_frequent = np.argsort(-counts, kind="stable")[:_MAX_EMBEDDING_ROWS]
    selected = np.sort(most_frequent[counts[most_frequent] >= _MIN_DOC_FREQUENCY])
    return buckets[selected], counts[selected], counts_by_label[1, selected]


def _significant_log_odds(
    counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log odds ratio, shrunk towards zero unless significant after multiple-testing correction."""
    base_rate = (positive_counts.sum() + 1) / (counts.sum() + 2)
    smoothed_rate = (positive_counts + base_rate) / (counts + 1)
    pos_log_ratio = np.log(smoothed_rate / base_rate)
    neg_log_ratio = np.log((1 - smoothed_rate) / (1 - base_rate))
    likelihood_gain = (
        positive_counts * pos_log_ratio + (counts - positive_counts) * neg_log_ratio
    )
    return (pos_log_ratio - neg_log_ratio) * _sigmoid(
        likelihood_gain - np.log1p(len(counts) / 10)
    )


def _initialise_model(
    parts: Sequence[Hashed], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialise weights, setting one embedding dimension to log odds since max pooling gives most words no gradient."""
    buckets, counts, positive_counts = _count_examples(parts, labels)
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, EMBEDDING_DIM))
    embeddings[:-1, 0], embeddings[-1] = (
        _significant_log_odds(counts, positive_counts),
        0,
    )
    filters = rng.normal(0, 0.1, _filter_mask().shape) * _filter_mask()
    layers = (
        embeddings,
        filters,
        np.zeros(len(filters)),
        np.zeros(len(filters)),
        np.zeros(1),
    )
    return ConvNet(buckets, *(layer.astype(np.float32) for layer in layers))


def train_conv_net(
    parts: Sequence[Hashed], labels: np.ndarray, steps: int = 300, seed: int = 0
) -> ConvNet:
    """Train the layers with Adam and the embeddings with SGD. `labels` holds 0 or 1 for each text, in order.

    With no training texts, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    model = _initialise_model(parts, labels, rng)
    texts = list(_iter_texts(parts))
    embedding_ids = [model.rows_of(part) for part in parts]
    layers = model[2:]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, steps + 1 if texts else 0):
        batch = (
            (*texts[index], float(labels[index]))
            for index in rng.integers(len(texts), size=_BATCH_SIZE)
        )
        layer_grads, grad_ids, embedding_grads = zip(
            *(
                model.gradients(embedding_ids[part_id][text], label)
                for part_id, text, label in batch
            )
        )
        lr_decay = 1 - step / (steps + 1)
        flat_indices = (
            np.concatenate(grad_ids)[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        ).ravel()
        np.subtract.at(
            model.embeddings.ravel(),
            flat_indices,
            np.ravel(embedding_grads)
            * (lr_decay * _EMBEDDING_LEARNING_RATE / _BATCH_SIZE),
        )
        model.embeddings[-1] = 0
        step_size = (
            lr_decay * _LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for layer, first_moment, second_moment, gradients in zip(
            layers, first_moments, second_moments, zip(*layer_grads)
        ):
            gradient = np.mean(gradients, axis=0) + _WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
