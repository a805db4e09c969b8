"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and document-level pooling.

Each word has a sparse index vector with a few +1 and -1 entries, determined by its hash. Its embedding is the sum of
its neighbours' index vectors across the corpus. The sums are order-independent, so they are computed in one pass.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.llm.arrays import (
    SPACE_BYTES,
    build_byte_classes,
    mix64,
    rebatch_by_size,
    split_words,
)
from weirline.llm.tallies import BLOCK_SCHEMA, sum_counter_tables, encode_blocks

# Treat runs of punctuation as separate tokens and preserve case: both are strong quality signals.
_BYTE_CLASSES = build_byte_classes(SPACE_BYTES, string.punctuation.encode())
_INDEX_VECTOR_NONZEROS = 2


def _bucket_indices(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(num_buckets)).astype(np.int64)


def add_context_vectors(table: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's neighbours to its row. Left and right contexts use different vectors."""
    (num_buckets, dimensions), words = table.shape, split_words(texts, _BYTE_CLASSES)
    hashes = words.spelling_hashes()
    text_ids = words.owners
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    left_ids = words.ids[bigram_starts].astype(np.int64)
    right_ids = words.ids[bigram_starts + 1].astype(np.int64)
    row_starts = _bucket_indices(hashes, num_buckets) * dimensions
    for word_ids, context_ids in ((left_ids, right_ids), (right_ids, left_ids)):
        starts = row_starts[word_ids]
        for _ in range(_INDEX_VECTOR_NONZEROS):
            hashes = mix64(hashes)
            signs = (hashes >> np.uint64(63)).astype(table.dtype) * 2 - 1
            np.add.at(
                table.reshape(-1),
                starts + _bucket_indices(hashes, dimensions)[context_ids],
                signs[context_ids],
            )


def learn_word_vectors(
    texts_df: DataFrame, num_buckets: int = 1 << 16, dimensions: int = 64
) -> np.ndarray:
    """Learn unit vectors from every non-null `text`. Words are hashed to `num_buckets` rows to bound the table size."""

    def sum_context_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros((num_buckets, dimensions), np.int32)
        for batch in rebatch_by_size(batches):
            add_context_vectors(table, batch["text"])
        yield encode_blocks(table.reshape(-1))

    sums = sum_counter_tables(
        texts_df.select("text").mapInArrow(sum_context_vectors, BLOCK_SCHEMA),
        num_buckets * dimensions,
    )
    vectors = sums.astype(np.float32).reshape(num_buckets, dimensions)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors


def pooled_feature_count(vectors: np.ndarray) -> int:
    """Return the number of features that `pool_word_vectors` produces per text."""
    return 2 * vectors.shape[1] + 4


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, or zeros for a text with no words.

    Four summary features are appended: the L2 norm of the mean, and the logs of the word count, the distinct word
    count, and their ratio.
    """
    words = split_words(texts, _BYTE_CLASSES)
    bucket_ids = _bucket_indices(words.spelling_hashes(), len(vectors))[words.ids]
    pooled = np.zeros((len(texts), pooled_feature_count(vectors)), np.float32)
    for features, (start, end) in zip(pooled, pairwise(words.bounds)):
        if end > start:
            distinct_ids, counts = np.unique(bucket_ids[start:end], return_counts=True)
            weights = (counts / (end - start)).astype(np.float32)
            word_vectors = vectors[distinct_ids]
            mean = weights @ word_vectors
            std = np.sqrt(
                np.maximum(
                    weights @ np.square(word_vectors, out=word_vectors) - mean**2, 0
                )
            )
            log_count, log_distinct = np.log1p([end - start, len(distinct_ids)])
            features[:] = np.concatenate(
                (
                    mean,
                    std,
                    [
                        np.sqrt(mean @ mean),
                        log_count,
                        log_distinct,
                        log_count - log_distinct,
                    ],
                )
            )
    return pooled
