"""Array helpers for the operators that work on batches of texts inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SPACE_BYTES = list(b" \t\n\v\f\r")

# Working arrays take some dozen times the memory of their text, so batches are cut down to this size.
_TARGET_BATCH_BYTES = 1 << 20


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive `bounds`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    shifts += np.arange(len(shifts))
    return shifts


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one function of unsigned 64-bit numbers. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text. No text is divided."""
    for batch in batches:
        if batch.num_rows:
            _, firsts = np.unique(
                to_utf8_buffers(batch[column])[1][:-1] // _TARGET_BATCH_BYTES,
                return_index=True,
            )
            for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
                yield batch.slice(first, end - first)


class TokenBatch(NamedTuple):
    """The words of several texts: `ids` index the distinct `spellings`, and `bounds` divide the ids by text."""

    ids: np.ndarray
    spellings: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spelling_hashes(self) -> np.ndarray:
        """A 64-bit hash of each spelling, which unlike its id is the same in every batch."""
        spellings = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )


def build_byte_classes(
    separators: Iterable[int], second_class: Iterable[int] = ()
) -> bytes:
    """A table for `split_words`: 0 for the bytes between words, 2 for those that form words of their own, else 1."""
    classes = np.ones(256, np.uint8)
    classes[list(second_class)] = 2
    classes[list(separators)] = 0
    return classes.tobytes()


_WHITESPACE_BYTE_CLASSES = build_byte_classes(SPACE_BYTES)


def split_words(
    texts: pa.Array, classes: bytes = _WHITESPACE_BYTE_CLASSES
) -> TokenBatch:
    """Split non-null texts into runs of bytes of one class. By default, words are separated by ASCII white space."""
    data, text_bounds = to_utf8_buffers(texts)
    kinds = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    changes = np.ones(len(data) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=changes[1:-1])
    changes[text_bounds] = True
    edges = np.flatnonzero(changes)
    runs = np.flatnonzero(kinds[edges[:-1]] != 0)
    encoded = array_from_buffers(data, edges).take(runs).dictionary_encode()
    return TokenBatch(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(edges[runs], text_bounds),
    )
