"""A shard of a BM25 inverted index (Robertson and Zaragoza, 2009), with batched query scoring.

Scores are fixed-point integers in units of `1 / SCORE_SCALE`, so sums don't depend on the summation order or method.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.arrays import (
    lengths_to_offsets,
    build_byte_classes,
    concat_ranges,
    split_words,
)

SCORE_SCALE = 256

# A posting packs a document's slot (its index in the shard) in the low bits, and a term frequency or score in the high.
SLOT_BITS = 16
MAX_TEXTS = 1 << SLOT_BITS

_K1, _B = 1.2, 0.75
_BYTE_CLASSES = build_byte_classes([*range(0x21), *string.punctuation.encode()])

# A term shared by more than one in this many query-document pairs is cheaper to score with a dense matrix product.
_DENSE_FROM = 200

# Scores for up to this many terms sum exactly in float32.
_MAX_DENSE_TERMS = 768

_QUERY_BATCH_SIZE = 128


class QueryBatch:
    """A batch of queries, each encoded as indices into the sorted `vocabulary` of all their terms."""

    def __init__(self, terms: Sequence[np.ndarray]):
        self.vocabulary, term_ids, self.uses = np.unique(
            np.concatenate(terms), return_inverse=True, return_counts=True
        )
        self.places = np.split(
            term_ids, lengths_to_offsets(list(map(len, terms)))[1:-1]
        )


class Shard(NamedTuple):
    """An inverted index shard: sorted term hashes (`terms`), their document frequencies (`counts`) and `postings`."""

    terms: np.ndarray
    counts: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.Array]) -> "Shard":
        """Build a shard of term frequencies, lower-casing A to Z and splitting on ASCII whitespace and punctuation."""
        hashes, postings, first_slot = [], [], 0
        for texts in batches:
            tokens = split_words(pc.ascii_lower(texts), _BYTE_CLASSES)
            doc_term_pairs, term_freqs = np.unique(
                (tokens.owners + first_slot) << 32 | tokens.ids, return_counts=True
            )
            hashes.append(
                tokens.spelling_hashes().view(np.int64)[doc_term_pairs & 0xFFFFFFFF]
            )
            postings.append(
                (
                    term_freqs.clip(max=0xFFFF) << SLOT_BITS | doc_term_pairs >> 32
                ).astype(np.uint32)
            )
            first_slot += len(texts)
        hashes = np.concatenate(hashes)
        postings = np.concatenate(postings)[np.argsort(hashes)]
        terms, counts = np.unique(hashes, return_counts=True)
        return cls(terms, counts.astype(np.int32), postings)

    @classmethod
    def from_bytes(cls, terms: bytes, counts: bytes, postings: bytes) -> "Shard":
        """Deserialise a shard from the raw bytes of its three arrays."""
        return cls(
            np.frombuffer(terms, np.int64),
            np.frombuffer(counts, np.int32),
            np.frombuffer(postings, np.uint32),
        )

    @property
    def slots(self) -> np.ndarray:
        """The document slot of each posting."""
        return self.postings & (MAX_TEXTS - 1)

    def weighed(
        self, having: np.ndarray, num_docs: int, avg_doc_length: float
    ) -> "Shard":
        """Replace term frequencies with BM25 scores. `having` holds each term's corpus-wide document frequency."""
        slots = self.slots
        term_freqs = self.postings >> SLOT_BITS
        length_norm = _K1 * (
            1 - _B + _B * np.bincount(slots, term_freqs) / avg_doc_length
        )
        scaled_idf = (
            SCORE_SCALE
            * (_K1 + 1)
            * np.log1p((num_docs - having + 0.5) / (having + 0.5))
        )
        scores = np.ceil(
            np.repeat(scaled_idf, self.counts)
            * term_freqs
            / (term_freqs + length_norm[slots])
        )
        return self._replace(postings=scores.astype(np.uint32) << SLOT_BITS | slots)

    def only(self, slots: np.ndarray) -> "Shard":
        """Filter the shard to the given distinct slots, renumbering them in the order given."""
        slot_map = np.full(MAX_TEXTS, -1, np.int32)
        slot_map[slots] = np.arange(len(slots))
        new_slots = slot_map.take(self.slots)
        selected = np.flatnonzero(new_slots >= 0)
        counts = np.diff(
            np.searchsorted(selected, lengths_to_offsets(self.counts))
        ).astype(np.int32)
        postings = self.postings[selected] >> SLOT_BITS << SLOT_BITS | new_slots[
            selected
        ].astype(np.uint32)
        return type(self)(self.terms[counts > 0], counts[counts > 0], postings)

    def terms_of(self, slots: np.ndarray) -> list[np.ndarray]:
        """Return the distinct terms of the document in each given slot."""
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        subset = self.only(unique_slots)
        terms_by_doc = np.repeat(subset.terms, subset.counts)[
            np.argsort(subset.slots.astype(np.uint16), kind="stable")
        ]
        terms = np.split(
            terms_by_doc,
            lengths_to_offsets(np.bincount(subset.slots, minlength=len(unique_slots)))[
                1:-1
            ],
        )
        return [terms[index] for index in inverse]

    def scores(
        self, queries: QueryBatch, texts: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and query-by-document scores for each chunk of queries. `texts` is the document count."""
        if not len(self.terms):
            return
        offsets = lengths_to_offsets(self.counts)
        term_indices = np.searchsorted(self.terms[:-1], queries.vocabulary)
        pair_counts = np.where(
            self.terms[term_indices] == queries.vocabulary,
            queries.uses * self.counts[term_indices],
            0,
        )
        dense_terms = np.flatnonzero(
            pair_counts * _DENSE_FROM > len(queries.places) * texts
        )
        dense_terms = dense_terms[
            np.argsort(-pair_counts[dense_terms])[:_MAX_DENSE_TERMS]
        ]

        # All non-dense terms map to the last row, which stays zero.
        dense_scores = np.zeros((len(dense_terms) + 1, texts), np.float32)
        term_to_row = np.full(len(pair_counts), -1, np.int16)
        term_to_row[dense_terms], doc_freqs = (
            np.arange(len(dense_terms)),
            self.counts[term_indices[dense_terms]],
        )
        dense_postings = self.postings[
            concat_ranges(offsets[term_indices[dense_terms]], doc_freqs)
        ]
        dense_scores[
            np.repeat(term_to_row[dense_terms], doc_freqs),
            dense_postings & (MAX_TEXTS - 1),
        ] = (
            dense_postings >> SLOT_BITS
        )
        sparse_terms = np.flatnonzero((pair_counts > 0) & (term_to_row < 0))
        buffer = self.postings.tobytes()
        starts, ends = (
            (
                offsets[term_indices[sparse_terms] + step] * self.postings.itemsize
            ).tolist()
            for step in (0, 1)
        )
        posting_lists = np.full(len(pair_counts), b"", object)
        posting_lists[sparse_terms] = np.fromiter(
            (buffer[start:end] for start, end in zip(starts, ends)),
            object,
            len(sparse_terms),
        )

        for start in range(0, len(queries.places), _QUERY_BATCH_SIZE):
            chunk = queries.places[start : start + _QUERY_BATCH_SIZE]
            query_matrix = np.zeros((len(chunk), len(dense_scores)), np.float32)
            for query_row, query in zip(query_matrix, chunk):
                query_row[term_to_row[query]] = 1
            chunk_scores = (query_matrix @ dense_scores).astype(np.int64)
            for query_scores, query in zip(chunk_scores, chunk):
                slot_score_pairs = np.frombuffer(
                    b"".join(posting_lists[query].tolist()), "<u2"
                ).astype(np.int64)
                np.add.at(query_scores, slot_score_pairs[::2], slot_score_pairs[1::2])
            yield start, chunk_scores
