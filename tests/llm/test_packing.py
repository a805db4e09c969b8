import math
import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, edge_case_rows, random_text
from weirline.llm import bm25
from weirline.llm.packing import assemble_sequences, pack_documents
from weirline.llm.queries import standard_tokenizer
from weirline.llm.tokenizing import TOKEN_DTYPE, Encoder

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "the",
    "Ö",
    "ß×",
    "é",
    "Ж",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "<|endoftext|>",
    "😀",
]


def reference_bm25_scorer(texts: list[str]):
    """Return a function that computes a text's BM25 score for a query's distinct terms, quantized as in the index."""
    term_freqs = {text: Counter(text.split()) for text in texts}
    doc_freqs = Counter(term for text in texts for term in term_freqs[text])
    mean_length = sum(term_freqs[text].total() for text in texts) / len(texts)

    def score_term(term: str, tf: Counter) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    return lambda query, text: sum(
        math.ceil(256 * score_term(term, term_freqs[text]))
        for term in term_freqs[query]
    )


def reference_windows(
    texts: list[str], text_hashes: list[int], window_ids: dict, window_size: int
) -> list[list[tuple]]:
    """Return the (document, start, length) chunks of each window filled by retrieval, using all-pairs scoring."""
    score = cache(reference_bm25_scorer(texts))
    tokenizer = Tokenizer.from_file(standard_tokenizer())
    token_counts = [
        len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for text in texts
    ]
    remaining = [n % window_size for n in token_counts]
    by_length = sorted(
        range(len(texts)), key=lambda i: (token_counts[i], text_hashes[i])
    )
    num_seeds = batch_size = math.ceil(sum(remaining) / window_size / 10)
    windows = {}

    def get_free_space(key: tuple) -> int:
        return window_size - sum(length for *_, length in windows[key])

    def append_chunk(key: tuple, doc: int) -> None:
        if length := min(remaining[doc], get_free_space(key)):
            windows[key].append((doc, token_counts[doc] - remaining[doc], length))
            remaining[doc] -= length

    while True:
        prev_chunk_count, candidates = sum(map(len, windows.values())), []
        for seed in (doc for doc in by_length[:num_seeds] if remaining[doc]):
            windows[key := (window_ids[seed, remaining[seed]], seed)] = []
            append_chunk(key, seed)
        for key in filter(get_free_space, windows):
            hits = sorted(
                (-score(texts[key[1]], texts[doc]), text_hashes[doc], doc)
                for doc in by_length
                if remaining[doc]
            )
            candidates += [
                (rank, neg_score, key, doc)
                for rank, (neg_score, _, doc) in enumerate(hits[:16])
                if neg_score
            ]
        for doc, key in {
            doc: key for *_, key, doc in sorted(candidates, reverse=True)
        }.items():
            candidates = [
                candidate
                for candidate in candidates
                if candidate[3] != doc or candidate[2] == key
            ]
        for *_, key, doc in candidates:
            append_chunk(key, doc)
        num_new_seeds = min(
            batch_size,
            len(texts) - num_seeds,
            math.ceil(
                (sum(remaining) - sum(map(get_free_space, windows))) / window_size
            ),
        )
        if (
            num_new_seeds < batch_size
            and sum(map(len, windows.values())) - prev_chunk_count < batch_size / 2
        ):
            return [
                chunks for key, chunks in windows.items() if not get_free_space(key)
            ]
        num_seeds += max(num_new_seeds, 0)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("dense_from", [0, 128, 10**9])
def test_shard_subset_scores_use_full_shard_bm25_statistics(monkeypatch, dense_from):
    monkeypatch.setattr(bm25, "_DENSE_FROM", dense_from)
    texts = [
        f"{random_text(index, 5 + index % 30, 600)} {random_text(-index, 6, 10)}"
        for index in range(120)
    ] + [""]
    unweighted = bm25.Shard.of(
        [pa.array(texts[:50]), pa.array([text.upper() for text in texts[50:]])]
    )
    shard = unweighted.weighed(
        unweighted.counts, len(texts), np.mean([len(text.split()) for text in texts])
    )
    subset = np.arange(120, 0, -3)
    score = reference_bm25_scorer(texts)
    score_batches = shard.only(subset).scores(
        bm25.QueryBatch(shard.terms_of(np.arange(len(texts)))), len(subset)
    )
    actual = np.concatenate([scores for _, scores in score_batches])
    assert actual.tolist() == [
        [score(query, texts[index]) for index in subset] for query in texts
    ]


def test_packing_matches_reference_regardless_of_index_sharding(spark, monkeypatch):
    texts = [
        f"{random_text(index, 5 + index * 7 % 40, 400)} {random_text(-index, 4, 3)}"
        for index in range(140)
    ]

    def collect_sequences(
        shard_bytes: int, num_partitions: int
    ) -> dict[int, list[tuple]]:
        docs_df = create_documents_df(spark, list(enumerate(texts)), num_partitions)
        sequences = defaultdict(list)
        for chunk in (
            pack_documents(docs_df, standard_tokenizer(), 64, 0, shard_bytes)
            .orderBy("offset")
            .collect()
        ):
            sequences[chunk.sequence_id].append(
                (chunk.doc_id, chunk.start, chunk.length)
            )
        return sequences

    hashed_df = create_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id", "xxhash64(text) AS lot"
    )
    window_ids_df = hashed_df.selectExpr(
        "*", "explode(sequence(1L, 63L)) AS n"
    ).selectExpr("struct(doc_id, n)", "xxhash64(lot, n)")
    expected = reference_windows(
        texts,
        [row.lot for row in hashed_df.collect()],
        dict(window_ids_df.collect()),
        64,
    )
    unsharded = collect_sequences(1 << 20, 1)
    assert all(chunks in unsharded.values() for chunks in expected)
    assert len(expected) >= sum(len(chunks) > 1 for chunks in unsharded.values()) - 2
    monkeypatch.setattr("weirline.llm.windows._RESERVE", 2)
    assert collect_sequences(1500, 3) == unsharded


def test_packs_every_token_exactly_once_with_edge_case_rows(spark, either_route):
    rows = (
        [(index, random_text(index, index * 13 % 200)) for index in range(150)]
        + [(500, random_text(0, 99))] * 90
        + edge_case_rows()
    )
    chunks = pack_documents(
        create_documents_df(spark, rows),
        standard_tokenizer(),
        window=128,
        shard_bytes=30_000,
    ).collect()
    tokenizer = Tokenizer.from_file(standard_tokenizer())
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.token_ids, TOKEN_DTYPE).tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
        assert (
            chunk.length == len(ids) > 0
            and chunk.offset == sequence_lengths[chunk.sequence_id]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected
    assert (
        max(sequence_lengths.values()) == 128
        and sum(length < 128 for length in sequence_lengths.values()) <= 1
    )
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_sequences_are_grouped_by_topic_and_padded(spark):
    rows = [
        (index, random_text(index, 15, 25, prefix="wxyz"[index % 4]))
        for index in range(200)
    ]
    sequences = assemble_sequences(
        pack_documents(
            create_documents_df(spark, rows), standard_tokenizer(), window=200
        ),
        200,
    ).collect()
    assert (
        sum(len({doc_id % 4 for doc_id in row.doc_ids}) > 1 for row in sequences)
        <= 3
        < len(sequences) / 5
    )
    assert {len(row.token_ids) for row in sequences} == {800}


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(create_documents_df(spark, []), standard_tokenizer()).collect()
        == []
    )
