"""A corpus-wide BM25 index, stored as shards in shared storage so that any task can search it.

An *entry* identifies a text: its shard number in the high bits and its slot in the low bits. Each input partition
builds its own shards, so no text is shuffled. A task scans one shard at a time and keeps only the top-k hits per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    to_utf8_buffers,
)
from weirline.llm.bm25 import MAX_TEXTS, SLOT_BITS, QueryBatch, Shard
from weirline.scaling.execution import checkpoint_scope, new_scratch_path
from weirline.sources.folders import resolve_filesystem

# Text metadata returned with each hit. `lot` is a hash of the text, used as a tie-breaker for equal scores.
# The last two columns are supplied by the caller and passed through unchanged.
MEMBER_COLUMNS = ("entry", "lot", "tail", "left")
HIT_DTYPE = np.dtype([(name, np.int64) for name in ("query", "score", *MEMBER_COLUMNS)])

_SHARD_SCHEMA = "shard long, terms binary, counts binary, postings binary"
_SHARDS_PER_PARTITION = 1 << 20

_TokenCounter = Callable[[pa.Array], np.ndarray]


def _shard_to_record_batch(
    number: int, shard: Shard, **extra_columns: pa.Array
) -> pa.RecordBatch:
    arrays = {name: [array.tobytes()] for name, array in shard._asdict().items()}
    return pa.record_batch({"shard": [number]} | arrays | extra_columns)


def _to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _write_shards(shards_df: DataFrame, path: str) -> None:
    shards_df.write.partitionBy("shard").parquet(path, compression="zstd")


def _read(path: str, columns: Sequence[str]) -> Iterator[list[pa.Buffer]]:
    filesystem, fs_path = resolve_filesystem(path)
    for file in filesystem.get_file_info(
        FileSelector(fs_path, recursive=True, allow_not_found=True)
    ):
        # A task attempt on a lost executor may leave an orphaned file in the writer's temporary directory.
        if file.base_name.startswith("part-") and "/_temporary/" not in file.path:
            row = pq.ParquetFile(file.path, filesystem=filesystem).read(
                columns, use_threads=False
            )
            yield [row[name][0].as_buffer() for name in columns]


def _read_shard(path: str, number: int) -> Shard:
    """Read a shard, or return an empty one if it is missing: shards with no terms aren't stored."""
    return Shard.from_bytes(
        *next(_read(f"{path}/shard={number}", Shard._fields), [b""] * 3)
    )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    byte_offset = 0
    for batch in rebatch_by_size(batches):
        # Add a fixed byte overhead per text so that no shard runs out of slots.
        bounds = byte_offset + lengths_to_offsets(
            np.diff(to_utf8_buffers(batch["text"])[1])
            + math.ceil(shard_bytes / MAX_TEXTS)
        )
        shard_numbers, starts, sizes = np.unique(
            bounds[:-1] // shard_bytes, return_index=True, return_counts=True
        )
        yield from zip(shard_numbers, map(batch.slice, starts, sizes))
        byte_offset = bounds[-1]


def _build_inverted_shard(
    number: int, batches: Iterable[pa.RecordBatch], count_tokens: _TokenCounter
) -> pa.RecordBatch:
    """Build a single-row batch with a shard and the metadata Spark needs. Texts are streamed, not kept in memory."""
    docs, token_counts = [], []

    def collect_metadata(batch: pa.RecordBatch) -> pa.Array:
        docs.append(batch["doc"].take(np.arange(batch.num_rows)))
        token_counts.append(count_tokens(batch["text"]))
        return batch["text"]

    shard = Shard.of(map(collect_metadata, batches))
    metadata = {
        "term": shard.terms,
        "having": shard.counts,
        "doc": pa.concat_arrays(docs),
        "tokens": np.hstack(token_counts),
    }
    word_count = pa.array([(shard.postings >> SLOT_BITS).sum()], pa.int64())
    return _shard_to_record_batch(
        number,
        shard,
        **{name: _to_list_array(values) for name, values in metadata.items()},
        words=word_count,
    )


def build_index(
    rows: DataFrame, count_tokens: _TokenCounter, shard_bytes: int
) -> tuple[str, DataFrame]:
    """Index rows of `doc` and `text`. Return the index path and a DataFrame of `doc`, `entry` and `tokens` per row.

    Scores use exact corpus-wide counts. The index files and the DataFrame have the same lifetime as a checkpoint.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() * _SHARDS_PER_PARTITION
        for number, (_, group) in enumerate(
            groupby(_split_into_shards(batches, shard_bytes), itemgetter(0)),
            first_shard,
        ):
            yield _build_inverted_shard(number, map(itemgetter(1), group), count_tokens)
            # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    spark = rows.sparkSession
    doc_type = rows.schema["doc"].dataType.simpleString()
    metadata_schema = f"term array<long>, having array<int>, doc array<{doc_type}>, tokens array<long>"
    inverted_df = rows.mapInArrow(
        index_partition, f"{_SHARD_SCHEMA}, {metadata_schema}, words long"
    )
    index_path = new_scratch_path(spark, "index")
    with checkpoint_scope(spark) as retain:
        _write_shards(
            inverted_df, unweighted_path := new_scratch_path(spark, "frequencies")
        )
        shards_df = spark.read.schema(inverted_df.schema).parquet(unweighted_path)
        num_docs, num_words = shards_df.agg(
            F.sum(F.size("tokens")), F.sum("words")
        ).first()

        def apply_bm25_weights(vocabulary: pa.Table) -> pa.Table:
            number = vocabulary["shard"][0].as_py()
            doc_freqs = vocabulary.sort_by("term")["having"].to_numpy()
            shard = _read_shard(unweighted_path, number).weighed(
                doc_freqs, num_docs, num_words / num_docs
            )
            return pa.table(_shard_to_record_batch(number, shard))

        # Skew is bounded: even the most frequent term has only one row per shard.
        vocabulary_df = shards_df.select(
            "shard", F.inline(F.arrays_zip("term", "having"))
        )
        doc_freqs_df = vocabulary_df.withColumn(
            "having", F.sum("having").over(Window.partitionBy("term"))
        )
        _write_shards(
            doc_freqs_df.groupBy("shard").applyInArrow(
                apply_bm25_weights, _SHARD_SCHEMA
            ),
            index_path,
        )
        members_df = shards_df.select(
            "shard", F.posexplode(F.arrays_zip("doc", "tokens")).alias("slot", "member")
        )
        entry = F.shiftleft("shard", SLOT_BITS) + F.col("slot")
        return index_path, retain(members_df.select("member.*", entry.alias("entry")))


def restrict_index(index_path: str, members_df: DataFrame, num_partitions: int) -> str:
    """Write the subset of an index for the given distinct texts (rows of `MEMBER_COLUMNS`) and return its path."""

    def restrict_shard(members: pa.Table) -> pa.Table:
        number = members["shard"][0].as_py()
        metadata = np.zeros(len(members), HIT_DTYPE)
        members = members.sort_by("lot")
        for name in MEMBER_COLUMNS:
            metadata[name] = members[name]
        shard = _read_shard(index_path, number).only(metadata["entry"] % MAX_TEXTS)
        return pa.table(
            _shard_to_record_batch(
                number, shard, members=pa.array([metadata.tobytes()])
            )
        )

    by_shard = (
        members_df.withColumn("shard", F.shiftright("entry", SLOT_BITS))
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    restricted_path = new_scratch_path(members_df.sparkSession, "index")
    _write_shards(
        by_shard.applyInArrow(restrict_shard, f"{_SHARD_SCHEMA}, members binary"),
        restricted_path,
    )
    return restricted_path


def terms_of(index_path: str, entries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distinct terms of each entry. If `entries` is sorted, each shard is read at most once."""
    for number, shard_entries in groupby(
        entries.tolist(), lambda entry: entry >> SLOT_BITS
    ):
        yield from _read_shard(index_path, number).terms_of(
            np.fromiter(shard_entries, np.int64) % MAX_TEXTS
        )


def lookup_members(restricted_path: str, entries: np.ndarray) -> np.ndarray:
    """Look up entries in a restricted index and return them as unscored hits. Missing entries are all zeros."""
    results = np.zeros(len(entries), HIT_DTYPE)
    lookup_keys = pa.array(entries)
    for [members_buffer] in _read(restricted_path, ["members"]):
        members = np.frombuffer(members_buffer, HIT_DTYPE)
        indices = pc.index_in(lookup_keys, pa.array(members["entry"]))
        results[pc.indices_nonzero(indices.is_valid()).to_numpy()] = members[
            indices.drop_null().to_numpy()
        ]
    return results


def _top_k_hits(
    candidates: list[np.ndarray], depth: int, min_scores: np.ndarray
) -> np.ndarray:
    """Return each query's top `depth` hits in order. Raise `min_scores` in place to the `depth`-th score, if any."""
    hits = np.frombuffer(b"".join(candidates), HIT_DTYPE)
    hash_order = np.argsort(hits["lot"])
    sort_key = hits["query"] * (hits["score"].max(initial=0) + 1) - hits["score"]
    hits = hits.take(hash_order[np.argsort(sort_key[hash_order], kind="stable")])
    counts = np.bincount(hits["query"])
    rank = concat_ranges(np.zeros_like(counts), counts)
    cutoff_hits = hits[rank == depth - 1]
    min_scores[cutoff_hits["query"]] = cutoff_hits["score"]
    return hits.compress(rank < depth)


def search(
    restricted_path: str, query_terms: Sequence[np.ndarray], depth: int
) -> list[np.ndarray]:
    """Return the top `depth` texts in a restricted index that share a term with each query, by descending score."""
    queries = QueryBatch(query_terms)
    candidates = []
    min_scores = np.ones(len(query_terms), np.int64)
    for *shard_buffers, members_buffer in _read(
        restricted_path, [*Shard._fields, "members"]
    ):
        members = np.frombuffer(members_buffer, HIT_DTYPE)
        for query_offset, scores in Shard.from_bytes(*shard_buffers).scores(
            queries, len(members)
        ):
            is_hit = (
                scores >= min_scores[query_offset : query_offset + len(scores), None]
            )
            if np.count_nonzero(is_hit) > 2 * depth * len(scores):
                # Slots are sorted by the `lot` tie-breaker, so only the top hits remain even when many scores tie.
                rank_key = (scores << SLOT_BITS) - np.arange(len(members))
                is_hit &= (
                    rank_key >= np.partition(rank_key, -depth, axis=1)[:, -depth, None]
                )
            query, slot = np.divmod(np.flatnonzero(is_hit), len(members))
            hits = members.take(slot)
            hits["query"], hits["score"] = query_offset + query, scores[query, slot]
            candidates.append(hits)
        if sum(map(len, candidates)) >= 2 * depth * len(query_terms):
            candidates = [_top_k_hits(candidates, depth, min_scores)]
    top_hits = _top_k_hits(candidates, depth, min_scores)
    return np.split(
        top_hits, np.searchsorted(top_hits["query"], np.arange(1, len(query_terms)))
    )
