"""Pack context windows in parallel, filling each with the top-ranked unused neighbours of its seed document.

Each document fills as many whole windows as it can. Its remaining tokens, the *tail*, must share a window. The shortest
documents become seeds, one batch per round. Every open window proposes to its seed's top unused hits, every text accepts
the window that ranks it highest, and every window adds the accepting texts in rank order until it is full. Tokens that
don't fit stay unused. A seed queries the index again only when too few of its cached hits remain.

A larger corpus has more seeds per round but barely more rounds, and all state that grows with it stays in DataFrames.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.arrays import lengths_to_offsets, array_from_buffers, to_utf8_buffers
from weirline.llm.columns import deduplicate_by_key, integer_divide
from weirline.llm.prefix_sums import PrefixSums
from weirline.llm.sharded_index import (
    HIT_DTYPE,
    MEMBER_COLUMNS,
    lookup_members,
    restrict_index,
    search,
    terms_of,
)
from weirline.scaling.execution import (
    checkpoint_scope,
    materialise_with_metrics,
    cleanup_shuffle_files,
    staged,
)

# Number of rounds over which the required windows are opened.
WAVES = 10

# The search has stalled once a round places fewer than one piece per this many windows in a wave. By then, the
# remaining texts are mostly large groups of exact or near duplicates that compete for the same few neighbours.
STALLED_AT = 2

# Minimum proposals per window. The depth is otherwise twice the average number of texts per window.
MIN_SEARCH_DEPTH = 16

# Over-fetch factor: the number of hits a seed retrieves per proposal.
_RESERVE = 8

# A text contributes one piece per round, so windows are opened for at most this many of its copies.
_COPIES_PLANNED = 4

# Per-task memory limits: the number of hits and the approximate number of query terms held at a time.
_HITS_AT_ONCE, _TERMS_AT_ONCE = 1 << 18, 1 << 20

_HIT_BYTES = 16
_PROPOSAL_FIELDS = ("score", "entry", "tail", "left")
_CANDIDATE_LIST_SCHEMA = (
    "entry long, window_id long, filled long, hits binary, is_whole boolean, "
    "proposals array<struct<score: long, entry: long, tail: long, left: long>>"
)


def _search_neighbours(
    index: str, unused: str, seeds: np.ndarray, depth: int
) -> list[np.ndarray]:
    def assign_batch_ids(
        queries: Iterable[np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        cumulative_load = 0.0
        for query in queries:
            yield int(cumulative_load), query
            cumulative_load += max(len(query) / _TERMS_AT_ONCE, depth / _HITS_AT_ONCE)

    query_batches = groupby(assign_batch_ids(terms_of(index, seeds)), itemgetter(0))
    results = (
        hits
        for _, batch in query_batches
        for hits in search(unused, [query for _, query in batch], depth + 1)
    )
    return [hits[hits["entry"] != seed][:depth] for seed, hits in zip(seeds, results)]


def _refresh_candidates(
    batches: Iterable[pa.RecordBatch], index: str, unused: str, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each seed's `proposals` and unused `hits` (entry, score pairs). `is_whole` marks an exhaustive hit list."""
    batch_size = math.ceil(_HITS_AT_ONCE / depth / 2)
    for seeds in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, batch.num_rows, batch_size)
    ):
        hit_bytes, byte_offsets = to_utf8_buffers(seeds["hits"].fill_null(b""))
        entries, scores = hit_bytes.view(np.int64).reshape(-1, 2).T
        cached_hits = lookup_members(unused, entries)
        cached_hits["score"], is_unused = scores, cached_hits["left"] > 0
        hit_lists = np.split(
            cached_hits.compress(is_unused),
            lengths_to_offsets(is_unused)[byte_offsets[1:-1] // _HIT_BYTES],
        )
        is_exhaustive = np.array(seeds["is_whole"].fill_null(False))
        requery_indices = np.flatnonzero(
            [len(hits) < depth for hits in hit_lists] & ~is_exhaustive
        )
        for i, hits in zip(
            requery_indices,
            _search_neighbours(
                index,
                unused,
                seeds["entry"].to_numpy()[requery_indices],
                depth * _RESERVE,
            ),
        ):
            hit_lists[i], is_exhaustive[i] = hits, len(hits) < depth * _RESERVE

        hit_counts = np.fromiter(map(len, hit_lists), np.int64)
        all_hits, top_hits = (
            np.frombuffer(b"".join(hits[:end] for hits in hit_lists), HIT_DTYPE)
            for end in (None, depth)
        )
        packed_hits = (
            np.stack([all_hits["entry"], all_hits["score"]], axis=1)
            .view(np.uint8)
            .ravel()
        )
        proposals = pa.StructArray.from_arrays(
            [top_hits[name] for name in _PROPOSAL_FIELDS], _PROPOSAL_FIELDS
        )
        candidate_columns = {
            "hits": array_from_buffers(
                packed_hits, lengths_to_offsets(hit_counts) * _HIT_BYTES
            ).cast(pa.binary()),
            "is_whole": is_exhaustive,
            "proposals": pa.ListArray.from_arrays(
                lengths_to_offsets(hit_counts.clip(max=depth)), proposals
            ),
        }
        yield pa.record_batch(
            {name: seeds[name] for name in ("entry", "window_id", "filled")}
            | candidate_columns
        )
        pa.default_memory_pool().release_unused()


def _available_tail_tokens() -> Column:
    """Return the unplaced tail tokens of a text's current copy. `left` is the total across all its copies."""
    return (F.col("left") - 1) % F.col("tail") + 1


def _with_new_seeds(texts: DataFrame, seed_rank_limit: int) -> DataFrame:
    """Open a window for each of the `seed_rank_limit` shortest texts that has unplaced tokens and no open window."""
    is_new, left = F.col("is_new"), F.col("left")
    flagged_df = texts.withColumn(
        "is_new",
        (F.col("rank") < seed_rank_limit) & (left > 0) & (F.col("filled") == 0),
    )
    seed_updates = {
        "filled": _available_tail_tokens(),
        "left": left - _available_tail_tokens(),
        "window_id": F.xxhash64("lot", left),
    }
    return flagged_df.withColumns(
        {
            name: F.when(is_new, value).otherwise(F.col(name))
            for name, value in seed_updates.items()
        }
    )


def _place_pieces(
    texts: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Return the pieces placed in one round: the tails of new seeds and the accepted proposals, truncated to fit."""
    filled, offset = F.col("filled"), F.col("offset")
    proposals_df = candidates.selectExpr(
        "entry AS seed", "window_id", "filled", "posexplode(proposals) AS (place, hit)"
    )
    accepted_df = deduplicate_by_key(
        proposals_df.select("*", "hit.*"),
        "entry",
        "place",
        F.desc("score"),
        "window_id",
    )
    preceding_tokens = (
        F.sum(_available_tail_tokens()).over(
            Window.partitionBy("seed").orderBy("place")
        )
        - _available_tail_tokens()
    )
    placed_df = accepted_df.withColumn("offset", filled + preceding_tokens).filter(
        offset < window_size
    )
    seed_columns = {
        "seed": F.col("entry"),
        "offset": F.lit(0),
        "left": F.col("left") + filled,
    }
    length = F.least(_available_tail_tokens(), window_size - offset).alias("length")
    columns = "seed", "window_id", "entry", "tail", "left", offset, length
    return placed_df.select(*columns).union(
        texts.filter("is_new").withColumns(seed_columns).select(*columns)
    )


def _update_remaining_texts(
    texts: DataFrame, pieces: DataFrame, window_size: int
) -> DataFrame:
    """Apply a round's placements and return the texts that still have unplaced tokens or an open window."""
    neighbour_pieces = pieces.filter(F.col("offset") > 0)
    length = F.col("length")
    deltas = neighbour_pieces.select(
        "entry", (-length).alias("left")
    ), neighbour_pieces.selectExpr("seed AS entry", "length AS filled")
    updated_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), deltas, texts)
        .groupBy("entry")
        .agg(
            *(F.max(name).alias(name) for name in ("lot", "tail", "rank", "window_id")),
            F.sum("left").alias("left"),
            (F.sum("filled") % window_size).alias("filled"),
        )
    )
    return updated_df.filter(F.col("left") + F.col("filled") > 0)


def _build_candidate_lists(
    index: str,
    texts: DataFrame,
    previous_candidates: DataFrame,
    num_seeds: int,
    depth: int,
) -> DataFrame:
    """Update `previous_candidates` with `_refresh_candidates` for the `num_seeds` open windows."""
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism, num_seeds // 64
    )
    num_partitions = max(
        math.ceil(2 * num_seeds * depth / _HITS_AT_ONCE), parallelism, 1
    )
    unused = restrict_index(
        index, texts.filter(F.col("left") > 0).select(*MEMBER_COLUMNS), num_partitions
    )
    open_windows = texts.filter(F.col("filled") > 0).select(
        "entry", "window_id", "filled"
    )
    combined_df = open_windows.unionByName(
        previous_candidates.select("entry", "hits", "is_whole"),
        allowMissingColumns=True,
    )
    merge_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in combined_df.columns[1:]
    )
    seeds_df = (
        combined_df.repartitionByRange(num_partitions, "entry")
        .groupBy("entry")
        .agg(*merge_exprs)
        .filter(F.isnotnull("filled"))
    )
    refresh = partial(_refresh_candidates, index=index, unused=unused, depth=depth)
    return seeds_df.sortWithinPartitions("entry").mapInArrow(
        refresh, _CANDIDATE_LIST_SCHEMA
    )


def fill_windows(index: str, texts: DataFrame, window_size: int) -> DataFrame:
    """Pack document tails into windows and return one row per placed piece.

    Each row has the source `entry` and `copy`, the piece's start counted from the end of the text (`from_end`), its
    `length`, and its target `window_id` and `offset`.

    `texts` holds the distinct index entries with their `lot`, `tokens` and number of `copies`. Copies are consumed in
    descending order. A text is assigned to the window that ranks it highest, with ties broken by highest score and then
    lowest window id. Tokens still unused when the search stalls are not placed.
    """
    tail = F.col("tail")
    left = F.col("left")
    filled = F.col("filled")
    tails_df = texts.withColumn("tail", F.col("tokens") % window_size).filter(tail > 0)
    texts, corpus_metrics = materialise_with_metrics(tails_df, count=F.count("*"))
    prefix_sums = PrefixSums(texts, ["tokens", "lot"], "tail", texts)
    windows_needed = max(prefix_sums.total / window_size, 1)
    wave_size = math.ceil(windows_needed / WAVES)
    depth = max(
        MIN_SEARCH_DEPTH, math.ceil(2 * corpus_metrics["count"] / windows_needed)
    )
    initial_state = (
        "rows_before AS rank",
        "copies * tail AS left",
        "0L AS filled",
        "0L AS window_id",
    )
    texts = prefix_sums.rows.selectExpr("entry", "lot", "tail", *initial_state)

    overflow_tokens = F.sum(
        F.least(left, tail * _COPIES_PLANNED) - (window_size - filled) % window_size
    )
    pieces_by_round = []
    seed_rank_limit = wave_size
    candidates = texts.sparkSession.createDataFrame([], _CANDIDATE_LIST_SCHEMA).limit(0)
    with ExitStack() as stack:
        while True:
            cleanup_shuffle_files(texts.sparkSession)
            seeded_df = _with_new_seeds(texts, seed_rank_limit)
            texts, round_metrics = materialise_with_metrics(
                seeded_df, seeds=F.count_if(filled > 0), homeless=overflow_tokens
            )
            with stack.pop_all(), checkpoint_scope(texts.sparkSession):
                candidates = stack.enter_context(
                    staged(
                        _build_candidate_lists(
                            index, texts, candidates, round_metrics["seeds"], depth
                        )
                    )
                )
            pieces, piece_metrics = materialise_with_metrics(
                _place_pieces(texts, candidates, window_size), count=F.count("*")
            )
            pieces_by_round.append(pieces)
            next_wave_size = max(
                min(
                    wave_size,
                    corpus_metrics["count"] - seed_rank_limit,
                    math.ceil((round_metrics["homeless"] or 0) / window_size),
                ),
                0,
            )
            if (
                piece_metrics["count"] * STALLED_AT < wave_size
                and next_wave_size < wave_size
            ):
                break
            texts, seed_rank_limit = (
                _update_remaining_texts(texts, pieces, window_size),
                seed_rank_limit + next_wave_size,
            )
    copy = (integer_divide(left - 1, tail) + 1).alias("copy")
    from_end = _available_tail_tokens().alias("from_end")
    return reduce(DataFrame.union, pieces_by_round).select(
        "entry", copy, from_end, "length", "window_id", "offset"
    )
