"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Scores are exact inner products of quantised vectors. Positives and negatives are both found by top-k search within a
score range. Each anchor block is paired with each shard of rows. Precomputed angles bound every score, and only rows
whose bounds overlap a range are scored. The bounds are conservative, so the result matches a brute-force search.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.angles import (
    compute_angles,
    to_padded_matrix,
    fit_directions,
    score_bounds,
)
from weirline.llm.arrays import lengths_to_offsets
from weirline.llm.columns import AliasedTable, deduplicate_by_key, integer_divide
from weirline.scaling.execution import (
    checkpoint_scope,
    materialise,
    materialise_with_metrics,
)
from weirline.scaling.groups import top_n_per_key

# Inner products fit in 64 bits as long as the vectors' squared norms are below this limit.
_MAX_SCORE = 9 * 10**18

# Approximate number of vector components per shard. Each task also holds a quarter as many anchor components.
_SHARD_COMPONENTS = 1 << 22

_SCORE_RANGE_TYPE = (
    "struct<low: bigint, high: bigint, positive_id: bigint, positive_score: bigint>"
)
_HITS_SCHEMA = f"anchor_id bigint, wanted {_SCORE_RANGE_TYPE}, id bigint, score bigint"


class Rows(NamedTuple):
    """Quantised vectors sorted by id, with their norms and one column of angles per vector."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int, directions: int) -> "Rows":
        """Build from an Arrow table of indexed rows that is already sorted."""
        ids, labels, norms = (
            table[name].to_numpy() for name in ("id", "label", "norm")
        )
        angles = to_padded_matrix(table["angles"], directions).T.copy()
        return cls(ids, labels, to_padded_matrix(table["vector"], dim), norms, angles)


def find_top_k_candidates(
    lower: np.ndarray,
    upper: np.ndarray,
    score_ranges: list[tuple[int, int]],
    count: int,
) -> np.ndarray:
    """Return the indices whose score bounds could place them in the top `count` of any score range."""
    is_candidate = np.zeros(len(lower), bool)
    for low, high in score_ranges:
        in_range_lower = lower[(lower >= low) & (upper <= high)]
        threshold = (
            np.partition(in_range_lower, -count)[-count]
            if len(in_range_lower) >= count
            else low
        )
        is_candidate |= (upper >= threshold) & (lower <= high)
    return np.flatnonzero(is_candidate)


def _find_top_k_rows(
    anchors: Rows,
    anchor_idx: int,
    rows: Rows,
    score_ranges: list[tuple[int, int]],
    same_label: bool,
    count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and scores of the top `count` rows in each of one anchor's score ranges."""
    is_eligible = ((rows.labels == anchors.labels[anchor_idx]) == same_label) & (
        rows.ids != anchors.ids[anchor_idx]
    )
    lower, upper = score_bounds(
        anchors.angles[:, anchor_idx],
        anchors.norms[anchor_idx],
        rows.angles,
        rows.norms,
    )
    eligible = np.flatnonzero(is_eligible)
    candidates = eligible[
        find_top_k_candidates(lower[eligible], upper[eligible], score_ranges, count)
    ]
    scores = np.einsum(
        "ij,j->i", rows.vectors.take(candidates, axis=0), anchors.vectors[anchor_idx]
    ).astype(np.int64)
    for low, high in score_ranges:
        in_range = np.flatnonzero((scores >= low) & (scores <= high))
        top_k = in_range[np.argsort(-scores[in_range], kind="stable")[:count]]
        yield rows.ids[candidates[top_k]], scores[top_k]


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    shape: tuple[int, int],
    same_label: bool,
    count: int,
) -> pa.Table:
    anchors, rows = Rows.of(block, *shape), Rows.of(shard.sort_by("id"), *shape)
    if max(anchors.norms.max(initial=0), rows.norms.max(initial=0)) < 1 << 15:
        anchors, rows = (
            side._replace(vectors=side.vectors.astype(np.int32))
            for side in (anchors, rows)
        )
    range_lists = block["windows"].combine_chunks()
    score_ranges = range_lists.flatten()
    range_counts = range_lists.value_lengths().to_numpy()
    limits = list(
        zip(
            score_ranges.field("low").to_pylist(),
            score_ranges.field("high").to_pylist(),
        )
    )
    offsets = lengths_to_offsets(range_counts)

    ids, scores = np.zeros((2, len(limits), count), np.int64)
    is_found = np.zeros(ids.shape, bool)
    for anchor_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
        results = _find_top_k_rows(
            anchors, anchor_idx, rows, limits[start:end], same_label, count
        )
        for range_idx, (top_ids, top_scores) in enumerate(results, start):
            slots = range_idx, slice(len(top_ids))
            ids[slots], scores[slots], is_found[slots] = top_ids, top_scores, True
    range_indices = is_found.nonzero()[0]
    hits = [
        np.repeat(anchors.ids, range_counts)[range_indices],
        score_ranges.take(range_indices),
        ids[is_found],
        scores[is_found],
    ]
    return pa.table(hits, ["anchor_id", "wanted", "id", "score"])


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    aliased = AliasedTable(
        embeddings.select(F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "*")
    )
    scaled = F.transform(
        aliased["embedding"], lambda component: component.cast("double") * scale
    )
    # The overflow check also drops null and NaN components: nulls propagate, and Spark orders NaN above any number.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + F.pow(F.abs(component) + 1, 2)
    )
    quantised_df = aliased.rows.filter(squared_norm_bound < float(_MAX_SCORE)).select(
        aliased["vec_id"].cast("long").alias("id"),
        aliased["label"].cast("long").alias("label"),
        F.transform(scaled, lambda component: F.floor(component)).alias("vector"),
        aliased["is_anchor"].alias("is_anchor"),
    )
    return deduplicate_by_key(
        quantised_df.dropna(subset=["id", "label"]),
        "id",
        "label",
        "vector",
        F.desc("is_anchor"),
    )


class _AngleIndex:
    """A materialised index of vectors with their norms and their angles to reference directions fitted on a sample."""

    def __init__(
        self,
        quantised_df: DataFrame,
        directions: int,
        sample_size: int,
        shard_rows: int | None,
    ):
        metric_exprs = {
            "count": F.count("*"),
            "anchors": F.count_if("is_anchor"),
            "width": F.max(F.size("vector")),
        }
        df, metrics = materialise_with_metrics(quantised_df, **metric_exprs)
        dim = metrics["width"] or 1
        shard_rows = shard_rows or math.ceil(_SHARD_COMPONENTS / (dim + directions))
        sample = (
            df.orderBy(F.xxhash64("id"))
            .limit(min(sample_size, shard_rows))
            .select("vector")
            .toArrow()
        )
        references = fit_directions(to_padded_matrix(sample["vector"], dim), directions)

        @F.arrow_udf("array<float>")
        def angles_udf(vectors: pa.Array) -> pa.Array:
            values = compute_angles(references, to_padded_matrix(vectors, dim)).ravel()
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * directions, values
            )

        norm = F.sqrt(
            F.aggregate(
                "vector", F.lit(0.0), lambda acc, component: acc + component * component
            )
        )
        self.rows = materialise(
            df.withColumns({"norm": norm, "angles": angles_udf("vector")})
        )
        self._shape = dim, directions
        self._shards = max(
            math.ceil(metrics["count"] / shard_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        self._blocks = max(math.ceil(4 * metrics["anchors"] / shard_rows), 1)

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Return the `id`, `score` and `rank` of the top `count` rows for each score range in the anchors' `windows`."""

        def assign_tiles(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            # Re-alias the columns, or Spark prunes those that both sides of a cogroup share from the same DataFrame.
            replicated_df = (
                df.toDF(*df.columns)
                .withColumn(bucket_col, F.pmod(F.xxhash64("id"), num_buckets))
                .withColumn(replica_col, replica_id)
            )
            return replicated_df.withColumn(
                "tile", F.col("block").cast("long") * self._shards + F.col("shard")
            )

        blocks = assign_tiles(
            anchors, "block", self._blocks, "shard", self._shards
        ).groupBy("tile")
        shards = assign_tiles(
            self.rows, "shard", self._shards, "block", self._blocks
        ).groupBy("tile")
        search_tile = partial(
            _search_tile, shape=self._shape, same_label=same_label, count=count
        )
        hits = blocks.cogroup(shards).applyInArrow(
            lambda block, shard: search_tile(block, shard), _HITS_SCHEMA
        )
        hits = hits.select(
            "anchor_id", "wanted.positive_id", "wanted.positive_score", "id", "score"
        )
        return top_n_per_key(
            hits, ["anchor_id", "positive_id"], [F.desc("score"), "id"], count, "rank"
        )


def _percent_of(score: Column, percent: int, rounding_offset: int) -> Column:
    return integer_divide(score.cast("decimal(20, 0)") * percent + rounding_offset, 100)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    directions: int = 16,
    sample_size: int = 4096,
    shard_rows: int | None = None,
) -> DataFrame:
    """Mine triplets for the rows matching `is_anchor`, given `vec_id`, `embedding` and integer `label` columns.

    Each component x is quantised to floor(`scale` * x). Rows are ranked by inner product with the anchor, with ties
    broken by the smaller id. An anchor's `positives` are the top other rows with the same label. For each positive, the
    `negatives` are the top rows with a different label that score within `percent_range` of its score, so a positive
    that scores below zero has none. Returns `anchor_id`, `positive_id`, `rank`, `negative_id` and both scores.

    The reference `directions` are fitted on at most `sample_size` rows, and each task holds about `shard_rows` rows.
    These three parameters affect performance only.

    A row is dropped if its id, label, vector or any component is null, a component isn't finite, or its squared norm
    is close to overflowing 64 bits. Rows are deduplicated by id, keeping the smallest label and vector. Shorter
    vectors, including empty ones, are zero-padded. Other columns are ignored, and empty input returns no rows.
    """
    min_percent, max_percent = percent_range
    if (
        min(positives, negatives, directions) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "counts must be at least 1, and percent_range must rise within 0 to 100"
        )
    with checkpoint_scope(embeddings.sparkSession) as retain:
        index = _AngleIndex(
            _quantise_embeddings(embeddings, is_anchor, scale),
            directions,
            sample_size,
            shard_rows,
        )
        anchors = index.rows.filter("is_anchor")
        score = F.col("score")
        full_range = F.struct(*map(F.lit, (-_MAX_SCORE, _MAX_SCORE, 0, 0))).cast(
            _SCORE_RANGE_TYPE
        )
        positives_df = index.search(
            anchors.withColumn("windows", F.array(full_range)), True, positives
        )

        score_range = F.struct(
            _percent_of(score, min_percent, 99),
            _percent_of(score, max_percent, 0),
            "id",
            score,
        ).cast(_SCORE_RANGE_TYPE)
        ranges_df = (
            positives_df.filter(score >= 0)
            .groupBy("anchor_id")
            .agg(F.collect_list(score_range))
            .toDF("id", "windows")
        )
        triplets = index.search(
            anchors.join(materialise(ranges_df), "id"), False, negatives
        )
        result_df = triplets.select(
            "anchor_id", "positive_id", "rank", "id", "positive_score", "score"
        )
        return retain(
            result_df.withColumnsRenamed(
                {"id": "negative_id", "score": "negative_score"}
            )
        )
