"""Find edges between connected components within LSH buckets, without materialising all of a bucket's pairs.

A *member* is a row of `bucket`, `band`, `node`, the node's current `component`, and its `load`, which is 1 except for
long texts. Each bucket is split into tiles of bounded load, and each *tile pair* (two tiles, or one with itself) is
compared inside a task. The first pass compares only signatures; the second verifies the texts of the candidates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    to_utf8_buffers,
)
from weirline.llm.probminhash import (
    REGISTER_DTYPE,
    SimilarityConfig,
    build_shingle_bags,
)
from weirline.scaling.execution import materialise, staged
from weirline.scaling.joins import bloom_prefilter, salted_join

_BYTES_PER_LOAD_UNIT = 16 << 10
_PAIR_BATCH_SIZE = 1 << 14
_TILE_PAIR_KEY = ("bucket", "band", "low", "high")


def estimate_load(text: Column) -> Column:
    """Estimate how many units of tile capacity a text uses."""
    return F.floor(F.octet_length(text) / _BYTES_PER_LOAD_UNIT) + 1


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Materialise the members of buckets that span more than one component.

    Adds `main`, the bucket's largest `component` and its `load`, and `rest`, the total load of the other components.
    """
    members = materialise(members.drop("main", "rest"))
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    largest = F.max(F.struct("load", "component"))
    rest_load = F.sum("load") - F.max("load")
    buckets = (
        component_loads.groupBy("bucket")
        .agg(largest.alias("main"), rest_load.alias("rest"))
        .filter(F.col("rest") > 0)
    )
    return materialise(salted_join(members, buckets, ["bucket"], "inner"))


def _exclusive_shingle_ratio(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each node's `odds`: the weight of its component-exclusive shingles divided by that of its shared ones.

    The similarity of two of these texts from different components is at most 1 / (1 + the sum of their odds).
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingles, weights = zip(
                *build_shingle_bags(batch["text"], config.shingle_words)
            )
            rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(weights)), list(map(len, weights)))
            )
            rows = rows.append_column(
                "shingle", pa.array(np.concatenate(shingles).view(np.int64))
            )
            yield rows.append_column("weight", pa.array(np.concatenate(weights)))

    with staged(
        texts.mapInArrow(
            explode_shingles, "node long, component long, shingle long, weight double"
        )
    ) as exploded:
        shingle_flags = exploded.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("shared")
        )
        shared = materialise(shingle_flags.filter("shared").select("shingle"))
        shared_rows = salted_join(
            bloom_prefilter(exploded, F.col("shingle"), shared),
            shared,
            ["shingle"],
            "inner",
        )
        return materialise(
            shared_rows.groupBy("node").agg((1 / F.sum("weight") - 1).alias("odds"))
        )


def _prune_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized buckets that provably have no edge to another component.

    This eliminates buckets of otherwise dissimilar texts that share a passage.
    """
    is_oversized = F.col("rest") > config.tile_texts
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    odds = _exclusive_shingle_ratio(
        oversized.select("node", "component").distinct().join(texts, "node"), config
    )
    candidates = oversized.join(
        odds.filter(F.col("odds") <= config.max_odds), "node", "semi"
    )
    return members.filter(~is_oversized).unionByName(
        _find_unresolved_buckets(candidates)
    )


def _assign_tile_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each member to a `tile` and emit a row for every tile pair (`low`, `high`) that includes that tile.

    In a multi-tile bucket, the largest component gets dedicated tiles that are never paired with each other. This
    keeps the work linear when a huge component shares its buckets with only a few other nodes.
    """
    main_load = F.col("main.load")
    rest_load = F.col("rest")
    is_tiled = main_load + rest_load > config.tile_texts
    mixed_tiles = F.ceil(rest_load / config.tile_texts)
    main_tiles = F.when(is_tiled, F.ceil(main_load / config.tile_texts)).otherwise(0)
    in_main_tile = is_tiled & (F.col("component") == F.col("main.component"))
    node_hash = F.xxhash64("node")
    tile = F.when(in_main_tile, mixed_tiles + F.pmod(node_hash, main_tiles)).otherwise(
        F.pmod(node_hash, mixed_tiles)
    )
    other_tiles = F.sequence(
        F.lit(0).cast("long"),
        mixed_tiles + F.when(in_main_tile, 0).otherwise(main_tiles) - 1,
    )
    assignments = members.withColumn("tile", tile).withColumn(
        "other", F.explode(other_tiles)
    )
    assignments = assignments.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    return assignments.select(*_TILE_PAIR_KEY, "tile", "node", "component", "signature")


def _group_by_tile_pair(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*_TILE_PAIR_KEY)
        .agg(F.collect_list(F.struct(*df.columns)).alias("seats"))
        .select("seats")
    )


def _candidate_pair_mask(
    members: pa.StructArray, config: SimilarityConfig
) -> np.ndarray:
    """Return a boolean matrix over a tile pair's members that marks each candidate pair once.

    Candidates are in different components and have sufficiently similar signatures. A pair that shares several
    buckets is only marked in the first.
    """
    first_row = members[0]
    tiles = members.field("tile").to_numpy()
    components = members.field("component").to_numpy()
    band, low, high = (first_row[name].as_py() for name in ("band", "low", "high"))
    registers = (
        to_utf8_buffers(members.field("signature"))[0]
        .view(REGISTER_DTYPE)
        .reshape(len(members), -1)
        .T
    )
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)
    right_registers = np.ascontiguousarray(registers[:, right])
    mask = np.zeros((len(members), len(members)), bool)
    for chunk in np.array_split(left, len(left) * len(right) // _PAIR_BATCH_SIZE + 1):
        matches = (
            np.ascontiguousarray(registers[:, chunk])[:, :, None]
            == right_registers[:, None, :]
        )
        earlier_bands = matches.reshape(
            config.bands, config.band_registers, len(chunk), len(right)
        )[:band]
        is_similar = matches.sum(axis=0, dtype=np.uint16) >= config.min_agreement
        mask[np.ix_(chunk, right)] = is_similar & ~earlier_bands.all(axis=1).any(axis=0)
    mask &= components[:, None] != components
    return np.triu(mask) if low == high else mask


def _find_spanning_edges(
    members: pa.StructArray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the component pairs connected by verified matches in a tile pair, skipping any already connected."""
    bags = list(build_shingle_bags(members.field("text"), config.shingle_words))
    vocabulary, shingle_ids = np.unique(
        np.concatenate([bag.shingles for bag in bags]), return_inverse=True
    )
    weights = np.concatenate([bag.weights for bag in bags])
    sizes = np.array([len(bag.weights) for bag in bags])
    offsets = lengths_to_offsets(sizes)
    src_weights = np.zeros(len(vocabulary))
    components = members.field("component").to_numpy().copy()

    def filter_by_overlap(src: int, candidates: np.ndarray) -> np.ndarray:
        src_ids = shingle_ids[offsets[src] : offsets[src + 1]]
        dst_indices = concat_ranges(offsets[candidates], sizes[candidates])
        src_weights[src_ids] = bags[src].weights
        matched = src_weights[shingle_ids[dst_indices]]
        starts = lengths_to_offsets(sizes[candidates])[:-1]
        src_weights[src_ids] = 0
        overlaps = (
            np.add.reduceat(shared, starts)
            for shared in (matched, weights[dst_indices] * (matched > 0))
        )
        with np.errstate(divide="ignore"):
            return candidates[
                sum(1 / overlap - 1 for overlap in overlaps) <= config.max_odds
            ]

    for src, is_candidate in enumerate(_candidate_pair_mask(members, config)):
        if len(
            candidates := np.flatnonzero(is_candidate & (components != components[src]))
        ):
            for dst in filter_by_overlap(src, candidates):
                if components[dst] != components[src] and config.links(
                    bags[src], bags[dst]
                ):
                    yield components[src], components[dst]
                    components[components == components[dst]] = components[src]


def find_cross_component_edges(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return edges (`a`, `b`) sufficient to connect all components that have matching members in the same bucket.

    `signatures` and `texts` are materialised DataFrames with the `signature` and the `text` of each `node`.
    """

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = (
                _candidate_pair_mask(tile_pair.values, config)
                for tile_pair in batch["seats"]
            )
            is_candidate = np.concatenate(
                [mask.any(axis=0) | mask.any(axis=1) for mask in masks]
            )
            yield pa.RecordBatch.from_struct_array(
                batch["seats"].flatten().filter(is_candidate)
            )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile_pair in batch["seats"]
                for edge in _find_spanning_edges(tile_pair.values, config)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    assignments = _assign_tile_pairs(
        _prune_members(_find_unresolved_buckets(members), texts, config).join(
            signatures, "node"
        ),
        config,
    )
    candidates = _group_by_tile_pair(assignments).mapInArrow(
        filter_candidates, assignments.schema
    )
    return _group_by_tile_pair(candidates.join(texts, "node")).mapInArrow(
        verify_candidates, "a long, b long"
    )
