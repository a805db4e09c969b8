"""Mix sources by target weight into shuffled shards, each a representative sample of the mixture."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.building import first_match
from weirline.llm.columns import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    AliasedTable,
    integer_divide,
    word_count,
)
from weirline.llm.hypergeometric import permute_index, split_quotas
from weirline.llm.prefix_sums import PrefixSums
from weirline.scaling.execution import materialise
from weirline.scaling.joins import LookupTable, lookup_join

_WORD_END_PATTERN = f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"


class MixResult(NamedTuple):
    """Sampled rows and per-row sampling metadata. `number` uniquely identifies an input row and is the join key."""

    # One row per sampled copy: the input columns plus `number`, `epoch`, `words`, `shard` and `position`.
    copies: DataFrame
    # One row per input row, sampled or not: `number`, `doc_id`, `source`, `size`, `source_size` and `target`.
    accounts: DataFrame


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Return weights that cycle through `pattern`, with sources sorted in code point order and nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(pattern))[source_index % len(pattern)]


def with_targets(sources: DataFrame, scale: float, max_repeats: float) -> DataFrame:
    """Add a `target` word count to `sources`, which has one row per source with `source_size` and `weight`.

    A budget of `scale` times the total size is allocated by weight. Each source is capped at `max_repeats` times its
    own size, and the excess is redistributed to the others. Sources reach their caps in order of size-to-weight ratio,
    so a single pass in that order finds the final allocation per unit of weight.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_repeats)).otherwise(0.0)
    global_window = Window.partitionBy()
    preceding_window = Window.orderBy(F.try_divide(size, weight), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(amount: Column) -> Column:
        return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0.0))

    remaining_words = F.sum(size).over(global_window) * scale - sum_preceding(cap)
    with_rate = sources.withColumn(
        "rate",
        F.try_divide(
            remaining_words, F.sum(weight).over(global_window) - sum_preceding(weight)
        ),
    )
    return with_rate.withColumn(
        "target", F.least(cap, F.max("rate").over(global_window) * weight)
    ).drop("rate")


def _build_sampling_plan(
    doc_metadata: DataFrame,
    weights: Column,
    scale: float,
    max_repeats: float,
    block_words: int,
) -> DataFrame:
    sources = doc_metadata.groupBy("colour", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weights.cast("double"), F.lit(0.0))
    )
    target_words = F.round("target").cast("long")
    start = F.sum("source_size").over(Window.orderBy("colour")) - F.col("source_size")
    plan_columns = {
        "source_start": start,
        "wanted": target_words,
        "quota": integer_divide(target_words + block_words - 1, block_words),
    }
    return (
        with_targets(weighted, scale, max_repeats)
        .withColumns(plan_columns)
        .drop("source", "weight")
    )


def _sample_copies(rows: DataFrame, block_words: int, trim: bool) -> DataFrame:
    """Take the first `wanted` words of each source, cycling through its permuted documents once per epoch."""
    size = F.col("size")
    target_words = F.col("wanted")
    epochs = F.sequence(
        F.lit(0).cast("long"), integer_divide(target_words, F.col("source_size"))
    )
    copies = rows.withColumn("epoch", F.explode(F.when(size > 0, epochs)))
    start = (
        F.col("epoch") * F.col("source_size")
        + F.col("amount_before")
        - F.col("source_start")
    )
    num_words = F.least(size, target_words - start) if trim else size
    midpoint = start + F.shiftright(num_words, 1)
    sampled = copies.filter((start < target_words) & (midpoint < target_words))
    return sampled.withColumns(
        {"words": num_words, "block": integer_divide(midpoint, block_words)}
    )


def _with_shard(
    copies: DataFrame, sources: LookupTable, num_shards: int, seed: int
) -> DataFrame:
    """Assign each copy to a shard.

    Each shard gets one range of a source's permuted blocks. Binning the ranges turns the range join into an equi-join.
    """

    def get_bin(index: Column) -> Column:
        return integer_divide(index, integer_divide(F.col("quota"), num_shards) + 1)

    first = F.col("first")
    last = F.col("first") + F.col("count") - 1
    ranges = sources.join_to(
        split_quotas(sources.rows, num_shards, seed), ["colour"], "inner"
    )
    overlapping_bins = F.explode(F.sequence(get_bin(first), get_bin(last))).alias(
        "cell"
    )
    binned_ranges = ranges.select("colour", "shard", "first", "count", overlapping_bins)
    permuted_block = permute_index(
        F.col("block"), F.col("quota"), F.xxhash64(F.lit(seed), "colour")
    )
    copies = copies.withColumn("draw", F.explode(F.array(permuted_block))).withColumn(
        "cell", get_bin(F.col("draw"))
    )
    return lookup_join(copies, binned_ranges, ["colour", "cell"], "inner").filter(
        F.col("draw").between(first, last)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    scale: float = 1.0,
    max_repeats: float = 2.0,
    trim: bool = False,
    block_words: int = 2048,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> MixResult:
    """Downsample or upsample documents so that each `source` meets its target word count (see `with_targets`).

    `weights` is a mapping from source to weight, or an expression over `source` and `source_size`. Each source is split
    into blocks of words, and a tree of hypergeometric draws divides its exact block count among shards of about
    `shard_words` words. Each shard takes a disjoint range of the permuted blocks and then shuffles its own documents.

    A document is only repeated once all documents in its source have been sampled equally often. Documents are not
    split, so a source can miss its target by half a document. With `trim`, the last document is truncated to meet the
    target exactly.

    A null source is treated like any other, and sources without a positive weight are excluded. Documents with no
    words are never sampled, and a very long document is assigned whole to the shard containing its midpoint. Duplicate
    rows count separately. The result is deterministic for the same rows and `seed`.
    """
    if scale < 0 or max_repeats < 0 or block_words < 1 or shard_words < 1:
        raise ValueError(
            "scale and max_repeats must not be negative, and blocks and shards must hold words"
        )
    if isinstance(weights, Mapping):
        weights = first_match(
            (F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
    table = AliasedTable(docs)
    metadata_columns = {
        "source": table["source"],
        "colour": F.xxhash64(table["source"]),
        "lot": F.xxhash64(F.lit(seed), table.key),
        "doc_id": table.doc_id,
        "doc": table.key,
        "size": word_count(table.text),
    }
    rows = table.rows.withColumns(metadata_columns)
    doc_metadata = materialise(rows.select(*metadata_columns))
    sources = LookupTable(
        _build_sampling_plan(doc_metadata, weights, scale, max_repeats, block_words)
    )
    num_shards = max(
        1, math.ceil((sources.rows.agg(F.sum("wanted")).first()[0] or 0) / shard_words)
    )
    prefix_sums = PrefixSums(rows, ["colour", "lot", "doc"], "size", doc_metadata)

    sampled = _sample_copies(
        sources.join_to(prefix_sums.rows, ["colour"]), block_words, trim
    )
    copies = _with_shard(sampled, sources, num_shards, seed)
    sort_keys = "turn", "rows_before", "epoch"
    copies = copies.withColumn("turn", F.xxhash64(F.lit(seed), "rows_before", "epoch"))
    copies = copies.repartition("shard").sortWithinPartitions("shard", *sort_keys)
    truncated_text = F.array_join(
        F.slice(F.split(table.text, _WORD_END_PATTERN), 1, F.col("words").cast("int")),
        "",
    )
    sampling_metadata = sources.join_to(
        prefix_sums.outline, ["colour"]
    ).withColumnRenamed("rows_before", "number")
    return MixResult(
        table.restore(
            copies,
            text=F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
                table.text
            ),
            number="rows_before",
            epoch="epoch",
            words="words",
            shard="shard",
            position=(
                F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
            ).cast("long"),
        ),
        sampling_metadata.select(
            "number", "doc_id", "source", "size", "source_size", "target"
        ),
    )
