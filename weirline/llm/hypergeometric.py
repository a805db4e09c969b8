"""Allocation of exact quotas to shards, matching the distribution of a full random shuffle using only counts.

If all items were shuffled and split in two, the count of each category (`colour`) in the first part would follow a
multivariate hypergeometric distribution. Sampling those counts and bisecting recursively allocates every category to
the shards without moving any data (Sanders et al., "Efficient parallel random sampling", ACM TOMS 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.columns import let, integer_divide, uniform

# By Hoeffding's bound, the probability mass beyond this multiple of sqrt(n) from the mean is less than e^-49.
_SUPPORT_RADIUS_FACTOR = 5
_LEVELS_PER_STAGE = 6
_SHUFFLE_ROUNDS = 24


def sample_hypergeometric(
    num_good: Column, num_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in `draws` draws without replacement. Deterministic for a given `seed`.

    Uses the Gumbel-max trick: the argmax of log probability plus Gumbel noise follows the target distribution exactly.
    """
    mean = draws.cast("double") * num_good / F.greatest(num_good + num_bad, F.lit(1))
    radius = _SUPPORT_RADIUS_FACTOR * F.sqrt(F.least(num_good, num_bad, draws))
    min_outcome = F.greatest(F.floor(mean - radius), draws - num_bad, F.lit(0))
    max_outcome = F.least(F.ceil(mean + radius), num_good, draws)

    def update_argmax(state: Column, outcome: Column) -> Column:
        score = state["log_odds"] - F.log(-F.log(uniform(seed, outcome)))
        pmf_ratio = (
            (num_good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (num_bad - draws + outcome + 1)
        )
        best = F.greatest(
            state["best"], F.struct(score.alias("score"), outcome.alias("outcome"))
        )
        return F.struct(
            (state["log_odds"] + F.log(pmf_ratio)).alias("log_odds"), best.alias("best")
        )

    initial_best = F.struct(
        F.lit(float("-inf")).alias("score"), min_outcome.alias("outcome")
    )
    initial_state = F.struct(F.lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return F.aggregate(
        F.sequence(min_outcome, max_outcome), initial_state, update_argmax
    )["best"]["outcome"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` through a random permutation of 0 to `size` - 1, using the swap-or-not shuffle (Hoang et al.)."""

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - position, size)
        return F.when(
            F.xxhash64(seed, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _allocation_struct(category: Column, offset: Column, count: Column) -> Column:
    return F.struct(
        category.alias("colour"), offset.alias("first"), count.alias("count")
    )


def _split_node(total_items: int, shards: int, seed: int) -> Column:
    """Split a node holding the `shares` of shards [`low`, `high`) into two children. Leaves are returned unchanged."""
    low = F.col("low")
    high = F.col("high")
    allocations = F.col("shares")
    middle = F.shiftright(low + high, 1)

    def shard_offset(shard: Column) -> Column:
        return integer_divide(shard.cast("decimal(18, 0)") * total_items, shards)

    def sample_category(state: Column, alloc: Column) -> Column:
        remaining = state["items"] - alloc["count"]
        category_seed = F.xxhash64(F.lit(seed), low, high, alloc["colour"])
        sampled_count = sample_hypergeometric(
            alloc["count"], remaining, state["draws"], category_seed
        )
        return let(
            sampled_count,
            lambda count: build_state(
                remaining, state["draws"] - count, F.array_append(state["drawn"], count)
            ),
        )

    def build_state(remaining: Column, draws: Column, sampled_counts: Column) -> Column:
        return F.struct(
            remaining.alias("items"),
            draws.alias("draws"),
            sampled_counts.alias("drawn"),
        )

    def build_node(start: Column, end: Column, node_allocations: Column) -> Column:
        non_empty = F.filter(node_allocations, lambda alloc: alloc["count"] > 0)
        return F.struct(
            start.alias("low"), end.alias("high"), non_empty.alias("shares")
        )

    def build_children(left_counts: Column) -> Column:
        left = F.zip_with(
            allocations,
            left_counts,
            lambda alloc, count: _allocation_struct(
                alloc["colour"], alloc["first"], count
            ),
        )
        right = F.zip_with(
            allocations,
            left_counts,
            lambda alloc, n: _allocation_struct(
                alloc["colour"], alloc["first"] + n, alloc["count"] - n
            ),
        )
        return F.array(build_node(low, middle, left), build_node(middle, high, right))

    start = shard_offset(low)
    initial_state = build_state(
        shard_offset(high) - start,
        shard_offset(middle) - start,
        F.array().cast("array<long>"),
    )
    children = let(
        F.aggregate(allocations, initial_state, sample_category)["drawn"],
        build_children,
    )
    return F.when(high - low > 1, children).otherwise(
        F.array(build_node(low, high, allocations))
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Distribute each `colour`'s `quota` of items across the shards, so that shard totals differ by at most one.

    Returns `shard`, `colour`, `first` and `count`: the shard gets `count` items of that category from offset `first`.
    A category's ranges are disjoint and cover its quota exactly. Each tree node holds one count per non-empty category.
    """
    total_items = quotas.agg(F.sum("quota")).first()[0] or 0
    root_allocation = _allocation_struct(
        F.col("colour"), F.lit(0).cast("long"), F.col("quota").cast("long")
    )
    nodes = quotas.filter(F.col("quota") > 0).agg(
        F.sort_array(F.collect_list(root_allocation)).alias("shares")
    )
    nodes = nodes.withColumns(
        {"low": F.lit(0).cast("long"), "high": F.lit(shards).cast("long")}
    )
    children = _split_node(total_items, shards, seed)
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline_outer(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes.select(F.col("low").cast("int").alias("shard"), F.inline("shares"))
