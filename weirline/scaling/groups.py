"""Order-dependent per-group statistics for groups of any size.

Window functions and exact percentiles need a whole group in one task. `apply_by_group_size` counts each group's
rows and allows this only for small groups. Larger groups are range-partitioned, with the same exact results.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.scaling.execution import materialise
from weirline.scaling.joins import lookup_join

MAX_GROUP_ROWS = 200_000

# An aggregate function that can merge its own partial results (sum, min or max), paired with its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum rows per group for a single task, as configured by `spark.weirline.maxGroupRows`."""
    return int(
        df.sparkSession.conf.get("spark.weirline.maxGroupRows", str(MAX_GROUP_ROWS))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, count: int, rank_col: str
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_col`. Null keys are treated as equal.

    Spark applies a small rank limit inside each map task (a partial WindowGroupLimit), so each task
    shuffles at most `count` rows per key, regardless of skew.
    """
    # Leading with a hash lets both sorts compare a single number instead of long keys with a common prefix.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= count
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


class GroupOps(ABC):
    """Operations on rows grouped by `keys`. Null keys form their own groups."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""

    @abstractmethod
    def with_running(
        self, df: DataFrame, order_by: Sequence, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates within each group, up to and including the current row."""

    @abstractmethod
    def with_median(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add each group's exact median of the non-null `value` as `output_col`."""

    @abstractmethod
    def quantiles(
        self, counts_df: DataFrame, levels: Mapping[str, float], *aggregates: Column
    ) -> DataFrame:
        """Compute per-group interpolated quantiles of `value` with frequency `weight`, plus any extra aggregates."""


class SingleTaskGroupOps(GroupOps):
    """Operations for groups that are known to fit in a single task."""

    def with_totals(self, df, **aggregates):
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_running(self, df, order_by, **aggregates):
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    def with_median(self, df, value, output_col):
        return self.with_totals(df, **{output_col: F.percentile(value, 0.5)})

    def quantiles(self, counts_df, levels, *aggregates):
        values = F.percentile("value", list(levels.values()), F.col("weight"))
        return counts_df.groupBy(*self.keys).agg(
            *aggregates, *(values[i].alias(name) for i, name in enumerate(levels))
        )


class RangePartitionedGroupOps(GroupOps):
    """Operations for groups of any size. A task processes one range of a group, or one summary row per range."""

    def _attach(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        # Join on a struct for null safety: null struct fields compare equal, unlike plain join keys.
        join_key = F.struct(*self.keys)
        lookup_df = group_stats.withColumn("_key", join_key).drop(*self.keys)
        return lookup_join(df.withColumn("_key", join_key), lookup_df, ["_key"]).drop(
            "_key"
        )

    def with_totals(self, df, **aggregates):
        totals = df.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return self._attach(df, totals)

    def with_running(self, df, order_by, **aggregates):
        # Range boundaries are sampled, so materialise to ensure both downstream branches see the same partitions.
        partitioned_df = materialise(
            df.repartitionByRange(*self.keys, *order_by).withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    **{name: value for name, (_, value) in aggregates.items()},
                }
            )
        )
        prior_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = (
            partitioned_df.groupBy(*self.keys, "_slice")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {
                    name: agg_fn(name).over(prior_window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )
            .withColumn("_carried", F.lit(True))
        )
        # Seed each partition with an extra first row per group, holding the aggregate of all preceding partitions.
        partition_window = Window.partitionBy("_slice", *self.keys).orderBy(
            F.desc_nulls_last("_carried"), *order_by
        )
        running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            partitioned_df.unionByName(prior_totals, allowMissingColumns=True)
            .withColumns(
                {
                    name: agg_fn(name).over(running_window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )
            .filter(F.isnull("_carried"))
            .drop("_slice", "_carried")
        )

    def with_median(self, df, value, output_col):
        return self._attach(
            df,
            self.quantiles(
                materialise(count_values(df, self.keys, value)), {output_col: 0.5}
            ),
        )

    def quantiles(self, counts_df, levels, *aggregates):
        ranked_df = self.with_running(
            self.with_totals(counts_df, _size=F.sum("weight")),
            ["value"],
            _through=(F.sum, F.col("weight")),
        )

        def value_at(rank: Column) -> Column:
            return F.min(F.when(F.col("_through") > rank, F.col("value")))

        def interpolate_quantile(level: float) -> Column:
            position = (F.col("_size") - 1) * level
            lower = value_at(F.floor(position))
            upper = value_at(F.ceil(position))
            return lower + (upper - lower) * F.max(position - F.floor(position))

        quantile_cols = (
            interpolate_quantile(level).alias(name) for name, level in levels.items()
        )
        return ranked_df.groupBy(*self.keys).agg(*aggregates, *quantile_cols)


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct values as `value`, with their row counts as `weight`."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Materialise `df` and split it into groups that fit in one task and larger groups (None if there are none)."""
    df = materialise(df)
    hashed_df = df.withColumn("_group", F.xxhash64(*keys))
    large_groups = (
        hashed_df.groupBy("_group")
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > get_max_group_rows(df))
    )
    if large_groups.isEmpty():
        return df, None
    joined_df = lookup_join(hashed_df, large_groups, ["_group"])
    return joined_df.filter(F.isnull("_rows")).select(df.columns), joined_df.filter(
        F.isnotnull("_rows")
    ).select(df.columns)


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], func: Callable[[DataFrame, GroupOps], DataFrame]
) -> DataFrame:
    """Apply `func` to all groups, passing the `GroupOps` implementation appropriate for their size."""
    small_groups, large_groups = split_by_group_size(df, keys)
    result = func(small_groups, SingleTaskGroupOps(keys))
    return (
        result
        if large_groups is None
        else result.unionByName(func(large_groups, RangePartitionedGroupOps(keys)))
    )
