"""Global prefix sums over an ordered DataFrame, without moving all rows to a single partition.

The sort keys are split into ranges. Each range's offset is the total of all preceding ranges, and a window function
computes the running sum within it. The full rows are shuffled once; everything else is computed from their keys.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.columns import array_literal
from weirline.scaling.execution import materialise
from weirline.scaling.groups import get_max_group_rows

# Limits the data collected to the driver: one key and one total per range.
MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 8

# Ranges are hash-partitioned, so using several per shuffle partition reduces skew.
_RANGES_PER_PARTITION = 4


def _find_range_index(key: Column, bounds: list[dict], key_type: str) -> Column:
    """Return the number of sorted `bounds` less than or equal to `key`, using binary search."""
    bounds_array = array_literal(bounds, key_type)
    strides = [1 << power for power in reversed(range(len(bounds).bit_length() or 1))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _assign_ranges_by_sampling(
    outline: DataFrame, order_cols: Sequence[str], amount_col: str
) -> Column:
    """Assign rows to ranges of roughly equal total amount. Sampling affects only partitioning, not the results."""
    num_partitions = int(outline.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_samples = (
        min(MAX_RANGES, _RANGES_PER_PARTITION * num_partitions) * _SAMPLES_PER_RANGE
    )
    weight = F.col(amount_col) + 1
    key = F.struct(*order_cols)
    total_weight = outline.agg(F.sum(weight)).first()[0] or 0
    sample_df = outline.filter(F.rand(0) * total_weight < weight * num_samples).select(
        key.alias("key")
    )
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0,
    )
    bounds = [
        bound.asDict(recursive=True)
        for bound in sample_df.agg(boundary_keys).first()[0]
    ]
    return _find_range_index(
        key, bounds, sample_df.schema["key"].dataType.simpleString()
    )


class PrefixSums:
    """Adds `rows_before` and `amount_before`: the row count and the sum of `amount_col` over all preceding rows.

    `order_cols` must be non-null integers, booleans or structs of them, and `amount_col` must be non-null and
    non-negative. The order of tied rows is unspecified. `outline` is an optional materialised projection of the same
    rows that contains at least those columns.
    """

    def __init__(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        amount_col: str,
        outline: DataFrame | None = None,
    ):
        self._rows = df
        self._order = list(order_cols)
        self._amount = amount_col
        self._outline = (
            materialise(df.select(*order_cols, amount_col))
            if outline is None
            else outline
        )
        self._measure_ranges()
        if self._has_crowded_tie():
            # Splitting a hot key across ranges needs a tie-breaker ID, which is only stable once materialised.
            self._rows = materialise(
                df.withColumn("_tie", F.monotonically_increasing_id())
            )
            self._outline = self._rows.select(*self._outline.columns, "_tie")
            self._order.append("_tie")
            self._measure_ranges()
        self.total = sum(self._amounts)

    @property
    def rows(self) -> DataFrame:
        """The full rows with their prefix sums."""
        return self._with_sums(self._rows)

    @property
    def outline(self) -> DataFrame:
        """The narrow projection with the same prefix sums, for queries that don't need every column."""
        return self._with_sums(self._outline)

    def _measure_ranges(self) -> None:
        self._range = _assign_ranges_by_sampling(
            self._outline, self._order, self._amount
        )
        totals = (
            self._outline.groupBy(self._range.alias("_range"))
            .agg(F.count("*"), F.sum(self._amount))
            .collect()
        )
        num_ranges = max((row[0] for row in totals), default=0) + 1
        self._counts, self._amounts = [0] * num_ranges, [0] * num_ranges
        for index, count, amount in totals:
            self._counts[index], self._amounts[index] = count, amount

    def _has_crowded_tie(self) -> bool:
        max_rows = get_max_group_rows(self._rows)
        key_counts_df = self._outline.groupBy(*self._order).agg(
            F.count("*").alias("_tied")
        )
        return (
            max(self._counts) > max_rows
            and not key_counts_df.filter(F.col("_tied") > max_rows).isEmpty()
        )

    def _with_sums(self, df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("_range")
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def sum_preceding(range_totals: list[int], agg_expr: Column) -> Column:
            offsets = array_literal(list(accumulate(range_totals, initial=0)), "long")
            return offsets[F.col("_range")] + F.coalesce(
                agg_expr.over(window), F.lit(0)
            )

        sums = {
            "rows_before": sum_preceding(self._counts, F.count("*")),
            "amount_before": sum_preceding(self._amounts, F.sum(self._amount)),
        }
        return (
            df.withColumn("_range", self._range)
            .withColumns(sums)
            .drop("_range", "_tie")
        )
