"""A generalised suffix array over symbol sequences, built by prefix doubling using only DataFrame operations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.prefix_sums import PrefixSums
from weirline.scaling.execution import materialise
from weirline.scaling.joins import salted_join


def with_rank(df: DataFrame, keys: DataFrame, rank_col: str) -> DataFrame:
    """Inner join the materialised `df` to the distinct `keys`, adding a `rank_col` that preserves key order."""
    # The ids increase across and within partitions, which is enough for a rank. Materialising makes them stable.
    ranks = materialise(
        keys.orderBy(*keys.columns).withColumn(
            rank_col, F.monotonically_increasing_id()
        )
    )
    return salted_join(df, ranks, keys.columns, "inner")


class SuffixArray:
    """Sorts suffixes by at least their first `depth` symbols. Use the longest sequence's length for a full sort.

    `symbols` must be materialised and unique on (`doc`, `at`), with each symbol as a non-negative `rank0`. Positions in
    `at` may have gaps: a gap terminates a suffix, just like the end of its sequence. Each round doubles the ranked
    prefix length by combining the ranks of its two halves. Rank pairs are deduplicated before sorting, so any number
    of suffixes may be identical.
    """

    def __init__(self, symbols: DataFrame, depth: int):
        self._rounds = (depth - 1).bit_length()
        doc_window = Window.partitionBy("doc").orderBy("at")
        symbols = symbols.withColumn("ranked", F.lit(1))
        for level in range(self._rounds):
            offset, rank_col = 1 << level, f"rank{level}"
            contiguous = F.lead("at", offset).over(doc_window) == F.col("at") + offset
            doubled_cols = {
                "second_half": F.when(
                    contiguous, F.lead(rank_col, offset).over(doc_window)
                ).otherwise(-1),
                "ranked": F.col("ranked")
                + F.when(
                    contiguous, F.lead("ranked", offset).over(doc_window)
                ).otherwise(0),
            }
            rank_pairs = materialise(symbols.withColumns(doubled_cols))
            symbols = with_rank(
                rank_pairs,
                rank_pairs.select(rank_col, "second_half").distinct(),
                f"rank{level + 1}",
            )
        self._suffixes = (
            materialise(symbols.drop("second_half")) if self._rounds else symbols
        )

    def entries(self) -> DataFrame:
        """Return one row per group of suffixes that are equal up to the sorted depth.

        `slot` is the group's position in sort order, and `lcp` is the length of its longest common prefix (LCP) with
        the previous slot. `first` holds the `doc` and `at` of the group's earliest suffix.
        """
        top_rank = f"rank{self._rounds}"
        lower_ranks = [f"rank{level}" for level in range(self._rounds)]
        groups = self._suffixes.groupBy(top_rank, *lower_ranks).agg(
            F.min(F.struct("doc", "at")).alias("first")
        )
        groups = materialise(groups.withColumn("one", F.lit(1)))
        slots = PrefixSums(groups, [top_rank], "one", groups).rows.withColumnRenamed(
            "rows_before", "slot"
        )
        if not lower_ranks:
            return slots.select("slot", "first", F.lit(0).alias("lcp"))
        slots = materialise(slots.select("slot", "first", *lower_ranks))
        previous = F.struct("first.doc", "first.at", *lower_ranks).alias("other")
        pairs = slots.join(
            slots.select((F.col("slot") + 1).alias("slot"), previous), "slot", "left"
        )
        lcp_bounds = (
            F.when(F.col(rank) == F.col("other")[rank], 1 << level)
            for level, rank in enumerate(lower_ranks)
        )
        pairs = pairs.select(
            "slot", "first", "other", F.greatest(F.lit(0), *lcp_bounds).alias("lcp")
        )
        return self._extended(pairs).drop("other")

    def with_earlier_match(self) -> DataFrame:
        """Return the symbols with `match`: each suffix's maximum LCP with an earlier suffix, up to the sorted depth.

        Slots that share their first d symbols form an LCP interval of depth d. A suffix matches an earlier one in each
        enclosing interval, until it reaches the first interval in which it is itself the earliest suffix.
        """
        entries = materialise(self.entries())
        next_lcps = entries.select(
            (F.col("slot") - 1).alias("slot"), F.col("lcp").alias("next_lcp")
        )
        entries = entries.join(next_lcps, "slot", "left").withColumn(
            "deepest", F.greatest("lcp", "next_lcp")
        )
        # One level past its maximum LCP, a slot forms a singleton interval.
        members = entries.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.col("deepest") + 1))
        )
        starts_interval = (F.col("lcp") < F.col("depth")).cast("int").alias("opens")
        members = materialise(members.select("depth", "slot", "first", starts_interval))
        numbered = PrefixSums(members, ["depth", "slot"], "opens", members).rows
        earliest = numbered.groupBy(
            "depth", F.col("amount_before") + F.col("opens")
        ).agg(F.min("first").alias("first"))
        limits = (
            earliest.select("first.*", "depth")
            .groupBy("doc", "at")
            .agg((F.min("depth") - 1).alias("limit"))
        )
        matched = self._suffixes.join(limits, ["doc", "at"], "left")
        return matched.withColumn("match", F.least("ranked", "limit")).drop(
            "ranked", "limit"
        )

    def _extended(self, pairs: DataFrame) -> DataFrame:
        """Extend each LCP from its most significant bit to its exact length, in decreasing powers of two."""
        if self._rounds < 2:
            return pairs
        pairs = materialise(pairs)
        extended = pairs.filter(F.col("lcp") > 1)
        for level in reversed(range(self._rounds - 1)):
            for side in ("first", "other"):
                ranks = self._suffixes.select(
                    "doc", "at", F.col(f"rank{level}").alias(f"{side}_rank")
                )
                shifted = extended.withColumns(
                    {"doc": F.col(side)["doc"], "at": F.col(side)["at"] + F.col("lcp")}
                )
                extended = shifted.join(ranks, ["doc", "at"], "left")
            step = F.when(
                F.col("first_rank") == F.col("other_rank"), 1 << level
            ).otherwise(0)
            extended = extended.withColumn("lcp", F.col("lcp") + step).select(
                pairs.columns
            )
        return pairs.filter(F.col("lcp") <= 1).union(extended)
