"""Frequent itemset mining for contaminants detected together in the same sample."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import is_detection
from weirline.functions.building import all_not_null
from weirline.operators.categories import with_test_key
from weirline.scaling.execution import (
    checkpoint_scope,
    filter_without_pushdown,
    materialise_with_metrics,
)
from weirline.scaling.joins import LookupTable

_SAMPLE_KEY = ("point_code", "sample_id", "sampled_at", "material")

# Test keys never contain tabs, so the concatenated keys uniquely identify an itemset.
_SEPARATOR = "\t"


def _find_frequent_itemsets(
    samples_df: DataFrame, count: int, min_count: int
) -> DataFrame:
    """Return the sorted `keys` of each itemset `detected` in at least `min_count` of the `count` samples."""
    # FPGrowth rounds its count threshold up, so subtract half a sample to guard against floating-point error.
    min_support = min((min_count - 0.5) / max(count, 1), 1.0)
    num_partitions = int(
        samples_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    itemsets_df = (
        FPGrowth(
            itemsCol="detected", minSupport=min_support, numPartitions=num_partitions
        )
        .fit(samples_df)
        .freqItemsets
    )
    frequent_df = itemsets_df.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("keys"), "freq"
    )
    return frequent_df.withColumn("members", F.array_join("keys", _SEPARATOR))


def _match_itemsets(
    profiles_df: DataFrame, itemsets_df: DataFrame, max_size: int
) -> DataFrame:
    """Return one row per profile and frequent itemset contained in its `keys`, with the itemset in `members`.

    Every prefix of a frequent itemset is also frequent, so extending one key at a time generates only frequent itemsets.
    """
    prefix = F.array_join(F.slice("keys", 1, F.size("keys") - 1), _SEPARATOR).alias(
        "stem"
    )
    extension_lookup = LookupTable(
        itemsets_df.groupBy(prefix).agg(
            F.collect_list(F.element_at("keys", -1)).alias("onward")
        )
    )
    matches_df = profiles_df.withColumns(
        {"members": F.lit(None).cast("string"), "stem": F.lit("")}
    )
    for _ in range(max_size):
        # Append a null key to carry the current itemset forward unchanged; that row is not extended again.
        next_keys = F.array_append(
            F.coalesce(F.array_intersect("onward", "keys"), F.array()),
            F.lit(None).cast("string"),
        )
        extended_df = extension_lookup.join_to(matches_df, ["stem"]).withColumn(
            "key", F.explode(next_keys)
        )
        members = F.concat_ws(_SEPARATOR, "members", "key")
        matches_df = extended_df.withColumns(
            {"members": members, "stem": F.when(F.isnotnull("key"), members)}
        ).select(matches_df.columns)
    return matches_df


def find_contaminant_mixtures(
    records: DataFrame, min_samples: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sets of two or more tests detected together in at least `min_samples` samples, with support >= 1 / `one_in`.

    `members` holds the sorted, tab-separated test keys. `detected_samples` and `point_count` count the samples and
    points with a joint detection, and `measured_samples` counts the samples tested for all members.
    """
    sample_tests_df = (
        with_test_key(
            filter_without_pushdown(records, all_not_null("point_code", "sample_id"))
        )
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.sort_array(F.collect_set("test_key")).alias("measured"),
            F.sort_array(
                F.collect_set(F.when(is_detection(), F.col("test_key")))
            ).alias("detected"),
        )
    )
    with checkpoint_scope(records.sparkSession) as retain:
        samples_df, sample_metrics = materialise_with_metrics(
            sample_tests_df.select("point_code", "measured", "detected"),
            all=F.count("*"),
        )
        frequent_df = _find_frequent_itemsets(
            samples_df,
            sample_metrics["all"],
            max(min_samples, math.ceil(sample_metrics["all"] / one_in), 1),
        )
        itemsets_df, itemset_metrics = materialise_with_metrics(
            frequent_df, largest=F.max(F.size("keys"))
        )

        measured_df = samples_df.groupBy(F.col("measured").alias("keys")).agg(
            F.count("*").alias("samples")
        )
        detected_df = samples_df.select(
            F.col("detected").alias("keys"), "point_code"
        ).distinct()
        profiles_df = measured_df.unionByName(
            detected_df, allowMissingColumns=True
        ).filter(F.size("keys") > 1)
        coverage_df = (
            _match_itemsets(profiles_df, itemsets_df, itemset_metrics["largest"] or 0)
            .groupBy("members")
            .agg(
                F.count_distinct("point_code").alias("point_count"),
                F.sum("samples").alias("measured_samples"),
            )
        )
        mixtures_df = itemsets_df.select(
            "members",
            F.size("keys").alias("member_count"),
            F.col("freq").alias("detected_samples"),
        )
        return retain(
            mixtures_df.filter(F.col("member_count") > 1).join(coverage_df, "members")
        )
