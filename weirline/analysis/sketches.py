"""Approximate aggregations for profiling a very large archive, and stratified sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.analysis.selection import MEASURE_KEY
from weirline.functions.building import all_not_null
from weirline.functions.text import is_non_empty, stripped
from weirline.operators.records import RECORD_KEY
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.groups import top_n_per_key
from weirline.scaling.joins import find_frequent_values, lookup_join

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def approximate_quantiles(
    records_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles per measure using fixed-size mergeable sketches. Count, minimum and maximum are exact."""
    estimates = F.percentile_approx(
        "result_value", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return records_df.groupBy(*MEASURE_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("result_value").alias("min_value"),
        F.max("result_value").alias("max_value"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def build_coverage_sketches(records_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of points and samples per year and water type."""
    sample_hash = F.when(
        all_not_null("point_code", "sample_id"), F.xxhash64("point_code", "sample_id")
    )
    return records_df.groupBy("source_year", "material").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("point_code", _HLL_LG_CONFIG_K).alias("points"),
        F.hll_sketch_agg(sample_hash, _HLL_LG_CONFIG_K).alias("samples"),
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct points and samples by year, by water type, by both and overall."""
    return sketches_df.cube("source_year", "material").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("points")).alias("point_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("sample_estimate"),
    )


def find_frequent_series(raw_df: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the (point, test) pairs that account for at least `share` of the raw rows where both are non-empty.

    A frequent-items sketch yields a bounded set of candidates, and a second pass counts only
    those. This avoids shuffling the many small series.
    """
    key_columns = ["point_code", "test_name"]
    keys_df = raw_df.select(
        *(stripped(F.col(name)).alias(name) for name in key_columns)
    )
    keys_df = filter_without_pushdown(
        keys_df, is_non_empty(F.col("point_code")) & is_non_empty(F.col("test_name"))
    )
    series_hash = F.xxhash64(*key_columns)
    flagged_df = keys_df.withColumn(
        "candidate",
        series_hash.isin(find_frequent_values(keys_df, series_hash, share * 0.99)),
    )
    counts_df = flagged_df.groupBy(
        *(F.when(F.col("candidate"), F.col(name)).alias(name) for name in key_columns)
    ).agg(F.count("*").alias("row_estimate"))
    totals_df = counts_df.withColumn(
        "total_rows", F.sum("row_estimate").over(Window.partitionBy())
    )
    return totals_df.filter(
        F.isnotnull("point_code")
        & (F.col("row_estimate") / F.col("total_rows") >= share)
    )


def draw_stratified_sample(records_df: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Draw a deterministic sample of the lowest-hash records per source and test, weighted by inverse sampling fraction."""
    value_columns = ["source_file", "sampled_at", "result_value", "qualifier", "unit"]
    stratum = F.struct("source_format", "test_name").alias("stratum")
    population_df = materialise(
        records_df.select(*RECORD_KEY, "test_name", *value_columns, "record_hash")
    ).select("*", stratum)
    sample_df = top_n_per_key(
        population_df,
        ["source_format", "test_name"],
        ["record_hash"],
        per_stratum,
        "draw_no",
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    with_counts_df = lookup_join(
        sample_df, population_df.groupBy("stratum").count(), ["stratum"]
    )
    return with_counts_df.select(
        *RECORD_KEY,
        "test_name",
        "draw_no",
        *value_columns,
        weight.alias("sample_weight"),
    )
