"""Reconciliation across downloads, across the legacy and API sources, and across the v1 and v2 cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules, Settings, V1Settings
from weirline.functions.building import first_match
from weirline.functions.parsing import timestamp_ntz_literal
from weirline.functions.text import empty_as_null
from weirline.operators import v1
from weirline.operators.adapters import union_sources
from weirline.operators.identity import filter_with_record_id, with_payload_digest
from weirline.operators.records import (
    DEDUP_ORDER,
    RECORD_KEY,
    finalise_records,
    deduplicate_records,
    standardise,
)
from weirline.operators.screening import apply_screening_rules
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.joins import lookup_join, bloom_prefilter

OBSERVATION_KEY = ("point_code", "sample_id", "test_code")

# Tolerance for matching two results, relative to the legacy value.
VALUE_TOLERANCE = 1e-9


def diff_refreshed_records(baseline: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Classify each record in the refreshed canonical API rows as 'added', 'corrected' or 'unchanged'.

    Only the latest download of a record on each side is compared; intermediate versions are ignored.
    """
    id_hash = F.xxhash64("record_id")
    baseline = bloom_prefilter(baseline, id_hash, refreshed.select(id_hash).distinct())
    rows = baseline.withColumn("is_later", F.lit(False)).unionByName(
        refreshed.withColumn("is_later", F.lit(True))
    )
    version = F.struct(
        "downloaded_at", "row_id", "payload_digest", "source_file", "raw_result"
    )
    latest_versions = (
        with_payload_digest(filter_with_record_id(rows))
        .groupBy(id_hash, "record_id")
        .agg(
            F.max(F.when(~F.col("is_later"), version)).alias("old"),
            F.max(F.when(F.col("is_later"), version)).alias("new"),
        )
    )
    change_cases = [
        (F.isnull("old"), "added"),
        (F.col("old.payload_digest") == F.col("new.payload_digest"), "unchanged"),
    ]
    return latest_versions.filter(F.isnotnull("new")).select(
        "record_id",
        "new.source_file",
        first_match(change_cases, "corrected").alias("change_kind"),
        F.col("old.raw_result").alias("old_result"),
        F.col("new.raw_result").alias("new_result"),
    )


def _banded_measurements(canonical: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Standardise results and add `band`, the index of a log-scale bucket of width `VALUE_TOLERANCE`."""
    value = F.col("result_value")
    band = F.when(value == 0, 0).when(
        F.abs(value) < float("inf"), F.floor(F.log(F.abs(value)) / VALUE_TOLERANCE)
    )
    return standardise(canonical).select(
        *(empty_as_null(F.col(name)).alias(name) for name in OBSERVATION_KEY),
        *passthrough_columns,
        "result_value",
        F.lower("unit").alias("unit"),
        F.signum(value).cast("int").alias("sign"),
        band.alias("band"),
    )


def cutover_recovery(
    legacy: DataFrame, api: DataFrame, settings: Settings
) -> DataFrame:
    """Check each canonical legacy row at or after the cutover for a matching API observation and value.

    Either side may repeat an observation any number of times, so the API side is aggregated to one row per join key
    before each join. A band is narrower than the tolerance, so if any of its values matches, its min or max does.
    """
    excluded = filter_without_pushdown(
        legacy, F.col("sampled_at") >= timestamp_ntz_literal(settings.cutover)
    )
    excluded = materialise(_banded_measurements(excluded, "row_id", "sampled_at"))
    excluded_keys = excluded.select(*OBSERVATION_KEY).distinct()
    api_matches = materialise(
        _banded_measurements(
            lookup_join(api, excluded_keys, OBSERVATION_KEY, "semi"), "record_id"
        )
    )

    band_key = [*OBSERVATION_KEY, "unit", "sign", "band"]
    bands = api_matches.groupBy(*band_key).agg(
        F.min("result_value").alias("low"), F.max("result_value").alias("high")
    )
    probes = excluded.withColumn(
        "band", F.explode(F.sequence(F.col("band") - 2, F.col("band") + 2))
    )
    value = F.col("result_value")
    within_tolerance = F.least(
        F.abs(F.col("low") - value), F.abs(F.col("high") - value)
    ) <= VALUE_TOLERANCE * F.abs(value)
    value_checks = (
        lookup_join(probes, bands, band_key, "inner")
        .groupBy("row_id")
        .agg(F.bool_or(within_tolerance).alias("agrees"))
    )

    match_counts = api_matches.groupBy(*OBSERVATION_KEY).agg(
        F.count_distinct("record_id").alias("records")
    )
    return (
        lookup_join(excluded, match_counts, OBSERVATION_KEY)
        .join(value_checks, "row_id", "left")
        .select(
            "row_id",
            F.col("sampled_at").cast("date").alias("sample_day"),
            F.coalesce("records", F.lit(0)).alias("api_records"),
            F.isnotnull("records").alias("recovered"),
            F.coalesce("agrees", F.lit(False)).alias("same_value"),
        )
    )


def _outcome_column(version: str) -> Column:
    dedup_outcome = F.when(F.col(f"in_{version}"), "published").otherwise("duplicate")
    return F.coalesce(f"{version}.drop_reason", dedup_outcome).alias(
        f"{version}_outcome"
    )


def compare_generations(
    legacy: DataFrame,
    api: DataFrame,
    rules: CleaningRules,
    v1_settings: V1Settings,
    v2_settings: Settings,
) -> DataFrame:
    """Count raw legacy rows by their v1 and v2 outcomes, along with unit and flag mismatches.

    Both rule sets are evaluated in a single pass, so the raw rows are read only once.
    """
    v1_screened = v1.screen(
        v1.adapt_legacy_rows(legacy.withColumn("raw", F.struct("*")), rules),
        rules,
        v1_settings,
    )
    v1_result = F.struct(*v1.NATURAL_KEY, "drop_reason", "unit", "outlier_flag").alias(
        "v1"
    )
    raw_with_v1 = v1.flag_outliers(v1.standardise(v1_screened)).select(
        "raw.*", v1_result
    )
    v2_screened = apply_screening_rules(
        union_sources(raw_with_v1, api, rules), rules, v2_settings
    ).filter(F.col("source_format") == "legacy")
    v2_result = F.struct(*RECORD_KEY, "drop_reason", "unit", "plausibility_flag").alias(
        "v2"
    )
    results = materialise(
        finalise_records(v2_screened).select(*DEDUP_ORDER, "v1", v2_result)
    )

    v1_published = v1.deduplicate_by_natural_key(
        results.select(*DEDUP_ORDER, "v1.*")
    ).select("row_id", F.lit(True).alias("in_v1"))
    v2_published = deduplicate_records(results.select(*DEDUP_ORDER, "v2.*")).select(
        "row_id", F.lit(True).alias("in_v2")
    )
    in_both = F.col("in_v1") & F.col("in_v2")
    same_unit = empty_as_null(F.col("v1.unit")).eqNullSafe(F.col("v2.unit"))
    outcomes = results.join(v1_published, "row_id", "left").join(
        v2_published, "row_id", "left"
    )
    return outcomes.groupBy(_outcome_column("v1"), _outcome_column("v2")).agg(
        F.count("*").alias("row_count"),
        F.count_if(in_both & ~same_unit).alias("unit_differs"),
        F.count_if(
            in_both & (F.col("v1.outlier_flag") != F.col("v2.plausibility_flag"))
        ).alias("flag_differs"),
    )
