"""Data quality audit tables that reconcile raw row counts: parse failures, dropped rows and drop reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules, Settings
from weirline.functions.building import percent
from weirline.functions.keys import identity_sha256
from weirline.functions.parsing import (
    LOWER_BOUND_QUALIFIERS,
    UPPER_BOUND_QUALIFIERS,
    parse_number,
    parse_time,
    timestamp_ntz_literal,
    without_qualifier,
)
from weirline.functions.text import is_non_empty, stripped
from weirline.operators.categories import category_dimension, with_test_key
from weirline.operators.identity import weighted_count_if
from weirline.operators.records import record_key_hash
from weirline.operators.screening import (
    DROP_REASONS,
    is_in_years,
    is_allowlisted,
    is_unitless,
    reached_rule,
    with_allowlist_flag,
)
from weirline.scaling.execution import filter_without_pushdown, split_codegen
from weirline.scaling.joins import HashSet, lookup_join


def _count_parse_failures(
    raw_df: DataFrame, source_format: str, parse_exprs: dict[str, Column]
) -> DataFrame:
    stripped_df = split_codegen(
        raw_df.select(
            "source_file", *(stripped(F.col(name)).alias(name) for name in parse_exprs)
        )
    )
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(~is_non_empty(F.col(name))).alias("blank_rows"),
            F.count_if(is_non_empty(F.col(name)) & value.isNull()).alias(
                "unparsed_rows"
            ),
        )
        for name, value in parse_exprs.items()
    ]
    file_stats_df = stripped_df.groupBy("source_file").agg(
        F.array(*field_stats).alias("fields")
    )
    return file_stats_df.select(
        F.lit(source_format).alias("source_format"), "source_file", F.inline("fields")
    )


def audit_parsing(
    legacy_df: DataFrame, api_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count blank values and non-blank parse failures for each date and numeric field, per raw file."""
    time_exprs = {"sample_time": parse_time(F.col("sample_time"), rules.time_formats)}
    legacy_numbers = {
        name: parse_number(F.col(name))
        for name in ("raw_result", "easting", "northing")
    }
    api_numbers = {
        name: parse_number(F.col(name)) for name in ("latitude", "longitude")
    }
    api_result = {"raw_result": parse_number(without_qualifier(F.col("raw_result")))}
    return _count_parse_failures(
        legacy_df, "legacy", time_exprs | legacy_numbers
    ).union(_count_parse_failures(api_df, "api", time_exprs | api_result | api_numbers))


def _count_by_record(screened_df: DataFrame, *group_keys: str) -> DataFrame:
    """Count total (`copies`) and retained (`kept`) rows per possibly duplicated `record`, grouping the rest under null.

    This lets rows with unique ids be aggregated before the shuffle, and avoids shuffling ids as strings.
    """
    has_id = is_non_empty(F.col("record_id"))
    key_hash = record_key_hash()
    flagged_df = HashSet(screened_df, key_hash, min_rows=2).sift(
        screened_df.withColumn("_key", key_hash), F.col("_key"), "may_repeat"
    )
    record_digest = F.when(F.col("may_repeat") & has_id, F.unhex(identity_sha256()))
    return flagged_df.groupBy(
        *group_keys, has_id.alias("has_id"), record_digest.alias("record")
    ).agg(
        F.count("*").alias("copies"), F.count_if(F.isnull("drop_reason")).alias("kept")
    )


def _final_row_count() -> Column:
    """Count the records left after cleaning and deduplication, given the output of `_count_by_record`."""
    is_single_record = F.isnotnull("record")
    return weighted_count_if(F.col("has_id") & ~is_single_record, "kept") + F.count_if(
        is_single_record & (F.col("kept") > 0)
    )


def drop_audit(screened_df: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning rule, including zero counts, and the duplicates removed afterwards."""
    counts_df = _count_by_record(screened_df, "drop_reason").agg(
        *(
            weighted_count_if(F.col("drop_reason") == reason, "copies").alias(reason)
            for reason in DROP_REASONS
        ),
        (weighted_count_if(F.lit(True), "kept") - _final_row_count()).alias(
            "duplicates_removed"
        ),
    )
    return counts_df.unpivot([], None, "qa_step", "row_count")


def numeric_result_qualifier(result_value: Column) -> Column:
    """Return the qualifier of a numeric API result, else null. `result_value` is only evaluated for qualified rows."""
    is_qualified = (F.col("source_format") == "api") & F.isnotnull("qualifier")
    return F.when(is_qualified & result_value.isNotNull(), F.col("qualifier"))


def integration_aggregates(settings: Settings, qualifier: Column) -> list[Column]:
    """Return aggregates counting each source's cutover exclusions and API results by `numeric_result_qualifier`."""
    is_api = F.col("source_format") == "api"
    sampled_at = F.col("sampled_at")
    cutover = timestamp_ntz_literal(settings.cutover)
    return [
        F.count_if(~is_api & (sampled_at >= cutover)).alias(
            "legacy_rows_excluded_at_cutover"
        ),
        F.count_if(is_api & (sampled_at < cutover)).alias("api_rows_before_cutover"),
        F.count(qualifier).alias("qualified_numeric_results"),
        F.count_if(qualifier.isin(*UPPER_BOUND_QUALIFIERS)).alias("less_than_results"),
        F.count_if(qualifier.isin(*LOWER_BOUND_QUALIFIERS)).alias(
            "greater_than_results"
        ),
    ]


def integration_counts(canonical_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute `integration_aggregates` as a single row."""
    return canonical_df.agg(
        *integration_aggregates(
            settings, numeric_result_qualifier(F.col("result_value"))
        )
    )


def unit_crosswalk(canonical_df: DataFrame) -> DataFrame:
    """List every raw unit label with its mapped label, review status and row count."""
    labels = (
        F.coalesce(name, F.lit("<NA>")).alias(name) for name in ("raw_unit", "unit")
    )
    return canonical_df.groupBy("source_format", *labels, "unit_status").agg(
        F.count("*").alias("records_seen")
    )


def retention_aggregates() -> list[Column]:
    """Return aggregates over screened rows: the raw count, retained count and percentage retained."""
    raw_rows = F.count("*")
    clean_rows = F.count_if(F.isnull("drop_reason"))
    retained_percent = percent(clean_rows, raw_rows)
    return [
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        retained_percent.alias("kept_percent"),
    ]


def source_file_summary(screened_df: DataFrame, settings: Settings) -> DataFrame:
    """Summarise each file's row retention before deduplication and the earliest requested year it contains."""
    min_sampled_at = F.min(
        F.when(is_in_years(F.col("sampled_at"), settings.years), F.col("sampled_at"))
    )
    by_file = screened_df.groupBy("source_format", "source_file")
    return by_file.agg(
        F.year(min_sampled_at).alias("year_hint"), *retention_aggregates()
    )


def dedup_summary(screened_df: DataFrame) -> DataFrame:
    """Return one row counting records duplicated in the raw data, and retained rows before and after deduplication."""
    clean_rows = weighted_count_if(F.lit(True), "kept")
    final_rows = _final_row_count()
    return _count_by_record(screened_df).agg(
        F.count_if(F.isnotnull("record") & (F.col("copies") > 1)).alias(
            "repeated_identities"
        ),
        clean_rows.alias("clean_rows"),
        final_rows.alias("final_rows"),
        (clean_rows - final_rows).alias("duplicates_removed"),
    )


def unreviewed_analytes(screened_df: DataFrame, workbooks: DataFrame) -> DataFrame:
    """List the uncategorised tests that reach the test filter, per workbook, with their row counts.

    Any of them might be a contaminant, so the contaminants dataset is incomplete until all are reviewed.
    """
    retained_df = filter_without_pushdown(screened_df, reached_rule("test_filter"))
    analytes_df = retained_df.groupBy("test_code", "test_name").agg(
        F.count("*").alias("row_count")
    )
    categorised_df = category_dimension(workbooks).filter(F.isnotnull("category"))
    workbooks_by_test = categorised_df.groupBy("test_key").agg(
        F.collect_set("workbook").alias("deciding")
    )
    all_workbooks = workbooks.agg(F.collect_set("workbook")).scalar()
    missing_workbooks = F.array_except(all_workbooks, F.coalesce("deciding", F.array()))
    joined_df = lookup_join(
        with_test_key(analytes_df), workbooks_by_test, ["test_key"]
    ).withColumn("lacking", missing_workbooks)
    return joined_df.select(
        F.explode("lacking").alias("workbook"), "test_code", "test_name", "row_count"
    )


def unitless_review(screened_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Summarise the unitless API tests of water samples with their allowlist status, row count and value range."""
    unitless_df = with_allowlist_flag(
        filter_without_pushdown(
            screened_df, is_unitless() & reached_rule("unitless_value_not_allowlisted")
        ),
        rules,
    )
    status = F.when(is_allowlisted(rules), "EXPLICIT_UNITLESS_ALLOWLIST").otherwise(
        "UNITLESS_REVIEW_REQUIRED"
    )
    return (
        with_test_key(unitless_df)
        .groupBy("test_code", "test_key", status.alias("review_status"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("result_value").alias("min_value"),
            F.max("result_value").alias("max_value"),
        )
    )
