"""Manually maintained workbooks that map tests to categories, as rows of `workbook`, `test_name` and `category`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.building import built_once
from weirline.functions.text import is_non_empty, name_key, stripped
from weirline.scaling.joins import lookup_join
from weirline.vocabulary import CONTAMINANTS_CATEGORY

UNCATEGORIZED = "uncategorized"


@built_once
def _test_key_expr():
    return name_key(F.col("test_name"))


def with_test_key(df: DataFrame) -> DataFrame:
    """Add the join key `test_key`, which is `test_name` normalised for case and whitespace."""
    return df.withColumn("test_key", _test_key_expr())


def _aggregate_decisions(workbooks: DataFrame) -> DataFrame:
    """Aggregate to one row per workbook and test key. Rows with a blank cell are grouped under a null key."""
    normalised_df = with_test_key(workbooks).withColumn(
        "category", stripped(F.col("category"))
    )
    valid_key = F.when(
        is_non_empty(F.col("test_key")) & is_non_empty(F.col("category")),
        F.col("test_key"),
    )
    category_count = F.count_distinct("category")
    return normalised_df.groupBy("workbook", valid_key.alias("test_key")).agg(
        F.when(category_count == 1, F.min("category")).alias("category"),
        F.count("*").alias("row_count"),
        category_count.alias("category_count"),
    )


def category_dimension(workbooks: DataFrame) -> DataFrame:
    """Deduplicate to one row per workbook and test key. The category is null where entries conflict."""
    return _aggregate_decisions(workbooks).filter(F.isnotnull("test_key"))


def category_lookup(workbook: DataFrame) -> DataFrame:
    """Return `test_key` and `category` for every test with exactly one distinct non-blank category in the workbook."""
    normalised_df = with_test_key(workbook).select(
        "test_key", stripped(F.col("category")).alias("category")
    )
    non_blank_category = F.when(F.col("category") != "", F.col("category"))
    min_max_df = normalised_df.groupBy("test_key").agg(
        F.min(non_blank_category).alias("category"),
        F.max(non_blank_category).alias("_last"),
    )
    return min_max_df.filter(
        (F.col("test_key") != "") & (F.col("category") == F.col("_last"))
    ).drop("_last")


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Compute quality metrics per workbook. A workbook is valid if it has no blank cells or conflicting categories."""
    row_count = F.col("row_count")
    has_key = F.isnotnull("test_key")
    metrics_df = (
        _aggregate_decisions(workbooks)
        .groupBy("workbook")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("blank_rows"),
            F.count("test_key").alias("test_keys"),
            F.sum(F.when(has_key & (row_count > 1), row_count).otherwise(0)).alias(
                "duplicate_rows"
            ),
            F.count_if(has_key & (F.col("category_count") > 1)).alias(
                "conflicting_keys"
            ),
            F.count_if(has_key & (F.col("category") == CONTAMINANTS_CATEGORY)).alias(
                "contaminant_keys"
            ),
        )
    )
    return metrics_df.withColumn(
        "is_valid", (F.col("blank_rows") == 0) & (F.col("conflicting_keys") == 0)
    )


def with_category(
    df: DataFrame, workbook: DataFrame, missing: str | None = UNCATEGORIZED
) -> DataFrame:
    """Add the workbook's `category` for each row's test name, defaulting to `missing` for uncategorised tests."""
    joined_df = lookup_join(with_test_key(df), category_lookup(workbook), ["test_key"])
    return joined_df.select(
        *df.columns, F.coalesce("category", F.lit(missing)).alias("category")
    )
