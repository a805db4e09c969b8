"""Exact deduplication of texts that are identical after collapsing each run of ASCII whitespace to one space.

Only duplicate candidates from the fingerprint exchange have their texts shuffled, and those are compared byte for byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.columns import WHITESPACE_PATTERN, AliasedTable, deduplicate_by_key
from weirline.llm.fingerprint_exchange import SPARE_BITS, flag_duplicate_candidates
from weirline.scaling.execution import checkpoint_scope, staged
from weirline.scaling.joins import salted_join


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space, without trimming."""
    # Single spaces need no replacement, and skipping them saves most of the work.
    return F.regexp_replace(
        text, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
    )


def _resolve_duplicate_groups(flagged_df: DataFrame) -> DataFrame:
    """Add the duplicate group's `winner` and `group_size` to each `row`. Only candidates have a non-null `text`."""
    candidates_df = flagged_df.filter(F.isnotnull("text"))
    groups_df = candidates_df.groupBy("text").agg(
        F.min("row").alias("winner"), F.count("*").alias("group_size")
    )
    singleton_cols = {"winner": F.col("row"), "group_size": F.lit(1).cast("long")}
    unique_df = flagged_df.filter(F.isnull("text")).withColumns(singleton_cols)
    return salted_join(candidates_df, groups_df, ["text"], "inner").unionByName(
        unique_df
    )


def find_exact_duplicate_groups(
    docs: DataFrame, spare_bits: int = SPARE_BITS
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept`, and the normalised `text_sha256`.

    Exactly one row per group is kept, even among identical rows: one with the smallest id (nulls last).
    Null text is treated as empty, and texts are compared in full regardless of length. Other columns are ignored.
    """
    aliased, text = AliasedTable(docs), F.col("text")
    row_key = F.struct(
        aliased.doc_id.isNull(),
        aliased.doc_id.alias("doc_id"),
        F.monotonically_increasing_id(),
    )
    staged_cols = (
        row_key.alias("row"),
        F.sha2(text, 256).alias("text_sha256"),
        F.when(F.col("suspect"), text).alias("text"),
    )
    keep_id = F.col("winner.doc_id").alias("keep_id")
    is_kept = (F.col("row") == F.col("winner")).alias("kept")
    with checkpoint_scope(docs.sparkSession) as retain:
        flagged_df = flag_duplicate_candidates(
            aliased.rows.withColumn("text", normalise_whitespace(aliased.text)),
            text,
            spare_bits,
        )
        with staged(flagged_df.select(*staged_cols)) as staged_df:
            return retain(
                _resolve_duplicate_groups(staged_df).select(
                    "row.doc_id", keep_id, "group_size", is_kept, "text_sha256"
                )
            )


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Return the rows that `find_exact_duplicate_groups` keeps, unchanged. Ties are broken by row hash."""
    aliased = AliasedTable(docs)
    flagged_df = flag_duplicate_candidates(
        aliased.rows, normalise_whitespace(aliased.text), spare_bits
    )
    deduplicated_df = deduplicate_by_key(
        flagged_df.filter("suspect"),
        normalise_whitespace(aliased.text),
        aliased.key,
        aliased.tiebreak,
    )
    return aliased.restore(flagged_df.filter(~F.col("suspect")).union(deduplicated_df))
