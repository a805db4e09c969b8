"""Group test codes and names that refer to the same analyte into synonym families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.text import is_non_empty
from weirline.operators.categories import with_test_key
from weirline.scaling.components import with_connected_component
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.joins import lookup_join


def find_determinand_synonyms(canonical_df: DataFrame) -> DataFrame:
    """Assign each (test code, test key) pair to a family: the connected component formed by shared codes or keys."""
    name_counts_df = canonical_df.groupBy("test_code", "test_name").count()
    keyed_df = with_test_key(
        filter_without_pushdown(
            name_counts_df,
            is_non_empty(F.col("test_code")) & is_non_empty(F.col("test_name")),
        )
    )
    pairs_df = materialise(
        keyed_df.groupBy("test_code", "test_key").agg(F.sum("count").alias("row_count"))
    )

    # Linking each key to its code's minimum key gives the same components as linking all of the code's keys pairwise.
    min_keys_df = pairs_df.groupBy("test_code").agg(F.min("test_key").alias("b"))
    edges_df = lookup_join(pairs_df, min_keys_df, ["test_code"]).select(
        F.col("test_key").alias("a"), "b"
    )
    members_df = materialise(with_connected_component(pairs_df, "test_key", edges_df))
    families_df = members_df.groupBy("component").agg(
        F.min("test_key").alias("family_key"),
        F.count_distinct("test_code").alias("family_codes"),
        F.count_distinct("test_key").alias("family_names"),
    )
    return lookup_join(members_df, families_df, ["component"]).select(
        *pairs_df.columns, *families_df.columns[1:]
    )
