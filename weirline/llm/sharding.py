"""Partition documents into contiguous shards of nearly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.columns import AliasedTable, integer_divide
from weirline.llm.prefix_sums import PrefixSums
from weirline.scaling.joins import lookup_join


def _compute_shard_assignments(
    aliased: AliasedTable, shards: int, *payload_cols: Column | str
) -> DataFrame:
    """Return `payload_cols` with `size`, `shard` and `slot`. Other input columns are dropped before the shuffle."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = F.octet_length(aliased.text).cast("long") + 1
    sums = PrefixSums(
        aliased.rows.select(
            *payload_cols, aliased.key.alias("doc"), size.alias("size")
        ),
        ["doc"],
        "size",
    )

    doubled_midpoint = (2 * F.col("amount_before") + F.col("size")).cast(
        "decimal(20, 0)"
    )
    shard = integer_divide(doubled_midpoint * shards, max(2 * sums.total, 1)).cast(
        "int"
    )
    shard_offsets_df = sums.outline.groupBy(shard.alias("shard")).agg(
        F.min("rows_before").alias("first_row")
    )
    assigned_df = lookup_join(
        sums.rows.withColumn("shard", shard), shard_offsets_df, ["shard"]
    )
    return assigned_df.withColumn("slot", F.col("rows_before") - F.col("first_row"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add `size` (the text's UTF-8 bytes plus one for a separator), `shard` and `slot` (gapless index in the shard).

    Documents are ordered by ID and their total byte range is split evenly. Each document is assigned by its byte
    midpoint, so a shard is a contiguous ID range whose size differs from the target by at most one document.

    A null text has size 1. Null IDs sort last. Rows with the same ID are ordered by a hash of their text, and
    duplicate rows get adjacent positions. A shard is empty only if there are too few documents, or one is larger
    than a whole shard.
    """
    aliased = AliasedTable(docs)
    return aliased.restore(
        _compute_shard_assignments(aliased, shards, *aliased.private),
        size="size",
        shard="shard",
        slot="slot",
    )


def build_shard_catalogue(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Return the `assign_shards` assignment of each `doc_id` with a `text_crc32` checksum. No text is shuffled."""
    aliased = AliasedTable(docs)
    assigned_df = _compute_shard_assignments(
        aliased,
        shards,
        aliased.doc_id.alias("doc_id"),
        F.crc32(aliased.text).alias("text_crc32"),
    )
    return assigned_df.select("doc_id", "size", "text_crc32", "shard", "slot")
