"""Many-to-one joins that broadcast the lookup table if its measured size allows, and salt hot keys otherwise."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from weirline.functions.building import total
from weirline.scaling.execution import materialise, materialise_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
MAX_IN_LIST_SIZE = 5_000
BLOOM_FILTER_WORDS = 1 << 20

# A key must account for more than 1 / MAX_TRACKED_KEYS of all rows to qualify as hot.
MAX_TRACKED_KEYS = 1_000

_FIELD_OVERHEAD_BYTES = 16

# This many bits per hash gives the Bloom filter a false positive rate of about 0.5%.
_BITS_PER_HASH = 16
_MAX_PROBES = 5


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            "spark.weirline.maxBroadcastBytes", str(MAX_BROADCAST_BYTES)
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return total(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    else:
        return F.lit(_FIELD_OVERHEAD_BYTES)
    return F.coalesce(data_bytes, F.lit(0)) + _FIELD_OVERHEAD_BYTES


def find_frequent_values(df: DataFrame, value: Column, support: float) -> list:
    """Return at most 1/support values, including all that occur in more than a `support` fraction of the rows.

    Runs in a single pass with no shuffle by key.
    """
    return df.select(value.alias("value")).freqItems(["value"], support).collect()[0][0]


def find_hot_keys(
    df: DataFrame, on: Sequence[str], count_col: str | None = None
) -> dict[int, int]:
    """Map the hash of each key that would skew a shuffle partition to the number of salt buckets it needs.

    Runs in a single pass over the key columns with no shuffle by key. If `df` already holds row counts per key,
    pass the name of that column as `count_col`. Returns at most `MAX_TRACKED_KEYS` keys.
    """
    key_hash = F.xxhash64(*on)
    if count_col:
        total_rows = df.agg(F.sum(count_col)).first()[0] or 0
        top_keys = (
            df.select(key_hash, count_col)
            .orderBy(F.desc(count_col))
            .take(MAX_TRACKED_KEYS)
        )
    else:
        top_k_expr = F.call_function(
            "approx_top_k",
            key_hash,
            F.lit(MAX_TRACKED_KEYS),
            F.lit(2 * MAX_TRACKED_KEYS),
        )
        total_rows, top_keys = df.agg(F.count("*"), top_k_expr).first()
    target_rows = total_rows / min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_TRACKED_KEYS
    )
    return {
        key: math.ceil(2 * count / target_rows)
        for key, count in top_keys or ()
        if count > max(target_rows, 1)
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df` and replicates only their matching rows in `lookup_df`.

    Detecting the hot keys costs an extra scan of `df`, unless they are passed as `hot`.
    """
    hot = find_hot_keys(df, on) if hot is None and not df.isStreaming else hot
    if not hot:
        return df.join(lookup_df, list(on), how)
    key_hash = F.xxhash64(*on)
    salts_by_key = F.expr(
        "map("
        + ", ".join(f"{key}L, {num_buckets}" for key, num_buckets in hot.items())
        + ")"
    )
    num_salts = F.when(key_hash.isin(list(hot)), salts_by_key[key_hash]).otherwise(1)
    # Derive the salt from the input partition ID so a retried task sends its rows to the same shuffle partitions.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


class LookupTable:
    """A table with few rows per key, materialised and measured eagerly so that it can be joined to skewed data."""

    def __init__(self, df: DataFrame):
        row_bytes = total(
            _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
        )
        self.rows, metrics = materialise_with_metrics(df, size=F.sum(row_bytes))
        self.size = metrics["size"] or 0
        self.fits_broadcast = self.size <= _get_broadcast_limit(df)

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        column_names: Sequence[str] = (),
        hot: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Join `df` to this table, optionally renaming the table's columns to `column_names` first. See `lookup_join`.

        Pass `hot` to skip `find_hot_keys` when the table is too large to broadcast. Use `{}` if `df` has unique keys.
        """
        lookup_df = self.rows.toDF(*column_names) if column_names else self.rows
        if self.fits_broadcast:
            return df.join(F.broadcast(lookup_df), list(on), how)
        return salted_join(df, lookup_df, on, how, hot)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key. `how` is left, inner, semi or anti.

    A lookup table within `spark.weirline.maxBroadcastBytes` is broadcast, which avoids shuffling `df`.
    """
    return LookupTable(lookup_df).join_to(df, on, how)


class BloomFilter:
    """A blocked Bloom filter over a single-column DataFrame of 64-bit hashes. Each sets `num_probes` bits in one word.

    Its size is fixed by `words`, so it can be broadcast regardless of the number of hashes. There are no false
    negatives, but the false positive rate grows as the filter fills up.
    """

    def __init__(
        self, hashes: DataFrame, words: int = BLOOM_FILTER_WORDS, num_probes: int = 1
    ):
        self._size, self._probes = words, num_probes
        word, bits = self._place(F.col("hash"))
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits),
        )
        self._words = materialise(
            hashes.toDF("hash")
            .groupBy(word.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )

    def _place(self, key_hash: Column) -> tuple[Column, list[Column]]:
        # The hash's middle bits select the word, its low bits the first probe, and its high bits the remaining probes.
        probe_hashes = key_hash, *(
            F.shiftright(key_hash, 64 - 6 * probe) for probe in range(1, self._probes)
        )
        return F.pmod(F.shiftright(key_hash, 6), self._size), [
            F.pmod(value, 64).cast("int") for value in probe_hashes
        ]

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word, bits = self._place(key)
        all_bits_set = reduce(
            operator.and_, (F.getbit("_bits", bit) == 1 for bit in bits)
        )
        return df.join(
            F.broadcast(self._words), (word == F.col("_word")) & all_bits_set, how
        )

    def filter(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose `key` might be in the filter."""
        return self._join(df, key, "semi")

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        return self._join(df, key, "semi"), self._join(df, key, "anti")

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is false only where `key` is definitely not in the filter."""
        return (
            self._join(df, key, "left")
            .withColumn(flag_col, F.isnotnull("_word"))
            .drop("_word", "_bits")
        )


def bloom_prefilter(df: DataFrame, key: Column, hashes: DataFrame) -> DataFrame:
    """Drop most rows whose hash `key` is not in the single-column `hashes`, without a shuffle. See `BloomFilter`."""
    return BloomFilter(hashes).filter(df, key)


class HashSet:
    """The values of a 64-bit hash `key` that occur in at least `min_rows` rows, for exact membership tests at scale.

    Building the set shuffles eight bytes per row. If it fits the broadcast limit, membership tests need no shuffle.
    Otherwise they need a shuffle join, and a Bloom filter can remove most non-members beforehand. The filter is sized
    from the number of hashes, up to the same limit.
    """

    def __init__(self, df: DataFrame, key: Column, min_rows: int = 1):
        counts_df = (
            df.groupBy(key.alias("_hash"))
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") >= min_rows)
        )
        self._counted, metrics = materialise_with_metrics(counts_df, size=F.count("*"))
        self.size = metrics["size"]
        max_entries = _get_broadcast_limit(df) // _FIELD_OVERHEAD_BYTES
        self.fits_broadcast = self.size <= max_entries
        self._words = max(
            min(math.ceil(self.size * _BITS_PER_HASH / 64), max_entries), 1
        )
        self._bits_per_hash = 64 * self._words / max(self.size, 1)

    @property
    def is_worth_sifting(self) -> bool:
        """Whether `mark` needs a shuffle join and prefiltering with `sift` would remove at least 75% of non-members."""
        return not self.fits_broadcast and self._bits_per_hash >= 3

    @cached_property
    def _bitmap(self) -> BloomFilter:
        num_probes = min(max(round(self._bits_per_hash * math.log(2)), 1), _MAX_PROBES)
        return BloomFilter(self._counted.select("_hash"), self._words, num_probes)

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        hashed_df = df.withColumn("_hash", key)
        members = self._counted.select("_hash", F.lit(True).alias("_member"))
        if self.fits_broadcast:
            return hashed_df.join(F.broadcast(members), "_hash", how).drop("_hash")
        return salted_join(
            hashed_df,
            members,
            ["_hash"],
            how,
            find_hot_keys(self._counted, ["_hash"], "_rows"),
        ).drop("_hash")

    def filter(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose `key` is in the set, with no false positives."""
        return self._join(
            self._bitmap.filter(df, key) if self.is_worth_sifting else df, key, "semi"
        )

    def divide(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` exactly into rows whose `key` is in the set and the rest. Suits wide rows that are cheap to rescan.

        Only hashes are shuffled, provided the Bloom filter's false positives are few enough to broadcast.
        """
        candidates, non_members = self.split(df, key)
        if self.fits_broadcast:
            return candidates, non_members
        key_hash = F.col("_own")
        false_positives = HashSet(
            self._join(candidates.select(key.alias("_own")), key_hash, "anti"), key_hash
        )
        if false_positives.fits_broadcast:
            unmatched_df, matched_df = false_positives.split(candidates, key)
        else:
            unmatched_df = self._join(candidates, key, "anti")
            matched_df = self._join(candidates, key, "semi")
        return matched_df, non_members.unionByName(unmatched_df)

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is true if and only if `key` is in the set."""
        return (
            self._join(df, key, "left")
            .withColumn(flag_col, F.isnotnull("_member"))
            .drop("_member")
        )

    def sift(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Like `mark`, but never shuffles. May flag false positives if the set exceeds the broadcast limit."""
        return (self if self.fits_broadcast else self._bitmap).mark(df, key, flag_col)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows that `sift` flags and the rest. Spark splits them at the scan, so no row is derived twice."""
        if self.fits_broadcast:
            return self._join(df, key, "semi"), self._join(df, key, "anti")
        return self._bitmap.split(df, key)


def filter_duplicate_hashes(df: DataFrame, key: Column) -> DataFrame:
    """Return only the rows whose hash `key` occurs more than once, for inputs of any size."""
    return HashSet(df, key, min_rows=2).filter(df, key)


def with_membership_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, true where a row has a match in `keys_df`, else false or null. `keys_df` must be distinct.

    A small single-column key set becomes an IN list, which unlike a join is pushed down into each branch of a union.
    """
    keys_df = materialise(keys_df)
    if len(keys_df.columns) == 1:
        values = [row[0] for row in keys_df.take(MAX_IN_LIST_SIZE + 1)]
        if len(values) <= MAX_IN_LIST_SIZE:
            return df.withColumn(flag_col, F.col(keys_df.columns[0]).isin(values))
    return lookup_join(df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns)
