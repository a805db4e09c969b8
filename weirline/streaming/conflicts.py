"""Alerts for downloaded rows that conflict with a previously seen record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.config import CleaningRules
from weirline.operators.adapters import adapt_api
from weirline.operators.identity import filter_with_record_id, with_payload_digest
from weirline.scaling.execution import materialise
from weirline.scaling.groups import top_n_per_key
from weirline.scaling.joins import bloom_prefilter
from weirline.sources.store import Transaction
from weirline.streaming.runner import StreamJob


def _find_first_conflicts(versions_df: DataFrame) -> DataFrame:
    """Return the source file and raw result of the first two distinct payloads of each conflicting record."""
    payloads_df = versions_df.groupBy("record_id", "version.payload_digest").agg(
        F.min("version").alias("version")
    )
    first_two_df = top_n_per_key(payloads_df, ["record_id"], ["version"], 2, "place")
    pairs_df = first_two_df.groupBy("record_id").agg(
        F.min("version").alias("first"), F.max("version").alias("second")
    )
    return pairs_df.filter(F.col("first") != F.col("second")).select(
        "record_id",
        F.col("first.source_file").alias("first_file"),
        F.col("first.raw_result").alias("first_result"),
        F.col("second.source_file").alias("conflict_file"),
        F.col("second.raw_result").alias("conflict_result"),
    )


def _append_alerts(batch: DataFrame, run: Transaction) -> None:
    alerts_df = materialise(_find_first_conflicts(batch))
    key_hash = F.xxhash64("record_id")
    if "alerts" in run and not alerts_df.isEmpty():
        alerts_df = alerts_df.join(
            bloom_prefilter(run.read("alerts"), key_hash, alerts_df.select(key_hash)),
            "record_id",
            "anti",
        )
    run.append("alerts", alerts_df)


def monitor_conflicts(
    feeds: Sequence[DataFrame], rules: CleaningRules = CleaningRules()
) -> StreamJob:
    """Build a job that appends to `alerts`, once per record, when a payload differs from the record's first version.

    Rows are ordered by feed, then by `row_id`. The state store holds each record's first version as a digest, and
    emits it in every batch that contains the record again. It also holds the versions with the minimum and maximum
    digest, so a conflict is detected even if the row arrives late with a lower `row_id`.
    """
    raw_df = reduce(
        DataFrame.unionByName,
        (feed.withColumn("feed", F.lit(index)) for index, feed in enumerate(feeds)),
    )
    version = F.struct("feed", "row_id", "payload_digest", "source_file", "raw_result")
    versions_df = with_payload_digest(
        filter_with_record_id(adapt_api(raw_df, rules))
    ).select("record_id", version.alias("version"))
    by_digest = F.struct("version.payload_digest", "version")
    tracked_versions = F.array(
        F.min("version"), F.min(by_digest)["version"], F.max(by_digest)["version"]
    )
    state_df = versions_df.groupBy("record_id").agg(
        F.array_distinct(tracked_versions).alias("versions")
    )
    return StreamJob(
        versions_df.union(state_df.select("record_id", F.explode("versions"))),
        _append_alerts,
    )
