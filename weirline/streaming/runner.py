"""Streaming file sources, and a runner that commits each micro-batch to a `VersionedStore` exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline.scaling.execution import checkpoint_scope, staged
from weirline.sources.store import Transaction, VersionedStore
from weirline.sources.tables import API_SCHEMA, FILE_SCHEMA

# Per-record state never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_download_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream raw API rows from Parquet files in a landing folder. `row_id` must be unique within the stream."""
    return spark.readStream.schema(API_SCHEMA).options(**options).parquet(path)


def read_delivery_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream the binary contents of delivered CSV files from Parquet files in a landing folder."""
    return spark.readStream.schema(FILE_SCHEMA).options(**options).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config. A query started in this context keeps the overrides in its cloned session."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame of `changes`, and an `apply` callback that writes each micro-batch in a transaction."""

    changes: DataFrame
    apply: Callable[[DataFrame, Transaction], None]

    def start(
        self, store: VersionedStore, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger`, it processes all available data and then stops.

        Tables and the batch id are committed atomically, so a committed batch replayed after a restart is skipped.
        `state_partitions` overrides the session's shuffle partition count for the state store. Each partition writes
        one file per batch, and the count can't be changed after the first start.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            # Evaluate every batch exactly once, even if it is skipped, because evaluation commits the streaming state.
            with staged(batch, store.spark) as staged_df, checkpoint_scope(store.spark):
                run = store.begin()
                if batch_id > run.info.get("batch_id", -1):
                    self.apply(staged_df, run)
                    run.info["batch_id"] = batch_id
                    run.commit()

        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            commit_batch
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{store.folder.path}/stream"
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _override_conf(
            self.changes.sparkSession, STATE_STORE_CONF | partition_conf
        ):
            return checkpointed_writer.trigger(
                **(trigger or {"availableNow": True})
            ).start()
