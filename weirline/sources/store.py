"""Atomic commits across multiple Parquet or CSV tables.

    <store>/runs/<run id>/<table>/   immutable data files written by each run
    <store>/versions/<n>.json        manifest listing the folders in version n

Readers resolve tables through the latest manifest, and creating a manifest is the only step that makes changes
visible. A run that fails at any point therefore leaves the previous version intact, and nothing is overwritten.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.sources.filesystem import Folder

_DEFAULT_PARTITION = ""

# Tiered compaction merges this many folders at a time on each level. After n appends a table has at most
# seven folders on each of about log8(n) levels, and each row has been rewritten at most once per level.
MERGE_FOLDERS = 8

# Reduces a table's rows during compaction, for example by keeping only the latest row per key.
ReduceFn = Callable[[DataFrame], DataFrame]


def _plan_compaction(paths: list[str]) -> tuple[int, int]:
    """Return the index of the first folder to compact after an append, and the output level (0 if none is due)."""
    levels = [
        int(match[1]) if (match := re.search(r"\.merged-(\d+)/", path)) else 0
        for path in paths
    ]
    start, level = len(paths) - 1, 0
    while levels[:start].count(level) >= MERGE_FOLDERS - 1:
        start, level = levels.index(level), level + 1
    return start, level


@dataclass
class StoreVersion:
    """A version manifest.

    `tables` maps each table name to its "schema" and "parts" (folders per partition). `info` holds writer metadata.
    """

    number: int = 0
    run_id: str | None = None
    tables: dict[str, dict] = field(default_factory=dict)
    info: dict = field(default_factory=dict)


class VersionView:
    """Read access to the tables of one published or staged version."""

    def __init__(self, spark: SparkSession, folder: Folder, version: StoreVersion):
        self.spark = spark
        self.folder = folder
        self.version = version

    @property
    def info(self) -> dict:
        """Writer-defined metadata for this version."""
        return self.version.info

    def __contains__(self, name: str) -> bool:
        return name in self.version.tables

    def paths(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's folder paths, optionally limited to the given partitions."""
        partition_paths = self.version.tables[name]["parts"]
        keys = partition_paths if partitions is None else map(str, partitions)
        return [
            f"{self.folder.path}/{path}"
            for key in keys
            for path in partition_paths.get(key, [])
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a Parquet table, optionally limited to the given partitions."""
        return self.read_folders(name, self.paths(name, partitions))

    def read_folders(self, name: str, paths: list[str]) -> DataFrame:
        """Read `paths` with the table's schema. Return an empty DataFrame if there are no paths."""
        schema = StructType.fromJson(self.version.tables[name]["schema"])
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.range(0).select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )

    def with_stored(
        self, name: str, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union `df` with the table's stored rows, if the table exists."""
        return self.read(name, partitions).unionByName(df) if name in self else df


class Transaction(VersionView):
    """Pending writes for the next version, invisible to other readers until `commit`."""

    def __init__(self, spark: SparkSession, folder: Folder, version: StoreVersion):
        super().__init__(spark, folder, version)
        self._home = f"runs/{version.run_id}"
        self._lock = Lock()

    def _register(
        self, name: str, schema: StructType, partition_paths: dict[str, list[str]]
    ) -> None:
        with self._lock:
            self.version.tables[name] = {
                "schema": schema.jsonValue(),
                "parts": partition_paths,
            }

    def _parts(self, name: str) -> dict[str, list[str]]:
        return self.version.tables[name]["parts"] if name in self else {}

    def claim(self, name: str, schema: StructType) -> str:
        """Register a new folder as the table's entire contents, and return its path for the caller to write to."""
        path = f"{self._home}/{name}"
        if self.folder.exists(path):
            # A resumed run must not overwrite partial output from the interrupted attempt.
            path += f"-{uuid4().hex[:8]}"
        self._register(name, schema, {_DEFAULT_PARTITION: [path]})
        return self.paths(name)[0]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`, and return the rows read back from storage."""
        df.write.parquet(self.claim(name, df.schema), compression="zstd")
        return self.read(name)

    def _extend(
        self,
        name: str,
        schema: StructType,
        new_paths: dict[str, list[str]],
        reduce_fn: ReduceFn | None,
    ) -> DataFrame:
        """Add new folders to a table's partitions, compact where needed, and return the new rows."""
        partition_paths = dict(self._parts(name))
        for key, paths in new_paths.items():
            all_paths = partition_paths[key] = partition_paths.get(key, []) + paths
            start, level = _plan_compaction(all_paths)
            if level:
                compacted_path = f"{self._home}/{name}.merged-{level}/{key or 'rows'}"
                df = self.spark.read.schema(schema).parquet(
                    *(f"{self.folder.path}/{path}" for path in all_paths[start:])
                )
                (reduce_fn(df) if reduce_fn else df).write.parquet(
                    f"{self.folder.path}/{compacted_path}", compression="zstd"
                )
                all_paths[start:] = [compacted_path]
        self._register(name, schema, partition_paths)
        return self.read_folders(
            name,
            [
                f"{self.folder.path}/{path}"
                for paths in new_paths.values()
                for path in paths
            ],
        )

    def append(
        self, name: str, df: DataFrame, reduce_fn: ReduceFn | None = None
    ) -> DataFrame:
        """Append `df` to a table, and return only the new rows as stored. `reduce_fn` is applied on compaction."""
        df.write.parquet(f"{self.folder.path}/{self._home}/{name}", compression="zstd")
        return self._extend(
            name, df.schema, {_DEFAULT_PARTITION: [f"{self._home}/{name}"]}, reduce_fn
        )

    def _write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        retained_df: DataFrame | None,
        rebalance: bool,
    ) -> dict[str, list[str]]:
        table_dir = f"{self._home}/{name}"
        output_df = df.withColumn("part", partition_col)
        if rebalance:
            output_df = output_df.hint("rebalance", "part")
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.withColumn("part", partition_col)
            )
        output_df.write.partitionBy("part").parquet(
            f"{self.folder.path}/{table_dir}", compression="zstd"
        )
        entries = (
            entry for entry in self.folder.names(table_dir) if entry.startswith("part=")
        )
        return {
            entry.removeprefix("part="): [f"{table_dir}/{entry}"] for entry in entries
        }

    def append_parts(
        self, name: str, df: DataFrame, partition_col: Column, rebalance: bool = True
    ) -> DataFrame:
        """Like `append`, for a table partitioned by `partition_col` (an integer or date). See `replace_parts`."""
        return self._extend(
            name,
            df.schema,
            self._write_parts(name, df, partition_col, None, rebalance),
            None,
        )

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        replaced_partitions: Iterable = (),
        retained_df: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Partition `df` by `partition_col` (an integer or date), and replace the matching table partitions.

        `replaced_partitions` are dropped even if they receive no new rows. Other partitions' files are untouched.
        `retained_df` holds additional rows read directly from the stored partitions, so they need no shuffle.
        If `rebalance` is False, nothing is shuffled and each task writes one file per partition it has rows for.
        """
        new_paths = self._write_parts(name, df, partition_col, retained_df, rebalance)
        dropped_keys = set(map(str, replaced_partitions))
        remaining_paths = {
            key: paths
            for key, paths in self._parts(name).items()
            if key not in dropped_keys
        }
        self._register(name, df.schema, remaining_paths | new_paths)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, such as a log, to the run's folder."""
        self.folder.write_text(f"{self._home}/{name}", text)

    def read_text(self, name: str) -> str:
        """Read a file written by `write_text`, or return an empty string if it doesn't exist."""
        path = f"{self._home}/{name}"
        return self.folder.read_text(path) if self.folder.exists(path) else ""

    def _description(self) -> str:
        return json.dumps(asdict(self.version), indent=1)

    def mark_staged(self) -> None:
        """Mark all writes as complete, so that a later process can commit the run without recomputing it."""
        self.folder.create_atomically(f"{self._home}/staged.json", self._description())

    def commit(self) -> None:
        """Publish the run. Raises FileExistsError if another run was published since this one began."""
        self.folder.create_atomically(
            f"versions/{self.version.number}.json", self._description()
        )


class VersionedStore:
    """A folder of versioned tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _load(self, manifest_path: str) -> StoreVersion:
        return StoreVersion(**json.loads(self.folder.read_text(manifest_path)))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        number, stride = 0, 1
        while stride:
            if self.folder.exists(f"versions/{number + stride}.json"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def published(self, number: int | None = None) -> VersionView:
        """Return a view of version `number`, by default the latest. Before the first commit, that is empty version 0."""
        number = self._latest_number() if number is None else number
        return VersionView(
            self.spark,
            self.folder,
            self._load(f"versions/{number}.json") if number else StoreVersion(),
        )

    def begin(self, from_scratch: bool = False) -> Transaction:
        """Begin a transaction based on the published version, or with no tables if `from_scratch` is set."""
        current = self.published().version
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}-v{current.number + 1}"
        inherited = () if from_scratch else (current.tables, current.info)
        return Transaction(
            self.spark,
            self.folder,
            StoreVersion(current.number + 1, run_id, *inherited),
        )

    def unfinished_runs(self) -> list[str]:
        """Return the ids of interrupted or rejected runs, oldest first. Their output is kept for inspection."""
        latest = self._latest_number()
        target_versions = {
            run_id: int(run_id.rpartition("-v")[2])
            for run_id in self.folder.names("runs")
            if "-v" in run_id
        }
        # A published version targeted by only one run must be that run's, so read manifests only for conflicts.
        conflicts = (
            number
            for number, count in Counter(target_versions.values()).items()
            if count > 1 and number <= latest
        )
        committed = {
            number: self._load(f"versions/{number}.json").run_id for number in conflicts
        }
        return [
            run_id
            for run_id, number in target_versions.items()
            if number > latest or committed.get(number, run_id) != run_id
        ]

    def reopen(self, run_id: str) -> Transaction | None:
        """Return the run's transaction if it is fully staged and can still be committed, otherwise None."""
        marker = f"runs/{run_id}/staged.json"
        if not self.folder.exists(marker):
            return None
        version = self._load(marker)
        return (
            Transaction(self.spark, self.folder, version)
            if version.number == self._latest_number() + 1
            else None
        )

    def unused_runs(self) -> list[str]:
        """Return the run folders that the published version doesn't reference, for a retention job to remove."""
        version = self.published().version
        folders = (
            path
            for table in version.tables.values()
            for paths in table["parts"].values()
            for path in paths
        )
        referenced = {version.run_id, *(path.split("/")[1] for path in folders)}
        return [
            f"{self.folder.path}/runs/{run_id}"
            for run_id in self.folder.names("runs")
            if run_id not in referenced
        ]
