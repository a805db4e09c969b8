"""Execution utilities for checkpointing, staging, partition sizing, sorting and query plan tuning."""

import gc
import math
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from datetime import date, timedelta
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weirline.scaling.blocks import repartition_in_blocks
from weirline.sources.filesystem import Folder

# Records are 30x larger in a sort than in Parquet. These limits keep each task's sort to a few hundred megabytes.
MAX_SCAN_PARTITION_BYTES = 16 << 20
SORT_ROWS = 500_000

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

_setup_lock = Lock()

# Paths written within the innermost active `checkpoint_scope`.
_checkpoint_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="weirline-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a `new_temp_path` with its URI scheme, to be cleaned up by the active `checkpoint_scope`, if any."""
    path = Folder(spark, new_temp_path(spark, label)).path
    if (scope_paths := _checkpoint_paths.get()) is not None:
        scope_paths.append(path)
    return path


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark planner's size estimate. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.logicalPlan().stats().sizeInBytes()))


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    rdd = checkpoint_df._jdf.logicalPlan().rdd()
    if (scope_paths := _checkpoint_paths.get()) is not None:
        scope_paths.append(rdd.getCheckpointFile().get())
    if estimate_size_bytes(checkpoint_df) < 1 << 63:
        return checkpoint_df
    # Reset the size estimate. A checkpoint inherits it from its plan and a join multiplies those of its inputs, so in
    # a loop its digit count grows exponentially, until computing it stalls the planner and exhausts its memory.
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpoint_df._jdf.schema(), False
        ),
        spark,
    )


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame and return it with the given aggregates, observed without running an extra job."""
    observation = Observation()
    checkpoint_df = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpoint_df, observation.get


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the checkpoints that `materialise` writes within this context and delete them on exit.

    Yields a function that materialises a DataFrame in the enclosing scope, so that it outlives this one.
    """
    outer_context, scope_paths = copy_context(), []
    token = _checkpoint_paths.set(scope_paths)
    try:
        yield lambda rows: outer_context.copy().run(materialise, rows)
    finally:
        _checkpoint_paths.reset(token)
        for path in scope_paths:
            Folder(spark, path).remove()


@contextmanager
def staged(
    rows: DataFrame,
    reader: SparkSession | None = None,
    parts: Sequence[str] = (),
    compression: str | None = None,
) -> Iterator[DataFrame]:
    """Stage the DataFrame as Parquet. Unlike `materialise`, this lets consumers of wide tables prune columns.

    The data is read back with the `reader` session, if given. The staging directory
    is created on entry and deleted on exit.
    The data is partitioned by the columns in `parts`, so filters on them benefit from partition pruning.
    """
    spark = rows.sparkSession
    staging_dir = Folder(spark, new_temp_path(spark, "stage"))
    rows.write.partitionBy(*parts).parquet(
        staging_dir.path, mode="errorifexists", compression=compression
    )
    try:
        yield (reader or spark).read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Like `staged`, but with the lifetime of a checkpoint. The table is unpartitioned to avoid a sort on write."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextmanager
def _override_byte_setting(
    spark: SparkSession, name: str, choose: Callable[[int], int]
) -> Iterator[None]:
    """Override a byte-size setting with `choose(current_bytes)`, restoring the original value on exit."""
    with _setup_lock:
        original_value = spark.conf.get(name, None)
        current_bytes = _parse_bytes(spark.conf.get(name))
        if is_changed := choose(current_bytes) != current_bytes:
            spark.conf.set(name, str(choose(current_bytes)))
    try:
        yield
    finally:
        with _setup_lock:
            if is_changed and original_value is None:
                spark.conf.unset(name)
            elif is_changed:
                spark.conf.set(name, original_value)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file scan partitions at `MAX_SCAN_PARTITION_BYTES`, restoring the original setting on exit.

    A task sorts all its rows before a window or partitioned write, and would spill at Spark's default partition size.
    """
    return _override_byte_setting(
        spark, _MAX_PARTITION_BYTES_KEY, partial(min, MAX_SCAN_PARTITION_BYTES)
    )


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to one file, for highly compressed files whose size understates their data volume."""
    return _override_byte_setting(
        spark,
        _OPEN_COST_KEY,
        partial(max, _parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY))),
    )


def range_sort(rows: DataFrame, order_by: Sequence, count: int) -> DataFrame:
    """Sort about `count` rows into range partitions of up to roughly `SORT_ROWS`, even with few shuffle partitions."""
    if count <= SORT_ROWS:
        return rows.orderBy(*order_by)
    num_partitions = max(
        math.ceil(count / SORT_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def range_sort_by_day(
    rows: DataFrame, order_by: Sequence, timestamp: Column, days: Mapping[date, int]
) -> DataFrame:
    """Like `range_sort`, but derive the partition boundaries from `days`, the row count for every date in the data.

    `order_by` must start with the non-null `timestamp`, ascending. Using the counts avoids a sampling pass, but a day
    with more than `SORT_ROWS` rows forces a fallback to `range_sort`. Otherwise rows are shuffled in compressed blocks
    without column pruning, so select only the required columns first.
    """
    total_rows = sum(days.values())
    if total_rows <= SORT_ROWS or max(days.values()) > SORT_ROWS:
        return range_sort(rows, order_by, total_rows)
    target_rows = min(
        SORT_ROWS,
        math.ceil(total_rows / rows.sparkSession.sparkContext.defaultParallelism),
    )
    start_date = min(days)
    partition_ids = []
    partition_id = 0
    partition_rows = 0
    for offset in range((max(days) - start_date).days + 1):
        day_rows = days.get(start_date + timedelta(offset), 0)
        if day_rows and (
            partition_rows >= target_rows or partition_rows + day_rows > SORT_ROWS
        ):
            partition_id, partition_rows = partition_id + 1, 0
        partition_ids.append(str(partition_id))
        partition_rows += day_rows
    partition_by_day = F.split(F.lit(",".join(partition_ids)), ",").cast("array<int>")
    partition_expr = F.get(
        partition_by_day,
        F.unix_date(timestamp.cast("date")) - (start_date - date(1970, 1, 1)).days,
    )
    return repartition_in_blocks(
        rows, partition_id + 1, partition_expr
    ).sortWithinPartitions(*order_by)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files, which accumulate in long-running loops.

    Spark removes them only after garbage collection on the driver, which it triggers just every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a regular filter below the projections it depends on, repeating the parsing for each
    column reference. Exploding to zero or one rows filters in place and still allows column pruning.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def split_codegen(rows: DataFrame) -> DataFrame:
    """Insert a no-op that starts a new method in Spark's generated code.

    The JVM does not JIT-compile methods larger than 8 kB, and parsing twenty string columns in one method exceeds
    that limit. Splitting the method between steps makes wide plans run more than twice as fast.
    """
    return rows.selectExpr("*", "explode(array(true)) AS _seam").drop("_seam")


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
