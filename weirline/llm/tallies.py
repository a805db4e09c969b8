"""Sum fixed-size counter tables across all tasks.

Each task emits its table in blocks, which Spark aggregates in two stages. Each block is then collected once, so the
data sent to the driver scales with the table size rather than the corpus size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block int, counters binary"

_COUNTERS_PER_BLOCK = 1 << 15
_TASKS_PER_REDUCER = 1_000


def _compress_counters(counters: np.ndarray) -> bytes:
    # Transpose into byte planes so that the high bytes form long runs, which compress very well.
    byte_planes = counters.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_counters(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block, 8 * _COUNTERS_PER_BLOCK, "zstd"), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.copy().view("<i8").ravel()


def _blocks_to_record_batch(blocks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    encoded = {
        index: _compress_counters(counters)
        for index, counters in blocks
        if counters.any()
    }
    return pa.record_batch(
        {
            "block": pa.array(encoded, pa.int32()),
            "counters": pa.array(encoded.values(), pa.binary()),
        }
    )


def encode_blocks(table: np.ndarray) -> pa.RecordBatch:
    """Encode a task's flat counter table as `BLOCK_SCHEMA` rows, omitting all-zero blocks."""
    blocks = (
        table[start : start + _COUNTERS_PER_BLOCK]
        for start in range(0, len(table), _COUNTERS_PER_BLOCK)
    )
    return _blocks_to_record_batch(
        enumerate(
            np.pad(block, (0, _COUNTERS_PER_BLOCK - len(block))) for block in blocks
        )
    )


def _merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for index, block in zip(batch["block"].to_pylist(), batch["counters"]):
            sums[index] = sums.get(index, 0) + _decompress_counters(block.as_py())
    yield _blocks_to_record_batch(sums.items())


def sum_counter_tables(blocks: DataFrame, size: int) -> np.ndarray:
    """Return the element-wise sum of the tables encoded in `blocks`, each of which has `size` counters."""
    grouped = blocks.select(
        "block",
        "counters",
        F.floor(F.spark_partition_id() / _TASKS_PER_REDUCER).alias("group"),
    )
    partial_sums = grouped.repartition("block", "group").mapInArrow(
        _merge_blocks, BLOCK_SCHEMA
    )
    total = np.zeros(size + _COUNTERS_PER_BLOCK, np.int64)
    for index, block in (
        partial_sums.repartition("block")
        .mapInArrow(_merge_blocks, BLOCK_SCHEMA)
        .collect()
    ):
        total[index * _COUNTERS_PER_BLOCK :][:_COUNTERS_PER_BLOCK] = (
            _decompress_counters(block)
        )
    return total[:size]
