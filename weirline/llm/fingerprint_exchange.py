"""Duplicate prefiltering without shuffling rows (Sanders, Schlag and Müller, IEEE Big Data 2013).

Each partition sorts short fingerprints of its rows and sends them, Golomb-coded, to the owner of each hash range. The
owner responds to each message with a bitmap marking the fingerprints that occur more than once. On a second pass, each
partition uses its responses to identify the rows that are guaranteed unique. The rest are duplicate candidates.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm import golomb
from weirline.scaling.execution import new_scratch_path, staged
from weirline.sources.folders import resolve_filesystem

# Fingerprint bits added to the bit length of the row count, giving a false positive rate of about 0.1%.
SPARE_BITS = 10
_FINGERPRINTS_PER_OWNER = 1 << 22

_MESSAGE_SCHEMA = pa.schema(
    {"sender": pa.int32(), "owner": pa.int32(), "fingerprints": pa.binary()}
)


def _send_fingerprints(df: DataFrame, range_width: int) -> DataFrame:
    def encode_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_sender = defaultdict(list)
        for batch in batches:
            senders = batch["_sender"].to_numpy()
            fingerprints = batch["_fingerprint"].to_numpy()
            for sender in np.unique(senders):
                chunks_by_sender[sender].append(fingerprints[senders == sender])
        for sender, chunks in chunks_by_sender.items():
            # Two copies are enough to detect a duplicate, so send at most two of each fingerprint per sender.
            distinct, counts = np.unique(np.concatenate(chunks), return_counts=True)
            outgoing = np.repeat(distinct, np.minimum(counts, 2))
            owners, offsets = np.unique(outgoing // range_width, return_index=True)
            encoded = [
                golomb.encode(chunk) for chunk in np.split(outgoing, offsets[1:])
            ]
            yield pa.record_batch(
                [[sender] * len(owners), owners, encoded], _MESSAGE_SCHEMA
            )

    return df.select("_sender", "_fingerprint").mapInArrow(
        encode_messages, "sender int, owner int, fingerprints binary"
    )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [
        golomb.decode(message) for message in messages["fingerprints"].to_pylist()
    ]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        np.cumsum([len(chunk) for chunk in decoded[:-1]], dtype=np.int64),
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], pa.binary()
    )
    return messages.select(["sender", "owner"]).append_column("repeated", bitmaps)


def _load_unique_fingerprints(response_dir: str, sender: int) -> np.ndarray:
    """Load a sender's globally unique fingerprints in sorted order, preceded by a -1 sentinel that never matches."""
    filesystem, path = resolve_filesystem(response_dir)
    selector = pyarrow.fs.FileSelector(f"{path}/sender={sender}", allow_not_found=True)
    unique = [np.array([-1])]
    for file in filesystem.get_file_info(selector):
        if file.extension == "parquet":
            with pyarrow.parquet.ParquetFile(
                file.path, filesystem=filesystem
            ) as parquet_file:
                for response in parquet_file.read(use_threads=False).to_pylist():
                    fingerprints, bitmap = golomb.decode(
                        response["fingerprints"]
                    ), np.frombuffer(response["repeated"], np.uint8)
                    unique.append(
                        fingerprints[
                            np.unpackbits(bitmap, count=len(fingerprints)) == 0
                        ]
                    )
    return np.sort(np.concatenate(unique))


def _is_duplicate_candidate(response_dir: str) -> Column:
    @F.arrow_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        unique_by_sender = {}
        for batch in batches:
            senders, fingerprints = (column.to_numpy() for column in batch)
            flags = np.ones(len(senders), bool)
            for sender in np.unique(senders):
                if sender not in unique_by_sender:
                    unique_by_sender[sender] = _load_unique_fingerprints(
                        response_dir, sender
                    )
                unique = unique_by_sender[sender]
                lookup_keys = fingerprints[senders == sender]
                flags[senders == sender] = (
                    unique[np.searchsorted(unique, lookup_keys, side="right") - 1]
                    != lookup_keys
                )
            yield pa.array(flags)

    return is_candidate.asNondeterministic()("_sender", "_fingerprint")


def flag_duplicate_candidates(
    df: DataFrame, value: Column, spare_bits: int = SPARE_BITS
) -> DataFrame:
    """Add a `suspect` flag that marks every duplicated `value`, with few false positives. No rows are shuffled.

    Responses (about three bytes per row) are written to the shared scratch directory, where tasks read them through
    PyArrow. A row is marked unique only by a response for its own fingerprint. If it lands in a different partition on
    the second pass, it just becomes a candidate.
    """
    spark, row_count = df.sparkSession, df.count()
    num_bits = min(max(row_count.bit_length() + spare_bits, 1), 62)
    num_owners = max(
        math.ceil(row_count / _FINGERPRINTS_PER_OWNER),
        spark.sparkContext.defaultParallelism,
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64(value), 64 - num_bits)
    fingerprinted_df = df.withColumns(
        {"_sender": F.spark_partition_id(), "_fingerprint": fingerprint}
    )

    response_dir = new_scratch_path(spark, "answers")
    with staged(
        _send_fingerprints(fingerprinted_df, (1 << num_bits) // num_owners + 1)
    ) as messages:
        bitmaps = messages.groupBy("owner").applyInArrow(
            _build_duplicate_bitmaps, "sender int, owner int, repeated binary"
        )
        messages.join(bitmaps, ["sender", "owner"]).repartition(
            "sender"
        ).write.partitionBy("sender").parquet(response_dir)
    return fingerprinted_df.withColumn(
        "suspect", _is_duplicate_candidate(response_dir)
    ).drop("_sender", "_fingerprint")
