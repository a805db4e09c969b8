"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with unused documents retrieved from a sharded BM25 index of the
whole corpus (based on Staniszewski et al., "Structured packing in LLM training", 2023). The layout is computed from
token counts alone, and the texts are only joined back and sliced at the end. Token ids are never stored or shuffled.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.arrays import array_from_buffers, rebatch_by_size
from weirline.llm.columns import AliasedTable, deduplicate_by_key, integer_divide
from weirline.llm.prefix_sums import PrefixSums
from weirline.llm.sharded_index import build_index
from weirline.llm.tokenizing import TOKEN_DTYPE, Encoder
from weirline.llm.windows import fill_windows
from weirline.scaling.execution import checkpoint_scope, materialise
from weirline.scaling.groups import GroupOps, apply_by_group_size
from weirline.scaling.joins import salted_join

# Rows that match on these are treated as duplicates. Hash collisions are safe, as the token counts are still equal.
_TEXT_METADATA_COLUMNS = ("lot", "tokens")


def _get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return the cached encoder. Each worker process loads a broadcast once, so later tasks reuse its encoded words."""
    cache = tokenizer.value
    if "encoder" not in cache:
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


def _count_tokens(tokenizer: Broadcast, texts: pa.Array) -> np.ndarray:
    return np.diff(_get_encoder(tokenizer).encode(texts)[1]) + 1


def _with_token_ids(rows: DataFrame, tokenizer: Broadcast, separator: int) -> DataFrame:
    """Tokenize the `text` column and replace it with `token_ids`."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            texts = batch["text"].dictionary_encode()
            ids, offsets = _get_encoder(tokenizer).encode(texts.dictionary)
            ids = np.insert(ids, offsets[1:], separator)
            offsets = offsets + np.arange(len(offsets))
            token_ids = (
                array_from_buffers(ids.view(np.uint8), offsets * TOKEN_DTYPE.itemsize)
                .take(texts.indices)
                .cast(pa.binary())
            )
            yield batch.drop_columns("text").append_column("token_ids", token_ids)

    return rows.mapInArrow(
        encode_batches, rows.drop("text").withColumn("token_ids", F.lit(b"")).schema
    )


def _build_deduplicated_index(
    rows: DataFrame, tokenizer: Broadcast, shard_bytes: int
) -> tuple[str, DataFrame]:
    """Run `build_index` with duplicate rows sharing one entry. Texts are only shuffled if there are duplicates."""
    build = partial(
        build_index,
        count_tokens=partial(_count_tokens, tokenizer),
        shard_bytes=shard_bytes,
    )
    doc_keys = materialise(rows.select("doc"))
    if doc_keys.groupBy("doc").count().filter(F.col("count") > 1).isEmpty():
        return build(rows.select("doc", "text"))
    index, entries = build(
        deduplicate_by_key(rows, "doc", "doc_id").select("doc", "text")
    )
    return index, salted_join(doc_keys, entries, ["doc"], "inner")


def _assign_copy_numbers(rows: DataFrame, texts: GroupOps) -> DataFrame:
    """Give each row a `copy` number and its text's canonical `entry`. The smallest id gets the highest number."""
    numbered = texts.with_running(rows, [F.desc("doc"), "row"], copy=(F.sum, F.lit(1)))
    return (
        texts.with_totals(numbered, first=F.min("entry"))
        .withColumn("entry", F.col("first"))
        .drop("first")
    )


def _build_segments(copies: DataFrame, placements: DataFrame, window: int) -> DataFrame:
    """Split each row into segments: its own full windows, the placed pieces of its tail, and the unplaced remainder.

    `rest` is true for segments that are not part of a full window.
    """

    def make_segment(is_remainder: Column | bool, *values: Column | int) -> Column:
        fields = F.struct(*map(F.lit, (is_remainder, *values)))
        return fields.cast(
            "struct<rest: boolean, window_id: long, offset: long, from_end: long, length: long>"
        )

    is_partial_window = (
        F.sum("length").over(Window.partitionBy("window_id")) % window > 0
    )
    piece = make_segment(
        is_partial_window, *map(F.col, ("window_id", "offset", "from_end", "length"))
    )
    by_copy = placements.withColumn("piece", piece).groupBy("entry", "copy")
    pieces = by_copy.agg(
        F.collect_list("piece").alias("pieces"), F.sum("length").alias("placed")
    )

    num_tokens = F.col("tokens")
    window_id = F.xxhash64("copy", "lot")
    num_unplaced = num_tokens % window - F.coalesce("placed", F.lit(0))
    standalone_segments = make_segment(
        False, window_id, 0, num_tokens, num_tokens - num_tokens % window
    ), make_segment(True, window_id, 0, num_unplaced, num_unplaced)
    all_segments = F.inline(
        F.concat(F.array(*standalone_segments), F.coalesce("pieces", F.array()))
    )
    rows = copies.join(pieces, ["entry", "copy"], "left").select(
        "doc", "copy", "tokens", all_segments
    )
    return rows.filter(F.col("length") > 0)


def _compute_layout(
    rows: DataFrame, tokenizer: Broadcast, window: int, shard_bytes: int
) -> DataFrame:
    """Return each row's `doc` and `segments`, with each segment's `position` in the concatenated token stream.

    Full windows come first in the stream, so they are never split. The remainders are packed into the last sequences.
    """
    with checkpoint_scope(rows.sparkSession) as retain:
        with checkpoint_scope(rows.sparkSession) as retain_segments:
            index, entries = _build_deduplicated_index(rows, tokenizer, shard_bytes)
            entries = entries.withColumns(
                {"lot": F.col("doc.text_hash"), "row": F.monotonically_increasing_id()}
            )
            texts = entries.groupBy(*_TEXT_METADATA_COLUMNS).agg(
                F.min("entry").alias("entry"), F.count("*").alias("copies")
            )
            placements = fill_windows(index, texts, window)
            segments = retain_segments(
                _build_segments(
                    apply_by_group_size(
                        entries, _TEXT_METADATA_COLUMNS, _assign_copy_numbers
                    ),
                    placements,
                    window,
                )
            )
        positioned = PrefixSums(
            segments, ["rest", "window_id", "offset"], "length", segments
        ).rows
        start = (F.col("tokens") - F.col("from_end")).alias("start")
        segment = F.struct(start, "length", F.col("amount_before").alias("position"))
        return retain(
            positioned.groupBy("doc", "copy", "tokens").agg(
                F.collect_list(segment).alias("segments")
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    window: int = 1024,
    separator: int = 0,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents, append `separator` to each, and split them into pieces of `window`-token sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `sequence_id`
    and `offset` in that sequence, and its `token_ids` as little-endian uint32. Every token is in exactly one piece.
    Sequences are numbered from 0, and only the last can be shorter than `window`.

    Each seed document queries with all of its terms and is scored against all unused documents. The search is
    therefore exact, with compute quadratic in the number of documents, while storage and shuffle volume are linear.
    `shard_bytes` sets how much text a task indexes or searches at a time, and doesn't affect the result.

    A null or empty text produces only the separator. A long text fills its own sequences, and only its tail is packed
    with other documents. Duplicate rows are all packed, and a seed never retrieves its own text. Score ties are broken
    by text hash. Unretrieved tails and partial windows fill the last sequences in hash order. Other columns are
    ignored. `tokenizer_file` is a `tokenizer.json` that only needs to exist on the driver.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be at least 1")
    table = AliasedTable(docs)
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    rows = table.rows.select(
        table.key.alias("doc"), table.doc_id.alias("doc_id"), table.text.alias("text")
    )
    layout = _compute_layout(rows, tokenizer, window, shard_bytes)
    joined = salted_join(
        layout, deduplicate_by_key(rows, "doc", "doc_id"), ["doc"], "inner"
    )
    encoded = _with_token_ids(
        joined.select("doc_id", "tokens", "segments", "text"), tokenizer, separator
    )

    position = F.col("position")
    end = F.col("position") + F.col("length")
    sequence_id = F.col("sequence_id")
    spanned_sequences = F.explode(
        F.sequence(integer_divide(position, window), integer_divide(end - 1, window))
    )
    piece_position = F.greatest(position, sequence_id * window)
    start = F.col("start") + piece_position - position
    length = F.least(end, (sequence_id + 1) * window) - piece_position
    return (
        encoded.select("*", F.inline("segments"))
        .withColumn("sequence_id", spanned_sequences)
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            F.col("tokens").alias("doc_tokens"),
            sequence_id,
            (piece_position % window).alias("offset"),
            F.substring(
                "token_ids",
                start * TOKEN_DTYPE.itemsize + 1,
                length * TOKEN_DTYPE.itemsize,
            ).alias("token_ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_token_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length` before padding, `doc_ids` and the padded `token_ids`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        token_ids,
        window * TOKEN_DTYPE.itemsize,
        F.lit(np.array([pad_token_id], TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        padded.alias("token_ids"),
    )
