"""Read CSV files of any size from a shared file system as chunks for `csv_files` to process.

SHA-256 must be computed sequentially, so each file is hashed by a single streaming task. All other work is distributed.
A line-aligned block starts either at a record boundary or inside a quoted field. Its task evaluates both cases, and a
short pass over the file's block summaries then resolves the quote state and locates the record boundaries.
"""

import codecs
import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from weirline.config import CleaningRules
from weirline.errors import SourceValidationError
from weirline.functions.csv_text import (
    UTF_8,
    decode_bytes,
    decode_file_text,
    parse_header,
    split_records,
)
from weirline.scaling.execution import materialise
from weirline.sources.filesystem import Folder

CHUNK_BYTES = 8 << 20

# Files read from a folder are treated as a single archive with this id.
FOLDER_ARCHIVE_ID = 0

# Byte-level `csv_text` quoting rules. `_LINE_PATTERN` and `_UNTIL_OPEN_QUOTE_PATTERN` stop at an unclosed quote.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_QUOTE_TOKEN = rb'(?<![^,\n])"' + _QUOTED_FIELD_TAIL + rb'|(?<=[^,\n])"'
_CLOSING_QUOTE_PATTERN = re.compile(_QUOTED_FIELD_TAIL)
_LINE_PATTERN = re.compile(rb'(?:[^"\n]++|' + _QUOTE_TOKEN + rb")*+\n")
_UNTIL_OPEN_QUOTE_PATTERN = re.compile(rb'(?:[^"]++|' + _QUOTE_TOKEN + rb")*+")
_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|' + _QUOTE_TOKEN + rb'|"|\r(?!\n))++')

_LINE_SEARCH_BYTES = 64 << 10

_LISTING_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "folder": pa.utf8(),
        "file_name": pa.utf8(),
        "path": pa.utf8(),
        "size_rank": pa.int32(),
    }
)
_BLOCK_SCHEMA = "struct<start: bigint, is_utf8: boolean, opens: boolean, closes: boolean, record_end: bigint, stays_open: boolean>"


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(fs_path)}"
    )


def _blocks(path: str, size: int) -> Iterator[bytes]:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        while block := stream.read(size):
            yield block


def _find_next_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset of the first line that begins at or after `start`, capped at `limit`."""
    for offset in range(start - 1, limit, _LINE_SEARCH_BYTES):
        if (newline_index := file.read_at(_LINE_SEARCH_BYTES, offset).find(b"\n")) >= 0:
            return min(offset + newline_index + 1, limit)
    return limit


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _summarise_block(path: str, start: int, end: int, size: int) -> dict | None:
    """Summarise the quote state transitions of the lines that begin in [start, end). Return None if there are none.

    If the block starts at a record boundary, `opens` is whether it ends inside a quoted field. If it starts inside a
    quoted field, `closes` is whether that field ends, `record_end` is the end offset of its record (or 0), and
    `stays_open` is whether the block ends inside any quoted field.
    """
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        if start and (start := _find_next_line_start(file, start, end)) == end:
            return None
        lines = file.read_at(_find_next_line_start(file, end, size) - start, start)
    if start == 0:
        lines = lines.removeprefix(codecs.BOM_UTF8)

    def ends_in_quotes(offset: int) -> bool:
        return _UNTIL_OPEN_QUOTE_PATTERN.match(lines, offset).end() < len(lines)

    closing_quote = _CLOSING_QUOTE_PATTERN.match(lines)
    record_match = closing_quote and _LINE_PATTERN.match(lines, closing_quote.end())
    return {
        "start": start,
        "is_utf8": _is_utf8(lines),
        "opens": ends_in_quotes(0),
        "closes": bool(closing_quote),
        "record_end": start + record_match.end() if record_match else 0,
        "stays_open": not closing_quote or ends_in_quotes(closing_quote.end()),
    }


def _find_record_starts(blocks: list[dict]) -> list[int]:
    """Return one record start offset for each block that has one. Blocks must be in file order."""
    starts, pending_starts, in_quotes = [], [], False
    for block in blocks:
        if not in_quotes:
            starts.append(block["start"])
            in_quotes = block["opens"]
        elif block["closes"]:
            starts.extend([block["record_end"]] if block["record_end"] else [])
            pending_starts = []
            in_quotes = block["stays_open"]
        else:
            pending_starts.append(block["start"])
    # An unclosed quote is treated as literal text, so each line after it is a record.
    return starts + pending_starts


def _plan_chunks(path: str, size: int, blocks: list[dict]) -> dict:
    """Return a file's header bytes (`head`) and the end offsets of the header and each chunk (`cuts`)."""
    filesystem, fs_path = resolve_filesystem(path)
    boundaries = [*_find_record_starts(blocks), size]
    with filesystem.open_input_file(fs_path) as file:
        for index, (start, end) in enumerate(pairwise(boundaries)):
            chunk = file.read_at(end - start, start)
            bom = (
                codecs.BOM_UTF8
                if start == 0 and chunk.startswith(codecs.BOM_UTF8)
                else b""
            )
            if header := _RECORD_PATTERN.search(chunk[len(bom) :]):
                return {
                    "head": bom + header[0],
                    "cuts": [start + len(bom) + header.end(), *boundaries[index + 1 :]],
                }
    return {"head": b"", "cuts": [size, size]}


def _hash_file(path: str) -> dict:
    digest, size = hashlib.sha256(), 0
    try:
        for block in _blocks(path, CHUNK_BYTES):
            digest.update(block)
            size += len(block)
    except FileNotFoundError:
        return {"size_bytes": None, "sha256": None}
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, chunk in enumerate(
            batch.select(["path", "start", "end"]).to_pylist()
        ):
            filesystem, fs_path = resolve_filesystem(chunk["path"])
            with filesystem.open_input_file(fs_path) as file:
                content = file.read_at(chunk["end"] - chunk["start"], chunk["start"])
            yield batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List the files in each {role: path} folder, non-recursively. The role is stored in the `folder` column."""
    listing = []
    for role, path in folders.items():
        base_path = Folder(spark, path).path
        filesystem, fs_path = resolve_filesystem(base_path)
        if filesystem.get_file_info(fs_path).type != FileType.Directory:
            raise SourceValidationError(f"the folder {path} does not exist")
        sizes = {
            entry.base_name: entry.size
            for entry in filesystem.get_file_info(FileSelector(fs_path))
            if entry.is_file
        }
        for name, size in sorted(sizes.items()):
            file = {
                "file_id": len(listing) + 1,
                "folder": role,
                "file_name": name,
                "path": f"{base_path}/{name}",
            }
            listing.append(file | {"size": size})
    for rank, file in enumerate(sorted(listing, key=lambda file: -file["size"])):
        file["size_rank"] = rank
    files = spark.createDataFrame(pa.Table.from_pylist(listing, _LISTING_SCHEMA))
    return files.withColumn("archive_id", F.lit(FOLDER_ARCHIVE_ID).cast("long"))


def _make_row_udf(
    func: Callable[..., dict | None], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` with each row's values. Each row represents a whole file or block."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(map_rows, result_type).asNondeterministic()


def _estimate_num_partitions(files: DataFrame) -> int:
    """Estimate the partition count from file sizes. Spark would otherwise pack the tiny range rows into one task."""
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (16 * CHUNK_BYTES),
    )


def hash_files(files: DataFrame) -> DataFrame:
    """Add the current `size_bytes` and `sha256` of each listed file. Both are null if the file no longer exists."""
    files = files.drop("size_bytes", "sha256")
    repartitioned = files.repartitionById(
        files.sparkSession.sparkContext.defaultParallelism, F.col("size_rank")
    )
    fingerprint = _make_row_udf(
        _hash_file, "struct<size_bytes: bigint, sha256: string>"
    )("path")
    return materialise(repartitioned.withColumn("found", fingerprint)).select(
        *files.columns, "found.*"
    )


def scan_files(
    files: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Eagerly hash the listed files before anything else reads them, and compute their chunk boundaries."""
    hashed = hash_files(files)
    size = F.col("size_bytes")
    offsets = F.explode(F.sequence(F.lit(0), size - 1, F.lit(chunk_bytes))).alias(
        "offset"
    )
    ranges = hashed.where(size > 0).select("file_id", "path", size, offsets)
    end = F.least(F.col("offset") + chunk_bytes, size)
    summary = _make_row_udf(_summarise_block, _BLOCK_SCHEMA)(
        "path", "offset", end, size
    )
    summaries = ranges.repartition(
        _estimate_num_partitions(hashed), "file_id", "offset"
    ).withColumn("block", summary)
    blocks = summaries.groupBy("file_id").agg(
        F.sort_array(F.collect_list("block")).alias("blocks")
    )

    summarised = hashed.join(blocks, "file_id", "left").withColumn(
        "blocks", F.coalesce("blocks", F.array())
    )
    is_utf8 = F.forall("blocks", lambda block: block["is_utf8"])
    encoding = F.when(is_utf8, UTF_8).otherwise(rules.fallback_encoding)
    plan = _make_row_udf(_plan_chunks, "struct<head: binary, cuts: array<bigint>>")(
        "path", size, "blocks"
    )
    planned = summarised.withColumns({"encoding": encoding, "plan": plan})
    return materialise(planned.select(*hashed.columns, "encoding", "plan.*"))


def hash_small_file(spark: SparkSession, path: str | None) -> dict | None:
    """Return the size and SHA-256 of a settings file without running a Spark job, or None if it doesn't exist.

    For a folder of part files, return their total size and the SHA-256 of their hashes concatenated in name order.
    """
    if not path or not (location := Folder(spark, path)).exists():
        return None
    filesystem, fs_path = resolve_filesystem(location.path)
    if filesystem.get_file_info(fs_path).is_file:
        return _hash_file(location.path)
    names = (name for name in location.names() if not name.startswith("_"))
    parts = list(
        filter(
            None, (hash_small_file(spark, f"{location.path}/{name}") for name in names)
        )
    )
    hashes = "".join(part["sha256"] for part in parts).encode()
    return {
        "size_bytes": sum(part["size_bytes"] for part in parts),
        "sha256": hashlib.sha256(hashes).hexdigest(),
    }


def with_header(files: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add a `header` column with the parsed column names of each scanned file."""
    return files.withColumn(
        "header",
        parse_header(
            decode_file_text(F.col("head"), F.col("encoding"), rules.fallback_encoding)
        ),
    )


def read_chunks(files: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Read scanned files as one row per chunk, using each chunk's byte offset as its `records_before`."""
    num_chunks = F.size("cuts") - 1
    bounds = F.arrays_zip(
        F.slice("cuts", 1, num_chunks).alias("start"),
        F.slice("cuts", 2, num_chunks).alias("end"),
    )
    ranges = (
        with_header(files, rules).select("*", F.inline(bounds)).drop("head", "cuts")
    )
    chunk_schema = ranges.withColumn("content", F.lit(None).cast("binary")).schema
    # Cluster chunks by folder so that, once staged, a scan of one source can skip the other source's pages.
    repartitioned = ranges.repartition(
        _estimate_num_partitions(files), "file_id", "start"
    ).sortWithinPartitions("file_id", "start")
    chunks = repartitioned.mapInArrow(_read_ranges, chunk_schema)
    records = split_records(
        decode_bytes(F.col("content"), F.col("encoding"), rules.fallback_encoding)
    )
    return chunks.withColumns(
        {"records": records, "records_before": F.col("start")}
    ).drop("content", "start", "end")
