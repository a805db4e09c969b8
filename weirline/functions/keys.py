"""Identifiers derived from a record's canonical columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from weirline.functions.building import all_not_null
from weirline.functions.text import empty_as_null

# Patterns that capture the sample number in a record id, by source format.
_SAMPLE_ID_PATTERNS = {
    "legacy": r"-([0-9]+)-[^-/?#]+$",
    "api": r"/sample/([^/]+)/observation/",
}


def sample_id(record_id: Column, source_format: str) -> Column:
    """Extract the sample number from a record id, or return null if the id doesn't match the pattern."""
    if source_format == "legacy":
        # The pattern can only match within the last three segments, and scanning the full URI is slow.
        record_id = F.substring_index(record_id, "-", -3)
    return empty_as_null(
        F.regexp_extract(record_id, _SAMPLE_ID_PATTERNS[source_format], 1)
    )


def identity_sha256() -> Column:
    """Return the SHA-256 hex digest of a record's source format and id."""
    return F.sha2(F.concat("source_format", F.lit("|"), "record_id"), 256)


def record_hash() -> Column:
    """Return a stable, opaque identifier for a source record."""
    return F.concat(F.lit("HS2-"), identity_sha256())


def row_hashes(schema: StructType) -> list[Column]:
    """Return two 64-bit hashes of all columns, `hash_0` and `hash_1`. Unlike a plain hash, they encode null positions."""
    hash_inputs = []
    for field in schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        hash_inputs += [
            F.isnull(value),
            (
                value
                if isinstance(field.dataType, AtomicType)
                else F.to_json(F.struct(value))
            ),
        ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in range(2)
    ]


def observation_key() -> Column:
    """Build an observation's cross-source key, falling back to a hash of its values if an identifier is null."""
    timestamp = F.substring(
        F.col("sampled_at").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    value = F.when(F.isnotnull("result_value"), F.format_string("%.9e", "result_value"))
    hash_inputs = (
        timestamp,
        "point_code",
        "point_label",
        "material",
        "test_code",
        "test_name",
        value,
        "qualifier",
        "unit",
    )
    fallback_hash = F.sha1(
        F.concat_ws("|", *(F.coalesce(column, F.lit("")) for column in hash_inputs))
    )
    id_columns = ("point_code", "sample_id", "test_code")
    natural_key = F.concat_ws("|", F.lit("EA"), *id_columns, timestamp)
    return F.when(all_not_null(*id_columns), natural_key).otherwise(
        F.concat(F.lit("FB|"), fallback_hash)
    )
