"""Duplicate and conflict detection for source records, and the quality gates checked before publication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.building import (
    ColumnSteps,
    built_once,
    select_existing_columns,
    with_steps,
)
from weirline.functions.keys import identity_sha256, observation_key
from weirline.functions.text import composed, empty_as_null, is_non_empty
from weirline.operators.adapters import (
    API_COLUMNS,
    LEGACY_COLUMNS,
    has_unparsed_details,
    with_parsed_details,
)
from weirline.operators.records import (
    RECORD_KEY,
    provenance_aggregates,
    find_duplicate_rows,
)
from weirline.scaling.execution import (
    write_scratch_table,
    checkpoint_scope,
    filter_without_pushdown,
    materialise,
)
from weirline.scaling.joins import HashSet, lookup_join

QUALITY_GATES = (
    "blank_record_ids",
    "identity_conflicts",
    "no_surviving_rows",
    "record_hash_collisions",
)

# The payload describes the observation itself, excluding the record key, provenance and unit-handling metadata.
_METADATA_COLUMNS = {
    *RECORD_KEY,
    "row_id",
    "source_file",
    "unit_status",
    "conversion_code",
}
PAYLOAD_COLUMNS = tuple(
    name
    for name in dict.fromkeys(LEGACY_COLUMNS + API_COLUMNS)
    if name not in _METADATA_COLUMNS
)

_NUMERIC_COLUMNS = ("result_value", "easting", "northing", "latitude", "longitude")
_TYPED_COLUMNS = ("sampled_at", *_NUMERIC_COLUMNS)

# Derived from the record id, raw result and raw unit, so they cannot differ between otherwise identical rows.
_DERIVED_COLUMNS = ("sample_id", "result_value", "unit")


def filter_with_record_id(canonical: DataFrame) -> DataFrame:
    """Return the rows with a non-empty record id."""
    return filter_without_pushdown(canonical, is_non_empty(F.col("record_id")))


def _get_payload_columns(rows: DataFrame) -> tuple[str, ...]:
    input_columns = set(rows.columns)
    return tuple(name for name in PAYLOAD_COLUMNS if name in input_columns)


@built_once
def _digest_steps(payload: tuple[str, ...], only_where: str | None) -> ColumnSteps:
    def serialise_field(name: str) -> Column:
        # Casting to string keeps distinct numbers distinct, including 0.0 and -0.0.
        return F.coalesce(
            (
                F.col(name).cast("string")
                if name in _TYPED_COLUMNS
                else composed(F.col(name))
            ),
            F.lit(""),
        )

    payload_json = F.to_json(
        F.array(
            *(serialise_field(name) for name in payload if name not in _DERIVED_COLUMNS)
        )
    )
    digest_input = (
        F.when(F.col(only_where), payload_json) if only_where else payload_json
    )
    return [
        {"payload_digest": digest_input},
        {"payload_digest": F.unhex(F.sha2("payload_digest", 256))},
    ]


def with_payload_digest(
    canonical: DataFrame, only_where: str | None = None
) -> DataFrame:
    """Add `payload_digest`, a SHA-256 hash for comparing duplicates without shuffling whole rows.

    Strings are NFC-normalised, empty strings equal null, and numbers are compared bit for bit.
    If `only_where` names a column, the digest is null where that column is false.
    """
    return with_steps(
        canonical, _digest_steps(_get_payload_columns(canonical), only_where)
    )


def _has_conflicting_values(name: str) -> Column:
    return F.min(name) != F.max(name)


class DuplicateRecords:
    """Duplicate candidates, found by a single count over key hashes. Includes records whose hashes collide."""

    def __init__(self, rows: DataFrame, scope: Sequence[str] = ()):
        self._key = F.xxhash64(*scope, identity_sha256())
        self._repeated = HashSet(rows, self._key, min_rows=2)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `may_repeat`, true only for duplicate candidates. Shuffles unless their hashes can be broadcast."""
        return self._repeated.mark(rows, self._key, "may_repeat")

    def stage(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        observe: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Flag the rows, apply the row-wise `transform` and stage the result as a scratch table. Reads `rows` once.

        If a bitmap prefilter can rule out most rows, only the remaining candidates are deferred, unparsed, in a
        `_waiting` column that `transform` must preserve. An exact join then flags those candidates.
        `observe` sees every transformed row once, but not its final `may_repeat` value.
        """
        if not self._repeated.is_worth_sifting:
            return write_scratch_table(observe(transform(self.mark(rows))))
        is_candidate = F.col("_is_suspect")
        prefiltered = self._repeated.sift(
            rows.withColumn("_key", self._key), F.col("_key"), "_is_suspect"
        )
        deferred_row = F.when(is_candidate, F.struct(*rows.columns)).alias("_waiting")
        unmarked = observe(
            transform(
                prefiltered.select(
                    *rows.columns, F.lit(False).alias("may_repeat"), deferred_row
                )
            )
        )
        first_pass = write_scratch_table(
            unmarked.withColumn("_is_suspect", F.isnotnull("_waiting"))
        )
        second_pass = write_scratch_table(
            transform(self.mark(first_pass.filter(is_candidate).select("_waiting.*")))
        )
        return (
            first_pass.filter(~is_candidate)
            .select(second_pass.columns)
            .union(second_pass)
        )


def with_identity_check_columns(
    marked: DataFrame, also_parse: Column | bool = False
) -> DataFrame:
    """Add `has_id` and, where `may_repeat` is true, `payload_digest`.

    Unparsed detail columns are parsed only where `may_repeat` or `also_parse` is true.
    """
    rows = marked.withColumns(
        {
            "has_id": is_non_empty(F.col("record_id")),
            "_wanted": F.col("may_repeat") | also_parse,
        }
    )
    canonical = (
        with_parsed_details(rows, "_wanted") if has_unparsed_details(rows) else rows
    )
    return with_payload_digest(canonical.drop("_wanted"), "may_repeat")


def repeated_identities(canonical: DataFrame) -> DataFrame:
    """Return the source files and distinct payload count of each record with more than one raw row."""
    variant_count, (copy_count, source_files) = (
        F.count_distinct("payload_digest"),
        provenance_aggregates(),
    )
    summary = (
        with_payload_digest(find_duplicate_rows(canonical))
        .groupBy(*RECORD_KEY)
        .agg(
            copy_count,
            F.min("source_file").alias("chosen_file"),
            source_files,
            variant_count.alias("payload_variants"),
            (variant_count > 1).alias("is_conflict"),
        )
    )
    return summary.filter(F.col("copy_count") > 1)


def diff_conflicting_records(canonical: DataFrame) -> DataFrame:
    """Return the differing fields of each record with conflicting duplicates, with up to three example values."""
    payload = _get_payload_columns(canonical)
    duplicates = materialise(
        with_payload_digest(
            find_duplicate_rows(canonical).select(*RECORD_KEY, *payload)
        )
    )
    conflicts = (
        duplicates.groupBy(*RECORD_KEY)
        .agg(_has_conflicting_values("payload_digest").alias("differs"))
        .filter("differs")
    )
    string_exprs = {
        name: (
            F.col(name).cast("string")
            if name in _TYPED_COLUMNS
            else composed(empty_as_null(F.col(name)))
        )
        for name in payload
    }
    value_counts = (
        lookup_join(duplicates, conflicts, RECORD_KEY, "semi")
        .withColumns(string_exprs)
        .unpivot(list(RECORD_KEY), list(payload), "field_name", "value")
        .groupBy(*RECORD_KEY, "field_name", "value")
        .count()
    )
    null_count = F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0))
    examples = F.array_distinct(
        F.array(F.min("value"), F.max("value"), F.when(null_count > 0, "<null>"))
    )
    field_summary = value_counts.groupBy(*RECORD_KEY, "field_name").agg(
        F.count("*").alias("value_count"),
        null_count.alias("null_copies"),
        F.array_join(examples, " | ").alias("examples"),
    )
    return field_summary.filter(F.col("value_count") > 1)


def weighted_count_if(condition: Column | str, weight: str) -> Column:
    """Sum `weight` over the rows that meet the condition, returning 0 if there are none."""
    condition = F.col(condition) if isinstance(condition, str) else condition
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def gate_totals(screened: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count, per scope, the violations of each of the `QUALITY_GATES` and the rows before and after deduplication.

    The input must have been through `DuplicateRecords.mark` and `with_identity_check_columns`. Duplicate candidates
    are grouped by record hash, which detects both duplicates and hash collisions. All other rows are reduced to
    counts before the shuffle.
    """
    is_valid = F.isnull("drop_reason")
    has_id = F.col("has_id")
    projected = screened.select(
        *scope,
        has_id,
        F.when(has_id & F.col("may_repeat"), F.unhex(identity_sha256())).alias("hash"),
        F.when(has_id, F.col("payload_digest")).alias("payload_digest"),
        F.when(has_id & F.col("may_repeat") & is_valid, F.xxhash64(*RECORD_KEY)).alias(
            "kept_identity"
        ),
        is_valid.alias("is_kept"),
    )
    variants = projected.groupBy(*projected.columns).agg(F.count("*").alias("rows"))
    hash_groups = variants.groupBy(*scope, "has_id", "hash").agg(
        F.sum("rows").alias("copies"),
        weighted_count_if("is_kept", "rows").alias("kept"),
        _has_conflicting_values("payload_digest").alias("conflicts"),
        _has_conflicting_values("kept_identity").alias("collides"),
    )
    has_hash = F.isnotnull("hash")
    collisions = F.count_if("collides")
    unique_rows = weighted_count_if(has_id & ~has_hash, "kept")
    final_rows = unique_rows + F.count_if(has_hash & (F.col("kept") > 0)) + collisions
    clean_rows = weighted_count_if(F.lit(True), "kept")
    return hash_groups.groupBy(*scope).agg(
        weighted_count_if(~has_id, "copies").alias("blank_record_ids"),
        F.count_if("conflicts").alias("identity_conflicts"),
        (final_rows == 0).cast("long").alias("no_surviving_rows"),
        collisions.alias("record_hash_collisions"),
        weighted_count_if(F.lit(True), "copies").alias("raw_rows"),
        F.count_if(has_hash & (F.col("copies") > 1)).alias("repeated_identities"),
        clean_rows.alias("clean_rows"),
        final_rows.alias("final_rows"),
        (clean_rows - final_rows).alias("duplicates_removed"),
    )


def _prepare_gate_inputs(marked: DataFrame) -> DataFrame:
    rows = with_identity_check_columns(marked).withColumn(
        "record_id", F.when(F.col("may_repeat"), F.col("record_id"))
    )
    gate_columns = (
        "snapshot",
        *RECORD_KEY,
        "has_id",
        "may_repeat",
        "payload_digest",
        "drop_reason",
        "_waiting",
    )
    return select_existing_columns(rows, gate_columns)


def evaluate_release_gates(screened: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Return `violations` and `passed` for each gate and requested snapshot, including snapshots with no rows."""
    snapshot_names = screened.sparkSession.tvf.explode(F.lit(list(snapshots))).toDF(
        "snapshot"
    )
    with checkpoint_scope(screened.sparkSession) as retain:
        gate_inputs = DuplicateRecords(screened, ["snapshot"]).stage(
            screened, _prepare_gate_inputs
        )
        totals = snapshot_names.join(
            retain(gate_totals(gate_inputs, ["snapshot"])), "snapshot", "left"
        )
    gates = (
        totals.fillna({"no_surviving_rows": 1})
        .fillna(0)
        .unpivot("snapshot", list(QUALITY_GATES), "gate", "violations")
    )
    return gates.withColumn("passed", F.col("violations") == 0)


def count_observation_keys(records: DataFrame) -> DataFrame:
    """Return each record's cross-source key and how many records share it. Replicates are counted, never removed."""
    keyed = materialise(
        records.select(*RECORD_KEY, observation_key().alias("observation_key"))
    )
    replicate_counts = (
        keyed.groupBy("observation_key").count().filter(F.col("count") > 1)
    )
    return lookup_join(keyed, replicate_counts, ["observation_key"]).select(
        *RECORD_KEY,
        "observation_key",
        F.coalesce("count", F.lit(1)).alias("replicate_count"),
    )
