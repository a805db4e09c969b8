"""Tests for duplicate record ID detection when duplicates fit in a broadcast, need a bitmap filter, or saturate it."""

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.comparing import assert_rows_equal
from tests.plans import collect_shuffle_stats
from weirline.config import Settings
from weirline.operators import audit
from weirline.operators.identity import gate_totals, evaluate_release_gates
from weirline.plans.snapshot import Snapshot
from weirline.scaling.execution import materialise
from weirline.scaling.joins import HashSet

UNIQUE, PAIRS, HOT = 6000, 2000, 5000
ALL = UNIQUE + 2 * PAIRS + HOT
REPEATED = 2 * PAIRS + HOT
SOIL = (UNIQUE + 2 * PAIRS) // 10
FINAL_ROW_COUNT = (UNIQUE + PAIRS) * 9 // 10 + 1

# Broadcast size limits that fit, respectively, all duplicate IDs, only a bitmap of them, and only 64 bits.
LIMITS = {"exact": 1 << 20, "sifted": 1 << 13, "saturated": 16}


@pytest.fixture(params=LIMITS)
def route(request, spark):
    spark.conf.set("spark.weirline.maxBroadcastBytes", str(LIMITS[request.param]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.weirline.maxBroadcastBytes")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def snapshot(spark) -> Snapshot:
    """Build a snapshot with unique IDs, duplicate pairs (one conflicting) and a hot key with a third of all rows.

    Every tenth record is a soil sample.
    """
    n = F.col("n")
    record_number = (
        F.when(n < UNIQUE, n).when(n < ALL - HOT, UNIQUE + n % PAIRS).otherwise(ALL + 1)
    )
    overrides = {
        "row_id": n.cast("long"),
        "record_id": F.concat(F.lit("id-"), record_number),
        "material": F.when(record_number % 10 == 0, "SOIL").otherwise(
            F.col("material")
        ),
        "raw_result": F.when(n == UNIQUE, "8").otherwise(F.col("raw_result")),
    }
    numbered_df = rows.legacy(spark, {}).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(ALL - 1)))
    )
    legacy_df = materialise(
        numbered_df.repartition(4, "n").withColumns(overrides).drop("n")
    )
    return Snapshot(legacy_df, rows.api(spark), settings=Settings(min_test_count=0))


def test_hash_set_membership_is_exact_for_every_strategy(spark, route):
    numbers_df = spark.range(20_000)
    key = F.xxhash64("id")
    hash_set = HashSet(numbers_df.filter("id % 10 = 0"), key)
    assert (hash_set.fits_broadcast, hash_set.is_worth_sifting) == (
        route == "exact",
        route == "sifted",
    )
    assert (
        hash_set.mark(numbers_df, key, "found")
        .filter("found != (id % 10 = 0)")
        .isEmpty()
    )
    assert_rows_equal(
        hash_set.filter(numbers_df, key), [(number,) for number in range(0, 20_000, 10)]
    )

    prefilter_df = hash_set.sift(numbers_df, key, "found")
    assert (
        collect_shuffle_stats(prefilter_df) == []
        and prefilter_df.filter("id % 10 = 0 AND NOT found").isEmpty()
    )
    assert (
        prefilter_df.filter("id % 10 != 0 AND found").count()
        <= {"exact": 0, "sifted": 180, "saturated": 18_000}[route]
    )


def test_release_gates_hash_and_shuffle_only_duplicate_records(
    snapshot, route, monkeypatch
):
    metrics = {}

    def spy_gate_totals(evidence_df, scope):
        metrics["digested"] = evidence_df.filter(F.isnotnull("payload_digest")).count()
        metrics["moved"] = max(
            count for _, count in collect_shuffle_stats(gate_totals(evidence_df, scope))
        )
        return gate_totals(evidence_df, scope)

    monkeypatch.setattr("weirline.operators.identity.gate_totals", spy_gate_totals)
    gates_df = evaluate_release_gates(
        snapshot.screened_outline.withColumn("snapshot", F.lit("only")), ["only"]
    )
    assert_rows_equal(
        gates_df.filter("NOT passed"), [("only", "identity_conflicts", 1, False)]
    )
    assert metrics["digested"] == REPEATED and metrics["moved"] < 2 * PAIRS + 50


def test_audits_count_unique_ids_before_shuffle(snapshot, route):
    drop_audit_df = audit.drop_audit(snapshot.screened)
    summary_df = audit.dedup_summary(snapshot.screened)
    for columns, shuffled_rows in collect_shuffle_stats(
        drop_audit_df
    ) + collect_shuffle_stats(summary_df):
        assert "record_id" not in columns and (
            route == "saturated" or shuffled_rows < 2 * PAIRS + UNIQUE / 50
        )
    assert_rows_equal(
        drop_audit_df.filter("row_count > 0"),
        [
            ("non_water_types", SOIL),
            ("duplicates_removed", ALL - SOIL - FINAL_ROW_COUNT),
        ],
    )
    assert_rows_equal(
        summary_df,
        [(PAIRS + 1, ALL - SOIL, FINAL_ROW_COUNT, ALL - SOIL - FINAL_ROW_COUNT)],
    )
