"""Tests comparing the skew-handling utilities with brute-force results on inputs with a hot key."""

import math
import random
import time
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.functions.geo import to_cartesian
from weirline.operators.statistics import describe_results
from weirline.scaling.components import with_connected_component
from weirline.scaling.execution import (
    checkpoint_scope,
    estimate_size_bytes,
    run_in_parallel,
    materialise,
    cleanup_shuffle_files,
    get_shared_dir,
)
from weirline.scaling.groups import apply_by_group_size
from weirline.scaling.joins import lookup_join
from weirline.scaling.nearest import find_nearest_within, snap_to_grid


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_statistics_are_exact(spark, either_route):
    rng = random.Random(1)
    groups = {
        None: [round(rng.gauss(0, 5), 1) for _ in range(900)],
        "offset": [1e6 + rng.random() for _ in range(50)],
        "few": [1.0, 2.0, 4.0, 10.0],
        "constant": [0.1] * 30,
        "single": [3.0],
    }
    values_df = rows.table(
        spark,
        "key string, result_value double",
        ((key, v) for key, vs in groups.items() for v in vs),
    )
    expected = [
        (
            key,
            len(v),
            min(v),
            max(v),
            np.mean(v),
            np.median(v),
            np.std(v, ddof=1) if len(v) > 1 else None,
        )
        + tuple(np.quantile(v, [0.1, 0.25, 0.75, 0.9]))
        for key, v in groups.items()
    ]
    assert_rows_equal(describe_results(values_df, ["key"]), expected)


def test_running_aggregates_carry_across_slices(spark, either_route):
    rng = random.Random(2)
    groups = {
        key: [rng.randint(-9, 99) for _ in range(size)]
        for key, size in (("hot", 300), (None, 40), ("tiny", 3))
    }
    input_rows = [
        (key, -position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]

    def with_running_aggregates(df, ops):
        return ops.with_running(
            df,
            [F.desc("place")],
            sum=(F.sum, F.col("value")),
            min=(F.min, F.col("value")),
        )

    expected = [
        (key, -position, *stats)
        for key, values in groups.items()
        for position, stats in enumerate(
            zip(values, accumulate(values), accumulate(values, min))
        )
    ]
    assert_rows_equal(
        apply_by_group_size(
            rows.table(spark, "key string, place int, value int", input_rows),
            ["key"],
            with_running_aggregates,
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(
    spark, as_if_large, how
):
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 7)) AS key", "id"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    hot_key_df = spark.range(3000, numPartitions=16).selectExpr("0L AS key")
    joined_df = lookup_join(hot_key_df, spark.range(10).toDF("key"), ["key"], "inner")
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 400)]
        + [(500, 500), (1, 0)]
    )
    nodes_df = rows.table(
        spark, "node int", ((n,) for n in [*range(201), *range(300, 400), 500, 600])
    )
    nodes_by_component = defaultdict(set)
    for row in with_connected_component(
        nodes_df, "node", rows.table(spark, "a int, b int", edges).repartition(4)
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(201)),
        set(range(300, 400)),
        {500},
        {600},
    ]


def test_nearest_neighbour_breaks_ties_by_lowest_id(spark):
    def make_points(id_, latitude, longitude):
        position = snap_to_grid(to_cartesian(latitude, longitude)).alias("place")
        return spark.range(20).select(id_.alias("id"), position)

    n = F.col("id")
    targets_df = make_points(n + 100, 50 + n, F.lit(-3.001)).union(
        make_points(n + 200, 50 + n, F.lit(-2.999))
    )
    nearest_df = find_nearest_within(
        make_points(n, 50 + n, F.lit(-3.0)), targets_df, 500.0
    )
    assert_rows_equal(
        nearest_df.drop("distance"),
        [(query_id, query_id + 100) for query_id in range(20)],
    )


def test_nearest_neighbours_in_and_around_dense_clusters(spark):
    rng = random.Random(3)

    def make_cluster(size, centre, stddev):
        return [
            (round(rng.gauss(centre, stddev), 3), round(rng.gauss(0, stddev), 3), 5.0)
            for _ in range(size)
        ]

    positions = dict(
        enumerate(
            make_cluster(300, 0, 3)
            + make_cluster(200, 80, 20)
            + make_cluster(60, 0, 900)
            + [(1.0, 1.0, 5.0)] * 50
        )
    )
    points_df = rows.table(
        spark,
        "id int, x double, y double, z double",
        ((n, *position) for n, position in positions.items()),
    )
    points_df = points_df.select(
        "id", snap_to_grid(F.struct("x", "y", "z")).alias("place")
    )
    nearest_by_id = {
        query_id: min(
            (math.dist(query_pos, target_pos), target_id)
            for target_id, target_pos in positions.items()
            if target_id != query_id
        )
        for query_id, query_pos in positions.items()
    }
    expected = [
        (query_id, *nearest)
        for query_id, nearest in nearest_by_id.items()
        if nearest[0] <= 100
    ]
    assert_rows_equal(
        find_nearest_within(points_df, points_df, 100.0), expected, slack=1e-6
    )


def test_size_estimates_do_not_compound_over_checkpoints(spark):
    numbers_df = spark.range(5)
    for _ in range(7):
        numbers_df = materialise(numbers_df.join(numbers_df, "id"))
    assert estimate_size_bytes(numbers_df) < 1 << 63 and numbers_df.count() == 5


def test_checkpoint_scope_deletes_all_but_retained_checkpoint(spark):
    def get_checkpoint_path(df) -> Path:
        return Path(
            df._jdf.logicalPlan().rdd().getCheckpointFile().get().removeprefix("file:")
        )

    with checkpoint_scope(spark) as retain:
        (intermediate_df,) = run_in_parallel(spark, lambda: materialise(spark.range(5)))
        result_df = retain(intermediate_df.filter("id > 1"))
    assert not get_checkpoint_path(intermediate_df).exists() and result_df.count() == 3


def test_shuffle_files_can_be_cleaned_up_after_checkpoint(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    checkpointed_df = materialise(spark.range(100).repartition(3, "id"))
    for _ in range(30):
        cleanup_shuffle_files(spark)
        time.sleep(0.3)
        if list_shuffle_files() <= initial_files:
            break
    assert list_shuffle_files() <= initial_files and checkpointed_df.count() == 100
