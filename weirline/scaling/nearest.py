"""Exact nearest-neighbour search on an adaptive grid that subdivides only dense cells.

Each query is compared with at most `MAX_CELL_POINTS` + 1 targets per cell. If the cell holds more, that sample tightens
the distance bound and the search continues in its subcells. This avoids an all-pairs comparison in dense clusters.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.building import total
from weirline.functions.geo import chord_distance
from weirline.scaling.execution import materialise
from weirline.scaling.groups import top_n_per_key
from weirline.scaling.joins import LookupTable, lookup_join

MAX_CELL_POINTS = 32
_SUBDIVISIONS = 4
_AXES = "xyz"

# Distances are rounded to the micrometre so that equidistant targets tie. Coordinates use a 100x finer resolution.
_MICROMETRE = 1e-6


def _round_to_step(length: Column, step: float) -> Column:
    return F.floor(length / step + 0.5) * step


def snap_to_grid(point: Column) -> Column:
    """Snap a Cartesian point to a very fine grid, which bounds the depth of cell subdivision."""
    return F.struct(
        *(_round_to_step(point[axis], _MICROMETRE / 100).alias(axis) for axis in _AXES)
    )


def get_grid_cell(point: Column, cell_size: float) -> Column:
    """Return the index of the cubic grid cell that contains a Cartesian point."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in _AXES))


def _distance_to_cell(point: Column, cell: Column, cell_size: float) -> Column:
    """Return the minimum distance from a point to a grid cell."""
    axis_distances = (
        F.abs(point[axis] - (cell[axis] + 0.5) * cell_size) - cell_size / 2
        for axis in _AXES
    )
    return F.sqrt(
        total(F.greatest(distance, F.lit(0.0)) ** 2 for distance in axis_distances)
    )


def _find_candidate_cells(
    queries: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    probes = queries
    for axis in _AXES:
        low, high = (
            F.floor((F.col("place")[axis] + offset) / cell_size)
            for offset in (-radius, radius)
        )
        probes = probes.withColumn(axis, F.explode(F.sequence(low, high)))
    return probes.select(
        "id", "place", F.struct(*_AXES).alias("parent"), F.lit(radius).alias("bound")
    )


def _sample_cell_points(points: DataFrame, per: Sequence[str]) -> LookupTable:
    keys = [*per, "parent", "cell"]
    sample = top_n_per_key(
        points, keys, [F.xxhash64("id"), "id"], MAX_CELL_POINTS + 1, "_rank"
    )
    cells = sample.groupBy(*keys).agg(
        F.collect_list(F.struct("id", "place")).alias("targets")
    )
    return LookupTable(cells.withColumn("crowded", F.size("targets") > MAX_CELL_POINTS))


def _nearest_target() -> Column:
    def with_distance(target: Column) -> Column:
        distance = _round_to_step(
            chord_distance(target["place"], F.col("place")), _MICROMETRE
        )
        return F.struct(distance.alias("distance"), target["id"].alias("neighbour"))

    return F.array_min(
        F.transform(
            F.filter("targets", lambda target: target["id"] != F.col("id")),
            with_distance,
        )
    )


def find_nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    per: Sequence[str] = (),
    wanted: Column | str = "true",
    nearest: bool = True,
) -> DataFrame:
    """Return the `neighbour` and `distance` of each query's nearest target within `radius`, excluding self-matches.

    Both inputs need a unique `id` and a `place` produced by `snap_to_grid`. Ties are broken by lowest id, and queries
    without a neighbour are dropped. With `per`, one neighbour is returned for each value of those target columns.
    Only a few such values may occur near any point; `wanted` can filter them by the query's `id`.
    If `nearest` is false, any target within the radius may be returned.
    """
    cell_size, point = 4 * radius, F.col("place")
    # Only the two lowest ids among co-located targets can match. Keep both, as one may be the query itself.
    candidates = top_n_per_key(targets, [*per, "place"], ["id"], 2, "_rank").select(
        *per, "id", "place"
    )
    candidates = candidates.withColumns(
        {
            "parent": get_grid_cell(point, cell_size),
            "cell": get_grid_cell(point, cell_size),
        }
    )
    frontier = _find_candidate_cells(queries, radius, cell_size)
    join_keys = ["parent"]
    matches = []
    while True:
        cells = _sample_cell_points(candidates, per)
        within_bound = (
            _distance_to_cell(point, F.col("cell"), cell_size)
            <= F.col("bound") + _MICROMETRE
        )
        probes = (
            cells.join_to(frontier, join_keys, "inner")
            .filter(wanted)
            .filter(within_bound)
        )
        probes = probes.select(
            "id",
            *per,
            "place",
            "cell",
            "bound",
            "crowded",
            _nearest_target().alias("best")
        )
        is_last_level = cells.rows.filter("crowded").isEmpty()
        probes = probes if is_last_level else materialise(probes)
        matches.append(probes.select("id", *per, "best"))
        if is_last_level:
            break

        min_distance = F.min("best.distance").over(Window.partitionBy("id", *per))
        to_refine = probes.withColumn("bound", F.least("bound", min_distance)).filter(
            F.col("crowded") & within_bound
        )
        if not nearest:
            to_refine = to_refine.filter(F.col("bound") == radius)
        frontier = materialise(
            to_refine.select(
                "id", *per, "place", F.col("cell").alias("parent"), "bound"
            )
        )
        if frontier.isEmpty():
            break
        join_keys = [*per, "parent"]
        cell_size = cell_size / _SUBDIVISIONS
        candidates = candidates.withColumns(
            {"parent": F.col("cell"), "cell": get_grid_cell(point, cell_size)}
        )
        candidates = materialise(
            lookup_join(
                candidates, frontier.select(*join_keys).distinct(), join_keys, "semi"
            )
        )

    best_matches = (
        reduce(DataFrame.union, matches)
        .groupBy("id", *per)
        .agg(F.min("best").alias("best"))
    )
    return best_matches.select("id", *per, "best.*").filter(F.col("distance") <= radius)


def expanding_radius_search(
    queries: DataFrame, targets: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Run `find_nearest_within` over increasing `radii`, retrying only the queries that are still unmatched.

    A small radius starts with small cells, which saves most queries several rounds of subdivision.
    """
    matches = materialise(find_nearest_within(queries, targets, radii[0]))
    for radius in radii[1:]:
        queries = materialise(queries.join(matches, "id", "anti"))
        if queries.isEmpty():
            break
        matches = matches.union(
            materialise(find_nearest_within(queries, targets, radius))
        )
    return matches
