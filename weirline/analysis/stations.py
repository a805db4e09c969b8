"""The station register and spatial analyses of sampling points."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import (
    MEASURE_KEY,
    RIVER,
    is_detection,
    is_parameter,
    sample_day,
)
from weirline.functions.building import all_not_null
from weirline.functions.geo import arc_to_chord, great_circle_distance, to_cartesian
from weirline.functions.text import composed
from weirline.operators.records import RECORD_KEY
from weirline.scaling.components import with_connected_component
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.groups import GroupOps, apply_by_group_size
from weirline.scaling.joins import lookup_join
from weirline.scaling.nearest import get_grid_cell, find_nearest_within, snap_to_grid

EFFLUENT = "FINAL SEWAGE EFFLUENT"

_POSITION_COLUMNS = ("latitude", "longitude")


def _latest_matching(condition: Column, *columns: str) -> Column:
    """Build an aggregate that returns the timestamp, ID and `columns` of the latest record matching `condition`."""
    return F.max(F.when(condition, F.struct("sampled_at", "record_id", *columns)))


def _station_aggregates() -> list[Column]:
    """Build the aggregates for a point's latest position and most frequently sampled material."""
    position = _latest_matching(all_not_null(*_POSITION_COLUMNS), *_POSITION_COLUMNS)
    main_material = F.mode("material", deterministic=True).alias("main_material")
    return [*(position[name].alias(name) for name in _POSITION_COLUMNS), main_material]


def to_search_points(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert points to the nearest-neighbour search schema. `place` is null if either coordinate is missing."""
    position = F.when(
        all_not_null(*_POSITION_COLUMNS),
        snap_to_grid(to_cartesian(F.col("latitude"), F.col("longitude"))),
    )
    return points.select(
        F.col("point_code").alias("id"), position.alias("place"), *extra_columns
    )


def build_station_register(records_df: DataFrame) -> DataFrame:
    """Return one row per sampling point, with its latest label and position, main material, time range and counts."""
    return (
        records_df.filter(F.isnotnull("point_code"))
        .groupBy("point_code")
        .agg(
            _latest_matching(F.isnotnull("point_label"), "point_label")[
                "point_label"
            ].alias("point_label"),
            *_station_aggregates(),
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            F.count("*").alias("row_count"),
            # A second count_distinct would triple the rows. collect_set is safe because the requested years bound its size.
            F.size(F.collect_set(sample_day())).cast("long").alias("day_count"),
            F.count_distinct("test_name").alias("test_count"),
        )
    )


def compare_source_positions(
    records_df: DataFrame, tolerance_m: float = 100.0
) -> DataFrame:
    """Compare the latest legacy and API position and label of each point that has coordinates in both sources."""
    located_df = filter_without_pushdown(
        records_df, all_not_null("point_code", *_POSITION_COLUMNS)
    )
    sources = ("legacy", "api")
    latest_df = located_df.groupBy("point_code").agg(
        *(
            _latest_matching(
                F.col("source_format") == source, "point_label", *_POSITION_COLUMNS
            ).alias(source)
            for source in sources
        )
    )
    legacy, api = map(F.col, sources)
    distance = great_circle_distance(
        *(to_cartesian(side["latitude"], side["longitude"]) for side in (legacy, api))
    )
    same_label = composed(legacy["point_label"]) == composed(api["point_label"])
    return latest_df.filter(all_not_null(*sources)).select(
        "point_code",
        legacy["sampled_at"].alias("legacy_at"),
        api["sampled_at"].alias("api_at"),
        distance.alias("distance_m"),
        (distance > tolerance_m).alias("has_moved"),
        F.coalesce(same_label, F.lit(False)).alias("same_label"),
    )


def cluster_colocated_stations(
    register_df: DataFrame, max_distance_m: float = 100.0
) -> DataFrame:
    """Group points by single-linkage clustering with a distance threshold of `max_distance_m`.

    Points are bucketed into cubic grid cells whose diagonal equals the threshold, so points in the same cell
    need no comparison. Any one pair of points within the threshold is enough to connect neighbouring cells.
    """
    radius = arc_to_chord(max_distance_m)
    cell = get_grid_cell(F.col("place"), radius / math.sqrt(3))
    fallback_cell_key = F.concat(F.lit("unplaced "), "id")
    cell_key = F.when(F.isnull("place"), fallback_cell_key).otherwise(
        F.concat_ws(" ", *(cell[axis] for axis in "xyz"))
    )
    points_df = materialise(
        to_search_points(register_df, "row_count").withColumn("cube", cell_key)
    )

    positions_df = (
        points_df.filter(F.isnotnull("place"))
        .groupBy("cube", "place")
        .agg(F.min("id").alias("code"))
    )
    positions_df = positions_df.select(
        F.struct("code", "cube").alias("id"), "place", "cube"
    )
    is_ordered_pair = F.col("id.cube") < F.col("cube")
    neighbours_df = find_nearest_within(
        positions_df.drop("cube"),
        positions_df,
        radius,
        per=["cube"],
        wanted=is_ordered_pair,
        nearest=False,
    )
    edges_df = neighbours_df.select(
        F.col("id.cube").alias("a"), F.col("cube").alias("b")
    )
    clustered_df = materialise(with_connected_component(points_df, "cube", edges_df))
    cluster_stats_df = clustered_df.groupBy("component").agg(
        F.min("id").alias("group_code"),
        F.count("*").alias("group_size"),
        F.sum("row_count").alias("group_rows"),
    )
    return lookup_join(clustered_df, cluster_stats_df, ["component"]).select(
        F.col("id").alias("point_code"), *cluster_stats_df.columns[1:]
    )


def _find_nearest_river_points(
    records_df: DataFrame, max_distance_m: float
) -> DataFrame:
    """For each point with effluent results, find the nearest other point whose main material is river water."""
    points_df = records_df.groupBy("point_code").agg(
        *_station_aggregates(), F.bool_or("is_effluent").alias("is_outfall")
    )
    located_df = materialise(
        to_search_points(points_df, "main_material", "is_outfall")
    ).filter(F.isnotnull("place"))
    rivers_df = located_df.filter(F.col("main_material") == RIVER)
    nearest_df = find_nearest_within(
        located_df.filter("is_outfall"), rivers_df, arc_to_chord(max_distance_m)
    )
    return nearest_df.select(
        F.col("id").alias("point_code"), F.col("neighbour").alias("river_point")
    )


def _with_next_reading(events: DataFrame, points: GroupOps) -> DataFrame:
    """As-of join effluent results to the next reading in one reverse-chronological scan. Equal timestamps match."""
    sort_order = [F.desc("sampled_at"), "is_effluent", "record_id"]
    return points.with_running(
        events, sort_order, next_reading=(F.min, F.col("reading"))
    ).filter("is_effluent")


def pair_outfall_river_results(
    records_df: DataFrame, max_distance_m: float = 2000.0, max_lag_days: int = 30
) -> DataFrame:
    """Pair each sewage effluent ammonia result with the next ammonia result at the nearest river point."""
    projected_df = materialise(
        records_df.filter(F.isnotnull("point_code")).select(
            *RECORD_KEY,
            "point_code",
            "material",
            "sampled_at",
            *_POSITION_COLUMNS,
            F.when(is_parameter("ammonia"), F.col("result_value")).alias("ammonia"),
            (is_parameter("ammonia") & (F.col("material") == EFFLUENT)).alias(
                "is_effluent"
            ),
        )
    )
    effluent_df = projected_df.filter("is_effluent").drop(
        "material", *_POSITION_COLUMNS
    )
    paired_df = lookup_join(
        effluent_df,
        _find_nearest_river_points(projected_df, max_distance_m),
        ["point_code"],
    )
    readings_df = projected_df.filter(F.isnotnull("ammonia")).select(
        F.col("point_code").alias("scanned_point"),
        "sampled_at",
        "record_id",
        F.struct("sampled_at", "record_id", "ammonia").alias("reading"),
        F.lit(False).alias("is_effluent"),
    )
    # Results without a river point fall back to their own point code to avoid skew on a null key.
    keyed_effluent_df = paired_df.withColumn(
        "scanned_point", F.coalesce("river_point", "point_code")
    )
    events_df = keyed_effluent_df.unionByName(readings_df, allowMissingColumns=True)

    deadline = F.col("sampled_at") + F.make_dt_interval(F.lit(max_lag_days))
    matched_reading = F.when(
        F.isnotnull("river_point") & (F.col("next_reading.sampled_at") <= deadline),
        F.col("next_reading"),
    )
    return apply_by_group_size(events_df, ["scanned_point"], _with_next_reading).select(
        *RECORD_KEY,
        "point_code",
        "sampled_at",
        F.col("ammonia").alias("effluent_value"),
        "river_point",
        matched_reading["sampled_at"].alias("river_at"),
        matched_reading["ammonia"].alias("river_value"),
    )


def compute_grid_detection_rates(
    records_df: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Compute each measure's detection rate (see `is_detection`) per latitude/longitude grid cell."""
    is_detected = is_detection()
    cell_y, cell_x = (
        F.floor(F.col(name) * cells_per_degree).cast("int")
        for name in _POSITION_COLUMNS
    )
    located_df = filter_without_pushdown(records_df, all_not_null(*_POSITION_COLUMNS))
    return located_df.groupBy(
        cell_y.alias("cell_y"), cell_x.alias("cell_x"), *MEASURE_KEY
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_detected).alias("detect_rows"),
        (F.count_if(is_detected) / F.count("*")).alias("detect_rate"),
        F.max(F.when(is_detected, F.col("result_value"))).alias("max_detected"),
        F.max(F.when(is_detected, F.col("sampled_at"))).alias("last_detected_at"),
    )
