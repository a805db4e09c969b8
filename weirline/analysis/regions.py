"""Assign a region to every sampling point, although only the API layout has region columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analysis.stations import to_search_points
from weirline.functions.building import first_match
from weirline.functions.geo import EARTH_RADIUS_M, arc_to_chord, great_circle_distance
from weirline.functions.text import empty_as_null, is_non_empty, stripped
from weirline.scaling.execution import materialise
from weirline.scaling.joins import lookup_join
from weirline.scaling.nearest import expanding_radius_search
from weirline.sources.layouts import API_LAYOUT

GEOGRAPHY_COLUMNS = ("point_region", "point_area", "point_sub_area")

# Nearly every point has a donor within the first radius. The second exceeds the Earth's diameter, so it covers the rest.
_SEARCH_RADII_M = (arc_to_chord(100_000), 2 * EARTH_RADIUS_M + 1)


def get_latest_geography(api_df: DataFrame) -> DataFrame:
    """Return each point's `geography` struct, taking all fields from its latest raw API row with a non-empty region."""
    conformed_df = API_LAYOUT.conform(api_df).withColumns(
        {name: stripped(F.col(name)) for name in ("point_code", *GEOGRAPHY_COLUMNS)}
    )
    geography = F.struct(
        *(empty_as_null(F.col(name)).alias(name) for name in GEOGRAPHY_COLUMNS)
    ).alias("geography")
    latest = F.max(F.struct("downloaded_at", "row_id", geography))["geography"]
    return (
        conformed_df.filter(is_non_empty(F.col("point_region")))
        .groupBy("point_code")
        .agg(latest.alias("geography"))
    )


def backfill_regions(register_df: DataFrame, api_df: DataFrame) -> DataFrame:
    """Return the region, area and sub-area of each point in a station register, backfilling missing values.

    The `basis` column records their source:

    - 'reported': taken from the raw API rows in `api_df`.
    - 'nearest': copied from the nearest reported point in the register (`donor_code`, at `distance_m`), with no
      distance limit. Ties are broken by the lowest code, and backfilled points are never used as donors.
    - 'unknown': not reported, and either the point has no coordinates or no reported point has any.
    """
    reported_df = get_latest_geography(api_df).withColumnRenamed("point_code", "id")
    points_df = materialise(
        to_search_points(register_df, "row_count").join(reported_df, "id", "left")
    )
    located_df = points_df.filter(F.isnotnull("place"))
    donors_df = located_df.filter(F.isnotnull("geography"))
    nearest_df = expanding_radius_search(
        located_df.filter(F.isnull("geography")), donors_df, _SEARCH_RADII_M
    )
    donor_lookup_df = donors_df.select(
        F.col("id").alias("neighbour"), F.struct("place", "geography").alias("donor")
    )
    geography = F.coalesce("geography", "donor.geography")
    basis = first_match(
        [(F.isnotnull("geography"), "reported"), (F.isnotnull("donor"), "nearest")],
        "unknown",
    )
    return points_df.join(
        lookup_join(nearest_df, donor_lookup_df, ["neighbour"]), "id", "left"
    ).select(
        F.col("id").alias("point_code"),
        "row_count",
        basis.alias("basis"),
        *(geography[name].alias(name) for name in GEOGRAPHY_COLUMNS),
        F.col("neighbour").alias("donor_code"),
        F.when(
            F.isnotnull("donor"),
            great_circle_distance(F.col("place"), F.col("donor.place")),
        ).alias("distance_m"),
    )


def with_regions(records_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Left join the output of `backfill_regions`, keeping one row per record. Records without a point get nulls."""
    added_columns = (*GEOGRAPHY_COLUMNS, "basis")
    return lookup_join(
        records_df, regions_df.select("point_code", *added_columns), ["point_code"]
    ).select(*records_df.columns, *added_columns)
