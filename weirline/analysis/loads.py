"""Pollutant loads per sampling point, computed from paired concentration and flow measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analysis.selection import is_positive_uncensored, is_plausible
from weirline.functions.building import all_not_null, first_match
from weirline.functions.parsing import UPPER_BOUND_QUALIFIERS
from weirline.scaling.execution import filter_without_pushdown, materialise
from weirline.scaling.joins import lookup_join

# Conversion factors to litres per second, keyed by lower-case flow unit.
FLOW_UNIT_FACTORS = {"l/s": 1.0, "m3/s": 1000.0}

# Converts milligrams per second to kilograms per day.
_KG_PER_DAY_FACTOR = 0.0864


def _compute_sample_means(records: DataFrame) -> DataFrame:
    """Compute the mean concentration per sample and test. Flow tests are averaged together under a null `test_name`."""
    value = F.col("result_value")
    unit = F.lower("unit")
    flow = F.when(
        is_positive_uncensored(),
        first_match(
            (unit == name, value * factor) for name, factor in FLOW_UNIT_FACTORS.items()
        ),
    )
    is_concentration = (unit == "mg/l") & (value >= 0)
    is_valid = is_plausible() & all_not_null("point_code", "sample_id", "test_name")
    readings_df = filter_without_pushdown(
        records, is_valid & (is_concentration | flow.isNotNull())
    ).select(
        F.struct("point_code", "sample_id", "sampled_at", "material").alias("sample"),
        "source_year",
        F.when(is_concentration, F.col("test_name")).alias("test_name"),
        F.coalesce(flow, value).alias("value"),
        F.when(F.col("qualifier").isin(*UPPER_BOUND_QUALIFIERS), 0.0)
        .otherwise(value)
        .alias("lower"),
    )
    return readings_df.groupBy("sample", "source_year", "test_name").agg(
        F.avg("value").alias("value"), F.avg("lower").alias("lower")
    )


def pollutant_loads(records: DataFrame) -> DataFrame:
    """Compute mean flow (l/s), flow-weighted concentration (mg/l) and mean load (kg/day) per point, test and year.

    Only samples with both a flow and a concentration are included, and replicates are averaged so each sample counts
    once. Flows must be positive and uncensored. Non-detects are set to their detection limit in `mean_load` and to zero
    in `mean_load_lower`, so the true load lies between the two.
    """
    means_df = materialise(_compute_sample_means(records))
    flows_df = means_df.filter(F.isnull("test_name")).select(
        "sample", F.col("value").alias("flow")
    )
    paired_df = lookup_join(
        means_df.filter(F.isnotnull("test_name")), flows_df, ["sample"], "inner"
    )
    flux, lower_flux = (F.col("flow") * F.col(name) for name in ("value", "lower"))
    return paired_df.groupBy("sample.point_code", "test_name", "source_year").agg(
        F.count("*").alias("sample_count"),
        F.avg("flow").alias("mean_flow"),
        (F.sum(flux) / F.sum("flow")).alias("weighted_concentration"),
        (F.avg(flux) * _KG_PER_DAY_FACTOR).alias("mean_load"),
        (F.avg(lower_flux) * _KG_PER_DAY_FACTOR).alias("mean_load_lower"),
    )
