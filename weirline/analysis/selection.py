"""Grouping keys and filter predicates shared by the analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.parsing import UPPER_BOUND_QUALIFIERS

MEASURE_KEY = ("test_name", "unit")
SERIES_KEY = ("point_code", *MEASURE_KEY)

RIVER = "RIVER / RUNNING SURFACE WATER"

# The main sensing parameters: short name -> (test name, lower-case unit).
PARAMETERS = {
    "ph": ("pH", "phunits"),
    "temperature": ("Temperature of Water", "cel"),
    "conductivity": ("Conductivity at 25 C", "us/cm"),
    "oxygen": ("Oxygen, Dissolved as O2", "mg/l"),
    "ammonia": ("Ammoniacal Nitrogen as N", "mg/l"),
    "nitrate": ("Nitrate as N", "mg/l"),
    "chloride": ("Chloride", "mg/l"),
    "calcium": ("Calcium", "mg/l"),
}


def is_parameter(name: str) -> Column:
    """Return whether a record measures the named entry of `PARAMETERS` in its expected unit."""
    test_name, unit = PARAMETERS[name]
    return (F.col("test_name") == test_name) & (F.lower("unit") == unit)


def is_plausible() -> Column:
    """Return whether a record's plausibility flag is false."""
    return ~F.col("plausibility_flag")


def is_detection() -> Column:
    """Return whether a result is positive and not reported as below the detection limit."""
    return (F.col("result_value") > 0) & ~F.coalesce(
        F.col("qualifier").isin(*UPPER_BOUND_QUALIFIERS), F.lit(False)
    )


def is_positive_uncensored() -> Column:
    """Return whether a result is positive and uncensored (has no qualifier)."""
    return F.isnull("qualifier") & (F.col("result_value") > 0)


def sample_day() -> Column:
    """Return `sampled_at` as a date."""
    return F.col("sampled_at").cast("date")
