"""Range checks that flag results outside fixed limits. Flags are never null, and no rows are dropped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.building import first_match
from weirline.functions.parsing import LOWER_BOUND_QUALIFIERS, UPPER_BOUND_QUALIFIERS

# Physical limits: test name -> (lower-case unit, minimum, maximum). Bounds are inclusive.
PLAUSIBLE_RANGES = {
    "Temperature of Water": ("cel", -5.0, 50.0),
    "pH": ("phunits", 1.0, 14.0),
    "Conductivity at 20 C": ("us/cm", 0.0, None),
    "Conductivity at 25 C": ("us/cm", 0.0, None),
    "Conductivity : In Situ": ("us/cm", 0.0, None),
    "Conductivity: In Situ": ("us/cm", 0.0, None),
}

# The v1 ranges: test name -> (minimum, maximum), regardless of unit.
V1_RANGES = {
    "Temperature of Water": (-5, 45),
    "pH": (1, 14),
    "Conductivity at 20 C": (0, 80_000),
    "Conductivity at 25 C": (0, 80_000),
    "Salinity : In Situ": (0, 50),
    "Solids, Suspended at 105 C": (0, 50_000),
    "Oxygen, Dissolved, % Saturation": (0, 250),
    "Oxygen, Dissolved as O2": (0, 25),
    "Ammoniacal Nitrogen as N": (0, 1_000),
    "Turbidity": (0, 10_000),
}


def is_implausible(
    test_name: Column, unit: Column, value: Column, qualifier: Column
) -> Column:
    """Return true only if every value consistent with the qualified result is out of range.

    A pH of '<1' is flagged, but '<=1' and '<20' are not, since both allow a valid pH.
    """
    rules = [
        ((test_name == name) & (F.lower(unit) == rule[0]), rule)
        for name, rule in PLAUSIBLE_RANGES.items()
    ]
    minimum = first_match((condition, low) for condition, (_, low, _) in rules)
    maximum = first_match(
        (condition, high) for condition, (_, _, high) in rules if high is not None
    )
    operator = F.coalesce(qualifier, F.lit(""))
    return first_match(
        [
            (value < minimum, operator.isin("", "=", *UPPER_BOUND_QUALIFIERS)),
            (value > maximum, operator.isin("", "=", *LOWER_BOUND_QUALIFIERS)),
            ((operator == "<") & (value == minimum), True),
            ((operator == ">") & (value == maximum), True),
        ],
        False,
    )


def is_v1_outlier(test_name: Column, value: Column) -> Column:
    """Return true if the value is strictly outside the v1 range for its test."""
    out_of_range = first_match(
        (test_name == name, ~value.between(low, high))
        for name, (low, high) in V1_RANGES.items()
    )
    return F.coalesce(out_of_range, F.lit(False))
