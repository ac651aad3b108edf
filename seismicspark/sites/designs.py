"""Site design parameters (soil class and design life), and soil amplification of ground shaking."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Typical shear-wave velocity of each soil class in m/s, from hard rock to soft soil.
SOIL_VELOCITIES = {"A": 1620, "B": 1050, "C": 540, "D": 290, "E": 150}
DEFAULT_SOIL_CLASS = "C"
DEFAULT_DESIGN_LIFE_YEARS = 50

# Ground velocity scales with this power of the soil's shear-wave slowness (Borcherdt, 1994), and intensity rises by
# this much per tenfold increase in ground velocity (Wald et al., 1999).
_AMPLIFICATION_EXPONENT = 0.65
_INTENSITY_PER_DECADE = 3.47


def soil_intensity_increment(soil_class: str) -> float:
    """Return the intensity change relative to the default soil: from about -1.1 on hard rock to 1.3 on soft soil."""
    relative_slowness = (
        SOIL_VELOCITIES[DEFAULT_SOIL_CLASS] / SOIL_VELOCITIES[soil_class]
    )
    return (
        _INTENSITY_PER_DECADE * _AMPLIFICATION_EXPONENT * math.log10(relative_slowness)
    )


def with_designs(sites: DataFrame, designs: DataFrame | None) -> DataFrame:
    """Add non-null `soil_class` and `design_life_years` from `designs`, which must have at most one row per `site_id`.

    Soil classes are uppercased and stripped of whitespace. A missing or unknown soil class, or a missing or
    non-positive design life, falls back to its default.
    """
    if designs is None:
        return sites.withColumns(
            {
                "soil_class": F.lit(DEFAULT_SOIL_CLASS),
                "design_life_years": F.lit(DEFAULT_DESIGN_LIFE_YEARS),
            }
        )
    soil_class = F.upper(F.regexp_replace("soil_class", r"\s", ""))
    design_life = F.col("design_life_years")
    return sites.join(designs, "site_id", "left").withColumns(
        {
            "soil_class": F.when(
                soil_class.isin(*SOIL_VELOCITIES), soil_class
            ).otherwise(DEFAULT_SOIL_CLASS),
            "design_life_years": F.when(design_life > 0, design_life).otherwise(
                DEFAULT_DESIGN_LIFE_YEARS
            ),
        }
    )
