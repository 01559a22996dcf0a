"""Menu options: the values each selection menu offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facet_values(df: DataFrame, column: str, facet: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column as ``(facet, value)`` rows."""
    return (
        df.where(F.col(column).isNotNull())
        .select(F.lit(facet or column).alias("facet"), F.col(column).alias("value"))
        .distinct()
    )


def option_menus(inventory: DataFrame, regency: str | None = None, district: str | None = None) -> DataFrame:
    """Values of the regency, district, village and pavement menus.

    Districts are narrowed by the regency choice and villages by the district
    choice only (a village menu under a district name shared by two regencies
    lists both); pavements are never narrowed.  Matching is exact.  Each facet
    is a distinct aggregate combined map-side over the one or two columns it
    needs (column pruning keeps each scan that narrow); the four are one
    union.  This measured faster than exploding four pairs per row in a
    single scan.
    """
    districts = inventory if regency is None else inventory.where(F.col("regency") == F.lit(regency))
    villages = inventory if district is None else inventory.where(F.col("district") == F.lit(district))
    return (
        facet_values(inventory, "regency")
        .unionByName(facet_values(districts, "district"))
        .unionByName(facet_values(villages, "village"))
        .unionByName(facet_values(inventory, "pavement"))
    )
