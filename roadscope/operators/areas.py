"""Province-wide reports: the same figures for every selectable regency, district and village.

Each report first aggregates the rows once per (regency, district, village)
-- a hash aggregation combined map-side, so a regency holding a third of the
rows adds no hot task -- and then rolls that small table up to districts and
regencies with grouping sets, instead of running one query per area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscope.functions.numbers import as_length, exact_mean, exact_sum, merged_sum, percent_of, sum0, zero_if_null
from roadscope.operators.breakdown import share_of_total, unpivot_conditions
from roadscope.operators.costs import DEFAULT_PRICES, damage_sums, price_damage
from roadscope.operators.geo import mappable_segments
from roadscope.operators.summary import figure_states, figures_from_states, merged_figure_states, worst_rows
from roadscope.schema import AREA_COLUMNS, CONDITION_COLUMNS

AREA_LEVELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("regency", ("regency",)),
    ("district", ("regency", "district")),
    ("village", ("regency", "district", "village")),
)


def area_rollup(df: DataFrame, aggs: list[Column], fine_aggs: list[Column] | None = None) -> DataFrame:
    """Aggregate per regency, per (regency, district) and per (regency, district, village).

    With ``fine_aggs`` the rows are first aggregated once per (regency,
    district, village) and ``aggs`` then merge those partial results;
    without, ``aggs`` run on ``df`` directly (for inputs that are already
    one row per village).  Only areas whose names are all non-NULL are kept;
    unused name columns are NULL and ``area_level`` names the level.
    """
    if fine_aggs is not None:
        df = df.groupBy(*AREA_COLUMNS).agg(*fine_aggs)
    cols = [F.col(c) for c in AREA_COLUMNS]
    grouped = df.groupingSets([list(names) for _, names in AREA_LEVELS], *cols).agg(
        *aggs, *[F.grouping(c).alias(f"_g_{c}") for c in AREA_COLUMNS]
    )
    level = (
        F.when(F.col("_g_district") == 1, F.lit("regency"))
        .when(F.col("_g_village") == 1, F.lit("district"))
        .otherwise(F.lit("village"))
    )
    complete = (
        F.col("regency").isNotNull()
        & ((F.col("_g_district") == 1) | F.col("district").isNotNull())
        & ((F.col("_g_village") == 1) | F.col("village").isNotNull())
    )
    return grouped.where(complete).withColumn("area_level", level).drop(*[f"_g_{c}" for c in AREA_COLUMNS])


def area_scorecards(inventory: DataFrame) -> DataFrame:
    """Headline figures for every selectable area."""
    rolled = area_rollup(inventory, merged_figure_states(with_worst=False), fine_aggs=figure_states())
    figures = figures_from_states(rolled, keep=("area_level", *AREA_COLUMNS))
    return figures.select(
        "area_level",
        *AREA_COLUMNS,
        "segment_count",
        "total_m",
        *CONDITION_COLUMNS,
        "damaged_m",
        "damaged_pct",
    )


def worst_segment_per_area(inventory: DataFrame) -> DataFrame:
    """Row with the longest severe damage per area (smallest row_id on ties).

    The worst row of every (regency, district, village) group comes from hash
    aggregations (:func:`worst_rows`); the area rollup then takes the minimum
    over those few per-group rows.
    """
    fine = worst_rows(inventory, AREA_COLUMNS)
    rolled = area_rollup(fine, [F.min("worst").alias("worst")])
    return rolled.select(
        "area_level",
        *AREA_COLUMNS,
        F.col("worst.row_id").alias("row_id"),
        F.coalesce(F.col("worst.segment_name"), F.lit("0")).alias("segment_name"),
        F.col("worst.severe_m").alias("severe_m"),
    )


def map_centers_per_area(inventory: DataFrame) -> DataFrame:
    """Mean start point of each area's located rows; areas without one have no row."""
    rolled = area_rollup(
        mappable_segments(inventory),
        [merged_sum("lat").alias("lat"), merged_sum("lng").alias("lng"), F.sum("n").alias("located_rows")],
        fine_aggs=[exact_sum("start_lat").alias("lat"), exact_sum("start_lng").alias("lng"), F.count(F.lit(1)).alias("n")],
    )
    return rolled.select(
        "area_level",
        *AREA_COLUMNS,
        exact_mean("lat", "located_rows").alias("center_lat"),
        exact_mean("lng", "located_rows").alias("center_lng"),
        "located_rows",
    )


def repair_costs_per_village(inventory: DataFrame) -> DataFrame:
    """Every selectable village's damage priced in each material at the default prices."""
    villages = inventory.where(
        F.col("regency").isNotNull() & F.col("district").isNotNull() & F.col("village").isNotNull()
    )
    sums = damage_sums(villages, list(AREA_COLUMNS))
    prices = {m: F.lit(v) for m, v in DEFAULT_PRICES.items()}
    return price_damage(sums, prices, list(AREA_COLUMNS))


def drilldown_cube(inventory: DataFrame) -> DataFrame:
    """The drill-down chart's group sums for every reachable menu path.

    Path nothing-chosen groups by regency, a regency path by district, a
    (regency, district) path by village and a full path by segment name.  Rows
    are added up per segment name once; only those sums enter the
    grouping sets.  Rows whose level value is NULL drop out.
    """
    path = ["regency", "district", "village", "segment_name"]
    sets = [path[: i + 1] for i in range(len(path))]
    named = inventory.groupBy(*path).agg(*[exact_sum(c).alias(c) for c in CONDITION_COLUMNS])
    grouped = named.groupingSets(sets, *[F.col(c) for c in path]).agg(
        *[F.coalesce(as_length(merged_sum(c)), F.lit(0.0)).alias(c) for c in CONDITION_COLUMNS],
        *[F.grouping(c).alias(f"_g_{c}") for c in path],
    )
    depth = sum(1 - F.col(f"_g_{c}") for c in path)  # number of grouped columns, 1..4
    complete = F.lit(True)
    for c in path:
        complete = complete & ((F.col(f"_g_{c}") == 1) | F.col(c).isNotNull())
    level_name = F.element_at(F.array(*[F.lit(c) for c in path]), depth)
    group_value = F.element_at(F.array(*[F.col(c) for c in path]), depth)

    def path_part(i: int) -> Column:
        # The path holds the grouped columns above the level column.
        return F.when(depth > i + 1, F.col(path[i]))

    z = {c: F.col(c) for c in CONDITION_COLUMNS}
    return grouped.where(complete).select(
        path_part(0).alias("regency"),
        path_part(1).alias("district"),
        path_part(2).alias("village"),
        level_name.alias("area_level"),
        group_value.alias("group_value"),
        *CONDITION_COLUMNS,
        (z["good_m"] + z["light_m"] + z["moderate_m"] + z["severe_m"]).alias("assessed_m"),
    )


def pavement_chart_per_regency(inventory: DataFrame) -> DataFrame:
    """Pavement chart per regency: lengths per exact pavement spelling and shares of the regency's chart."""
    rows = inventory.where(F.col("regency").isNotNull())
    sums = rows.groupBy("regency", F.coalesce(F.col("pavement"), F.lit("0")).alias("pavement")).agg(
        *[sum0(zero_if_null(c)).alias(c) for c in CONDITION_COLUMNS]
    )
    long_df = unpivot_conditions(sums, ["regency", "pavement"])
    return share_of_total(long_df, ["regency"]).select(
        "regency", "pavement", "condition_name", "length_m", "share_pct"
    )


__all__ = [
    "area_rollup",
    "area_scorecards",
    "drilldown_cube",
    "map_centers_per_area",
    "pavement_chart_per_regency",
    "percent_of",
    "repair_costs_per_village",
    "worst_segment_per_area",
]
