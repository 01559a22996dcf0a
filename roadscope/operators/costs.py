"""Repair cost estimates: damaged length priced per metre in alternative materials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.functions.numbers import sum0

# Default unit prices in rupiah per metre, as the cost tab pre-fills them.
DEFAULT_PRICES: dict[str, int] = {"asphalt": 350000, "concrete": 850000, "paving": 160000}

MATERIALS: tuple[str, ...] = ("asphalt", "concrete", "paving")
DAMAGE_CONDITIONS: tuple[tuple[str, str], ...] = (
    ("light", "light_m"),
    ("moderate", "moderate_m"),
    ("severe", "severe_m"),
)

COST_COLUMNS = ("condition_name", "material", "length_m", "price_per_m", "cost_idr")


def cost_of(length: Column, price: Column) -> Column:
    """length x price truncated toward zero (never rounded); NULL for a NULL price or a cost beyond a bigint."""
    return (length * price.cast("double")).try_cast("bigint")


def damage_sums(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sums of the three damage conditions (NULL counts 0), per key or globally."""
    aggs = [sum0(c).alias(c) for _, c in DAMAGE_CONDITIONS]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def price_damage(sums: DataFrame, prices: dict[str, Column], keep: list[str]) -> DataFrame:
    """Nine rows per input row: each damage condition priced in each material.

    ``prices`` maps material to a price column (a literal or a per-row value).
    Done with ``inline`` over a fixed nine-element array, so it is a narrow
    generate with no join or shuffle.
    """
    entries = [
        F.struct(
            F.lit(name).alias("condition_name"),
            F.lit(material).alias("material"),
            F.col(column).alias("length_m"),
            prices[material].cast("bigint").alias("price_per_m"),
        )
        for name, column in DAMAGE_CONDITIONS
        for material in MATERIALS
    ]
    exploded = sums.select(*keep, F.inline(F.array(*entries)))
    return exploded.withColumn("cost_idr", cost_of(F.col("length_m"), F.col("price_per_m")))


def repair_costs(inventory: DataFrame, prices: dict[str, int] | None = None) -> DataFrame:
    """Repair cost of the rows' light, moderate and severe damage in each material.

    Exactly nine rows; materials are alternatives, so there is no total.
    """
    p = {**DEFAULT_PRICES, **(prices or {})}
    return price_damage(damage_sums(inventory), {m: F.lit(int(v)) for m, v in p.items()}, [])


def default_price_table(spark: SparkSession) -> DataFrame:
    """The default prices as a small ``(material, price_per_m)`` table."""
    return spark.createDataFrame([(m, DEFAULT_PRICES[m]) for m in MATERIALS], "material string, price_per_m bigint")


def repair_costs_per_scenario(inventory: DataFrame, price_scenarios: DataFrame) -> DataFrame:
    """All recorded damage priced under every published price scenario.

    The three damage sums are one global aggregate read as a scalar subquery,
    so scenario rows are priced with a narrow projection -- no join, and the
    scenario table may grow freely.
    """
    sums = damage_sums(inventory).select(F.struct(*[c for _, c in DAMAGE_CONDITIONS])).scalar()
    conditions = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("condition_name"), sums.getField(c).alias("length_m"))
                for name, c in DAMAGE_CONDITIONS
            ]
        )
    )
    priced = price_scenarios.select("scenario_id", "scenario_name", "material", "price_per_m", conditions)
    return priced.select(
        "scenario_id",
        "scenario_name",
        "material",
        "condition_name",
        "length_m",
        F.col("price_per_m").cast("bigint").alias("price_per_m"),
        cost_of(F.col("length_m"), F.col("price_per_m")).alias("cost_idr"),
    )
