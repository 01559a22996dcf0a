"""Which damaged segments a regency's yearly budgets pay for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadscope.operators.costs import DEFAULT_PRICES, cost_of
from roadscope.operators.names import name_key
from roadscope.operators.numbering import number_rows, running_totals

MONEY = "decimal(38,0)"
BEYOND_ANY_BUDGET = "1e20"
PLAN_COLUMNS = (
    "row_id", "regency", "district", "village", "segment_name", "severe_m", "cost_idr", "running_cost_idr", "planned_year",
)


def available_money(budgets: DataFrame) -> DataFrame:
    """Per regency key, what its budgets reach up to each year: ``funds``, an array of (money, year) by year.

    Several budgets of a year add up, missing amounts count 0 and unspent money
    carries over.  One short array per regency, however many rows it has.
    """
    yearly = budgets.groupBy(name_key("regency").alias("regency_key"), "budget_year").agg(
        F.sum(F.coalesce("budget_idr", F.lit(0)).cast(MONEY)).alias("amount")
    )
    so_far = Window.partitionBy("regency_key").orderBy("budget_year")
    funds = yearly.select("regency_key", "budget_year", F.sum("amount").over(so_far).cast(MONEY).alias("money"))
    return funds.groupBy("regency_key").agg(F.sort_array(F.collect_list(F.struct("budget_year", "money"))).alias("funds"))


def _first_year(running_cost: Column) -> Column:
    """First year whose money reaches the cost, NULL if none does."""
    return F.get(F.filter("funds", lambda year: year["money"] >= running_cost), F.lit(0))["budget_year"]


def repair_plan(inventory: DataFrame, budgets: DataFrame, price_per_m: int = DEFAULT_PRICES["asphalt"]) -> DataFrame:
    """The severely damaged segments that each regency can repair, longest damage first, with the year.

    Rows equal in all but row_id and sheet_row are paid once.  Segments are
    taken by severe length, on ties by row_id, as long as the budgets last.

    All segments of one length in a regency cost the same, so the cost up to
    each length follows from counts per length; only the segments of lengths
    that money is left for are ranked, each among those of its own length.
    """
    damaged = inventory.where(F.col("regency").isNotNull() & (F.col("severe_m") > 0))
    once = damaged.groupBy(*[c for c in damaged.columns if c not in ("row_id", "sheet_row")]).agg(F.min("row_id").alias("row_id"))
    candidates = once.select(*PLAN_COLUMNS[:6], cost_of(F.col("severe_m"), F.lit(price_per_m)).alias("cost_idr"))
    funds = available_money(budgets)

    # A cost beyond a bigint is more than any budget, and so is everything after it.
    one = F.coalesce(F.col("cost_idr").cast(MONEY), F.lit(BEYOND_ANY_BUDGET).cast(MONEY))
    lengths = candidates.groupBy("regency", "severe_m").agg(F.sum(one).cast(MONEY).alias("cost"), F.min(one).alias("each"))
    lengths = running_totals(lengths.withColumn("shortness", -F.col("severe_m")), "cost", "shortness", ("regency",), "up_to")
    lengths = lengths.join(funds, name_key("regency") == F.col("regency_key"))
    before = (F.col("up_to") - F.col("cost")).cast(MONEY)
    payable = lengths.where(_first_year(before + F.col("each")).isNotNull()).select("regency", "severe_m", before.alias("before"), "funds")

    ranked = number_rows(candidates.join(payable, ["regency", "severe_m"]), "row_id", ("regency", "severe_m"), "turn")
    running = F.col("before") + F.col("turn") * F.col("cost_idr")
    planned = ranked.withColumn("running", running).withColumn("planned_year", _first_year(F.col("running")))
    planned = planned.where(F.col("planned_year").isNotNull()).withColumn("running_cost_idr", F.col("running").cast("bigint"))
    return planned.select(*PLAN_COLUMNS)
