"""Which rows of waiting workbooks enter the inventory, and what they replace there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscope.operators.deliveries import SEGMENT
from roadscope.operators.names import name_key
from roadscope.schema import AREA_COLUMNS


def checked_rows(pending: DataFrame, copied: DataFrame, areas: DataFrame) -> DataFrame:
    """Typed rows of waiting workbooks with the right area names, or with the ``reason`` to hold them back.

    ``copied`` lists workbooks that repeat another one, ``areas`` is the result
    of matching the typed area names to the inventory's.
    """
    marked = pending.join(copied.withColumn("copied", F.lit(True)), "file_name", "left").join(areas, list(AREA_COLUMNS), "left")
    reason = F.when(F.col("copied"), "copied workbook").when(F.col("right_village").isNull(), "unknown area")
    names = {c: F.when(reason.isNull(), F.col(f"right_{c}")).otherwise(F.col(c)) for c in AREA_COLUMNS}
    return marked.select(*[names.get(c, F.col(c)).alias(c) for c in pending.columns], reason.alias("reason"))


def next_inventory(published: DataFrame, accepted: DataFrame) -> DataFrame:
    """Both kinds of rows, with ``pending`` for the accepted ones; of each segment only those of its newest workbook.

    Accepted workbooks are newer than published ones, among them the last by
    name is newest.  Pavements take the published spelling of their name.
    """
    spellings = published.select("pavement").dropna().distinct().select(
        F.col("pavement").alias("spelling"), name_key("pavement").alias("pavement_key")
    )
    named = accepted.join(spellings, name_key("pavement") == F.col("pavement_key"), "left")
    named = named.withColumn("pavement", F.coalesce("spelling", "pavement")).select(*published.columns)
    newest = named.dropna(subset=list(SEGMENT)).groupBy(*SEGMENT).agg(F.max("file_name").alias("newest"))
    rows = published.withColumn("pending", F.lit(False)).union(named.withColumn("pending", F.lit(True)))
    current = F.col("newest").isNull() | (F.col("pending") & (F.col("file_name") == F.col("newest")))
    return rows.join(newest, list(SEGMENT), "left").where(current).drop("newest")
