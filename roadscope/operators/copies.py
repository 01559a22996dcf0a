"""Workbooks that repeat another workbook's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscope.functions.numbers import parse_number
from roadscope.schema import CONDITION_COLUMNS, COORDINATE_COLUMNS

MEASUREMENT = ("total_m", *CONDITION_COLUMNS, *COORDINATE_COLUMNS)
MIN_SHARE = 0.5


def measurements(delivered: DataFrame) -> DataFrame:
    """The distinct measurements (nine cells as typed) of each workbook's located rows, as a digest."""
    located = delivered.dropna(subset=list(COORDINATE_COLUMNS))
    for c in COORDINATE_COLUMNS:
        located = located.where(parse_number(c).isNotNull())
    cells = F.to_json(F.struct(*MEASUREMENT), {"ignoreNullFields": "false"})
    return located.select("file_name", F.unhex(F.md5(cells)).alias("measurement")).distinct()


def copied_workbooks(sets: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs in which ``copied_from`` holds at least ``min_share`` of the measurements of ``file_name``.

    ``sets`` is the result of :func:`measurements`, stored.  To share enough,
    another workbook must hold one of a workbook's rarest measurements: of all
    but the number required, one more.  Only these few are looked up, so
    measurements that many workbooks happen to share hardly meet, and only the
    pairs found are counted in full.  No pair is lost.
    """
    held = sets.groupBy("measurement").agg(F.count(F.lit(1)).alias("workbooks"))
    sizes = sets.groupBy("file_name").agg(F.count(F.lit(1)).alias("measurements"))
    required = F.greatest(F.ceil(F.col("measurements") * min_share - 1e-9), F.lit(1))
    shared = sets.join(held.where("workbooks > 1"), "measurement")
    rarest = Window.partitionBy("file_name").orderBy("workbooks", "measurement")
    ranked = shared.join(sizes, "file_name").withColumns(
        {"place": F.row_number().over(rarest), "known": F.count(F.lit(1)).over(Window.partitionBy("file_name"))}
    )
    telling = ranked.where(F.col("place") <= F.col("known") - required + 1).select("file_name", "measurement")

    other = sets.withColumnRenamed("file_name", "copied_from")
    pairs = telling.join(other, "measurement").where("file_name != copied_from").select("file_name", "copied_from").distinct()
    counted = pairs.join(shared.select("file_name", "measurement"), "file_name").join(other, ["copied_from", "measurement"])
    counted = counted.groupBy("file_name", "copied_from").agg(F.count(F.lit(1)).alias("shared")).join(sizes, "file_name")
    return counted.where(F.col("shared") >= required).select("file_name", "copied_from", "measurements", "shared")
