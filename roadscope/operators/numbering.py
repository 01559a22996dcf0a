"""Dense 1..n numbering in file order, computed without a one-partition window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadscope.session import fresh_output_folder, saved

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in a partition in its low 33 bits


def _in_slices(df: DataFrame, order_col: str, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``(*keys, order_col)``, with ``_part`` and ``_pos``, their place in it.

    One key holding a third of the table still spreads over many tasks.  The
    rows are stored as Parquet in the shared folder, so their places stay fixed
    however often the plan is read and whichever executor is lost.  A
    checkpoint would do the same with uncompressed rows, several times as large.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, order_col).sortWithinPartitions(*keys, order_col)
    tagged = saved(ranged.withColumn("_tag", F.monotonically_increasing_id()), fresh_output_folder(df.sparkSession, "slices"))
    return tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_tag"), _LOCAL_BITS),
            "_pos": F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    ).drop("_tag")


def number_rows(
    df: DataFrame,
    order_col: str = "row_id",
    partition_cols: tuple[str, ...] = (),
    out_col: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n by increasing ``order_col`` (per ``partition_cols``), with no gap.

    Rows lie in sorted slices; a small table of per-(slice, key) counts gives
    each slice its offset.  ``order_col`` must be unique within a partition key.
    The result reads the stored slices, so it need not be stored again.
    """
    keys = list(partition_cols)
    tagged = _in_slices(df, order_col, keys, num_partitions)
    slices = tagged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = tagged.join(offsets if keys else F.broadcast(offsets), ["_part", *keys], "inner")
    row_no = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return joined.withColumn(out_col, row_no.cast("bigint")).drop("_part", "_pos", "_first", "_offset")


def numbered_slices(df: DataFrame, order_col: str, slices: int, max_rows: int, out_col: str = "row_no") -> DataFrame:
    """Number rows as :func:`number_rows` does and lay them out in sorted slices, at least ``slices`` if there are enough rows.

    A slice is a partition and has about ``max_rows`` rows at most.  Only the
    values of ``order_col`` are numbered first, which tells where each slice
    starts (one value per slice goes through the driver), so whole rows are
    shuffled once and not stored.
    """
    numbers = number_rows(df.select(order_col), order_col, out_col="_no")
    count = numbers.count()
    slices = max(slices, math.ceil(count / max_rows))
    size = max(1, math.ceil(count / slices))
    firsts = numbers.where((F.col("_no") - 1) % size == 0).select(order_col).distinct()
    before = numbers.join(F.broadcast(firsts), order_col).groupBy(order_col).agg((F.min("_no") - 1).alias("before"))
    starts = sorted(tuple(r) for r in before.where("before > 0").collect())
    place = F.size(F.filter(F.array(*[F.lit(s) for s, _ in starts]), lambda s: s <= F.col(order_col))) if starts else F.lit(0)
    laid_out = df.withColumn("_slice", place).repartitionById(slices, "_slice")
    offset = F.get(F.array(*[F.lit(n).cast("bigint") for n in (0, *(n for _, n in starts))]), "_slice")
    row_no = F.row_number().over(Window.partitionBy("_slice").orderBy(order_col)) + offset
    return laid_out.withColumn(out_col, row_no).drop("_slice")


def running_totals(df: DataFrame, value_col: str, order_col: str, partition_cols: tuple[str, ...], out_col: str) -> DataFrame:
    """Add up a decimal ``value_col`` by increasing ``order_col``, per ``partition_cols``, up to and including each row.

    Works like :func:`number_rows`: sums within sorted slices plus each slice's
    offset, so no task holds a whole partition key.
    """
    keys = list(partition_cols)
    tagged = _in_slices(df, order_col, keys)
    total = df.schema[value_col].dataType
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = tagged.groupBy("_part", *keys).agg(F.sum(value_col).alias("_sum"))
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    so_far = Window.partitionBy("_part", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.withColumn("_so_far", F.sum(value_col).over(so_far)).join(offsets, ["_part", *keys])
    return summed.withColumn(out_col, (F.col("_offset") + F.col("_so_far")).cast(total)).drop("_part", "_pos", "_so_far", "_offset")
