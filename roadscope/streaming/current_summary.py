"""Keep the village summary current as workbooks arrive.

Workbook listings arrive as files in a folder, in any order.  Of each road
segment only the rows in its newest workbook count.  Each micro-batch adds up
the arrived lengths per segment, compares them with the newest workbook known
of those segments, and adds the differences to the summary, so the replaced
share is taken back without reading old rows again.  A workbook that arrives
late but was modified before the one known changes no length.

Each micro-batch writes two tables: the arrived lengths per segment with what
they replace, and the totals of all areas, one row per area as typed, which
are the totals of the batch before plus the changes.  After a crash the stream
replays the batch on the tables from before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadscope.functions.numbers import EXACT_BELOW, EXACT_SUM_TYPE, merged_sum, zero_if_null
from roadscope.operators.names import name_key, rare_spellings, respelt
from roadscope.operators.summary import as_lengths, filled_area, total_row
from roadscope.schema import AREA_COLUMNS, CONDITION_COLUMNS
from roadscope.session import saved
from roadscope.sources.inventory import accepted_workbooks, rows_of_batch, typed_inventory
from roadscope.streaming.commits import attempt_folder, newest_committed, read_committed

# Each length has an exact part and one for values too large for it, as in exact sums.
PARTS = [f"{c}_{part}" for part in ("exact", "large") for c in CONDITION_COLUMNS]
PARTS_DDL = ", ".join(f"{p} {EXACT_SUM_TYPE if p.endswith('exact') else 'double'}" for p in PARTS)
CHANGES_DDL = ", ".join(f"{c} string" for c in AREA_COLUMNS) + f", landed_rows bigint, {PARTS_DDL}"
SEGMENT_KEY = ["regency_key", "district_key", "village_key", "segment_name", "unnamed_in"]
SHARES_DDL = ", ".join(f"{c} string" for c in SEGMENT_KEY) + f", modified bigint, file_name string, {CHANGES_DDL}, sign int"


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Delivered rows with the key of their segment, which all spellings of its area share.

    Rows that name no whole segment replace nothing and are keyed by their workbook.
    """
    whole = F.concat(*AREA_COLUMNS, "segment_name").isNotNull()
    modified, file_name = F.unix_micros("modified_at").alias("modified"), F.col("file_name")
    lengths = [zero_if_null(c) for c in CONDITION_COLUMNS]
    exact = [F.when(F.abs(c) < EXACT_BELOW, c.cast(EXACT_SUM_TYPE)).otherwise(0).cast(EXACT_SUM_TYPE) for c in lengths]
    large = [F.when(F.abs(c) < EXACT_BELOW, 0.0).otherwise(c) for c in lengths]
    return typed_inventory(rows, modified).select(
        *[name_key(c).alias(f"{c}_key") for c in AREA_COLUMNS], "segment_name", F.when(~whole, file_name).alias("unnamed_in"),
        "modified", "file_name", *AREA_COLUMNS, *[c.alias(p) for c, p in zip([*exact, *large], PARTS)],
    )


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of landed rows and both parts of each length, added up per key."""
    sums = [F.sum(c).cast(EXACT_SUM_TYPE if c.endswith("exact") else "double").alias(c) for c in PARTS]
    return rows.groupBy(*keys).agg(F.sum("landed_rows").alias("landed_rows"), *sums)


def signed_shares(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """What the arrived workbooks' shares of their segments do to the totals, told by ``sign``.

    An arrived share that is its segment's newest counts (1), and the newest
    one known until then is taken back (-1); other arrived ones change no
    length (0).
    """
    both = arrived.withColumn("_new", F.lit(True)).unionByName(known.drop("sign").withColumn("_new", F.lit(False)))
    workbook, segment = F.struct("modified", "file_name"), Window.partitionBy(*SEGMENT_KEY)
    both = both.withColumns({
        "_arrived": F.max(F.when(F.col("_new"), workbook)).over(segment),
        "_known": F.max(F.when(~F.col("_new"), workbook)).over(segment),
    })
    newer = F.col("_known").isNull() | (F.col("_arrived") > F.col("_known"))
    counts = F.when(newer & (workbook == F.col("_arrived")), 1).otherwise(0)
    taken_back = F.when(newer & (workbook == F.col("_known")), -1)
    signed = both.withColumn("sign", F.when(F.col("_new"), counts).otherwise(taken_back)).where(F.col("sign").isNotNull())
    return signed.withColumn("landed_rows", F.when(F.col("_new"), F.col("landed_rows")).otherwise(0)).drop("_new", "_arrived", "_known")


def start_current_summary(
    spark: SparkSession,
    arrivals: str,
    segment_rows: DataFrame,
    output: str,
    checkpoint: str,
    listing_schema: StructType | str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the summary stream over workbook listings arriving under ``arrivals``.

    Only workbooks with all required headers count, each once.  Read the
    summary at any time with :func:`current_summary`.
    """
    totals_root, shares_root = f"{output}/totals", f"{output}/shares"

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        # Read on every attempt, also after a crash: reading it commits the stream's state.
        listed = batch.persist()
        rows = keyed_rows(rows_of_batch(listed, segment_rows, "modified_at")).withColumn("landed_rows", F.lit(1).cast("bigint"))
        arrived = summed(rows, *SEGMENT_KEY, "modified", "file_name", *AREA_COLUMNS)
        known = read_committed(spark, shares_root, SHARES_DDL, batch_id).where("sign = 1 AND unnamed_in IS NULL")
        shares = saved(signed_shares(arrived, known), attempt_folder(shares_root, batch_id))
        changes = shares.select(*AREA_COLUMNS, "landed_rows", *[(F.col(p) * F.col("sign")).cast(shares.schema[p].dataType).alias(p) for p in PARTS])
        before = newest_committed(spark, totals_root, batch_id)
        totals = [spark.read.schema(CHANGES_DDL).parquet(before)] if before else []
        # The totals are written last: their commit marks the batch as done.
        summed(reduce(DataFrame.union, totals, changes), *AREA_COLUMNS).write.parquet(attempt_folder(totals_root, batch_id))
        listed.unpersist()

    reader = spark.readStream.schema(listing_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    listed = accepted_workbooks(reader.parquet(arrivals), "modified_at").dropDuplicates(["file_name"])
    writer = listed.writeStream.foreachBatch(add_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_summary(spark: SparkSession, output: str) -> DataFrame:
    """The village summary with its TOTAL row over all workbooks taken in so far.

    Names get their most frequent spelling among all landed rows, as of now.
    """
    newest = newest_committed(spark, f"{output}/totals")
    totals = spark.read.schema(CHANGES_DDL).parquet(newest) if newest else spark.createDataFrame([], CHANGES_DDL)
    named = respelt(totals, rare_spellings(totals, AREA_COLUMNS, "landed_rows"))
    lengths = [F.struct(F.col(f"{c}_exact").alias("exact"), F.col(f"{c}_large").alias("large")).alias(c) for c in CONDITION_COLUMNS]
    villages = named.select(*[filled_area(c).alias(c) for c in AREA_COLUMNS], *lengths).groupBy(*AREA_COLUMNS)
    summary = villages.agg(*[merged_sum(c).alias(c) for c in CONDITION_COLUMNS]).withColumn("is_total", F.lit(False))
    return as_lengths(summary.unionByName(total_row(summary)))
