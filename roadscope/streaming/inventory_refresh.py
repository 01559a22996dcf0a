"""Keep the landed inventory current as workbooks arrive.

Workbook listings arrive as files in a folder (any order, late or re-dated
ones included).  Each micro-batch checks the arrived workbooks' headers,
lands the rows of accepted ones and sends the rest to quarantine.  A
workbook listed again is dropped by the stream's keyed state
(``dropDuplicates`` on ``file_name``, no watermark, so arrival order and old
modification times never drop a workbook), so the landed table never holds a
workbook twice.  After a crash the stream's checkpoint replays an unfinished
batch with the same input and state; readers take one finished attempt of
each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadscope.schema import LANDED_COLUMNS
from roadscope.sources.inventory import refused_workbooks, rows_of_batch, split_by_workbook, typed_inventory
from roadscope.streaming.commits import attempt_folder, read_committed


def start_inventory_refresh(
    spark: SparkSession,
    arrivals: str,
    segment_rows: DataFrame,
    output: str,
    checkpoint: str,
    listing_schema: StructType | str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the refresh stream over workbook listings arriving under ``arrivals``.

    Writes landed rows under ``{output}/inventory`` and quarantined rows under
    ``{output}/quarantine``, one committed folder per micro-batch.  Read the
    result with :func:`landed_inventory`.
    """
    landed_root = f"{output}/inventory"
    quarantine_root = f"{output}/quarantine"

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # Read on every attempt, also after a crash between output and commit: reading it commits the stream's state.
        arrived = batch.select("file_name", "headers").persist()
        accepted, quarantined = split_by_workbook(rows_of_batch(arrived, segment_rows), F.broadcast(refused_workbooks(arrived, arrived)))
        quarantined.write.parquet(attempt_folder(quarantine_root, batch_id))
        # The landed rows are written last: their commit marks the batch as done.
        typed_inventory(accepted).select(*LANDED_COLUMNS).write.parquet(attempt_folder(landed_root, batch_id))
        arrived.unpersist()

    reader = spark.readStream.schema(listing_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(arrivals).dropDuplicates(["file_name"])
    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_inventory(spark: SparkSession, output: str) -> DataFrame:
    """The landed inventory: rows of every committed batch."""
    from roadscope.schema import LANDED_SCHEMA_DDL

    return read_committed(spark, f"{output}/inventory", LANDED_SCHEMA_DDL).select(*LANDED_COLUMNS)
