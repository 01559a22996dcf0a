"""Answer dashboard requests as their log rows arrive, once each.

Log rows arrive as files in a folder, in logged order, some days late and
some twice.  The inventory's selection cells are computed once when the
stream starts and written beside the answers, so each micro-batch only joins
its few requests to cells.  Repeated request ids are dropped by the stream's
keyed state (``dropDuplicates`` on ``request_id``, no watermark): a copy is
recognised however late it comes, and no late row is ever discarded.  The
state is checkpointed with each batch; use the RocksDB state store provider
when the number of requests is large.  A batch that
the stream replays after a crash is written again, and readers take one
finished attempt of each batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadscope.operators import requests as req
from roadscope.operators.summary import FIGURE_COLUMNS, figures_from_states
from roadscope.streaming.commits import attempt_folder, read_committed

ANSWER_SCHEMA = (
    "request_id bigint, segment_count bigint, total_m double, good_m double, light_m double, "
    "moderate_m double, severe_m double, damaged_m double, good_pct double, light_pct double, "
    "moderate_pct double, severe_pct double, damaged_pct double, worst_row_id bigint, "
    "worst_location string, worst_segment_name string, worst_severe_m double"
)


def start_request_answers(
    spark: SparkSession,
    arrivals: str,
    inventory: DataFrame,
    output: str,
    checkpoint: str,
    log_schema: StructType | str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering the request log arriving under ``arrivals``.

    Answers go under ``{output}/answers`` (one committed folder per batch);
    read them with :func:`answered_requests`.
    """
    cells_path = f"{output}/cells-{uuid.uuid4().hex[:12]}"
    req.figure_cells(inventory).write.parquet(cells_path)
    cells = spark.read.parquet(cells_path)
    answers_root = f"{output}/answers"

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        logged = req.logged_requests(batch).persist()
        matched = req.join_on_selection(logged, req.cells_asked_for(logged, cells), "left")
        answers = figures_from_states(matched, keep=("request_id",)).select("request_id", *FIGURE_COLUMNS)
        answers.write.parquet(attempt_folder(answers_root, batch_id))
        logged.unpersist()

    reader = spark.readStream.schema(log_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(arrivals).dropDuplicates(["request_id"])
    writer = stream.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def answered_requests(spark: SparkSession, output: str) -> DataFrame:
    """Every committed answer."""
    return read_committed(spark, f"{output}/answers", ANSWER_SCHEMA)
