"""Group dashboard requests into visits as their log rows arrive.

A visit is a run of one session's requests, each less than an hour after the
one before; that is how long the dashboard keeps its loaded data.  Log rows
arrive in logged order, some days late.  The stream's keyed state holds each
session's requests as long as a row that may still arrive could change their
visit, so a late row extends a visit or joins two.  Then the visit is finished
and forgotten.

Each micro-batch writes, per session that changed, the visits finished and
those still open; readers take all finished ones and the newest word on open
ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from roadscope.operators.selection import normalized_choice
from roadscope.schema import AREA_COLUMNS
from roadscope.streaming.commits import attempt_folder, read_committed

GAP_SECONDS = 3600
MAX_DELAY_DAYS = 10
_DAY, _SECOND = 86_400_000_000, 1_000_000  # microseconds
_VISITS = "array<struct<first:bigint,last:bigint,steps:array<string>>>"
CHANGES_DDL = f"session_id string, finished {_VISITS}, open {_VISITS}"


def visits_of(requests: list[list], gap: int = GAP_SECONDS * _SECOND) -> list[list[list]]:
    """Requests (time, id, step) by time and id, cut where a gap is as long as the limit or longer."""
    visits: list[list[list]] = []
    for request in sorted(requests):
        if visits and request[0] - visits[-1][-1][0] < gap:
            visits[-1].append(request)
        else:
            visits.append([request])
    return visits


def follow_session(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the arrived requests of one session to its open visits, and let go of visits that nothing can change."""
    known = {r[1]: r for r in json.loads(state.get[0])} if state.exists else {}
    for batch in batches:
        known |= {int(i): [int(at), int(i), step] for at, i, step in zip(batch["at"], batch["request_id"], batch["step"])}
    settled = state.getCurrentWatermarkMs() * 1000 - GAP_SECONDS * _SECOND
    visits = visits_of(list(known.values()))
    finished, still_open = ([v for v in visits if (v[-1][0] <= settled) == done] for done in (True, False))
    if still_open:
        state.update((json.dumps([r for v in still_open for r in v]),))
        ends = min(v[-1][0] for v in still_open) + GAP_SECONDS * _SECOND
        state.setTimeoutTimestamp(max(ends // 1000 + 1, state.getCurrentWatermarkMs() + 1))
    else:
        state.remove()
    told = [[{"first": v[0][0], "last": v[-1][0], "steps": [r[2] for r in v]} for v in part] for part in (finished, still_open)]
    yield pd.DataFrame({"session_id": [key[0]], "finished": [told[0]], "open": [told[1]]})


def start_visits(
    spark: SparkSession,
    arrivals: str,
    output: str,
    checkpoint: str,
    log_schema: StructType | str,
    max_delay_days: int = MAX_DELAY_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start following the request log arriving under ``arrivals``; read the result with :func:`dashboard_visits`.

    Rows logged more than ``max_delay_days`` after their request are left out.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(attempt_folder(f"{output}/visits", batch_id))

    reader = spark.readStream.schema(log_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    in_time = F.unix_micros("logged_at") - F.unix_micros("requested_at") <= max_delay_days * _DAY
    chosen = [F.when(normalized_choice(c).isNotNull(), F.lit(c)) for c in reversed(AREA_COLUMNS)]
    requests = reader.parquet(arrivals).where(in_time).withWatermark("requested_at", f"{max_delay_days} days").select(
        "session_id", "request_id", "requested_at", F.unix_micros("requested_at").alias("at"), F.coalesce(*chosen, F.lit("all")).alias("step")
    )
    changes = requests.groupBy("session_id").applyInPandasWithState(
        follow_session, CHANGES_DDL, "requests string", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = changes.writeStream.foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dashboard_visits(spark: SparkSession, output: str) -> DataFrame:
    """Every visit so far: session_id, visit_start, visit_end, requests and steps (the deepest area chosen in each)."""
    told = read_committed(spark, f"{output}/visits", f"{CHANGES_DDL}, batch bigint")
    newest = F.max("batch").over(Window.partitionBy("session_id")) == F.col("batch")
    current = told.withColumn("visits", F.when(newest, F.concat("finished", "open")).otherwise(F.col("finished")))
    return current.select("session_id", F.inline("visits")).select(
        "session_id", F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"),
        F.size("steps").cast("bigint").alias("requests"), "steps",
    )
