"""Per-batch output folders of the streams and which of them finished.

Each micro-batch writes its output under ``batch=<id>/attempt=<uid>``; Spark's
file commit leaves a ``_SUCCESS`` marker only when a write finished.  A
replayed batch is written as a further attempt, and readers take one finished
attempt per batch, so output is neither lost nor
doubled across restarts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """One finished attempt folder per batch under ``root``."""
    jvm, base, fs = _fs(spark, root)
    if not fs.exists(base):
        return []
    done = []
    for batch in fs.listStatus(base):
        if not batch.isDirectory():
            continue
        for attempt in fs.listStatus(batch.getPath()):
            p = attempt.getPath()
            if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                done.append(p.toString())
                break
    return done


def attempt_folder(root: str, batch_id: int) -> str:
    """A new attempt folder for one batch."""
    return f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def _batch_of(folder: str) -> int:
    return int(re.search(r"/batch=(\d+)/", folder)[1])


def read_committed(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of every finished batch under ``root``, or of those before batch ``before`` (empty when none)."""
    folders = [f for f in committed_batches(spark, root) if before is None or _batch_of(f) < before]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def newest_committed(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The finished folder of the latest batch, or of the latest one before batch ``before``."""
    folders = {_batch_of(f): f for f in committed_batches(spark, root)}
    return max(((b, f) for b, f in folders.items() if before is None or b < before), default=(None, None))[1]
