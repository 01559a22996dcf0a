"""Jobs over large tables shuffle and store no more than they need."""

from __future__ import annotations

import contextlib
import glob
import itertools
import os

import pytest
from pyspark.sql import functions as F
from roadscope.operators.numbering import numbered_slices
from roadscope.plans import dashboard
from roadscope.schema import REQUIRED_HEADERS
from roadscope.session import saved, shared_folder
from roadscope.sources.inventory import refused_workbooks, rows_of_batch, split_by_workbook


def _bytes_below(folder: str) -> int:
    return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def broadcasts_up_to(spark):
    """Sets the size up to which Spark broadcasts tables by itself, so that small tables are joined as large ones are."""

    @contextlib.contextmanager
    def limit(size: str):
        before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            yield
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

    return limit


def _deliveries(spark):
    """2,000 made-up workbooks of three rows: every 500th lacks its headers, two more are not listed."""
    headers = F.when(F.col("id") % 500 > 0, F.array(*map(F.lit, REQUIRED_HEADERS))).otherwise(F.array(F.lit("NO")))
    name = F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit(".xlsx")).alias("file_name")
    rows = spark.range(2002).select(name, F.explode(F.sequence(F.lit(1), F.lit(3))).alias("sheet_row"))
    return spark.range(2000).select(name, headers.alias("headers")), rows


def test_rows_of_arrived_workbooks_are_not_shuffled(spark, broadcasts_up_to):
    listed, rows = _deliveries(spark)
    with broadcasts_up_to("-1"):
        arrived = rows_of_batch(listed.where("size(headers) = 1"), rows)
        assert "Exchange hashpartitioning" not in _plan(arrived)
        assert arrived.count() == 4 * 3


def test_accepted_rows_are_not_shuffled_when_few_workbooks_are_refused(spark, scratch, broadcasts_up_to):
    listed, rows = (saved(t, f"{scratch}/{n}") for n, t in zip(("listed", "rows"), _deliveries(spark)))
    with broadcasts_up_to("20k"):
        refused = saved(refused_workbooks(rows, listed).coalesce(1), f"{scratch}/refused")
        accepted, quarantined = split_by_workbook(rows, refused)
        assert "Exchange hashpartitioning" not in _plan(accepted) + _plan(quarantined)
        assert accepted.count() == 1996 * 3
        reasons = {r.quarantine_reason[:15]: r["count"] for r in quarantined.groupBy("quarantine_reason").count().collect()}
        assert reasons == {"unlisted workbo": 6, "missing headers": 12}


def test_selected_rows_are_stored_once(spark, data_root, scratch):
    before = _bytes_below(shared_folder(spark).removeprefix("file:"))
    rows = dashboard.raw_data_tab(spark, f"{data_root}/sf0.01", out_dir=f"{scratch}/workbooks")
    stored = _bytes_below(shared_folder(spark).removeprefix("file:")) - before
    saved(rows, f"{scratch}/copy")
    assert stored < 1.5 * _bytes_below(f"{scratch}/copy")


@pytest.mark.parametrize("ids", [range(0, 5000, 5), [7, 7, 7, 7, 7, 1, 9, 9], []])
def test_numbered_slices_are_sorted_and_shuffle_whole_rows_once(spark, ids):
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "row_id bigint, text string").repartition(3)
    numbered = numbered_slices(rows, "row_id", 4, 300)
    assert _plan(numbered).count("Exchange") == 2  # the made-up rows' own and the one into slices
    got = numbered.withColumn("part", F.spark_partition_id()).collect()
    assert [r.row_no for r in got] == list(range(1, len(ids) + 1))
    assert [r.row_id for r in got] == sorted(ids)
    assert len(ids) < 1000 or len({r.part for r in got}) == 4
