"""The summary stream on made-up workbooks: replaced, late, rejected and repeated ones, with a crash in between."""

from __future__ import annotations

import datetime as dt
import os

from roadscope.schema import REQUIRED_HEADERS
from roadscope.streaming.current_summary import PARTS, SEGMENT_KEY, SHARES_DDL, current_summary, signed_shares, start_current_summary

LISTING = "file_name string, modified_at timestamp, headers array<string>"
ROWS = "row_id bigint, file_name string, sheet_row int, regency string, district string, village string, segment_name string, good_m string"


def lengths(spark, output) -> dict:
    return {(r.regency, r.district, r.village): r.good_m for r in current_summary(spark, output).collect()}


def test_newer_workbooks_take_back_the_share_of_older_ones(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([
        (1, "old", 1, "R", "D", "Oak", "s1", "100.5"), (2, "old", 2, "R", "D", "Oak", "s2", "7"), (3, "old", 3, "R", "D", None, "s1", "3"),
        (4, "new", 1, "R", "D", "OAK", "s1", "40"), (5, "new", 2, "R", "D", "OAK", "s1", "2"), (6, "new", 3, "R", "D", None, "s1", "5"),
        (7, "stale", 1, "R", "D", "O AK", "s1", "9000"), (8, "stale", 2, "R", "E", "ASH", "s9", "1e25"),
        (9, "rejected", 1, "R", "D", "OAK", "s3", "1"), (10, "other", 1, "R", "D", "OAK", "s3", "n/a"),
    ], ROWS)
    headers = list(REQUIRED_HEADERS)
    arrivals = [
        [("old", day(5), headers)],
        [("new", day(9), headers), ("rejected", day(9), headers[1:])],
        [("stale", day(1), headers), ("other", day(2), headers), ("old", day(20), headers)],
    ]
    expected = [
        {("R", "D", "Oak"): 107.5, ("R", "D", "0"): 3.0, ("TOTAL", "", ""): 110.5},
        {("R", "D", "OAK"): 49.0, ("R", "D", "0"): 8.0, ("TOTAL", "", ""): 57.0},
        {("R", "D", "OAK"): 49.0, ("R", "D", "0"): 8.0, ("R", "E", "ASH"): 1e25, ("TOTAL", "", ""): 1e25},
    ]
    assert lengths(spark, f"{scratch}/out") == {("TOTAL", "", ""): 0.0}
    for arrived, summary in zip(arrivals, expected):
        spark.createDataFrame(arrived, LISTING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_current_summary(spark, f"{scratch}/in", rows, f"{scratch}/out", f"{scratch}/ck", LISTING).awaitTermination()
        assert lengths(spark, f"{scratch}/out") == summary
        # As after a crash between a batch's output and its commit: the next start runs the batch again.
        last = max(int(name) for name in os.listdir(f"{scratch}/ck/commits") if name.isdigit())
        os.remove(f"{scratch}/ck/commits/{last}")
        os.remove(f"{scratch}/ck/commits/.{last}.crc")


def test_shares_of_a_batch_are_compared_in_one_table(spark):
    def share(segment, modified, sign=None):
        # Made-up share: one landed row whose lengths are all 0.
        row = dict.fromkeys(SEGMENT_KEY) | dict.fromkeys(PARTS) | {"segment_name": segment, "modified": modified, "file_name": f"f{modified}", "landed_rows": 1}
        return row | {"sign": sign}

    arrived = spark.createDataFrame([share("a", 5), share("a", 3), share("b", 1)], SHARES_DDL).drop("sign")
    known = spark.createDataFrame([share("a", 4, 1), share("a", 2, 1), share("b", 9, 1), share("c", 1, 1)], SHARES_DDL)
    got = {(r.segment_name, r.modified): (r.sign, r.landed_rows) for r in signed_shares(arrived, known).collect()}
    assert got == {("a", 5): (1, 1), ("a", 3): (0, 1), ("a", 4): (-1, 0), ("b", 1): (0, 1)}
