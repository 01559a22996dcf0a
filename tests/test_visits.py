"""The visit stream on a made-up request log: gaps, late rows that join visits, copies, a restart, forgotten visits."""

from __future__ import annotations

import datetime as dt
import os

from roadscope.streaming.commits import read_committed
from roadscope.streaming.visits import CHANGES_DDL, dashboard_visits, start_visits

LOG = "request_id bigint, session_id string, requested_at timestamp, logged_at timestamp, regency string, district string, village string"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def request(number: int, session: str, second: float, days_late: float = 0, *area: str | None) -> tuple:
    at = START + dt.timedelta(seconds=second)
    return (number, session, at, at + dt.timedelta(days=days_late, seconds=1), *area, *[None] * (3 - len(area)))


def test_late_rows_correct_their_visit(spark, scratch):
    day = 86_400
    arrivals = [
        [request(1, "a", 0), request(3, "a", 7000, 0, "R", "D"), request(2, "b", 0, 0, "Semua", None, "V"), request(9, "b", 3600)],
        # Joins the two visits of session a; a copy; one that is too late.
        [request(4, "a", 3500, 2, "R"), request(4, "a", 3500, 2, "R"), request(5, "a", 10, 10.5)],
        [request(6, "a", 30 * day), request(7, "c", 30 * day, 0, "r")],
        [request(8, "a", 30 * day + 3599.999, 1)],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start_visits(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", LOG).awaitTermination()
        # As after a crash between a batch's output and its commit: the next start runs the batch again.
        last = max(int(name) for name in os.listdir(f"{scratch}/ck/commits") if name.isdigit())
        os.remove(f"{scratch}/ck/commits/{last}")
        os.remove(f"{scratch}/ck/commits/.{last}.crc")
    visits = dashboard_visits(spark, f"{scratch}/out").selectExpr("session_id", "unix_seconds(visit_start) AS first", "unix_seconds(visit_end) AS last", "requests", "steps")
    zero = int(START.timestamp())
    assert {(r.session_id, r.first - zero, r.last - zero, r.requests, tuple(r.steps)) for r in visits.collect()} == {
        ("a", 0, 7000, 3, ("all", "regency", "district")), ("b", 0, 0, 1, ("village",)), ("b", 3600, 3600, 1, ("all",)),
        ("a", 30 * day, 30 * day + 3599, 2, ("all", "all")), ("c", 30 * day, 30 * day, 1, ("regency",)),
    }
    assert visits.count() == 5
    told = read_committed(spark, f"{scratch}/out/visits", CHANGES_DDL)
    assert told.where("size(finished) > 0").count()  # old visits have left the state
