"""Refreshed dashboards, live alerts and estimates on rows made up for the tests."""

import json
from datetime import datetime

import pytest

from airlens import schemas
from airlens.operators import analytics, catalog
from airlens.streaming import jobs


def reading(sensor, day, value, run, city="A", month="09"):
    return (1, "x", city, sensor, "pm25 µg/m³", f"2025-{month}-{day:02}T00:00:00Z", None, value, run)


def test_live_alerts_are_raised_once(spark, scratch):
    def response(number, minute, *measured):
        results = [{"sensorsId": 7, "value": value, "datetime": {"utc": at}} for at, value in measured]
        return (number, str(minute), 1, "u", 200, json.dumps({"results": results}), None,
                datetime(2025, 9, 1, 0, minute))
    watchlist = spark.createDataFrame([(1, None, "x", [(7, "co ppb")]), (1, None, "x", [(7, "co ppb")])],
                                      schemas.WATCHLIST)
    limits = spark.createDataFrame([("co", "ppb", 5.0), ("co", "ppb", 5.0), ("co", "ppb", None)],
                                   schemas.ALERT_LIMITS)
    arrivals = [[response(1, 0, ("a", 5.0), ("b", 6.0)), response(2, 0, ("b", 8.0))],
                [response(3, 1, ("b", 9.0), ("a", 7.0)), response(3, 1, ("b", 9.0), ("a", 7.0))],
                [response(4, 2, ("a", 7.0), (None, 6.0))], [response(5, 3, (None, 9.0))]]
    for rows in arrivals:  # the stream is restarted for each
        spark.createDataFrame(rows, schemas.LATEST_RESPONSES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.live_alerts(spark, watchlist, f"{scratch}/in", limits, f"{scratch}/cp", f"{scratch}/out").awaitTermination()
    got = jobs.read_live_alerts(spark, f"{scratch}/out").collect()
    assert sorted((r.datetime_utc or "", r.value, r.alerted_at.minute) for r in got) == [
        ("", 6.0, 2), ("a", 7.0, 1), ("b", 8.0, 0)]


def test_preview_comes_in_one_order(spark):
    rows = [(i % 30, city, None, None) for i in range(60) for city in ("b", None)]
    frame = spark.createDataFrame(rows, schemas.WATCHLIST)
    for shuffled in (frame, frame.repartition(7)):
        got = [(r.location_id, r.City) for r in catalog.preview_watchlist(shuffled, 25).collect()]
        assert got == sorted(((i, c) for i, c, *_ in rows), key=lambda r: (r[0], r[1] or ""))[:25]


def test_estimates_keep_their_error(spark):
    frame = spark.range(40_000).selectExpr(
        "id % 700 AS location_id", "'x' AS location_name", "'A' AS City", "id % 9000 AS sensor_id",
        "'co ppb' AS sensor_name", "date_format(timestamp_seconds(1756684800 + id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS datetime_utc",
        "'' AS datetime_local", "double(id) AS value", "'1' AS run_id")
    row = analytics.approx_percentiles(frame).collect()[0]
    assert row.n == 40_000
    assert all(abs(found - share * 40_000) <= 40 for found, share in ((row.p50, .5), (row.p90, .9), (row.p98, .98)))
    day = analytics.approx_distinct_sensors(frame).collect()[0]
    assert abs(day.n_locations / 700 - 1) < 0.05
