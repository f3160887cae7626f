"""Late data, incomplete crawls, file round trips and coverage on rows made up for the tests."""

import glob
import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airlens import schemas
from airlens.models.profiles import level_forecast
from airlens.operators import analytics, catalog, coverage, series
from airlens.sources import files
from airlens.streaming import jobs

T0 = datetime(2025, 9, 1)
LIMITS = "parameter string, unit string, threshold double"


def response(response_id, run="20250901000000", location=1, results=(), at=T0, status=200):
    body = json.dumps({"results": [
        {"sensorsId": s, "locationsId": location, "value": v, "datetime": {"utc": u, "local": u}}
        for s, v, u in results]})
    return {"response_id": response_id, "run_id": run, "location_id": location, "url": "u",
            "status": status, "body": body if status == 200 else None, "fetched_at": at}


def history(spark, rows):
    """(run_id, sensor, time, value) as stored readings of one location."""
    return spark.createDataFrame(
        [{"location_id": 1, "sensor_id": s, "sensor_name": "pm25 µg/m³", "City": "A",
          "datetime_utc": t, "value": v, "run_id": run} for run, s, t, v in rows],
        "location_id long, location_name string, City string, sensor_id long, sensor_name string, "
        "datetime_utc string, datetime_local string, value double, run_id string")


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, schemas.LATEST_RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def test_late_failures_count_and_copies_count_once(spark, scratch):
    source, cp, out = (f"{scratch}/{name}" for name in ("in", "cp", "out"))
    for rows in ([response(1, status=503, at=T0 + timedelta(days=5))], [response(2, status=503)],
                 [response(2, status=503), response(3, location=2, status=503)]):
        arrive(spark, source, rows)
        jobs.stream_failure_monitor(spark, source, cp, out).awaitTermination()
    assert [(r.n_responses, r.n_locations) for r in jobs.read_failure_counts(spark, out).collect()] == [(3, 2)]


def test_superseded_runs_leave_no_readings_or_failures(spark, scratch):
    watchlist = spark.createDataFrame([(1, "A", "x", [(7, "pm25 µg/m³")])], schemas.WATCHLIST)
    source, cp, archive, out, failures = (f"{scratch}/{n}" for n in ("in", "cp", "archive", "out", "bad"))

    def step(*rows):
        arrive(spark, source, list(rows))
        jobs.stream_latest_readings(spark, watchlist, source, cp, archive, out, failures).awaitTermination()
        return [sorted(r.run_id for r in jobs.read_streamed(spark, path).collect()) for path in (out, failures)]
    later = T0 + timedelta(hours=1)
    first = response(1, results=[(7, 1.5, "2025-09-01T00:00:00Z")])
    assert step(first, response(2, run="20250901060000", status=503)) == [
        ["20250901000000"], ["20250901060000"]]
    assert step(response(3, at=later), response(4, run="20250901060000", at=later)) == [[], []]


def test_incomplete_crawls_always_fail(spark):
    page = {"crawl_id": "20250901000000", "country_id": 1, "url": "u", "fetched_at": T0}
    failed = {**page, "response_id": 1, "page": 1, "status": 503}
    found = json.dumps({"meta": {"found": 30, "limit": 25}, "results": []})
    first_only = {**page, "response_id": 2, "page": 1, "status": 200, "body": found}
    selection = spark.createDataFrame([(1, "A")], "location_id long, City string")
    for row in (failed, first_only):
        pages = spark.createDataFrame([row], schemas.LOCATION_PAGES)
        for job in (catalog.sensor_catalog, lambda p: catalog.build_watchlist(p, selection)):
            with pytest.raises(Exception, match="incomplete crawl"):
                job(pages).collect()
        with pytest.raises(catalog.IncompleteCrawlError):
            catalog.check_complete(pages)


def test_csv_keeps_every_text(spark, scratch):
    texts = [None, "", " outer ", 'a "quoted", text', "two\nlines", "\\", '""']
    rows = spark.createDataFrame([{"location_id": i, "City": text, "location_name": text}
                                  for i, text in enumerate(texts)], schemas.READINGS)
    files.write_readings(rows, f"{scratch}/csv")
    stored = files.read_readings(spark, f"{scratch}/csv").orderBy("location_id").collect()
    assert [(r.City, r.location_name) for r in stored] == [(text, text) for text in texts]


def test_a_large_run_is_split_and_replaced_alone(spark, scratch):
    rows = history(spark, []).unionByName(spark.range(200_000).selectExpr(
        "id AS location_id", "uuid() AS City", "'20250901000000' AS run_id"), allowMissingColumns=True)
    other = history(spark, [("20250901060000", 1, "2025-09-01T00:00:00Z", 1.0)])
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        files.write_snapshot(rows.unionByName(other), scratch)
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch}/run_id=20250901000000/*.parquet")) > 1
    files.write_snapshot(rows.limit(5), scratch)
    assert files.read_history(spark, scratch).count() == 6


def test_hourly_means_count_each_measurement_once(spark):
    """Readings made up for the test: copies, nulls, unreadable times and runs, and two sensors."""
    run, late = "20250901060000", "20250901070000"
    rows = history(spark, [
        (run, 1, "2025-09-01T00:10:00Z", 1.0), (late, 1, "2025-09-01T00:10:00Z", 3.0),
        (late, 1, "2025-09-01T00:10:00Z", 5.0), (late, 1, "2025-09-01T00:10:00Z", None),
        (run, 1, "2025-09-01T00:50:00Z", 9.0), (run, 1, "2025-09-01T00:55:00Z", None),
        (run, 1, "2025-09-01T01:00:00Z", 8.0), (late, 1, "2025-09-01T01:00:00Z", None),
        (run, 1, "2025-09-01T02:59:59Z", 11.0), ("run", 1, "2025-09-01T03:00:00Z", 1.0),
        (run, 1, "2025-09-01", 1.0), (run, 1, None, 1.0), (run, 2, "2025-09-01T05:00:00Z", None),
        (run, 3, "2025-09-01T01:30:00Z", 4.0), (run, 3, "2025-09-01T06:30:00Z", 4.0)])
    filled = series.hourly_series_filled(rows).orderBy("sensor_id", "hour").collect()
    assert [(r.sensor_id, r.hour.hour, r.value, r.source) for r in filled] == [
        (1, 0, 7.0, "measured"), (1, 1, 9.0, "filled"), (1, 2, 11.0, "measured"), (3, 1, 4.0, "measured")]
    assert series.hourly_series_filled(rows.limit(0)).count() == 0


def test_hours_above_limits_by_city(spark):
    """Readings made up for the test: shared hours, a city without a name, and a sensor without a unit."""
    run = "20250901060000"
    rows = history(spark, [(run, s, f"2025-09-01T0{h}:00:00Z", v) for s, h, v in [
        (1, 0, 10.0), (1, 1, 2.0), (1, 2, 10.0), (2, 1, 1.0), (2, 2, 9.0), (3, 4, 9.0), (4, 4, 99.0)]])
    rows = (rows.withColumn("City", F.when(F.col("sensor_id") != 3, F.col("City")))
            .withColumn("sensor_name", F.when(F.col("sensor_id") == 4, "pm25").otherwise(F.col("sensor_name"))))
    limits = spark.createDataFrame([("pm25", "µg/m³", 8.0), ("pm25", "µg/m³", 50.0), ("co", "ppb", 1.0)], LIMITS)
    found = coverage.city_exceedance_hours(rows.unionByName(rows), limits).collect()
    assert sorted((r.City or "", r.threshold, r.sensor_hours, r.sensor_hours_above, r.hours_above) for r in found) == [
        ("", 8.0, 1, 1, 1), ("", 50.0, 1, 0, 0), ("A", 8.0, 5, 3, 2), ("A", 50.0, 5, 0, 0)]


def test_short_series_have_a_forecast(spark):
    days = [(f"202509{d:02}120000", 1, f"2025-09-{d:02}T00:00:00Z", 20.0) for d in range(1, 20)]
    short = history(spark, [("20250903120000", 2, "2025-09-03T00:00:00Z", 50.0)]).replace("A", "B", "City")
    found = {r.City: r for r in level_forecast(history(spark, days).unionByName(short)).collect()}
    assert found["A"].forecast_day == date(2025, 9, 20) and abs(found["A"].forecast - 20) < 2
    assert found["B"].forecast_day == date(2025, 9, 4) and abs(found["B"].forecast - 50) < 5


def test_run_labels_uptime_and_catalog_coverage(spark):
    runs = spark.createDataFrame([response(1, at=datetime(2025, 9, 1, 0, 0, 7, 999_999)),
                                  response(2, at=T0 + timedelta(hours=1))], schemas.LATEST_RESPONSES)
    assert [r.run_label for r in coverage.stamp_run(runs).collect()] == ["20250901000007"]
    watchlist = spark.createDataFrame([(1, "A", "x", [(7, "a"), (8, "b"), (7, "a"), (None, "c")]),
                                       (2, None, "y", [(9, "d")]), (3, "A", "z", None)], schemas.WATCHLIST)
    rows = history(spark, [("20250901000500", 7, "2025-08-31T00:05:00Z", 1.0),
                           ("20250901050000", 7, "2025-09-01T05:00:00Z", 1.0),
                           ("20250901180000", 7, "2025-08-31T17:59:59Z", 1.0),
                           ("20250901180000", 8, "2025-09-01T18:00:00Z", None)])
    uptime = {r.sensor_id: (r.n_scheduled, r.n_fresh, r.uptime)
              for r in coverage.sensor_uptime(watchlist, rows).collect()}
    assert uptime == {7: (4, 1, 0.25), 8: (4, 0, 0.0), 9: (4, 0, 0.0)}
    listing = spark.createDataFrame([(1, "x", [(7, "other name")])], schemas.CATALOG)
    assert {r.City: tuple(r[1:]) for r in coverage.catalog_coverage(watchlist, listing).collect()} == {
        "A": (2, 1, 0, 0.5), None: (1, 1, 1, 0.0)}


def test_trends_by_grain_and_watchlists_by_city(spark):
    run = "20250920000000"
    rows = history(spark, [(run, 1, "2025-09-01T05:10:00Z", 1.0), (run, 1, "2025-09-01T05:50:00Z", 3.0),
                           (run, 1, "2025-09-07T00:00:00Z", 5.0), (run, 1, "2025-09-08T00:00:00Z", 7.0)])
    counts = {grain: sorted(r.n for r in analytics.trend(rows, grain=grain).collect())
              for grain in ("hour", "day", "week", "month")}
    assert counts == {"hour": [1, 1, 2], "day": [1, 1, 2], "week": [1, 3], "month": [4]}
    results = [{"id": i, "name": "x", "sensors": []} for i in (1, 2)]
    page = {"response_id": 1, "crawl_id": run, "country_id": 1, "page": 1, "url": "u", "status": 200,
            "fetched_at": T0, "body": json.dumps({"meta": {"found": 2, "limit": 25}, "results": results})}
    selection = spark.createDataFrame([(1, "A"), (2, "B")], "location_id long, City string")
    pages = spark.createDataFrame([page], schemas.LOCATION_PAGES)
    assert [r.City for r in catalog.build_watchlist(pages, selection, ["B"]).collect()] == ["B"]
