"""Operators on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlens import schemas
from airlens.functions import local_hour, offset_minutes, parameter_of, unit_of, utc_instant
from airlens.operators import readings
from airlens.operators.payloads import classify
from airlens.sources import http

T0 = dt.datetime(2025, 9, 1, 0, 0)


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "20250901000000", loc, f"u{loc}", status, body, None, T0 + dt.timedelta(minutes=i))
         for i, (loc, status, body) in enumerate(rows)], schemas.LATEST_RESPONSES)


def test_classification(spark):
    bodies = [
        (1, 200, '{"results": [{"value": 1, "sensorsId": 5}]}', "ok"),
        (2, 200, '{"results": []}', "ok"),
        (3, 200, '{"results": [{"value": "abc", "sensorsId": 5}]}', "ok"),
        (4, 200, '{"results": [{"value": 1}', "malformed"),
        (5, 200, "<html>502</html>", "malformed"),
        (6, 200, "", "malformed"),
        (7, 200, None, "malformed"),
        (8, 200, '{"meta": {}}', "missing_results"),
        (9, 200, '{"results": "x"}', "missing_results"),
        (10, 503, '{"results": []}', "fetch_error"),
        (11, None, None, "fetch_error"),
    ]
    df = responses(spark, [(b[0], b[1], b[2]) for b in bodies])
    got = {r.location_id: r.kind for r in classify(df, schemas.LATEST_BODY).collect()}
    assert got == {b[0]: b[3] for b in bodies}


def test_match_is_inner_on_requested_location(spark):
    body = ('{"results": [{"datetime": {"utc": "2025-09-01T00:00:00Z", "local": "x"}, '
            '"value": 42, "sensorsId": 11, "locationsId": 999}, '
            '{"value": null, "sensorsId": 11}, {"value": 3.5, "sensorsId": null}, '
            '{"value": 7, "sensorsId": 12}]}')
    df = responses(spark, [(1, 200, body)])
    watch = spark.createDataFrame(
        [(1, "A", "loc one", [(11, "pm25 µg/m³"), (11, "pm25 µg/m³"), (13, "no2 ppb")]),
         (2, "B", "loc two", [(12, "co ppb")]), (3, "C", "none", None)], schemas.WATCHLIST)
    out = readings.latest_readings(watch, df).collect()
    # two watched copies x two measurements of sensor 11; 12 is another location's
    assert len(out) == 4
    assert sorted((r.value is None, r.value) for r in out)[0] == (False, 42.0)
    assert {r.location_id for r in out} == {1}


def test_newest_response_wins(spark):
    old = '{"results": [{"value": 1, "sensorsId": 11}]}'
    new = '{"results": []}'
    df = responses(spark, [(1, 200, old), (1, 200, new), (1, 503, None)])
    watch = spark.createDataFrame([(1, "A", "loc", [(11, "pm25 µg/m³")])], schemas.WATCHLIST)
    assert readings.latest_readings(watch, df).count() == 0


def test_names_and_times(spark):
    df = spark.createDataFrame(
        [("pm25 µg/m³", "2025-05-01T23:00:00Z", "2025-05-02T04:45:00+05:45"),
         ("temperature", "2025-05-01T23:00:00", "2025-05-01T20:00:00-03:00"),
         ("co ppb extra", None, "bad")], "n STRING, u STRING, l STRING")
    rows = df.select(parameter_of("n").alias("p"), unit_of("n").alias("un"),
                     utc_instant("u").alias("t"), offset_minutes("l").alias("o"),
                     local_hour("l").alias("h")).collect()
    assert [(r.p, r.un) for r in rows] == [("pm25", "µg/m³"), ("temperature", None),
                                           ("co", "ppb extra")]
    assert rows[0].t == dt.datetime(2025, 5, 1, 23, 0) and rows[1].t is None
    assert [r.o for r in rows] == [345, -180, None]
    assert [r.h for r in rows] == [4, 20, None]


def test_fetch_needs_key_and_retries(spark):
    calls = []

    def flaky(request, headers, timeout):
        # made-up responses standing in for the API
        calls.append(request["url"])
        if request["location_id"] == 1 and calls.count(request["url"]) == 1:
            raise TimeoutError("read timed out")
        return 200, '{"results": []}'

    requests = http.latest_requests(spark.createDataFrame(
        [(1, "A", "x", None), (2, "B", "y", None), (2, "B", "y", None)], schemas.WATCHLIST))
    with pytest.raises(ValueError):
        http.fetch_responses(requests, None, transport=flaky)
    out = http.fetch_responses(requests, "made-up-key", transport=flaky, backoff=0.0,
                               concurrency=2).collect()
    assert sorted((r.location_id, r.status, r.error) for r in out) == [(1, 200, None),
                                                                       (2, 200, None)]
    assert all(r.url.endswith(f"/locations/{r.location_id}/latest") for r in out)
