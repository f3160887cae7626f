"""Jobs that fetch and write, and long series, on rows made up for the tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from airlens import schemas
from airlens.operators import catalog
from airlens.plans import jobs
from airlens.sources import files

WATCHED = [(1, "A", "x, \"y\"", [(7, "pm25 µg/m³")]), (2, None, None, None), (2, "", " z ", [])]
START = datetime(2025, 9, 1, 2, 0, 0, 900_000, timezone(timedelta(hours=2)))


def answer(request, headers, timeout):
    """Location 1 measures, every other one is unavailable."""
    if request["location_id"] != 1:
        return 503, None
    at = {"utc": "2025-09-01T00:00:00Z", "local": "2025-09-01T02:00:00+02:00"}
    return 200, json.dumps({"results": [{"sensorsId": 7, "value": 4.5, "datetime": at}]})


def test_watchlist_file_round_trip(spark, scratch):
    for name, rows in (("some", WATCHED), ("none", [])):
        files.write_watchlist(spark.createDataFrame(rows, schemas.WATCHLIST), f"{scratch}/{name}")
        got = files.read_watchlist(spark, f"{scratch}/{name}").collect()
        assert sorted(map(repr, got)) == sorted(
            map(repr, spark.createDataFrame(rows, schemas.WATCHLIST).collect()))


def test_readings_run_is_repeatable_and_survives_failures(spark, scratch):
    watchlist = spark.createDataFrame(WATCHED, schemas.WATCHLIST)

    def run(start, transport=answer):
        rows = jobs.collect_readings(spark, watchlist, "made-up-key", scratch, start,
                                     transport=transport, retries=0).collect()
        return [(r.run_id, r.sensor_id, r.value) for r in rows]
    assert run(START) == run(START) == [("20250901000000", 7, 4.5)]
    assert [r.location_id for r in spark.read.parquet(f"{scratch}/failures").collect()] == [2]
    assert run(START + timedelta(hours=6), lambda *_: (503, None)) == []
    assert files.read_history(spark, f"{scratch}/history").count() == 1


def test_first_run_without_answers_or_key(spark, scratch):
    watchlist = spark.createDataFrame(WATCHED, schemas.WATCHLIST)
    with pytest.raises(ValueError, match="API key"):
        jobs.collect_readings(spark, watchlist, None, f"{scratch}/a")
    assert jobs.collect_readings(spark, watchlist, "made-up-key", f"{scratch}/b", START, retries=0,
                                 transport=lambda *_: (503, None)).count() == 0
    assert jobs.collect_readings(spark, watchlist.limit(0), "made-up-key", f"{scratch}/c", START,
                                 transport=answer).count() == 0


def test_every_missing_page_is_named(spark):
    def page(country, number, found=60, status=200):
        body = json.dumps({"meta": {"found": found, "limit": 10}, "results": []})
        return {"response_id": number, "crawl_id": "c", "country_id": country, "page": number,
                "status": status, "body": body, "fetched_at": datetime(2025, 9, 1)}
    rows = [page(1, 1), page(1, 3), page(1, 4, status=503), page(2, 2), page(3, 1, found="many"),
            page(4, 1, found=0)]
    got = catalog.crawl_problems(spark.createDataFrame(rows, schemas.LOCATION_PAGES)).collect()
    assert sorted((r.country_id, r.page, r.problem) for r in got) == [
        (1, 2, "no usable response"), (1, 4, "no usable response"), (1, 5, "no usable response"),
        (1, 6, "no usable response"), (2, 1, "no usable page 1"), (3, 1, "unusable page 1 metadata")]
