"""Bodies, files and requests on input made up for the tests."""

import json
import os
import time
from datetime import datetime, timedelta, timezone
from email.utils import format_datetime

import pytest

from airlens import schemas
from airlens.operators import catalog
from airlens.plans import jobs
from airlens.sources import files, http

BODIES = {'{"results": []}': "ok", ' \n{"results": [], "meta": {"a": "}"}} \n': "ok",
          '{"results": []} x}': "malformed", '{"results": []}{"a": 1}': "malformed",
          '{"results": []} trailing': "malformed", '{"results": []}, {"b": 1}': "malformed",
          '{"results": []}]': "malformed", '[{"results": []}]': "malformed", '"text"': "malformed",
          '{"results": [': "malformed", "": "malformed", "{}": "missing_results",
          '{"results": 1}': "missing_results", '{"results": [1, {"value": "x"}]}': "ok"}


def test_page_metadata_of_exactly_one_object(spark):
    good = '{"meta": {"found": 60, "limit": "25"}}'
    rows = [(i, "c", i, 1, "u", 200, good + behind, None, datetime(2025, 9, 1))
            for i, behind in enumerate(["", " \n", " trailing", " x}", '{"a": 1}'])]
    got = catalog.page_meta(spark.createDataFrame(rows, schemas.LOCATION_PAGES)).collect()
    assert sorted((r.country_id, r.found, r.page_limit) for r in got) == [(0, 60, 25), (1, 60, 25)]


TEXTS = ["\\N", None, "", "\\", "\\\\N", "\\n", "line\nbreak\r\n", "\n", ' "q", ', "\\\n\\r\\\\", "µg/m³", "N"]


@pytest.mark.parametrize("single", [False, True])
def test_every_text_survives_csv(spark, scratch, single):
    rows = [(i, text, text, i, text, None, text, 0.1 + i) for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, schemas.READINGS)
    files.write_readings(frame, f"{scratch}/readings", single)
    assert sorted(map(tuple, files.read_readings(spark, f"{scratch}/readings").collect())) == rows
    files.write_snapshot(frame.selectExpr("*", "'007' AS run_id"), f"{scratch}/history", "csv")
    stored = files.read_history(spark, f"{scratch}/history", "csv").collect()
    assert sorted(map(tuple, stored)) == [(*row, "007") for row in rows]


def test_one_large_csv_file_gives_several_tasks(spark, scratch):
    rows = spark.range(20_000).selectExpr("id AS location_id", "'a\nb' AS location_name").selectExpr(
        *(f.name if f.name in ("location_id", "location_name") else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
          for f in schemas.READINGS))
    files.write_readings(rows, scratch + "/one", single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = files.read_readings(spark, scratch + "/one")
        assert read.rdd.getNumPartitions() > 3
        assert read.filter("location_name = 'a\nb'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_request_rate_holds_for_all_tasks(spark, scratch):
    def note(request, headers, timeout):
        with open(os.path.join(scratch, str(time.time_ns())), "w"):
            return 200, "{}"
    requests = spark.range(24).selectExpr("id AS location_id", "concat('u', id) AS url")
    fetched = http.fetch_responses(requests, "made-up-key", transport=note, concurrency=4,
                                   requests_per_second=20)
    assert {r.status for r in fetched.collect()} == {200}
    sent = sorted(int(name) / 1e9 for name in os.listdir(scratch))
    assert len(sent) == 24
    assert all(b - a > 0.9 for a, b in zip(sent, sent[20:], strict=False))  # 21 need a second


def test_retry_after_is_obeyed(spark, scratch):
    def busy(request, headers, timeout):
        """Busy at first; asks for one second, or for a wait that is too long."""
        path = os.path.join(scratch, request["url"])
        with open(path, "a") as log:
            log.write(f"{time.time()}\n")
        with open(path) as log:
            first = len(log.readlines()) == 1
        return (429, None, {"retry-after": request["url"]}) if first else (200, "{}", {})
    requests = spark.createDataFrame([("1",), ("9999",)], "url string")
    got = http.fetch_responses(requests, "made-up-key", transport=busy, backoff=0.0).collect()
    assert {r.url: r.status for r in got} == {"1": 200, "9999": 429}
    with open(os.path.join(scratch, "1")) as log:
        first, second = map(float, log)
    assert second - first >= 1
    later = format_datetime(datetime.now(timezone.utc) + timedelta(seconds=90), usegmt=True)
    assert 80 < http.retry_after({"Retry-After": later}) <= 90
    assert http.retry_after({"Retry-After": "soon"}) == http.retry_after({}) == 0


def answer(request, headers, timeout):
    """Location 1 measures, 3 is unavailable."""
    if request["location_id"] == 3:
        return 503, None
    at = {"utc": "2025-09-01T00:00:00Z", "local": "2025-09-01T02:00:00+02:00"}
    return 200, json.dumps({"results": [{"sensorsId": 7, "value": request["location_id"], "datetime": at}]})


def test_resumed_run_asks_only_for_what_is_missing(spark, scratch):
    watched = [(i, "A", "x", [(7, "pm25 µg/m³")]) for i in (1, 2, 3, 3)]
    watchlist = spark.createDataFrame(watched, schemas.WATCHLIST)
    start = datetime(2025, 9, 1, tzinfo=timezone.utc)
    run = "20250901000000"
    jobs.collect_readings(spark, watchlist.filter("location_id = 1"), "made-up-key", scratch, start,
                          transport=answer)
    for expected in ([2, 3], [3]):
        new = jobs.resume_run(spark, watchlist, "made-up-key", scratch, [run], transport=answer, retries=0)
        assert sorted(r.location_id for r in new.collect()) == expected
        stored = files.read_history(spark, f"{scratch}/history").collect()
        assert sorted((r.run_id, r.location_id, r.value) for r in stored) == [(run, 1, 1.0), (run, 2, 2.0)]


def listing(request, headers, timeout):
    """Three pages for country 1; country 2 never answers."""
    if request["country_id"] == 2:
        return 503, None
    page = [{"id": request["page"], "name": "x", "sensors": []}]
    return 200, json.dumps({"meta": {"found": 3, "limit": 1}, "results": page})


def test_resumed_crawl_asks_only_for_missing_pages(spark, scratch):
    def down(request, headers, timeout):
        return (503, None) if request["page"] == 2 else listing(request, headers, timeout)
    http.scan_locations(spark, [1], "made-up-key", "0900", f"{scratch}/pages", page_size=1,
                        transport=down, retries=0)
    countries = spark.createDataFrame([("0900", 1), ("0900", 2)], "crawl_id string, country_id long")
    for asked, source in (([(1, 2), (2, 1)], countries), ([], countries.filter("country_id = 1"))):
        new = jobs.resume_crawl(source, "made-up-key", scratch, page_size=1, transport=listing, retries=0)
        assert sorted((r.country_id, r.page) for r in new.collect()) == asked
        assert not os.path.exists(f"{scratch}/catalog")  # country 2 still lacks its page
    jobs.resume_crawl(countries, "made-up-key", scratch, page_size=1, retries=0,
                      transport=lambda r, *_: listing({**r, "country_id": 1}, *_))
    assert files.read_catalog(spark, f"{scratch}/catalog").count() == 6
