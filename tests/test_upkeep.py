"""Stored histories, labels and watchlists on rows made up for the tests."""

import glob

import pyarrow.parquet as pq
import pytest

from airlens import schemas
from airlens.plans import jobs


def made_up_history(spark, runs=40):
    """A reading of each of 20 sensors every day, some rows doubled, some without a time."""
    return spark.range(runs * 21).selectExpr(
        "id % 5 AS location_id", "if(id % 3 = 0, NULL, 'x') AS location_name", "'A ' AS City",
        "least(id % 21, 19) AS sensor_id", "'pm25 µg/m³' AS sensor_name",
        "if(id % 50 = 0, NULL, date_format(date_add(DATE'2025-01-01', int(id / 21) * 5), \"yyyy-MM-dd'T'00:00:00'Z'\")) AS datetime_utc",
        "CAST(NULL AS string) AS datetime_local", "id / 7.0D AS value", "lpad(int(id / 21), 6, '0') AS run_id")


def rows(frame):
    return sorted(map(tuple, frame.select(*schemas.HISTORY_COLUMNS).collect()), key=repr)


def test_faulty_readings_go_to_quarantine(spark, scratch):
    at, run = "2025-09-01T00:00:00Z", "20250901000000"
    cases = [(at, 1.0, "co ppb", run, None), (None, None, None, run, "no_time"), ("soon", 1.0, "", run, "no_time"),
             (at, None, "co ppb", run, "no_value"), (at, float("nan"), "co ppb", run, "no_value"),
             ("2025-09-01T00:00:01Z", 9999.0, "co ppb", run, "future"), ("2025-09-01T00:00:01Z", 1.0, None, "x", None),
             (at, 9999.0, "co ppb", run, "fault_code"), (at, -1.0, None, run, "negative"),
             (at, -1.0, "temperature c", run, None), (at, -1.0, "temperature", run, "negative"),
             ("2016-01-01T00:00:00Z", 0.0, "co ppb", run, None)]
    frame = spark.createDataFrame([(i, None, None, i, name, t, None, value, run_id)
                                   for i, (t, value, name, run_id, _) in enumerate(cases)], schemas.HISTORY)
    got = jobs.clean_history(spark, frame, scratch).collect()
    assert {r.sensor_id: r.reason for r in got} == {i: case[-1] for i, case in enumerate(cases)}
    assert len(got) == len(cases) and not glob.glob(f"{scratch}/history/run_id=x/*quarantine*")
    assert jobs.clean_history(spark, frame.limit(0), f"{scratch}/none").count() == 0
