"""Model queries: nearest-centre assignment and held-out forecast accuracy."""

import pytest
from pyspark.sql import functions as F

from airlens import schemas
from airlens.models import profiles
from airlens.operators import analytics
from airlens.tables import load
from tests.conftest import data_folder


def test_clusters_cover_every_location(spark):
    h = load(spark, data_folder("sf0.01"), "readings_history")
    out = profiles.location_clusters(h, k=3)
    located = h.filter(F.col("value").isNotNull()).select("location_id").distinct().count()
    assert out.count() == located
    assert out.filter(F.col("cluster").isNull() | (F.col("distance") < 0)).count() == 0


@pytest.mark.parametrize("places", [128, 1])
def test_clusters_tell_clean_from_dirty_locations(spark, monkeypatch, places):
    monkeypatch.setattr(profiles, "OWN_PLACES", places)
    rows = [(location, "x", "A", sensor, name, f"2025-09-0{day}T00:00:00Z", None,
             (5.0 if location % 2 else 80.0) + location / 10 + day, "1")
            for location in range(12) for day in (1, 2)
            for sensor, name in enumerate(["pm25 µg/m³", "co ppb", None][:2 + location % 3 // 2])]
    rows.append((None, "x", "A", 1, "co ppb", "2025-09-01T00:00:00Z", None, 1.0, "1"))
    found = profiles.location_clusters(spark.createDataFrame(rows, schemas.HISTORY), k=2).collect()
    clusters = {row.location_id: row.cluster for row in found}
    assert clusters.keys() == set(range(12))
    assert all((clusters[i] == clusters[0]) == (i % 2 == 0) for i in clusters)
    assert all(row.distance < 2 and row.n_measurements in (4, 6) for row in found)


def test_no_measurements_give_no_clusters(spark):
    assert profiles.location_clusters(spark.createDataFrame([], schemas.HISTORY)).count() == 0


def test_forecast_beats_the_last_level_on_held_out_days(spark):
    history = load(spark, data_folder("sf0.01"), "readings_history")
    truth = analytics.city_daily_levels(history).select(
        "City", "parameter", "unit", F.col("day").alias("forecast_day"), F.col("avg_value").alias("truth"))
    model = flat = 0.0
    for day in ("2025-08-23", "2025-08-24", "2025-08-25"):
        forecast = profiles.level_forecast(history.filter(F.col("datetime_utc") < day))
        errors = forecast.join(truth.filter(F.col("forecast_day") == day),
                               ["City", "parameter", "unit", "forecast_day"]).select(
            F.sum(F.abs(F.col("forecast") - F.col("truth"))).alias("model"),
            F.sum(F.abs(F.col("last_level") - F.col("truth"))).alias("flat")).first()
        model, flat = model + errors.model, flat + errors.flat
    assert model < flat


def test_anomaly_baseline_uses_only_the_past(spark):
    rows = [(1, 1, f"2025-06-01T{h:02d}:00:00Z", 10.0 + (h % 2), "20250601230000") for h in range(20)]
    rows.append((1, 1, "2025-06-01T20:00:00Z", 100.0, "20250601230000"))
    df = spark.createDataFrame(rows, "location_id BIGINT, sensor_id BIGINT, datetime_utc STRING, "
                                     "value DOUBLE, run_id STRING").withColumns(
        {"location_name": F.lit("x"), "City": F.lit("c"), "sensor_name": F.lit("pm25 µg/m³"),
         "datetime_local": F.lit(None).cast("string")})
    out = profiles.anomaly_scores(df).orderBy("observed_at").collect()
    assert out[-1].is_anomaly and out[-1].n_baseline == 20
    assert not any(r.is_anomaly for r in out[:-1])
