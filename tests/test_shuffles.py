"""How often statistics move the history between tasks, read from their plans."""

import glob
import re

import pytest
from pyspark.sql import functions as F

from airlens import schemas
from airlens.models import profiles
from airlens.operators import analytics, coverage, series
from airlens.operators import history as stored_history
from airlens.sources import files


@pytest.fixture
def readings(spark, scratch):
    """Readings made up for the test: two sensors, four runs."""
    rows = [(1, "Mill", "A", s, "pm25 µg/m³", f"2025-03-0{d}T05:00:00Z", f"2025-03-0{d}T05:00:00+00:00", d * 1.5,
             f"2025030{d}060000") for s in (1, 2) for d in (1, 2, 3, 4)]
    spark.createDataFrame(rows, schemas.HISTORY).coalesce(1).write.parquet(f"{scratch}/readings")
    return spark.read.parquet(f"{scratch}/readings")


@pytest.fixture
def limits(spark, scratch):
    """One limit made up for the test."""
    (spark.createDataFrame([("pm25", "µg/m³", 2.0)], "parameter string, unit string, threshold double")
     .write.parquet(f"{scratch}/limits"))
    return spark.read.parquet(f"{scratch}/limits")


@pytest.fixture
def plan(capsys):
    def lines(frame):
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out.splitlines()
    return lines


def shuffles(lines, of="hashpartitioning(location_id"):
    return sum(f"Exchange {of}" in line for line in lines)


def sorts_before_shuffle(lines):
    """Whether a task sorts what it read: plans list the first steps last."""
    last = max(i for i, line in enumerate(lines) if " Exchange " in line)
    return any("Sort" in line for line in lines[last:])


def test_dashboard_levels_shuffle_once(readings, plan):
    lines = plan(analytics.dashboard_levels(readings))
    assert shuffles(lines, "hashpartitioning") == 1 and not sorts_before_shuffle(lines)


def test_levels_know_one_zero(readings):
    lowest = analytics.dashboard_levels(readings.withColumn("value", F.lit(-0.0))).select("min_value")
    assert {str(row.min_value) for row in lowest.collect()} == {"0.0"}


def test_hours_above_limits_do_not_shuffle_the_filled_series(readings, limits, plan):
    lines = plan(coverage.city_exceedance_hours(readings, limits))
    assert shuffles(lines) == 2 and not sorts_before_shuffle(lines)


def test_filled_series_is_not_sorted_to_be_joined(readings, limits, plan):
    """Only the stored readings are sorted: once for the series, once for the labels."""
    lines = plan(coverage.city_exceedance_hours(readings, limits))
    assert sum("- Sort [" in line for line in lines) == 2


def test_hours_within_a_limit_are_not_shuffled_one_by_one(readings, limits, plan):
    lines = plan(coverage.city_exceedance_hours(readings, limits))
    assert not any("Exchange hashpartitioning" in line and "hour#" in line for line in lines)


def test_snapshots_can_be_compressed_csv(spark, readings, scratch):
    files.write_snapshot(readings, f"{scratch}/history", fmt="csv", compression="gzip")
    assert glob.glob(f"{scratch}/history/run_id=*/*.csv.gz")
    back = files.read_history(spark, f"{scratch}/history", fmt="csv").select(*readings.columns)
    assert sorted(back.collect()) == sorted(readings.collect())


def test_measurements_shuffle_once(readings, plan):
    lines = plan(stored_history.dedup_history(readings))
    assert shuffles(lines, "hashpartitioning") == 1 and not sorts_before_shuffle(lines)


def test_paired_sensors_are_not_shuffled_to_be_joined(readings, plan):
    lines = plan(analytics.sensor_agreement(readings))
    assert shuffles(lines, "hashpartitioning") == 1 and not sorts_before_shuffle(lines)


def test_filled_series_reads_the_history_once(readings, plan):
    assert shuffles(plan(series.hourly_series_filled(readings)), "hashpartitioning") == 1


def test_filled_series_sorts_the_history_once(readings, plan):
    """Each further sort or table of hours would take memory beside the first."""
    lines = plan(series.hourly_series_filled(readings))
    assert sum("- Sort [" in line for line in lines) == 1 and "Aggregate" not in "".join(lines)


def test_anomaly_scores_shuffle_once(readings, plan):
    assert shuffles(plan(profiles.anomaly_scores(readings)), "hashpartitioning") == 1


def test_latest_measurements_are_dealt_before_they_are_sorted(readings, plan):
    assert not sorts_before_shuffle(plan(stored_history.latest_per_sensor(readings)))


def test_trailing_means_shuffle_once(readings, plan):
    assert shuffles(plan(analytics.rolling_24h_mean(readings)), "hashpartitioning") == 1


def test_repeated_readings_are_dealt_before_they_are_combined(readings, plan):
    lines = plan(stored_history.repeated_readings(readings))
    last = max(i for i, line in enumerate(lines) if " Exchange " in line)
    assert not any("Aggregate" in line for line in lines[last:])


def test_hourly_profile_does_not_sort_before_its_shuffle(readings, plan):
    assert not sorts_before_shuffle(plan(analytics.hourly_profile(readings)))


def dealt_by_location(lines):
    """Whether the history's only shuffle keeps a location's readings side by side."""
    dealt = [line for line in lines if "Exchange hashpartitioning(location_id" in line]
    return len(dealt) == 1 and re.search(r"\(location_id#\d+L?, \d+\)", dealt[0]) is not None


@pytest.mark.parametrize("statistic", [
    stored_history.dedup_history, stored_history.latest_per_sensor,
    analytics.hourly_profile])
def test_labelled_readings_are_dealt_by_location(readings, plan, statistic):
    assert dealt_by_location(plan(statistic(readings)))


@pytest.mark.parametrize("statistic", [
    series.hourly_series_filled, profiles.anomaly_scores, analytics.rolling_24h_mean])
def test_series_are_shuffled_with_instants_instead_of_texts(readings, plan, statistic):
    lines = plan(statistic(readings))
    last = max(i for i, line in enumerate(lines) if " Exchange " in line)
    sent = next(line for line in lines[last:] if "Project [" in line)
    assert "AS observed_at" in sent and "struct(" not in sent


def test_three_sensors_of_a_place_are_paired_without_a_join(spark, readings, plan):
    """Readings made up for the test: sensors 1 to 3 measure 1, 2 and 3 times the day."""
    first = readings.filter("sensor_id = 1").withColumn("value", F.dayofmonth(F.to_date(F.substring("datetime_utc", 1, 10))).cast("double"))
    three = first.drop("sensor_id").crossJoin(spark.range(1, 4).toDF("sensor_id")).withColumn(
        "value", F.col("value") * F.col("sensor_id")).select(*readings.columns)
    pairs = analytics.sensor_agreement(three)
    assert "Join" not in "".join(plan(analytics.sensor_agreement(readings)))
    assert sorted((r.sensor_a, r.sensor_b, r.n, r.avg_a, r.avg_b, r.mean_abs_diff) for r in pairs.collect()) == [
        (1, 2, 4, 2.5, 5.0, 2.5), (1, 3, 4, 2.5, 7.5, 5.0), (2, 3, 4, 5.0, 7.5, 2.5)]
