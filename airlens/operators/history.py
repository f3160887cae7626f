"""The snapshot history: every run's readings, stored as run partitions.

A quiet sensor's last reading comes back in every later run, some runs are
stored twice and a location listed twice doubles its readings. Statistics
therefore count each measurement once: ``dedup_measurements`` keeps, per
(location_id, sensor_id, datetime_utc), the row of the newest run (then the
greatest value). The remaining helpers slice and profile the history.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import (first_of_each, mark_first, offset_minutes, parameter_of,
                               run_instant, unit_of, utc_hour, utc_instant)

SENSOR = ["location_id", "sensor_id"]
MEASUREMENT_KEY = [*SENSOR, "datetime_utc"]
# Ties beyond (run_id, value) are broken on the remaining columns so that the
# kept row never depends on the order rows arrive in. Those that most statistics
# need come first, so that leaving out the later ones changes no choice.
_DEDUP_ORDER = ["run_id", "value", "sensor_name", "City", "datetime_local", "location_name"]


def by_location(rows: DataFrame) -> DataFrame:
    """Deal rows by location, so that what follows per location or sensor needs no other shuffle.

    A run stores a location's readings side by side. Dealt by sensor they would part;
    together, the labels and times that they share take little room in the shuffle.
    Columns that differ from sensor to sensor come last for the same reason.
    """
    apart = [name for name in ("sensor_id", "value", "sensor_name") if name in rows.columns]
    return rows.select(*(name for name in rows.columns if name not in apart), *apart).repartition("location_id")


def dedup_measurements(history: DataFrame, columns: Collection[str] | None = None,
                       run_stats: bool = False) -> DataFrame:
    """One row per measurement key, the newest run winning, then the greatest value.

    ``columns`` names what to keep beside the key, run and value (by default
    everything), so that nothing else is shuffled.

    Rows without ``datetime_utc`` are dropped. With ``run_stats`` the result
    also has ``first_run_id`` and ``n_runs`` (distinct runs carrying the key).

    Few measurements have copies, so rows aren't combined before their shuffle. They
    are dealt by location, or by sensor if they carry no labels: what follows per
    sensor needs no further shuffle.
    """
    rows = history.filter(F.col("datetime_utc").isNotNull())
    if columns is not None:
        rows = rows.select(*MEASUREMENT_KEY, "run_id", "value", *columns)
    if columns is None or len(columns):
        rows = by_location(rows)
    order = [F.desc_nulls_last(name) for name in _DEDUP_ORDER if name in rows.columns]
    marked = mark_first(rows, SENSOR, ["datetime_utc"], order)
    if run_stats:
        copies = Window.partitionBy(*MEASUREMENT_KEY)
        marked = marked.withColumns({
            "first_run_id": F.min("run_id").over(copies),
            "n_runs": F.size(F.collect_set("run_id").over(copies)).cast("bigint")})
    return marked.filter("_first").drop("_first")


def sensor_values(history: DataFrame, hourly: bool = False) -> DataFrame:
    """(location_id, sensor_id, observed_at, value) of measurements with a readable time, each once.

    The newest run wins, then the greatest value. Times are read before the shuffle:
    an instant takes a third of the room of its text, there and when rows are sorted.

    With ``hourly``, rows also have their UTC ``hour`` and are sorted by it within their
    sensor, so that windows over a sensor's hours need no other sort.
    """
    rows = history.select(*SENSOR, "value", utc_instant("datetime_utc").alias("observed_at"), "run_id")
    together = SENSOR
    if hourly:  # added after the shuffle
        rows = rows.repartition(*SENSOR).withColumn("hour", utc_hour("observed_at"))
        together = [*SENSOR, "hour"]
    order = [F.desc_nulls_last("run_id"), F.desc_nulls_last("value")]
    return (first_of_each(rows, together, ["observed_at"], order).filter(F.col("observed_at").isNotNull())
            .drop("run_id"))


def labelled_measurements(history: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Measurement keys with ``value`` and ``labels``, each measurement once.

    The newest run wins, then the greatest value, then the smallest labels in
    the given order; nulls lose each time. Only these columns are shuffled, once: a
    location's rows come to one task, so that grouping by it needs no further shuffle.
    """
    value = (F.col("value") + F.lit(0.0)).alias("value")  # -0.0 becomes 0.0
    rows = history.filter(F.col("datetime_utc").isNotNull()).select(*MEASUREMENT_KEY, "run_id", value, *labels)
    order = [F.desc_nulls_last("run_id"), F.desc_nulls_last("value"), *(F.asc_nulls_last(name) for name in labels)]
    return first_of_each(by_location(rows), SENSOR, ["datetime_utc"], order).drop("run_id")


def dedup_history(history: DataFrame) -> DataFrame:
    out = dedup_measurements(history, run_stats=True)
    return out.select("location_id", "sensor_id", "datetime_utc", "location_name", "City",
                      "sensor_name", "datetime_local", "value", "run_id", "first_run_id",
                      "n_runs")


def filter_sensors(history: DataFrame, sensor_ids) -> DataFrame:
    """Rows of the given sensors, unchanged and with repeats.

    ``sensor_ids`` is either a small collection of ids (a pushed-down IN
    filter) or a DataFrame with a ``sensor_id`` column (a semi join, so the
    set may be as large as the data).
    """
    if isinstance(sensor_ids, DataFrame):
        ids = sensor_ids.select("sensor_id").filter(F.col("sensor_id").isNotNull())
        return history.join(ids, "sensor_id", "left_semi").select(*history.columns)
    return history.filter(F.col("sensor_id").isin(list(sensor_ids)))


def sensors_named(history: DataFrame, prefix: str) -> DataFrame:
    """Distinct sensor ids whose name starts with ``prefix``."""
    return (history.filter(F.col("sensor_name").startswith(prefix))
            .select("sensor_id").distinct())


def _utc_text(instant: str) -> str:
    return instant.replace("+00:00", "Z")


def filter_history(history: DataFrame, start: str | None = None, end: str | None = None,
                   sensor_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Rows observed in ``[start, end)``, with ``observed_at`` added.

    ``start`` and ``end`` are ``yyyy-MM-ddTHH:mm:ssZ`` texts. Readable times
    have a fixed-width format, so the same bounds compared as text are a
    superset filter that Parquet can use with its row-group statistics; the
    exact test on the parsed instant follows.
    """
    out = history
    if start is not None:
        out = out.filter(F.col("datetime_utc") >= F.lit(_utc_text(start)))
    if end is not None:
        out = out.filter(F.col("datetime_utc") < F.lit(_utc_text(end)))
    out = out.withColumn("observed_at", utc_instant("datetime_utc")).filter(
        F.col("observed_at").isNotNull())
    if start is not None:
        out = out.filter(F.col("observed_at") >= utc_instant(F.lit(_utc_text(start))))
    if end is not None:
        out = out.filter(F.col("observed_at") < utc_instant(F.lit(_utc_text(end))))
    if sensor_ids is not None:
        out = filter_sensors(out, sensor_ids)
    return out


def latest_per_sensor(history: DataFrame) -> DataFrame:
    """Each sensor's most recent measurement by observation time.

    Ties go to the newest run, then the greatest value. Rows are dealt by location before
    they are sorted, so that no task sorts as much as a large file holds.
    """
    timed = history.withColumn("observed_at", utc_instant("datetime_utc")) \
        .filter(F.col("observed_at").isNotNull())
    order = ["observed_at", "run_id", "value", "datetime_local", "City", "location_name", "sensor_name"]
    picked = first_of_each(by_location(timed.select(*SENSOR, *order)), SENSOR, [], [F.desc_nulls_last(name) for name in order])
    return picked.select("location_id", "sensor_id", "location_name", "City", "sensor_name",
                         "observed_at", "value", "run_id")


def split_sensor_names(history: DataFrame) -> DataFrame:
    """Each distinct sensor name with its parameter and unit."""
    names = history.select("sensor_name").filter(F.col("sensor_name").isNotNull()).distinct()
    return names.select("sensor_name", parameter_of("sensor_name").alias("parameter"),
                        unit_of("sensor_name").alias("unit"))


def parse_reading_times(history: DataFrame) -> DataFrame:
    """Each distinct (datetime_utc, datetime_local) with its instant and offset."""
    pairs = history.select("datetime_utc", "datetime_local").distinct()
    return pairs.select("datetime_utc", "datetime_local",
                        utc_instant("datetime_utc").alias("observed_at"),
                        offset_minutes("datetime_local").alias("offset_minutes"))


def run_coverage(history: DataFrame) -> DataFrame:
    """Per run and City: rows, sensors, sensors with a value, locations.

    Counted in stages (per sensor, per location, per run and City), each
    combined on the map side, instead of several distinct counts at once.
    """
    per_sensor = history.groupBy("run_id", "City", "location_id", "sensor_id").agg(
        F.count("*").alias("_rows"), F.count("value").alias("_values"))
    per_location = per_sensor.groupBy("run_id", "City", "location_id").agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_sensors"),
        F.count(F.when(F.col("_values") > 0, 1)).alias("_valued"))
    return per_location.groupBy("run_id", "City").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_sensors").cast("bigint").alias("n_sensors"),
        F.sum("_valued").cast("bigint").alias("n_valued"),
        F.count("*").cast("bigint").alias("n_locations"))


def stale_readings(history: DataFrame, max_age_hours: float = 24.0) -> DataFrame:
    """Readings already older than ``max_age_hours`` when their run ran, or
    dated after their run."""
    run_at = run_instant("run_id")
    observed = utc_instant("datetime_utc")
    timed = history.select("location_id", "sensor_id", "run_id", "value",
                           run_at.alias("_run_at"), observed.alias("observed_at"))
    age = (F.unix_micros("_run_at") - F.unix_micros("observed_at")) / F.lit(3_600_000_000.0)
    return (timed.filter(F.col("_run_at").isNotNull() & F.col("observed_at").isNotNull())
            .withColumn("age_hours", age)
            .filter((F.col("age_hours") > max_age_hours) | (F.col("age_hours") < 0))
            .select("location_id", "sensor_id", "run_id", "observed_at", "value", "age_hours"))


def repeated_readings(history: DataFrame) -> DataFrame:
    """Measurement keys stored by two or more distinct runs.

    Only keys with copies are grouped; their sets of runs and values are bounded by
    the number of runs.
    """
    rows = (history.filter(F.col("datetime_utc").isNotNull())
            .select(*MEASUREMENT_KEY, "run_id", "value"))
    series = Window.partitionBy(*SENSOR).orderBy("datetime_utc")
    time = F.col("datetime_utc")
    copied = (rows.withColumn("_copied", time.eqNullSafe(F.lag(time).over(series))
                              | time.eqNullSafe(F.lead(time).over(series))).filter("_copied"))
    per_key = copied.groupBy(*MEASUREMENT_KEY).agg(
        F.size(F.collect_set("run_id")).cast("bigint").alias("n_runs"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.size(F.collect_set("value")).cast("bigint").alias("n_values"))
    return per_key.filter(F.col("n_runs") >= 2)
