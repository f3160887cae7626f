"""Dashboard statistics over the deduplicated history.

Every statistic counts each measurement once (``dedup_measurements``) and
never mixes units: levels are grouped by (parameter, unit) taken from the
sensor name. City labels are compared as exact text, so a trailing space or
a different case is a group of its own, and a null City is its own group.

Aggregations are combined on the map side before their shuffle; windows run
over already aggregated daily rows, whose size is bounded by the number of
days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import (local_hour, parameter_of, unit_of, utc_day, utc_hour,
                               utc_instant)
from airlens.functions.windows import trailing_stats
from airlens.operators.history import dedup_measurements, labelled_measurements, sensor_values

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def levels(value: str = "value"):
    """n (non-null values) and their average, minimum and maximum."""
    v = F.col(value)
    return [F.count(v).alias("n"), F.avg(v).alias("avg_value"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def measurements(history: DataFrame, columns=("City", "sensor_name")) -> DataFrame:
    """Deduplicated measurements with ``columns``, parameter and unit."""
    m = dedup_measurements(history, columns)
    return m.withColumns({"parameter": parameter_of("sensor_name"),
                          "unit": unit_of("sensor_name")})


def timed_measurements(history: DataFrame) -> DataFrame:
    """Deduplicated measurements with a readable time, its UTC day."""
    m = measurements(history).withColumn("observed_at", utc_instant("datetime_utc"))
    return m.filter(F.col("observed_at").isNotNull()).withColumn("day", utc_day("observed_at"))


def compare_cities(history: DataFrame) -> DataFrame:
    return measurements(history).groupBy("City", "parameter", "unit").agg(*levels())


def compare_sensors(history: DataFrame) -> DataFrame:
    return (measurements(history)
            .groupBy("City", "location_id", "sensor_id", "sensor_name")
            .agg(F.first("parameter").alias("parameter"), F.first("unit").alias("unit"),
                 *levels())
            .select("City", "location_id", "sensor_id", "sensor_name", "parameter", "unit",
                    "n", "avg_value", "min_value", "max_value"))


def trend(history: DataFrame, by=("sensor_id",), grain: str = "day") -> DataFrame:
    """Levels per ``by`` (a sensor by default), parameter, unit and ``grain``.

    ``grain`` is hour, day, week (by its Monday) or month (by its first day), in
    UTC, and names the column.
    """
    rows = timed_measurements(history)
    if grain == "hour":
        rows = rows.withColumn("hour", utc_hour("observed_at"))
    elif grain != "day":
        rows = rows.withColumn(grain, F.trunc("day", grain))
    return rows.groupBy(*by, "parameter", "unit", grain).agg(*levels())


def city_daily_levels(history: DataFrame) -> DataFrame:
    valued_sensor = F.when(F.col("value").isNotNull(), F.col("sensor_id"))
    return (timed_measurements(history).groupBy("City", "parameter", "unit", "day")
            .agg(F.count("value").alias("n"),
                 F.count_distinct(valued_sensor).alias("n_sensors"),
                 F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def hourly_profile(history: DataFrame) -> DataFrame:
    """Average level by the local wall-clock hour written in the reading."""
    m = measurements(history, ["datetime_local", "City", "sensor_name"]).withColumn("local_hour", local_hour("datetime_local"))
    return (m.filter(F.col("local_hour").isNotNull())
            .groupBy("City", "parameter", "unit", "local_hour")
            .agg(F.count("value").alias("n"), F.avg("value").alias("avg_value")))


def top_polluted_locations(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the highest average per (parameter, unit).

    The rank filter sits right above the window, so Spark applies it as a
    per-partition group limit before the window's shuffle.
    """
    per_location = (measurements(history, ["sensor_name"]).groupBy("parameter", "unit", "location_id")
                    .agg(F.count("value").alias("n"), F.avg("value").alias("avg_value"))
                    .filter(F.col("n") > 0))
    order = Window.partitionBy("parameter", "unit").orderBy(F.col("avg_value").desc(),
                                                            F.col("location_id").asc())
    return (per_location.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("parameter", "unit", "rank", "location_id", "n", "avg_value"))


def city_rank_daily(history: DataFrame, sensor_name: str = "pm25 µg/m³") -> DataFrame:
    """Cities ranked each day by their average level of one sensor name."""
    m = timed_measurements(history).filter(
        (F.col("sensor_name") == sensor_name) & F.col("City").isNotNull())
    daily = (m.groupBy("day", "City").agg(F.count("value").alias("n"),
                                          F.avg("value").alias("avg_value"))
             .filter(F.col("n") > 0))
    order = Window.partitionBy("day").orderBy(F.col("avg_value").desc())
    return daily.withColumn("rank", F.rank().over(order).cast("int"))


def day_over_day_change(history: DataFrame) -> DataFrame:
    """Each daily level against the previous day with data."""
    daily = (timed_measurements(history).groupBy("City", "parameter", "unit", "day")
             .agg(F.count("value").alias("_n"), F.avg("value").alias("avg_value"))
             .filter(F.col("_n") > 0).drop("_n"))
    order = Window.partitionBy("City", "parameter", "unit").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(order))
            .withColumn("prev_avg", F.lag("avg_value").over(order))
            .withColumn("change", F.col("avg_value") - F.col("prev_avg")))


def rolling_24h_mean(history: DataFrame) -> DataFrame:
    """Trailing 24-hour mean of each measurement's sensor, itself included."""
    m = sensor_values(history).withColumn("_t", F.unix_micros("observed_at"))
    out = trailing_stats(m, ["location_id", "sensor_id"], "_t", "value", DAY_MICROS)
    return out.select("location_id", "sensor_id", "observed_at", "value",
                      F.col("w_n").cast("bigint").alias("n_window"),
                      F.col("w_mean").alias("mean_24h"))


def approx_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 98th percentiles per City, parameter and unit.

    Each group keeps a bounded quantile sketch (relative rank error about
    1 / ``accuracy``), merged across tasks; ``n`` is exact.
    """
    m = measurements(history.filter(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy)
    return (m.groupBy("City", "parameter", "unit").agg(F.count("value").alias("n"), q.alias("_q"))
            .select("City", "parameter", "unit", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p98")))


def approx_distinct_sensors(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sensors and locations with a value per City and day.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) replace
    exact distinct sets, so memory per group stays fixed however many sensors
    report.
    """
    rows = (history.filter(F.col("value").isNotNull())
            .withColumn("_at", utc_instant("datetime_utc"))
            .filter(F.col("_at").isNotNull())
            .withColumn("day", utc_day("_at")))
    sensor = F.xxhash64("location_id", "sensor_id")
    return rows.groupBy("City", "day").agg(
        F.approx_count_distinct(sensor, rsd).cast("bigint").alias("n_sensors"),
        F.approx_count_distinct("location_id", rsd).cast("bigint").alias("n_locations"))


def period_starts(instant: str) -> Column:
    """An array of (grain, bucket_start): the UTC hour, day, week and month of an instant."""
    day = utc_day(instant)
    starts = {grain: F.timestamp_seconds(F.unix_date(first).cast("bigint") * 86_400)
              for grain, first in (("day", day), ("week", F.trunc(day, "week")),
                                   ("month", F.trunc(day, "month")))}
    return F.array(*(F.struct(F.lit(grain).alias("grain"), start.alias("bucket_start"))
                     for grain, start in {"hour": utc_hour(instant), **starts}.items()))


def dashboard_levels(history: DataFrame) -> DataFrame:
    """Levels of every sensor by UTC hour, day, week (from Monday) and month.

    ``grain`` names the period and ``bucket_start`` is its first instant. Each
    measurement counts once at every grain.
    """
    m = (labelled_measurements(history, ["City", "sensor_name"])
         .withColumn("observed_at", utc_instant("datetime_utc"))
         .filter(F.col("observed_at").isNotNull()))
    rows = m.select("City", "location_id", "sensor_id", parameter_of("sensor_name").alias("parameter"),
                    unit_of("sensor_name").alias("unit"), "value", F.inline(period_starts("observed_at")))
    return rows.groupBy("grain", "bucket_start", "City", "location_id", "sensor_id",
                        "parameter", "unit").agg(*levels())


def sensor_agreement(history: DataFrame) -> DataFrame:
    """How closely two sensors of one location and name agree where both measured.

    ``correlation`` is null when either sensor's shared values are all the same. Each
    measurement is paired with those of smaller sensors at its place and time, where its
    location's readings are, as a join would shuffle them again.
    """
    m = labelled_measurements(history, ["sensor_name"]).dropna()
    smaller = (Window.partitionBy("location_id", "sensor_name", "datetime_utc").orderBy("sensor_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    other = F.struct(F.col("sensor_id").alias("sensor_a"), F.col("value").alias("a"))
    shared = m.withColumn("_others", F.collect_list(other).over(smaller)).select(
        "location_id", "sensor_name", F.inline("_others"), F.col("sensor_id").alias("sensor_b"),
        F.col("value").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    return shared.groupBy("location_id", "sensor_name", "sensor_a", "sensor_b").agg(
        F.count("*").alias("n"), F.avg("a").alias("avg_a"), F.avg("b").alias("avg_b"),
        F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_diff"),
        F.when(varied, F.try_divide(F.covar_pop("a", "b"), spread)).alias("correlation"))
