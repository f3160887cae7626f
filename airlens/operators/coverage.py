"""How completely and how long sensors report: run labels, uptime, catalog
coverage and hours above a limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions import first_of_each, parameter_of, run_instant, unit_of, utc_instant
from airlens.operators.alerts import usable_limits
from airlens.operators.readings import watched_sensors
from airlens.operators.series import hourly_series_filled

SLOT_SECONDS = 6 * 3600
SENSOR = ["location_id", "sensor_id"]


def stamp_run(responses: DataFrame) -> DataFrame:
    """Label each run with its start, the earliest ``fetched_at``, as ``yyyyMMddHHmmss`` UTC."""
    runs = responses.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    seconds = F.floor(F.unix_micros("started_at") / 1_000_000)
    days = F.date_format(F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")), "yyyyMMdd")
    clock = [F.lpad((F.pmod(seconds, F.lit(86_400)) / unit).cast("int") % base, 2, "0")
             for unit, base in ((3_600, 24), (60, 60), (1, 60))]
    return runs.withColumn("run_label", F.concat(days, *clock))


def sensor_uptime(watchlist: DataFrame, history: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Share of the six-hour slots in which each watched sensor had a fresh reading.

    Slots run from the first to the last run, with or without one in between.
    """
    started = F.unix_seconds(run_instant("run_id"))
    slot = F.floor(started / SLOT_SECONDS)
    slots = history.agg((F.max(slot) - F.min(slot) + 1).alias("n")).select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_scheduled"))
    age = started - F.unix_seconds(utc_instant("datetime_utc"))
    fresh = (history.filter(F.col("value").isNotNull() & age.between(0, max_age_hours * 3600))
             .select(*SENSOR, slot.alias("slot")).distinct()
             .groupBy(*SENSOR).agg(F.count("*").alias("n_fresh")))
    watched = watched_sensors(watchlist).select(*SENSOR).dropna().distinct()
    return (watched.join(fresh, SENSOR, "left").withColumn("n_scheduled", slots.scalar())
            .select(*SENSOR, "n_scheduled", F.coalesce("n_fresh", F.lit(0)).alias("n_fresh"))
            .withColumn("uptime", F.expr("try_divide(n_fresh, n_scheduled)")))


def unlisted_sensors(watchlists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct watched sensors per City with ``listed`` and ``location_listed``."""
    watched = (watched_sensors(watchlists).select("City", *SENSOR)
               .filter(F.col("sensor_id").isNotNull()).distinct())
    listed = (catalog.select("location_id", F.inline("sensors")).select(*SENSOR).distinct()
              .withColumn("listed", F.lit(True)))
    locations = catalog.select("location_id").distinct().withColumn("location_listed", F.lit(True))
    return (watched.join(listed, SENSOR, "left").join(locations, "location_id", "left")
            .fillna(False, ["listed", "location_listed"]))


def catalog_coverage(watchlists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per City, how many watched sensors the catalog no longer lists."""
    gone = F.when(~F.col("location_listed"), F.col("location_id"))
    return (unlisted_sensors(watchlists, catalog).groupBy("City").agg(
        F.count("*").alias("n_watched"), F.count_if(~F.col("listed")).alias("n_unlisted"),
        F.count_distinct(gone).alias("n_locations_gone"))
        .withColumn("coverage", 1 - F.col("n_unlisted") / F.col("n_watched")))


def sensor_labels(history: DataFrame) -> DataFrame:
    """City and sensor name of each sensor's most recent measurement.

    Ties go to the newest run, the greatest value, then the smallest texts.
    """
    rows = history.select(*SENSOR, "City", "sensor_name", utc_instant("datetime_utc").alias("at"), "run_id", "value")
    order = [*(F.desc_nulls_last(name) for name in ("at", "run_id", "value")),
             F.asc_nulls_last("City"), F.asc_nulls_last("sensor_name")]
    return first_of_each(rows.filter(F.col("at").isNotNull()), SENSOR, [], order).select(
        *SENSOR, "City", "sensor_name")


def city_exceedance_hours(history: DataFrame, limits: DataFrame) -> DataFrame:
    """Hours of the gap-filled series that each City spent above each limit."""
    labels = sensor_labels(history).select("*", parameter_of("sensor_name").alias("parameter"),
                                           unit_of("sensor_name").alias("unit"))
    limited = labels.join(usable_limits(limits).distinct(), ["parameter", "unit"])
    # Hashing a few rows per sensor spares a sort of the filled series, the largest table here.
    series = hourly_series_filled(history).join(limited.hint("shuffle_hash"), SENSOR)
    above = F.col("value") > F.col("threshold") + 1e-7
    keys = ["City", "parameter", "unit", "threshold"]
    # Hours within the limit only need counting, so they share one group per key.
    over = F.when(above, F.col("hour")).alias("over")
    hours = series.groupBy(*keys, over).agg(F.count("*").alias("n"))
    return hours.groupBy(*keys).agg(
        F.sum("n").alias("sensor_hours"),
        F.sum(F.when(F.col("over").isNotNull(), F.col("n")).otherwise(0)).alias("sensor_hours_above"),
        F.count("over").alias("hours_above"))
