"""Gap-free hourly series per sensor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions import run_instant, utc_instant
from airlens.operators.history import sensor_values

HOUR_SECONDS = 3600


def hourly_series_filled(history: DataFrame, max_age_hours: int = 48) -> DataFrame:
    """Each sensor's hourly means, with missing hours linearly interpolated.

    Measurements dated after their run, or more than ``max_age_hours`` before
    it, are dropped first. Per sensor the series runs from its first to its
    last measured hour; each measured hour and the gap after it are generated from
    that hour and the next measured one alone (a ``sequence`` over the gap), so no step
    needs more than two neighbouring rows of a series.

    Rows are sorted once, by hour. Means are taken over windows in that order, so a task
    holds neither a table of all its hours nor a second sorted copy of them.
    """
    keys = ["location_id", "sensor_id"]
    age = F.unix_seconds(run_instant("run_id")) - F.unix_seconds(utc_instant("datetime_utc"))
    fresh = (history.filter((age >= 0) & (age <= max_age_hours * HOUR_SECONDS))
             .withColumn("run_id", F.col("run_id").try_cast("bigint")))  # all digits here, and smaller than text
    kept = sensor_values(fresh, hourly=True).filter(F.col("value").isNotNull())
    hour = Window.partitionBy(*keys, "hour").orderBy("observed_at")
    whole = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hourly = (kept.select(*keys, "hour", F.avg("value").over(whole).alias("value"),
                          F.row_number().over(hour).alias("_place"))
              .filter(F.col("_place") == 1).drop("_place"))
    order = Window.partitionBy(*keys).orderBy("hour")
    paired = (hourly.withColumn("_next_hour", F.lead("hour").over(order))
              .withColumn("_next_value", F.lead("value").over(order)))
    span = F.unix_seconds("_next_hour") - F.unix_seconds("hour")
    hours = F.sequence(F.lit(0), F.coalesce((span / HOUR_SECONDS).cast("int") - 1, F.lit(0)))
    step = F.col("_k") * HOUR_SECONDS
    measured = F.col("_k") == 0
    between = F.col("value") + (F.col("_next_value") - F.col("value")) * step / F.col("_span")
    return (paired.select(*keys, "hour", "value", "_next_value", span.alias("_span"),
                          F.explode(hours).alias("_k"))
            .select(*keys, F.timestamp_seconds(F.unix_seconds("hour") + step).alias("hour"),
                    F.when(measured, F.col("value")).otherwise(between).alias("value"),
                    F.when(measured, "measured").otherwise("filled").alias("source")))
