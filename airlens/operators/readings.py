"""Latest readings: watched sensors matched to the measurements of a run.

The readings job asks the "latest" endpoint once per watched location and
keeps, for every watched sensor, each measurement its location reported for
it. Here the responses are a table, so the whole job is one plan:

    watchlist --inline--> watched sensors ---------------------------+
    responses --classify--> usable --pick newest per location-->     |
              --inline results--> measurements --join on (location_id, sensor_id)
                                                   --> labelled readings

Rules kept from the original job:

* the match is inner: a watched sensor without a measurement and a
  measurement of an unwatched sensor give no row;
* the location key is the *requested* location id, never the payload's
  ``locationsId``;
* nothing is deduplicated: m copies of a watched sensor and n measurements of
  it give m * n rows;
* values and times pass through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens import schemas
from airlens.functions import newest, pick_one
from airlens.operators.payloads import OK, classify

WATCHED_COLUMNS = ["location_id", "City", "location_name", "sensor_id", "sensor_name"]


def watched_sensors(watchlist: DataFrame) -> DataFrame:
    """One row per element of each watchlist row's ``sensors`` array.

    Null or empty arrays give no row; repeated rows and elements repeat.
    """
    return watchlist.select("location_id", "City", "location_name", F.inline("sensors"))


def classify_latest(responses: DataFrame) -> DataFrame:
    """Parse "latest" bodies; add ``kind``, ``payload`` and ``results``."""
    return classify(responses, schemas.LATEST_BODY)


def chosen_responses(responses: DataFrame, keys=("run_id", "location_id")) -> DataFrame:
    """Per ``keys``, the usable response fetched last (then greatest id).

    Copies of one response id are identical, so they need no separate
    de-duplication: whichever copy wins carries the same content.
    """
    usable = (classify_latest(responses)
              .filter(F.col("kind") == OK)
              .select(*keys, "fetched_at", "response_id", "results"))
    return pick_one(usable, keys, ["fetched_at", "response_id"])


def measurements_of(chosen: DataFrame, keys=("run_id", "location_id")) -> DataFrame:
    """One row per element of the chosen responses' ``results``."""
    return chosen.select(
        *keys, "response_id",
        F.inline(F.col("results")),
    ).select(
        *keys, "response_id",
        F.col("locationsId").alias("reported_location_id"),
        F.col("sensorsId").alias("sensor_id"),
        F.col("datetime.utc").alias("datetime_utc"),
        F.col("datetime.local").alias("datetime_local"),
        F.col("value").cast("double").alias("value"),
    )


def match_readings(watched: DataFrame, measurements: DataFrame) -> DataFrame:
    """Inner-join watched sensors with measurements on the requested location
    and the sensor id. Labels come from the watchlist.

    No broadcast is forced: the watchlist grows with the deployment, so Spark
    (and AQE at run time) choose the join from measured sizes.
    """
    return measurements.join(watched, ["location_id", "sensor_id"], "inner")


def conform_readings(df: DataFrame, extra=()) -> DataFrame:
    """The 8 reading columns, in order and typed; the schema holds with no rows."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.READINGS.fields]
    return df.select(*cols, *extra)


def readings_of_runs(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Readings of every run in ``responses``, tagged with ``run_id``."""
    chosen = chosen_responses(responses)
    matched = match_readings(watched_sensors(watchlist), measurements_of(chosen))
    return conform_readings(matched, extra=[F.col("run_id")])


def latest_readings(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Readings of the newest run (the greatest ``run_id``).

    The newest run id is a scalar subquery that Spark pushes into the scan of
    the responses, so only that run's rows are read and parsed.
    """
    current = responses.filter(F.col("run_id") == newest(responses, "run_id"))
    return readings_of_runs(watchlist, current).drop("run_id")


def flatten_measurements(responses: DataFrame) -> DataFrame:
    """Every usable response, once per response id, one row per measurement."""
    usable = (classify_latest(responses)
              .filter(F.col("kind") == OK)
              .select("response_id", "run_id", "location_id", "results")
              .dropDuplicates(["response_id"]))
    return measurements_of(usable).select(
        "response_id", "run_id", "location_id", "reported_location_id", "sensor_id",
        "datetime_utc", "datetime_local", "value")


def silent_sensors(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Watched sensors of the newest run without any reading.

    ``reason`` is ``no_response`` when the location has no usable response in
    the run, else ``not_reported``.
    """
    current = responses.filter(F.col("run_id") == newest(responses, "run_id"))
    chosen = chosen_responses(current, keys=("location_id",))
    reported = (measurements_of(chosen, keys=("location_id",))
                .filter(F.col("sensor_id").isNotNull())
                .select("location_id", "sensor_id").distinct())
    answered = chosen.select("location_id", F.lit(True).alias("_answered"))
    watched = watchlist.select("location_id", "City", "location_name",
                               F.posexplode("sensors").alias("_pos", "_s"))
    first_listed = pick_one(
        watched.filter(F.col("_s.sensor_id").isNotNull()).select(
            "location_id", F.col("_s.sensor_id").alias("sensor_id"),
            "City", "location_name", F.col("_s.sensor_name").alias("sensor_name"),
            F.col("_pos")),
        ["location_id", "sensor_id"],
        [F.negative(F.col("_pos")), F.col("City"), F.col("location_name"), F.col("sensor_name")],
    ).drop("_pos")
    return (first_listed
            .join(reported, ["location_id", "sensor_id"], "left_anti")
            .join(answered, ["location_id"], "left")
            .select("location_id", "sensor_id", "City", "location_name", "sensor_name",
                    F.when(F.col("_answered"), F.lit("not_reported"))
                    .otherwise(F.lit("no_response")).alias("reason")))
