"""Models over the deduplicated history.

* ``location_clusters`` groups locations by their pollution profile (mean
  level per parameter and unit, standardised) with Spark ML's k-means, an
  iterative distributed algorithm.
* ``level_forecast`` predicts each City's next-day mean level per parameter
  and unit with a linear model of its recent daily means, fitted on all
  series at once.
* ``anomaly_scores`` scores each reading against its own sensor's trailing
  week (strictly earlier readings only), so the model never sees the value it
  judges.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.windows import trailing_stats
from airlens.operators.analytics import DAY_MICROS, measurements, timed_measurements
from airlens.operators.history import sensor_values
from airlens.session import stored

#: Sensor names with a place of their own in a location's profile, and places for all others.
OWN_PLACES, SHARED_PLACES = 128, 32


def location_profiles(history: DataFrame) -> tuple[DataFrame, int]:
    """(location_id, profile, n_measurements) and the length of the profiles.

    A profile says for each sensor name (a parameter and its unit) how far the
    location's mean level lies from that of all locations, in standard deviations;
    a name that the location lacks counts as average. Names are free text: the
    ``OWN_PLACES`` that most locations have get a place of their own, and rarer ones
    share ``SHARED_PLACES`` by their hash. Locations without an id are left out.
    """
    m = (measurements(history, ["sensor_name"])
         .filter(F.col("value").isNotNull() & F.col("location_id").isNotNull())
         .withColumn("pair", F.coalesce("sensor_name", F.lit("unnamed"))))
    levels = stored(m.groupBy("location_id", "pair").agg(
        F.avg("value").alias("level"), F.count("*").alias("n")), "profiles")
    spread = levels.groupBy("pair").agg(F.avg("level").alias("mean"), F.stddev_pop("level").alias("std"),
                                        F.count("*").alias("n_locations"))
    common = [(row.pair, place) for place, row in enumerate(
        spread.orderBy(F.desc("n_locations"), "pair").limit(OWN_PLACES).collect())]
    length = len(common) + (SHARED_PLACES if len(common) == OWN_PLACES else 0)
    own = levels.sparkSession.createDataFrame(common, "pair string, place int")
    shared = F.lit(OWN_PLACES) + F.pmod(F.xxhash64("pair"), F.lit(SHARED_PLACES)).cast("int")
    placed = (spread.join(F.broadcast(own), "pair", "left")  # at most OWN_PLACES rows
              .withColumn("place", F.coalesce("place", shared)))
    score = F.when(F.col("std") > 0, (F.col("level") - F.col("mean")) / F.col("std")).otherwise(0.0)
    scores = (levels.join(placed, "pair").groupBy("location_id", "place")
              .agg(F.sum(score).alias("score"), F.sum("n").alias("n"))
              .groupBy("location_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("scores"),
                   F.sum("n").alias("n_measurements")))
    profile = F.transform(F.sequence(F.lit(0), F.lit(max(length, 1) - 1)),
                          lambda place: F.coalesce(F.try_element_at("scores", place), F.lit(0.0)))
    return scores.select("location_id", profile.alias("profile"), "n_measurements"), length


def location_clusters(history: DataFrame, k: int = 4, seed: int = 7,
                      max_iter: int = 30) -> DataFrame:
    """Cluster locations by their profile; see ``location_profiles``.

    Returns location_id, cluster, distance (to its centre, in standard deviations)
    and the number of measurements behind the profile. Without measurements there
    are no rows.
    """
    profiles, length = location_profiles(history)
    profiles = stored(profiles, "location-profiles")  # read in every iteration
    if not length:
        return profiles.select("location_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"),
                               "n_measurements")
    model = KMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="cluster").fit(
        profiles.select(array_to_vector("profile").alias("features")))
    centres = profiles.sparkSession.createDataFrame(
        [(i, [float(x) for x in centre]) for i, centre in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    squares = F.zip_with("profile", "centre", lambda x, c: (x - c) * (x - c))
    return (model.transform(profiles.withColumn("features", array_to_vector("profile")))
            .join(F.broadcast(centres), "cluster")  # k rows
            .select("location_id", "cluster",
                    F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"),
                    "n_measurements"))


def level_forecast(history: DataFrame, lags: int = 3) -> DataFrame:
    """Next-day mean level per City, parameter and unit.

    Features are the last ``lags`` daily means and the mean of the last seven;
    a linear model of the change to the next day, without intercept (so it scales
    with each series), is fitted on the days that have a measured next day, and
    each series' newest day gives the forecast for the day after it. Where the history is shorter than the
    features reach, its oldest level stands in, so every series has a forecast.
    """
    daily = (timed_measurements(history).filter(F.col("value").isNotNull())
             .groupBy("City", "parameter", "unit", "day").agg(F.avg("value").alias("level")))
    series = Window.partitionBy("City", "parameter", "unit").orderBy("day")
    feats = daily
    for i in range(lags):
        feats = feats.withColumn(f"lag{i}", F.coalesce(F.lag("level", i).over(series),
                                                       F.col(f"lag{i - 1}") if i else F.col("level")))
    feats = feats.withColumn("mean7", F.avg("level").over(series.rowsBetween(-6, 0)))
    next_day = F.lead("day").over(series) == F.date_add("day", 1)
    feats = feats.withColumn("target", F.when(next_day, F.lead("level").over(series) - F.col("level"))) \
        .withColumn("_last", F.lead("day").over(series).isNull())
    inputs = [f"lag{i}" for i in range(lags)] + ["mean7"]
    complete = stored(feats.dropna(subset=inputs), "daily-levels")  # read by fit and forecast
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    train = assembler.transform(complete.filter(F.col("target").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="target", fitIntercept=False,
                             regParam=0.0).fit(train)
    newest = assembler.transform(complete.filter(F.col("_last")))
    return model.transform(newest).select(
        "City", "parameter", "unit", F.col("day").alias("last_day"),
        F.date_add("day", 1).alias("forecast_day"), F.col("level").alias("last_level"),
        (F.col("level") + F.col("prediction")).alias("forecast"))


def anomaly_scores(history: DataFrame, window_days: int = 7, min_history: int = 6,
                   cutoff: float = 4.0) -> DataFrame:
    """Each reading's distance from its sensor's trailing week, in standard
    deviations of that week.

    The baseline is the mean and standard deviation of the same sensor's
    readings in the ``window_days`` before it (not including it); with fewer
    than ``min_history`` of them, or no spread, the score is null.
    """
    m = (sensor_values(history).filter(F.col("value").isNotNull())
         .withColumn("_t", F.unix_micros("observed_at")))
    base = trailing_stats(m, ["location_id", "sensor_id"], "_t", "value",
                          window_days * DAY_MICROS, include_current=False, prefix="b")
    usable = (F.col("b_n") >= min_history) & (F.col("b_std") > 0)
    score = F.when(usable, F.abs(F.col("value") - F.col("b_mean")) / F.col("b_std"))
    return base.select(
        "location_id", "sensor_id", "observed_at", "value",
        F.col("b_n").cast("bigint").alias("n_baseline"),
        F.col("b_mean").alias("baseline_mean"), F.col("b_std").alias("baseline_std"),
        score.alias("score"), F.coalesce(score > cutoff, F.lit(False)).alias("is_anomaly"))
