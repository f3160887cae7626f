"""Streaming jobs over arriving response and reading files.

All of them take the folder the files arrive in, a checkpoint folder and
output folders; ``available_now`` processes what has arrived and stops (the
way a scheduled job runs), otherwise the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.functions import parameter_of, pick_one, unit_of, utc_hour, utc_instant
from airlens.operators import alerts, readings
from airlens.operators.payloads import OK
from airlens.operators.readings import classify_latest
from airlens.operators.responses import latest_failures
from airlens.sources import files
from airlens.streaming.ledger import Ledger, month_of, period_of, write_partitions

MEASUREMENT_KEY = ["location_id", "sensor_id", "datetime_utc"]


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# -------------------------------------------------------------- readings

def read_streamed(spark: SparkSession, path: str) -> DataFrame:
    """Readings or failures that ``stream_latest_readings`` has stored."""
    return (spark.read.option("mergeSchema", "false").parquet(path)
            .withColumn("run_id", F.col("run_id").cast("string"))
            .filter(F.col("location_id").isNotNull()))


def stream_latest_readings(spark: SparkSession, watchlist: DataFrame, source: str,
                           checkpoint: str, archive: str, output: str, failures: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the readings history up to date as latest responses arrive.

    Every batch appends its raw responses to ``archive`` (partitioned by run)
    and recomputes only the runs it touched, from everything received for
    them so far: a late retry of an old run replaces that run's partition in
    ``output``, so a response superseded by a later-fetched one leaves no
    rows. The runs' failures go to ``failures`` the same way. Appending a
    replayed batch to the archive again only adds identical copies, which
    the per-location choice already ignores.

    Every touched run also gets a row without a ``location_id``, so that a run
    left without readings or failures replaces its partition too. Read both
    tables with ``read_streamed``, which leaves those rows out.
    """
    archive_schema = schemas.LATEST_RESPONSES

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").partitionBy("run_id").parquet(archive)
        touched = batch.select("run_id").distinct()
        runs = [row.run_id for row in touched.collect()]  # bounded by the schedule of runs
        so_far = spark.read.schema(archive_schema).parquet(archive).filter(F.col("run_id").isin(runs))
        files.write_snapshot(readings.readings_of_runs(watchlist, so_far)
                             .unionByName(touched, allowMissingColumns=True), output)
        write_partitions(latest_failures(so_far).unionByName(touched, allowMissingColumns=True),
                         failures, "run_id")
        batch.unpersist()

    stream = _source(spark, source, schemas.LATEST_RESPONSES, files_per_batch)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


# ----------------------------------------------------------------- alerts

def stream_threshold_alerts(spark: SparkSession, source: str, limits: DataFrame,
                            checkpoint: str, output: str, files_per_batch: int = 1,
                            available_now: bool = True) -> StreamingQuery:
    """Alerts for arriving history rows, against a static limits table.

    A stream-static join with the (broadcast) limits; the file sink commits
    each batch once through its own log, so every alert is written once.
    """
    stream = _source(spark, source, schemas.HISTORY, files_per_batch)
    found = alerts.threshold_alerts(stream, limits)
    writer = found.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now)


ALERT_KEY = ["location_id", "location_name", "City", "sensor_id", "sensor_name", "datetime_utc",
             "parameter", "unit", "threshold"]
_ALERTS = (
    "location_id BIGINT, location_name STRING, City STRING, sensor_id BIGINT, sensor_name STRING, "
    "datetime_utc STRING, parameter STRING, unit STRING, threshold DOUBLE, value DOUBLE, alerted_at TIMESTAMP")


def _raised(spark: SparkSession, output: str) -> Ledger:
    return Ledger(spark, output, _ALERTS, lambda alerts: alerts, month_of("datetime_utc"))


def live_alerts(spark: SparkSession, watchlist: DataFrame, source: str, limits: DataFrame,
                checkpoint: str, output: str, files_per_batch: int = 1,
                available_now: bool = True) -> StreamingQuery:
    """Alert once for each watched measurement above its limit, as responses arrive.

    Every usable response counts, whatever its run. A measurement reported again by
    later runs, or redelivered, raises no second alert: each batch leaves out what
    earlier ones wrote to ``output``. ``alerted_at`` is when the response was fetched,
    and ``value`` the greatest of the responses fetched then. Files should arrive in
    the order their responses were fetched. Read the alerts with ``read_live_alerts``.
    """
    watched, raised = readings.watched_sensors(watchlist), _raised(spark, output)

    def process(batch: DataFrame, epoch_id: int) -> None:
        usable = classify_latest(batch).filter(F.col("kind") == OK)
        keys = ("run_id", "location_id", "fetched_at")
        found = alerts.with_limits(readings.match_readings(
            watched, readings.measurements_of(usable, keys)), limits)
        first = F.min(F.struct("fetched_at", F.negative("value").alias("below")))
        new = (found.groupBy(*ALERT_KEY).agg(first.alias("first"))
               .select(*ALERT_KEY, F.negative("first.below").alias("value"),
                       F.col("first.fetched_at").alias("alerted_at")))
        same = [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in ALERT_KEY]
        raised.add(new.alias("new").join(raised.read(epoch_id).alias("old"), same, "left_anti"), epoch_id)

    stream = _source(spark, source, schemas.LATEST_RESPONSES, files_per_batch)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_live_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far."""
    return _raised(spark, output).read()


# ------------------------------------------------------------ sensor state

STATE_COLUMNS = ["location_id", "sensor_id", "location_name", "City", "sensor_name",
                 "observed_at", "value", "run_id"]
_STATE_ORDER = ["observed_at", "run_id", "value", "datetime_local", "City", "location_name",
                "sensor_name"]
_STATE = (
    "location_id BIGINT, sensor_id BIGINT, observed_at TIMESTAMP, run_id STRING, value DOUBLE, "
    "datetime_local STRING, City STRING, location_name STRING, sensor_name STRING")


def _sensor_table(spark: SparkSession, output: str) -> Ledger:
    return Ledger(spark, output, _STATE,
                  lambda rows: pick_one(rows, ["location_id", "sensor_id"], _STATE_ORDER))


def stream_sensor_state(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Each sensor's latest measurement, kept in the streaming state store.

    A streaming aggregation holds one row per sensor (the greatest
    observed time, then run, then value) across restarts. Each batch brings the
    sensors it touched up to date in ``output``, which is merged to one row per
    sensor every few batches. A reading that arrives late but is dated earlier
    never wins.
    """
    stream = _source(spark, source, schemas.HISTORY, files_per_batch)
    timed = stream.withColumn("observed_at", utc_instant("datetime_utc")).filter(
        F.col("observed_at").isNotNull()).select("location_id", "sensor_id", *_STATE_ORDER)
    timed = timed.repartition("location_id", "sensor_id")  # no task sorts a large file's rows
    best = F.max(F.struct(*[F.col(c) for c in _STATE_ORDER])).alias("_best")
    state = timed.groupBy("location_id", "sensor_id").agg(best).select(
        "location_id", "sensor_id", *[F.col("_best")[c].alias(c) for c in _STATE_ORDER])
    writer = state.writeStream.outputMode("update").foreachBatch(_sensor_table(spark, output).add)
    return _start(writer, checkpoint, available_now)


def read_sensor_state(spark: SparkSession, output: str) -> DataFrame:
    """The current state, one row per sensor."""
    return _sensor_table(spark, output).read().select(*STATE_COLUMNS)


# ------------------------------------------------------------ city windows

_SEEN = T.StructType([T.StructField("location_id", T.LongType()),
                      T.StructField("sensor_id", T.LongType()),
                      T.StructField("datetime_utc", T.StringType())])
_WINDOW_DELTA = T.StructType([
    T.StructField("City", T.StringType()), T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())])


def _window_totals(spark: SparkSession, output: str) -> Ledger:
    return Ledger(spark, output, _WINDOW_DELTA,
                  lambda rows: rows.groupBy("City", "parameter", "unit", "window_start").agg(
                      F.sum("n").alias("n"), F.sum("total").alias("total")),
                  period_of("window_start"))


def stream_city_windows(spark: SparkSession, source: str, checkpoint: str, seen: str,
                        output: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly window counts and sums per City, parameter and unit.

    A measurement counts at its first arrival: the earliest run carrying it,
    the greatest value when one run carries several copies; later copies are recognised from the
    ``seen`` ledger of measurement keys, of which a batch reads only the months it
    has measurements of. Nothing is dropped as late: each
    batch adds its new measurements' counts and sums to the ``output`` ledger,
    whatever hour they fall in, and ``read_city_windows`` totals them.
    """
    known = Ledger(spark, seen, _SEEN, lambda keys: keys, month_of("datetime_utc"))
    totals = _window_totals(spark, output)

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.filter(F.col("datetime_utc").isNotNull())
        arrival = Window.partitionBy(*MEASUREMENT_KEY).orderBy(
            F.col("run_id").asc(), F.col("value").desc_nulls_last(),
            F.col("City").desc_nulls_last(), F.col("sensor_name").desc_nulls_last())
        sensor = MEASUREMENT_KEY[:2]  # both sides of the join are dealt by it, once
        first = (rows.select(*MEASUREMENT_KEY, "run_id", "value", "City", "sensor_name")
                 .repartition(*sensor)
                 .withColumn("_arrival", F.row_number().over(arrival))
                 .filter(F.col("_arrival") == 1).drop("_arrival", "run_id"))
        months = [row.month for row in
                  rows.select(month_of("datetime_utc").alias("month")).distinct().collect()]
        new = first.join(known.read(epoch_id, months).repartition(*sensor), MEASUREMENT_KEY, "left_anti").persist()
        timed = new.withColumn("_at", utc_instant("datetime_utc")).filter(F.col("_at").isNotNull())
        delta = (timed.select("City", parameter_of("sensor_name").alias("parameter"),
                              unit_of("sensor_name").alias("unit"),
                              utc_hour("_at").alias("window_start"), "value")
                 .groupBy("City", "parameter", "unit", "window_start")
                 .agg(F.count("value").alias("n"), F.sum("value").alias("total")))
        totals.add(delta, epoch_id)
        # Last: writing to what ``new`` was read from drops its kept rows.
        known.add(new, epoch_id)
        new.unpersist()

    stream = _source(spark, source, schemas.HISTORY, files_per_batch)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_city_windows(spark: SparkSession, output: str) -> DataFrame:
    return _window_totals(spark, output).read().select(
        "City", "parameter", "unit", "window_start", "n",
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg_value"))


# --------------------------------------------------------- failure monitor

_CLASSIFIED = T.StructType([T.StructField("response_id", T.LongType()),
                            T.StructField("run_id", T.StringType()),
                            T.StructField("location_id", T.LongType()),
                            T.StructField("kind", T.StringType()),
                            T.StructField("fetched_at", T.TimestampType())])


def _responses_seen(spark: SparkSession, output: str) -> Ledger:
    return Ledger(spark, output, _CLASSIFIED, lambda rows: rows.dropDuplicates(["response_id"]),
                  period_of("fetched_at"))


def stream_failure_monitor(spark: SparkSession, source: str, checkpoint: str, output: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Classify arriving responses, however late they come.

    Each batch adds its classified responses to ``output``; ``read_failure_counts``
    counts re-delivered copies once.
    """
    stream = _source(spark, source, schemas.LATEST_RESPONSES, files_per_batch)
    classified = classify_latest(stream).select(*_CLASSIFIED.names)
    seen = _responses_seen(spark, output)

    def process(batch: DataFrame, epoch_id: int) -> None:
        seen.add(batch.dropDuplicates(["response_id"]), epoch_id)

    return _start(classified.writeStream.foreachBatch(process), checkpoint, available_now)


def read_failure_counts(spark: SparkSession, output: str) -> DataFrame:
    return (_responses_seen(spark, output).read().filter(F.col("kind") != OK).groupBy("run_id", "kind")
            .agg(F.count("*").alias("n_responses"),
                 F.count_distinct("location_id").alias("n_locations")))
