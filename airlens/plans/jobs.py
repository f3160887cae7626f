"""Jobs that write: the catalog, the readings, snapshots, backfill and the
merged catalog.

Each job validates before it writes, writes once, and is safe to repeat: a
rerun replaces exactly what the first run wrote (dynamic partition overwrite
for snapshots, a new table version for the merged catalog), so an executor or
driver lost half-way never leaves doubled or missing rows behind.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens import schemas
from airlens.functions import newest, pick_one
from airlens.operators import alerts, analytics, catalog, readings, upkeep
from airlens.operators.responses import failed_lookups, latest_failures
from airlens.sources import files, http
from airlens.sources.store import HistoryStore
from airlens.streaming.ledger import read_or_none


def catalog_job(pages: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the newest crawl's catalog as JSON Lines.

    An incomplete crawl raises ``IncompleteCrawlError`` before anything is
    written, so the previous catalog survives.
    """
    catalog.check_complete(pages)
    files.write_catalog(catalog.sensor_catalog(pages, guard=False), path, single_file)


def readings_job(watchlist: DataFrame, responses: DataFrame, path: str,
                 failures_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the newest run's readings as CSV; return its failure table.

    Failed and malformed responses never stop the job: they are returned (and
    written to ``failures_path`` when given) so the caller can decide what to
    do with them.
    """
    current = responses.filter(F.col("run_id") == newest(responses, "run_id"))
    files.write_readings(readings.latest_readings(watchlist, current), path, single_file)
    failures = latest_failures(current)
    if failures_path:
        failures.write.mode("overwrite").parquet(failures_path)
    return failures


def snapshot_run(spark: SparkSession, watchlist: DataFrame, responses: DataFrame,
                 root: str) -> DataFrame:
    """Add the newest run's readings to the snapshot history under ``root``.

    The run is written as its own ``run_id`` partition; rerunning it replaces
    that partition only, and a run without readings changes nothing.
    """
    run = newest(responses, "run_id")
    current = responses.filter(F.col("run_id") == run)
    rows = readings.readings_of_runs(watchlist, current)
    files.write_snapshot(rows, root)
    return files.read_history(spark, root)


def collect_readings(spark: SparkSession, watchlist: DataFrame, api_key: str | None, root: str,
                     started_at: datetime | None = None, **options) -> DataFrame:
    """Request every watched location once and store the answers as a new run.

    The run id is the start time (now by default) in UTC as ``yyyyMMddHHmmss``.
    Under ``root``, ``responses`` and ``history`` gain the run as a partition,
    while ``readings`` (CSV) and ``failures`` hold the newest run only. Failed
    requests don't stop the job; a missing API key does, before any request.
    ``options`` go to ``http.scan_latest``. Returns the readings that this attempt
    stored: none if no request was answered, even if an earlier attempt had some.
    """
    start = (started_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    run_id = start.strftime("%Y%m%d%H%M%S")
    http.scan_latest(watchlist, api_key, run_id, f"{root}/responses", **options)
    responses = (spark.read.schema(schemas.LATEST_RESPONSES).parquet(f"{root}/responses")
                 .filter(F.col("run_id") == run_id))
    readings_job(watchlist, responses, f"{root}/readings", f"{root}/failures")
    files.write_snapshot(readings.readings_of_runs(watchlist, responses), f"{root}/history")
    run = files.read_history(spark, f"{root}/history").filter(F.col("run_id") == run_id)
    return run.limit(0) if files.read_readings(spark, f"{root}/readings").isEmpty() else run


def resume_run(spark: SparkSession, watchlist: DataFrame, api_key: str | None, root: str,
               run_ids: Collection[str], **options) -> DataFrame:
    """Finish readings runs that broke off, with the folders of ``collect_readings``.

    Only watched locations without a usable stored response are requested. Readings of
    each run are then matched from all its responses and replace those stored for it.
    Returns the new responses; failed requests are among them and stop nothing.
    """
    answers = http.resume_latest(watchlist, api_key, run_ids, f"{root}/responses", **options)
    responses = (spark.read.schema(schemas.LATEST_RESPONSES).parquet(f"{root}/responses")
                 .filter(F.col("run_id").isin(list(run_ids))))
    files.write_snapshot(readings.readings_of_runs(watchlist, responses), f"{root}/history")
    return answers


def resume_crawl(countries: DataFrame, api_key: str | None, root: str, **options) -> DataFrame:
    """Finish crawls that broke off; pages are under ``root``/pages.

    ``countries`` holds (crawl_id, country_id). The ``catalog`` folder is replaced only if
    the newest crawl is complete now. Returns the new responses.
    """
    answers = http.resume_locations(countries, api_key, f"{root}/pages", **options)
    pages = http.read_stored(countries.sparkSession, f"{root}/pages", "crawl_id")
    if catalog.crawl_problems(catalog.newest_crawl(pages)).isEmpty():
        files.write_catalog(catalog.sensor_catalog(pages, guard=False), f"{root}/catalog")
    return answers


def city_alert_run(spark: SparkSession, pages: DataFrame, selection: DataFrame,
                   responses: DataFrame, limits: DataFrame, cities: Collection[str],
                   root: str) -> DataFrame:
    """From the location listing to the newest run's alerts for some cities.

    An incomplete crawl raises ``IncompleteCrawlError`` before anything is
    written. Under ``root`` the job writes the new ``watchlist``, all readings of
    the run to ``history``, and watched locations without a usable response to
    ``failures``. Returns the stored readings that exceed a limit.
    """
    catalog.check_complete(pages)
    files.write_watchlist(catalog.build_watchlist(pages, selection, cities, guard=False),
                          f"{root}/watchlist")
    watchlist = files.read_watchlist(spark, f"{root}/watchlist")
    run_id = responses.select(F.max("run_id")).first()[0]
    current = responses.filter(F.col("run_id") == run_id)
    files.write_snapshot(readings.readings_of_runs(watchlist, current), f"{root}/history")
    failed_lookups(watchlist, responses).write.mode("overwrite").parquet(f"{root}/failures")
    stored = files.read_history(spark, f"{root}/history").filter(F.col("run_id") == run_id)
    return alerts.threshold_alerts(stored, limits)


def dashboard_job(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Replace the dashboard's dataset, stored by grain, and read it back."""
    levels = analytics.dashboard_levels(history)
    levels.write.mode("overwrite").partitionBy("grain").parquet(path)
    return spark.read.schema(levels.schema).parquet(path).select(*levels.columns)


def clean_history(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Part readings into sound ones and a quarantine, each in its own folder.

    ``root``/history holds the sound ones as run partitions, ``root``/quarantine the others
    with their reason. ``history`` itself stays as it is. Returns both, read back.
    """
    marked = upkeep.fault_reasons(history)
    files.write_snapshot(marked.filter("reason IS NULL"), f"{root}/history")
    marked.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{root}/quarantine")
    sound = read_or_none(spark, f"{root}/history", schemas.HISTORY)
    faulty = spark.read.schema(marked.schema).parquet(f"{root}/quarantine")
    if sound is None:
        return faulty
    return files.read_history(spark, f"{root}/history").withColumn(
        "reason", F.lit(None).cast("string")).unionByName(faulty)


def relabel_history(store: HistoryStore, watchlist: DataFrame, conflicts: str) -> None:
    """Give the stored readings of each location the labels of the watchlist.

    Locations that the watchlist itself labels in several ways keep theirs and are
    written to the folder ``conflicts``, a row for each distinct label.
    """
    unclear = upkeep.location_labels(watchlist).filter("NOT clear")
    (watchlist.select("location_id", "City", "location_name").distinct()
     .join(unclear, "location_id", "left_semi").write.mode("overwrite").parquet(conflicts))
    store.edit(lambda history: upkeep.relabelled(history, watchlist))


def renew_watchlist(spark: SparkSession, watchlist: DataFrame, legacy: DataFrame, pages: DataFrame,
                    path: str) -> DataFrame:
    """Write one current watchlist made of two lists and the newest crawl, and read it back.

    An incomplete crawl raises ``IncompleteCrawlError`` before anything is written.
    """
    catalog.check_complete(pages)
    listing = catalog.sensor_catalog(pages, guard=False)
    files.write_watchlist(upkeep.renewed_watchlist(watchlist, legacy, listing), path)
    return files.read_watchlist(spark, path)


def unlisted_sensors(spark: SparkSession, watchlists: DataFrame, pages: DataFrame,
                     path: str) -> DataFrame:
    """Replace ``path`` by the watched sensors that the newest crawl lacks, and read it back.

    An incomplete crawl raises ``IncompleteCrawlError`` and leaves the folder as it was.
    """
    catalog.check_complete(pages)
    found = upkeep.last_listings(watchlists, catalog.sensor_catalog(pages, guard=False), pages)
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _completed_runs(spark: SparkSession, progress: str) -> DataFrame:
    try:
        return spark.read.schema("run_id STRING").parquet(progress)
    except Exception as e:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], "run_id STRING")
        raise


def backfill_history(spark: SparkSession, watchlist: DataFrame, responses: DataFrame,
                     root: str, progress: str, runs_per_job: int = 50,
                     stop_after: int | None = None) -> DataFrame:
    """Turn every archived run into a history partition, resumably.

    Runs not yet recorded under ``progress`` are processed ``runs_per_job`` at
    a time: one Spark job computes their readings (all runs of the batch in
    one plan) and overwrites their partitions, then the batch's run ids are
    appended to the progress table. A stop between the two steps only means
    the batch is computed again and its partitions overwritten, never
    doubled. ``stop_after`` ends after that many batches (to resume later).
    """
    done = _completed_runs(spark, progress)
    all_runs = responses.select("run_id").filter(F.col("run_id").isNotNull()).distinct()
    pending = sorted(r.run_id for r in all_runs.join(done, "run_id", "left_anti").collect())
    batches = [pending[i:i + runs_per_job] for i in range(0, len(pending), runs_per_job)]
    for n, batch in enumerate(batches):
        if stop_after is not None and n >= stop_after:
            break
        subset = responses.filter(F.col("run_id").isin(batch))
        files.write_snapshot(readings.readings_of_runs(watchlist, subset), root)
        spark.createDataFrame([(r,) for r in batch], "run_id STRING") \
            .write.mode("append").parquet(progress)
    try:
        return files.read_history(spark, root)
    except Exception as e:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schemas.HISTORY)
        raise


# ------------------------------------------------------------ merged catalog

MERGED_COLUMNS = ["location_id", "location_name", "sensors", "first_crawl_id", "last_crawl_id"]


def read_merged_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the merged catalog table, or None if empty.

    Versions are ``version=<n>`` partitions; the greatest one is current and
    partition pruning reads only it.
    """
    try:
        table = spark.read.parquet(root)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    return table.filter(F.col("version") == newest(table, "version")).select(*MERGED_COLUMNS)


def merge_catalog_job(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Upsert the crawls in ``pages`` into the merged catalog at ``root``.

    Each location keeps the content of the latest crawl that listed it, with
    the first and last crawl ids seen. The merge is one aggregation of the
    current version and the new appearances, written as the next version, so
    applying a crawl twice, or in any order, gives the same table.
    """
    incoming = catalog.merged_catalog(pages)
    table = spark.read.parquet(root) if read_merged_catalog(spark, root) is not None else None
    if table is None:
        version, merged = 1, incoming
    else:
        version = table.select(F.max("version")).first()[0] + 1
        current = table.filter(F.col("version") == version - 1).select(*MERGED_COLUMNS)
        both = current.unionByName(incoming)
        merged = pick_one(both.select("location_id", "last_crawl_id", "location_name", "sensors",
                                      "first_crawl_id"),
                          ["location_id"], ["last_crawl_id"],
                          extra_aggs=[F.min("first_crawl_id").alias("_first")]
                          ).drop("first_crawl_id").withColumnRenamed("_first", "first_crawl_id") \
            .select(*MERGED_COLUMNS)
    (merged.withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy("version").parquet(root))
    return read_merged_catalog(spark, root)
