"""One function per query: ``(spark, folder) -> DataFrame``.

Each reads the stored tables it needs from ``folder`` (Parquet, one dataset
per table) and returns the query's lazy DataFrame; nothing is collected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import (analytics, catalog, coverage, history, readings,
                               series)
from airlens.plans import jobs
from airlens.session import shared_folder
from airlens.tables import load

BASE_URL = "https://api.airdata.example/v3"
#: Cities whose newest readings ``city_alert_run`` checks.
ALERT_CITIES = ("Kelmora", "Kelsen", "Ondvas", "Kelpur", "Brikir")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)


def _watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the current and the older watchlist."""
    return _t(spark, folder, "watchlist").unionByName(_t(spark, folder, "legacy_watchlist"))


# ------------------------------------------------------------------ readings

def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Watched sensors matched to the newest run's measurements."""
    return readings.latest_readings(_t(spark, folder, "watchlist"),
                                    _t(spark, folder, "latest_responses"))


def flatten_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return readings.flatten_measurements(_t(spark, folder, "latest_responses"))


def silent_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return readings.silent_sensors(_t(spark, folder, "watchlist"),
                                   _t(spark, folder, "latest_responses"))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    from airlens.sources.http import latest_requests
    return latest_requests(_t(spark, folder, "watchlist"), BASE_URL)


# ------------------------------------------------------------------- catalog

def sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sensor_catalog(_t(spark, folder, "location_pages"))


def page_meta(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.page_meta(_t(spark, folder, "location_pages"))


def plan_pages(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.plan_pages(_t(spark, folder, "location_pages"))


def catalog_page_failures(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.page_failures(_t(spark, folder, "location_pages"))


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Newest-crawl locations of the smallest country id in the listing."""
    pages = _t(spark, folder, "location_pages")
    smallest = pages.select(F.min("country_id")).scalar()
    crawl = catalog.newest_crawl(pages).filter(F.col("country_id") == smallest)
    return catalog.locations_of(catalog.chosen_pages(crawl)).select(
        "country_id", "location_id", "location_name", "sensors")


def build_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.build_watchlist(_t(spark, folder, "location_pages"),
                                   _t(spark, folder, "selection"))


def preview_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.preview_watchlist(_t(spark, folder, "watchlist"), 25)


def sensor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sensor_inventory(_t(spark, folder, "location_pages"))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_changes(_t(spark, folder, "location_pages"))


def catalog_versions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_versions(_t(spark, folder, "location_pages"))


def merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.merged_catalog(_t(spark, folder, "location_pages"))


def watchlist_check(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.watchlist_check(_t(spark, folder, "watchlist"),
                                   _t(spark, folder, "location_pages"))


# ------------------------------------------------------------------- history

def dedup_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.dedup_history(_t(spark, folder, "readings_history"))


def filter_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings of every sensor named ``pm25 <unit>``."""
    h = _t(spark, folder, "readings_history")
    return history.filter_sensors(h, history.sensors_named(h, "pm25 "))


def filter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings observed in May 2025."""
    return history.filter_history(_t(spark, folder, "readings_history"),
                                  "2025-05-01T00:00:00Z", "2025-06-01T00:00:00Z")


def latest_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_per_sensor(_t(spark, folder, "readings_history"))


def split_sensor_name(spark: SparkSession, folder: str) -> DataFrame:
    return history.split_sensor_names(_t(spark, folder, "readings_history"))


def parse_reading_time(spark: SparkSession, folder: str) -> DataFrame:
    return history.parse_reading_times(_t(spark, folder, "readings_history"))


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return history.run_coverage(_t(spark, folder, "readings_history"))


def stale_readings(spark: SparkSession, folder: str) -> DataFrame:
    return history.stale_readings(_t(spark, folder, "readings_history"), 24)


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeated_readings(_t(spark, folder, "readings_history"))


# ----------------------------------------------------------------- analytics

def compare_cities(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.compare_cities(_t(spark, folder, "readings_history"))


def compare_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.compare_sensors(_t(spark, folder, "readings_history"))


def trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trend(_t(spark, folder, "readings_history"))


def city_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_daily_levels(_t(spark, folder, "readings_history"))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_profile(_t(spark, folder, "readings_history"))


def top_polluted_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_polluted_locations(_t(spark, folder, "readings_history"), 10)


def city_rank_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.city_rank_daily(_t(spark, folder, "readings_history"))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.day_over_day_change(_t(spark, folder, "readings_history"))


def rolling_24h_mean(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_24h_mean(_t(spark, folder, "readings_history"))


def approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_percentiles(_t(spark, folder, "readings_history"))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_sensors(_t(spark, folder, "readings_history"))


def hourly_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    return series.hourly_series_filled(_t(spark, folder, "readings_history"))


def dashboard_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's dataset, as stored for it."""
    return jobs.dashboard_job(spark, _t(spark, folder, "readings_history"),
                              shared_folder(spark, "dashboard"))


def sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sensor_agreement(_t(spark, folder, "readings_history"))


# -------------------------------------------------------------------- alerts

def city_alert_run(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the newest run for ``ALERT_CITIES``, from listing to limits."""
    return jobs.city_alert_run(
        spark, _t(spark, folder, "location_pages"), _t(spark, folder, "selection"),
        _t(spark, folder, "latest_responses"), _t(spark, folder, "alert_limits"), ALERT_CITIES,
        shared_folder(spark, "city-alerts"))


# -------------------------------------------------------------------- models

def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from airlens.models.profiles import location_clusters as clusters
    return clusters(_t(spark, folder, "readings_history"))


def level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from airlens.models.profiles import level_forecast as forecast
    return forecast(_t(spark, folder, "readings_history"))


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    from airlens.models.profiles import anomaly_scores as scores
    return scores(_t(spark, folder, "readings_history"))


# ------------------------------------------------------------------ coverage

def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stamp_run(_t(spark, folder, "latest_responses"))


def sensor_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.sensor_uptime(_t(spark, folder, "watchlist"),
                                  _t(spark, folder, "readings_history"))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of both watchlists; ``unlisted_sensors`` names the sensors."""
    pages = _t(spark, folder, "location_pages")
    catalog.check_complete(pages)
    return coverage.catalog_coverage(_watchlists(spark, folder), catalog.sensor_catalog(pages, guard=False))


def unlisted_sensors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Watched sensors that the newest crawl no longer lists, as written to ``output``."""
    return jobs.unlisted_sensors(spark, _watchlists(spark, folder), _t(spark, folder, "location_pages"),
                                 output or shared_folder(spark, "unlisted-sensors"))


# -------------------------------------------------------------------- upkeep

def renew_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """One current watchlist from both stored ones."""
    return jobs.renew_watchlist(spark, _t(spark, folder, "watchlist"), _t(spark, folder, "legacy_watchlist"),
                                _t(spark, folder, "location_pages"), shared_folder(spark, "watchlist"))


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sound readings and the quarantine, as stored apart."""
    return jobs.clean_history(spark, _t(spark, folder, "readings_history"), shared_folder(spark, "cleaned"))


def city_exceedance_hours(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.city_exceedance_hours(_t(spark, folder, "readings_history"),
                                          _t(spark, folder, "alert_limits"))
