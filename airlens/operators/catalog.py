"""The location catalog, built from archived pages of the location listing.

A crawl lists every country page by page. For each (crawl, country, page) the
usable response fetched last is the page's content; a page that never
returned a usable response is a failed page. Page 1's ``meta.found`` and
``meta.limit`` say how many pages a complete crawl has.

The catalog holds one row per element of ``results`` of the chosen pages:
``location_id``, ``location_name`` and ``sensors`` as ``(sensor_id,
sensor_name)`` pairs, in the listing's order. A location listed on two pages
appears twice, as in the listing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from airlens import schemas
from airlens.functions import newest, pick_one, parameter_of, unit_of
from airlens.operators.payloads import OK, classify, is_json_object

PAGE_KEYS = ["crawl_id", "country_id", "page"]


class IncompleteCrawlError(RuntimeError):
    """A crawl lacks a usable response for a page it needs."""


def classify_pages(pages: DataFrame) -> DataFrame:
    """Parse listing bodies; add ``kind``, ``payload`` and ``results``."""
    return classify(pages, schemas.PAGE_BODY)


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Per (crawl, country, page), the usable response fetched last.

    Ties on ``fetched_at`` go to the greatest response id. Only the parsed
    ``results`` travel through the shuffle, not the raw bodies.
    """
    usable = (classify_pages(pages).filter(F.col("kind") == OK)
              .select(*PAGE_KEYS, "fetched_at", "response_id", "results"))
    return pick_one(usable, PAGE_KEYS, ["fetched_at", "response_id"])


def reshape_sensors(sensors: Column) -> Column:
    """Map the listing's sensors to ``(sensor_id, sensor_name)`` in order."""
    return F.transform(sensors, lambda s: F.struct(s["id"].alias("sensor_id"),
                                                   s["name"].alias("sensor_name")))


def locations_of(chosen: DataFrame, keep=("crawl_id", "country_id", "page")) -> DataFrame:
    """One row per element of the chosen pages' ``results``."""
    return chosen.select(*keep, F.inline("results")).select(
        *keep,
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        reshape_sensors(F.col("sensors")).cast(schemas.SENSORS).alias("sensors"))


# ---------------------------------------------------------------- page 1 meta

def page_meta(pages: DataFrame) -> DataFrame:
    """Per (crawl, country), ``found`` and ``page_limit`` from page 1.

    Page 1 counts when it returned HTTP 200 and a JSON object (``results`` is
    not required); the one fetched last wins. Numbers sent as text are read
    too; anything not numeric becomes null.
    """
    first = pages.filter(F.col("page") == 1).withColumn(
        "payload", F.from_json("body", schemas.PAGE_BODY,
                               {"columnNameOfCorruptRecord": "_corrupt_record"}))
    usable = first.filter((F.col("status") == 200) & is_json_object(F.col("body"), F.col("payload")))
    chosen = pick_one(
        usable.select("crawl_id", "country_id", "fetched_at", "response_id",
                      F.col("payload.meta.found").alias("_found"),
                      F.col("payload.meta.limit").alias("_limit")),
        ["crawl_id", "country_id"], ["fetched_at", "response_id"])
    return chosen.select(
        "crawl_id", "country_id",
        F.trim("_found").try_cast("bigint").alias("found"),
        F.trim("_limit").try_cast("bigint").alias("page_limit"))


def plan_pages(pages: DataFrame) -> DataFrame:
    """The pages 1..max(1, ceil(found / limit)) each crawl must fetch.

    Unusable metadata (``found`` not numeric, ``limit`` missing or not
    positive) fails the job with an error naming the crawl and country,
    instead of silently planning a single page.
    """
    meta = page_meta(pages)
    bad = F.col("found").isNull() | F.col("page_limit").isNull() | (F.col("page_limit") <= 0)
    message = F.concat(F.lit("unusable listing metadata for crawl "), F.col("crawl_id"),
                       F.lit(", country "), F.col("country_id").cast("string"))
    n_pages = F.greatest(F.lit(1), F.ceil(F.col("found") / F.col("page_limit")).cast("bigint"))
    checked = meta.withColumn("_n", F.when(bad, F.raise_error(message).cast("bigint")).otherwise(n_pages))
    return checked.select("crawl_id", "country_id",
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("page"))


# ------------------------------------------------------------ crawl validity

def page_failures(pages: DataFrame) -> DataFrame:
    """Pages present in the table that never returned a usable response.

    ``attempts`` counts the page's rows; ``last_status`` and ``last_error`` are
    those of the attempt fetched last. Only small columns are aggregated.
    """
    attempts = classify_pages(pages).select(
        *PAGE_KEYS, "fetched_at", "response_id", "status", "error",
        (F.col("kind") == OK).alias("_ok"))
    picked = pick_one(attempts, PAGE_KEYS, ["fetched_at", "response_id"], extra_aggs=[
        F.count("*").alias("attempts"), F.bool_or("_ok").alias("_any_ok")])
    return picked.filter(~F.col("_any_ok")).select(
        *PAGE_KEYS, "attempts", F.col("status").alias("last_status"),
        F.col("error").alias("last_error"))


def crawl_problems(pages: DataFrame) -> DataFrame:
    """Why the crawls in ``pages`` cannot make a complete catalog.

    One row per (crawl, country, page) that is needed but has no usable
    response: every page present in the table without one, every page that
    page 1's metadata calls for but that is absent, page 1 itself when it has
    no usable response, and a page of its own when the metadata is unusable.

    Bodies are parsed once into a row per page. An absent page shows as a gap
    before the next page or, after the last one, before the number of pages.
    """
    object_body = (F.col("status") == 200) & is_json_object(F.col("body"), F.col("payload"))
    meta = F.struct("fetched_at", "response_id", F.col("payload.meta.found").alias("found"),
                    F.col("payload.meta.limit").alias("limit"))
    status = classify_pages(pages).groupBy(*PAGE_KEYS).agg(
        F.bool_or(F.col("kind") == OK).alias("usable"), F.max(F.when(object_body, meta)).alias("meta"))
    country = Window.partitionBy("crawl_id", "country_id")
    in_order = country.orderBy("page")
    first = F.max(F.when((F.col("page") == 1) & F.col("usable"), F.struct(
        F.trim("meta.found").try_cast("bigint").alias("found"),
        F.trim("meta.limit").try_cast("bigint").alias("limit")))).over(country)
    rows = status.select(*PAGE_KEYS, "usable", first.alias("first"),
                         F.lead("page").over(in_order).alias("next"),
                         (F.row_number().over(in_order) == 1).alias("leads"))
    last = F.when(F.col("first.limit") > 0, F.ceil(F.col("first.found") / F.col("first.limit")))
    gap_end = F.when(last.isNotNull(), F.least(F.col("next") - 1, last))
    absent = F.when(gap_end > F.col("page"), F.sequence(F.col("page") + 1, gap_end))

    def problem(page, text):
        return F.struct(page.cast("bigint").alias("page"), F.lit(text).alias("problem"))

    own = F.array(
        F.when(~F.col("usable"), problem(F.col("page"), "no usable response")),
        F.when(F.col("leads") & F.col("first").isNull(), problem(F.lit(1), "no usable page 1")),
        F.when(F.col("leads") & F.col("first").isNotNull() & last.isNull(),
               problem(F.lit(1), "unusable page 1 metadata")))
    gaps = F.transform(F.coalesce(absent, F.array().cast("array<bigint>")),
                       lambda page: problem(page, "no usable response"))
    return rows.select("crawl_id", "country_id", F.inline(F.concat(F.array_compact(own), gaps)))


def _guarded(df: DataFrame, problems: DataFrame) -> DataFrame:
    """Make ``df`` fail at execution when ``problems`` has rows.

    The check is a row of its own that is never returned, so it also runs when
    ``df`` is empty. Guard a final result: a join would drop the check unseen.
    """
    n_bad = problems.select(F.count("*")).scalar()
    stop = F.raise_error(F.concat(F.lit("incomplete crawl: "), n_bad.cast("string"),
                                  F.lit(" needed pages have no usable response")))
    check = df.sparkSession.range(1).filter(
        F.when(n_bad > 0, stop.cast("boolean")).otherwise(F.col("id") < 0))
    return df.union(check.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema)))


def newest_crawl(pages: DataFrame) -> DataFrame:
    """The rows of the greatest crawl id (pushed into the scan)."""
    return pages.filter(F.col("crawl_id") == newest(pages, "crawl_id"))


def sensor_catalog(pages: DataFrame, guard: bool = True) -> DataFrame:
    """The nested catalog of the newest crawl.

    With ``guard`` the result fails when the crawl is incomplete; writers
    should call ``check_complete`` first so that nothing is written.
    """
    crawl = newest_crawl(pages)
    catalog = locations_of(chosen_pages(crawl)).select("location_id", "location_name", "sensors")
    return _guarded(catalog, crawl_problems(crawl)) if guard else catalog


def check_complete(pages: DataFrame, max_shown: int = 20) -> None:
    """Raise ``IncompleteCrawlError`` when the newest crawl misses a page.

    Only a bounded sample of the problems reaches the driver.
    """
    shown = crawl_problems(newest_crawl(pages)).orderBy(*PAGE_KEYS).limit(max_shown).collect()
    if shown:
        listed = "; ".join(f"crawl {r.crawl_id} country {r.country_id} page {r.page}: {r.problem}"
                           for r in shown)
        raise IncompleteCrawlError(f"the newest crawl is incomplete: {listed}")


def build_watchlist(pages: DataFrame, selection: DataFrame, cities=None,
                    guard: bool = True) -> DataFrame:
    """Attach the user's City labels to the chosen catalog locations.

    With ``cities``, a collection of labels, only their locations are taken.

    Inner join on ``location_id``: unknown ids drop; a location picked twice or
    listed twice repeats. ``guard`` works as in ``sensor_catalog``.
    """
    if cities is not None:
        selection = selection.filter(F.col("City").isin(list(cities)))
    catalog = sensor_catalog(pages, guard=False)
    watched = (catalog.join(selection.select("location_id", "City"), "location_id")
               .select("location_id", "City", "location_name", "sensors"))
    return _guarded(watched, crawl_problems(newest_crawl(pages))) if guard else watched


def preview_watchlist(watchlist: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` watchlist rows in a repeatable order (a top-n sort)."""
    return (watchlist.orderBy(F.col("location_id").asc_nulls_first(),
                              F.col("City").asc_nulls_first(),
                              F.col("location_name").asc_nulls_first())
            .limit(n))


def sensor_inventory(pages: DataFrame) -> DataFrame:
    """Sensors and locations per country, parameter and unit, newest crawl."""
    locs = locations_of(chosen_pages(newest_crawl(pages)))
    sensors = locs.select("country_id", "location_id", F.inline("sensors"))
    return (sensors.select("country_id", "location_id", "sensor_id",
                           parameter_of("sensor_name").alias("parameter"),
                           unit_of("sensor_name").alias("unit"))
            .groupBy("country_id", "parameter", "unit")
            .agg(F.count_distinct("sensor_id").alias("n_sensors"),
                 F.count_distinct("location_id").alias("n_locations")))


# -------------------------------------------------------- across the crawls

def appearances(pages: DataFrame) -> DataFrame:
    """Each location once per crawl it appears in (usable pages only)."""
    locs = locations_of(chosen_pages(pages), keep=("crawl_id", "page"))
    return pick_one(locs.select("crawl_id", "location_id", "location_name", "sensors", "page"),
                    ["crawl_id", "location_id"], [F.negative(F.col("page"))]).drop("page")


def merged_catalog(pages: DataFrame) -> DataFrame:
    """Catalog after upserting every crawl, oldest first.

    Upserting in crawl order leaves each location with the content of the
    latest crawl that listed it, so the fold is one aggregation by
    ``location_id``. Applying a crawl again changes nothing.
    """
    seen = appearances(pages)
    return pick_one(seen, ["location_id"], ["crawl_id"], extra_aggs=[
        F.min("crawl_id").alias("first_crawl_id"),
        F.max("crawl_id").alias("last_crawl_id")]).select(
        "location_id", "location_name", "sensors", "first_crawl_id", "last_crawl_id")


def catalog_versions(pages: DataFrame) -> DataFrame:
    """Validity intervals of each location's (name, sensors) across crawls.

    A version starts at a location's first crawl and whenever its content
    differs from its previous appearance; crawls where it is absent do not end
    a version. Windows are per location, whose size is bounded by the number
    of crawls.
    """
    seen = appearances(pages)
    by_loc = Window.partitionBy("location_id").orderBy("crawl_id")
    content = F.struct("location_name", "sensors")
    starts = (seen.withColumn("_prev", F.lag(content).over(by_loc))
              .filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(content)))
    return starts.select(
        "location_id", F.col("crawl_id").alias("valid_from"),
        F.lead("crawl_id").over(by_loc).alias("valid_to"),
        "location_name", "sensors")


def catalog_changes(pages: DataFrame) -> DataFrame:
    """What changed between each crawl and the one before it.

    ``added`` / ``removed`` locations, ``renamed`` ones and ``sensors_changed``
    (the set of sensor ids differs; null counts as empty).
    """
    seen = appearances(pages).select(
        "crawl_id", "location_id", "location_name",
        F.array_sort(F.array_distinct(F.coalesce(
            F.transform("sensors", lambda s: s["sensor_id"]),
            F.array().cast("array<bigint>")))).alias("ids"))
    crawls = pages.select("crawl_id").distinct()
    pairs = crawls.withColumn("previous_crawl_id",
                              F.lag("crawl_id").over(Window.orderBy("crawl_id"))) \
        .filter(F.col("previous_crawl_id").isNotNull())
    later = seen.join(pairs, "crawl_id")
    earlier = (seen.withColumnRenamed("crawl_id", "previous_crawl_id")
               .withColumnRenamed("location_name", "_prev_name")
               .withColumnRenamed("ids", "_prev_ids")
               .join(pairs, "previous_crawl_id"))
    both = later.join(earlier, ["crawl_id", "previous_crawl_id", "location_id"], "full_outer")
    change = F.array_compact(F.array(
        F.when(F.col("_prev_ids").isNull() & F.col("ids").isNotNull(), F.lit("added")),
        F.when(F.col("ids").isNull() & F.col("_prev_ids").isNotNull(), F.lit("removed")),
        F.when(F.col("ids").isNotNull() & F.col("_prev_ids").isNotNull()
               & ~F.col("location_name").eqNullSafe(F.col("_prev_name")), F.lit("renamed")),
        F.when(F.col("ids").isNotNull() & F.col("_prev_ids").isNotNull()
               & (F.col("ids") != F.col("_prev_ids")), F.lit("sensors_changed"))))
    return both.select("crawl_id", "previous_crawl_id", "location_id",
                       F.explode(change).alias("change"))


def watchlist_check(watchlist: DataFrame, pages: DataFrame) -> DataFrame:
    """Watchlist entries that no longer fit the newest catalog.

    The catalog is the merged state restricted to locations listed by the
    newest crawl. Problems, first applicable wins: ``unknown_location``,
    ``no_sensors``, ``unknown_sensor``, ``name_mismatch``, ``duplicate`` (the
    second and later identical elements of a location). Identical elements
    are counted in one aggregation, so a heavily repeated entry costs one row
    until the end.
    """
    merged = merged_catalog(pages)
    current = merged.filter(F.col("last_crawl_id") == newest(pages, "crawl_id"))
    known = current.select("location_id", F.lit(True).alias("_known"))
    catalog_sensors = (current.select("location_id", F.inline("sensors"))
                       .groupBy("location_id", "sensor_id")
                       .agg(F.collect_set("sensor_name").alias("_names")))
    rows = watchlist.select("location_id", "sensors")
    empty_rows = (rows.filter(F.coalesce(F.size("sensors"), F.lit(0)) <= 0)
                  .groupBy("location_id").agg(F.count("*").alias("_n"))
                  .select("location_id", F.lit(None).cast("bigint").alias("sensor_id"),
                          F.lit(None).cast("string").alias("sensor_name"), "_n",
                          F.lit(True).alias("_row_level")))
    elements = (rows.select("location_id", F.inline("sensors"))
                .groupBy("location_id", "sensor_id", "sensor_name").agg(F.count("*").alias("_n"))
                .withColumn("_row_level", F.lit(False)))
    entries = (elements.unionByName(empty_rows)
               .join(known, "location_id", "left")
               .join(catalog_sensors, ["location_id", "sensor_id"], "left"))
    problem = (F.when(F.col("_known").isNull(), F.lit("unknown_location"))
               .when(F.col("_row_level"), F.lit("no_sensors"))
               .when(F.col("_names").isNull(), F.lit("unknown_sensor"))
               .when(F.col("sensor_name").isNull()
                     | ~F.array_contains(F.col("_names"), F.col("sensor_name")),
                     F.lit("name_mismatch"))
               .when(F.col("_n") > 1, F.lit("duplicate")))
    copies = F.when(problem == "duplicate", F.col("_n") - 1).otherwise(F.col("_n"))
    flagged = entries.withColumn("problem", problem).withColumn("_copies", copies) \
        .filter(F.col("problem").isNotNull())
    return flagged.select("location_id", "sensor_id", "sensor_name", "problem",
                          F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_k")) \
        .drop("_k")
