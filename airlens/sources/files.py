"""Files the jobs read and write: watchlist JSON, catalog JSON Lines, readings
CSV and the snapshot history.

Every reader declares its schema; nothing is inferred. Text formats are
lossy with Spark's defaults (CSV trims outer spaces, escapes quotes with a
backslash and cannot tell null from an empty string), so the writers and
readers here set the options that make a round trip exact.

In CSV a backslash is written as ``\\\\``, a line feed as ``\\n`` and a carriage
return as ``\\r``. Each reading is therefore one line, which lets several tasks
share a large file, and a text never looks like the null marker ``\\N``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from airlens import schemas

# CSV options shared by the readings writer and reader: RFC 4180 quoting
# (a quote is escaped by doubling it), outer spaces kept, null written as \N
# and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
}
CSV_WRITE = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ = {**CSV_OPTIONS, "emptyValue": ""}


class MissingInputError(FileNotFoundError):
    """An input file the job needs does not exist."""


def _texts(frame: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``change`` applied to every text column of readings."""
    return frame.withColumns({name: change(F.col(name)) for name, kind in frame.dtypes
                              if kind == "string" and name in schemas.READING_COLUMNS})


def escape_lines(text: Column) -> Column:
    """Text on one line: backslashes and line breaks as two characters each."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape_lines(text: Column) -> Column:
    """The text that ``escape_lines`` was given."""
    between = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(F.replace(
        part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(between, "\\")).otherwise(text)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist kept as one JSON array spread over many lines.

    ``multiLine`` makes the array one document with a row per element; a
    missing file fails here, before any request or job is planned.
    """
    try:
        return (spark.read.schema(schemas.WATCHLIST).option("multiLine", "true")
                .option("mode", "FAILFAST").json(path))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            raise MissingInputError(f"watchlist not found: {path}") from e
        raise


def write_watchlist(watchlist: DataFrame, path: str) -> None:
    """Write a watchlist as one JSON array in a single file, replacing the folder.

    Rows become JSON in parallel; one task then writes them in order, without
    holding them in memory.
    """
    names = [f.name for f in schemas.WATCHLIST.fields]
    rows = watchlist.select(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}).alias("text"),
                            F.lit(1).alias("part"), "location_id")
    frame = watchlist.sparkSession.createDataFrame([("[", 0), ("]", 2)], "text string, part int")
    lines = (rows.unionByName(frame, allowMissingColumns=True)
             .repartition(1).sortWithinPartitions("part", "location_id", "text")
             .withColumn("line", F.monotonically_increasing_id()))
    # The opening bracket is line 0 and the first element line 1.
    later = (F.col("part") == 1) & (F.col("line") > 1)
    (lines.select(F.when(later, F.concat(F.lit(","), "text")).otherwise(F.col("text")))
     .write.mode("overwrite").text(path))


def write_catalog(catalog: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the catalog as JSON Lines, replacing the folder.

    ``sensors`` stays an array of objects; null fields are written as JSON
    null so that a null ``sensors`` and an empty one read back as they were.
    With ``single_file`` the rows are range-sorted by ``location_id`` into one
    file (one task writes it; use it for small catalogs only).
    """
    out = catalog.select(*[f.name for f in schemas.CATALOG.fields])
    if single_file:
        out = out.repartition(1).sortWithinPartitions("location_id")
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG).json(path)


def write_readings(readings: DataFrame, path: str, single_file: bool = False) -> None:
    """Write readings as CSV with a header line, replacing the folder.

    An empty result still leaves a header-only file.
    """
    out = readings.select(*schemas.READING_COLUMNS)
    if single_file:
        out = out.repartition(1).sortWithinPartitions("location_id", "sensor_id")
    _texts(out, escape_lines).write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return _texts(spark.read.schema(schemas.READINGS).options(**CSV_READ).csv(path), unescape_lines)


def write_snapshot(history: DataFrame, root: str, fmt: str = "parquet",
                   compression: str | None = None) -> None:
    """Store rows as one ``run_id=<run>`` partition per run under ``root``.

    Dynamic partition overwrite replaces exactly the runs present in
    ``history`` and leaves every other run's partition untouched, so writing
    a run again is idempotent. Rows are clustered by run before the write so
    that each run's rows land in few files; a large run is split over several.
    Files are sorted by time, so that slices of it skip most of their contents.
    ``compression`` names a codec, such as ``gzip`` for CSV, which is plain by default.
    """
    out = history.select(*schemas.HISTORY_COLUMNS).hint("rebalance", "run_id")
    if fmt == "csv":
        out = _texts(out, escape_lines)
    writer = (out.sortWithinPartitions("run_id", "datetime_utc", "location_id", "sensor_id").write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("run_id"))
    if compression is not None:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(root)
    else:
        writer.format(fmt).save(root)


def read_history(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read every stored run under ``root`` as one history table.

    Works for ``run_id=<run>`` partitions and for bare folders named by the
    run id (files without a ``run_id`` column): in both layouts the run id is
    taken from the folder name, as text. Partition discovery is told that
    ``run_id`` is a string so that leading zeros survive.
    """
    schema = schemas.READINGS
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.options(**CSV_READ).format("csv")
    else:
        reader = reader.format(fmt)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:run_id=)?([^/=]+)/[^/]+$", 1)
    history = reader.load(root).select(*schemas.READING_COLUMNS, folder.alias("run_id"))
    return _texts(history, unescape_lines) if fmt == "csv" else history
