"""Time text of readings and runs.

Readings carry their times as text: ``datetime_utc`` is
``yyyy-MM-ddTHH:mm:ssZ`` and ``datetime_local`` is the same instant written
with its ``+hh:mm`` offset. Run ids are ``yyyyMMddHHmmss`` in UTC. The parsers
check the form first and use ``try_cast`` so that unreadable outside data becomes null instead of
failing the job, and every derived day or hour is computed from epoch
seconds so that results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_LOCAL_TEXT = r"^\d{4}-\d{2}-\d{2}T(\d{2}):\d{2}:\d{2}([+-])(\d{2}):(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text="datetime_utc") -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as a TIMESTAMP; null when null or unreadable."""
    t = _col(text)
    return F.when(t.rlike(_UTC_TEXT), t.try_cast("timestamp"))


def run_instant(run_id="run_id") -> Column:
    """A ``yyyyMMddHHmmss`` UTC run id as a TIMESTAMP; null when unreadable."""
    r = _col(run_id)
    part = [F.substring(r, start, length) for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    text = F.concat(F.concat_ws("-", *part[:3]), F.lit("T"), F.concat_ws(":", *part[3:]), F.lit("Z"))
    return F.when(r.rlike(r"^\d{14}\z"), text.try_cast("timestamp"))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """An instant truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def offset_minutes(text="datetime_local") -> Column:
    """Signed minutes of the ``+hh:mm``/``-hh:mm`` suffix of a local time text."""
    t = _col(text)
    ok = t.rlike(_LOCAL_TEXT)
    hh = F.regexp_extract(t, _LOCAL_TEXT, 3).cast("int")
    mm = F.regexp_extract(t, _LOCAL_TEXT, 4).cast("int")
    sign = F.when(F.regexp_extract(t, _LOCAL_TEXT, 2) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(ok & (mm < 60), sign * (hh * 60 + mm))


def local_hour(text="datetime_local") -> Column:
    """Wall-clock hour (0-23) written in a local time text, not converted."""
    t = _col(text)
    h = F.regexp_extract(t, _LOCAL_TEXT, 1).cast("int")
    return F.when(t.rlike(_LOCAL_TEXT) & (h < 24), h)
