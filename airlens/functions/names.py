"""Sensor names: ``<parameter> <unit>``, split at the first space.

One parameter can come in two units (``co ppb`` and ``co µg/m³``), so levels
are only ever compared within one (parameter, unit) pair.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parameter_of(name="sensor_name") -> Column:
    """Text before the first space; the whole name when it has no space."""
    return F.substring_index(_col(name), " ", 1)


def unit_of(name="sensor_name") -> Column:
    """Text after the first space, unchanged; null when there is no space."""
    n = _col(name)
    pos = F.instr(n, " ")
    return F.when(pos > 0, F.substr(n, pos + F.lit(1)))
