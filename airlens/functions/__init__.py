"""Column expressions shared by the operators.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from airlens.functions.names import parameter_of, unit_of
from airlens.functions.times import (
    local_hour,
    offset_minutes,
    run_instant,
    utc_day,
    utc_hour,
    utc_instant,
)
from airlens.functions.select import first_of_each, mark_first, newest, pick_one

__all__ = [
    "parameter_of", "unit_of",
    "utc_instant", "utc_day", "utc_hour", "run_instant", "offset_minutes", "local_hour",
    "pick_one", "first_of_each", "mark_first", "newest",
]
