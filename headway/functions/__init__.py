"""Column expressions used across operators. All stay inside the JVM."""

from headway.functions.ids import all_digits, normalize_id, numeric_id
from headway.functions.once import evaluated_once
from headway.functions.time import (
    LOCAL_OFFSET,
    arrival_instant,
    clock_label,
    clock_seconds,
    day_code,
    local_date,
    local_stamp,
    report_instant,
    service_instant,
    utc_date,
    wait_label,
)

__all__ = [
    "LOCAL_OFFSET",
    "all_digits",
    "arrival_instant",
    "clock_label",
    "clock_seconds",
    "day_code",
    "evaluated_once",
    "local_date",
    "local_stamp",
    "normalize_id",
    "numeric_id",
    "report_instant",
    "service_instant",
    "utc_date",
    "wait_label",
]
