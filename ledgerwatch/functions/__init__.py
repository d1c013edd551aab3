"""Column-level helpers: zone-free time arithmetic."""

from .timecols import (
    hour_floor,
    hours_between,
    is_off_hours,
    local_date,
    minute_floor,
    ntz_literal,
    shift_hours,
    with_local_time,
)

__all__ = [
    "hour_floor",
    "hours_between",
    "is_off_hours",
    "local_date",
    "minute_floor",
    "ntz_literal",
    "shift_hours",
    "with_local_time",
]
