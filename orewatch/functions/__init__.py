"""Column expressions shared by the operators."""

from orewatch.functions.columns import (
    day_of,
    hour_start,
    minutes_between,
    on_day,
    parse_day,
    present,
    ratio,
    reason_key,
    record_key,
    seconds_between,
    strip_ws,
    timestamp_text,
    wall_clock_from_instant,
    wall_clock_instant,
)
