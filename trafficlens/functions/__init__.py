"""Column expressions shared by the operators. All run inside the JVM."""

from trafficlens.functions.numbers import (
    duration_hours,
    format_bytes,
    format_count,
    format_duration,
    format_decimal,
    format_signed_percent,
    loose_bigint,
    ms_to_seconds,
)
from trafficlens.functions.timestamps import parse_log_timestamp

__all__ = [
    "duration_hours",
    "format_bytes",
    "format_count",
    "format_decimal",
    "format_duration",
    "format_signed_percent",
    "loose_bigint",
    "ms_to_seconds",
    "parse_log_timestamp",
]
