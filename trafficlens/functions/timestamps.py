"""Parsing of the text timestamps stored in the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored timestamp is valid only in this exact shape: ISO date, a space, a
# 24-hour time, and an optional fraction of one to six digits.
LOG_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_log_timestamp(text: Column) -> Column:
    """Text to TIMESTAMP_NTZ, or NULL when the shape or the calendar date is wrong.

    The shape test rejects `DD.MM.YYYY` dates, trailing spaces and empty text;
    `try_cast` then rejects impossible days such as 30 February. No time zone is
    applied, so hours stay as written.
    """
    return F.when(text.rlike(LOG_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


EPOCH = "1970-01-01"


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from the epoch to a TIMESTAMP_NTZ, as written, without a time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def duckdb_log_timestamp(text_sql: str) -> str:
    """The same rule as DuckDB SQL, for the test queries that check the Spark results."""
    pattern = LOG_TIMESTAMP_PATTERN.removeprefix("^").removesuffix(r"\z")
    return (
        f"CASE WHEN regexp_full_match({text_sql}, '{pattern}') "
        f"THEN TRY_CAST({text_sql} AS TIMESTAMP) END"
    )
