"""Row filters and flags over the canonical log table.

All are narrow: a `where` or a projection that Catalyst pushes into the Parquet
scan where it can (equality and IN on `app` and `category` reach PushedFilters).
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.catalog import ENTERTAINMENT_APPS, SOCIAL_APPS, SOCIAL_CATEGORIES


def is_social(apps: Sequence[str] = SOCIAL_APPS, categories: Sequence[str] = SOCIAL_CATEGORIES) -> Column:
    """True when the category or the exact app name marks social media; never NULL."""
    return F.coalesce(F.col("category").isin(list(categories)), F.lit(False)) | F.coalesce(
        F.col("app").isin(list(apps)), F.lit(False)
    )


def is_non_business(
    apps: Sequence[str] = SOCIAL_APPS,
    categories: Sequence[str] = SOCIAL_CATEGORIES,
    extra_apps: Sequence[str] = ENTERTAINMENT_APPS,
) -> Column:
    """Social use, or one of the entertainment apps by exact name; never NULL."""
    return is_social(apps, categories) | F.coalesce(F.col("app").isin(list(extra_apps)), F.lit(False))


def in_working_hours(start: int = 9, end: int = 17) -> Column:
    """Monday to Friday with `start <= hour < end`; false for a NULL timestamp."""
    weekday = F.dayofweek("ts")  # 1 is Sunday, 7 is Saturday
    hour = F.hour("ts")
    return F.coalesce((weekday >= 2) & (weekday <= 6) & (hour >= start) & (hour < end), F.lit(False))


def raw_social_prefilter(
    raw: DataFrame,
    apps: Sequence[str] = SOCIAL_APPS,
    categories: Sequence[str] = SOCIAL_CATEGORIES,
    category_col: str = "appcat",
) -> DataFrame:
    """The social-media test on the raw (un-normalised) columns.

    The listed names are never empty, so this keeps exactly the rows the
    canonical test keeps, but on plain columns Catalyst pushes it into the
    Parquet scan (turning `''` into NULL first would hide the column).
    """
    return raw.where(F.col(category_col).isin(list(categories)) | F.col("app").isin(list(apps)))


def raw_days_prefilter(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Raw rows whose `date` text lies between two days, both included.

    Rows with a valid timestamp have an ISO date, which sorts as text, so this
    drops none of theirs within these days and reaches the Parquet scan.
    """
    return raw.where(F.col("date").between(first.isoformat(), last.isoformat()))


def filter_social_media(
    logs: DataFrame, apps: Sequence[str] = SOCIAL_APPS, categories: Sequence[str] = SOCIAL_CATEGORIES
) -> DataFrame:
    """Keep rows of social media use, by category or by one of the app names."""
    return logs.where(F.col("category").isin(list(categories)) | F.col("app").isin(list(apps)))


def tag_non_business(
    logs: DataFrame,
    apps: Sequence[str] = SOCIAL_APPS,
    categories: Sequence[str] = SOCIAL_CATEGORIES,
    extra_apps: Sequence[str] = ENTERTAINMENT_APPS,
) -> DataFrame:
    """Add `is_social` and `is_non_business`, both never NULL.

    The app lists are short literals, so the test is an `IN` inside whole-stage
    code rather than a join to a lookup table.
    """
    return logs.withColumns(
        {"is_social": is_social(apps, categories), "is_non_business": is_non_business(apps, categories, extra_apps)}
    )


def filter_working_hours(logs: DataFrame, start: int = 9, end: int = 17) -> DataFrame:
    """Keep rows on Monday to Friday with `start <= hour < end`; NULL times drop out."""
    return logs.where(in_working_hours(start, end))


def filter_recent(logs: DataFrame, days: int = 7, as_of: dt.date | str | None = None) -> DataFrame:
    """Keep the `days` calendar days ending at `as_of`, by default the latest day.

    The default is found first by one small aggregate (one value reaches the
    driver) and then used as a literal, so on a day-partitioned table the filter
    prunes partitions instead of scanning every day.
    """
    if as_of is None:
        as_of = logs.agg(F.max("log_date")).first()[0]
        if as_of is None:
            return logs.where(F.lit(False))
    end = F.lit(as_of).cast("date")
    return logs.where((F.col("log_date") > F.date_sub(end, days)) & (F.col("log_date") <= end))
