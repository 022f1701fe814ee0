"""Intermediate tables: written once to the shared folder, so that no later step repeats the work behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trafficlens.workspace import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows under the session's shared folder and read them back.

    This cuts the plan's history: a lost executor costs its running tasks only.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
