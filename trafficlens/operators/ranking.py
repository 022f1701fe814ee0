"""Rankings shared by all top-k reports.

Every ranking has a total order: the measure first, then the keys, with NULLs
placed explicitly, so a limit never picks rows at random among ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_measure(measure: str, keys: Sequence[str], measure_nulls_last: bool = True) -> list[Column]:
    """Measure descending (NULLs last), then each key ascending with NULLs last."""
    first = F.col(measure).desc_nulls_last() if measure_nulls_last else F.col(measure).desc_nulls_first()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, k: int, keys: Sequence[str], per: Sequence[str] | None = None, rank_column: str | None = None) -> DataFrame:
    """The first `k` rows by `measure` descending, then `keys` ascending.

    Without `per` this is a global sort and limit, which Spark plans as
    TakeOrderedAndProject: each task keeps only its own top `k`, so the final
    merge handles `k` rows per task. With `per`, one ranking per group through
    `row_number`, which Spark plans with a group limit before the sort.
    """
    order = order_by_measure(measure, keys)
    if not per:
        return df.orderBy(*order).limit(k)
    name = rank_column or "_rank"
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*per).orderBy(*order)))
    ranked = ranked.where(F.col(name) <= k)
    return ranked if rank_column else ranked.drop(name)
