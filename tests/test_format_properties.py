"""Property tests: the JVM text formats agree with a plain Python statement of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_responses import _bytes, _count, _duration
from trafficlens.functions import numbers

LONGS = st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**52))


def _apply(spark, values, fn, kind="bigint"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {kind}")
    return [r.t for r in df.select("i", fn(F.col("x")).alias("t")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(LONGS, min_size=1, max_size=200))
def test_durations_bytes_counts(spark, values):
    assert _apply(spark, values, numbers.format_duration) == [_duration(v) for v in values]
    assert _apply(spark, values, numbers.format_bytes) == [_bytes(v) for v in values]
    assert _apply(spark, values, numbers.format_count) == ["None" if v is None else _count(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(LONGS, min_size=1, max_size=200))
def test_hours_round_half_away_from_zero(spark, values):
    from decimal import ROUND_HALF_UP, Decimal

    def hours(ms):
        if ms is None:
            return None
        return float((Decimal(ms) / Decimal(3600000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    assert _apply(spark, values, numbers.duration_hours) == [hours(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e16, max_value=1e16, exclude_min=True, exclude_max=True)), min_size=1, max_size=200))
def test_float_text_matches_python(spark, values):
    assert _apply(spark, values, numbers.python_float_text, "double") == [None if v is None else repr(v) for v in values]
