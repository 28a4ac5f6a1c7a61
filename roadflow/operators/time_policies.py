"""Event-time policies for late and out-of-order arrivals.

Both clamp an event time forward so it never lags an arrival-based bound by more
than a tolerance; the original time is kept alongside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import shift_seconds, utc_date


def adjust_late(
    df: DataFrame, event_time: str, arrival: str, tolerance_seconds: int = 60,
    out: str = "adjusted_time",
) -> DataFrame:
    """``out`` = the later of ``event_time`` and ``arrival`` minus the tolerance.

    A row exactly ``tolerance_seconds`` late keeps its time; one second more moves
    it forward one second.
    """
    return df.withColumn(
        out, F.greatest(F.col(event_time), shift_seconds(arrival, -tolerance_seconds))
    )


def running_max_by_arrival(
    df: DataFrame, value: str, arrival: str, groups: Sequence[str], out: str
) -> DataFrame:
    """``out`` = greatest ``value`` over rows of the same groups that arrived at or
    before this row (equal arrivals included).

    Computed as a two-level prefix maximum so no task holds a whole group: a
    running maximum within each (group, arrival day), plus the greatest value of
    all earlier days, taken from a small per-day summary.
    """
    day = "_arrival_day"
    with_day = df.withColumn(day, utc_date(arrival))
    keys = [*groups, day]
    within = Window.partitionBy(*keys).orderBy(F.col(arrival)).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier_days = Window.partitionBy(*groups).orderBy(day).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = (
        with_day.groupBy(*keys)
        .agg(F.max(value).alias("_day_max"))
        .withColumn("_carry", F.max("_day_max").over(earlier_days))
        .drop("_day_max")
    )
    return (
        with_day.withColumn("_local", F.max(value).over(within))
        .join(per_day, keys, "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_local", "_carry", day)
    )


def adjust_out_of_order(
    df: DataFrame,
    event_time: str,
    arrival: str,
    groups: Sequence[str],
    tolerance_seconds: int = 50,
    out: str = "adjusted_time",
) -> DataFrame:
    """``out`` = the later of ``event_time`` and M minus the tolerance, where M is the
    greatest ``event_time`` of the group among rows arrived at or before this one."""
    with_max = running_max_by_arrival(df, event_time, arrival, groups, "_seen_max")
    return with_max.withColumn(
        out, F.greatest(F.col(event_time), shift_seconds("_seen_max", -tolerance_seconds))
    ).drop("_seen_max")
