"""Joins between readings and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.time import MICROS_PER_SECOND, epoch_micros
from roadflow.schemas import SENSOR_KEY


def join_dimension(facts: DataFrame, dim: DataFrame, keys: Sequence[str] = SENSOR_KEY) -> DataFrame:
    """Inner equi-join on the sensor key; facts without a dimension row drop out.

    Both sides are expected to be aggregated to one row per key (and slot) first,
    so the join size follows the sensor count, not the raw row count.
    """
    return facts.join(dim, list(keys), "inner")


def join_unmatched(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key has no equal in ``target`` (null keys never match)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_seconds: int,
    upper_seconds: int,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Pairs with equal keys whose ``right_time - left_time`` lies in
    ``[lower_seconds, upper_seconds]`` (inclusive, elapsed time).

    ``left_time`` and ``right_time`` must have different names.  The time range
    becomes part of the equi-join key: each right row is copied to the few left time
    buckets it can reach, so a busy sensor is spread over many join partitions and
    no pair outside the range is ever formed.  On streams the range predicate on
    the two event times stays in the condition, so watermarks evict join state.
    """
    lo = F.lit(lower_seconds * MICROS_PER_SECOND)
    hi = F.lit(upper_seconds * MICROS_PER_SECOND)
    width = F.lit(bucket_seconds * MICROS_PER_SECOND)
    l_bucket = F.floor(epoch_micros(F.col(left_time)) / width)
    r_us = epoch_micros(F.col(right_time))
    first = F.floor((r_us - hi) / width)
    last = F.floor((r_us - lo) / width)
    left_b = left.where(F.col(left_time).isNotNull()).withColumn("_bucket", l_bucket)
    right_b = right.where(F.col(right_time).isNotNull()).withColumn(
        "_bucket", F.explode(F.sequence(first, last))
    )
    if left.isStreaming or right.isStreaming:
        # The range predicate on the two event times lets watermarks evict join state.
        cond = [left_b[k] == right_b[k] for k in [*keys, "_bucket"]]
        cond.append(right_b[right_time] >= left_b[left_time] + F.expr(f"INTERVAL {lower_seconds} SECONDS"))
        cond.append(right_b[right_time] <= left_b[left_time] + F.expr(f"INTERVAL {upper_seconds} SECONDS"))
        joined = left_b.join(right_b, cond, "inner")
        return joined.select(
            *[left_b[k].alias(k) for k in keys],
            *[left_b[c] for c in left.columns if c not in keys],
            *[right_b[c] for c in right.columns if c not in keys],
        )
    joined = left_b.join(right_b, list(keys) + ["_bucket"], "inner")
    delta = epoch_micros(F.col(right_time)) - epoch_micros(F.col(left_time))
    return joined.where((delta >= lo) & (delta <= hi)).drop("_bucket")
