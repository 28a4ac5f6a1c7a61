"""Aggregations that pick or combine rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.schemas import SENSOR_KEY


def keys_present(keys: Sequence[str]) -> Column:
    """True when no key part is null (null parts never match another row)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest, nulls lowest.

    Ties on ``order`` are broken by the ``carry`` columns, so the pick is
    deterministic.  ``max`` over a struct aggregates partially before the
    shuffle, so a key holding a large share of the rows costs no more than others.
    """
    cols = list(order) + [c for c in carry if c not in order]
    best = (
        df.where(keys_present(keys))
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_best"))
    )
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])


def newest_description(descriptions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each described sensor's newest row: greatest ``load_date``, ties broken by the
    greatest (latitude, longitude) text.  ``date`` is that ``load_date``."""
    picked = newest_per_key(
        descriptions, SENSOR_KEY, ("load_date", "latitude", "longitude"), carry
    )
    return picked.withColumnRenamed("load_date", "date")


def mean_of(value: str) -> Column:
    """Mean of the non-null values (null when there are none)."""
    return F.avg(F.col(value))


def sum_or_null(value: Column) -> Column:
    """Sum of the non-null values; null when nothing is added."""
    return F.sum(value)
