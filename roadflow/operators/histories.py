"""Histories of changes, kept from observations that may arrive in any order.

An observation says what some values of a key were at a time.  The history holds a row only
where a value changed.  Taking in a batch recomputes each key from its earliest new
observation on, starting from what the history says just before it: newer observations cost
a look at their own days, and late ones find their place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.time import utc_date
from roadflow.operators.aggregates import keys_present, newest_per_key
from roadflow.operators.merges import replace_partitions
from roadflow.operators.versions import read_newest, write_version


def changes(observed: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], known: DataFrame | None = None) -> DataFrame:
    """Each key's first observation and every later one that differs from the one before it.

    A null value was not reported and stays what it was.  ``known`` gives the state of some
    keys before their first observation.  Expects one row per key and time.
    """
    rows = observed.select(*keys, time, *values, F.lit(False).alias("_known"))
    if known is not None:
        rows = rows.unionByName(known.select(*keys, time, *values, F.lit(True).alias("_known")))
    in_order = Window.partitionBy(*keys).orderBy(time)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.struct(*[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values])
    states = rows.select(*keys, time, "_known", state.alias("_state"))
    compared = states.withColumn("_before", F.lag("_state").over(in_order))
    changed = ~F.col("_known") & ~F.col("_state").eqNullSafe(F.col("_before"))
    return compared.where(changed).select(*keys, time, "_state.*")


@dataclass(frozen=True)
class History:
    """A stored history under ``folder``: its observations by day, its changes by month.

    Of several observations of a key at one time the greatest (``order``, ``values``) counts.
    """

    folder: str
    keys: tuple[str, ...]
    time: str
    values: tuple[str, ...]
    order: tuple[str, ...] = ()

    def _one_per_time(self, rows: DataFrame) -> DataFrame:
        return newest_per_key(rows, [*self.keys, self.time], self.order, self.values)

    def _changes_schema(self, rows: DataFrame) -> T.StructType:
        kept = rows.select(*self.keys, self.time, *self.values).schema.fields
        return T.StructType([*[T.StructField(f.name, f.dataType) for f in kept], T.StructField("month", T.StringType())])

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Add the observations of one micro-batch; taking it in again changes nothing.

        Rows without a key part or a time are ignored.  Months before the earliest
        observation of the batch are read for the last known state, but not written.
        """
        spark, path = batch.sparkSession, f"{self.folder}/observations"
        day = F.date_format(utc_date(self.time), "yyyyMMdd")
        fresh = self._one_per_time(batch).withColumns({"day": day, "batch_id": F.lit(batch_id).cast("long")})
        replace_partitions(fresh, path, ["day", "batch_id"], compact=False)
        stored = spark.read.schema(fresh.schema).parquet(path).where(F.col("batch_id") <= batch_id)
        since = stored.where(F.col("batch_id") == batch_id).groupBy(*self.keys).agg(F.min(self.time).alias("_since"), F.min("day").alias("_day"))
        first_day = since.agg(F.min("_day")).first()[0]
        if first_day is None:
            return
        keys, since = list(self.keys), since.drop("_day")
        later = stored.where(F.col("day") >= first_day).join(since, keys).where(F.col(self.time) >= F.col("_since"))
        old = read_newest(spark, f"{self.folder}/changes", self._changes_schema(fresh), "month", before=batch_id + 1)
        month = F.date_format(utc_date(self.time), "yyyyMM")
        if old is None:
            result = changes(self._one_per_time(later), keys, self.time, self.values).withColumn("month", month)
        else:
            earlier = old.join(since, keys).where(F.col(self.time) < F.col("_since"))
            known = newest_per_key(earlier, keys, [self.time], self.values)
            new = changes(self._one_per_time(later), keys, self.time, self.values, known).withColumn("month", month)
            touched = old.where(F.col("month") >= first_day[:6])
            kept = touched.join(since, keys, "left").where(F.col("_since").isNull() | (F.col(self.time) < F.col("_since"))).drop("_since")
            # A row without a key keeps a month that loses its last change from showing its old version.
            months = touched.select("month").distinct()
            result = kept.unionByName(new).unionByName(months, allowMissingColumns=True)
        write_version(result, f"{self.folder}/changes", batch_id + 1, "month")

    def read(self, spark: SparkSession, types: T.StructType) -> DataFrame:
        """All changes; ``types`` declares the columns (more of them do no harm)."""
        schema = self._changes_schema(spark.createDataFrame([], types))
        rows = read_newest(spark, f"{self.folder}/changes", schema, "month")
        rows = spark.createDataFrame([], schema) if rows is None else rows.where(keys_present(self.keys))
        return rows.drop("month")
