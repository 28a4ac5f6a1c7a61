"""Window results of a live query: a log for windows that may still change, final rows for the rest.

Every micro-batch appends what it adds to its windows.  Once the watermark has left a whole
day behind, the day's windows can't change any more: they are computed once from the log and
stored as final rows.  Reading computes only the days since, however old the query is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.time import as_utc_datetime, utc_date
from roadflow.operators.merges import read_or_empty, replace_partitions

DAY = T.StructField("day", T.StringType())
MARK = T.StructType([T.StructField("until", T.StringType())])
# A matched description may come this long after the reading whose window it changes.
REACH = timedelta(minutes=2)


def _day() -> Column:
    return F.date_format(utc_date("window_start"), "yyyyMMdd")


@dataclass(frozen=True)
class WindowLog:
    """Windows stored under ``folder``; ``finish`` turns rows of the log (``logged`` and ``batch_id``) into results."""

    folder: str
    logged: T.StructType
    finish: Callable[[DataFrame], DataFrame]

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch; a repeated batch replaces its own rows."""
        rows = batch.withColumns({"day": _day(), "batch_id": F.lit(batch_id).cast("long")})
        replace_partitions(rows, f"{self.folder}/log", ["day", "batch_id"], compact=False)

    def _log(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.folder}/log", T.StructType([*self.logged.fields, DAY, T.StructField("batch_id", T.LongType())]))

    def sealed_until(self, spark: SparkSession) -> str:
        """The first day that isn't sealed; the mark is written after the final rows, so a stopped run seals them again."""
        return read_or_empty(spark, f"{self.folder}/sealed_until", MARK).agg(F.max("until")).first()[0] or ""

    def seal(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Store the days behind the watermark that ``query`` has reached as final rows."""
        progress = query.lastProgress
        watermark = progress and progress["eventTime"].get("watermark")
        if not watermark:
            return
        until, since = f"{as_utc_datetime(watermark) - REACH:%Y%m%d}", self.sealed_until(spark)
        if until <= since:
            return
        closed = self._log(spark).where((F.col("day") >= since) & (F.col("day") < until))
        replace_partitions(self.finish(closed).withColumn("day", _day()), f"{self.folder}/final", "day")
        spark.createDataFrame([(until,)], MARK).write.mode("append").parquet(f"{self.folder}/sealed_until")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every window's result so far."""
        until = self.sealed_until(spark)
        still_open = self.finish(self._log(spark).where(F.col("day") >= until))
        final = read_or_empty(spark, f"{self.folder}/final", T.StructType([*still_open.schema.fields, DAY]))
        return final.where(F.col("day") < until).drop("day").unionByName(still_open)
