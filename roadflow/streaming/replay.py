"""Replay of archived snapshots through the live queries without losing history.

A stream's watermark follows the newest file it has read, and files stamped well before
it are no longer joined or counted.  A backlog read in any other order than that of its
stamps therefore loses rows.  Here it is dealt out in slices of time, oldest first: a slice
is released into a folder that the streams watch, drained, and followed by the next, so the
watermark never passes a file that is still to come.  How much one slice holds changes
nothing in the output.

Files that turn up behind what was released, say after an outage, can't go through the
streams any more.  :func:`repair` recomputes the hours of the outputs that they touch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.time import shift_seconds, utc_hour_key, utc_minute_key
from roadflow.operators.merges import read_if_exists, replace_partitions
from roadflow.schemas import ARCHIVE
from roadflow.sources.archive import with_stamp
from roadflow.sources.tables import BYTES_PER_BATCH

RELEASED = T.StructType([*ARCHIVE.fields, T.StructField("until", T.StringType())])


def time_slices(files: DataFrame, most_bytes: int) -> list[tuple[str, str]]:
    """(first, last) minute keys of consecutive slices of at most ``most_bytes``, or one minute, each.

    ``files`` has a ``minute`` and a ``value``; the driver gets one size for each minute.
    """
    sizes = files.groupBy("minute").agg(F.sum(F.octet_length("value")).alias("size")).orderBy("minute").collect()
    slices, held = [], 0
    for minute, size in sizes:
        if slices and held + size <= most_bytes:
            slices[-1] = (slices[-1][0], minute)
            held += size
        else:
            slices.append((minute, minute))
            held = size
    return slices


def drain_in_time_order(
    archive: DataFrame, folder: str, drain: Callable[[DataFrame], DataFrame],
    most_bytes: int = int(BYTES_PER_BATCH),
) -> DataFrame:
    """Feed the stamped files of ``archive`` to ``drain`` slice by slice and return its last result.

    ``drain`` takes a stream of archive rows, works off what is pending and stops; its
    queries keep their checkpoints between calls.  ``folder`` holds what was released.  A
    later call with more files continues after the last slice, and first works off what
    a stopped run had released; :func:`late_files` lists those it can't take in.
    """
    spark = archive.sparkSession
    released = read_if_exists(spark, folder, RELEASED)
    last = released.agg(F.max("until")).first()[0] if released is not None else None
    files = with_stamp(archive).where("event_time is not null").select(*ARCHIVE.fieldNames(), utc_minute_key("event_time").alias("minute"))
    if last:
        files = files.where(F.col("minute") > last)
    slices = time_slices(files, most_bytes)
    if released is None and not slices:
        spark.createDataFrame([], ARCHIVE).write.parquet(folder)
    stream = lambda: spark.readStream.schema(RELEASED).parquet(folder).drop("until")
    result = drain(stream()) if last or not slices else None
    for first, until in slices:
        rows = files.where(F.col("minute").between(first, until)).drop("minute").withColumn("until", F.lit(until))
        replace_partitions(rows, folder, "until", compact=False)
        result = drain(stream())
    return result


def late_files(archive: DataFrame, folder: str) -> DataFrame:
    """Stamped files that belong before the end of what was released, but were not part of it."""
    released = read_if_exists(archive.sparkSession, folder, RELEASED)
    if released is None:
        return archive.limit(0)
    last = released.agg(F.max("until")).first()[0]
    digest = F.sha2("value", 256).alias("_digest")
    late = with_stamp(archive).where(utc_minute_key("event_time") <= last).select(*ARCHIVE.fieldNames(), digest)
    return late.join(released.select("path", digest), ["path", "_digest"], "left_anti").drop("_digest")


def touched_hours(missed: DataFrame, reach: int = 120) -> list[str]:
    """Hour keys of the readings whose results the missed files may change: those of their own minute and, for descriptions, up to ``reach`` seconds before."""
    times = with_stamp(missed).where("event_time is not null")
    hours = F.array(utc_hour_key("event_time"), utc_hour_key(shift_seconds("event_time", -reach)))
    return sorted(r[0] for r in times.select(F.explode(F.when(F.col("feed") == "descriptions", hours).otherwise(F.slice(hours, 1, 1)))).distinct().collect())


def repair(
    archive: DataFrame, missed: DataFrame, outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
    most_hours: int = 24 * 7,
) -> None:
    """Recompute the hours of each output that the ``missed`` files of ``archive`` touch.

    ``outputs`` gives for each name its table, partitioned by ``hour_key`` (hour of the
    readings), and the query that computes it from archive rows.  Whole hours are replaced,
    so a repair that stopped can be run again, and a second one changes nothing.
    """
    hours = touched_hours(missed)
    files = with_stamp(archive).where("event_time is not null")
    for start in range(0, len(hours), most_hours):
        some = hours[start : start + most_hours]
        # Descriptions of the first minutes of the next hour belong to readings of this one.
        near = utc_hour_key("event_time").isin(some) | ((F.col("feed") == "descriptions") & utc_hour_key(shift_seconds("event_time", -120)).isin(some))
        rows = files.where(near).select(*ARCHIVE.fieldNames())
        for table, query in outputs.values():
            replace_partitions(query(rows).where(F.col("hour_key").isin(some)), table, "hour_key")
