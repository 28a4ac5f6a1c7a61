"""Incremental refresh of the curated tables from the staged tables.

Each run reads only staged rows added since the previous run (stream checkpoints
keep the progress) and stops.  Tables kept under the curated root:

* ``audience_positions``, ``profile_positions`` - each sensor's newest description
  (changed rows are appended), one copy per job.
* ``hourly_people`` - people per sensor and hour before the description join,
  partitioned by ``hour_key``; a late description recovers these hours.
* ``hourly_audience`` - the published audience, partitioned by ``hour_key``.
* ``profile_hourly_sums`` - vehicle sums and counts per sensor, hour and
  weekday-hour slot, partitioned by ``hour_key``.
* ``profile_changes`` - how each batch changed the hourly sums, partitioned by ``batch``.
* ``profile_slots`` - the sums rolled up per sensor and slot, partitioned by
  ``week_day``; kept up to date by adding the changes.
* ``traffic_profile`` - the published profile, partitioned by ``week_day``
  (a partition holds one row per sensor and hour of that weekday).

New readings recompute the hours they touch from all staged rows of those hours
(so an hour split over runs is summed whole, and a replayed batch rewrites the
same values), then re-roll only the touched slots and rewrite only the touched
partitions.  New descriptions update ``positions``; the audience hours of sensors
whose position changed and the whole profile (its ``date`` is the newest
description time) are rebuilt from the stored aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.aggregates import keys_present, newest_per_key
from roadflow.operators.merges import (
    cut_lineage, in_partitions, partitioned_writer, read_or_empty, replace_partitions, table_exists, touched_partitions,
)
from roadflow.operators.versions import read_newest, write_version
from roadflow.plans.curated import (
    AUDIENCE_COLUMNS, PROFILE_COLUMNS, hourly_people, profile_hourly_sums,
)
from roadflow.schemas import SENSOR_KEY
from roadflow.streaming.runner import run_to_end, start

KEY = list(SENSOR_KEY)
SLOT = ["week_day", "hour"]
WEEKDAY = ["week_day"]

POSITIONS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("load_date", T.TimestampType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])
HOURLY_PEOPLE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("people_count", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("hour_key", T.StringType()),
])
HOURLY_SUMS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("week_day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("vehicles", T.LongType()),
    T.StructField("counted", T.LongType()),
    T.StructField("hour_key", T.StringType()),
])
SLOT_TOTALS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("vehicles", T.LongType()),
    T.StructField("counted", T.LongType()),
    T.StructField("week_day", T.IntegerType()),
])
CHANGES = T.StructType([
    *HOURLY_SUMS.fields,
    T.StructField("more_vehicles", T.LongType()),
    T.StructField("more_counted", T.LongType()),
    T.StructField("batch", T.LongType()),
])
AUDIENCE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("people_count", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("hour_key", T.StringType()),
])
PROFILE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("descriptive_id", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("avg_vehicles", T.DoubleType()),
    T.StructField("week_day", T.IntegerType()),
])


@dataclass(frozen=True)
class CuratedTables:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/curated/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read(spark: SparkSession, tables: CuratedTables, name: str, schema: T.StructType) -> DataFrame:
    return read_or_empty(spark, tables.path(name), schema)


def stored_positions(spark: SparkSession, tables: CuratedTables, job: str) -> DataFrame:
    """Each sensor's newest description known to the job.

    The table only grows by changed rows and is never rewritten, so a stopped run can
    neither lose positions nor, run again, add different ones.
    """
    return newest_per_key(read(spark, tables, f"{job}_positions", POSITIONS), KEY, ("load_date", "latitude", "longitude"))


def changed_positions(
    spark: SparkSession, batch: DataFrame, tables: CuratedTables, job: str
) -> tuple[DataFrame, DataFrame]:
    """Positions after a batch of description rows, and those of them that changed,
    with ``moved`` telling whether latitude or longitude did (or the sensor is new).

    The caller stores the changed rows last, with :func:`store_positions`: a batch that
    is repeated after a failure then finds the same changes again.  Each job keeps its
    own copy, so each sees every change.
    """
    old = stored_positions(spark, tables, job)
    rows = batch.where(keys_present(KEY)).select(*POSITIONS.fieldNames())
    merged = newest_per_key(old.unionByName(rows), KEY, ("load_date", "latitude", "longitude"))
    merged = cut_lineage(merged)
    o = old.alias("o")
    m = merged.alias("m")
    moved = (
        F.col("o.sensor_id").isNull()
        | ~F.col("m.latitude").eqNullSafe(F.col("o.latitude"))
        | ~F.col("m.longitude").eqNullSafe(F.col("o.longitude"))
    )
    changed = (
        m.join(o, KEY, "left")
        .where(moved | ~F.col("m.load_date").eqNullSafe(F.col("o.load_date")))
        .select(*KEY, "m.load_date", "m.latitude", "m.longitude", moved.alias("moved"))
    )
    return merged, cut_lineage(changed)


def store_positions(changed: DataFrame, tables: CuratedTables, job: str) -> None:
    changed.select(*POSITIONS.fieldNames()).write.mode("append").parquet(tables.path(f"{job}_positions"))


def _as_of_now(staged_readings: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return staged_readings() if callable(staged_readings) else staged_readings


# Hourly audience ---------------------------------------------------------------------------

def _rebuild_audience(
    spark: SparkSession, tables: CuratedTables, hours: list[tuple], positions: DataFrame
) -> None:
    if not hours:
        return
    people = read(spark, tables, "hourly_people", HOURLY_PEOPLE).where(in_partitions("hour_key", hours))
    place = positions.select(*KEY, "latitude", "longitude")
    rows = people.join(place, KEY).select(*AUDIENCE.fieldNames())
    replace_partitions(rows, tables.path("hourly_audience"), "hour_key")


def audience_readings_batch(
    spark: SparkSession, batch: DataFrame, staged_readings: DataFrame, tables: CuratedTables
) -> None:
    """Recompute the hours a batch of staged readings touches, from all their rows."""
    hours = touched_partitions(batch.where(keys_present(KEY) & F.col("hour_key").isNotNull()), "hour_key")
    if not hours:
        return
    fresh = hourly_people(staged_readings.where(in_partitions("hour_key", hours)))
    replace_partitions(fresh.select(*HOURLY_PEOPLE.fieldNames()), tables.path("hourly_people"), "hour_key")
    _rebuild_audience(spark, tables, hours, stored_positions(spark, tables, "audience"))


def audience_descriptions_batch(spark: SparkSession, batch: DataFrame, tables: CuratedTables) -> None:
    """Rewrite the audience hours of sensors whose position changed."""
    positions, changed = changed_positions(spark, batch, tables, "audience")
    moved = changed.where("moved").select(*KEY)
    people = read(spark, tables, "hourly_people", HOURLY_PEOPLE)
    hours = touched_partitions(people.join(moved, KEY, "left_semi"), "hour_key")
    _rebuild_audience(spark, tables, hours, positions)
    store_positions(changed, tables, "audience")


# Traffic profile ---------------------------------------------------------------------------

def _rebuild_profile(
    spark: SparkSession, tables: CuratedTables, days: list[tuple] | None, positions: DataFrame
) -> None:
    """Profile rows of the weekdays ``days`` (all when None) from slot totals and positions."""
    totals = read_newest(spark, tables.path("profile_slots"), SLOT_TOTALS, WEEKDAY)
    if totals is None:
        totals = spark.createDataFrame([], SLOT_TOTALS)
    if days is not None:
        if not days:
            return
        totals = totals.where(in_partitions(WEEKDAY, days))
    rows = totals.join(positions.withColumnRenamed("load_date", "date"), KEY).select(
        *KEY, "date", "latitude", "longitude", "hour",
        F.try_divide("vehicles", "counted").alias("avg_vehicles"), "week_day",
    )
    if days is None and table_exists(spark, tables.path("traffic_profile")):
        partitioned_writer(rows, WEEKDAY, "overwrite").parquet(
            tables.path("traffic_profile")
        )
    else:
        replace_partitions(rows, tables.path("traffic_profile"), WEEKDAY, compact=False)


def _profile_changes(
    spark: SparkSession, staged_readings: DataFrame, tables: CuratedTables, hours: list[tuple], batch_id: int
) -> DataFrame:
    """What a batch changes in the hourly sums: their new values, and new minus old.

    The changes are stored before anything else is written.  A batch that is repeated
    after a failure finds them, and so neither misses nor counts a difference twice.
    """
    path = tables.path("profile_changes")
    stored = read_or_empty(spark, path, CHANGES).where(F.col("batch") == batch_id)
    if not stored.isEmpty():
        return stored
    new = profile_hourly_sums(staged_readings.where(in_partitions("hour_key", hours)))
    old = read(spark, tables, "profile_hourly_sums", HOURLY_SUMS).where(in_partitions("hour_key", hours))
    columns = HOURLY_SUMS.fieldNames()
    both = new.select(*columns, F.lit(1).alias("sign")).unionByName(old.select(*columns, F.lit(-1).alias("sign")))
    change = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("sign")).alias(f"more_{c}")
    now = lambda c: F.sum(F.when(F.col("sign") == 1, F.col(c))).alias(c)
    changes = both.groupBy(*KEY, *SLOT, "hour_key").agg(now("vehicles"), now("counted"), change("vehicles"), change("counted"))
    replace_partitions(changes.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch", compact=False)
    return read_or_empty(spark, path, CHANGES).where(F.col("batch") == batch_id)


def profile_readings_batch(
    spark: SparkSession, batch: DataFrame, staged_readings: DataFrame, tables: CuratedTables, batch_id: int
) -> None:
    """Recompute hourly sums of the touched hours, add what they changed to the totals of
    their slots and rewrite those weekdays of the profile; no other hour is read."""
    hours = touched_partitions(batch.where(keys_present(KEY) & F.col("load_date").isNotNull()), "hour_key")
    if not hours:
        return
    changes = _profile_changes(spark, staged_readings, tables, hours, batch_id)
    replace_partitions(changes.select(*HOURLY_SUMS.fieldNames()), tables.path("profile_hourly_sums"), "hour_key")
    days = touched_partitions(changes, WEEKDAY)
    totals = changes.select(*KEY, *SLOT, F.col("more_vehicles").alias("vehicles"), F.col("more_counted").alias("counted"))
    before = read_newest(spark, tables.path("profile_slots"), SLOT_TOTALS, WEEKDAY, before=batch_id)
    if before is not None:
        totals = totals.unionByName(before.where(in_partitions(WEEKDAY, days)))
    totals = totals.groupBy(*KEY, *SLOT).agg(F.sum("vehicles").alias("vehicles"), F.sum("counted").alias("counted"))
    write_version(totals.select(*SLOT_TOTALS.fieldNames()), tables.path("profile_slots"), batch_id, WEEKDAY)
    _rebuild_profile(spark, tables, days, stored_positions(spark, tables, "profile"))


def profile_descriptions_batch(spark: SparkSession, batch: DataFrame, tables: CuratedTables) -> None:
    """New descriptions change the profile's position and date: rebuild it from the
    stored slot totals (one row per sensor and slot)."""
    positions, changed = changed_positions(spark, batch, tables, "profile")
    if changed.limit(1).count():
        _rebuild_profile(spark, tables, None, positions)
        store_positions(changed, tables, "profile")


# Jobs ----------------------------------------------------------------------------------------

def refresh_hourly_audience(
    spark: SparkSession,
    readings_stream: DataFrame,
    descriptions_stream: DataFrame,
    staged_readings: DataFrame | Callable[[], DataFrame],
    tables: CuratedTables,
) -> DataFrame:
    """Process pending descriptions, then pending readings; return the audience table.

    Where readings may be staged meanwhile, ``staged_readings`` is a function that reads
    the table anew, so that each batch sees all rows of the hours it recomputes.
    """
    run_to_end(start(
        descriptions_stream, "audience_descriptions", tables.checkpoint("audience_descriptions"),
        foreach_batch=lambda df, _: audience_descriptions_batch(spark, df, tables),
    ))
    run_to_end(start(
        readings_stream, "audience_readings", tables.checkpoint("audience_readings"),
        foreach_batch=lambda df, _: audience_readings_batch(spark, df, _as_of_now(staged_readings), tables),
    ))
    return read(spark, tables, "hourly_audience", AUDIENCE).select(*AUDIENCE_COLUMNS)


def refresh_traffic_profile(
    spark: SparkSession,
    readings_stream: DataFrame,
    descriptions_stream: DataFrame,
    staged_readings: DataFrame | Callable[[], DataFrame],
    tables: CuratedTables,
) -> DataFrame:
    """Process pending descriptions, then pending readings; return the profile table.

    ``staged_readings`` is as for :func:`refresh_hourly_audience`.
    """
    run_to_end(start(
        descriptions_stream, "profile_descriptions", tables.checkpoint("profile_descriptions"),
        foreach_batch=lambda df, _: profile_descriptions_batch(spark, df, tables),
    ))
    run_to_end(start(
        readings_stream, "profile_readings", tables.checkpoint("profile_readings"),
        foreach_batch=lambda df, i: profile_readings_batch(spark, df, _as_of_now(staged_readings), tables, i),
    ))
    return read(spark, tables, "traffic_profile", PROFILE).select(*PROFILE_COLUMNS)
