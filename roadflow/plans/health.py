"""Sensor health and data-quality results over the staged readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import (
    MICROS_PER_SECOND, epoch_micros, seconds_between, utc_date, utc_hour,
)
from roadflow.functions.values import KNOWN_CLASSES
from roadflow.operators.aggregates import keys_present
from roadflow.plans.curated import KEY, keyed
from roadflow.schemas import READINGS_KEY

FLAG_RULES = {
    "failure_minutes": ("failure_status", "1"),
    "unavailable_minutes": ("availability", "0"),
    "invalid_minutes": ("data_regularity", "0"),
    "stale_minutes": ("recent_data", "0"),
}


def reported_minutes(readings: DataFrame) -> DataFrame:
    """One row per sensor key and reported minute with its fault flags (0 or 1)."""
    flags = {
        name: F.max(F.when(F.col(column) == value, 1).otherwise(0)).alias(name)
        for name, (column, value) in FLAG_RULES.items()
    }
    return keyed(readings, "load_date").groupBy(*KEY, "load_date").agg(*flags.values())


def sensor_health_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: reported minutes and minutes carrying each fault flag."""
    minutes = reported_minutes(readings)
    return minutes.groupBy(*KEY, utc_date("load_date").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"),
        *[F.sum(name).cast("bigint").alias(name) for name in FLAG_RULES],
    )


def spells(minutes: DataFrame, **lowest: str) -> DataFrame:
    """Maximal runs of each sensor's minutes with ``hit`` true; minutes that are missing do
    not break a run.  ``lowest`` names columns whose least value in the run is kept.

    Runs are found within each (sensor, day) first, so a window never holds more
    than one day of a sensor's minutes.  A run that opens its day continues the
    previous run when the sensor's previous day ended with a hit; that test
    and the stitching use per-day and per-run tables, far smaller than the minutes.
    """
    minutes = minutes.withColumn("day", utc_date("load_date"))
    in_day = Window.partitionBy(*KEY, "day").orderBy("load_date")
    marked = minutes.withColumn(
        "_misses_before",
        F.sum(F.when(~F.col("hit"), 1).otherwise(0)).over(
            in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    runs = (
        marked.where("hit")
        .groupBy(*KEY, "day", "_misses_before")
        .agg(
            F.min("load_date").alias("start"),
            F.max("load_date").alias("end"),
            F.count(F.lit(1)).alias("minutes"),
            *[F.min(column).alias(name) for name, column in lowest.items()],
        )
        .withColumn("_opens_day", F.col("_misses_before") == 0)
    )
    by_day = Window.partitionBy(*KEY).orderBy("day")
    days = (
        minutes.groupBy(*KEY, "day")
        .agg(F.max(F.struct("load_date", "hit"))["hit"].alias("_ends_hit"))
        .withColumn("_prev_ends_hit", F.lag("_ends_hit").over(by_day))
        .select(*KEY, "day", "_prev_ends_hit")
    )
    continues = F.col("_opens_day") & F.coalesce(F.col("_prev_ends_hit"), F.lit(False))
    by_start = Window.partitionBy(*KEY).orderBy("start")
    joined = (
        runs.join(days, [*KEY, "day"], "left")
        .withColumn("_new", F.when(continues, 0).otherwise(1))
        .withColumn("_spell", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return joined.groupBy(*KEY, "_spell").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("minutes").alias("minutes"),
        *[F.min(name).alias(name) for name in lowest],
    ).drop("_spell")


def failure_episodes(readings: DataFrame) -> DataFrame:
    """Maximal spells of failed minutes per sensor; unreported minutes do not break one."""
    minutes = reported_minutes(readings).select(
        *KEY, "load_date", (F.col("failure_minutes") == 1).alias("hit")
    )
    return spells(minutes).withColumnRenamed("minutes", "failed_minutes")


def slow_traffic_episodes(readings: DataFrame, ratio: float = 0.7) -> DataFrame:
    """Spells in which a sensor's traffic ran below ``ratio`` times its usual speed.

    Speeds are means over vehicles: class rows weigh by their count, and rows without
    vehicles or a finite speed are left out.  Minutes without such rows break no spell.
    """
    speed = F.col("arithmetic_average_speed")
    minutes = (
        keyed(readings, "load_date")
        .where((F.col("vehicles_number") > 0) & (F.abs(speed) < float("inf")))
        .groupBy(*KEY, "load_date")
        .agg(F.sum("vehicles_number").alias("vehicles"), F.sum(F.col("vehicles_number") * speed).alias("distance"))
    )
    usual = minutes.groupBy(*KEY).agg((F.sum("distance") / F.sum("vehicles")).alias("usual_speed"))
    minute_speed = F.col("distance") / F.col("vehicles")
    marked = minutes.join(usual, KEY).select(
        *KEY, "load_date", minute_speed.alias("speed"), (minute_speed < ratio * F.col("usual_speed")).alias("hit")
    )
    return spells(marked, lowest_speed="speed").join(usual, KEY).select(
        *KEY, "start", "end", F.col("minutes").alias("slow_minutes"), "lowest_speed", "usual_speed"
    )


def undescribed_sensors(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Reporting sensors that no description lists, with their row counts and load span."""
    reporting = keyed(readings).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )
    described = descriptions.where(keys_present(KEY)).select(*KEY).distinct()
    return reporting.join(described, KEY, "left_anti")


def silent_sensors(
    readings: DataFrame, descriptions: DataFrame, quiet: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Described sensors whose last reading is older than ``quiet`` before the newest
    reading overall, or that never reported."""
    newest_overall = readings.select(F.max("load_date")).scalar()
    last = keyed(readings, "load_date").groupBy(*KEY).agg(
        F.max("load_date").alias("last_reading")
    )
    described = descriptions.where(keys_present(KEY)).select(*KEY).distinct()
    threshold = F.timestamp_micros(
        epoch_micros(newest_overall) - F.lit(int(quiet.total_seconds()) * MICROS_PER_SECOND)
    )
    return described.join(last, KEY, "left").where(
        F.col("last_reading").isNull() | (F.col("last_reading") < threshold)
    )


def late_readings_by_hour(readings: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per load hour: rows, rows published more than ``late_seconds`` before loading,
    and the largest lag in whole seconds."""
    lag_micros = epoch_micros("load_date") - epoch_micros("generated_date")
    return (
        readings.where(F.col("hour_key").isNotNull())
        .groupBy("hour_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag_micros > late_seconds * MICROS_PER_SECOND, True)).alias("late_rows"),
            F.max(seconds_between("load_date", "generated_date")).alias("max_lag_seconds"),
        )
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Staging keys delivered more than once, and how many distinct versions they carry.

    Versions ignore lineage columns; nulls compare equal.  A row's content is shuffled as a
    64-bit hash; hashes skip nulls, so the null flags are hashed too.
    """
    content = [c for c in readings.columns if c not in ("source_file", "process_date", *READINGS_KEY)]
    version = F.xxhash64(*content, *[F.col(c).isNull() for c in content])
    versions = (
        readings.where(keys_present(READINGS_KEY))
        .groupBy(*READINGS_KEY, version.alias("_version"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy(*READINGS_KEY)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def active_sensors_per_hour_approx(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per load hour (HyperLogLog++).

    The sketch merges partially per task, so an hour's cost does not depend on how
    its rows are spread; at small counts the estimate is exact.
    """
    return (
        keyed(readings, "hour_key")
        .groupBy("hour_key")
        .agg(F.approx_count_distinct(F.struct(*KEY), rsd=relative_error).alias("active_sensors"))
    )


def vehicle_count_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-minute class counts by class and
    hour of day (UTC), with exact row counts.  Rank error is at most 1/accuracy."""
    rows = readings.where(
        F.col("vehicles_number").isNotNull()
        & F.col("vehicle_class").isin(*KNOWN_CLASSES)
        & F.col("generated_date").isNotNull()
    )
    return (
        rows.groupBy("vehicle_class", utc_hour("generated_date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("vehicles_number", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "vehicle_class", "hour", "rows",
            F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def sensor_uptime_weekly(readings: DataFrame) -> DataFrame:
    """Reported minutes of each sensor per ISO week (UTC), against all minutes of the week.

    Weeks run from the sensor's first report to the newest week of any sensor; weeks
    without reports count zero.
    """
    day = utc_date("load_date")
    minutes = (
        readings.where(F.col("sensor_id").isNotNull() & F.col("descriptive_id").isNotNull() & F.col("load_date").isNotNull())
        .select("sensor_id", "descriptive_id", F.date_sub(day, F.weekday(day)).alias("week_start"),
                F.floor(epoch_micros("load_date") / 60_000_000).alias("minute"))
        .distinct()
    )
    weeks = minutes.groupBy("sensor_id", "descriptive_id", "week_start").agg(F.count("minute").alias("reported_minutes"))
    newest = weeks.agg(F.max("week_start")).first()[0]
    every = weeks.groupBy("sensor_id", "descriptive_id").agg(
        F.explode(F.sequence(F.min("week_start"), F.lit(newest).cast("date"), F.expr("interval 7 days"))).alias("week_start")
    )
    minutes_reported = F.coalesce("reported_minutes", F.lit(0)).cast("bigint")
    return every.join(weeks, ["sensor_id", "descriptive_id", "week_start"], "left").select(
        "sensor_id", "descriptive_id", "week_start", minutes_reported.alias("reported_minutes"),
        (minutes_reported / F.lit(10080)).alias("uptime"),
    )


def live_status_latency(status_log: DataFrame) -> DataFrame:
    """Per UTC minute of emission, seconds from the poll minute to the emission of live rows."""
    emitted = epoch_micros("emitted_at")
    latency = status_log.where(F.col("poll_minute").isNotNull()).select(
        F.timestamp_micros((F.floor(emitted / 60_000_000) * 60_000_000).cast("bigint")).alias("output_minute"),
        ((emitted - epoch_micros("poll_minute")) / F.lit(1_000_000)).cast("double").alias("seconds"),
    )
    return latency.groupBy("output_minute").agg(
        F.count("*").alias("rows"),
        F.expr("percentile_disc(0.5) within group (order by seconds)").alias("p50_seconds"),
        F.expr("percentile_disc(0.95) within group (order by seconds)").alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
