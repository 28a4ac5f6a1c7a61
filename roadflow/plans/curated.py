"""Curated results: traffic profiles and audience estimates.

Readings are aggregated per sensor before they meet the descriptions, so every
join works on one row per sensor and slot rather than on raw rows.  Aggregates
are partial before the shuffle, which keeps a busy sensor from overloading one
task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import (
    as_utc_datetime, parse_utc, utc_date, utc_hour, utc_literal, utc_weekday,
)
from roadflow.functions.values import people
from roadflow.operators.aggregates import keys_present, newest_description, newest_per_key
from roadflow.operators.joins import join_dimension
from roadflow.schemas import SENSOR_KEY

KEY = list(SENSOR_KEY)

PROFILE_COLUMNS = [
    "sensor_id", "descriptive_id", "date", "latitude", "longitude", "week_day", "hour",
    "avg_vehicles",
]
AUDIENCE_COLUMNS = [
    "sensor_id", "descriptive_id", "latitude", "longitude", "hour_key", "people_count", "date",
]


def keyed(readings: DataFrame, *required: str) -> DataFrame:
    """Rows with a full sensor key and non-null ``required`` columns."""
    cond = keys_present(KEY)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return readings.where(cond)


def lookback_start(as_of: datetime | str, days: int = 7) -> F.Column:
    """00:00 UTC of the calendar date ``days`` before the UTC date of ``as_of``."""
    start_day = as_utc_datetime(as_of).date() - timedelta(days=days)
    return utc_literal(datetime(start_day.year, start_day.month, start_day.day))


def slot_means(readings: DataFrame, as_of: datetime | str | None = None, days: int = 7) -> DataFrame:
    """Mean vehicle count per sensor, weekday and hour of publication (UTC).

    Every class row counts, unknown classes included.  With ``as_of`` only rows
    loaded after the start of the lookback day are kept; the bound is a literal,
    so the Parquet scan skips older row groups.
    """
    rows = keyed(readings, "load_date")
    if as_of is not None:
        rows = rows.where(F.col("load_date") > lookback_start(as_of, days))
    return rows.groupBy(
        *KEY,
        utc_weekday("generated_date").alias("week_day"),
        utc_hour("generated_date").alias("hour"),
    ).agg(F.avg("vehicles_number").alias("avg_vehicles"))


def traffic_profile(
    readings: DataFrame, descriptions: DataFrame, as_of: datetime | str | None = None,
    days: int = 7,
) -> DataFrame:
    """Weekday-hour traffic profile of each described sensor with its newest position."""
    newest = newest_description(descriptions)
    return join_dimension(slot_means(readings, as_of, days), newest).select(*PROFILE_COLUMNS)


def profile_hourly_sums(readings: DataFrame) -> DataFrame:
    """Sums and counts per sensor, load hour and weekday-hour slot.

    Summing ``vehicles`` and ``counted`` over the hours of a slot and dividing gives
    the profile mean, so an incremental refresh only recomputes touched hours.
    """
    return keyed(readings, "load_date").groupBy(
        *KEY,
        "hour_key",
        utc_weekday("generated_date").alias("week_day"),
        utc_hour("generated_date").alias("hour"),
    ).agg(
        F.sum("vehicles_number").alias("vehicles"),
        F.count("vehicles_number").alias("counted"),
    )


def profile_from_hourly_sums(sums: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Roll hourly sums up to the traffic profile."""
    slots = sums.groupBy(*KEY, "week_day", "hour").agg(
        (F.sum("vehicles") / F.sum("counted")).alias("avg_vehicles")
    )
    return join_dimension(slots, newest_description(descriptions)).select(*PROFILE_COLUMNS)


def hourly_people(readings: DataFrame) -> DataFrame:
    """People per sensor and load hour, before any description join.

    Unknown classes and null counts add nothing; a group with nothing to add is null.
    """
    return (
        keyed(readings, "hour_key")
        .groupBy(*KEY, "hour_key")
        .agg(F.sum(people("vehicles_number", "vehicle_class")).alias("people_count"))
        .withColumn("date", parse_utc("hour_key", "yyyyMMddHH"))
    )


def hourly_audience(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Estimated people passing each described sensor per hour, with its position."""
    return audience_from_hourly_people(hourly_people(readings), descriptions)


def audience_from_hourly_people(hourly: DataFrame, descriptions: DataFrame) -> DataFrame:
    position = newest_description(descriptions).select(*KEY, "latitude", "longitude")
    return join_dimension(hourly, position).select(*AUDIENCE_COLUMNS)


def daily_audience(readings: DataFrame) -> DataFrame:
    """Estimated people per sensor and UTC day, described or not."""
    return (
        keyed(readings, "load_date")
        .groupBy(*KEY, utc_date("load_date").alias("day"))
        .agg(F.sum(people("vehicles_number", "vehicle_class")).alias("people_count"))
    )


def audience_by_road(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """People per road and hour: the hourly audience of the road's described sensors.

    A sensor's road is that of its newest description (ties: greatest road code);
    one aggregation of the descriptions gives both the described sensors and
    their roads.
    """
    newest = newest_per_key(descriptions, KEY, ("load_date", "road_id")).select(*KEY, "road_id")
    return (
        join_dimension(hourly_people(readings), newest)
        .groupBy("road_id", "hour_key")
        .agg(F.sum("people_count").alias("people_count"), F.count(F.lit(1)).alias("sensors"))
        .select(
            "road_id", "hour_key", parse_utc("hour_key", "yyyyMMddHH").alias("date"),
            "people_count", "sensors",
        )
    )


def audience_by_lane(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """People per road, lane and hour, for choosing a placement per direction of travel.

    A sensor's road and lane are those of its newest description (ties: greatest
    road code, then lane); sensors without a road or lane form null groups.
    """
    place = newest_per_key(descriptions, KEY, ("load_date", "road_id", "lane")).select(
        *KEY, "road_id", "lane"
    )
    return (
        join_dimension(hourly_people(readings), place)
        .groupBy("road_id", "lane", "hour_key")
        .agg(F.sum("people_count").alias("people_count"), F.count(F.lit(1)).alias("sensors"))
        .select(
            "road_id", "lane", "hour_key", parse_utc("hour_key", "yyyyMMddHH").alias("date"),
            "people_count", "sensors",
        )
    )


def audience_weekday_profile(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Typical hourly audience per sensor, weekday and hour, for planning placements."""
    return (
        hourly_audience(readings, descriptions)
        .where(F.col("people_count").isNotNull())
        .groupBy(
            *KEY, "latitude", "longitude",
            utc_weekday("date").alias("week_day"), utc_hour("date").alias("hour"),
        )
        .agg(F.avg("people_count").alias("avg_people"), F.count(F.lit(1)).alias("hours"))
    )


def hourly_class_counts(readings: DataFrame) -> DataFrame:
    """Vehicles per sensor, load hour and class, before any description join."""
    return (
        keyed(readings, "hour_key")
        .groupBy(*KEY, "hour_key", "vehicle_class")
        .agg(F.sum("vehicles_number").alias("vehicles"), F.count(F.lit(1)).alias("rows"))
    )


def busiest_sensors_daily(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` sensors with the most counted vehicles on each UTC day.

    The rank filter lets Spark keep only the leading rows of each day before the
    window's shuffle completes (a window group limit).
    """
    daily = (
        keyed(readings, "load_date")
        .groupBy(utc_date("load_date").alias("day"), *KEY)
        .agg(F.coalesce(F.sum("vehicles_number"), F.lit(0)).cast("bigint").alias("vehicles"))
    )
    order = Window.partitionBy("day").orderBy(
        F.col("vehicles").desc(), F.col("sensor_id"), F.col("descriptive_id")
    )
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("day", "rank", *KEY, "vehicles")
    )


def processing_unit_daily(readings: DataFrame) -> DataFrame:
    """Daily activity and fault share per roadside processing unit.

    Rows are first combined per unit, day and sensor, so counting distinct sensors
    needs no second pass over raw rows.
    """
    per_sensor = (
        readings.where(F.col("load_date").isNotNull() & F.col("local_processing_unit").isNotNull())
        .groupBy("local_processing_unit", utc_date("load_date").alias("day"), *KEY)
        .agg(
            F.sum("vehicles_number").alias("vehicles"),
            F.sum(people("vehicles_number", "vehicle_class")).alias("people"),
            F.count(F.when(F.col("failure_status") == "1", True)).alias("failed_rows"),
        )
    )
    return per_sensor.groupBy("local_processing_unit", "day").agg(
        F.count(F.when(keys_present(KEY), True)).alias("sensors"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("people").alias("people"),
        F.sum("failed_rows").alias("failed_rows"),
    )


def minute_deviation_batch(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Per sensor and poll minute: mean class count minus the mean of its profile.

    The backfill for periods the live job missed.  Sensors need a profile and a
    newest description with lane and position.  Raw rows are shuffled once, into
    sums and counts per sensor, minute and weekday-hour slot; the minute means and
    the profile means are both rolled up from those (a mean of integers is their
    sum over their count, exactly).
    """
    parts = keyed(readings, "load_date").groupBy(
        *KEY, "load_date",
        utc_weekday("generated_date").alias("week_day"),
        utc_hour("generated_date").alias("hour"),
    ).agg(
        F.sum("vehicles_number").alias("vehicles"),
        F.count("vehicles_number").alias("counted"),
    )
    minute = parts.groupBy(*KEY, "load_date").agg(
        (F.sum("vehicles") / F.sum("counted")).alias("total_vehicles")
    )
    slots = parts.groupBy(*KEY, "week_day", "hour").agg(
        (F.sum("vehicles") / F.sum("counted")).alias("avg_vehicles")
    )
    described = newest_description(descriptions, carry=("lane",))
    weekly = slots.join(described.select(*KEY), KEY).groupBy(*KEY).agg(
        F.avg("avg_vehicles").alias("avg_weekly")
    )
    place = described.where(
        F.col("lane").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(*KEY, "lane", "latitude", "longitude")
    return (
        minute.join(weekly, KEY).join(place, KEY)
        .select(
            *KEY, "load_date", "lane", "latitude", "longitude", "total_vehicles", "avg_weekly",
            (F.col("total_vehicles") - F.col("avg_weekly")).alias("traffic_status"),
        )
    )


def current_sensor_status(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Each described sensor's latest health flags with lane and position."""
    flags = ("measurement_date", "recent_data", "availability", "failure_status",
             "data_regularity")
    latest = newest_per_key(readings, KEY, ("generated_date", "process_date"), flags)
    place = newest_description(descriptions, carry=("lane",)).select(
        *KEY, "lane", "latitude", "longitude"
    )
    return latest.join(place, KEY).select(
        F.col("lane").alias("lane_ref"), "longitude", "latitude", "descriptive_id", "sensor_id",
        F.col("measurement_date").alias("update_time"), F.col("recent_data").alias("update_rate"),
        "availability", "failure_status", "data_regularity",
        F.col("generated_date").alias("last_update"),
    )


SLOTS_PER_WEEK = 7 * 24


def profile_coverage(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """How much of each described sensor's week the profile covers.

    ``slots`` counts weekday-hour slots with a mean (at most 168); ``coverage`` is
    their share of the week.  Live deviation against a sparse profile compares with
    few hours, so this tells which sensors' deviations to trust.
    """
    profile = traffic_profile(readings, descriptions)
    return (
        profile.where(F.col("avg_vehicles").isNotNull() & F.col("week_day").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("slots"))
        .withColumn("coverage", F.col("slots") / F.lit(SLOTS_PER_WEEK))
    )
