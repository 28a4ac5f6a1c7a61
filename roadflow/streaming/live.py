"""Live queries over the archived snapshot streams.

Every function takes DataFrames with the archive columns (``path``,
``arrived_at``, ``value``) and works on streams and on static data alike: on a
stream, watermarks on the files' event times bound the de-duplication, join and
window state; on static data the same plan gives the complete result, which is
how gaps are backfilled and how the streaming output is checked.

A file's event time is the poll minute in its path.  Files without one, or whose
text is not a JSON object, are skipped; a file stored again with the same path
and text counts once.

On streams, ``lateness`` is the watermark delay: windows are emitted once the
newest file time has moved that far past them, and files stamped earlier than the
watermark are no longer joined or counted.  The default keeps ten minutes, so live
output lags about eleven minutes; periods with later files are recomputed from the
staged tables with :func:`roadflow.plans.curated.minute_deviation_batch`.

The windowed queries here suit standing streams.  To drain pending files with
complete output, :mod:`roadflow.streaming.jobs` combines the pieces below
differently: the deviation from per-micro-batch partial sums of the matched pairs
(:func:`deviation_pairs`, :func:`deviation_partials`), the minute totals in update
mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import documents as D
from roadflow.functions.time import (
    MICROS_PER_MINUTE, parse_iso, shift_seconds, utc_hour, utc_truncate, utc_weekday,
)
from roadflow.functions.values import decimal_number, whole_number
from roadflow.operators.aggregates import keys_present
from roadflow.operators.joins import interval_join
from roadflow.schemas import ROOT_OF_FEED, SENSOR_KEY
from roadflow.sources.archive import of_feed, with_stamp

KEY = list(SENSOR_KEY)

DEFAULT_LATENESS = "10 minutes"

STATUS_COLUMNS = [
    "lane_ref", "longitude", "latitude", "descriptive_id", "sensor_id", "update_time",
    "update_rate", "availability", "failure_status", "data_regularity", "last_update",
]
DEVIATION_COLUMNS = [
    "window_start", "window_end", "descriptive_id", "sensor_id", "lane_ref", "longitude",
    "latitude", "hour", "total_vehicles", "avg_weekly", "traffic_status",
]


def feed_documents(archive: DataFrame, feed: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Stamped files of one feed, each (path, text) once, with the parsed root element."""
    files = with_stamp(of_feed(archive, feed)).where(F.col("event_time").isNotNull())
    files = files.withColumn("_digest", F.sha2(F.col("value"), 256))
    if files.isStreaming:
        files = files.withWatermark("event_time", lateness)
    unique = files.dropDuplicates(["path", "_digest", "event_time"])
    doc = D.parse_document(F.col("value"))
    return unique.select(
        "event_time", D.member(doc, ROOT_OF_FEED[feed]).alias("root"), D.is_object(doc).alias("_ok")
    ).where(F.col("_ok")).drop("_ok")


def reading_sensors(archive: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per sensor element of each readings file."""
    docs = feed_documents(archive, "readings", lateness)
    s = F.col("sensor")
    return docs.select(
        F.col("event_time").alias("reading_time"),
        "root",
        F.explode(D.sensors(F.col("root"), "$")).alias("sensor"),
    ).select(
        "reading_time",
        D.text(s, "@unieke_id").alias("sensor_id"),
        D.text(s, "@beschrijvende_id").alias("descriptive_id"),
        parse_iso(D.text(s, "tijd_laatst_gewijzigd")).alias("update_time"),
        D.text(s, "actueel_publicatie").alias("update_rate"),
        D.text(s, "beschikbaar").alias("availability"),
        D.text(s, "defect").alias("failure_status"),
        D.text(s, "geldig").alias("data_regularity"),
        parse_iso(D.text(F.col("root"), "tijd_publicatie")).alias("last_update"),
        "sensor",
    )


def reading_classes(archive: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per vehicle-class element of each readings file."""
    sensors = reading_sensors(archive, lateness)
    c = F.col("class")
    return sensors.select(
        "reading_time", *KEY, "last_update",
        F.explode(D.as_array(D.member(F.col("sensor"), "meetdata"))).alias("class"),
    ).select(
        "reading_time", *KEY, "last_update",
        D.text(c, "@klasse_id").alias("vehicle_class"),
        D.text(c, "verkeersintensiteit").alias("count_text"),
    )


def description_sensors(archive: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per sensor element of each descriptions file."""
    docs = feed_documents(archive, "descriptions", lateness)
    s = F.col("sensor")
    return docs.select(
        F.col("event_time").alias("description_time"),
        F.explode(D.sensors(F.col("root"), "$")).alias("sensor"),
    ).select(
        "description_time",
        D.text(s, "@unieke_id").alias("sensor_id"),
        D.text(s, "beschrijvende_id").alias("descriptive_id"),
        D.text(s, "Rijstrook").alias("lane_ref"),
        D.text(s, "lengtegraad_EPSG_4326").alias("longitude"),
        D.text(s, "breedtegraad_EPSG_4326").alias("latitude"),
    )


def match_descriptions(readings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Readings paired with every description of the same sensor stamped 0 to 2
    minutes after the reading."""
    return interval_join(
        readings.where(keys_present(KEY)),
        descriptions.where(keys_present(KEY)),
        KEY, "reading_time", "description_time", 0, 120,
    )


def live_sensor_status(
    readings_archive: DataFrame, descriptions_archive: DataFrame,
    lateness: str = DEFAULT_LATENESS, keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each reporting sensor's health flags with lane and position from a description
    stamped 0 to 2 minutes later; every match counts, incomplete rows are dropped.

    ``keep`` adds columns of the match, such as ``reading_time``."""
    matched = match_descriptions(
        reading_sensors(readings_archive, lateness).drop("sensor"),
        description_sensors(descriptions_archive, lateness),
    )
    complete = F.lit(True)
    for c in STATUS_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return matched.where(complete).select(*STATUS_COLUMNS, *keep)


def profile_per_sensor(profile: DataFrame) -> DataFrame:
    """Mean of a sensor's profile rows.

    Joining every profile row of a sensor and averaging gives the same value as
    joining this one row, without multiplying the joined rows by the profile size.
    """
    return profile.groupBy(*KEY).agg(F.avg("avg_vehicles").alias("avg_weekly"))


def _deviation(joined: DataFrame) -> DataFrame:
    grouped = joined.where(
        keys_present(KEY) & F.col("lane_ref").isNotNull() & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
    ).groupBy(
        F.window("reading_time", "1 minute").alias("window"),
        "descriptive_id", "sensor_id", "lane_ref", "longitude", "latitude",
        utc_hour("last_update").alias("hour"),
    )
    return grouped.agg(
        F.avg("vehicles").alias("total_vehicles"), F.avg("avg_weekly").alias("avg_weekly")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "descriptive_id", "sensor_id", "lane_ref", "longitude", "latitude", "hour",
        "total_vehicles", "avg_weekly",
        (F.col("total_vehicles") - F.col("avg_weekly")).alias("traffic_status"),
    )


def matched_classes(
    readings_archive: DataFrame, descriptions_archive: DataFrame, profile: DataFrame,
    lateness: str = DEFAULT_LATENESS, by_slot: bool = False,
) -> DataFrame:
    """Vehicle-class elements joined to their sensor's profile and to every description
    stamped 0 to 2 minutes later.

    ``avg_weekly`` is the mean of all the sensor's profile rows, or with ``by_slot``
    the profile row of the same weekday and hour of publication (UTC); elements
    without one drop out.
    """
    classes = reading_classes(readings_archive, lateness).withColumn(
        "vehicles", decimal_number("count_text")
    )
    if by_slot:
        slots = profile.select(*KEY, "week_day", "hour", F.col("avg_vehicles").alias("avg_weekly"))
        with_profile = classes.withColumns({
            "week_day": utc_weekday("last_update"), "hour": utc_hour("last_update"),
        }).join(slots, [*KEY, "week_day", "hour"]).drop("week_day", "hour")
    else:
        with_profile = classes.join(profile_per_sensor(profile), KEY)
    return match_descriptions(with_profile, description_sensors(descriptions_archive, lateness))


def live_traffic_deviation(
    readings_archive: DataFrame, descriptions_archive: DataFrame, profile: DataFrame,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Per minute and sensor: mean class count against the mean of the sensor's
    whole weekday-hour profile (a static side input)."""
    return _deviation(matched_classes(readings_archive, descriptions_archive, profile, lateness))


def live_deviation_by_slot(
    readings_archive: DataFrame, descriptions_archive: DataFrame, profile: DataFrame,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Like :func:`live_traffic_deviation`, against only the profile row of the same
    weekday and hour of publication (UTC); readings without one drop out."""
    return _deviation(
        matched_classes(readings_archive, descriptions_archive, profile, lateness, by_slot=True)
    )


DEVIATION_GROUP = [
    "window_start", "window_end", "descriptive_id", "sensor_id", "lane_ref", "longitude",
    "latitude", "hour",
]


def deviation_pairs(matched: DataFrame) -> DataFrame:
    """Matched rows reduced to their one-minute window group, the count and the profile
    mean: the input of partial aggregation per micro-batch."""
    start = utc_truncate("reading_time", MICROS_PER_MINUTE)
    return matched.where(
        keys_present(KEY) & F.col("lane_ref").isNotNull() & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
    ).select(
        start.alias("window_start"),
        shift_seconds(start, 60).alias("window_end"),
        "descriptive_id", "sensor_id", "lane_ref", "longitude", "latitude",
        utc_hour("last_update").alias("hour"), "vehicles", "avg_weekly",
    )


def deviation_partials(pairs: DataFrame) -> DataFrame:
    """Sums and counts per window group; partials of any split combine by addition."""
    return pairs.groupBy(*DEVIATION_GROUP).agg(
        F.sum("vehicles").alias("vehicles_sum"), F.count("vehicles").alias("vehicles_n"),
        F.sum("avg_weekly").alias("weekly_sum"), F.count("avg_weekly").alias("weekly_n"),
    )


def deviation_from_partials(partials: DataFrame) -> DataFrame:
    """The deviation rows from partial sums and counts (of one or many micro-batches)."""
    total = F.sum("vehicles_sum") / F.sum("vehicles_n")
    weekly = F.sum("weekly_sum") / F.sum("weekly_n")
    return partials.groupBy(*DEVIATION_GROUP).agg(
        total.alias("total_vehicles"), weekly.alias("avg_weekly")
    ).select(
        *DEVIATION_COLUMNS[:-1],
        (F.col("total_vehicles") - F.col("avg_weekly")).alias("traffic_status"),
    )


def minute_vehicle_totals(readings_archive: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Vehicles and class elements per minute, sensor and class from readings files."""
    classes = reading_classes(readings_archive, lateness)
    return (
        classes.groupBy(
            F.window("reading_time", "1 minute").alias("window"), *KEY, "vehicle_class"
        )
        .agg(
            F.sum(whole_number("count_text")).alias("vehicles"),
            F.count(F.lit(1)).alias("elements"),
        )
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            *KEY, "vehicle_class", "vehicles", "elements",
        )
    )
