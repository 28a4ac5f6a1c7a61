"""UTC calendar fields of timestamps, independent of the session time zone.

Spark's ``hour``, ``dayofweek`` and ``date_format`` follow the session time zone.
The results here are defined in UTC, so the fields are derived from the epoch
microseconds instead; every expression stays a built-in and is code generated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def _units(ts: Column | str, unit: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(_units(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of ``ts`` in UTC."""
    return F.pmod(_units(ts, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Minute of hour 0-59 of ``ts`` in UTC."""
    return F.pmod(_units(ts, MICROS_PER_MINUTE), F.lit(60)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week of ``ts`` in UTC, Sunday = 1 to Saturday = 7.

    The epoch, 1970-01-01, was a Thursday (5).
    """
    return (F.pmod(_units(ts, MICROS_PER_DAY) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_truncate(ts: Column | str, unit_micros: int) -> Column:
    """``ts`` rounded down to a whole unit (minute, hour, day) of UTC time."""
    return F.timestamp_micros(_units(ts, unit_micros) * F.lit(unit_micros))


def utc_hour_key(ts: Column | str) -> Column:
    """``yyyyMMddHH`` text of ``ts`` in UTC, the hourly partition key."""
    return F.concat(
        F.date_format(utc_date(ts), "yyyyMMdd"), F.lpad(utc_hour(ts).cast("string"), 2, "0")
    )


def utc_minute_key(ts: Column | str) -> Column:
    """``yyyyMMddHHmm`` text of ``ts`` in UTC."""
    return F.concat(utc_hour_key(ts), F.lpad(utc_minute(ts).cast("string"), 2, "0"))


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse digits such as ``yyyyMMddHHmm`` as a UTC time; bad text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+0000")), F.lit(pattern + "Z"))


def parse_iso(text: Column | str) -> Column:
    """ISO-8601 text with date, time and offset (``2026-03-02T19:19:22.38+01:00``); others give null."""
    complete = _col(text).rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}:?\d{2})\s*$")
    return F.when(complete, _col(text).try_cast("timestamp"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS_PER_SECOND))


def shift_seconds(ts: Column | str, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(epoch_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def as_utc_datetime(moment: datetime | str) -> datetime:
    """A Python moment as an aware UTC datetime; naive values and text are read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def utc_literal(moment: datetime | str) -> Column:
    """A timestamp literal for ``moment`` (UTC when no offset is given); it folds to a
    constant, so comparisons with it push down to the Parquet scan."""
    micros = round(as_utc_datetime(moment).timestamp() * MICROS_PER_SECOND)
    return F.timestamp_micros(F.lit(micros))
