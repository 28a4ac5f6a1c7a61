"""Archive paths: ``raw/<feed>/yyyy/MM/dd/HH/<feed>_<yyyyMMddHHmm>.json.gz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.time import parse_utc, utc_date, utc_hour_key, utc_minute_key

FEEDS = ("readings", "descriptions")

# Anchored form of an archive path; group 1 is the feed, group 2 the minute stamp.
STAMPED_PATH = r"^raw/(readings|descriptions)/(?:.*/)?\1_([0-9]{12})\.json\.gz$"
FEED_PREFIX = r"^raw/(readings|descriptions)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_of(path: Column | str) -> Column:
    """Feed named by the path prefix ``raw/<feed>/``; null for other paths."""
    found = F.regexp_extract(_col(path), FEED_PREFIX, 1)
    return F.when(found != "", found)


def stamp_of(path: Column | str) -> Column:
    """The twelve stamp digits after ``<feed>_``; null when the path carries none."""
    found = F.regexp_extract(_col(path), STAMPED_PATH, 2)
    return F.when(found != "", found)


def stamp_time(path: Column | str) -> Column:
    """Poll minute encoded in the path, in UTC; null without a valid stamp."""
    return parse_utc(stamp_of(path), "yyyyMMddHHmm")


def archive_path(feed: Column | str, ts: Column | str) -> Column:
    """Dated archive path of the snapshot a feed published at ``ts`` (UTC)."""
    day = utc_date(ts)
    return F.concat(
        F.lit("raw/"), _col(feed), F.lit("/"),
        F.date_format(day, "yyyy/MM/dd"), F.lit("/"),
        F.substring(utc_hour_key(ts), 9, 2), F.lit("/"),
        _col(feed), F.lit("_"), utc_minute_key(ts), F.lit(".json.gz"),
    )
