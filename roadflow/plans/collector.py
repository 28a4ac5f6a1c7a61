"""From polled feed responses to archived JSON snapshots and an audit log.

Each poll of a feed returns XML.  A poll succeeds when the status is 200 and the
body is well-formed XML whose root is the feed's own (``miv`` for readings,
``mivconfig`` for descriptions).  Successful snapshots are converted to the JSON
form the archive stores; every poll, failed or not, gets one log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.paths import archive_path
from roadflow.functions.time import MICROS_PER_HOUR, utc_minute_key, utc_truncate
from roadflow.functions.xml_documents import xml_to_json
from roadflow.schemas import ROOT_OF_FEED


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add ``json``, the archived document of a successful poll, and ``succeeded``."""
    roots = F.create_map(*[F.lit(text) for pair in ROOT_OF_FEED.items() for text in pair])
    body = F.when(F.col("status_code") == 200, F.col("body"))
    return polls.withColumn("json", xml_to_json(body, F.try_element_at(roots, F.col("feed")))).withColumn(
        "succeeded", F.col("json").isNotNull()
    )


def xml_snapshot_to_json(polls: DataFrame) -> DataFrame:
    """One row per successful poll with its snapshot as archive JSON ``{root: ...}``."""
    return with_outcome(polls).where("succeeded").select("poll_id", "feed", "polled_at", "json")


def ingestion_log(polls_with_outcome: DataFrame) -> DataFrame:
    """One audit row per poll: minute key, dated archive path and status text."""
    return polls_with_outcome.select(
        "poll_id", "feed", "polled_at",
        utc_minute_key("polled_at").alias("minute_key"),
        archive_path(F.col("feed"), F.col("polled_at")).alias("path"),
        F.when(F.col("succeeded"), "Successful").otherwise("Failed").alias("status"),
    )


def snapshots_to_store(polls_with_outcome: DataFrame) -> DataFrame:
    """Successful documents with their dated archive path; the newest poll of a path wins."""
    ok = polls_with_outcome.where("succeeded").select(
        archive_path(F.col("feed"), F.col("polled_at")).alias("path"), "polled_at", "json"
    )
    newest = ok.groupBy("path").agg(F.max(F.struct("polled_at", "json")).alias("_newest"))
    return newest.select("path", F.col("_newest.json").alias("value"))


def poll_failure_summary(polls: DataFrame) -> DataFrame:
    """Polls, failed polls and failed 5xx polls per feed and UTC hour."""
    outcome = with_outcome(polls)
    failed = ~F.col("succeeded")
    return outcome.groupBy(
        "feed", utc_truncate("polled_at", MICROS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(failed, True)).alias("failed"),
        F.count(F.when(failed & F.col("status_code").between(500, 599), True)).alias("failed_5xx"),
    )
