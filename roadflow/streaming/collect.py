"""The collector job: polled responses to archived snapshots and an audit log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.merges import merge_insert_new
from roadflow.plans.collector import ingestion_log, snapshots_to_store, with_outcome
from roadflow.schemas import ARCHIVE
from roadflow.sources.archive import read_archive_files
from roadflow.sources.snapshot_files import write_snapshot_files


def collect_snapshots(
    spark: SparkSession, polls: DataFrame, archive_root: str, log_path: str
) -> DataFrame:
    """Store each successful poll's document gzipped at its dated path, add one
    log row per poll to the log table at ``log_path`` and return the log rows of
    these polls.

    A document stored again under the same path replaces the earlier one, so a path
    keeps one document; log rows are merged on ``poll_id``, so running the job again
    over the same polls (after a failure, say) adds nothing.  Each body is parsed
    once: the outcome is kept (memory, then disk) while both outputs are written.
    """
    outcome = with_outcome(polls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_snapshot_files(snapshots_to_store(outcome), archive_root)
        merge_insert_new(spark, ingestion_log(outcome), log_path, ["poll_id"])
    finally:
        outcome.unpersist()
    return (
        spark.read.parquet(log_path)
        .join(polls.select("poll_id"), "poll_id", "left_semi")
        .select("poll_id", "feed", "polled_at", "minute_key", "path", "status")
    )


def archived(spark: SparkSession, archive_root: str) -> DataFrame:
    """The stored snapshots read back as archive rows (path, arrived_at, value)."""
    return read_archive_files(spark, archive_root).select(*ARCHIVE.fieldNames())
