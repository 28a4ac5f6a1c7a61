"""Rewriting the archive's one-file-per-minute snapshots into few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.time import MICROS_PER_HOUR, utc_truncate
from roadflow.schemas import ARCHIVE
from roadflow.sources.archive import with_stamp


def fingerprint(documents: DataFrame) -> tuple:
    """Number of distinct documents (path and text) and a sum of their hashes."""
    hashes = documents.select(F.xxhash64(F.struct("path", "value")).alias("hash")).distinct()
    return tuple(hashes.agg(F.count("hash"), F.sum(F.col("hash").cast("decimal(38,0)"))).first())


def compact(spark: SparkSession, archive: DataFrame, copy_path: str) -> DataFrame:
    """Write every document of ``archive`` once to ``copy_path``, with its earliest arrival,
    and return stored files, documents and bytes per feed and hour of the stamp.

    Texts are shuffled by their hash, so documents that share a path spread over tasks;
    adaptive execution sizes the files.  The copy is read back and compared with the archive,
    which is left as it is.
    """
    archive = archive.select("path", "arrived_at", "value")
    documents = archive.groupBy("path", "value").agg(F.min("arrived_at").alias("arrived_at"))
    documents.select(*ARCHIVE.fieldNames()).hint("rebalance").write.parquet(copy_path)
    copy = spark.read.schema(ARCHIVE).parquet(copy_path)
    if fingerprint(copy) != fingerprint(archive):
        raise RuntimeError(f"the copy at {copy_path} does not hold the archive's documents")

    size = F.coalesce(F.octet_length("value"), F.lit(0))
    rows = archive.select("path", F.lit(1).alias("stored"), F.lit(0).alias("kept"), F.lit(0).alias("size")).unionAll(
        copy.select("path", F.lit(0), F.lit(1), size)
    )
    return (
        with_stamp(rows)
        .groupBy("feed", utc_truncate("event_time", MICROS_PER_HOUR).alias("hour_start"))
        .agg(F.sum("stored").alias("stored_files"), F.sum("kept").alias("documents"), F.sum("size").alias("bytes"))
    )
