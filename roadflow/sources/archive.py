"""The raw archive: one gzipped JSON snapshot per feed and poll minute.

Every reader here yields the same three columns, ``path`` (``raw/<feed>/...``),
``arrived_at`` and ``value`` (the document text), whether the archive is a tree of
files in object storage or a table of stored files.  :func:`with_stamp` adds the
feed and the poll minute encoded in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.paths import feed_of, stamp_time


def _logical_path(file_path: F.Column) -> F.Column:
    """Archive path of a stored file: the ``raw/...`` suffix of its full path."""
    raw = F.regexp_extract(file_path, r"(raw/(?:readings|descriptions)/.*)$", 1)
    return F.when(raw != "", raw).otherwise(file_path)


def _from_files(reader, root: str) -> DataFrame:
    df = reader.option("wholetext", "true").option("recursiveFileLookup", "true").text(root)
    return df.select(
        _logical_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )


def read_archive_files(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    """Batch read of archived snapshot files under ``root`` (gzip is decoded on read).

    With ``feed`` only that feed's folder is listed, so each feed scans its own prefix.
    """
    return _from_files(spark.read, _feed_root(root, feed))


def stream_archive_files(
    spark: SparkSession, root: str, feed: str | None = None, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream of newly stored snapshot files; each file is read once.

    The file source remembers every path it has read in the query checkpoint, so a
    file stored again under a known path is not read again.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _from_files(reader, _feed_root(root, feed))


def _feed_root(root: str, feed: str | None) -> str:
    """The folder that holds one feed's files, or all of them."""
    root = root.rstrip("/")
    return root if feed is None else f"{root}/raw/{feed}"


def with_stamp(archive: DataFrame) -> DataFrame:
    """Add ``feed`` (from the path prefix) and ``event_time`` (the stamp minute, UTC)."""
    return archive.withColumns({"feed": feed_of("path"), "event_time": stamp_time("path")})


def of_feed(archive: DataFrame, feed: str) -> DataFrame:
    """Only the files under ``raw/<feed>/``; a prefix test the scan can use."""
    return archive.where(F.col("path").startswith(f"raw/{feed}/"))
