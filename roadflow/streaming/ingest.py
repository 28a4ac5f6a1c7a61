"""Incremental landing and staging.

Each job reads only what arrived since its last run (the stream checkpoint keeps
the progress), applies the batch logic of :mod:`roadflow.plans.ingest` and merges
insert-only into a table partitioned by ``hour_key``, so a replayed batch or a
re-delivered file adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions import documents as D
from roadflow.operators.aggregates import keys_present
from roadflow.operators.merges import (
    cut_lineage, merge_insert_new, read_or_empty, replace_partitions,
)
from roadflow.plans.ingest import flatten_descriptions, flatten_readings, landing_rows, new_files
from roadflow.schemas import (
    DESCRIPTIONS_KEY, LANDING, READINGS_KEY, STAGED_DESCRIPTIONS, STAGED_READINGS,
)
from roadflow.sources.archive import of_feed, with_stamp
from roadflow.sources.tables import BYTES_PER_BATCH
from roadflow.streaming.runner import run_to_end, start


@dataclass(frozen=True)
class FeedTables:
    """Folders of one feed's landing and staging tables under a lake root."""

    root: str
    feed: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing/{self.feed}"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging/{self.feed}"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/set_aside/{self.feed}"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}_{self.feed}"


STAGED_SCHEMA = {"readings": STAGED_READINGS, "descriptions": STAGED_DESCRIPTIONS}
STAGED_KEY = {"readings": READINGS_KEY, "descriptions": DESCRIPTIONS_KEY}
FLATTEN = {"readings": flatten_readings, "descriptions": flatten_descriptions}


def set_aside(df: DataFrame, path: str, batch_id: int | None) -> None:
    """Append rows that cannot be landed or staged to the set-aside table at ``path``.

    Within a stream the rows carry their micro-batch id and replace that batch's
    partition, so a replayed batch rewrites the same rows instead of adding copies.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
    else:
        replace_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, "batch_id", compact=False)


def land_batch(
    spark: SparkSession, batch: DataFrame, tables: FeedTables, batch_id: int | None = None
) -> None:
    """Land one batch of archive files of ``tables.feed``.

    Files without a stamp are set aside; of the rest, each poll minute not landed
    before gets its earliest-arrived file.
    """
    files = of_feed(batch, tables.feed)
    set_aside(
        with_stamp(files).where(F.col("event_time").isNull())
        .select("path", "arrived_at", F.lit("no_stamp").alias("reason")),
        f"{tables.set_aside}/files", batch_id,
    )
    merge_insert_new(
        spark, landing_rows(files, tables.feed), tables.landing, ["load_date"],
        partition_by="hour_key", order=["process_date"],
    )


def stage_batch(
    spark: SparkSession, batch: DataFrame, tables: FeedTables, batch_id: int | None = None
) -> None:
    """Flatten one batch of landed snapshots into the staging table.

    Unparseable documents are set aside with their lineage; staged rows with a
    null key part go to the set-aside table; of the rest, keys already staged are
    skipped and one row per new key is inserted.
    """
    set_aside(
        batch.where(~F.coalesce(D.is_object(D.parse_document(F.col("value"))), F.lit(False)))
        .select("source_file", "load_date", "hour_key", F.lit("malformed").alias("reason")),
        f"{tables.set_aside}/documents", batch_id,
    )
    key = STAGED_KEY[tables.feed]
    rows = batch.transform(FLATTEN[tables.feed]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        set_aside(rows.where(~keys_present(key)), f"{tables.set_aside}/rows", batch_id)
        merge_insert_new(
            spark, rows.where(keys_present(key)), tables.staging, key, partition_by="hour_key"
        )
    finally:
        rows.unpersist()


def land_feed(
    spark: SparkSession, archive_stream: DataFrame, tables: FeedTables, drain: bool = True
):
    """Start the landing job of one feed over a stream of archive files."""
    return start(
        archive_stream, f"land_{tables.feed}", tables.checkpoint("land"),
        foreach_batch=lambda df, batch_id: land_batch(spark, df, tables, batch_id), drain=drain,
    )


def landing_stream(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Rows appended to a feed's landing table."""
    return spark.readStream.schema(LANDING).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(tables.landing)


def stage_feed(spark: SparkSession, tables: FeedTables, drain: bool = True):
    """Start the staging job of one feed over the rows added to its landing table."""
    return start(
        landing_stream(spark, tables), f"stage_{tables.feed}", tables.checkpoint("stage"),
        foreach_batch=lambda df, batch_id: stage_batch(spark, df, tables, batch_id), drain=drain,
    )


def land_and_stage(spark: SparkSession, archive_stream: DataFrame, tables: FeedTables) -> None:
    """Drain pending archive files into landing, then landed rows into staging."""
    run_to_end(land_feed(spark, archive_stream, tables))
    if read_or_empty(spark, tables.landing, LANDING).limit(1).count():
        run_to_end(stage_feed(spark, tables))


def landed(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_or_empty(spark, tables.landing, LANDING)


def create_staging(spark: SparkSession, tables: FeedTables) -> None:
    """Create the feed's staging table if it is missing, so that it can be read as a stream."""
    empty = spark.createDataFrame([], STAGED_SCHEMA[tables.feed])
    empty.write.mode("append").partitionBy("hour_key").parquet(tables.staging)


def staged(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_or_empty(spark, tables.staging, STAGED_SCHEMA[tables.feed])


def discover_new_files(spark: SparkSession, archive: DataFrame, seen_path: str) -> DataFrame:
    """Files of ``archive`` whose path the seen-files table does not hold, each once with
    its earliest arrival, saved so that they stay the same when the table grows.

    Call :func:`record_seen` once they are used: a run that stops before finds them again.
    """
    seen = read_or_empty(spark, seen_path, SEEN_FILES)
    return cut_lineage(new_files(archive, seen))


def next_run(spark: SparkSession, seen_path: str) -> int:
    """Number after the last recorded run.  A run that stopped early was not recorded, so
    the next one takes its number and replaces what it set aside."""
    return (read_or_empty(spark, seen_path, SEEN_FILES).agg(F.max("run")).first()[0] or 0) + 1


def record_seen(spark: SparkSession, files: DataFrame, seen_path: str, run: int) -> None:
    """Add the paths of ``files`` to the seen-files table as taken in by ``run``."""
    rows = files.select("path", "arrived_at", F.lit(run).alias("run"))
    merge_insert_new(spark, rows, seen_path, ["path"], order=["arrived_at"])


SEEN_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("run", T.IntegerType()),
])
