"""Batch and streaming readers for tables stored as Parquet.

A table lives either in its own folder (``<dir>/<name>/``, possibly partitioned) or
as a single file ``<dir>/<name>.parquet``.  Reads give Spark the schema up front, so
partition columns such as ``hour_key`` keep their declared type and the stream
readers never infer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadflow import schemas

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": schemas.STAGED_READINGS,
    "sensor_descriptions": schemas.STAGED_DESCRIPTIONS,
    "archive_files": schemas.ARCHIVE,
    "feed_polls": schemas.POLLS,
}


# A backlog is worked off in micro-batches of about this size.
BYTES_PER_BATCH = str(64 * 2**30)


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of table ``name``: a folder if present, else ``<name>.parquet``."""
    folder = f"{tables_dir.rstrip('/')}/{name}"
    try:
        spark.read.schema("x int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return f"{folder}.parquet"
    return folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as a batch DataFrame."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(spark, tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the rows appended to table ``name`` as a stream.

    Tables consumed this way must stay append-only: the file source treats a
    rewritten file as new.  ``<name>.parquet`` may be a file or a folder; written as a
    pattern, the file source lists either.
    """
    reader = spark.readStream.schema(KNOWN_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = table_path(spark, tables_dir, name)
    if path.endswith(".parquet"):
        return reader.parquet(path.removesuffix(".parquet") + "[.]parquet")
    return reader.parquet(path)


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_descriptions")


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files")


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_polls")
