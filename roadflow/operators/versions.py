"""Tables whose partitions are replaced without a moment in which rows are missing.

Overwriting a partition first removes it, so a job that is killed then loses its rows.
Here each partition has two sides.  A new version goes to the side that doesn't hold the
newest one; readers take the newest side of each partition.  The version before stays
readable until the one after next, and nothing else piles up.  Read these tables with
:func:`read_newest`; a plain read sees both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.aggregates import keys_present
from roadflow.operators.merges import in_partitions, last_per_key, partition_columns, read_if_exists, replace_partitions, touched_partitions

SIDE, VERSION = "_side", "_version"


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    extra = [T.StructField(VERSION, T.LongType()), T.StructField(SIDE, T.IntegerType())]
    return read_if_exists(spark, path, T.StructType([*schema.fields, *extra]))


def _newest_sides(stored: DataFrame, cols: Sequence[str], before: int | None) -> DataFrame:
    """The newest side of each partition: one row for each, however large the table is."""
    rows = stored if before is None else stored.where(F.col(VERSION) < before)
    newest = rows.groupBy(*cols).agg(F.max(F.struct(VERSION, SIDE)).alias("_newest")).where("_newest is not null")
    return newest.select(*[F.col(c).alias(f"_of_{c}") for c in cols], F.col(f"_newest.{VERSION}").alias("_at"), F.col(f"_newest.{SIDE}").alias("_on"))


def _same_partition(cols: Sequence[str]) -> Column:
    return reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_of_{c}")), cols, F.lit(True))


def read_newest(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: str | Sequence[str] | None = None,
    before: int | None = None,
) -> DataFrame | None:
    """The newest version of each partition, or the newest before version ``before``; None without a table."""
    stored = _stored(spark, path, schema)
    if stored is None:
        return None
    cols = partition_columns(partition_by)
    sides = _newest_sides(stored, cols, before)
    current = (F.col(SIDE) == F.col("_on")) & (F.col(VERSION) == F.col("_at"))
    return stored.join(F.broadcast(sides), current & _same_partition(cols), "left_semi").select(*schema.fieldNames())


def next_version(spark: SparkSession, path: str) -> int:
    stored = _stored(spark, path, T.StructType([]))
    newest = stored.agg(F.max(VERSION)).first()[0] if stored is not None else None
    return 1 if newest is None else newest + 1


def write_version(df: DataFrame, path: str, version: int, partition_by: str | Sequence[str] | None = None) -> None:
    """Store ``df`` as a new version of the partitions it holds; others stay as they are.

    ``df`` may read the newest version before ``version`` of the same table.  Writing a
    version again replaces what was written of it.
    """
    cols = partition_columns(partition_by)
    stored = _stored(df.sparkSession, path, df.schema)
    if stored is None:
        rows = df.withColumn(SIDE, F.lit(0))
    else:
        sides = _newest_sides(stored, cols, version)
        rows = df.join(F.broadcast(sides), _same_partition(cols), "left").select(*df.columns, F.when(F.col("_on") == 0, 1).otherwise(0).alias(SIDE))
    replace_partitions(rows.withColumn(VERSION, F.lit(version).cast("long")), path, [*cols, SIDE], compact=False)


def merge_upsert(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    keys: Sequence[str],
    partition_by: str | Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> None:
    """Upsert: rows of the batch replace target rows with the same key; others are
    inserted; nothing is deleted.  Within the batch the greatest ``order`` wins.

    The key must determine the partition, so a key's old and new rows share one
    partition.  Only touched partitions are read, and written as a new version.
    """
    fresh = last_per_key(batch.where(keys_present(keys)), keys, order)
    fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target, merged = read_newest(spark, target_path, fresh.schema, partition_by), fresh
        if target is not None:
            if partition_by:
                target = target.where(in_partitions(partition_by, touched_partitions(fresh, partition_by)))
            merged = target.join(fresh.select(*keys), list(keys), "left_anti").unionByName(fresh)
        write_version(merged, target_path, next_version(spark, target_path), partition_by)
    finally:
        fresh.unpersist()
