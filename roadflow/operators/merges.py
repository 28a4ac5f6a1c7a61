"""Merges into Parquet tables without a transactional table format.

* :func:`merge_insert_new` - insert rows whose key is absent, never touch existing
  rows, so replaying a batch changes nothing.
* :func:`roadflow.operators.versions.merge_upsert` - replace matched rows and insert the
  rest, never delete.

Only the partitions a batch touches are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.aggregates import keys_present
from roadflow.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` saved to the shared checkpoint folder and read back from there.

    The rows are kept (memory, then disk) while the checkpoint is written, so the
    plan runs once; afterwards the result no longer depends on the tables it was
    read from, which may then be overwritten.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def partitioned_writer(df: DataFrame, partition_by, mode: str, compact: bool = False):
    """Writer for ``df`` partitioned by ``partition_by``.

    By default the rebalance hint groups each partition's rows into few tasks, so a
    partition gets few files, while adaptive execution still splits a partition too
    large for one task.  With ``compact`` - for aggregated tables whose partitions
    stay small at any scale - rows are hashed on the partition columns over the
    session's shuffle width, so each partition is one file and many partitions are
    written in parallel.
    """
    cols = partition_columns(partition_by)
    if not cols:
        return df.write.mode(mode)
    if compact:
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartition(width, *cols)
    else:
        spread = df.hint("rebalance", *cols)
    return spread.write.mode(mode).partitionBy(*cols)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing was written
    there.  The folder is listed once, for the read itself."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds Parquet data files (a written table)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def set_aside_null_keys(
    batch: DataFrame, keys: Sequence[str], quarantine_path: str | None
) -> DataFrame:
    """Rows with a null key part cannot be merged; append them to ``quarantine_path``."""
    if quarantine_path:
        batch.where(~keys_present(keys)).write.mode("append").parquet(quarantine_path)
    return batch.where(keys_present(keys))


def first_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the least ``order`` tuple wins, remaining columns break ties."""
    rest = [c for c in batch.columns if c not in keys and c not in order]
    picked = batch.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    )
    return picked.select(*keys, "_first.*").select(*batch.columns)


def last_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order`` tuple wins, remaining columns break ties."""
    rest = [c for c in batch.columns if c not in keys and c not in order]
    picked = batch.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_last")
    )
    return picked.select(*keys, "_last.*").select(*batch.columns)


def partition_columns(partition_by) -> list[str]:
    if partition_by is None:
        return []
    if isinstance(partition_by, str):
        return [partition_by]
    return list(partition_by)


def touched_partitions(batch: DataFrame, partition_by) -> list[tuple]:
    """Distinct partition values of one batch; bounded by the time a batch spans."""
    cols = partition_columns(partition_by)
    return [tuple(r) for r in batch.select(*cols).distinct().collect()]


def in_partitions(partition_by, values: list[tuple]) -> Column:
    """Filter selecting the listed partitions; null partition values match null.

    The filter references partition columns only, so Spark prunes folders instead
    of reading the whole table.
    """
    cols = partition_columns(partition_by)
    if len(cols) == 1:
        plain = [v[0] for v in values if v[0] is not None]
        cond = F.col(cols[0]).isin(plain) if plain else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | F.col(cols[0]).isNull()
        return cond
    cond = F.lit(False)
    for value in values:
        match = F.lit(True)
        for c, v in zip(cols, value):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


def _existing(spark, target_path, schema, partition_by, batch, target=None):
    if target is None:
        target = read_target(spark, target_path, schema)
    if partition_by:
        target = target.where(in_partitions(partition_by, touched_partitions(batch, partition_by)))
    return target


def merge_insert_new(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    keys: Sequence[str],
    partition_by: str | Sequence[str] | None = None,
    order: Sequence[str] = (),
    quarantine_path: str | None = None,
) -> None:
    """Insert-only merge: append one row per key absent from the target.

    Within the batch the row with the least ``order`` tuple wins.  Rows with a null
    key part go to ``quarantine_path``.  The target is created on first use.
    """
    batch = set_aside_null_keys(batch, keys, quarantine_path)
    fresh = first_per_key(batch, keys, order)
    target = read_if_exists(spark, target_path, fresh.schema)
    if target is None:
        partitioned_writer(fresh, partition_by, "append").parquet(target_path)
        return
    # The batch's rows are needed twice (touched partitions, then the write): keep them.
    fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        existing = _existing(spark, target_path, fresh.schema, partition_by, fresh, target)
        new_rows = fresh.join(existing.select(*keys), list(keys), "left_anti")
        partitioned_writer(new_rows, partition_by, "append").parquet(target_path)
    finally:
        fresh.unpersist()


def replace_partitions(
    df: DataFrame, target_path: str, partition_by, compact: bool = True
) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay as they were.

    ``df`` must not read ``target_path`` itself (checkpoint it first if it does).
    ``compact`` suits aggregated rows (see :func:`partitioned_writer`).
    """
    (
        partitioned_writer(df, partition_by, "overwrite", compact)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(target_path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty DataFrame of ``schema`` when none was written."""
    table = read_if_exists(spark, path, schema)
    return table if table is not None else spark.createDataFrame([], schema)
