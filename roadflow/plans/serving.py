"""Publishing curated tables for serving, and checking rows against a sink schema."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``.

    ``truncate`` keeps the table definition (types, grants) and only replaces rows
    when the database supports it; ``numPartitions`` bounds concurrent connections.
    """
    options = {"truncate": "true", "numPartitions": "8", "batchsize": "10000"}
    options.update(properties or {})
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def publish_files(df: DataFrame, folder: str, table: str) -> None:
    """Replace the serving copy ``table`` stored as Parquet under ``folder``."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{table}")


@dataclass(frozen=True)
class SinkColumn:
    """One column of a serving sink: its type, whether nulls are allowed and, for
    text, the longest value it stores."""

    name: str
    data_type: T.DataType
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class SinkSchema:
    columns: tuple[SinkColumn, ...] = field(default_factory=tuple)


def fits(sink: SinkSchema) -> Column:
    """True when a row can be written to ``sink``: every value converts to the sink
    type, non-nullable columns are set and text is not too long."""
    ok = F.lit(True)
    for c in sink.columns:
        value = F.col(c.name)
        converted = value.try_cast(c.data_type)
        ok = ok & (value.isNull() | converted.isNotNull())
        if not c.nullable:
            ok = ok & value.isNotNull()
        if c.max_length is not None:
            ok = ok & (value.isNull() | (F.length(value.cast("string")) <= c.max_length))
    return F.coalesce(ok, F.lit(False))


def store_fitting(df: DataFrame, sink: SinkSchema, folder: str) -> None:
    """Write the rows of ``df`` that fit ``sink``, in its types, to ``<folder>/rows`` and
    the others, as they are, to ``<folder>/rejected``.

    ``df`` is read twice, so pass a stored table rather than a plan that computes one.
    """
    converted = [F.col(c.name).try_cast(c.data_type).alias(c.name) for c in sink.columns]
    df.where(fits(sink)).select(*converted).write.mode("overwrite").parquet(f"{folder}/rows")
    df.where(~fits(sink)).write.mode("overwrite").parquet(f"{folder}/rejected")


def fit_counts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stored rows of an output written by :func:`store_fitting`: kept and dropped."""
    kept = spark.read.parquet(f"{folder}/rows").select(F.lit(1).alias("kept"), F.lit(0).alias("dropped"))
    rejected = spark.read.parquet(f"{folder}/rejected").select(F.lit(0).alias("kept"), F.lit(1).alias("dropped"))
    return kept.unionAll(rejected).agg(
        F.lit(name).alias("output"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"),
        F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"),
    )


# What the serving store takes: whole numbers for ids and flags, short lane codes.  Rows
# that don't convert are rejected; a store with other columns passes its own.
_FLAGS = ("update_rate", "availability", "failure_status", "data_regularity")
LIVE_TARGETS = {
    "sensor_status": SinkSchema((
        SinkColumn("sensor_id", T.IntegerType(), nullable=False),
        SinkColumn("descriptive_id", T.StringType(), nullable=False, max_length=32),
        SinkColumn("lane_ref", T.StringType(), max_length=8),
        SinkColumn("longitude", T.StringType(), max_length=16),
        SinkColumn("latitude", T.StringType(), max_length=16),
        SinkColumn("update_time", T.TimestampType()),
        *(SinkColumn(flag, T.ByteType()) for flag in _FLAGS),
        SinkColumn("last_update", T.TimestampType()),
    )),
    "traffic_status": SinkSchema((
        SinkColumn("window_start", T.TimestampType(), nullable=False),
        SinkColumn("window_end", T.TimestampType(), nullable=False),
        SinkColumn("sensor_id", T.IntegerType(), nullable=False),
        SinkColumn("descriptive_id", T.StringType(), nullable=False, max_length=32),
        SinkColumn("lane_ref", T.StringType(), max_length=8),
        SinkColumn("longitude", T.StringType(), max_length=16),
        SinkColumn("latitude", T.StringType(), max_length=16),
        SinkColumn("hour", T.ByteType()),
        SinkColumn("total_vehicles", T.DoubleType(), nullable=False),
        SinkColumn("avg_weekly", T.DoubleType()),
        SinkColumn("traffic_status", T.DoubleType()),
    )),
}


def published_sizes(spark, folder: str, names: list[str]) -> DataFrame:
    """Rows per serving copy under ``folder``."""
    parts = [
        spark.read.parquet(f"{folder.rstrip('/')}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows")
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
