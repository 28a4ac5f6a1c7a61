"""The scheduled end-to-end refresh of a lake.

Each run takes in the archive files that no earlier run saw, stages what they add, brings
both curated tables up to date and may publish them.  Progress lives in the lake (the
seen-files table and the checkpoints of the staging and refresh streams), so a run that
stopped can be started again under its number, and the next run continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.paths import FEEDS
from roadflow.operators.aggregates import keys_present
from roadflow.operators.merges import merge_insert_new, read_or_empty
from roadflow.plans import serving
from roadflow.sources.archive import with_stamp
from roadflow.sources.tables import BYTES_PER_BATCH
from roadflow.streaming import ingest, refresh as curated_refresh
from roadflow.streaming.runner import run_to_end

# Batch id of the set-aside rows of the history load; streams count theirs from 0.
HISTORY_LOAD = -1


def staged_stream(spark: SparkSession, feed_tables: ingest.FeedTables) -> DataFrame:
    schema = ingest.STAGED_SCHEMA[feed_tables.feed]
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(feed_tables.staging)


def load_staged_history(
    spark: SparkSession, readings: DataFrame, descriptions: DataFrame, lake: str
) -> DataFrame:
    """Load rows staged by an earlier system into the lake's staging tables, once, before its
    first refresh; loading them again adds nothing.

    One row per key is loaded, the one processed first; rows with a null key part are set
    aside beside those of later runs.  Returns the counts of both tables.
    """
    counts = []
    for feed, rows in (("readings", readings), ("descriptions", descriptions)):
        tables, key = ingest.FeedTables(lake, feed), ingest.STAGED_KEY[feed]
        before = ingest.staged(spark, tables).count()
        ingest.set_aside(rows.where(~keys_present(key)), f"{tables.set_aside}/rows", HISTORY_LOAD)
        merge_insert_new(
            spark, rows.where(keys_present(key)), tables.staging, key,
            partition_by="hour_key", order=["process_date"],
        )
        loaded = ingest.staged(spark, tables).count() - before
        complete = F.count(F.when(keys_present(key), True))
        counts.append(rows.agg(
            F.lit(f"sensor_{feed}").alias("table_name"),
            F.count(F.lit(1)).alias("read_rows"),
            F.lit(loaded).cast("bigint").alias("loaded_rows"),
            (F.count(F.lit(1)) - complete).alias("set_aside_rows"),
            (complete - F.lit(loaded)).alias("repeated_rows"),
        ))
    return counts[0].unionByName(counts[1])


def refresh(
    spark: SparkSession, archive: DataFrame, lake: str, run: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """One run over the archive as it stands, numbered after the last unless ``run`` is given;
    returns the curated traffic profile and hourly audience."""
    if run is None:
        run = ingest.next_run(spark, f"{lake}/seen_files")
    feeds = {feed: ingest.FeedTables(lake, feed) for feed in FEEDS}
    files = ingest.discover_new_files(spark, archive, f"{lake}/seen_files")
    for tables in feeds.values():
        ingest.land_batch(spark, files, tables, batch_id=run)
    ingest.record_seen(spark, files, f"{lake}/seen_files", run)
    for tables in feeds.values():
        ingest.create_staging(spark, tables)
        run_to_end(ingest.stage_feed(spark, tables))

    def streams() -> list[DataFrame]:
        return [staged_stream(spark, feeds[feed]) for feed in ("readings", "descriptions")]

    def staged_readings() -> DataFrame:
        return ingest.staged(spark, feeds["readings"])

    tables = curated_refresh.CuratedTables(lake)
    audience = curated_refresh.refresh_hourly_audience(spark, *streams(), staged_readings, tables)
    profile = curated_refresh.refresh_traffic_profile(spark, *streams(), staged_readings, tables)
    return profile, audience


def intake(spark: SparkSession, lake: str, runs: int) -> DataFrame:
    """What runs 1 to ``runs`` took in per feed: new files, those without a stamp, and poll
    minutes landed."""
    seen = with_stamp(read_or_empty(spark, f"{lake}/seen_files", ingest.SEEN_FILES)).where("feed is not null")
    landed = [ingest.landed(spark, ingest.FeedTables(lake, feed)).select("source_file") for feed in FEEDS]
    per_run = (
        seen.join(landed[0].unionAll(landed[1]), F.col("path") == F.col("source_file"), "left")
        .groupBy("run", "feed")
        .agg(F.count(F.lit(1)).alias("new_files"),
             F.count(F.when(F.col("event_time").isNull(), True)).alias("unstamped_files"),
             F.count("source_file").alias("landed_minutes"))
    )
    every = spark.range(1, runs + 1).select(
        F.col("id").cast("int").alias("run"), F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed")
    )
    return every.join(per_run, ["run", "feed"], "left").fillna(0)


def refresh_all(
    spark: SparkSession, archive: DataFrame, lake: str, run: int | None = None, database: str | None = None
) -> DataFrame:
    """One scheduled run, published for serving; row count of each table it maintains.

    Serving copies are written as Parquet under the lake and, when ``database`` names a JDBC
    URL, as tables there.
    """
    profile, audience = refresh(spark, archive, lake, run)
    if database:
        serving.publish_jdbc(profile, database, "traffic_status")
        serving.publish_jdbc(audience, database, "advertising")
    folder = f"{lake}/serving"
    serving.publish_files(profile, folder, "traffic_status")
    serving.publish_files(audience, folder, "advertising")
    sizes = serving.published_sizes(spark, folder, ["traffic_status", "advertising"])
    for feed in FEEDS:
        tables = ingest.FeedTables(lake, feed)
        for stage, rows in (("landing", ingest.landed(spark, tables)), ("staging", ingest.staged(spark, tables))):
            sizes = sizes.unionByName(
                rows.agg(F.lit(f"{stage}_{feed}").alias("table"), F.count(F.lit(1)).alias("rows"))
            )
    return sizes
