"""Standing and draining jobs built from the live queries and the refreshes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.time import parse_utc, utc_hour_key
from roadflow.operators.merges import read_if_exists, read_or_empty, replace_partitions
from roadflow.plans import serving
from roadflow.sources.tables import BYTES_PER_BATCH
from roadflow.streaming import live
from roadflow.streaming.replay import drain_in_time_order, repair
from roadflow.streaming.runner import run_to_end, start
from roadflow.streaming.sealed import WindowLog


@dataclass(frozen=True)
class LiveOutputs:
    """Folders of the two live outputs and their checkpoints."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/live/{name}"

    def served(self, name: str) -> str:
        return f"{self.root}/served/{name}"

    @property
    def released(self) -> str:
        """Archive files that were dealt out to the queries."""
        return f"{self.root}/released"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/live_{name}"


def side_input(spark: SparkSession, profile: DataFrame, outputs: LiveOutputs) -> DataFrame:
    """The profile written once under the outputs' folder and read back.

    A stream-static join evaluates its static side in every micro-batch; reading a
    written table there costs a small scan, where the plan that computes the profile
    would aggregate all staged readings each time.
    """
    path = outputs.output("profile_side_input")
    profile.write.mode("overwrite").parquet(path)
    return spark.read.schema(profile.schema).parquet(path)


def start_live_queries(
    spark: SparkSession,
    readings_archive: DataFrame,
    descriptions_archive: DataFrame,
    profile: DataFrame,
    outputs: LiveOutputs,
    lateness: str = live.DEFAULT_LATENESS,
    state_partitions: int | None = None,
) -> dict:
    """Start ``sensor_status`` and ``traffic_status`` as standing streams over shared archive
    streams, each with its own query name, checkpoint and output folder.

    ``profile`` is re-read in every micro-batch, so pass a stored table (the curated
    profile, or :func:`side_input`), not a plan that computes it.  State is spread over
    ``state_partitions``, by default the session's shuffle width, for the life of a query.
    """
    results = {
        "sensor_status": live.live_sensor_status(readings_archive, descriptions_archive, lateness),
        "traffic_status": live.live_traffic_deviation(readings_archive, descriptions_archive, profile, lateness),
    }
    return {
        name: start(df, name, outputs.checkpoint(name), path=outputs.output(name), drain=False,
                    state_partitions=state_partitions)
        for name, df in results.items()
    }


def run_live_queries(
    spark: SparkSession,
    archive: DataFrame,
    profile: DataFrame,
    outputs: LiveOutputs,
    lateness: str = live.DEFAULT_LATENESS,
    targets: dict[str, serving.SinkSchema] | None = None,
    most_bytes: int = int(BYTES_PER_BATCH),
) -> DataFrame:
    """Drain the files of ``archive`` through both live queries, the newest minutes included.

    Each output is stored under its own folder in the columns and types of its target in
    ``targets`` (``sensor_status``, ``traffic_status``); rows that do not fit are stored
    apart.  Returns the rows kept and dropped per output.
    """
    def drain(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            drain_sensor_status(spark, stream, stream, outputs, lateness),
            drain_deviation(spark, stream, stream, profile, outputs, lateness=lateness),
        )

    status, deviation = drain_in_time_order(archive, outputs.released, drain, most_bytes)
    current = outputs.output("traffic_status_rows")
    deviation.write.mode("overwrite").parquet(current)
    deviation = spark.read.schema(deviation.schema).parquet(current)
    counts = []
    for name, df in (("sensor_status", status), ("traffic_status", deviation)):
        serving.store_fitting(df, (targets or serving.LIVE_TARGETS)[name], outputs.served(name))
        counts.append(serving.fit_counts(spark, outputs.served(name), name))
    return counts[0].unionByName(counts[1])


LIVE_OUTPUTS = ("live_sensor_status", "live_traffic_deviation", "minute_vehicle_totals_stream")


def hourly_outputs(spark: SparkSession, profile: DataFrame, outputs: LiveOutputs) -> dict:
    """For each live output a table partitioned by hour and the query that fills it from archive rows."""
    def status(archive: DataFrame) -> DataFrame:
        rows = live.live_sensor_status(archive, archive, keep=("reading_time",))
        return rows.withColumn("hour_key", utc_hour_key("reading_time")).drop("reading_time")

    by_window = lambda rows: rows.withColumn("hour_key", utc_hour_key("window_start"))
    queries = (status, lambda a: by_window(live.live_traffic_deviation(a, a, profile)), lambda a: by_window(live.minute_vehicle_totals(a)))
    return {name: (outputs.output(name), query) for name, query in zip(LIVE_OUTPUTS, queries, strict=True)}


def hourly_sizes(spark: SparkSession, tables: dict, column: str) -> DataFrame:
    """(output, hour_key, ``column``): rows of each output per hour."""
    counts = []
    for name, (path, _) in tables.items():
        rows = read_or_empty(spark, path, T.StructType([T.StructField("hour_key", T.StringType())]))
        counts.append(rows.groupBy("hour_key").agg(F.count("*").alias(column)).select(F.lit(name).alias("output"), "hour_key", column))
    return reduce(DataFrame.unionByName, counts)


def backfill_outage(
    spark: SparkSession, archive: DataFrame, missed: Column, profile: DataFrame, outputs: LiveOutputs,
) -> DataFrame:
    """Repair the live outputs after files for which ``missed`` holds never reached them.

    Returns rows per output and hour before and after.  Outputs that don't exist yet are
    first computed without the missed files.
    """
    tables = hourly_outputs(spark, profile, outputs)
    seen = archive.where(~missed)
    for path, query in tables.values():
        if read_if_exists(spark, path, T.StructType([])) is None:
            replace_partitions(query(seen), path, "hour_key")
    before = hourly_sizes(spark, tables, "rows_before").checkpoint()
    repair(archive, archive.where(missed), tables)
    after = hourly_sizes(spark, tables, "rows_after")
    both = before.join(after, ["output", "hour_key"], "full").fillna(0, ["rows_before", "rows_after"])
    return both.select("output", parse_utc("hour_key", "yyyyMMddHH").alias("hour_start"), "rows_before", "rows_after")


def drain_sensor_status(
    spark: SparkSession,
    readings_archive: DataFrame,
    descriptions_archive: DataFrame,
    outputs: LiveOutputs,
    lateness: str = live.DEFAULT_LATENESS,
) -> DataFrame:
    """Drain pending files through the live sensor status and return everything the
    output holds.  A stream-stream join emits each match as soon as both files are
    in, so a drained run leaves nothing behind in state."""
    status = live.live_sensor_status(readings_archive, descriptions_archive, lateness)
    run_to_end(start(status, "sensor_status", outputs.checkpoint("sensor_status"),
                     path=outputs.output("sensor_status")))
    return spark.read.schema(status.schema).parquet(outputs.output("sensor_status"))


WINDOW_KEY = ["window_start", "sensor_id", "descriptive_id", "vehicle_class"]


def latest_window_values(updates: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Each window's latest emitted values from an append-only log of update-mode
    output; grouping treats nulls in the key as one value."""
    latest = updates.groupBy(*key).agg(
        F.max(F.struct("batch_id", *values)).alias("_latest")
    )
    return latest.select(*key, *[F.col("_latest")[v].alias(v) for v in values])


def drain_minute_totals(
    spark: SparkSession,
    readings_archive: DataFrame,
    outputs: LiveOutputs,
    lateness: str = live.DEFAULT_LATENESS,
) -> DataFrame:
    """Run the per-minute totals in update mode: every micro-batch logs the windows
    it changed, and each window's latest values count.  Unlike append mode, windows still
    open at the end of a drained run are already in the output."""
    totals = live.minute_vehicle_totals(readings_archive, lateness)
    values = [c for c in totals.columns if c not in WINDOW_KEY]
    windows = WindowLog(
        outputs.output("minute_vehicle_totals_windows"), totals.schema,
        lambda log: latest_window_values(log, WINDOW_KEY, values).select(*totals.columns),
    )
    query = run_to_end(start(totals, "minute_vehicle_totals", outputs.checkpoint("minute_vehicle_totals"),
                             foreach_batch=windows.append, output_mode="update"))
    windows.seal(spark, query)
    return windows.read(spark)


def drain_deviation(
    spark: SparkSession,
    readings_archive: DataFrame,
    descriptions_archive: DataFrame,
    profile: DataFrame,
    outputs: LiveOutputs,
    name: str = "traffic_status",
    by_slot: bool = False,
    lateness: str = live.DEFAULT_LATENESS,
) -> DataFrame:
    """Drain pending files through the live deviation and return its rows.

    The stream-stream join emits each matched pair once (append mode, join state
    bounded by the watermark).  Each micro-batch logs the sums and counts of its
    pairs per window group; reading adds up those of the days that aren't sealed yet.
    Windows still open at the end of a drained run are therefore already in the result.
    """
    matched = live.matched_classes(
        readings_archive, descriptions_archive, profile, lateness, by_slot=by_slot
    )
    pairs = live.deviation_pairs(matched)
    windows = WindowLog(outputs.output(f"{name}_windows"), live.deviation_partials(pairs).schema, live.deviation_from_partials)

    def append_partials(batch: DataFrame, batch_id: int) -> None:
        windows.append(live.deviation_partials(batch), batch_id)

    query = run_to_end(start(pairs, name, outputs.checkpoint(name), foreach_batch=append_partials))
    windows.seal(spark, query)
    return windows.read(spark)
