"""Entry points: one function per result, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet (``sensor_readings``,
``sensor_descriptions``, ``archive_files``, ``feed_polls``), each either a folder
or a single ``<name>.parquet`` file.  Each function returns a DataFrame; jobs
that maintain tables write them under a new folder of the shared checkpoint area
and return what they wrote, read back.

Defaults of the time parameters reproduce the example period the tables cover
(two weeks of polls from 2026-03-02, UTC).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.time import utc_literal
from roadflow.operators.aggregates import keys_present
from roadflow.operators.merges import merge_insert_new, read_or_empty
from roadflow.operators.versions import merge_upsert, read_newest
from roadflow.plans import collector, curated, descriptions as desc_plans, feed_format, health, incidents, ingest, planning, serving
from roadflow.plans.compaction import compact
from roadflow.schemas import (
    DESCRIPTIONS_KEY, READINGS_KEY, SENSOR_KEY, STAGED_DESCRIPTIONS, STAGED_READINGS,
)
from roadflow.session import scratch_dir
from roadflow.sources import tables as T
from roadflow.streaming import histories, ingest as I, jobs as live_jobs, pipeline, refresh as R
from roadflow.streaming.collect import collect_snapshots
from roadflow.streaming.replay import drain_in_time_order
from roadflow.streaming.runner import run_to_end

LOOKBACK_AS_OF = "2026-03-12T12:00:00+00:00"
SCAN_CUTOFF = "2026-03-09T00:00:00+00:00"
QUIET_PERIOD = timedelta(hours=24)


def _rd(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.readings(spark, tables_dir), T.descriptions(spark, tables_dir)


# Curated results -------------------------------------------------------------------------

def traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle count per sensor, weekday and hour, with the newest position."""
    return curated.traffic_profile(*_rd(spark, tables_dir))


def traffic_profile_lookback(
    spark: SparkSession, tables_dir: str, as_of: str = LOOKBACK_AS_OF
) -> DataFrame:
    """Traffic profile over readings loaded in the seven days before ``as_of``."""
    return curated.traffic_profile(*_rd(spark, tables_dir), as_of=as_of)


def hourly_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated people per described sensor and hour."""
    return curated.hourly_audience(*_rd(spark, tables_dir))


def daily_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated people per sensor and UTC day, described or not."""
    return curated.daily_audience(T.readings(spark, tables_dir))


def audience_by_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated people per road and hour."""
    return curated.audience_by_road(*_rd(spark, tables_dir))


def audience_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated people per road, lane and hour."""
    return curated.audience_by_lane(*_rd(spark, tables_dir))


def audience_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical hourly audience per sensor, weekday and hour."""
    return curated.audience_weekday_profile(*_rd(spark, tables_dir))


def hourly_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per sensor, hour and class before any description join."""
    return curated.hourly_class_counts(T.readings(spark, tables_dir))


def busiest_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten sensors by counted vehicles per UTC day."""
    return curated.busiest_sensors_daily(T.readings(spark, tables_dir))


def profile_hourly_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sums and counts from which the profile rolls up."""
    return curated.profile_hourly_sums(T.readings(spark, tables_dir))


def processing_unit_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity and fault share per roadside processing unit."""
    return curated.processing_unit_daily(T.readings(spark, tables_dir))


def minute_deviation_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute deviation from the profile, computed from the staged tables."""
    return curated.minute_deviation_batch(*_rd(spark, tables_dir))


def current_sensor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest health flags of each described sensor with lane and position."""
    return curated.current_sensor_status(*_rd(spark, tables_dir))


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-hour slots the profile covers per described sensor."""
    return curated.profile_coverage(*_rd(spark, tables_dir))


# Sensor health and data quality ------------------------------------------------------------

def sensor_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported minutes and fault-flag minutes per sensor and day."""
    return health.sensor_health_summary(T.readings(spark, tables_dir))


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous spells in which a sensor reported itself defective."""
    return health.failure_episodes(T.readings(spark, tables_dir))


def undescribed_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting sensors that no description lists."""
    return health.undescribed_sensors(*_rd(spark, tables_dir))


def silent_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Described sensors that stopped reporting, or never did."""
    return health.silent_sensors(*_rd(spark, tables_dir), quiet=QUIET_PERIOD)


def late_readings_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load hour, readings published more than a minute before loading."""
    return health.late_readings_by_hour(T.readings(spark, tables_dir))


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging keys delivered more than once and their distinct versions."""
    return health.repeated_readings(T.readings(spark, tables_dir))


def active_sensors_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sensors per load hour."""
    return health.active_sensors_per_hour_approx(T.readings(spark, tables_dir))


def vehicle_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of class counts by class and hour."""
    return health.vehicle_count_quantiles_approx(T.readings(spark, tables_dir))


# Descriptions --------------------------------------------------------------------------------

def latest_sensor_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest known position of each sensor."""
    return desc_plans.latest_sensor_description(T.descriptions(spark, tables_dir))


def sensor_positions_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest position, lane and road kilometre of each sensor as numbers."""
    return desc_plans.sensor_positions_numeric(T.descriptions(spark, tables_dir))


def sensor_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a sensor's reported position changes between copies."""
    return desc_plans.sensor_position_changes(T.descriptions(spark, tables_dir))


def descriptive_id_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors listed under more than one descriptive id."""
    return desc_plans.descriptive_id_changes(T.descriptions(spark, tables_dir))


def description_copy_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors listed, added and removed per description copy."""
    return desc_plans.description_copy_changes(T.descriptions(spark, tables_dir))


def reading_description_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings paired with descriptions loaded 0 to 2 minutes after publication."""
    return desc_plans.reading_description_interval_join(*_rd(spark, tables_dir))


def description_match_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reported sensor-minutes with a description 0 to 2 minutes later."""
    return desc_plans.description_match_rate_by_hour(*_rd(spark, tables_dir))


# Archive and collector -------------------------------------------------------------------------

def quarantined_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived files that landing or staging sets aside, with the reason."""
    return ingest.quarantined_files(T.archive(spark, tables_dir))


def scan_new_files(spark: SparkSession, tables_dir: str, cutoff: str = SCAN_CUTOFF) -> DataFrame:
    """Files a second discovery run returns after a first run over arrivals up to
    ``cutoff``; both runs share one seen-files table."""
    archive = T.archive(spark, tables_dir)
    seen = f"{_lake(spark, 'scan_new_files')}/seen_files"
    bound = utc_literal(cutoff)
    I.record_seen(spark, archive.where(F.col("arrived_at") <= bound), seen, run=1)
    return I.discover_new_files(spark, archive.where(F.col("arrived_at") > bound), seen)


def adjust_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive event times clamped to at most 60 s behind arrival."""
    return ingest.adjust_late_arrivals(T.archive(spark, tables_dir))


def adjust_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive event times also clamped to at most 50 s behind earlier arrivals."""
    return ingest.adjust_out_of_order_arrivals(T.archive(spark, tables_dir))


def ingestion_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and hour, how late archived files arrived."""
    return ingest.ingestion_lag_by_hour(T.archive(spark, tables_dir))


def infer_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged document shape per feed, derived from the archived documents."""
    return ingest.payload_schemas(T.archive(spark, tables_dir))


def xml_snapshot_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each successfully polled XML snapshot as archive JSON."""
    return collector.xml_snapshot_to_json(T.polls(spark, tables_dir))


def poll_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls and failed polls per feed and UTC hour."""
    return collector.poll_failure_summary(T.polls(spark, tables_dir))


# Live queries over the archive, each draining the archive stream -------------------------

def live_sensor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health flags with lane and position: drains the archive into an output."""
    outputs = live_jobs.LiveOutputs(_lake(spark, "live_sensor_status"))
    drain = lambda stream: live_jobs.drain_sensor_status(spark, stream, stream, outputs)
    return drain_in_time_order(T.archive(spark, tables_dir), outputs.released, drain)


def live_traffic_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute deviation from the whole profile: drains the archive stream."""
    return _drain_deviation(spark, tables_dir, "live_traffic_deviation", by_slot=False)


def live_deviation_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute deviation from the same weekday-hour profile slot: drains the stream."""
    return _drain_deviation(spark, tables_dir, "live_deviation_by_slot", by_slot=True)


def _drain_deviation(spark: SparkSession, tables_dir: str, name: str, by_slot: bool) -> DataFrame:
    outputs = live_jobs.LiveOutputs(_lake(spark, name))
    profile = live_jobs.side_input(spark, traffic_profile(spark, tables_dir), outputs)
    drain = lambda stream: live_jobs.drain_deviation(spark, stream, stream, profile, outputs, name, by_slot)
    return drain_in_time_order(T.archive(spark, tables_dir), outputs.released, drain)


def minute_vehicle_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute vehicle totals per sensor and class: drains the readings stream in
    update mode."""
    outputs = live_jobs.LiveOutputs(_lake(spark, "minute_vehicle_totals"))
    drain = lambda stream: live_jobs.drain_minute_totals(spark, stream, outputs)
    return drain_in_time_order(T.archive(spark, tables_dir), outputs.released, drain)


def backfill_live_outage(
    spark: SparkSession, tables_dir: str,
    gap_start: datetime | str = "2026-03-05", gap_end: datetime | str = "2026-03-12",
) -> DataFrame:
    """Repair the live outputs after an outage in which files that arrived from
    ``gap_start`` to ``gap_end`` (UTC) were missed; rows per output and hour before and after."""
    outputs = live_jobs.LiveOutputs(_lake(spark, "backfill_live_outage"))
    profile = live_jobs.side_input(spark, traffic_profile(spark, tables_dir), outputs)
    arrived = F.col("arrived_at")
    missed = (arrived >= utc_literal(gap_start)) & (arrived < utc_literal(gap_end))
    return live_jobs.backfill_outage(spark, T.archive(spark, tables_dir), missed, profile, outputs)


# Incremental jobs, each run in a new folder under the shared checkpoint area -------------

def _lake(spark: SparkSession, job: str) -> str:
    return scratch_dir(spark, job)


def land_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land archived readings files, once per poll minute, into a landing table."""
    return _land(spark, tables_dir, "readings")


def land_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land archived description files, once per poll minute, into a landing table."""
    return _land(spark, tables_dir, "descriptions")


def _land(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    tables = I.FeedTables(_lake(spark, f"land_{feed}"), feed)
    run_to_end(I.land_feed(spark, T.stream_table(spark, tables_dir, "archive_files"), tables))
    return I.landed(spark, tables).select("value", "source_file", "process_date", "load_date", "hour_key")


def stage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and flatten archived readings into typed staging rows."""
    return _stage(spark, tables_dir, "readings")


def stage_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and flatten archived descriptions into staging rows."""
    return _stage(spark, tables_dir, "descriptions")


def _stage(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    tables = I.FeedTables(_lake(spark, f"stage_{feed}"), feed)
    I.land_and_stage(spark, T.stream_table(spark, tables_dir, "archive_files"), tables)
    return I.staged(spark, tables).select(*I.STAGED_SCHEMA[feed].fieldNames())


def merge_insert_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only merge of the staged readings into a new table keyed on the staging key."""
    target = _lake(spark, "merge_insert_new_readings")
    merge_insert_new(
        spark, T.readings(spark, tables_dir), f"{target}/readings", READINGS_KEY,
        partition_by="hour_key", order=["process_date"], quarantine_path=f"{target}/set_aside",
    )
    return read_or_empty(spark, f"{target}/readings", STAGED_READINGS).select(
        *STAGED_READINGS.fieldNames()
    )


def upsert_current_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the description copies into a current-sensor table, newest copy winning."""
    target = f"{_lake(spark, 'upsert_current_sensors')}/current_sensors"
    copies = T.descriptions(spark, tables_dir).where(keys_present(DESCRIPTIONS_KEY))
    merge_upsert(spark, copies, target, SENSOR_KEY, order=["load_date", "process_date"])
    return read_newest(spark, target, STAGED_DESCRIPTIONS)


def refresh_hourly_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental hourly-audience refresh over the staged tables."""
    return R.refresh_hourly_audience(
        spark,
        T.stream_table(spark, tables_dir, "sensor_readings"),
        T.stream_table(spark, tables_dir, "sensor_descriptions"),
        lambda: T.readings(spark, tables_dir),
        R.CuratedTables(_lake(spark, "refresh_hourly_audience")),
    )


def refresh_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental traffic-profile refresh over the staged tables."""
    return R.refresh_traffic_profile(
        spark,
        T.stream_table(spark, tables_dir, "sensor_readings"),
        T.stream_table(spark, tables_dir, "sensor_descriptions"),
        lambda: T.readings(spark, tables_dir),
        R.CuratedTables(_lake(spark, "refresh_traffic_profile")),
    )


def collect_feed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive each successful poll as gzipped JSON and log one audit row per poll."""
    root = _lake(spark, "collect_feed_snapshots")
    return collect_snapshots(spark, T.polls(spark, tables_dir), f"{root}/archive", f"{root}/ingestion_log")


def publish_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the curated profile and audience into serving tables; report their sizes."""
    folder = f"{_lake(spark, 'publish_serving_tables')}/serving"
    curated_tables = {
        "traffic_status": traffic_profile(spark, tables_dir),
        "advertising": hourly_audience(spark, tables_dir),
    }
    for name, df in curated_tables.items():
        serving.publish_files(df, folder, name)
    return serving.published_sizes(spark, folder, list(curated_tables))


def run_live_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both live queries as one job over the archive stream; rows per output."""
    return _run_live(spark, tables_dir, "run_live_queries").select("output", "rows")


def drop_bad_output(
    spark: SparkSession, tables_dir: str, targets: dict[str, serving.SinkSchema] | None = None
) -> DataFrame:
    """Store both live outputs without the rows that do not fit their target's columns
    (by default :data:`roadflow.plans.serving.LIVE_TARGETS`); those are stored apart and counted."""
    return _run_live(spark, tables_dir, "drop_bad_output", targets)


def _run_live(spark: SparkSession, tables_dir: str, name: str, targets: dict | None = None) -> DataFrame:
    outputs = live_jobs.LiveOutputs(_lake(spark, name))
    profile = live_jobs.side_input(spark, traffic_profile(spark, tables_dir), outputs)
    return live_jobs.run_live_queries(spark, T.archive(spark, tables_dir), profile, outputs, targets=targets)


def refresh_all(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """End-to-end refresh: land and stage new archive files, refresh both curated tables and
    publish them; row count per table.

    With ``lake`` it continues where the last run in that folder ended; without, it starts
    a new lake from the staged history.
    """
    if lake is None:
        lake = _lake(spark, "refresh_all")
        pipeline.load_staged_history(spark, *_rd(spark, tables_dir), lake)
    return pipeline.refresh_all(spark, T.archive(spark, tables_dir), lake)


def load_staged_history(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Load the staged tables into ``lake`` (a new one by default); rows read, loaded, set
    aside and repeated."""
    return pipeline.load_staged_history(
        spark, *_rd(spark, tables_dir), lake or _lake(spark, "load_staged_history")
    )


def resume_scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scheduled refreshes of one lake, the first at the cutoff; what each took in."""
    lake = _lake(spark, "resume_scheduled_refresh")
    archive = T.archive(spark, tables_dir)
    pipeline.refresh(spark, archive.where(F.col("arrived_at") <= utc_literal(SCAN_CUTOFF)), lake, run=1)
    pipeline.refresh(spark, archive, lake, run=2)
    return pipeline.intake(spark, lake, runs=2)


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the archive into few large files and report its documents per feed and hour."""
    copy = f"{_lake(spark, 'compact_archive')}/archive_files"
    return compact(spark, T.archive(spark, tables_dir), copy)


def sensor_uptime_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and ISO week, reported minutes against the minutes in the week."""
    return health.sensor_uptime_weekly(T.readings(spark, tables_dir))


def live_status_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output minute, how long after the poll minute live status rows were emitted."""
    return health.live_status_latency(T.read_table(spark, tables_dir, "live_status_log"))


def slow_traffic_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion: spells of traffic well below the sensor's usual speed."""
    return health.slow_traffic_episodes(T.readings(spark, tables_dir))


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's busiest local hour per day and its share of the day's traffic."""
    return planning.daily_peak_hour(T.readings(spark, tables_dir))


def forecast_hourly_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People expected at each sensor in every hour of the week after the cutoff."""
    return planning.forecast_hourly_audience(*_rd(spark, tables_dir), SCAN_CUTOFF)


def choose_advertising_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensors with the largest audience that lie at least 10 km apart."""
    return planning.choose_apart(planning.site_candidates(*_rd(spark, tables_dir)))


def track_sensor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each sensor's description with its period of validity."""
    lake = _lake(spark, "track_sensor_history")
    run_to_end(histories.track_sensors(T.stream_table(spark, tables_dir, "sensor_descriptions"), lake))
    return histories.sensor_versions(spark, lake)


def live_health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor's health flags were raised and cleared: drains the archive stream."""
    lake = _lake(spark, "live_health_alerts")
    run_to_end(histories.watch_health(T.stream_table(spark, tables_dir, "archive_files"), lake))
    return histories.health_alerts(spark, lake)


def congestion_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic jams: slow spells at nearby sensors joined into incidents."""
    return incidents.congestion_incidents(slow_traffic_episodes(spark, tables_dir), sensor_positions_numeric(spark, tables_dir))


def watch_feed_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that archived documents carry and whether staging keeps it."""
    return feed_format.feed_format(T.archive(spark, tables_dir))
