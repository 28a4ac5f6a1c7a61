"""Plan shapes that matter at scale: pushed filters, pruned columns, no Python in the
hot path, no pair explosion in joins."""

import pytest

from roadflow import jobs
from tests.conftest import tables

# Jobs that read polled XML are left out: their documents go through a Python parser.
BATCH_JOBS = [
    "traffic_profile", "traffic_profile_lookback", "hourly_audience", "daily_audience",
    "audience_by_road", "hourly_class_counts", "busiest_sensors_daily", "profile_hourly_sums",
    "processing_unit_daily", "minute_deviation_batch", "current_sensor_status",
    "sensor_health_summary", "failure_episodes", "undescribed_sensors", "silent_sensors",
    "late_readings_by_hour", "repeated_readings", "active_sensors_per_hour_approx",
    "vehicle_count_quantiles_approx", "latest_sensor_description", "sensor_positions_numeric",
    "sensor_position_changes", "descriptive_id_changes", "description_copy_changes",
    "reading_description_interval_join", "quarantined_files", "scan_new_files",
    "adjust_late_arrivals", "adjust_out_of_order", "ingestion_lag_by_hour",
    "infer_payload_schema",
    "live_sensor_status", "live_traffic_deviation", "live_deviation_by_slot",
    "minute_vehicle_totals_stream", "profile_coverage", "description_match_rate_by_hour",
    "audience_by_lane",
]


def plan_text(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pair_explosion(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


def test_lookback_bound_reaches_the_scan(spark):
    df = jobs.traffic_profile_lookback(spark, tables("sf0.01"))
    plan = plan_text(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(load_date,2026-03-05 00:00:00" in line for line in pushed)


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.hourly_audience(spark, tables("sf0.01")))
    readings_scan = [line for line in plan.splitlines() if "sensor_readings" in line]
    assert readings_scan
    for line in readings_scan:
        assert "occupancy" not in line and "arithmetic_average_speed" not in line


def test_interval_join_is_an_equi_join_on_time_buckets(spark):
    plan = plan_text(jobs.reading_description_interval_join(spark, tables("sf0.01")))
    assert "_bucket" in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_merge_reads_only_touched_partitions(spark, workdir):
    from pyspark.sql import functions as F

    from roadflow.operators import merges
    from roadflow.schemas import READINGS_KEY, STAGED_READINGS
    from roadflow.sources import tables as T

    readings = T.readings(spark, tables("sf0.01"))
    target = f"{workdir}/staged"
    merges.merge_insert_new(spark, readings, target, READINGS_KEY, partition_by="hour_key")
    batch = readings.where(F.col("hour_key") == "2026030812")
    existing = merges._existing(spark, target, STAGED_READINGS, "hour_key", batch)
    plan = plan_text(existing)
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert filters and "2026030812" in filters[0]
