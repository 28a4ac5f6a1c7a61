"""Replay of archived files: complete whatever the order of files and the size of slices."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.functions.time import utc_literal
from roadflow.plans.serving import LIVE_TARGETS, SinkColumn, SinkSchema
from roadflow.schemas import ARCHIVE
from roadflow.sources import tables as T
from roadflow.streaming import jobs as live_jobs, live
from roadflow.streaming.replay import drain_in_time_order, late_files
from tests.compare import assert_same_rows
from tests.conftest import tables

START = dt.datetime(2026, 3, 2, 10, 0)


def snapshot(feed, minute, sensors=("7", "8", "x9")):
    """An archived file of made-up sensors."""
    stamp = START + dt.timedelta(minutes=minute)
    sent = stamp.strftime("%Y-%m-%dT%H:%M:00+00:00")
    reading = lambda s: {"@unieke_id": s, "@beschrijvende_id": f"H{s}", "tijd_laatst_gewijzigd": sent, "actueel_publicatie": "1", "beschikbaar": "1",
                         "defect": "0", "geldig": "0", "meetdata": [{"@klasse_id": "1", "verkeersintensiteit": str(minute)}]}
    place = lambda s: {"@unieke_id": s, "beschrijvende_id": f"H{s}", "Rijstrook": "R10", "lengtegraad_EPSG_4326": "4,1", "breedtegraad_EPSG_4326": "51,2"}
    root, make = {"readings": ("miv", reading), "descriptions": ("mivconfig", place)}[feed]
    value = json.dumps({root: {"tijd_publicatie": sent, "meetpunt": [make(s) for s in sensors]}})
    return f"raw/{feed}/{stamp:%Y/%m/%d/%H}/{feed}_{stamp:%Y%m%d%H%M}.json.gz", stamp, value


def history(minutes):
    return [snapshot(feed, m + later) for m in minutes for feed, later in (("readings", 0), ("descriptions", 1))]


@pytest.mark.parametrize("most_bytes", [1, 1 << 40])
def test_any_slice_size_keeps_all_history(spark, workdir, most_bytes):
    archive = spark.createDataFrame(history([90, 0, 45]) + [("raw/readings/readings_latest.json.gz", START, "{}")], ARCHIVE)
    outputs = live_jobs.LiveOutputs(workdir)

    def drain(stream):
        return live_jobs.drain_sensor_status(spark, stream, stream, outputs), live_jobs.drain_minute_totals(spark, stream, outputs)

    status, totals = drain_in_time_order(archive, outputs.released, drain, most_bytes)
    expected = live.live_sensor_status(archive, archive).collect()
    assert len(expected) == 9
    assert_same_rows(status.collect(), expected, "status")
    assert_same_rows(totals.collect(), live.minute_vehicle_totals(archive).collect(), "totals")

    # A later run takes in what is new and repeats nothing; older files are listed for a repair.
    more = archive.unionByName(spark.createDataFrame(history([120]) + [snapshot("readings", 20)], ARCHIVE))
    status, _ = drain_in_time_order(more, outputs.released, drain, most_bytes)
    assert status.count() == 12
    assert [r.path for r in late_files(more, outputs.released).collect()] == [snapshot("readings", 20)[0]]


def test_an_archive_without_files(spark, workdir):
    outputs = live_jobs.LiveOutputs(workdir)
    drain = lambda stream: live_jobs.drain_minute_totals(spark, stream, outputs)
    assert drain_in_time_order(spark.createDataFrame([], ARCHIVE), outputs.released, drain).collect() == []


def test_repaired_outputs_equal_an_uninterrupted_run(spark, workdir):
    folder = tables("sf0.1")
    archive = T.archive(spark, folder)
    profile = jobs.traffic_profile(spark, folder).checkpoint()
    missed = (F.col("arrived_at") >= utc_literal("2026-03-05")) & (F.col("arrived_at") < utc_literal("2026-03-12"))
    outputs = live_jobs.LiveOutputs(workdir)
    counts = live_jobs.backfill_outage(spark, archive, missed, profile, outputs).collect()
    assert {r.output for r in counts} == set(live_jobs.LIVE_OUTPUTS)
    assert sum(r.rows_after for r in counts) > sum(r.rows_before for r in counts)
    again = live_jobs.backfill_outage(spark, archive, missed, profile, outputs).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    expected = {
        "live_sensor_status": live.live_sensor_status(archive, archive),
        "live_traffic_deviation": live.live_traffic_deviation(archive, archive, profile),
        "minute_vehicle_totals_stream": live.minute_vehicle_totals(archive),
    }
    for name, rows in expected.items():
        assert_same_rows(spark.read.parquet(outputs.output(name)).select(*rows.columns).collect(), rows.collect(), name)


def test_rows_that_do_not_fit_the_target_are_rejected(spark, workdir):
    archive = spark.createDataFrame(history([0, 5]), ARCHIVE)
    profile = spark.createDataFrame([("7", "H7", 1, 10, 2.0), ("x9", "Hx9", 1, 10, 2.0)], "sensor_id string, descriptive_id string, week_day int, hour int, avg_vehicles double")
    count = lambda outputs, targets: {r.output: (r.kept, r.dropped) for r in live_jobs.run_live_queries(spark, archive, profile, outputs, targets=targets).collect()}
    assert count(live_jobs.LiveOutputs(f"{workdir}/a"), None) == {"sensor_status": (4, 2), "traffic_status": (2, 2)}
    short = SinkSchema((SinkColumn("lane_ref", LIVE_TARGETS["sensor_status"].columns[2].data_type, max_length=2),))
    assert count(live_jobs.LiveOutputs(f"{workdir}/b"), {**LIVE_TARGETS, "sensor_status": short})["sensor_status"] == (0, 6)
