"""Live queries: batch results against plain Python, and streams against batch."""

import datetime as dt
import json

import pytest

from roadflow import jobs
from roadflow.schemas import ARCHIVE
from roadflow.sources import tables as T
from roadflow.streaming import live
from roadflow.streaming.runner import run_to_end, start
from tests import reference
from tests.compare import assert_same_rows
from tests.conftest import tables


def python_documents(archive_rows, feed):
    seen = set()
    for r in archive_rows:
        if not r.path.startswith(f"raw/{feed}/") or (r.path, r.value) in seen:
            continue
        minute = reference.stamp(r.path)
        doc = reference.load(r.value)
        if minute is None or doc is None:
            continue
        seen.add((r.path, r.value))
        yield minute, doc.get(reference.ROOTS[feed])


def python_sensor_status(archive_rows):
    descriptions = []
    for minute, root in python_documents(archive_rows, "descriptions"):
        for s in reference.as_list(root.get("meetpunt") if isinstance(root, dict) else None):
            descriptions.append((minute, s))
    out = []
    for minute, root in python_documents(archive_rows, "readings"):
        if not isinstance(root, dict):
            continue
        for s in reference.as_list(root.get("meetpunt")):
            for d_minute, d in descriptions:
                same = (reference.text(s, "@unieke_id") == reference.text(d, "@unieke_id")
                        and reference.text(s, "@beschrijvende_id") == reference.text(d, "beschrijvende_id"))
                if not same or not (0 <= (d_minute - minute).total_seconds() <= 120):
                    continue
                row = (
                    reference.text(d, "Rijstrook"), reference.text(d, "lengtegraad_EPSG_4326"),
                    reference.text(d, "breedtegraad_EPSG_4326"), reference.text(s, "@beschrijvende_id"),
                    reference.text(s, "@unieke_id"), reference.iso(reference.text(s, "tijd_laatst_gewijzigd")),
                    reference.text(s, "actueel_publicatie"), reference.text(s, "beschikbaar"),
                    reference.text(s, "defect"), reference.text(s, "geldig"),
                    reference.iso(reference.text(root, "tijd_publicatie")),
                )
                if None not in row:
                    out.append(row)
    return out


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_sensor_status_matches_python(spark, table_set):
    archive = T.archive(spark, tables(table_set)).collect()
    got = jobs.live_sensor_status(spark, tables(table_set)).collect()
    assert_same_rows(got, python_sensor_status(archive), table_set)


def test_minute_totals_match_python(spark):
    archive = T.archive(spark, tables("sf0.1")).collect()
    expected = {}
    for minute, root in python_documents(archive, "readings"):
        if not isinstance(root, dict):
            continue
        for s in reference.as_list(root.get("meetpunt")):
            for c in reference.as_list(s.get("meetdata") if isinstance(s, dict) else None):
                key = (minute, reference.text(s, "@unieke_id"), reference.text(s, "@beschrijvende_id"),
                       reference.text(c, "@klasse_id"))
                total = expected.setdefault(key, [None, 0])
                n = reference.whole(reference.text(c, "verkeersintensiteit"))
                if n is not None:
                    total[0] = (total[0] or 0) + n
                total[1] += 1
    got = {(r.window_start, r.sensor_id, r.descriptive_id, r.vehicle_class): [r.vehicles, r.elements]
           for r in jobs.minute_vehicle_totals_stream(spark, tables("sf0.1")).collect()}
    assert got == expected
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=1)
               for r in jobs.minute_vehicle_totals_stream(spark, tables("sf0.01")).collect())


def archive_folder_with_end_markers(spark, workdir, table_set):
    """The archive table plus one far-future file per feed, so a finished stream's
    watermark passes every real window.  The marker files are made up for the test
    and match no sensor."""
    folder = f"{workdir}/archive"
    T.archive(spark, tables(table_set)).write.parquet(folder)
    end = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    markers = [
        ("raw/readings/2030/01/01/00/readings_203001010000.json.gz", end,
         json.dumps({"miv": {"tijd_publicatie": "2030-01-01T00:00:00+00:00", "meetpunt": {
             "@unieke_id": "end", "@beschrijvende_id": "end", "meetdata": {"@klasse_id": "1"}}}})),
        ("raw/descriptions/2030/01/01/00/descriptions_203001010000.json.gz", end,
         json.dumps({"mivconfig": {"meetpunt": {"@unieke_id": "end", "beschrijvende_id": "other"}}})),
    ]
    spark.createDataFrame(markers, ARCHIVE).write.mode("append").parquet(folder)
    return folder


def drain(spark, df, workdir, name):
    run_to_end(start(df, name, f"{workdir}/ck_{name}", path=f"{workdir}/out_{name}"))
    return spark.read.parquet(f"{workdir}/out_{name}").select(*df.columns)


def test_streams_equal_batch(spark, workdir):
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    folder = archive_folder_with_end_markers(spark, workdir, "sf0.1")
    batch_archive = spark.read.schema(ARCHIVE).parquet(folder)
    profile = jobs.traffic_profile(spark, tables("sf0.1"))

    def stream():
        return spark.readStream.schema(ARCHIVE).parquet(folder)

    cases = {
        "status": (live.live_sensor_status(stream(), stream()),
                   live.live_sensor_status(batch_archive, batch_archive)),
        "deviation": (live.live_traffic_deviation(stream(), stream(), profile),
                      live.live_traffic_deviation(batch_archive, batch_archive, profile)),
        "by_slot": (live.live_deviation_by_slot(stream(), stream(), profile),
                    live.live_deviation_by_slot(batch_archive, batch_archive, profile)),
        "totals": (live.minute_vehicle_totals(stream()),
                   live.minute_vehicle_totals(batch_archive).where("sensor_id <> 'end'")),
    }
    for name, (streamed, batch) in cases.items():
        got = drain(spark, streamed, workdir, name)
        if name == "totals":
            got = got.where("sensor_id <> 'end'")
        expected = batch.collect()
        assert expected or name != "totals"
        assert_same_rows(got.collect(), expected, name)


def test_deviation_values_by_hand(spark):
    # Made-up files: one reading with counts 4 and 6, descriptions 0 and 2 minutes later,
    # and a profile of 2.0 and 5.0 for the sensor.
    t = dt.datetime(2024, 1, 6, 23, 5, tzinfo=dt.timezone.utc)
    reading = {"miv": {"tijd_publicatie": "2024-01-07T00:05:00+01:00", "meetpunt": [{
        "@unieke_id": "1", "@beschrijvende_id": "A", "meetdata": [
            {"@klasse_id": "1", "verkeersintensiteit": "4"},
            {"@klasse_id": "2", "verkeersintensiteit": "6"}]}]}}
    desc = {"mivconfig": {"meetpunt": {"@unieke_id": "1", "beschrijvende_id": "A",
                                       "Rijstrook": "R10", "lengtegraad_EPSG_4326": "4,1",
                                       "breedtegraad_EPSG_4326": "51,2"}}}
    rows = [("raw/readings/x/readings_202401062305.json.gz", t, json.dumps(reading))]
    for m in (0, 2, 3):
        stamp = (t + dt.timedelta(minutes=m)).strftime("%Y%m%d%H%M")
        rows.append((f"raw/descriptions/x/descriptions_{stamp}.json.gz", t, json.dumps(desc)))
    archive = spark.createDataFrame(rows, ARCHIVE)
    profile = spark.createDataFrame(
        [("1", "A", 7, 23, 2.0), ("1", "A", 1, 5, 5.0)],
        "sensor_id string, descriptive_id string, week_day int, hour int, avg_vehicles double",
    )
    out = live.live_traffic_deviation(archive, archive, profile).collect()
    assert [(r.hour, r.total_vehicles, r.avg_weekly, r.traffic_status) for r in out] == [
        (23, 5.0, 3.5, 1.5)]
    slot = live.live_deviation_by_slot(archive, archive, profile).collect()
    assert [(r.total_vehicles, r.avg_weekly, r.traffic_status) for r in slot] == [(5.0, 2.0, 3.0)]
    status = live.live_sensor_status(archive, archive).collect()
    assert status == []  # the reading sensor lacks the health flags, so no complete row


def test_streams_over_many_micro_batches_equal_batch(spark, workdir):
    """Archived files arrive in arrival order, forty per micro-batch, some of them hours
    after their stamp; state must carry matches and windows across batches."""
    folder = f"{workdir}/archive_in_order"
    rows = sorted(T.archive(spark, tables("sf0.1")).collect(), key=lambda r: (r.arrived_at, r.path))
    chunk = 40
    for start_at in range(0, len(rows), chunk):
        part = spark.createDataFrame(rows[start_at:start_at + chunk], ARCHIVE)
        part.coalesce(1).write.mode("append").parquet(folder)
    marker_folder = archive_folder_with_end_markers(spark, f"{workdir}/m", "sf0.001")
    spark.read.parquet(marker_folder).where("path like '%2030%'").coalesce(1).write.mode(
        "append").parquet(folder)

    profile = jobs.traffic_profile(spark, tables("sf0.1"))
    batch = spark.read.schema(ARCHIVE).parquet(folder)

    def stream():
        return spark.readStream.schema(ARCHIVE).option("maxFilesPerTrigger", "1").parquet(folder)

    lateness = "4 hours"
    cases = {
        "status_many": (live.live_sensor_status(stream(), stream(), lateness),
                        live.live_sensor_status(batch, batch)),
        "deviation_many": (live.live_traffic_deviation(stream(), stream(), profile, lateness),
                           live.live_traffic_deviation(batch, batch, profile)),
        "totals_many": (live.minute_vehicle_totals(stream(), lateness),
                        live.minute_vehicle_totals(batch).where("sensor_id <> 'end'")),
    }
    for name, (streamed, expected) in cases.items():
        got = drain(spark, streamed, workdir, name).where("sensor_id <> 'end'")
        assert_same_rows(got.collect(), expected.collect(), name)


def test_restart_resumes_without_loss_or_repeats(spark, workdir):
    folder = f"{workdir}/archive_restart"
    rows = sorted(T.archive(spark, tables("sf0.1")).collect(), key=lambda r: (r.arrived_at, r.path))
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], ARCHIVE).coalesce(1).write.mode("append").parquet(folder)

    def stream():
        return spark.readStream.schema(ARCHIVE).parquet(folder)

    def run():
        query = start(live.live_sensor_status(stream(), stream(), "4 hours"), "restart_status",
                      f"{workdir}/ck_restart", path=f"{workdir}/out_restart")
        run_to_end(query)

    run()
    first = spark.read.parquet(f"{workdir}/out_restart").count()
    spark.createDataFrame(rows[half:], ARCHIVE).coalesce(1).write.mode("append").parquet(folder)
    run()
    run()  # nothing new: adds nothing
    got = spark.read.parquet(f"{workdir}/out_restart").select(*live.STATUS_COLUMNS)
    batch = spark.read.schema(ARCHIVE).parquet(folder)
    expected = live.live_sensor_status(batch, batch).collect()
    assert first <= len(expected)
    assert_same_rows(got.collect(), expected, "restart")


def test_update_mode_totals_need_no_end_marker(spark, workdir):
    from roadflow.streaming import jobs as live_jobs

    folder = f"{workdir}/archive_updates"
    rows = sorted(T.archive(spark, tables("sf0.1")).collect(), key=lambda r: (r.arrived_at, r.path))
    for start_at in range(0, len(rows), 50):
        spark.createDataFrame(rows[start_at:start_at + 50], ARCHIVE).coalesce(1).write.mode(
            "append").parquet(folder)
    stream = spark.readStream.schema(ARCHIVE).option("maxFilesPerTrigger", "1").parquet(folder)
    got = live_jobs.drain_minute_totals(
        spark, stream, live_jobs.LiveOutputs(f"{workdir}/out"), lateness="4 hours"
    )
    batch = spark.read.schema(ARCHIVE).parquet(folder)
    assert_same_rows(got.collect(), live.minute_vehicle_totals(batch).collect(), "updates")


@pytest.mark.parametrize("by_slot", [False, True])
def test_drained_deviation_equals_batch_over_many_batches(spark, workdir, by_slot):
    from roadflow.streaming import jobs as live_jobs

    folder = f"{workdir}/archive_deviation"
    rows = sorted(T.archive(spark, tables("sf0.1")).collect(), key=lambda r: (r.arrived_at, r.path))
    for start_at in range(0, len(rows), 50):
        spark.createDataFrame(rows[start_at:start_at + 50], ARCHIVE).coalesce(1).write.mode(
            "append").parquet(folder)
    profile = jobs.traffic_profile(spark, tables("sf0.1"))

    def stream():
        return spark.readStream.schema(ARCHIVE).option("maxFilesPerTrigger", "1").parquet(folder)

    got = live_jobs.drain_deviation(spark, stream(), stream(), profile,
                                    live_jobs.LiveOutputs(f"{workdir}/out"), "dev", by_slot,
                                    lateness="4 hours")
    batch = spark.read.schema(ARCHIVE).parquet(folder)
    make = live.live_deviation_by_slot if by_slot else live.live_traffic_deviation
    expected = make(batch, batch, profile).collect()
    assert expected
    assert_same_rows(got.collect(), expected, "drained deviation")
