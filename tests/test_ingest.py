"""Landing and staging of archived snapshots, and the archive checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.schemas import ARCHIVE, READINGS_KEY, STAGED_READINGS
from roadflow.sources import tables as T
from roadflow.streaming import ingest as I
from roadflow.streaming.runner import run_to_end
from tests import reference
from tests.conftest import tables

UTC = dt.timezone.utc


def expected_landing(rows, feed):
    best = {}
    for r in rows:
        if not r.path.startswith(f"raw/{feed}/"):
            continue
        minute = reference.stamp(r.path)
        if minute is None:
            continue
        arrived = r.arrived_at
        if minute not in best or arrived < best[minute][0]:
            best[minute] = (arrived, r)
    return best


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["readings", "descriptions"])
def test_landing_keeps_earliest_file_per_minute(spark, table_set, feed):
    archive = T.archive(spark, tables(table_set)).collect()
    best = expected_landing(archive, feed)
    landed = getattr(jobs, f"land_{feed}")(spark, tables(table_set)).collect()
    assert sorted(r.load_date for r in landed) == sorted(best)
    for r in landed:
        arrived, source = best[r.load_date]
        candidates = [a for a in archive if a.path.startswith(f"raw/{feed}/")
                      and reference.stamp(a.path) == r.load_date and a.arrived_at == arrived]
        assert (r.source_file, r.value) in {(a.path, a.value) for a in candidates}
        assert r.hour_key == r.load_date.strftime("%Y%m%d%H")
        assert r.process_date is not None


def test_landing_rerun_and_replay_add_nothing(spark, workdir):
    lake = I.FeedTables(workdir, "readings")
    stream = T.stream_table(spark, tables("sf0.01"), "archive_files")
    run_to_end(I.land_feed(spark, stream, lake))
    first = I.landed(spark, lake).count()
    run_to_end(I.land_feed(spark, stream, lake))
    assert I.landed(spark, lake).count() == first
    # Replaying the same files as a fresh batch (a lost checkpoint) inserts nothing either.
    I.land_batch(spark, T.archive(spark, tables("sf0.01")), lake)
    assert I.landed(spark, lake).count() == first


def staged_by_python(landed_rows):
    out = []
    for r in landed_rows:
        doc = reference.load(r.value)
        if doc is None:
            continue
        root = doc.get("miv")
        if not isinstance(root, dict):
            continue
        for s in reference.as_list(root.get("meetpunt")):
            calc = s.get("rekendata") if isinstance(s.get("rekendata"), dict) else {}
            for c in reference.as_list(s.get("meetdata")):
                out.append((
                    r.source_file, r.load_date, r.hour_key,
                    reference.iso(reference.text(root, "tijd_publicatie")),
                    reference.iso(reference.text(root, "tijd_laatste_config_wijziging")),
                    reference.text(s, "@unieke_id"), reference.text(s, "@beschrijvende_id"),
                    reference.text(s, "lve_nr"),
                    reference.iso(reference.text(s, "tijd_waarneming")),
                    reference.iso(reference.text(s, "tijd_laatst_gewijzigd")),
                    reference.text(s, "actueel_publicatie"), reference.text(s, "beschikbaar"),
                    reference.text(s, "defect"), reference.text(s, "geldig"),
                    reference.text(c, "@klasse_id"),
                    reference.whole(reference.text(c, "verkeersintensiteit")),
                    reference.decimal(reference.text(c, "voertuigsnelheid_rekenkundig")),
                    reference.decimal(reference.text(c, "voertuigsnelheid_harmonisch")),
                    reference.decimal(reference.text(calc, "bezettingsgraad")),
                    reference.decimal(reference.text(calc, "beschikbaarheidsgraad")),
                    reference.decimal(reference.text(calc, "onrustigheid")),
                ))
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stage_readings_matches_python_flattening(spark, table_set, workdir):
    lake = I.FeedTables(workdir, "readings")
    I.land_and_stage(spark, T.stream_table(spark, tables(table_set), "archive_files"), lake)
    expected = staged_by_python(I.landed(spark, lake).collect())
    key_at = [1, 5, 6, 14]  # load_date, sensor_id, descriptive_id, vehicle_class
    by_key = {}
    for row in expected:
        key = tuple(row[i] for i in key_at)
        if None not in key:
            by_key.setdefault(key, []).append(row)
    cols = [c for c in STAGED_READINGS.fieldNames() if c != "process_date"]
    got = I.staged(spark, lake).select(*cols).collect()
    assert len(got) == len(by_key)
    for r in got:
        key = (r.load_date, r.sensor_id, r.descriptive_id, r.vehicle_class)
        assert tuple(r) in [tuple(x) for x in by_key[key]], key


def test_stage_handles_lone_objects_and_bad_documents(spark, workdir):
    # Made-up snapshots exercising the document shapes the feed can send.
    lone = {"miv": {"tijd_publicatie": "2024-01-07T00:05:00+01:00", "meetpunt": {
        "@unieke_id": "1", "@beschrijvende_id": "A", "meetdata": {"@klasse_id": "2",
                                                                   "verkeersintensiteit": "n/a"}}}}
    two = {"miv": {"meetpunt": [{"@unieke_id": "2", "@beschrijvende_id": "B", "meetdata": [
        {"@klasse_id": "1", "verkeersintensiteit": "4"}, {"@klasse_id": None}]}]}}
    docs = [json.dumps(lone), json.dumps(two), '{"miv": {"meetpunt": []}}', '{"miv": {"meet',
            "not json"]
    t0 = dt.datetime(2024, 1, 6, 23, 0, tzinfo=UTC)
    landed = spark.createDataFrame(
        [(d, f"raw/readings/x_{i}.json.gz", t0, t0 + dt.timedelta(minutes=i), "2024010623")
         for i, d in enumerate(docs)],
        "value string, source_file string, process_date timestamp, load_date timestamp, hour_key string",
    )
    lake = I.FeedTables(workdir, "readings")
    I.stage_batch(spark, landed, lake)
    rows = sorted(I.staged(spark, lake).select("sensor_id", "vehicle_class", "vehicles_number").collect())
    assert [tuple(r) for r in rows] == [("1", "2", None), ("2", "1", 4)]
    assert spark.read.parquet(f"{lake.set_aside}/documents").count() == 2
    assert spark.read.parquet(f"{lake.set_aside}/rows").count() == 1
    I.stage_batch(spark, landed, lake)
    assert I.staged(spark, lake).count() == 2


def test_replayed_micro_batch_sets_aside_once(spark, workdir):
    t0 = dt.datetime(2024, 1, 6, 23, 0, tzinfo=UTC)
    landed = spark.createDataFrame(
        [('{"miv": {"meet', "raw/readings/a.json.gz", t0, t0, "2024010623"),
         ('{"miv": {"meetpunt": {"meetdata": {"@klasse_id": "1"}}}}', "raw/readings/b.json.gz",
          t0, t0 + dt.timedelta(minutes=1), "2024010623")],
        "value string, source_file string, process_date timestamp, load_date timestamp, hour_key string",
    )
    lake = I.FeedTables(workdir, "readings")
    for _ in range(2):
        I.stage_batch(spark, landed, lake, batch_id=3)
    assert spark.read.parquet(f"{lake.set_aside}/documents").count() == 1
    assert spark.read.parquet(f"{lake.set_aside}/rows").count() == 1
    I.stage_batch(spark, landed, lake, batch_id=4)
    assert spark.read.parquet(f"{lake.set_aside}/documents").count() == 2


def test_scan_new_files_returns_each_new_path_once(spark):
    got = jobs.scan_new_files(spark, tables("odd")).collect()
    assert len(got) == len({r.path for r in got})
    cutoff = dt.datetime(2026, 3, 9)
    archive = T.archive(spark, tables("odd")).collect()
    seen = {r.path for r in archive if r.arrived_at <= cutoff}
    assert {r.path for r in got} == {r.path for r in archive if r.arrived_at > cutoff} - seen


def test_payload_schemas_cover_both_feeds(spark):
    rows = {r.feed: r for r in jobs.infer_payload_schema(spark, tables("sf0.01")).collect()}
    assert set(rows) == {"readings", "descriptions"}
    assert "meetpunt" in rows["readings"].schema and "miv" in rows["readings"].schema
    assert "mivconfig" in rows["descriptions"].schema
    assert rows["readings"].documents > 0


def test_merge_insert_new_keeps_earliest_and_ignores_replays(spark, workdir):
    from roadflow.operators.merges import merge_insert_new

    readings = T.readings(spark, tables("odd"))
    days = [r.d for r in readings.select(F.to_date("process_date").alias("d")).distinct().orderBy("d").collect()]
    target = f"{workdir}/merged"
    for day in days:
        batch = readings.where(F.to_date("process_date") == F.lit(day))
        merge_insert_new(spark, batch, target, READINGS_KEY, partition_by="hour_key", order=["process_date"])
    merge_insert_new(spark, readings.where(F.to_date("process_date") == F.lit(days[0])), target,
                     READINGS_KEY, partition_by="hour_key", order=["process_date"])
    merged = spark.read.schema(STAGED_READINGS).parquet(target)
    one_shot = jobs.merge_insert_new_readings(spark, tables("odd"))
    key_time = ["load_date", "sensor_id", "descriptive_id", "vehicle_class", "process_date"]
    assert sorted(merged.select(*key_time).collect()) == sorted(one_shot.select(*key_time).collect())
    earliest = (readings.dropna(subset=list(READINGS_KEY)).groupBy(*READINGS_KEY)
                .agg(F.min("process_date").alias("process_date")))
    assert sorted(earliest.select(*key_time).collect()) == sorted(merged.select(*key_time).collect())


def staged_descriptions_by_python(landed_rows):
    out = []
    for r in landed_rows:
        doc = reference.load(r.value)
        root = doc.get("mivconfig") if doc else None
        if not isinstance(root, dict):
            continue
        for s in reference.as_list(root.get("meetpunt")):
            out.append((
                r.source_file, r.load_date, r.hour_key,
                reference.iso(reference.text(root, "tijd_laatste_config_wijziging")),
                reference.text(s, "@unieke_id"), reference.text(s, "beschrijvende_id"),
                reference.text(s, "volledige_naam"), reference.text(s, "Ident_8"),
                reference.text(s, "lve_nr"), reference.text(s, "Rijstrook"),
                reference.text(s, "Kmp_Rsys"), reference.text(s, "X_coord_EPSG_31370"),
                reference.text(s, "Y_coord_EPSG_31370"), reference.text(s, "lengtegraad_EPSG_4326"),
                reference.text(s, "breedtegraad_EPSG_4326"),
            ))
    return out


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_stage_descriptions_matches_python_flattening(spark, table_set, workdir):
    from roadflow.schemas import STAGED_DESCRIPTIONS

    lake = I.FeedTables(workdir, "descriptions")
    I.land_and_stage(spark, T.stream_table(spark, tables(table_set), "archive_files"), lake)
    by_key = {}
    for row in staged_descriptions_by_python(I.landed(spark, lake).collect()):
        key = (row[1], row[4], row[5])
        if None not in key:
            by_key.setdefault(key, []).append(row)
    cols = [c for c in STAGED_DESCRIPTIONS.fieldNames() if c != "process_date"]
    got = I.staged(spark, lake).select(*cols).collect()
    assert len(got) == len(by_key) > 0
    for r in got:
        assert tuple(r) in [tuple(x) for x in by_key[(r.load_date, r.sensor_id, r.descriptive_id)]]


def test_upsert_copies_in_batches_equals_one_shot(spark, workdir):
    from roadflow.operators.versions import merge_upsert, read_newest
    from roadflow.schemas import SENSOR_KEY, STAGED_DESCRIPTIONS

    descriptions = T.descriptions(spark, tables("odd")).dropna(
        subset=["load_date", "sensor_id", "descriptive_id"])
    bounds = [dt.datetime(2026, 3, d) for d in (2, 6, 9, 12, 20)]
    target = f"{workdir}/current"
    for lo, hi in zip(bounds, bounds[1:]):
        batch = descriptions.where((F.col("load_date") >= F.lit(lo)) & (F.col("load_date") < F.lit(hi)))
        merge_upsert(spark, batch, target, SENSOR_KEY, order=["load_date", "process_date"])
    got = read_newest(spark, target, STAGED_DESCRIPTIONS)
    one_shot = jobs.upsert_current_sensors(spark, tables("odd"))
    assert got.count() == one_shot.count() == got.select(*SENSOR_KEY).distinct().count()
    key_time = ["sensor_id", "descriptive_id", "load_date", "process_date"]
    assert sorted(got.select(*key_time).collect()) == sorted(one_shot.select(*key_time).collect())
    newest = descriptions.groupBy(*SENSOR_KEY).agg(F.max("load_date").alias("load_date"))
    assert sorted(newest.collect()) == sorted(got.select(*SENSOR_KEY, "load_date").collect())


def test_discovery_remembers_seen_paths_across_runs(spark, workdir):
    archive = T.archive(spark, tables("odd"))
    seen = f"{workdir}/seen"
    files = I.discover_new_files(spark, archive, seen)
    first = files.collect()
    assert len(first) == archive.select("path").distinct().count()
    assert I.discover_new_files(spark, archive, seen).count() == len(first)  # not used yet
    I.record_seen(spark, files, seen, run=1)
    assert I.discover_new_files(spark, archive, seen).count() == 0
    t = dt.datetime(2030, 1, 1, tzinfo=UTC)
    # A made-up re-delivery of a known path and one new file.
    later = spark.createDataFrame(
        [(first[0].path, t, "{}"), ("raw/readings/x/readings_203001010000.json.gz", t, "{}")], ARCHIVE
    )
    assert [r.path for r in I.discover_new_files(spark, later, seen).collect()] == [
        "raw/readings/x/readings_203001010000.json.gz"]
