"""Incremental refreshes equal the one-shot results whatever the split into runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadflow.plans import curated
from roadflow.schemas import STAGED_DESCRIPTIONS, STAGED_READINGS
from roadflow.sources import tables as T
from roadflow.streaming import refresh as R
from tests.compare import assert_same_rows
from tests.conftest import tables


def staged_tables(spark, workdir):
    """Append-only staged tables under ``workdir`` that a test feeds in pieces."""
    readings = f"{workdir}/staged/sensor_readings"
    descriptions = f"{workdir}/staged/sensor_descriptions"

    def add(df, path):
        df.coalesce(1).write.mode("append").parquet(path)

    def streams():
        return (
            spark.readStream.schema(STAGED_READINGS).parquet(readings),
            spark.readStream.schema(STAGED_DESCRIPTIONS).parquet(descriptions),
            spark.read.schema(STAGED_READINGS).parquet(readings),
        )

    return readings, descriptions, add, streams


@pytest.mark.parametrize("job", ["audience", "profile"])
def test_split_runs_late_descriptions_and_replays(spark, workdir, job):
    source = tables("odd")
    readings = T.readings(spark, source)
    descriptions = T.descriptions(spark, source)
    r_path, d_path, add, streams = staged_tables(spark, workdir)
    curated_tables = R.CuratedTables(f"{workdir}/lake")
    run = R.refresh_hourly_audience if job == "audience" else R.refresh_traffic_profile
    expected_of = curated.hourly_audience if job == "audience" else curated.traffic_profile

    cut = dt.datetime(2026, 3, 8, 12, 30)
    # Run 1: readings of the first week, descriptions of the first days only.
    add(readings.where(F.col("process_date") < F.lit(cut)), r_path)
    add(descriptions.where(F.col("load_date") < F.lit(dt.datetime(2026, 3, 4))), d_path)
    run(spark, *streams(), curated_tables)
    # Run 2: the rest of the readings, and the same rows again (a replayed delivery).
    add(readings.where(~(F.col("process_date") < F.lit(cut))), r_path)
    add(readings.where(F.col("hour_key") == "2026030812"), r_path)
    run(spark, *streams(), curated_tables)
    # Run 3: descriptions arrive late, including null load dates.
    add(descriptions.where(~(F.col("load_date") < F.lit(dt.datetime(2026, 3, 4)))
                           | F.col("load_date").isNull()), d_path)
    result = run(spark, *streams(), curated_tables)
    # Run 4: nothing pending changes nothing.
    again = run(spark, *streams(), curated_tables)

    all_readings = spark.read.schema(STAGED_READINGS).parquet(r_path)
    all_descriptions = spark.read.schema(STAGED_DESCRIPTIONS).parquet(d_path)
    expected = expected_of(all_readings, all_descriptions)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.collect(), job)
    assert_same_rows(again.collect(), expected.collect(), job)


def test_audience_untouched_partitions_stay(spark, workdir):
    source = tables("sf0.01")
    readings = T.readings(spark, source)
    r_path, d_path, add, streams = staged_tables(spark, workdir)
    curated_tables = R.CuratedTables(f"{workdir}/lake")
    add(T.descriptions(spark, source), d_path)
    add(readings.where(F.col("hour_key") < "2026030900"), r_path)
    R.refresh_hourly_audience(spark, *streams(), curated_tables)
    import os
    folder = curated_tables.path("hourly_audience")
    before = {p: os.path.getmtime(os.path.join(folder, p)) for p in os.listdir(folder)
              if p.startswith("hour_key=")}
    add(readings.where(F.col("hour_key") >= "2026030900"), r_path)
    R.refresh_hourly_audience(spark, *streams(), curated_tables)
    after = {p: os.path.getmtime(os.path.join(folder, p)) for p in os.listdir(folder)
             if p.startswith("hour_key=")}
    early = [p for p in before if p < "hour_key=2026030900"]
    assert early and all(before[p] == after[p] for p in early)


def test_refresh_all_publishes_batch_results(spark, workdir):
    from roadflow.streaming.pipeline import load_staged_history, refresh_all

    source, lake = tables("sf0.001"), f"{workdir}/lake"
    load_staged_history(spark, T.readings(spark, source), T.descriptions(spark, source), lake)
    sizes = {r.table: r.rows for r in refresh_all(spark, T.archive(spark, source), lake, run=1).collect()}
    staged_r = spark.read.schema(STAGED_READINGS).parquet(f"{workdir}/lake/staging/readings")
    staged_d = spark.read.schema(STAGED_DESCRIPTIONS).parquet(f"{workdir}/lake/staging/descriptions")
    assert sizes["staging_readings"] == staged_r.count() >= T.readings(spark, tables("sf0.001")).dropna(
        subset=["load_date", "sensor_id", "descriptive_id", "vehicle_class"]).dropDuplicates(
        ["load_date", "sensor_id", "descriptive_id", "vehicle_class"]).count()
    for name, expected in (
        ("traffic_status", curated.traffic_profile(staged_r, staged_d)),
        ("advertising", curated.hourly_audience(staged_r, staged_d)),
    ):
        got = spark.read.parquet(f"{workdir}/lake/serving/{name}").select(*expected.columns)
        assert sizes[name] == got.count()
        assert_same_rows(got.collect(), expected.collect(), name)


@pytest.mark.parametrize("job", ["audience", "profile"])
def test_stopped_run_and_rows_staged_meanwhile(spark, workdir, monkeypatch, job):
    source = tables("sf0.001")
    readings, descriptions = T.readings(spark, source), T.descriptions(spark, source)
    r_path, d_path, add, streams = staged_tables(spark, workdir)
    refresh = {"audience": R.refresh_hourly_audience, "profile": R.refresh_traffic_profile}[job]
    curated_tables = R.CuratedTables(f"{workdir}/lake")
    early = F.col("process_date") < readings.agg(F.expr("percentile_approx(process_date, 0.5)")).first()[0]
    add(readings.where(early), r_path)
    add(descriptions.where("hour_key < '2026030500'"), d_path)
    refresh(spark, *streams(), curated_tables)

    # The run stops after it rewrote its result and before it stored the new positions.
    add(descriptions.where("hour_key >= '2026030500' or hour_key is null"), d_path)
    store = R.store_positions
    monkeypatch.setattr(R, "store_positions", lambda *_: 1 / 0)
    with pytest.raises(Exception):
        refresh(spark, *streams(), curated_tables)
    monkeypatch.setattr(R, "store_positions", store)

    # More readings are staged once the run has begun.
    readings_stream, descriptions_stream, _ = streams()
    staged = iter([add])

    def staged_readings():
        for write in staged:
            write(readings.where(~early), r_path)
        return spark.read.schema(STAGED_READINGS).parquet(r_path)

    add(readings.where(early).limit(50), r_path)
    refresh(spark, readings_stream, descriptions_stream, staged_readings, curated_tables)
    result = refresh(spark, *streams(), curated_tables)
    make = {"audience": curated.hourly_audience, "profile": curated.traffic_profile}[job]
    expected = make(spark.read.schema(STAGED_READINGS).parquet(r_path), spark.read.schema(STAGED_DESCRIPTIONS).parquet(d_path))
    assert_same_rows(result.collect(), expected.collect(), job)


def test_a_repeated_batch_counts_its_differences_once(spark, workdir, monkeypatch):
    source = tables("sf0.001")
    readings, descriptions = T.readings(spark, source), T.descriptions(spark, source)
    r_path, d_path, add, streams = staged_tables(spark, workdir)
    lake = R.CuratedTables(f"{workdir}/lake")
    add(descriptions, d_path)
    add(readings.where("hour_key < '2026030812'"), r_path)
    R.refresh_traffic_profile(spark, *streams(), lake)
    # Two runs stop after the totals, and before them; rows of an earlier hour come again.
    add(readings.where("hour_key >= '2026030812' or hour_key is null or hour_key = '2026030510'"), r_path)
    for step in ("_rebuild_profile", "write_version"):
        with monkeypatch.context() as broken:
            broken.setattr(R, step, lambda *_: 1 / 0)
            with pytest.raises(Exception):
                R.refresh_traffic_profile(spark, *streams(), lake)
    result = R.refresh_traffic_profile(spark, *streams(), lake)
    expected = curated.traffic_profile(streams()[2], descriptions)
    assert_same_rows(result.collect(), expected.collect(), "repeated batch")
