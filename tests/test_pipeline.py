"""Scheduled refreshes of one lake, the history load, live outputs and the compacted archive."""

import datetime as dt

from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.plans import serving
from roadflow.plans.compaction import compact
from roadflow.schemas import ARCHIVE
from roadflow.sources import tables as T
from roadflow.streaming import ingest as I, pipeline
from tests import reference
from tests.compare import assert_same_rows
from tests.conftest import tables


def test_runs_continue_and_end_like_one_run(spark, workdir):
    archive = T.archive(spark, tables("sf0.01"))
    cutoff = archive.agg(F.expr("percentile_approx(arrived_at, 0.5)")).first()[0]
    split, whole = f"{workdir}/split", f"{workdir}/whole"
    pipeline.refresh(spark, archive.where(F.col("arrived_at") <= cutoff), split, run=1)
    pipeline.refresh(spark, archive, split, run=2)
    results = pipeline.refresh(spark, archive, split, run=3)
    expected = pipeline.refresh(spark, archive, whole, run=1)
    for got, want in zip(results, expected):
        assert_same_rows(got.collect(), want.collect(), "curated")
    for feed in ("readings", "descriptions"):
        a, b = I.FeedTables(split, feed), I.FeedTables(whole, feed)
        for read in (I.landed, I.staged):
            assert_same_rows(read(spark, a).drop("process_date").collect(),
                             read(spark, b).drop("process_date").collect(), feed)

    first = {}
    for r in archive.collect():
        first[r.path] = min(first.get(r.path, r.arrived_at), r.arrived_at)
    counts = {(run, feed): [0, 0, set()] for run in (1, 2, 3) for feed in ("readings", "descriptions")}
    for path, arrived in first.items():
        entry = counts[1 if arrived <= cutoff else 2, path.split("/")[1]]
        entry[0] += 1
        stamp = reference.stamp(path)
        entry[1] += stamp is None
        entry[2] |= {stamp} - {None}
    got = {(r.run, r.feed): [r.new_files, r.unstamped_files, r.landed_minutes]
           for r in pipeline.intake(spark, split, runs=3).collect()}
    assert got == {k: [new, bare, len(minutes)] for k, (new, bare, minutes) in counts.items()}


def test_history_load_counts_and_repeats_nothing(spark, workdir):
    folder = tables("odd")
    rows = T.readings(spark, folder), T.descriptions(spark, folder)
    counts = pipeline.load_staged_history(spark, *rows, workdir).collect()
    again = pipeline.load_staged_history(spark, *rows, workdir).collect()
    for feed, table, first, second in zip(("readings", "descriptions"), rows, counts, again):
        key = list(I.STAGED_KEY[feed])
        complete = table.dropna(subset=key)
        assert first.read_rows == table.count() == first.loaded_rows + first.set_aside_rows + first.repeated_rows
        assert first.loaded_rows == complete.select(key).distinct().count()
        assert first.set_aside_rows == table.count() - complete.count() > 0
        assert second.loaded_rows == 0
        lake = I.FeedTables(workdir, feed)
        assert spark.read.parquet(f"{lake.set_aside}/rows").count() == first.set_aside_rows


def test_misfits_are_stored_apart(spark, workdir):
    sink = serving.SinkSchema((serving.SinkColumn("n", serving.T.IntegerType(), nullable=False),))
    serving.store_fitting(spark.createDataFrame([("1",), ("x",), (None,)], "n string"), sink, workdir)
    assert [r.n for r in spark.read.parquet(f"{workdir}/rows").collect()] == [1]
    assert {r.n for r in spark.read.parquet(f"{workdir}/rejected").collect()} == {"x", None}
    assert serving.fit_counts(spark, workdir, "o").first()[:] == ("o", 3, 1, 2)


def test_live_run_stores_what_the_live_queries_return(spark):
    folder = tables("sf0.1")
    rows = {r.output: r.rows for r in jobs.run_live_queries(spark, folder).collect()}
    assert rows == {"sensor_status": jobs.live_sensor_status(spark, folder).count(),
                    "traffic_status": jobs.live_traffic_deviation(spark, folder).count()}


def test_compaction_keeps_every_document_once(spark, workdir):
    t = dt.datetime(2026, 3, 2, 10, 5, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(hours=1)
    path = "raw/readings/2026/03/02/10/readings_202603021005.json.gz"
    # Made-up archive rows: a repeat, a second document under one path, no stamp, no feed, nulls.
    rows = [(path, later, "é"), (path, t, "é"), (path, t, "{"), ("raw/readings/readings_latest.json.gz", t, "a"),
            ("elsewhere", t, None), (None, t, "b")]
    report = compact(spark, spark.createDataFrame(rows, ARCHIVE), f"{workdir}/copy").collect()
    hour = dt.datetime(2026, 3, 2, 10)
    assert_same_rows(report, [("readings", hour, 3, 2, 3), ("readings", None, 1, 1, 1), (None, None, 2, 2, 1)])
    copy = spark.read.parquet(f"{workdir}/copy")
    assert copy.count() == 5 and copy.where("value = 'é'").first().arrived_at == t.replace(tzinfo=None)


def test_tables_may_be_folders_or_files(spark, workdir):
    source = T.archive(spark, tables("sf0.001"))
    source.write.parquet(f"{workdir}/a/archive_files")
    source.repartition(2).write.parquet(f"{workdir}/b/archive_files.parquet")
    for folder in (f"{workdir}/a", f"file://{workdir}/b", tables("sf0.001")):
        assert T.archive(spark, folder).count() == source.count()
        query = (T.stream_table(spark, folder, "archive_files").writeStream.format("memory")
                 .queryName("copied").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table("copied").count() == source.count()
