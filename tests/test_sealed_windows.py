"""Windows behind the watermark are stored once and no longer computed from the log."""

import pytest
from pyspark.sql import functions as F

from roadflow.schemas import ARCHIVE
from roadflow.streaming import jobs as live_jobs, live
from roadflow.streaming.replay import drain_in_time_order
from tests.compare import assert_same_rows
from tests.test_replay import history

DAY = 24 * 60


@pytest.mark.parametrize("query", ["totals", "deviation"])
def test_sealed_days_leave_the_log(spark, workdir, query):
    minutes = [0, 1, DAY, DAY + 5, 2 * DAY, 2 * DAY + 840]
    profile = spark.createDataFrame([("7", "H7", 1, 10, 2.0), ("8", "H8", 1, 10, 3.0)],
                                    "sensor_id string, descriptive_id string, week_day int, hour int, avg_vehicles double")
    outputs = live_jobs.LiveOutputs(workdir)
    if query == "totals":
        name, drain = "minute_vehicle_totals_windows", lambda s: live_jobs.drain_minute_totals(spark, s, outputs)
        expected = lambda files: live.minute_vehicle_totals(files)
    else:
        name, drain = "traffic_status_windows", lambda s: live_jobs.drain_deviation(spark, s, s, profile, outputs)
        expected = lambda files: live.live_traffic_deviation(files, files, profile)
    for seen in (5, 6):
        archive = spark.createDataFrame(history(minutes[:seen]), ARCHIVE)
        result = drain_in_time_order(archive, outputs.released, drain)
        assert_same_rows(result.collect(), expected(archive).collect(), f"{query} {seen}")
    folder = outputs.output(name)
    final = spark.read.parquet(f"{folder}/final")
    assert {str(r[0]) for r in final.select("day").distinct().collect()} == {"20260302", "20260303"}
    # Rows that the log gains for a sealed day are never read; those for an open day are.
    log = spark.read.parquet(f"{folder}/log").withColumn("sensor_id", F.lit("made up")).cache()
    assert log.where("day < 20260304").count() and log.where("day >= 20260304").count()
    before = result.count()
    for rows, more in ((log.where("day < 20260304"), False), (log.where("day >= 20260304"), True)):
        rows.write.mode("append").partitionBy("day", "batch_id").parquet(f"{folder}/log")
        assert (drain_in_time_order(archive, outputs.released, drain).count() > before) == more
