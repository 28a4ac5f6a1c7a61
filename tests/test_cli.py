"""The command-line entry point writes a job's result as Parquet."""

from roadflow.__main__ import job_names, main
from tests.conftest import tables


def test_cli_writes_job_output(spark, workdir):
    assert "traffic_profile" in job_names() and "refresh_all" in job_names()
    main(["daily_audience", tables("sf0.001"), f"{workdir}/daily"])
    written = spark.read.parquet(f"{workdir}/daily")
    assert written.columns == ["sensor_id", "descriptive_id", "day", "people_count"]
    assert written.count() > 0


def test_cli_refreshes_continue_in_a_lake(spark, workdir):
    sizes = []
    for run in (1, 2):
        main(["refresh_all", tables("sf0.001"), f"{workdir}/out{run}", "--lake", f"{workdir}/lake"])
        sizes.append(sorted(spark.read.parquet(f"{workdir}/out{run}").collect()))
    assert sizes[0] == sizes[1]
    seen = spark.read.parquet(f"{workdir}/lake/seen_files")
    assert {r.run for r in seen.collect()} == {1}
