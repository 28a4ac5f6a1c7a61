"""The snapshot sink stores all files of a job or none."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from roadflow.sources.snapshot_files import write_snapshot_files


def stored(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, files in os.walk(folder) for f in files)


def test_a_failed_job_leaves_no_files(spark, workdir):
    rows = spark.range(0, 40, 1, 4).select(F.format_string("raw/a b/%02d.json.gz", "id").alias("path"), F.col("id").cast("string").alias("value"))
    write_snapshot_files(rows.where("cast(value as int) < 3"), workdir)
    names = stored(workdir)
    assert names == [f"raw/a b/0{i}.json.gz" for i in range(3)]
    broken = rows.withColumn("value", F.when(F.col("value") == "35", F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot_files(broken, workdir)
    assert stored(workdir) == names
    write_snapshot_files(rows.withColumn("value", F.lit("new")), f"file:{workdir}")
    assert len(stored(workdir)) == 40
    with gzip.open(f"{workdir}/raw/a b/00.json.gz", "rt") as file:
        assert file.read() == "new"
