"""Versioned partitions: replaced whole, never missing."""

import os

from roadflow.operators.merges import read_if_exists
from roadflow.operators.versions import merge_upsert, read_newest, write_version

SCHEMA = "id int, value string, day int"


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_each_partition_keeps_its_newest_version(spark, workdir):
    make = lambda *r: spark.createDataFrame(r, SCHEMA)
    path = f"{workdir}/table"
    schema = make((1, "a", 1)).schema
    assert read_newest(spark, path, schema, "day") is None
    write_version(make((1, "a", 1), (2, "a", 2), (3, "a", None)), path, 0, "day")
    write_version(make((1, "b", 1), (3, "b", None)), path, 1, "day")
    write_version(make((1, "c", 1), (9, "c", 1)), path, 2, "day")
    write_version(make((1, "d", 1)), path, 2, "day")  # the same version again
    assert rows(read_newest(spark, path, schema, "day").fillna(0)) == [(1, "d", 1), (2, "a", 2), (3, "b", 0)]
    assert rows(read_newest(spark, path, schema, "day", before=2).where("day = 1")) == [(1, "b", 1)]


def test_a_job_killed_while_it_overwrites_loses_nothing(spark, workdir):
    path = f"{workdir}/sensors"
    first = spark.createDataFrame([(1, "a", 1), (2, "a", 1)], SCHEMA)
    later = spark.createDataFrame([(2, "b", 1), (3, "b", 1)], SCHEMA)
    merge_upsert(spark, first, path, ["id"], "day")
    merge_upsert(spark, later, path, ["id"], "day")
    # As if the job had stopped after the old files of the side it writes were removed.
    os.rename(f"{path}/day=1/_side=1", f"{workdir}/gone")
    assert rows(read_newest(spark, path, first.schema, "day")) == rows(first)
    merge_upsert(spark, later, path, ["id"], "day")
    assert rows(read_newest(spark, path, first.schema, "day")) == [(1, "a", 1), (2, "b", 1), (3, "b", 1)]
    assert read_if_exists(spark, path, first.schema).count() == 5
