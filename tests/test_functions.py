"""Column functions: UTC calendar fields, archive paths, weights and document shapes."""

import datetime as dt

from pyspark.sql import functions as F
from roadflow.functions import paths, time as tm, values

UTC = dt.timezone.utc


def test_utc_fields_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Brussels")
    try:
        moments = [
            dt.datetime(2024, 1, 6, 23, 5, 0, 240000, tzinfo=UTC),  # Saturday 23:05 UTC
            dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC),
            dt.datetime(2026, 3, 29, 1, 30, tzinfo=UTC),  # a daylight-saving change in Brussels
            dt.datetime(2026, 12, 31, 23, 59, 59, tzinfo=UTC),
        ]
        df = spark.createDataFrame([(m,) for m in moments], "ts timestamp")
        rows = df.select(
            tm.utc_date("ts").alias("d"), tm.utc_hour("ts").alias("h"),
            tm.utc_weekday("ts").alias("w"), tm.utc_hour_key("ts").alias("k"),
            tm.utc_minute_key("ts").alias("m"),
            F.unix_micros(tm.utc_truncate("ts", tm.MICROS_PER_HOUR)).alias("t"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for m, r in zip(moments, rows):
        assert r.d == m.date()
        assert r.h == m.hour
        assert r.w == (m.isoweekday() % 7) + 1
        assert r.k == m.strftime("%Y%m%d%H")
        assert r.m == m.strftime("%Y%m%d%H%M")
        assert r.t == int(m.replace(minute=0, second=0, microsecond=0).timestamp()) * 1_000_000


def test_parse_utc_and_iso(spark):
    df = spark.createDataFrame(
        [("202401062305", "2024-01-07T00:05:00.24+01:00"), ("2024013", "n/a"), (None, None)],
        "stamp string, iso string",
    )
    rows = df.select(
        tm.parse_utc("stamp", "yyyyMMddHHmm").alias("s"), tm.parse_iso("iso").alias("i")
    ).collect()
    assert rows[0].s == dt.datetime(2024, 1, 6, 23, 5)
    assert rows[0].i == dt.datetime(2024, 1, 6, 23, 5, 0, 240000)
    assert rows[1].s is None and rows[1].i is None
    assert rows[2].s is None and rows[2].i is None


def test_archive_paths(spark):
    cases = [
        ("raw/readings/2026/03/02/18/readings_202603021820.json.gz", "readings", "202603021820"),
        ("raw/descriptions/2026/03/02/18/descriptions_202603021820.json.gz", "descriptions",
         "202603021820"),
        ("raw/readings/2026/03/02/18/readings_latest.json.gz", "readings", None),
        ("raw/readings/2026/03/02/18/descriptions_202603021820.json.gz", "readings", None),
        ("raw/readings/readings_202603021820.json.gz.tmp", "readings", None),
        ("other/readings_202603021820.json.gz", None, None),
        ("raw/readings/2026/13/40/99/readings_202613409999.json.gz", "readings", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "path string")
    rows = df.select(
        paths.feed_of("path").alias("feed"),
        F.date_format(paths.stamp_time("path"), "yyyyMMddHHmm").alias("stamp"),
    ).collect()
    for (path, feed, stamp), r in zip(cases, rows):
        assert (r.feed, r.stamp) == (feed, stamp), path


def test_archive_path_round_trip(spark):
    df = spark.createDataFrame(
        [("readings", dt.datetime(2026, 3, 2, 18, 20, 0, 290476, tzinfo=UTC))],
        "feed string, polled_at timestamp",
    )
    path = df.select(paths.archive_path("feed", "polled_at").alias("p")).first().p
    assert path == "raw/readings/2026/03/02/18/readings_202603021820.json.gz"


def test_people_weights_and_numbers(spark):
    df = spark.createDataFrame(
        [(10, "1"), (4, "2"), (3, "3"), (2, "4"), (1, "5"), (7, "6"), (None, "1"), (5, None)],
        "n long, c string",
    )
    got = [r.p for r in df.select(values.people("n", "c").alias("p")).collect()]
    assert got == [10, 20, 21, 8, 50, None, None, None]
    nums = spark.createDataFrame(
        [(" 4,4112000 ",), ("51,0213",), ("-",), ("",), (None,)], "t string"
    ).select(values.decimal_comma("t").alias("v"), values.whole_number("t").alias("w")).collect()
    assert [r.v for r in nums] == [4.4112, 51.0213, None, None, None]
    counts = spark.createDataFrame([("12",), ("",), ("-",), ("n/a",)], "t string")
    assert [r.w for r in counts.select(values.whole_number("t").alias("w")).collect()] == [
        12, None, None, None,
    ]


def test_incomplete_times_and_odd_numbers_are_null(spark):
    from roadflow.functions.time import parse_iso
    from roadflow.functions.values import decimal_number

    texts = ["12:30", "2026", "2026-03-02", "2026-03-02T10:00:00", "NaN", "Infinity", "12d", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso("t").alias("time"), decimal_number("t").alias("number"))
    assert [r.time for r in rows.collect()] == [None] * 9
    assert [r.number for r in rows.collect()] == [None, 2026.0] + [None] * 7
    good = spark.createDataFrame([("2026-03-02T19:19:22.38+01:00", " 64.5 ")], "t string, n string")
    assert good.select(parse_iso("t").isNotNull(), decimal_number("n")).first()[:] == (True, 64.5)
