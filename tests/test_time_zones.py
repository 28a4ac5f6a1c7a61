"""Results are defined in UTC and do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import jobs
from tests.compare import canonical
from tests.conftest import tables

ZONED = [
    "traffic_profile", "hourly_audience", "daily_audience", "busiest_sensors_daily",
    "sensor_health_summary", "failure_episodes", "ingestion_lag_by_hour",
    "poll_failure_summary", "adjust_out_of_order", "scan_new_files", "traffic_profile_lookback",
]


def as_epoch(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return canonical(df.select(*cols).collect())


@pytest.mark.parametrize("name", ZONED)
def test_same_result_in_another_session_zone(spark, name):
    folder = tables("odd")
    in_utc = as_epoch(getattr(jobs, name)(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = as_epoch(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
