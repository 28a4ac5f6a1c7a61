"""Approximate results stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.sources import tables as T
from tests.conftest import tables


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_active_sensors_within_ten_percent(spark, table_set):
    readings = T.readings(spark, tables(table_set))
    exact = {
        r.hour_key: r.n
        for r in readings.dropna(subset=["hour_key", "sensor_id", "descriptive_id"])
        .groupBy("hour_key").agg(F.count_distinct("sensor_id", "descriptive_id").alias("n"))
        .collect()
    }
    got = {r.hour_key: r.active_sensors for r in jobs.active_sensors_per_hour_approx(spark, tables(table_set)).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.1 * n, (hour, got[hour], n)


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_quantiles_satisfy_rank_bounds(spark, table_set):
    readings = T.readings(spark, tables(table_set))
    values = {}
    for r in (readings.where(F.col("vehicles_number").isNotNull()
                             & F.col("vehicle_class").isin("1", "2", "3", "4", "5")
                             & F.col("generated_date").isNotNull())
              .select("vehicle_class", F.hour("generated_date").alias("h"), "vehicles_number")
              .collect()):
        values.setdefault((r.vehicle_class, r.h), []).append(r.vehicles_number)
    got = jobs.vehicle_count_quantiles_approx(spark, tables(table_set)).collect()
    assert {(r.vehicle_class, r.hour) for r in got} == set(values)
    for r in got:
        vs = values[(r.vehicle_class, r.hour)]
        n = len(vs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in vs)
            at_most = sum(x <= v for x in vs)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (r, q)
