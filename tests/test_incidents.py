"""Incidents against a plain search over all pairs of slow spells."""

import datetime as dt
import random

import pytest
from roadflow.operators.components import label_components
from roadflow.plans.incidents import congestion_incidents

GAP = dt.timedelta(minutes=30)


def test_labels_pass_no_table_through_the_driver(spark):
    chain = random.Random(5).sample(range(300), 300)
    nodes = spark.createDataFrame([(n,) for n in [*chain, 900]], "node long")
    links = spark.createDataFrame([*zip(chain, chain[1:]), (7, 7)], "a long, b long")
    most = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        labels = {r.node: r.label for r in label_components(nodes, links).collect()}
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", most)
    assert labels == {**dict.fromkeys(chain, 0), 900: 900}
