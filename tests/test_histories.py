"""Histories of changes: any order of arrival and any number of runs give the same rows."""

import random

import pytest

from roadflow import jobs
from roadflow.schemas import STAGED_DESCRIPTIONS
from roadflow.sources import tables as T
from roadflow.streaming import histories
from tests import reference
from tests.compare import assert_same_rows
from tests.conftest import tables
from tests.test_live import python_documents


def test_late_copies_find_their_place(spark, workdir):
    folder = tables("sf0.01")
    copies = T.descriptions(spark, folder)
    days = sorted(r[0] for r in copies.where("load_date is not null").selectExpr("date(load_date)").distinct().collect())
    random.Random(5).shuffle(days)
    history = histories.sensor_history(workdir)
    for batch_id, some in enumerate([days[:4], days[4:7], days[7:]]):
        batch = copies.where(copies.load_date.cast("date").isin(some))
        history.take_in(batch, batch_id)
        if batch_id == 1:
            history.take_in(batch, batch_id)
    assert_same_rows(histories.sensor_versions(spark, workdir).collect(), jobs.track_sensor_history(spark, folder).collect())


def test_a_late_copy_moves_the_only_change_of_a_month(spark, workdir):
    def copy(load_date, lane):
        blank = dict.fromkeys(STAGED_DESCRIPTIONS.fieldNames())
        row = blank | {"sensor_id": "7", "descriptive_id": "H7", "lane": lane}
        return spark.createDataFrame([tuple(row.values())], STAGED_DESCRIPTIONS).selectExpr(
            *[f"timestamp'{load_date}' as load_date" if c == "load_date" else c for c in row])

    history = histories.sensor_history(workdir)
    steps = [("2026-03-05", "R10", [(3, "R10")]), ("2026-02-05", "R10", [(2, "R10")]),
             ("2026-04-05", None, [(2, "R10")]), ("2026-03-20", "R11", [(2, "R10"), (3, "R11")])]
    for batch_id, (load_date, lane, expected) in enumerate(steps):
        history.take_in(copy(load_date, lane), batch_id)
        assert sorted((r.valid_from.month, r.lane) for r in histories.sensor_versions(spark, workdir).collect()) == expected


def python_alerts(archive):
    fields = {"failure_status": ("defect", "1"), "availability": ("beschikbaar", "0"),
              "data_regularity": ("geldig", "0"), "recent_data": ("actueel_publicatie", "0")}
    minutes = {}
    for minute, root in python_documents(archive, "readings"):
        for s in reference.as_list(root.get("meetpunt") if isinstance(root, dict) else None):
            key = reference.text(s, "@unieke_id"), reference.text(s, "@beschrijvende_id")
            for flag, (name, bad) in fields.items():
                if None not in key and reference.text(s, name) in ("0", "1"):
                    states = minutes.setdefault((*key, flag), {})
                    states[minute] = states.get(minute, False) or reference.text(s, name) == bad
    for key, states in minutes.items():
        before = False
        for minute in sorted(states):
            if states[minute] != before:
                before = states[minute]
                yield (*key, minute, "raised" if before else "cleared")


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_alerts_match_python_whatever_the_order_of_files(spark, workdir, table_set):
    archive = T.archive(spark, tables(table_set))
    expected = list(python_alerts(archive.collect()))
    assert expected
    assert_same_rows(jobs.live_health_alerts(spark, tables(table_set)).collect(), expected, table_set)
    history = histories.flag_history(workdir)
    for batch_id, part in enumerate(archive.randomSplit([1.0, 1.0, 1.0], seed=3)):
        history.take_in(histories.health_flags(part), batch_id)
    assert_same_rows(histories.health_alerts(spark, workdir).collect(), expected, table_set)
