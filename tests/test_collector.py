"""Polled XML to archived JSON, the audit log and the failure summary."""

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.functions.xml_documents import document_json
from roadflow.plans import collector
from roadflow.sources import tables as T
from roadflow.streaming.collect import archived, collect_snapshots
from tests import reference
from tests.conftest import tables


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_xml_snapshot_to_json_matches_python_conversion(spark, table_set):
    polls = T.polls(spark, tables(table_set))
    expected = {}
    for r in polls.collect():
        doc = reference.poll_document(r.feed, r.status_code, r.body)
        if doc is not None:
            expected[r.poll_id] = doc
    got = {r.poll_id: json.loads(r.json) for r in jobs.xml_snapshot_to_json(spark, tables(table_set)).collect()}
    assert set(got) == set(expected)
    for poll_id, doc in expected.items():
        assert got[poll_id] == doc, poll_id


def test_single_sensor_and_class_become_arrays(spark):
    body = (
        '<?xml version="1.0" encoding="UTF-8"?>\n<miv schemaVersion="1.0">'
        "<tijd_publicatie>2024-01-07T00:05:00.24+01:00</tijd_publicatie>"
        '<meetpunt unieke_id="1" beschrijvende_id="H1"><lve_nr></lve_nr>'
        '<meetdata klasse_id="1"><verkeersintensiteit>3</verkeersintensiteit></meetdata>'
        "</meetpunt></miv>"
    )
    polls = spark.createDataFrame(
        [(1, "readings", dt.datetime(2024, 1, 6, 23, 5), 200, body)], T.KNOWN_SCHEMAS["feed_polls"]
    )
    doc = json.loads(collector.xml_snapshot_to_json(polls).first().json)
    sensor = doc["miv"]["meetpunt"]
    assert isinstance(sensor, list) and sensor[0]["lve_nr"] == ""
    assert sensor[0]["meetdata"] == [{"@klasse_id": "1", "verkeersintensiteit": "3"}]


def test_poll_failure_summary_matches_python(spark):
    polls = T.polls(spark, tables("sf0.1"))
    expected = {}
    for r in polls.collect():
        hour = r.polled_at.replace(minute=0, second=0, microsecond=0)
        failed = reference.poll_document(r.feed, r.status_code, r.body) is None
        counts = expected.setdefault((r.feed, hour), [0, 0, 0])
        counts[0] += 1
        counts[1] += failed
        counts[2] += failed and 500 <= r.status_code <= 599
    got = {(r.feed, r.hour_start): [r.polls, r.failed, r.failed_5xx]
           for r in collector.poll_failure_summary(polls).collect()}
    assert got == expected


def test_collect_writes_log_and_readable_archive(spark, workdir):
    polls = T.polls(spark, tables("sf0.01"))
    log = collect_snapshots(spark, polls, f"{workdir}/archive", f"{workdir}/log")
    rows = log.collect()
    assert len(rows) == polls.count()
    by_id = {r.poll_id: r for r in rows}
    expected_paths = {}
    for p in polls.collect():
        r = by_id[p.poll_id]
        doc = reference.poll_document(p.feed, p.status_code, p.body)
        assert r.status == ("Failed" if doc is None else "Successful")
        assert r.minute_key == p.polled_at.strftime("%Y%m%d%H%M")
        assert r.path == p.polled_at.strftime(f"raw/{p.feed}/%Y/%m/%d/%H/{p.feed}_%Y%m%d%H%M.json.gz")
        if doc is not None:
            expected_paths.setdefault(r.path, []).append(doc)
            with gzip.open(f"{workdir}/archive/{r.path}", "rt", encoding="utf-8") as stored_file:
                assert set(json.load(stored_file)) == set(doc)
    stored = {r.path: json.loads(r.value) for r in archived(spark, f"{workdir}/archive").collect()}
    assert set(stored) == set(expected_paths)
    for path, doc in stored.items():
        assert doc in expected_paths[path]


def test_collect_again_keeps_one_document_and_one_log_row(spark, workdir):
    polls = T.polls(spark, tables("sf0.001"))
    collect_snapshots(spark, polls, f"{workdir}/archive", f"{workdir}/log")
    collect_snapshots(spark, polls, f"{workdir}/archive", f"{workdir}/log")
    stored = archived(spark, f"{workdir}/archive")
    assert stored.count() == stored.select("path").distinct().count()
    assert spark.read.parquet(f"{workdir}/log").count() == polls.count()
    assert stored.where(F.col("value").isNull()).count() == 0


@pytest.mark.parametrize("body, expected", [
    # Invented documents: unknown and repeated elements, text that looks like a number, odd wrapping.
    ("<miv a='1'><x>007</x><new b='2'><y/></new><x> é </x></miv>",
     {"@a": "1", "x": ["007", " é "], "new": {"@b": "2", "y": ""}}),
    ("<miv><meetpunt/></miv>", {"meetpunt": [""]}),
    ("<!-- two\nlines --><!DOCTYPE miv><miv>t</miv><!-- after -->", "t"),
    ("<miv xmlns:n='u' n:a='1'><n:b><![CDATA[<1>]]></n:b></miv>", {"@xmlns:n": "u", "@n:a": "1", "n:b": "<1>"}),
    ("<miv><a>1</a> tail </miv>", {"a": "1", "#text": " tail "}),
    ("<miv/>after", None), ("<miv/><miv/>", None), ("<miv><a></miv>", None), ("<other/>", None),
    ("", None), (None, None),
])
def test_document_json(body, expected):
    text = document_json(body, "miv")
    assert (text and json.loads(text)) == (expected if expected is None else {"miv": expected})


def test_deeply_nested_documents_convert():
    depth = 5000
    text = document_json("<miv>" + "<a>" * depth + "</a>" * depth + "</miv>", "miv")
    assert text.count('{"a":') == depth
