"""The archive as a tree of gzipped files: written by the collector, discovered by the
file stream, landed and staged."""

import json
from roadflow.sources import tables as T
from roadflow.sources.archive import read_archive_files, stream_archive_files
from roadflow.streaming import ingest as I
from roadflow.streaming.collect import collect_snapshots
from roadflow.streaming.runner import run_to_end
from tests import reference
from tests.conftest import tables


def test_collected_files_land_and_stage(spark, workdir):
    polls = T.polls(spark, tables("sf0.01"))
    collect_snapshots(spark, polls, f"{workdir}/archive", f"{workdir}/log")
    stored = read_archive_files(spark, f"{workdir}/archive").collect()
    docs = {}
    for p in polls.collect():
        doc = reference.poll_document(p.feed, p.status_code, p.body)
        if doc is not None:
            path = p.polled_at.strftime(f"raw/{p.feed}/%Y/%m/%d/%H/{p.feed}_%Y%m%d%H%M.json.gz")
            docs.setdefault(path, []).append(doc)
    assert {r.path for r in stored} == set(docs)

    lake = I.FeedTables(f"{workdir}/lake", "readings")
    files = stream_archive_files(spark, f"{workdir}/archive", max_files_per_trigger=5)
    I.land_and_stage(spark, files, lake)
    landed = I.landed(spark, lake).collect()
    reading_paths = {p for p in docs if p.startswith("raw/readings/")}
    assert {r.source_file for r in landed} == reading_paths
    staged = I.staged(spark, lake).count()
    expected = sum(
        len(reference.as_list(s.get("meetdata")))
        for p in reading_paths
        for s in reference.as_list(json.loads(json.dumps(docs[p][0]))["miv"].get("meetpunt"))
    )
    assert 0 < staged <= expected

    only_readings = read_archive_files(spark, f"{workdir}/archive", feed="readings").collect()
    assert {r.path for r in only_readings} == reading_paths

    # A second run finds nothing new.
    before = len(landed)
    run_to_end(I.land_feed(spark, stream_archive_files(spark, f"{workdir}/archive"), lake))
    assert I.landed(spark, lake).count() == before
