"""Fields of archived documents against a plain walk over them."""

import datetime as dt

import pytest

from roadflow import jobs
from roadflow.schemas import ARCHIVE
from roadflow.sources import tables as T
from tests import reference
from tests.compare import assert_same_rows
from tests.conftest import tables


def walk(value, name=()):
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk(member, (*name, key))
    elif isinstance(value, list):
        for member in value:
            yield from walk(member, name)
    else:
        kind = "null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str) else "number"
        yield ".".join(name), kind


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_fields_match_a_plain_walk(spark, table_set):
    first = {}
    for r in T.archive(spark, tables(table_set)).collect():
        feed = r.path.split("/")[1] if r.path.startswith(("raw/readings/", "raw/descriptions/")) else None
        if feed and reference.load(r.value) is not None:
            key = feed, r.path, r.value
            first[key] = min(first.get(key, r.arrived_at), r.arrived_at)
    seen = {}
    for (feed, _, value), at in first.items():
        for leaf in set(walk(reference.load(value))):
            seen.setdefault((feed, *leaf), []).append(at)
    got = jobs.watch_feed_format(spark, tables(table_set))
    assert_same_rows(got.drop("staged").collect(), [(*k, len(v), min(v), max(v)) for k, v in seen.items()], table_set)
