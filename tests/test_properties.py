"""Property tests of the core operators against brute force on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadflow.operators.aggregates import newest_per_key
from roadflow.operators.joins import interval_join

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", None])
offsets = st.one_of(st.none(), st.integers(min_value=-400, max_value=400))


def moment(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


@SETTINGS
@given(
    left=st.lists(st.tuples(keys, offsets), max_size=12),
    right=st.lists(st.tuples(keys, offsets), max_size=12),
    lower=st.integers(min_value=0, max_value=60),
    width=st.integers(min_value=0, max_value=200),
    bucket=st.sampled_from([7, 60, 300]),
)
def test_interval_join_equals_nested_loops(spark, left, right, lower, width, bucket):
    upper = lower + width
    lrows = [(i, k, moment(t)) for i, (k, t) in enumerate(left)]
    rrows = [(j, k, moment(t)) for j, (k, t) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "lid int, k string, lt timestamp")
    rdf = spark.createDataFrame(rrows, "rid int, k string, rt timestamp")
    got = sorted((r.lid, r.rid) for r in interval_join(
        ldf, rdf, ["k"], "lt", "rt", lower, upper, bucket_seconds=bucket).collect())
    expected = sorted(
        (i, j)
        for i, lk, lt in lrows for j, rk, rt in rrows
        if lk is not None and lk == rk and lt is not None and rt is not None
        and lower <= (rt - lt).total_seconds() <= upper
    )
    assert got == expected


@SETTINGS
@given(rows=st.lists(
    st.tuples(keys, offsets, st.one_of(st.none(), st.sampled_from(["51,1", "51,2", "50,9"]))),
    max_size=15,
))
def test_newest_per_key_takes_greatest_tuple(spark, rows):
    df = spark.createDataFrame([(k, moment(t), lat) for k, t, lat in rows],
                               "k string, load_date timestamp, latitude string")
    got = {r.k: (r.load_date, r.latitude)
           for r in newest_per_key(df, ["k"], ["load_date", "latitude"]).collect()}
    expected = {}
    for k, t, lat in rows:
        if k is None:
            continue
        candidate = ((t is not None, moment(t)), (lat is not None, lat))
        if k not in expected or candidate > expected[k]:
            expected[k] = candidate
    as_values = {
        k: (None if c[0][1] is None else c[0][1].replace(tzinfo=None), c[1][1])
        for k, c in expected.items()
    }
    assert got == as_values
