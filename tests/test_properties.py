"""Property tests on generated histories: type-2 runs and bitmasks against plain-Python models."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimfold.functions import datelist_bits
from dimfold.operators import scd

# Per key: a list of (period offset, value) with values drawn from a tiny alphabet and NULL.
histories = st.dictionaries(
    st.integers(0, 5),
    st.lists(st.tuples(st.integers(0, 12), st.sampled_from(["a", "b", None])), min_size=1, max_size=8,
             unique_by=lambda t: t[0]),
    min_size=1, max_size=6,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_scd_runs_match_a_python_model(spark, data):
    rows = [(k, 2000 + p, v) for k, items in data.items() for p, v in items]
    df = spark.createDataFrame(rows, "k int, p int, v string")
    as_of = 2012
    out = scd.scd2_backfill(df, ["k"], "p", ["v"], as_of).collect()
    got = sorted((r.k, r.start, r.end, r.v) for r in out)
    expected = []
    for k, items in data.items():
        run = None
        for p, v in sorted(items):
            p += 2000
            if run is not None and run[3] == v:
                run[2] = p
            else:
                if run is not None:
                    expected.append(tuple(run))
                run = [k, p, p, v]
        expected.append(tuple(run))
    assert got == sorted(expected)
    assert all(r.current == as_of for r in out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.integers(-3, 40), max_size=10), min_size=1, max_size=5))
def test_bitmask_matches_python(spark, offsets):
    as_of = datetime.date(2023, 3, 31)
    rows = [(i, [as_of - datetime.timedelta(days=k) for k in ks]) for i, ks in enumerate(offsets)]
    df = spark.createDataFrame(rows, "i int, d array<date>")
    got = {r.i: r.b for r in df.select("i", datelist_bits(F.col("d"), F.lit(as_of)).alias("b")).collect()}
    for i, ks in enumerate(offsets):
        assert got[i] == sum(2 ** (32 - k) for k in set(ks) if 0 <= k <= 31)


def _python_states(days, end):
    """Daily and weekly states of one user per day from first activity to ``end``."""
    out = {}
    active = sorted(set(days))
    d = active[0]
    while d <= end:
        before = [a for a in active if a < d]
        is_active = d in active
        gap = (d - before[-1]).days if before else None
        if gap is None:
            daily = weekly = "New"
        else:
            daily = ("Retained" if gap == 1 else "Resurrected") if is_active else ("Churned" if gap == 1 else "Stale")
            if gap <= 7:
                weekly = "Retained"
            elif is_active:
                weekly = "Resurrected"
            else:
                weekly = "Churned" if gap == 8 else "Stale"
        out[d] = (daily, weekly)
        d += datetime.timedelta(days=1)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(1, 4), st.lists(st.integers(0, 30), min_size=1, max_size=8), min_size=1, max_size=4))
def test_growth_states_match_python(spark, data):
    from dimfold.operators import growth

    start, end = datetime.date(2023, 1, 1), datetime.date(2023, 1, 31)
    rows = [(u, datetime.datetime.combine(start + datetime.timedelta(days=k), datetime.time(12)))
            for u, ks in data.items() for k in ks]
    events = spark.createDataFrame(rows, "user_id long, event_time timestamp")
    out = growth.growth_accounting_backfill(growth.user_active_dates(events), end).collect()
    got = {(r.user_id, r.date): (r.daily_active_state, r.weekly_active_state) for r in out}
    expected = {}
    for u, ks in data.items():
        for d, states in _python_states([start + datetime.timedelta(days=k) for k in ks], end).items():
            expected[(u, d)] = states
    assert got == expected
