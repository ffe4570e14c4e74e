"""Jobs without SQL beside them, checked against plain-Python computations on the same tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from dimfold.plans import games


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_team_vertex_is_first_record_in_file_order(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    first = {}
    for row in pq.read_table(os.path.join(root, "teams.parquet")).to_pylist():
        first.setdefault(row["team_id"], row)
    out = {r.identifier: r for r in games.team_vertices(spark, root).collect()}
    assert set(out) == set(first)
    for team_id, row in first.items():
        props = out[team_id].properties
        assert out[team_id].type == "team"
        assert props == {
            "abbreviation": row["abbreviation"], "nickname": row["nickname"], "city": row["city"],
            "arena": row["arena"], "year_founded": None if row["yearfounded"] is None else str(row["yearfounded"]),
        }


def test_date_lists_as_of_an_earlier_day(spark, sf001):
    import datetime

    from dimfold.plans import web

    as_of = datetime.date(2023, 2, 15)
    table = pq.read_table(os.path.join(sf001, "web_events.parquet"), columns=["user_id", "event_time"]).to_pylist()
    expected = {}
    for row in table:
        day = row["event_time"].date()
        if row["user_id"] is not None and day <= as_of:
            expected.setdefault(row["user_id"], set()).add(day)
    out = web.users_cumulated(spark, sf001, as_of=as_of).collect()
    assert {r.user_id: list(r.dates_active) for r in out} == {u: sorted(d) for u, d in expected.items()}
    assert {r.date for r in out} == {as_of}
    states = web.user_growth_accounting(spark, sf001, as_of=as_of)
    assert states.filter(states.date > as_of).count() == 0
    assert states.filter(states.date == as_of).count() == len(expected)
