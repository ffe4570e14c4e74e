"""Every job that has SQL beside it returns what the SQL returns, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from dimfold.plans import dimensions, games, matches, quality, requests, web
from dimfold.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same

MODULES = (web, games, dimensions, matches, quality, requests)
JSON_COLUMNS = ("properties", "geodata", "value")


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, EXPECTED_SQL[name], JSON_COLUMNS)
