"""The jobs agree with their SQL on a small copy of the tables full of NULLs, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest

from dimfold.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same
from tests.test_jobs_against_sql import JSON_COLUMNS, job


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), odd_dir, EXPECTED_SQL[name], JSON_COLUMNS)
