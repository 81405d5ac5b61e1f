"""Every job that has expected-result SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from pitchside import jobs
from pitchside.expected_sql import expected_sql

from .conftest import assert_same_rows, duck, table_dir

CASES = sorted(expected_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, name, folder):
    root = table_dir(folder)
    expected = duck(root, expected_sql()[name])
    assert_same_rows(getattr(jobs, name)(spark, root), expected)
