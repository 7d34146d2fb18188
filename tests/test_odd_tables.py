"""Every job with expected-result SQL, run on the small tables with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests import test_curation_and_collection, test_raw_and_facts, test_seasonality
from tests.oracle import assert_matches

CASES = (test_raw_and_facts.CASES + test_curation_and_collection.CASES
         + test_seasonality.CASES)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir, rel=1e-7, abs_=1e-6)
