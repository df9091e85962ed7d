"""Every report with reference SQL matches DuckDB over the same tables."""

import os

import pytest

from tallyhouse.plans.catalog import REFERENCE_SQL, REPORTS
from tests import compare

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return compare.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, folder, con, name):
    df = REPORTS[name](spark, folder)
    cols, expected = compare.rows_of_sql(con, REFERENCE_SQL[name])
    assert df.columns == cols
    got = compare.rows_of_spark(df)
    assert compare.diff(got, expected) is None, compare.diff(got, expected)


def test_every_report_is_indexed():
    assert set(REFERENCE_SQL) <= set(REPORTS)
