"""The weekly operators against their plain-SQL statements on the shipped tables."""

import os

import pytest

from stockroom import jobs, plain_sql
from tests.oracle import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["weekly_sales"])
def test_weekly_against_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, plain_sql.load("stockroom.operators", name))
