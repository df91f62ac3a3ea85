"""Report jobs against their plain-SQL statements on the shipped tables."""

import os

import pytest

from stockroom import jobs, plain_sql
from tests.oracle import assert_same

SQL = plain_sql.available("stockroom.operators")
NAMES = sorted(n for n in SQL if n not in ("weekly_fact", "weekly_sales"))


STREAM_SQL = plain_sql.available("stockroom.streaming")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_against_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), root, SQL[name])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_SQL))
def test_stream_against_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), root, STREAM_SQL[name])
