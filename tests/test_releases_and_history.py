"""Snapshot batches are released whole or not at all; dimension versions have validity dates."""

import datetime as dt
from dataclasses import replace

import pytest

from stockroom import schemas
from stockroom.plans import  history
from stockroom.sources import files
from tests import frames

FRIDAY, SATURDAY, SUNDAY = (dt.date(2024, 1, n) for n in (12, 13, 14))


def lost(report):
    return {r["table_name"]: r["rows_lost"] for r in report.collect() if r["rows_lost"]}


def test_versions_follow_the_snapshots(spark, tmp_dir):
    columns = ["prod_key", "prod_name", "status_code"]
    snapshots = {
        FRIDAY: [(1, "a", 1), (2, "b", None), (3, "c", 1), (None, "x", 1)],
        SATURDAY: [(1, "a", 2), (2, "b", None), (4, "d ", 1)],
        SUNDAY: [(1, "a", 2), (2, "b", None), (3, "c", 1), (4, "d", 1)]}
    kept = history.DimensionHistory(spark, tmp_dir, schemas.PRODUCT, "prod_key")
    assert kept.versions().count() == 0
    for day, rows in snapshots.items():
        products = frames.products(spark, columns, rows)
        assert kept.load(products, day) and not kept.load(products.limit(1), day)
    found = kept.versions()
    assert frames.as_tuples(found, [*columns, "valid_from", "valid_to", "is_current"]) == [
        (1, "a", 1, FRIDAY, SATURDAY, False), (1, "a", 2, SATURDAY, None, True), (2, "b", None, FRIDAY, None, True),
        (3, "c", 1, FRIDAY, SATURDAY, False), (3, "c", 1, SUNDAY, None, True), (4, "d", 1, SUNDAY, None, True),
        (4, "d ", 1, SATURDAY, SUNDAY, False)]
    with pytest.raises(ValueError):
        kept.load(products, dt.date(2024, 1, 1))
    for day, rows in snapshots.items():
        valid = found.where(f"valid_from <= '{day}' and (valid_to is null or valid_to > '{day}')")
        assert frames.as_tuples(valid, columns) == sorted((r for r in rows if r[0]), key=lambda r: r[0])


def test_empty_snapshot_closes_all_versions(spark, tmp_dir):
    kept = history.DimensionHistory(spark, tmp_dir, schemas.PRODUCT, "prod_key")
    kept.load(frames.products(spark, ["prod_key"], [(1,), (1,)]), FRIDAY)
    kept.load(frames.products(spark, ["prod_key"], []), SATURDAY)
    kept.load(frames.products(spark, ["prod_key"], []), SUNDAY)
    assert frames.as_tuples(kept.versions(), ["prod_key", "valid_from", "valid_to"]) == [(1, FRIDAY, SATURDAY)]
