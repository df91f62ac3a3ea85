"""Saved reports are published one by one, whatever happens to the others."""

import uuid

from stockroom.plans import saved_reports
from tests import frames


def test_failing_reports_stop_no_other_and_keep_earlier_results(spark, tmp_dir):
    database = f"reports_{uuid.uuid4().hex[:8]}"
    sales = frames.sales(spark, ["store_key", "sales_amt"], [(1, 2), (1, 3), (2, None)])
    run = lambda reports, number: frames.as_tuples(
        saved_reports.run_reports(spark, {"sales": sales}, reports, database, f"{tmp_dir}/{number}"))
    by_store = "SELECT store_key, SUM(sales_amt) AS amount FROM sales GROUP BY store_key"
    first = run({"missing": "SELECT * FROM nothing", "stores": by_store, "count": "SELECT COUNT(*) AS n FROM sales",
                 "broken": "SELECT 1 +", "late": "SELECT raise_error('stopped') AS amount FROM sales"}, 1)
    assert first == [("broken", False, None, None), ("count", True, 1, None), ("late", False, None, None),
                     ("missing", False, None, None), ("stores", True, 2, 5)]
    assert sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary) == ["count", "stores"]
    # A rerun replaces what succeeds, with other columns as well, and leaves the rest.
    assert run({"stores": f"{by_store} LIMIT 0", "count": "SELECT x"}, 2) == [("count", False, None, None), ("stores", True, 0, None)]
    assert spark.table(f"{database}.count").first()["n"] == 3
    run({"count": "SELECT 'a' AS kind, 7 AS amount"}, 3)
    assert tuple(spark.newSession().table(f"{database}.count").first()) == ("a", 7)
    spark.sql(f"DROP DATABASE {database} CASCADE")
