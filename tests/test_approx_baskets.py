"""Approximate aggregates, sampling and basket analysis against exact answers."""

import math
import os
import random

import duckdb

from stockroom.functions.graph import connected_components
from stockroom import jobs
from stockroom.operators import approx, baskets
from stockroom.sources.tables import Tables
from tests import frames


def test_distinct_baskets_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r[0], r[1]): r for r in jobs.approx_distinct_baskets(spark, root).collect()}
    exact = duckdb.sql(f"""SELECT c.yr_wk_num, s.store_key, count(DISTINCT (s.trans_id, s.trans_dt)), count(*)
        FROM read_parquet('{root}/pos_sales.parquet') s JOIN read_parquet('{root}/calendar_days.parquet') c
        ON s.trans_dt = c.cal_dt WHERE s.store_key IS NOT NULL AND s.trans_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for wk, st, n, lines in exact:
        row = got[(wk, st)]
        assert abs(row["approx_baskets"] - n) <= 0.05 * n and row["lines"] == lines


def test_price_quantile_ranks(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    out = approx.approx_price_quantiles(t.sales, t.calendar, t.products).collect()
    con = duckdb.connect()
    for r in out:
        cat = "category_name IS NULL" if r["category_name"] is None else "category_name = $c"
        yr = "c.yr_num IS NULL" if r["yr_num"] is None else f"c.yr_num = {r['yr_num']}"
        params = {} if r["category_name"] is None else {"c": r["category_name"]}
        prices = [p for (p,) in con.execute(f"""
            WITH a AS (SELECT prod_key, min(category_name) AS category_name
                       FROM read_parquet('{root}/products.parquet') WHERE prod_key IS NOT NULL GROUP BY 1)
            SELECT s.sales_price FROM read_parquet('{root}/pos_sales.parquet') s
            JOIN read_parquet('{root}/calendar_days.parquet') c ON s.trans_dt = c.cal_dt
            LEFT JOIN a ON a.prod_key = s.prod_key
            WHERE s.sales_qty > 0 AND s.sales_price IS NOT NULL AND {yr} AND {cat}
            ORDER BY 1""", params).fetchall()]
        n = len(prices)
        assert n == r["lines"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = prices.index(v) + 1
            hi = n - prices[::-1].index(v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_top_products_thresholds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["prod_key"]: r["approx_lines"] for r in jobs.approx_top_products(spark, root).collect()}
    exact = dict(duckdb.sql(f"SELECT prod_key, count(*) FROM read_parquet('{root}/pos_sales.parquet') "
                            "WHERE prod_key IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_sample_is_reproducible_and_bounded(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = jobs.sampled_sales_audit(spark, root)
    b = jobs.sampled_sales_audit(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sales = Tables(spark, root).sales
    assert a.exceptAll(sales).count() == 0
    kept = {r[0]: r[1] for r in a.groupBy("store_key").count().collect()}
    for store, n in sales.groupBy("store_key").count().collect():
        k = kept.get(store, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_sample_does_not_depend_on_file_layout(spark, data_dir):
    sales = Tables(spark, os.path.join(data_dir, "sf0.001")).sales
    twice = sales.unionByName(sales)
    a, b = (approx.sampled_lines(twice.repartition(n), 0.1) for n in (1, 7))
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_long_shuffled_chain_is_one_component(spark):
    names = list(range(3000))
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    assert [tuple(r) for r in connected_components(edges).groupBy("component").count().collect()] == [(0, 3000)]


def test_affinity_groups_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    groups = {r["prod_key"]: (r["group_id"], r["group_size"])
              for r in jobs.product_affinity_groups(spark, root).collect()}
    pairs = [(r["prod_a"], r["prod_b"]) for r in jobs.basket_pair_affinity(spark, root).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for p in pairs for x in p}
    assert set(groups) == nodes
    sizes = {}
    for x in nodes:
        sizes[find(x)] = sizes.get(find(x), 0) + 1
    for x in nodes:
        assert groups[x] == (find(x), sizes[find(x)])


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    comp = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(comp[i] == 1 for i in range(1, 41)) and comp[101] == 100


def test_pair_counts_ignore_repeats(spark):
    cols = ["store_key", "trans_dt", "trans_id", "prod_key", "sales_qty"]
    rows = []
    for basket in range(4):
        rows += [(1, "2024-01-02", basket, 10, 1), (1, "2024-01-02", basket, 10, 5),
                 (1, "2024-01-02", basket, 20, 1)]
    rows += [(1, "2024-01-02", 9, 30, 1), (None, "2024-01-02", 9, 10, 1), (1, "2024-01-02", 9, None, 1)]
    sales = frames.sales(spark, cols, rows)
    out = baskets.basket_pair_affinity(sales, baskets.count_baskets(sales)).collect()
    assert [(r["prod_a"], r["prod_b"], r["baskets_both"], r["baskets_a"]) for r in out] == [(10, 20, 4, 4)]
    assert out[0]["support"] == 4 / 5 and math.isclose(out[0]["lift"], 4 * 5 / 16)
