"""Hot keys: one repeated line, one store-product-day and one basket holding a
large share of all lines, with adaptive skew handling switched on at small
sizes so the split paths run."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom import plain_sql
from stockroom.operators import baskets, quality, weekly
from stockroom.sources.tables import Tables
from tests.oracle import assert_same

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark, data_dir, tmp_dir):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    base = t.sales
    n = base.count()
    template = base.where(F.col("trans_dt").isNotNull() & F.col("store_key").isNotNull()
                          & F.col("prod_key").isNotNull()).limit(1)
    half = n // 2

    def copies(df, count, name="_i"):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(count))).alias(name))

    # The same line re-sent n/2 times.
    hot_line = copies(template, half).drop("_i")
    # n/2 distinct baskets of one store, day and product.
    hot_key = copies(template, half).withColumn("trans_id", F.col("_i") + 10_000_000).drop("_i")
    # One basket with 150 products.
    big_basket = (copies(template, 150).withColumn("prod_key", F.col("_i").cast("bigint"))
                  .withColumn("trans_id", F.lit(99_999_999).cast("bigint")).drop("_i"))
    cols = base.columns
    sales = base.unionByName(hot_line.select(*cols)).unionByName(hot_key.select(*cols)).unionByName(
        big_basket.select(*cols))
    folder = os.path.join(tmp_dir, "skewed")
    os.makedirs(folder)
    sales.write.parquet(os.path.join(folder, "pos_sales.parquet"))
    for name in ("inventory", "calendar_days", "stores", "products"):
        t.table(name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    yield folder
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_weekly_sales_and_pairs_under_skew(spark, skewed):
    t = Tables(spark, skewed)
    assert_same(weekly.weekly_sales(t.sales, t.calendar), skewed,
                plain_sql.load("stockroom.operators", "weekly_sales"))
    assert_same(baskets.basket_pair_affinity(t.sales, baskets.count_baskets(t.sales)), skewed,
                plain_sql.load("stockroom.operators", "basket_pair_affinity"))


def test_dedupe_under_skew(spark, skewed):
    t = Tables(spark, skewed)
    kept, removed = quality.dedupe_sales(t.sales)
    assert kept.count() + removed.count() == t.sales.count()
    assert kept.exceptAll(t.sales.distinct()).count() == 0
    assert t.sales.exceptAll(kept.unionByName(removed)).count() == 0
