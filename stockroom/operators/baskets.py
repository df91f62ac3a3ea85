"""Market-basket analysis: co-purchased product pairs and affinity groups.

A basket is the set of distinct products of the lines sharing (store, date,
trans_id).  Pairs are only formed between products that are themselves in
at least ``min_baskets`` baskets, which is exact pruning (a pair cannot be
more frequent than either product).  The pair self-join runs on the basket
key; adaptive execution splits the partition of an unusually large basket
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.graph import connected_components

BASKET = ["store_key", "trans_dt", "trans_id"]


def basket_items(sales: DataFrame) -> DataFrame:
    """Distinct (basket, product) of lines with a complete basket key."""
    lines = sales.where(F.col("store_key").isNotNull() & F.col("trans_dt").isNotNull()
                        & F.col("trans_id").isNotNull())
    return lines.select(*BASKET, "prod_key")


def basket_pair_affinity(sales: DataFrame, basket_count: int, min_baskets: int = 3) -> DataFrame:
    """Product pairs (prod_a < prod_b) together in at least ``min_baskets`` baskets,
    with support = both / N and lift = both x N / (a x b); N = ``basket_count``."""
    items = basket_items(sales).where(F.col("prod_key").isNotNull()).distinct()
    per_prod = items.groupBy("prod_key").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = per_prod.where(F.col("baskets") >= min_baskets)
    kept = items.join(frequent.select("prod_key"), "prod_key", "left_semi")
    a = kept.select(*BASKET, F.col("prod_key").alias("prod_a"))
    b = kept.select(*BASKET, F.col("prod_key").alias("prod_b"))
    pairs = a.join(b, BASKET).where(F.col("prod_a") < F.col("prod_b"))
    counts = (pairs.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("baskets_both"))
              .where(F.col("baskets_both") >= min_baskets))
    pa = frequent.select(F.col("prod_key").alias("prod_a"), F.col("baskets").alias("baskets_a"))
    pb = frequent.select(F.col("prod_key").alias("prod_b"), F.col("baskets").alias("baskets_b"))
    out = counts.join(pa, "prod_a").join(pb, "prod_b")
    n = F.lit(float(basket_count))
    return out.select(
        "prod_a", "prod_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both") / n).alias("support"),
        (F.col("baskets_both") * n / (F.col("baskets_a") * F.col("baskets_b"))).cast("double").alias("lift"))


def count_baskets(sales: DataFrame) -> int:
    """N: the number of distinct baskets."""
    return basket_items(sales).select(*BASKET).distinct().count()


def product_affinity_groups(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Products linked by frequent co-purchase, grouped into connected
    components: group_id is the smallest product of the component."""
    comp = connected_components(pairs, "prod_a", "prod_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("prod_key"), F.col("component").alias("group_id"), "group_size")
