"""Cleaning and de-duplicating the store and product dimensions.

Both dimensions may list a key several times with different attributes.
One version per key is chosen by an explicit order, as a single aggregate
of a sort struct (partial aggregation, no window over the whole key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.text import normalise_code, strip_blanks

STORE_COLUMNS = [f.name for f in schemas.STORE.fields]
PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCT.fields]


def store_dimension_clean(stores: DataFrame) -> DataFrame:
    """One clean row per store.

    The chosen row has the largest store_size (nulls lowest), then the
    smallest store_desc.  store_num, store_desc and city lose surrounding
    blanks; region is also upper-cased.  ``versions`` counts distinct rows
    of the key; ``over_limit`` flags chosen values longer than the source's
    varchar limits.
    """
    s = stores.where(F.col("store_key").isNotNull())
    # Smallest sort struct = largest size (nulls last), then smallest description.
    sort_key = F.struct(F.col("store_size").isNull().alias("_n"), (-F.col("store_size")).alias("_s"),
                        F.col("store_desc").isNull().alias("_dn"), F.col("store_desc").alias("_d"),
                        F.struct(*STORE_COLUMNS).alias("row"))
    agg = s.groupBy("store_key").agg(
        F.min(sort_key).alias("_best"),
        F.count_distinct(F.struct(*STORE_COLUMNS)).alias("versions"))
    def r(c):
        return F.col(f"_best.row.{c}")

    limits = dict(schemas.VARCHAR_LIMITS["stores"])
    over = None
    for c in ("store_num", "store_desc", "addr", "city", "postal_zip_cd"):
        cond = F.coalesce(F.char_length(r(c)) > limits[c], F.lit(False))
        over = cond if over is None else over | cond
    return agg.select(
        "store_key",
        strip_blanks(r("store_num")).alias("store_num"),
        strip_blanks(r("store_desc")).alias("store_desc"),
        strip_blanks(r("city")).alias("city"),
        normalise_code(r("region")).alias("region"),
        r("cntry_cd").alias("cntry_cd"), r("store_type_cd").alias("store_type_cd"),
        r("frnchs_flg").alias("frnchs_flg"), r("store_size").alias("store_size"),
        r("market_key").alias("market_key"), r("submarket_key").alias("submarket_key"),
        "versions", over.alias("over_limit"))


def product_dimension_dedup(products: DataFrame) -> DataFrame:
    """One row per product: the row with the smallest status_code (nulls last),
    then the smallest prod_name; names lose surrounding blanks."""
    p = products.where(F.col("prod_key").isNotNull())
    sort_key = F.struct(F.col("status_code").isNull().alias("_n"), F.col("status_code").alias("_s"),
                        F.col("prod_name").isNull().alias("_pn"), F.col("prod_name").alias("_p"),
                        F.struct(*PRODUCT_COLUMNS).alias("row"))
    agg = p.groupBy("prod_key").agg(
        F.min(sort_key).alias("_best"),
        F.count_distinct(F.struct(*PRODUCT_COLUMNS)).alias("versions"),
        (F.countDistinct("status_code") > 1).alias("status_changed"))
    def r(c):
        return F.col(f"_best.row.{c}").alias(c)

    return agg.select(
        "prod_key",
        strip_blanks(F.col("_best.row.prod_name")).alias("prod_name"),
        strip_blanks(F.col("_best.row.brand_name")).alias("brand_name"),
        r("status_code"), r("status_code_name"), r("category_key"), r("category_name"),
        r("subcategory_key"), r("subcategory_name"), "versions", "status_changed")
