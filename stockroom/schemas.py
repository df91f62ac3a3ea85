"""Typed schemas of the five source tables and the landing listing.

Column order is the order of the source DDL; positional CSV loads rely on it.
"""

from pyspark.sql import types as T

_L, _S, _D, _B = T.LongType(), T.StringType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(38, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORE = _schema(
    ("store_key", _L), ("store_num", _S), ("store_desc", _S), ("addr", _S), ("city", _S),
    ("region", _S), ("cntry_cd", _S), ("cntry_nm", _S), ("postal_zip_cd", _S),
    ("prov_state_desc", _S), ("prov_state_cd", _S), ("store_type_cd", _S),
    ("store_type_desc", _S), ("frnchs_flg", _B), ("store_size", T.DecimalType(19, 3)),
    ("market_key", _L), ("market_name", _S), ("submarket_key", _L), ("submarket_name", _S),
    ("latitude", T.DecimalType(19, 6)), ("longitude", T.DecimalType(19, 6)),
)

SALES = _schema(
    ("trans_id", _L), ("prod_key", _L), ("store_key", _L), ("trans_dt", _D),
    ("trans_time", _L), ("sales_qty", MONEY), ("sales_price", MONEY), ("sales_amt", MONEY),
    ("discount", MONEY), ("sales_cost", MONEY), ("sales_mgrn", MONEY), ("ship_cost", MONEY),
)

CALENDAR = _schema(
    ("cal_dt", _D), ("cal_type_desc", _S), ("day_of_wk_num", _S), ("day_of_wk_desc", _S),
    ("yr_num", _L), ("wk_num", _L), ("yr_wk_num", _L), ("mnth_num", _L),
    ("yr_mnth_num", _L), ("qtr_num", _L), ("yr_qtr_num", _L),
)

PRODUCT = _schema(
    ("prod_key", _L), ("prod_name", _S), ("vol", MONEY), ("wgt", MONEY), ("brand_name", _S),
    ("status_code", _L), ("status_code_name", _S), ("category_key", _L),
    ("category_name", _S), ("subcategory_key", _L), ("subcategory_name", _S),
)

INVENTORY = _schema(
    ("cal_dt", _D), ("store_key", _L), ("prod_key", _L), ("inventory_on_hand_qty", MONEY),
    ("inventory_on_order_qty", MONEY), ("out_of_stock_flg", _L), ("waste_qty", MONEY),
    ("promotion_flg", _B), ("next_delivery_dt", _D),
)

LANDING = _schema(("path", _S), ("size_bytes", _L), ("modified_at", T.TimestampType()))

# Snapshot table name -> (schema, catalog table of the parquet inputs).
# The five names are those of the daily export batch.
SOURCE_TABLES = {
    "calendar": (CALENDAR, "calendar_days"),
    "inventory": (INVENTORY, "inventory"),
    "product": (PRODUCT, "products"),
    "sales": (SALES, "pos_sales"),
    "store": (STORE, "stores"),
}

# Declared constraints of the source DDL that Spark does not enforce:
# NOT NULL columns and varchar(n) length limits, per table.
NOT_NULL = {"calendar_days": ["cal_dt"]}
VARCHAR_LIMITS = {
    "stores": [
        ("store_num", 30), ("store_desc", 150), ("addr", 500), ("city", 50),
        ("region", 100), ("cntry_cd", 30), ("cntry_nm", 150), ("postal_zip_cd", 10),
        ("prov_state_desc", 30), ("prov_state_cd", 30), ("store_type_cd", 30),
        ("store_type_desc", 150), ("market_name", 150), ("submarket_name", 150),
    ],
    "calendar_days": [("cal_type_desc", 20), ("day_of_wk_num", 30)],
}

# Maximum bytes of one exported CSV snapshot file.
EXPORT_FILE_CAP_BYTES = 107_772_160
