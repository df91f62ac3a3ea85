"""Held-out quality of the stock-out classifier and the demand forecast."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators import weekly
from stockroom.sources.tables import Tables


def test_stockout_risk_auc(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    risk = jobs.stockout_risk_model(spark, root, dt.date(2024, 9, 28), dt.date(2024, 9, 29),
                                    dt.date(2024, 12, 27))
    inv = Tables(spark, root).inventory.where(
        "cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL")
    nxt = inv.groupBy(F.date_sub("cal_dt", 1).alias("cal_dt"), "store_key", "prod_key").agg(
        F.max((F.col("out_of_stock_flg") == 1).cast("double")).alias("label"))
    scored = risk.join(nxt, ["cal_dt", "store_key", "prod_key"]).fillna(0.0, ["label"])
    assert scored.count() == risk.count()
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_forecast_beats_four_week_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    fc = jobs.weekly_demand_forecast(spark, root, 202440)
    ws = weekly.weekly_sales(t.sales, t.calendar).where("store_key IS NOT NULL AND prod_key IS NOT NULL")
    units = F.coalesce(F.col("total_sale_qty").cast("double"), F.lit(0.0))
    actual = ws.select("yr_wk_num", "store_key", "prod_key", units.alias("actual"))
    recent = ws.where(F.col("yr_wk_num").between(202437, 202440))
    base = recent.groupBy("store_key", "prod_key").agg((F.sum(units) / 4).alias("base"))
    keys = recent.select("store_key", "prod_key").distinct()
    assert fc.select("store_key", "prod_key").distinct().exceptAll(keys).count() == 0
    assert keys.exceptAll(fc.select("store_key", "prod_key").distinct()).count() == 0
    assert fc.where(F.col("forecast_units") < 0).count() == 0
    j = (fc.join(actual, ["yr_wk_num", "store_key", "prod_key"], "left").fillna(0.0, ["actual"])
         .join(base, ["store_key", "prod_key"]))
    r = j.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual"))).alias("e"),
              F.sum(F.abs(F.col("base") - F.col("actual"))).alias("b")).first()
    assert r["e"] <= 1.05 * r["b"]
