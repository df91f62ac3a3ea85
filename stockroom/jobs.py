"""Runnable jobs: each takes a session and the folder holding the source tables
(``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the library's entry points; each one reads whole tables and leaves
all of its work to Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import (
    approx, baskets, dimensions, late_rows, quality, rankings, readiness, rollups, sales_reports, stock, stock_flow,
    stock_policy, trends, weekly)
from stockroom.plans import (
    batch, cleaning, export, models, period_counts, published_weeks, recovery, releases, saved_reports, star)
from stockroom.session import saved, scratch_path
from stockroom.streaming import inventory as streaming_inventory
from stockroom.streaming import readiness as streaming_readiness
from stockroom.streaming import sales as streaming_sales
from stockroom.streaming.common import table_stream
from stockroom.sources.tables import Tables, register


def weekly_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 17-column weekly sales and stock fact."""
    t = Tables(spark, root)
    return weekly.weekly_fact(t.sales, t.inventory, t.calendar)


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units, revenue, average price and cost per store and product."""
    t = Tables(spark, root)
    return weekly.weekly_sales(t.sales, t.calendar)


def weekly_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stock measures counted over sales lines paired with stock rows."""
    t = Tables(spark, root)
    return weekly.weekly_inventory(t.inventory, t.sales, t.calendar)


def eow_stock(spark: SparkSession, root: str) -> DataFrame:
    """End-of-week stock rows selected by value."""
    t = Tables(spark, root)
    return weekly.eow_stock(t.inventory, t.calendar)


def weekly_fact_one_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales with the week's closing stock, one row per key."""
    t = Tables(spark, root)
    return weekly.weekly_fact_one_row_per_key(t.sales, t.inventory, t.calendar)


def closing_stock_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock position per week, store and product."""
    t = Tables(spark, root)
    return weekly.closing_stock_per_week(t.inventory, t.calendar)


def fact_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue from raw lines, weekly sales and the fact side by side."""
    t = Tables(spark, root)
    return weekly.fact_revenue_reconciliation(t.sales, t.inventory, t.calendar)


def weekly_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales totals per store."""
    t = Tables(spark, root)
    return sales_reports.weekly_store_sales(t.sales, t.calendar)


def weekly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units and revenue per product category and subcategory."""
    t = Tables(spark, root)
    return sales_reports.weekly_category_sales(t.sales, t.calendar, t.products)


def fiscal_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-month sales per store and product."""
    t = Tables(spark, root)
    return sales_reports.fiscal_month_sales(t.sales, t.calendar)


def gross_margin_by_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue, cost and margin per store against the reported margin."""
    t = Tables(spark, root)
    return sales_reports.gross_margin_by_store_week(t.sales, t.calendar)


def discount_depth_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Yearly discount share of gross sales per category."""
    t = Tables(spark, root)
    return sales_reports.discount_depth_by_category(t.sales, t.calendar, t.products)


def returns_by_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly returns per store and their share of sales."""
    t = Tables(spark, root)
    return sales_reports.returns_by_store_week(t.sales, t.calendar)


def basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Weekly basket counts, size and value per store."""
    t = Tables(spark, root)
    return sales_reports.basket_metrics(t.sales, t.calendar)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by weekday and hour of day."""
    t = Tables(spark, root)
    return sales_reports.hourly_sales_profile(t.sales, t.calendar)


def shipping_cost_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly shipping cost share of shipped revenue per store."""
    t = Tables(spark, root)
    return sales_reports.shipping_cost_share(t.sales, t.calendar)


def brand_share_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly brand revenue share within its category."""
    t = Tables(spark, root)
    return sales_reports.brand_share_in_category(t.sales, t.calendar, t.products)


def franchise_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Franchised against company-run stores by year."""
    t = Tables(spark, root)
    return sales_reports.franchise_comparison(t.sales, t.calendar, t.stores)


def store_size_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per square foot per store."""
    t = Tables(spark, root)
    return sales_reports.store_size_productivity(t.sales, t.calendar, t.stores)


def top_products_by_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Five best-selling products per store and week."""
    t = Tables(spark, root)
    return rankings.top_products_by_store_week(t.sales, t.calendar)


def top_stores_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-revenue stores per quarter."""
    t = Tables(spark, root)
    return rankings.top_stores_by_quarter(t.sales, t.calendar)


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Product revenue rank and share within its category per year."""
    t = Tables(spark, root)
    return rankings.product_rank_in_category(t.sales, t.calendar, t.products)


def region_market_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue rolled up the store geography."""
    t = Tables(spark, root)
    return rollups.region_market_rollup(t.sales, t.calendar, t.stores)


def category_region_cube(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue cube over category and country."""
    t = Tables(spark, root)
    return rollups.category_region_cube(t.sales, t.calendar, t.stores, t.products)


def year_over_year_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly store revenue against the same week a year earlier."""
    t = Tables(spark, root)
    return trends.year_over_year_weekly_sales(t.sales, t.calendar)


def moving_average_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Four-week moving average of revenue per store and product."""
    t = Tables(spark, root)
    return trends.moving_average_weekly_sales(t.sales, t.calendar)


def ytd_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year-to-date revenue per store by week."""
    t = Tables(spark, root)
    return trends.ytd_sales_by_store(t.sales, t.calendar)


def price_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Days a product's selling price changed."""
    t = Tables(spark, root)
    return trends.price_change_detection(t.sales)


def out_of_stock_rate_by_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly out-of-stock share of stock days per store."""
    t = Tables(spark, root)
    return stock.out_of_stock_rate_by_store_week(t.inventory, t.calendar)


def low_stock_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-product days with stock below units sold."""
    t = Tables(spark, root)
    return stock.low_stock_days(t.inventory, t.sales)


def weeks_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock over average weekly units of four weeks."""
    t = Tables(spark, root)
    return stock.weeks_of_supply(t.inventory, t.sales, t.calendar)


def sell_through_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units sold over units sold plus closing stock."""
    t = Tables(spark, root)
    return stock.sell_through_rate(t.inventory, t.sales, t.calendar)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly units sold over average units held per store."""
    t = Tables(spark, root)
    return stock.inventory_turnover(t.inventory, t.sales, t.calendar)


def inventory_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Stock series with missing days."""
    t = Tables(spark, root)
    return stock.inventory_gap_days(t.inventory, t.calendar)


def stock_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily stock series, carrying the last known value."""
    t = Tables(spark, root)
    return stock.stock_carry_forward(t.inventory, t.calendar)


def waste_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-month waste per product category."""
    t = Tables(spark, root)
    return stock.waste_by_category_month(t.inventory, t.calendar, t.products)


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Units per day on promotion against other days per product."""
    t = Tables(spark, root)
    return stock.promotion_lift(t.inventory, t.sales)


def delivery_lead_days(spark: SparkSession, root: str) -> DataFrame:
    """Next-delivery lead times per store."""
    t = Tables(spark, root)
    return stock.delivery_lead_days(t.inventory)


def out_of_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive out-of-stock days."""
    t = Tables(spark, root)
    return stock.out_of_stock_streaks(t.inventory)


def dead_stock_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of four or more stocked weeks without a sale."""
    t = Tables(spark, root)
    return stock.dead_stock_weeks(t.inventory, t.sales, t.calendar)


def weekly_assortment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly products stocked, sold and idle per store."""
    t = Tables(spark, root)
    return stock.weekly_assortment(t.inventory, t.sales, t.calendar)


def product_lifecycle_dates(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale and stock dates per product."""
    t = Tables(spark, root)
    return stock.product_lifecycle_dates(t.sales, t.inventory, t.products)


def sales_without_stock_row(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines without a stock row on their day."""
    t = Tables(spark, root)
    return stock.sales_without_stock_row(t.sales, t.inventory)


def orphan_keys_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with null or unknown store and product keys."""
    t = Tables(spark, root)
    return quality.orphan_keys_audit(t.sales, t.inventory, t.stores, t.products)


def off_calendar_dates_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with null or off-calendar dates."""
    t = Tables(spark, root)
    return quality.off_calendar_dates_audit(t.sales, t.inventory, t.calendar)


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines present more than once, with copy counts."""
    t = Tables(spark, root)
    return quality.duplicate_sales_lines(t.sales)


def sales_amount_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose amount disagrees with quantity x price - discount."""
    t = Tables(spark, root)
    return quality.sales_amount_consistency(t.sales)


def trans_time_validation(spark: SparkSession, root: str) -> DataFrame:
    """Missing or impossible times of day per store."""
    t = Tables(spark, root)
    return quality.trans_time_validation(t.sales)


def calendar_validation(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal weeks checked for seven consecutive days and one week end."""
    t = Tables(spark, root)
    return quality.calendar_validation(t.calendar)


def store_dimension_clean(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per store."""
    t = Tables(spark, root)
    return dimensions.store_dimension_clean(t.stores)


def product_dimension_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with trimmed names."""
    t = Tables(spark, root)
    return dimensions.product_dimension_dedup(t.products)


def schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared NOT NULL and varchar limits per column."""
    t = Tables(spark, root)
    return quality.schema_violations({"stores": t.stores, "calendar_days": t.calendar})


def dedupe_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales without exact repeated lines; removed copies go to a side table."""
    t = Tables(spark, root)
    return cleaning.write_dedupe_sales(spark, t.sales, scratch_path(spark, "dedupe_sales"))


def quarantine_invalid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines labelled with the rules they break; clean and quarantine tables written."""
    t = Tables(spark, root)
    return cleaning.write_quarantine_sales(spark, t.sales, t.calendar, t.stores, t.products,
                                           scratch_path(spark, "quarantine_invalid_sales"))


# -- landing listings --------------------------------------------------------

def parse_landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each landing listing entry parsed into table, batch date and snapshot path."""
    t = Tables(spark, root)
    return readiness.parse_manifest(t.landing).select(
        "path", "size_bytes", "table_name", "batch_date", "snapshot_path", "is_marker")


def batch_readiness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Complete and incomplete daily batches with missing and unexpected tables."""
    t = Tables(spark, root)
    return readiness.batch_readiness(readiness.parse_manifest(t.landing))


def batch_trigger_payload(spark: SparkSession, root: str) -> DataFrame:
    """Table-to-path payload of every complete batch."""
    t = Tables(spark, root)
    parsed = readiness.parse_manifest(t.landing)
    return readiness.batch_paths(parsed, readiness.batch_readiness(parsed))


# -- exports, publishing and batch runs --------------------------------------

def _as_date(value) -> dt.date:
    if value is None:
        return dt.date.today()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def source_frames(spark: SparkSession, root: str) -> export.SourceFrames:
    t = Tables(spark, root)
    return export.SourceFrames(calendar=t.calendar, inventory=t.inventory, product=t.products,
                               sales=t.sales, store=t.stores)


def nightly_snapshot_export(spark: SparkSession, root: str, as_of=None,
                            landing_root: str | None = None) -> DataFrame:
    """Export the five dated snapshots for ``as_of`` (today by default) into
    ``landing_root`` and report rows written per table."""
    day = _as_date(as_of)
    run = scratch_path(spark, "snapshot_export")
    report = export.export_snapshots(spark, source_frames(spark, root), day,
                                     landing_root or f"{run}/landing", f"{run}/staging")
    return report.select("table_name", "file_name", "rows_written")


def manual_snapshot_export(spark: SparkSession, root: str, as_of=None,
                           landing_root: str | None = None) -> DataFrame:
    """Export snapshots for ``as_of`` and for the following day in one run."""
    day = _as_date(as_of)
    run = scratch_path(spark, "manual_export")
    landing = landing_root or f"{run}/landing"
    frames = source_frames(spark, root)
    parts = []
    for i, d in enumerate((day, day + dt.timedelta(days=1))):
        rep = export.export_snapshots(spark, frames, d, landing, f"{run}/staging{i}")
        parts.append(rep.select(F.lit(d).alias("batch_date"), "table_name", "rows_written"))
    return parts[0].unionByName(parts[1])


def export_size_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each as-of snapshot's bytes against the single-file export cap."""
    day = _as_date(as_of)
    run = scratch_path(spark, "export_size_check")
    report = export.export_snapshots(spark, source_frames(spark, root), day,
                                     f"{run}/landing", f"{run}/staging")
    return report.select("table_name", "rows_written", "bytes",
                         (F.col("bytes") > schemas.EXPORT_FILE_CAP_BYTES).alias("over_cap"))


def publish_dimensions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish calendar, store and product as header CSV next to the fact."""
    t = Tables(spark, root)
    dims = {"calendar": t.calendar, "store": t.stores, "product": t.products}
    return batch.publish_dimensions(spark, dims, out_root or scratch_path(spark, "publish"))


def weekly_fact_batch_run(spark: SparkSession, root: str, as_of=None,
                          out_root: str | None = None) -> DataFrame:
    """Export the as-of batch, then run the weekly transform on its five
    snapshots and return the published fact."""
    day = _as_date(as_of)
    run = scratch_path(spark, "batch_run")
    export.export_snapshots(spark, source_frames(spark, root), day, f"{run}/landing", f"{run}/staging")
    paths = {t: f"{run}/landing/{export.snapshot_name(t, day)}" for t in readiness.REQUIRED_TABLES}
    return batch.run_batch(spark, paths, out_root or f"{run}/out")


def daily_etl_run(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """The whole daily run for ``as_of``: export, gate, transform and publish."""
    day = _as_date(as_of)
    run = scratch_path(spark, "daily_run")
    return batch.daily_run(spark, source_frames(spark, root), day, f"{run}/landing",
                           f"{run}/staging", out_root or f"{run}/out")


def fact_snapshot_history(spark: SparkSession, root: str, dates=(), history_root: str | None = None) -> DataFrame:
    """The weekly fact for each as-of date in ``dates``, kept as dated partitions."""
    t = Tables(spark, root)
    path = history_root or scratch_path(spark, "fact_history")
    batch.write_fact_snapshots(t.sales, t.inventory, t.calendar, [_as_date(d) for d in dates], path)
    return batch.read_fact_history(spark, path)


SERVING_VIEW = "weekly_fact_serving"


def serving_view(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fact with store and product attributes, written and registered in
    the catalog as ``weekly_fact_serving``, where other sessions find it."""
    t = Tables(spark, root)
    fact = weekly.weekly_fact(t.sales, t.inventory, t.calendar)
    view = weekly.serving_view(fact, t.stores, t.products)
    path = scratch_path(spark, SERVING_VIEW)
    view.write.parquet(path)
    register(spark, SERVING_VIEW, path)
    return spark.table(SERVING_VIEW)


# -- streaming ---------------------------------------------------------------

def _stream(spark: SparkSession, root: str, table: str):
    return table_stream(spark, root, table, Tables(spark, root).table(table).schema)


def streaming_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales maintained from the sales line stream, late lines included."""
    run = scratch_path(spark, "streaming_weekly_sales")
    streaming_sales.run_weekly_sales(_stream(spark, root, "pos_sales"), Tables(spark, root).calendar,
                                     f"{run}/out", f"{run}/checkpoint")
    return streaming_sales.weekly_sales_result(spark, f"{run}/out")


def streaming_daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running daily revenue, lines and returns per store from the sales stream."""
    run = scratch_path(spark, "streaming_daily_revenue")
    streaming_sales.run_daily_store_revenue(_stream(spark, root, "pos_sales"), f"{run}/out",
                                            f"{run}/checkpoint")
    return streaming_sales.daily_store_revenue_result(spark, f"{run}/out")


def streaming_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sales line forwarded once from the stream."""
    run = scratch_path(spark, "streaming_dedup")
    streaming_sales.run_sales_dedup(_stream(spark, root, "pos_sales"), f"{run}/clean",
                                    f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/clean")


def streaming_sales_stock_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed sales line with that day's stock position."""
    run = scratch_path(spark, "streaming_enrich")
    streaming_sales.run_sales_stock_enrich(_stream(spark, root, "pos_sales"),
                                           Tables(spark, root).inventory, f"{run}/enriched",
                                           f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/enriched")


def streaming_out_of_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per store, product and day reported out of stock."""
    run = scratch_path(spark, "streaming_alerts")
    streaming_inventory.run_out_of_stock_alerts(_stream(spark, root, "inventory"), f"{run}/out",
                                                f"{run}/checkpoint")
    return streaming_inventory.alert_table(spark, f"{run}/out")


def streaming_readiness_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Batch readiness tracked as landing listing rows stream in, with ready_at."""
    run = scratch_path(spark, "streaming_readiness")
    streaming_readiness.run_readiness_monitor(_stream(spark, root, "landing_files"), f"{run}/out",
                                              f"{run}/checkpoint")
    return streaming_readiness.readiness_table(spark, f"{run}/out")


# -- approximate aggregates, sampling and baskets ----------------------------

def approx_distinct_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct baskets per store and week."""
    t = Tables(spark, root)
    return approx.approx_distinct_baskets(t.sales, t.calendar)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile price per category and year."""
    t = Tables(spark, root)
    return approx.approx_price_quantiles(t.sales, t.calendar, t.products)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter products by number of sales lines."""
    return approx.approx_top_products(Tables(spark, root).sales)


def sampled_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of sales lines (seed 17)."""
    return approx.sampled_lines(Tables(spark, root).sales, 0.01, 17)


def basket_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least three baskets, with support and lift."""
    sales = Tables(spark, root).sales
    return baskets.basket_pair_affinity(sales, baskets.count_baskets(sales))


def product_affinity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped into components connected by frequent co-purchase."""
    sales = Tables(spark, root).sales
    pairs = baskets.basket_pair_affinity(sales, baskets.count_baskets(sales))
    return baskets.product_affinity_groups(spark, pairs)


# -- models --------------------------------------------------------------------

def stockout_risk_model(spark: SparkSession, root: str, train_until, score_from, score_to,
                        model_path: str | None = None) -> DataFrame:
    """Train a next-day stock-out classifier on data up to ``train_until``,
    save it, and score labelled stock days from ``score_from`` to ``score_to``."""
    t = Tables(spark, root)
    examples = models.stockout_examples(t.inventory, t.sales).checkpoint()
    model = models.train_stockout_model(examples, _as_date(train_until))
    models.save_model(model, model_path or scratch_path(spark, "stockout_model"))
    return saved(models.score_stockout(model, examples, _as_date(score_from), _as_date(score_to)), "stockout-scores")


def weekly_demand_forecast(spark: SparkSession, root: str, last_train_week: int,
                           horizon: int = 4, out_path: str | None = None) -> DataFrame:
    """Forecast weekly units per store and product for the ``horizon`` weeks after
    ``last_train_week``, from history up to that week only; forecasts are written."""
    t = Tables(spark, root)
    last = models.week_position(spark, t.calendar, last_train_week)
    weight = models.fit_demand_blend(t.sales, t.calendar, last, horizon)
    fc = models.forecast_demand(t.sales, t.calendar, last, weight, horizon)
    path = out_path or scratch_path(spark, "demand_forecast")
    fc.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Price elasticity of daily units per product category."""
    t = Tables(spark, root)
    return models.price_elasticity(t.sales, t.products)


def store_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Stores clustered by sales and stock behaviour."""
    t = Tables(spark, root)
    return models.segment_stores(models.store_profiles(t.sales, t.inventory, t.calendar))


def store_week_stock_health(spark: SparkSession, root: str) -> DataFrame:
    """Weekly stock health per store: stock-outs, low-stock days and waste."""
    t = Tables(spark, root)
    return stock.store_week_stock_health(t.inventory, t.sales, t.calendar)


def weekly_fact_late_lines(spark: SparkSession, root: str, dates: list[dt.date]) -> DataFrame:
    """Weeks whose fact changed on each of ``dates``, with the late rows that arrived."""
    t = Tables(spark, root)
    return late_rows.weekly_fact_late_lines(t.sales, t.inventory, t.table("late_sales"), t.table("late_inventory"),
                                            t.calendar, dates)


def replenishment_orders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order quantities from stock, open orders and recent demand at ``as_of`` (today by default)."""
    t = Tables(spark, root)
    return stock.replenishment_orders(t.sales, t.inventory, _as_date(as_of))


def known_sources(spark: SparkSession, root: str) -> published_weeks.Sources:
    """Facts, late rows and calendar, from which the weekly fact is kept current."""
    t = Tables(spark, root)
    return published_weeks.Sources(t.sales, t.table("late_sales"), t.inventory, t.table("late_inventory"), t.calendar)


def weekly_fact_incremental_refresh(spark: SparkSession, root: str, dates: list[dt.date],
                                    out_root: str | None = None) -> DataFrame:
    """The weekly fact with one row per key, brought to each of ``dates`` in turn."""
    published = published_weeks.PublishedWeeks(spark, out_root or scratch_path(spark, "published_weeks"))
    for day in dates:
        published.refresh(known_sources(spark, root), _as_date(day))
    return published.table()


def checked_batch_release(spark: SparkSession, root: str, as_of=None, landing_root: str | None = None,
                          staging_root: str | None = None) -> DataFrame:
    """Release the snapshots of ``as_of`` to the landing root unless they lost history."""
    run = scratch_path(spark, "release")
    desk = releases.Releases(spark, landing_root or f"{run}/landing", staging_root or f"{run}/staging")
    return desk.release(source_frames(spark, root), _as_date(as_of))


def stock_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units received and missing per fiscal month and store, from stock, sales and waste."""
    t = Tables(spark, root)
    return stock_flow.stock_movement_reconciliation(t.sales, t.inventory, t.calendar)


def lost_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue lost to stock-outs per fiscal week and store."""
    t = Tables(spark, root)
    return stock_flow.lost_sales_estimate(t.sales, t.inventory, t.calendar)


def reporting_star(spark: SparkSession, root: str, database: str = "reporting", path: str | None = None) -> DataFrame:
    """Publish the weekly fact, its dimensions and their view in the catalog."""
    t = Tables(spark, root)
    tables = star.star(t.sales, t.inventory, t.calendar, t.stores, t.products)
    return star.publish(spark, tables, database, path or scratch_path(spark, "star"))


def distinct_counts_any_period(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]],
                               summary_root: str | None = None) -> DataFrame:
    """Distinct baskets and products per period and store, from stored daily summaries."""
    counts = period_counts.PeriodCounts(spark, summary_root or scratch_path(spark, "period_counts"))
    counts.add(Tables(spark, root).sales, "history")
    return counts.answer(periods)


def saved_sql_reports(spark: SparkSession, root: str, reports: dict[str, str], database: str = "reports",
                      path: str | None = None) -> DataFrame:
    """Run saved SQL texts over calendar, inventory, product, sales and store, and publish each result."""
    tables = vars(source_frames(spark, root))
    return saved_reports.run_reports(spark, tables, reports, database, path or scratch_path(spark, "reports"))


def missing_snapshot_recovery(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Export the snapshots that incomplete landing batches lack, each cut at its batch's date."""
    run = scratch_path(spark, "recovery")
    return recovery.recover_missing_snapshots(spark, Tables(spark, root).landing, source_frames(spark, root),
                                              landing_root or f"{run}/landing", f"{run}/staging")


def store_upload_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a store's sales are missing or far from usual."""
    t = Tables(spark, root)
    return quality.store_upload_alerts(t.sales, t.calendar)


def month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each store at the end of every fiscal month, in units and at cost."""
    t = Tables(spark, root)
    return stock_flow.month_end_stock_value(t.sales, t.inventory, t.calendar)


def revenue_change_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Revenue change of each category and fiscal quarter against the year before, by cause."""
    t = Tables(spark, root)
    return trends.revenue_change_bridge(t.sales, t.calendar, t.products)


def stock_transfer_plan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Units to move between stores at ``as_of`` (today by default) before anything is ordered."""
    t = Tables(spark, root)
    return stock_policy.stock_transfer_plan(t.sales, t.inventory, _as_date(as_of))


def reorder_policy_replay(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Lost sales and stock held had stores ordered by each of several policies."""
    return stock_policy.reorder_policy_replay(Tables(spark, root).sales, _as_date(first), _as_date(last))
