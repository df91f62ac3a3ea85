"""Data-quality audits of the source tables.

Every audit is one aggregation (or one join and an aggregation) over whole
tables; nothing is sampled.  Declared limits come from ``schemas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.joins import broadcast_if_small
from stockroom.functions.numeric import MONEY
from stockroom.functions.rows import replicate_rows
from stockroom.operators.sales_reports import hhmmss_parts

SALES_COLUMNS = [f.name for f in schemas.SALES.fields]


def schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared NOT NULL and varchar(n) limit, per table and column.

    ``tables`` maps table names (``stores``, ``calendar_days``) to DataFrames.
    Lengths are counted in Unicode code points, blanks included; a null
    never breaks a length limit.  One aggregation per table, then unpivoted.
    """
    parts = []
    for table, df in tables.items():
        checks = []
        for col in schemas.NOT_NULL.get(table, []):
            checks.append((col, "not_null", None,
                           F.count(F.when(F.col(col).isNull(), 1))))
        for col, limit in schemas.VARCHAR_LIMITS.get(table, []):
            checks.append((col, "max_length", limit,
                           F.count(F.when(F.char_length(col) > limit, 1))))
        if not checks:
            continue
        counts = df.agg(*[c[3].alias(f"v{i}") for i, c in enumerate(checks)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c[0]).alias("column_name"),
                     F.lit(c[1]).alias("rule"), F.lit(c[2]).cast("bigint").alias("max_length"),
                     F.col(f"v{i}").alias("violations"))
            for i, c in enumerate(checks)]))
        parts.append(counts.select(stack.alias("s")).select("s.*"))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys_audit(sales: DataFrame, inventory: DataFrame, stores: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Fact rows whose store or product key is null or unknown to its dimension."""
    dims = {"store_key": stores, "prod_key": products}
    parts = []
    for table, fact in (("pos_sales", sales), ("inventory", inventory)):
        for key, dim in dims.items():
            known = broadcast_if_small(
                dim.where(F.col(key).isNotNull()).select(key).distinct()
                .withColumn("_known", F.lit(True)))
            per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            marked = per_key.join(known, key, "left")
            orphan = F.col(key).isNotNull() & F.col("_known").isNull()
            parts.append(marked.agg(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
                F.count(F.when(orphan, 1)).alias("orphan_keys")))
    return reduce(DataFrame.unionByName, parts)


def off_calendar_dates_audit(sales: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose date is null or not a calendar date (dropped by every weekly job)."""
    cal = broadcast_if_small(calendar.select("cal_dt").distinct().withColumn("_in", F.lit(True)), bounded_by=calendar)
    parts = []
    for table, df, col in (("pos_sales", sales, "trans_dt"), ("inventory", inventory, "cal_dt")):
        per_day = df.groupBy(F.col(col).alias("cal_dt")).agg(F.count(F.lit(1)).alias("n"))
        marked = per_day.join(cal, "cal_dt", "left")
        off = F.col("cal_dt").isNotNull() & F.col("_in").isNull()
        parts.append(marked.agg(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("cal_dt").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).alias("off_rows"),
            F.count(F.when(off, 1)).alias("off_dates"),
            F.min(F.when(off, F.col("cal_dt"))).alias("min_off_dt"),
            F.max(F.when(off, F.col("cal_dt"))).alias("max_off_dt")))
    return reduce(DataFrame.unionByName, parts)


def line_copies(sales: DataFrame) -> DataFrame:
    """Each distinct sales line (all twelve columns, nulls equal) with its number of copies."""
    return sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Sales lines that occur more than once with identical values, with their copy count."""
    return line_copies(sales).where(F.col("copies") > 1)


def dedupe_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, removed)``: one copy of each distinct line, and the other copies.

    Lines differing in any column are all kept.  ``removed`` repeats a line
    (copies - 1) times, so kept + removed has as many rows as the input.
    """
    return split_copies(line_copies(sales))


def split_copies(copies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, removed)`` from the output of ``line_copies``."""
    kept = copies.select(*SALES_COLUMNS)
    extra = copies.where(F.col("copies") > 1).select(*SALES_COLUMNS, (F.col("copies") - 1).alias("_n"))
    return kept, replicate_rows(extra, "_n")


REASONS = ["null_key", "off_calendar", "unknown_store", "unknown_product", "null_measure", "zero_qty"]


def label_invalid_sales(sales: DataFrame, calendar: DataFrame, stores: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Every sales line with ``reasons``: the rules it breaks, in a fixed order,
    empty when valid.  Negative quantities (returns) are valid."""
    def known(df, key, alias):
        keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct()
        return broadcast_if_small(keys.withColumn(f"{alias}_ok", F.lit(True)))

    lines = (sales
             .join(known(calendar, "cal_dt", "_d"), F.col("trans_dt") == F.col("_d"), "left")
             .join(known(stores, "store_key", "_s"), F.col("store_key") == F.col("_s"), "left")
             .join(known(products, "prod_key", "_p"), F.col("prod_key") == F.col("_p"), "left"))
    rules = [
        F.col("trans_id").isNull() | F.col("store_key").isNull() | F.col("prod_key").isNull()
        | F.col("trans_dt").isNull(),
        F.col("trans_dt").isNotNull() & F.col("_d_ok").isNull(),
        F.col("store_key").isNotNull() & F.col("_s_ok").isNull(),
        F.col("prod_key").isNotNull() & F.col("_p_ok").isNull(),
        F.col("sales_qty").isNull() | F.col("sales_amt").isNull(),
        F.coalesce(F.col("sales_qty") == 0, F.lit(False)),
    ]
    reasons = F.filter(F.array(*[F.when(r, F.lit(name)) for name, r in zip(REASONS, rules)]),
                       lambda x: x.isNotNull())
    return lines.select(*SALES_COLUMNS, reasons.alias("reasons"))


def sales_amount_consistency(sales: DataFrame) -> DataFrame:
    """Lines whose amount differs by more than 0.01 from quantity x price - discount."""
    lines = sales.where(F.col("sales_qty").isNotNull() & F.col("sales_price").isNotNull()
                        & F.col("sales_amt").isNotNull())
    expected = F.round(F.col("sales_qty") * F.col("sales_price")
                       - F.coalesce(F.col("discount"), F.lit(0).cast(MONEY)), 2).cast(MONEY)
    out = lines.withColumn("expected_amt", expected).withColumn(
        "diff", (F.col("sales_amt") - F.col("expected_amt")).cast(MONEY))
    return out.where(F.abs("diff") > 0.01).select(
        "trans_id", "store_key", "prod_key", "trans_dt", "sales_qty", "sales_price", "discount",
        "sales_amt", "expected_amt", "diff")


def trans_time_validation(sales: DataFrame) -> DataFrame:
    """Per store, lines whose hhmmss time of day is missing or impossible, and
    the earliest and latest valid time."""
    _, _, _, valid = hhmmss_parts()
    t = F.col("trans_time")
    return sales.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(t.isNull(), 1)).alias("null_times"),
        F.count(F.when(t.isNotNull() & ~valid, 1)).alias("invalid_times"),
        F.min(F.when(valid, t)).alias("earliest"),
        F.max(F.when(valid, t)).alias("latest"))


def calendar_validation(calendar: DataFrame, day: str = "6") -> DataFrame:
    """Checks each fiscal week of the calendar: seven rows on seven consecutive
    distinct dates, exactly one week-end row which is the last date, and no
    overlap with another week's date range."""
    weeks = calendar.groupBy("yr_wk_num").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.countDistinct("cal_dt").alias("distinct_days"),
        F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"),
        F.count(F.when(F.trim("day_of_wk_num") == day, 1)).alias("week_end_rows"),
        F.max(F.when(F.trim("day_of_wk_num") == day, F.col("cal_dt"))).alias("_we_dt"))
    # Overlap: weeks sorted by first date; a week overlaps when it starts on or
    # before the latest end of all earlier weeks, or ends on or after the
    # earliest start of all later weeks.  One row per week, so one window
    # partition of about 52 rows a year.
    order = Window.orderBy("first_dt", "last_dt", F.col("yr_wk_num").asc_nulls_first())
    before = F.max("last_dt").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("first_dt").over(order.rowsBetween(1, Window.unboundedFollowing))
    weeks = weeks.withColumn("_prev_end", before).withColumn("_next_start", after)
    overlaps = (F.coalesce(F.col("first_dt") <= F.col("_prev_end"), F.lit(False))
                | F.coalesce(F.col("last_dt") >= F.col("_next_start"), F.lit(False)))
    valid = ((F.col("day_rows") == 7) & (F.col("distinct_days") == 7)
             & (F.datediff("last_dt", "first_dt") == 6) & (F.col("week_end_rows") == 1)
             & F.coalesce(F.col("_we_dt") == F.col("last_dt"), F.lit(False)) & ~overlaps)
    return weeks.select("yr_wk_num", "day_rows", "distinct_days", "first_dt", "last_dt",
                        "week_end_rows", valid.alias("is_valid"))


def store_upload_alerts(sales: DataFrame, calendar: DataFrame, weeks: int = 8) -> DataFrame:
    """Days on which a store's sales are missing, or below half or above twice the usual.

    Usual is the median revenue of the same weekday in the ``weeks`` weeks before (an even
    number); days without lines count as zero.  A store is checked on every calendar date
    once it has that much history, also after its last sale.

    Each day of sales is sent to the dates that look back on it.  A date that none reaches
    has nothing usual to compare with, so no table of all stores and dates is needed.
    """
    daily = sales.where("store_key is not null and trans_dt is not null").groupBy("store_key", "trans_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales_amt"), F.lit(0)).cast(MONEY).alias("revenue"))
    opened = F.min("trans_dt").over(Window.partitionBy("store_key"))
    seen = daily.withColumn("_from", F.date_add(opened, 7 * weeks)).withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    today = F.col("_back") == 0
    days = seen.groupBy("store_key", F.date_add("trans_dt", 7 * F.col("_back")).alias("cal_dt"), "_from").agg(
        F.coalesce(F.sum(F.when(today, F.col("lines"))), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(today, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("revenue"),
        F.collect_list(F.when(~today, F.col("revenue"))).alias("_past")).where("cal_dt >= _from")
    none = F.array_repeat(F.lit(0).cast(MONEY), weeks - F.size("_past"))
    past = F.sort_array(F.concat("_past", none))
    # Twice the median, so that comparisons stay exact.
    twice = (past[weeks // 2 - 1] + past[weeks // 2]).cast(MONEY)
    alert = (F.when(F.col("lines") == 0, "missing").when(4 * F.col("revenue") < F.col("_twice"), "low")
             .when(F.col("revenue") > F.col("_twice"), "high"))
    dates = broadcast_if_small(calendar.select("cal_dt").distinct(), bounded_by=calendar)
    return days.join(dates, "cal_dt", "left_semi").withColumn("_twice", twice).where("_twice > 0").select(
        "cal_dt", "store_key", alert.alias("alert"), "lines", "revenue",
        (F.col("_twice").cast("double") / 2).alias("usual")).where("alert is not null")
