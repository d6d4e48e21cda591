"""The 29 behaviour features of a shop, built from its monthly rollup.

Plan shape: usable sales rows are shuffled by (shop, year, month) and become one
row each, so a shop with a huge share of the raw rows is spread over tasks by
month and still yields at most one row per month. That small
monthly table is hash-partitioned by shop once; every later window, group and
join is keyed by shop_id and reuses this partitioning without another exchange.

Features (missing months are absent, never zeros):

* ``avg_sales_qty_month_m`` / ``avg_unique_products_month_m``: mean over the
  shop's observed months with calendar month m, rounded to 2 decimals half to
  even on the double, 0 when the shop never had such a month.
* ``cv_monthly_sales_qty`` / ``cv_monthly_unique_products``: sample standard
  deviation / mean when the mean is positive, else 0 (null for a single month).
* ``monthly_sales_entropy``: sum of ``-p ln p`` of the monthly shares divided
  by ``ln k``, k the number of distinct calendar months (0 when k <= 1).
* ``median_yoy_sales_growth`` / ``median_yoy_spread_growth``: median of the
  year-over-year rates against the previous observed year, infinities taking
  part; a non-finite median or no rate gives 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.functions import entropy_term, finite_or_zero, guarded_ratio, months_since_epoch_utc, round2
from shopseg.operators.activity import eligibility_condition
from shopseg.schemas import ASSORTMENT_PROFILE, FEATURES, MONTHS, SALES_PROFILE

INF = float("inf")
#: Sales rows that one task sorts; tasks of a very long history get more, but no more than MOST_ROWS_PER_TASK.
ROWS_PER_TASK, MOST_ROWS_PER_TASK = 200_000, 4_000_000
#: Rows for up to so many tasks are written straight to files; for more, each scan task sorts all its rows in memory.
DIRECT_TASKS = 200


def tasks_for(rows: DataFrame) -> int:
    """Tasks to divide sales rows among, so that the memory of each one doesn't grow with the history."""
    n = rows.count()
    # With a single one, the steps by month and by shop would run, and sort, together.
    return max(2, min(DIRECT_TASKS, math.ceil(n / ROWS_PER_TASK)), math.ceil(n / MOST_ROWS_PER_TASK))


def monthly_rollup(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Total quantity (0 if all null) and exact distinct products per observed shop-month.

    Rows travel once, to their shop-month, and are counted there in product order. Hash tables
    of products would hold nearly every row of a scan task, as products seldom repeat within it.
    Without ``tasks`` the rows are counted first.
    """
    month = ["shop_id", "year", "month"]
    valid = valid.select(*month, "product_id", "sales_qty").repartition(tasks or tasks_for(valid), *month)
    products = Window.partitionBy(*month).orderBy("product_id")
    repeated = F.col("product_id").eqNullSafe(F.lag("product_id").over(products))
    return (valid.select(*month, "product_id", "sales_qty", repeated.alias("_repeated")).groupBy(*month)
            .agg(F.coalesce(F.sum("sales_qty"), F.lit(0.0)).alias("monthly_sales_qty"),
                 F.count(F.when(~F.col("_repeated"), F.col("product_id"))).alias("monthly_unique_products")))


def by_shop(monthly: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition a shop-keyed table once so later shop-keyed steps add no exchange."""
    return monthly.repartition(tasks, "shop_id") if tasks else monthly.repartition("shop_id")


def monthly_by_shop(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """The monthly rollup, hash-partitioned by shop."""
    tasks = tasks or tasks_for(valid)
    return by_shop(monthly_rollup(valid, tasks), tasks)


def with_sales_share(monthly: DataFrame) -> DataFrame:
    """Adds ``share``: the month's quantity over the shop's all-time total (0 unless total > 0)."""
    total = F.sum("monthly_sales_qty").over(Window.partitionBy("shop_id"))
    return monthly.withColumn("share", guarded_ratio(F.col("monthly_sales_qty"), total))


def monthly_profile(monthly: DataFrame) -> DataFrame:
    """One row per shop: seasonal profiles, variability and both entropy variants.

    ``monthly_sales_entropy`` divides by ln(distinct calendar months);
    ``entropy_by_period`` divides by ln(observed year-months) instead.
    """
    q = F.col("monthly_sales_qty")
    u = F.col("monthly_unique_products").cast("double")
    m = F.col("month")
    aggs = []
    for k, name in zip(MONTHS, SALES_PROFILE):
        aggs.append(F.avg(F.when(m == k, q)).alias(name))
    for k, name in zip(MONTHS, ASSORTMENT_PROFILE):
        aggs.append(F.avg(F.when(m == k, u)).alias(name))
    aggs += [
        F.avg(q).alias("_mean_q"), F.stddev_samp(q).alias("_std_q"),
        F.avg(u).alias("_mean_u"), F.stddev_samp(u).alias("_std_u"),
        F.sum(entropy_term(F.col("share"))).alias("_entropy_sum"),
        # distinct calendar months as the popcount of a 12-bit mask: no distinct aggregate
        F.bit_count(F.bit_or(F.expr("shiftleft(1, month)"))).alias("_calendar_months"),
        F.count(F.lit(1)).alias("_periods"),
    ]
    agg = with_sales_share(monthly).groupBy("shop_id").agg(*aggs)
    k = F.col("_calendar_months")
    n = F.col("_periods")
    return agg.select(
        "shop_id",
        *[F.coalesce(round2(F.col(c)), F.lit(0.0)).alias(c) for c in SALES_PROFILE + ASSORTMENT_PROFILE],
        F.when(F.col("_mean_q") > 0, F.col("_std_q") / F.col("_mean_q")).otherwise(F.lit(0.0))
        .alias("cv_monthly_sales_qty"),
        F.when(F.col("_mean_u") > 0, F.col("_std_u") / F.col("_mean_u")).otherwise(F.lit(0.0))
        .alias("cv_monthly_unique_products"),
        F.when(k <= 1, F.lit(0.0)).otherwise(F.col("_entropy_sum") / F.log(k.cast("double")))
        .alias("monthly_sales_entropy"),
        F.when(n <= 1, F.lit(0.0)).otherwise(F.col("_entropy_sum") / F.log(n.cast("double")))
        .alias("entropy_by_period"),
    )


def yearly_rollup(monthly: DataFrame) -> DataFrame:
    """Per (shop, year): total quantity, mean monthly distinct products, active months."""
    return (monthly.groupBy("shop_id", "year")
            .agg(F.sum("monthly_sales_qty").alias("yearly_sales_qty"),
                 F.avg(F.col("monthly_unique_products").cast("double")).alias("yearly_avg_unique_products"),
                 F.count(F.lit(1)).alias("active_months")))


def growth_rate(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1``; with ``prev = 0``: +inf, -inf or null by the sign of ``cur``.

    The zero branch is written out: ANSI division would raise, and try_divide
    would drop the infinity that must take part in the median.
    """
    return (F.when(prev.isNull(), F.lit(None).cast("double"))
            .when(prev == 0, F.when(cur > 0, F.lit(INF)).when(cur < 0, F.lit(-INF)))
            .otherwise(cur / prev - F.lit(1.0)))


def yoy_growth(yearly: DataFrame) -> DataFrame:
    """Growth against the shop's previous observed year (gap years are jumped)."""
    w = Window.partitionBy("shop_id").orderBy("year")
    return yearly.select(
        "*",
        growth_rate(F.col("yearly_sales_qty"), F.lag("yearly_sales_qty").over(w)).alias("yoy_sales_growth"),
        growth_rate(F.col("yearly_avg_unique_products"),
                    F.lag("yearly_avg_unique_products").over(w)).alias("yoy_spread_growth"),
    )


def growth_and_activity(growth: DataFrame) -> DataFrame:
    """Per shop: median growth rates (non-finite -> 0) and the activity metrics."""
    agg = growth.groupBy("shop_id").agg(
        F.median("yoy_sales_growth").alias("_med_s"),
        F.median("yoy_spread_growth").alias("_med_u"),
        F.sum("active_months").cast("bigint").alias("total_active_months"),
        F.count(F.lit(1)).alias("_active_years"),
    )
    return agg.select(
        "shop_id",
        finite_or_zero(F.col("_med_s")).alias("median_yoy_sales_growth"),
        finite_or_zero(F.col("_med_u")).alias("median_yoy_spread_growth"),
        "total_active_months",
        (F.col("total_active_months") / F.col("_active_years")).cast("double")
        .alias("avg_active_months_per_year"),
    )


def behaviour_table(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """All shops with usable rows: 29 features, the period-normalised entropy and activity.

    One shuffle of pre-aggregated rows to the (shop, year, month) grain, one
    of the small monthly table by shop, then everything runs inside the shop
    partition: windows give the share, the yearly totals, the previous
    observed year's totals and the median growth rates, and one hash
    aggregate per shop gathers them. No join; without ``tasks`` the rows are
    counted first (see ``tasks_for``).
    """
    return behaviour_from_monthly(monthly_by_shop(valid, tasks))


def behaviour_from_monthly(monthly: DataFrame) -> DataFrame:
    """The behaviour table from a monthly rollup (one row per observed shop-month).

    The first window sorts each shop's months by time; the others take them in that order, so a task holds one sort.
    """
    q = F.col("monthly_sales_qty")
    u = F.col("monthly_unique_products").cast("double")
    m = F.col("month")
    shop_w = Window.partitionBy("shop_id")
    year_w = Window.partitionBy("shop_id", "year")
    first = F.row_number().over(year_w.orderBy("month")) == 1
    rows = (monthly.withColumn("_first", first)
            .withColumn("_yq", F.when(F.col("_first"), F.sum(q).over(year_w)))
            .withColumn("_yu", F.when(F.col("_first"), F.avg(u).over(year_w))))
    before = shop_w.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_gq", growth_rate(F.col("_yq"), F.last("_yq", ignorenulls=True).over(before)))
            .withColumn("_gu", growth_rate(F.col("_yu"), F.last("_yu", ignorenulls=True).over(before))))
    rows = (rows.withColumn("_gq", F.when(F.col("_first"), F.col("_gq")))
            .withColumn("_gu", F.when(F.col("_first"), F.col("_gu"))))
    rows = with_sales_share(rows.withColumns({"_med_q": F.median("_gq").over(shop_w), "_med_u": F.median("_gu").over(shop_w)}))
    aggs = [F.avg(F.when(m == k, q)).alias(name) for k, name in zip(MONTHS, SALES_PROFILE)]
    aggs += [F.avg(F.when(m == k, u)).alias(name) for k, name in zip(MONTHS, ASSORTMENT_PROFILE)]
    aggs += [
        F.avg(q).alias("_mean_q"), F.stddev_samp(q).alias("_std_q"),
        F.avg(u).alias("_mean_u"), F.stddev_samp(u).alias("_std_u"),
        F.sum(entropy_term(F.col("share"))).alias("_entropy_sum"),
        # distinct calendar months as the popcount of a 12-bit mask: no distinct aggregate
        F.bit_count(F.bit_or(F.expr("shiftleft(1, month)"))).alias("_calendar_months"),
        F.count(F.lit(1)).alias("_periods"),
        F.count(F.when(F.col("_first"), F.lit(1))).alias("_years"),
        F.first("_med_q").alias("_med_q"), F.first("_med_u").alias("_med_u"),
    ]
    agg = rows.groupBy("shop_id").agg(*aggs)
    k = F.col("_calendar_months")
    n = F.col("_periods")
    return agg.select(
        "shop_id",
        *[F.coalesce(round2(F.col(c)), F.lit(0.0)).alias(c) for c in SALES_PROFILE + ASSORTMENT_PROFILE],
        F.when(F.col("_mean_q") > 0, F.col("_std_q") / F.col("_mean_q")).otherwise(F.lit(0.0))
        .alias("cv_monthly_sales_qty"),
        F.when(F.col("_mean_u") > 0, F.col("_std_u") / F.col("_mean_u")).otherwise(F.lit(0.0))
        .alias("cv_monthly_unique_products"),
        F.when(k <= 1, F.lit(0.0)).otherwise(F.col("_entropy_sum") / F.log(k.cast("double")))
        .alias("monthly_sales_entropy"),
        F.when(n <= 1, F.lit(0.0)).otherwise(F.col("_entropy_sum") / F.log(n.cast("double")))
        .alias("entropy_by_period"),
        finite_or_zero(F.col("_med_q")).alias("median_yoy_sales_growth"),
        finite_or_zero(F.col("_med_u")).alias("median_yoy_spread_growth"),
        n.cast("bigint").alias("total_active_months"),
        (n / F.col("_years")).cast("double").alias("avg_active_months_per_year"),
    )


def shop_features(valid: DataFrame, eligible_only: bool = False, min_tenure_years: float = 1,
                  min_avg_active_months_per_year: float = 6, tasks: int | None = None) -> DataFrame:
    """``shop_id`` and the 29 features, optionally for eligible shops only.

    Each shop's features depend only on its own rows, so filtering on
    eligibility after the per-shop aggregate equals restricting the rows first,
    and saves a second pass over the raw history.
    """
    return select_features(behaviour_table(valid, tasks), eligible_only, min_tenure_years,
                           min_avg_active_months_per_year)


def select_features(table: DataFrame, eligible_only: bool = False, min_tenure_years: float = 1,
                    min_avg_active_months_per_year: float = 6) -> DataFrame:
    """``shop_id`` and the 29 features of a behaviour table, optionally eligible shops only."""
    if eligible_only:
        table = table.filter(eligibility_condition(min_tenure_years, min_avg_active_months_per_year))
    return table.select("shop_id", *FEATURES)


def monthly_snapshots(valid: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The monthly rollup as known on 1 January (UTC) of each year: rows loaded on or after that day are unknown.

    Rows travel once, to their shop-month. There, quantities and newly seen products are added up
    over the snapshots that first know them; each total then holds until the next one.
    """
    loaded_year = F.floor((months_since_epoch_utc(F.col("loaded_at")) - 1) / 12).cast("int")
    month = ["shop_id", "year", "month"]
    products = Window.partitionBy(*month).orderBy("product_id", "known_from")
    repeated = F.col("product_id").eqNullSafe(F.lag("product_id").over(products))
    steps = (valid.select(*month, "product_id", "sales_qty", F.greatest(loaded_year + 1, F.lit(first_year)).alias("known_from"))
             .filter(F.col("known_from") <= last_year).withColumn("_repeated", repeated)
             .groupBy(*month, "known_from")
             .agg(F.sum("sales_qty").alias("qty"), F.count(F.when(~F.col("_repeated"), F.col("product_id"))).alias("new_products")))
    known = Window.partitionBy(*month).orderBy("known_from")
    until = F.coalesce(F.lead("known_from").over(known) - 1, F.lit(last_year))
    totals = steps.select(*month, "known_from", until.alias("until"),
                          F.coalesce(F.sum("qty").over(known), F.lit(0.0)).alias("monthly_sales_qty"),
                          F.sum("new_products").over(known).alias("monthly_unique_products"))
    return totals.select(F.explode(F.sequence("known_from", "until")).alias("snapshot"), *month, "monthly_sales_qty",
                         "monthly_unique_products").withColumn("as_of", F.make_date("snapshot", F.lit(1), F.lit(1))).drop("snapshot")


def feature_snapshots(valid: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``as_of``, ``shop_id`` and the 29 features of the shops eligible on 1 January of each year."""
    monthly = monthly_snapshots(valid, first_year, last_year)
    # A shop at one date is an entity of its own; the pair takes the place of the shop id.
    entities = monthly.withColumn("shop_id", F.struct("as_of", "shop_id")).drop("as_of")
    table = select_features(behaviour_from_monthly(by_shop(entities)), eligible_only=True)
    return table.select("shop_id.*", *FEATURES)
