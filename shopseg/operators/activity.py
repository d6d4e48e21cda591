"""Activity and eligibility: which shops have enough history to be segmented.

An active period is a distinct (shop, year, month) with any usable row,
whatever its quantity. Tenure counts active months, not elapsed time, and the
yearly average runs over active years only (gap years do not count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_periods(valid: DataFrame) -> DataFrame:
    """Distinct (shop_id, year, month); map-side partial aggregation before the shuffle."""
    return valid.select("shop_id", "year", "month").distinct()


def yearly_activity(periods: DataFrame) -> DataFrame:
    """Active months per (shop_id, year) from distinct periods (or from a monthly rollup)."""
    return (periods.groupBy("shop_id", "year")
            .agg(F.count(F.lit(1)).alias("active_months")))


def activity_metrics(yearly: DataFrame) -> DataFrame:
    """Total active months and the mean active months per active year, per shop."""
    return (yearly.groupBy("shop_id")
            .agg(F.sum("active_months").cast("bigint").alias("total_active_months"),
                 F.count(F.lit(1)).alias("active_years"))
            .select("shop_id", "total_active_months",
                    (F.col("total_active_months") / F.col("active_years"))
                    .cast("double").alias("avg_active_months_per_year")))


def eligibility_condition(min_tenure_years: float = 1, min_avg_active_months_per_year: float = 6):
    """Both bounds inclusive."""
    return ((F.col("total_active_months") >= F.lit(12 * min_tenure_years))
            & (F.col("avg_active_months_per_year") >= F.lit(float(min_avg_active_months_per_year))))


def eligible_shops(metrics: DataFrame, min_tenure_years: float = 1,
                   min_avg_active_months_per_year: float = 6) -> DataFrame:
    return (metrics.filter(eligibility_condition(min_tenure_years, min_avg_active_months_per_year))
            .select("shop_id"))


def restrict_to_shops(rows: DataFrame, shops: DataFrame, key: str = "shop_id") -> DataFrame:
    """Rows whose key is in ``shops`` (a left semi join).

    The join is left to Catalyst and AQE: the shop list is broadcast only when
    its measured size at run time is under the broadcast threshold, and a hot
    shop on the row side is split by AQE's skew-join handling otherwise.
    """
    return rows.join(shops.select(key), on=key, how="left_semi")


def threshold_sweep(metrics: DataFrame, tenure_years=(1, 2, 3),
                    avg_months=(3.0, 3.5, 6.0, 9.0, 12.0)) -> DataFrame:
    """Eligible-shop counts for a grid of thresholds, in one pass over the metrics.

    Each grid point is a conditional count in a single aggregate; the one result
    row is then unpacked into one row per grid point.
    """
    grid = [(int(t), float(a)) for t in tenure_years for a in avg_months]
    aggs = [F.count(F.lit(1)).alias("n_shops")]
    for i, (t, a) in enumerate(grid):
        aggs.append(F.count(F.when(eligibility_condition(t, a), F.lit(1))).alias(f"n_{i}"))
    counts = metrics.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).cast("int").alias("min_tenure_years"),
                 F.lit(a).cast("double").alias("min_avg_active_months_per_year"),
                 F.col(f"n_{i}").cast("bigint").alias("n_eligible"),
                 F.col("n_shops").cast("bigint").alias("n_shops"))
        for i, (t, a) in enumerate(grid)])
    return counts.select(F.inline(rows))
