"""Data-quality views of the sales history: repeated keys, arrival lag, per-file profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.functions import months_since_epoch_utc
from shopseg.sources.sales import valid_condition

# log2 of the register count of the HLL sketches behind the approximate counts:
# relative standard error about 1.04 / sqrt(2^k); small sets are kept exactly.
HLL_LG_K_PRODUCTS = 16
HLL_LG_K_SHOPS = 18


def repeated_keys(valid: DataFrame) -> DataFrame:
    """(shop, product, year, month) delivered more than once; corrections show as several quantities."""
    return (valid.filter(F.col("product_id").isNotNull())
            .groupBy("shop_id", "product_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("sales_qty").alias("n_distinct_qty"),
                 F.coalesce(F.sum("sales_qty"), F.lit(0.0)).alias("total_qty"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("n_rows") >= 2))


def with_lag_months(valid: DataFrame) -> DataFrame:
    """Adds ``lag_months``: months between the sales period and the load (UTC)."""
    return valid.withColumn(
        "lag_months",
        (months_since_epoch_utc(F.col("loaded_at")) - (F.col("year") * 12 + F.col("month"))).cast("int"))


def arrival_lag_histogram(valid: DataFrame) -> DataFrame:
    return (with_lag_months(valid).groupBy("year", "month", "lag_months")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def source_file_quality(sales: DataFrame) -> DataFrame:
    """One row per delivery file over all raw rows (partial aggregation absorbs a hot file)."""
    qty = F.col("sales_qty")
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~valid_condition(), F.lit(1))).alias("n_rejected"),
        F.count(F.when(qty.isNull() | F.isnan(qty), F.lit(1))).alias("n_null_qty"),
        F.count(F.when(qty < 0, F.lit(1))).alias("n_negative_qty"),
        F.count(F.when(F.col("product_id").isNull(), F.lit(1))).alias("n_null_product"),
        F.min("loaded_at").alias("min_loaded_at"),
        F.max("loaded_at").alias("max_loaded_at"))


def approx_monthly_rollup(valid: DataFrame) -> DataFrame:
    """Monthly rollup with a mergeable HLL sketch in place of the exact distinct count.

    One aggregation (no second shuffle over distinct products); the sketch is
    exact for small sets and about 0.4% off for large ones.
    """
    return (valid.groupBy("shop_id", "year", "month")
            .agg(F.coalesce(F.sum("sales_qty"), F.lit(0.0)).alias("monthly_sales_qty"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("product_id", HLL_LG_K_PRODUCTS))
                 .cast("bigint").alias("approx_unique_products")))


def approx_active_shops_by_month(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("year", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("shop_id", HLL_LG_K_SHOPS))
                 .cast("bigint").alias("approx_active_shops")))
