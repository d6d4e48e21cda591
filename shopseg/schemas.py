"""Explicit schemas and the fixed feature order."""

from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("sales_qty", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

PARTNER_SALES_SCHEMA = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales_qty", T.DoubleType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
    T.StructField("encoded_at", T.TimestampType()),
])

SEGMENTS_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("latent_cluster", T.IntegerType()),
    T.StructField("latent_cluster_strength", T.DoubleType()),
    T.StructField("raw_cluster", T.IntegerType()),
    T.StructField("raw_cluster_strength", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

ATTRIBUTES_SCHEMA = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("shop_format", T.StringType()),
    T.StructField("shop_size", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCALER_SCHEMA = T.StructType([
    T.StructField("feature_pos", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("tensor", T.StringType()),
    T.StructField("dims", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

MONTHS = list(range(1, 13))
SALES_PROFILE = [f"avg_sales_qty_month_{m}" for m in MONTHS]
ASSORTMENT_PROFILE = [f"avg_unique_products_month_{m}" for m in MONTHS]
# The 29 behaviour features in their fixed vector order.
FEATURES = SALES_PROFILE + ASSORTMENT_PROFILE + [
    "cv_monthly_sales_qty",
    "cv_monthly_unique_products",
    "monthly_sales_entropy",
    "median_yoy_sales_growth",
    "median_yoy_spread_growth",
]

FEATURES_SCHEMA = T.StructType(
    [T.StructField("shop_id", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in FEATURES]
)

SNAPSHOTS_SCHEMA = T.StructType([T.StructField("as_of", T.DateType())] + FEATURES_SCHEMA.fields)
