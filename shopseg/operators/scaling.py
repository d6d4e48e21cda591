"""Robust scaling: centre on the median, divide by the interquartile range.

Quantiles interpolate linearly at zero-based rank q(n - 1) over non-null
values; a zero range becomes 1 and nulls pass through. The fitted scaler is a
small table ``(feature_pos, feature, center, scale)`` saved as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators.stats import approx_quantiles, exact_quantiles
from shopseg.schemas import SCALER_SCHEMA


def long_features(table: DataFrame, features: list[str], key: str = "shop_id") -> DataFrame:
    """Unpivot wide feature columns to ``(key, feature_pos, feature, value)``."""
    rows = F.array(*[F.struct(F.lit(i + 1).cast("int").alias("feature_pos"), F.lit(name).alias("feature"),
                              F.col(name).cast("double").alias("value"))
                     for i, name in enumerate(features)])
    return table.select(key, F.inline(rows))


def fit_robust_scaler(table: DataFrame, features: list[str], exact: bool = True,
                      accuracy: int = 10_000) -> DataFrame:
    """Scaler parameters, one row per feature (none when the table is empty)."""
    long = long_features(table, features)
    probs = [0.25, 0.5, 0.75]
    if exact:
        q = exact_quantiles(long, ["feature_pos", "feature"], "value", probs, accuracy=accuracy)
    else:
        q = approx_quantiles(long, ["feature_pos", "feature"], "value", probs, accuracy=accuracy)
    iqr = F.col("q2") - F.col("q0")
    return q.select(F.col("feature_pos").cast("int"), "feature", F.col("q1").alias("center"),
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


#: Size of a quantile sketch: ranks read from it are off by about 0.4 % of the rows.
SKETCH_SIZE = 800


def feature_sketches(table: DataFrame, features: list[str], key: str = "shop_id") -> DataFrame:
    """One quantile sketch per feature over its non-null values: feature_pos, feature, sketch.

    A few kilobytes each, whatever the table's size; stored, they stand for the rows when a scaler is refitted.
    """
    return (long_features(table, features, key).filter(F.col("value").isNotNull()).groupBy("feature_pos", "feature")
            .agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))


def scaler_from_sketches(sketches: DataFrame) -> DataFrame:
    """Scaler parameters from any number of sketches per feature, with the number of values behind them, ``n_rows``."""
    merged = sketches.groupBy("feature_pos", "feature").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    low, middle, high = (F.kll_sketch_get_quantile_double("sketch", F.lit(rank)) for rank in (0.25, 0.5, 0.75))
    return merged.select("feature_pos", "feature", middle.alias("center"), F.when(high == low, F.lit(1.0)).otherwise(high - low).alias("scale"),
                         F.kll_sketch_get_n_double("sketch").alias("n_rows"))


def save_scaler(params: DataFrame, path: str) -> None:
    params.select("feature_pos", "feature", "center", "scale").write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCALER_SCHEMA).parquet(path)


def scaler_arrays(params: DataFrame) -> tuple[list[str], list[float], list[float]]:
    """Feature names, centres and scales by position (a fixed-size parameter table)."""
    rows = params.orderBy("feature_pos").collect()
    return ([r["feature"] for r in rows], [float(r["center"]) for r in rows], [float(r["scale"]) for r in rows])


def apply_scaler(matrix: DataFrame, params: DataFrame, vector: str = "features",
                 out: str = "scaled") -> DataFrame:
    """``(x[i] - center_i) / scale_i`` element-wise; a null element stays null. Narrow, no shuffle."""
    _, centers, scales = scaler_arrays(params)
    c = F.array(*[F.lit(v) for v in centers])
    s = F.array(*[F.lit(v) for v in scales])
    scaled = F.transform(F.col(vector), lambda x, i: (x - c[i]) / s[i])
    return matrix.withColumn(out, scaled)
