"""Feature jobs over the sales history: validation, activity, rollups and the feature table.

Each public function takes ``(spark, base_dir)``, reads the tables under
``base_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered under their own names; the
test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from shopseg.operators import activity, features
from shopseg.schemas import ASSORTMENT_PROFILE, FEATURES, FEATURES_SCHEMA, SALES_PROFILE, SNAPSHOTS_SCHEMA
from shopseg.session import new_run_dir
from shopseg.sources import sales as sales_source
from shopseg.sources.tables import (
    read_csv_by_name,
    read_partner_sales,
    read_sales,
    read_sales_csv,
    read_scaler_params,
    write_csv,
)
from shopseg.sources.sales import SALES_COLUMNS


# ---------------------------------------------------------------- Spark side

def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_source.valid_sales(read_sales(spark, base_dir))


def valid_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable sales rows, NaN quantities as null, repeated rows kept; the other rows are written to a quarantine."""
    sales_rejects(spark, base_dir).write.parquet(f"{new_run_dir(spark, 'valid-sales')}/sales_quarantine")
    return _valid(spark, base_dir).select(*SALES_COLUMNS)


def sales_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that cannot be used, unchanged, with the first failing check."""
    return sales_source.sales_rejects(read_sales(spark, base_dir))


def active_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_periods(_valid(spark, base_dir))


def yearly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.yearly_activity(activity.active_periods(_valid(spark, base_dir)))


def _activity_metrics(valid: DataFrame) -> DataFrame:
    return activity.activity_metrics(activity.yearly_activity(activity.active_periods(valid)))


def activity_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _activity_metrics(_valid(spark, base_dir))


def eligible_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.eligible_shops(_activity_metrics(_valid(spark, base_dir)))


def eligible_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = _valid(spark, base_dir)
    shops = activity.eligible_shops(_activity_metrics(valid))
    return activity.restrict_to_shops(valid, shops).select(*SALES_COLUMNS)


def eligibility_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.threshold_sweep(_activity_metrics(_valid(spark, base_dir)))


def monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.monthly_rollup(_valid(spark, base_dir))


def _profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.monthly_profile(features.monthly_by_shop(_valid(spark, base_dir)))


def seasonal_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(spark, base_dir).select("shop_id", *SALES_PROFILE)


def seasonal_assortment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(spark, base_dir).select("shop_id", *ASSORTMENT_PROFILE)


def sales_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(spark, base_dir).select("shop_id", "cv_monthly_sales_qty", "cv_monthly_unique_products")


def sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = features.monthly_by_shop(_valid(spark, base_dir))
    return features.with_sales_share(monthly).select("shop_id", "year", "month", "share")


def sales_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(spark, base_dir).select("shop_id", "monthly_sales_entropy")


def sales_entropy_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return _profile(spark, base_dir).select(
        "shop_id", F.col("entropy_by_period").alias("monthly_sales_entropy"))


def yearly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = features.monthly_rollup(_valid(spark, base_dir))
    return features.yearly_rollup(monthly).select(
        "shop_id", "year", "yearly_sales_qty", "yearly_avg_unique_products")


def yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = features.monthly_by_shop(_valid(spark, base_dir))
    return features.yoy_growth(features.yearly_rollup(monthly)).select(
        "shop_id", "year", "yoy_sales_growth", "yoy_spread_growth")


def median_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = features.monthly_by_shop(_valid(spark, base_dir))
    growth = features.growth_and_activity(features.yoy_growth(features.yearly_rollup(monthly)))
    return growth.select("shop_id", "median_yoy_sales_growth", "median_yoy_spread_growth")


def shop_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 29 features of every shop with usable rows, without the eligibility filter."""
    return features.shop_features(_valid(spark, base_dir))


def eligible_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 29 features of eligible shops (lazy; no files written)."""
    return features.shop_features(_valid(spark, base_dir), eligible_only=True)


def steady_established_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible shops with their activity metrics and the variability of their months."""
    table = features.behaviour_table(_valid(spark, base_dir))
    return (table.filter(activity.eligibility_condition())
            .select("shop_id", "total_active_months", "avg_active_months_per_year",
                    "cv_monthly_sales_qty", "cv_monthly_unique_products"))


# ------------------------------------------------------------------ whole jobs

def write_feature_table(spark: SparkSession, sales: DataFrame, features_path: str,
                        quarantine_path: str | None = None, min_tenure_years: float = 1,
                        min_avg_active_months_per_year: float = 6) -> DataFrame:
    """Feature preparation: set rejects aside, build features of eligible shops, overwrite the output.

    Returns the table as read back from ``features_path``.
    """
    if quarantine_path is not None:
        sales_source.sales_rejects(sales).write.mode("overwrite").parquet(quarantine_path)
    table = features.shop_features(sales_source.valid_sales(sales), eligible_only=True,
                                   min_tenure_years=min_tenure_years,
                                   min_avg_active_months_per_year=min_avg_active_months_per_year)
    table.write.mode("overwrite").parquet(features_path)
    return spark.read.schema(FEATURES_SCHEMA).parquet(features_path)


def prepare_shop_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole feature job: read the history, quarantine rejects, write eligible shops' features."""
    run = new_run_dir(spark, "prepare-features")
    return write_feature_table(spark, read_sales(spark, base_dir), f"{run}/features",
                               quarantine_path=f"{run}/sales_quarantine")


def write_features_csv(table: DataFrame, path: str) -> None:
    """CSV with a header; doubles keep every digit, nulls are written as empty fields."""
    write_csv(table, path)


def sales_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw sales history as CSV with a header and read it back with the explicit schema."""
    run = new_run_dir(spark, "sales-csv")
    write_csv(read_sales(spark, base_dir), f"{run}/sales_csv")
    return read_sales_csv(spark, f"{run}/sales_csv")


def read_features_csv(spark: SparkSession, path: str, shop_id_type: str = "bigint") -> DataFrame:
    schema = StructType([StructField("shop_id", DataType.fromDDL(shop_id_type))] + FEATURES_SCHEMA.fields[1:])
    return read_csv_by_name(spark, path, schema)


def prepare_features_from_csv(spark: SparkSession, sales_path: str, features_path: str) -> DataFrame:
    """Feature preparation from a partner's sales export to a feature CSV, shop ids kept as text.

    Needs the columns shop_id, year, month, product_id and sales_qty, in any order; replaces ``features_path``.
    """
    valid = sales_source.valid_sales(read_partner_sales(spark, sales_path))
    write_features_csv(features.shop_features(valid, eligible_only=True), features_path)
    return read_features_csv(spark, features_path, "string")


def backfill_feature_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table as each yearly run from 2016 to 2025 would have produced it, stored by ``as_of``."""
    path = f"{new_run_dir(spark, 'feature-snapshots')}/snapshots"
    table = features.feature_snapshots(_valid(spark, base_dir), 2016, 2025)
    table.write.mode("overwrite").partitionBy("as_of").parquet(path)
    return spark.read.schema(SNAPSHOTS_SCHEMA).parquet(path).select(*SNAPSHOTS_SCHEMA.fieldNames())


def features_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eligible shops' features as CSV and read them back with the explicit schema."""
    run = new_run_dir(spark, "features-csv")
    table = features.shop_features(_valid(spark, base_dir), eligible_only=True)
    write_features_csv(table, f"{run}/features_csv")
    return read_features_csv(spark, f"{run}/features_csv")


def feature_order(scaler_params: DataFrame) -> list[str]:
    """Feature names by position from a saved scaler (a fixed, small parameter table)."""
    rows = scaler_params.select("feature_pos", "feature").orderBy("feature_pos").collect()
    return [r["feature"] for r in rows]


def to_feature_matrix(table: DataFrame, order: list[str]) -> DataFrame:
    """``shop_id`` and the features as one array in the given order; nulls stay in place."""
    return table.select("shop_id", F.array(*[F.col(c).cast("double") for c in order]).alias("features"))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    order = feature_order(read_scaler_params(spark, base_dir))
    return to_feature_matrix(eligible_features(spark, base_dir), order)


# ----------------------------------------------------------- reference SQL

VALID_SALES_SQL = """
SELECT shop_id, product_id, year, month,
       CASE WHEN isnan(sales_qty) THEN NULL ELSE sales_qty END AS sales_qty,
       loaded_at, source_file
FROM shop_sales
WHERE shop_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
"""

SALES_REJECTS_SQL = """
SELECT *, CASE WHEN shop_id IS NULL THEN 'null_shop_id'
               WHEN year IS NULL THEN 'null_year'
               WHEN month IS NULL THEN 'null_month'
               ELSE 'bad_month' END AS reason
FROM shop_sales
WHERE NOT (shop_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12)
"""

_VALID_CTE = f"valid AS ({VALID_SALES_SQL})"

ACTIVE_PERIODS_SQL = f"WITH {_VALID_CTE} SELECT DISTINCT shop_id, year, month FROM valid"

YEARLY_ACTIVITY_SQL = f"""
WITH {_VALID_CTE}
SELECT shop_id, year, COUNT(DISTINCT month)::BIGINT AS active_months FROM valid GROUP BY shop_id, year
"""

_ACTIVITY_CTE = f"""{_VALID_CTE},
activity AS (
  SELECT shop_id, COUNT(*)::BIGINT AS total_active_months,
         COUNT(*)::DOUBLE / COUNT(DISTINCT year) AS avg_active_months_per_year
  FROM (SELECT DISTINCT shop_id, year, month FROM valid) GROUP BY shop_id)"""

ACTIVITY_METRICS_SQL = f"WITH {_ACTIVITY_CTE} SELECT * FROM activity"

ELIGIBLE_SHOPS_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT shop_id FROM activity WHERE total_active_months >= 12 AND avg_active_months_per_year >= 6
"""

ELIGIBLE_SALES_SQL = f"""
WITH {_ACTIVITY_CTE}
SELECT * FROM valid
WHERE shop_id IN (SELECT shop_id FROM activity
                  WHERE total_active_months >= 12 AND avg_active_months_per_year >= 6)
"""

ELIGIBILITY_THRESHOLD_SWEEP_SQL = f"""
WITH {_ACTIVITY_CTE},
grid AS (SELECT t::INTEGER AS min_tenure_years, a::DOUBLE AS min_avg_active_months_per_year
         FROM (VALUES (1), (2), (3)) g1(t), (VALUES (3.0), (3.5), (6.0), (9.0), (12.0)) g2(a))
SELECT g.min_tenure_years, g.min_avg_active_months_per_year,
       (SELECT COUNT(*) FROM activity
        WHERE total_active_months >= 12 * g.min_tenure_years
          AND avg_active_months_per_year >= g.min_avg_active_months_per_year)::BIGINT AS n_eligible,
       (SELECT COUNT(*) FROM activity)::BIGINT AS n_shops
FROM grid g
"""

_MONTHLY_CTE = f"""{_VALID_CTE},
monthly AS (
  SELECT shop_id, year, month, COALESCE(SUM(sales_qty), 0)::DOUBLE AS monthly_sales_qty,
         COUNT(DISTINCT product_id)::BIGINT AS monthly_unique_products
  FROM valid GROUP BY shop_id, year, month)"""

MONTHLY_ROLLUP_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM monthly"

_SHARES_CTE = f"""{_MONTHLY_CTE},
shares AS (
  SELECT *, CASE WHEN SUM(monthly_sales_qty) OVER (PARTITION BY shop_id) > 0
                 THEN monthly_sales_qty / SUM(monthly_sales_qty) OVER (PARTITION BY shop_id)
                 ELSE 0 END AS share
  FROM monthly)"""

SALES_SHARE_SQL = f"WITH {_SHARES_CTE} SELECT shop_id, year, month, share::DOUBLE AS share FROM shares"


def _seasonal_columns() -> str:
    cols = []
    for m in range(1, 13):
        cols.append(f"COALESCE(round_even(AVG(monthly_sales_qty) FILTER (WHERE month = {m}) * 100, 0) / 100, 0)"
                    f"::DOUBLE AS avg_sales_qty_month_{m}")
    for m in range(1, 13):
        cols.append(f"COALESCE(round_even(AVG(monthly_unique_products) FILTER (WHERE month = {m}) * 100, 0) / 100, 0)"
                    f"::DOUBLE AS avg_unique_products_month_{m}")
    return ",\n         ".join(cols)


_PROFILE_CTE = f"""{_SHARES_CTE},
profile AS (
  SELECT shop_id,
         {_seasonal_columns()},
         CASE WHEN AVG(monthly_sales_qty) > 0 THEN STDDEV_SAMP(monthly_sales_qty) / AVG(monthly_sales_qty)
              ELSE 0 END::DOUBLE AS cv_monthly_sales_qty,
         CASE WHEN AVG(monthly_unique_products) > 0
              THEN STDDEV_SAMP(monthly_unique_products) / AVG(monthly_unique_products)
              ELSE 0 END::DOUBLE AS cv_monthly_unique_products,
         CASE WHEN COUNT(DISTINCT month) <= 1 THEN 0
              ELSE SUM(CASE WHEN share > 0 THEN -share * ln(share) ELSE 0 END) / ln(COUNT(DISTINCT month))
         END::DOUBLE AS monthly_sales_entropy,
         CASE WHEN COUNT(*) <= 1 THEN 0
              ELSE SUM(CASE WHEN share > 0 THEN -share * ln(share) ELSE 0 END) / ln(COUNT(*))
         END::DOUBLE AS entropy_by_period
  FROM shares GROUP BY shop_id)"""

SEASONAL_SALES_PROFILE_SQL = (f"WITH {_PROFILE_CTE} SELECT shop_id, "
                              + ", ".join(SALES_PROFILE) + " FROM profile")
SEASONAL_ASSORTMENT_PROFILE_SQL = (f"WITH {_PROFILE_CTE} SELECT shop_id, "
                                   + ", ".join(ASSORTMENT_PROFILE) + " FROM profile")
SALES_CV_SQL = f"WITH {_PROFILE_CTE} SELECT shop_id, cv_monthly_sales_qty, cv_monthly_unique_products FROM profile"
SALES_ENTROPY_SQL = f"WITH {_PROFILE_CTE} SELECT shop_id, monthly_sales_entropy FROM profile"
SALES_ENTROPY_BY_PERIOD_SQL = (f"WITH {_PROFILE_CTE} SELECT shop_id, entropy_by_period AS monthly_sales_entropy "
                               "FROM profile")

_YEARLY_CTE = f"""{_MONTHLY_CTE},
yearly AS (
  SELECT shop_id, year, SUM(monthly_sales_qty)::DOUBLE AS yearly_sales_qty,
         AVG(monthly_unique_products)::DOUBLE AS yearly_avg_unique_products,
         COUNT(*)::BIGINT AS active_months
  FROM monthly GROUP BY shop_id, year)"""

YEARLY_ROLLUP_SQL = (f"WITH {_YEARLY_CTE} SELECT shop_id, year, yearly_sales_qty, yearly_avg_unique_products "
                     "FROM yearly")


def _rate(cur: str, prev: str) -> str:
    return (f"CASE WHEN {prev} IS NULL THEN NULL WHEN {prev} = 0 THEN "
            f"(CASE WHEN {cur} > 0 THEN 'Infinity'::DOUBLE WHEN {cur} < 0 THEN '-Infinity'::DOUBLE END) "
            f"ELSE {cur} / {prev} - 1 END")


_GROWTH_CTE = f"""{_YEARLY_CTE},
lagged AS (
  SELECT *, LAG(yearly_sales_qty) OVER w AS prev_q, LAG(yearly_avg_unique_products) OVER w AS prev_u
  FROM yearly WINDOW w AS (PARTITION BY shop_id ORDER BY year)),
growth AS (
  SELECT shop_id, year, active_months,
         ({_rate('yearly_sales_qty', 'prev_q')})::DOUBLE AS yoy_sales_growth,
         ({_rate('yearly_avg_unique_products', 'prev_u')})::DOUBLE AS yoy_spread_growth
  FROM lagged),
medians AS (
  SELECT shop_id,
         CASE WHEN isfinite(median(yoy_sales_growth)) THEN median(yoy_sales_growth) ELSE 0 END::DOUBLE
           AS median_yoy_sales_growth,
         CASE WHEN isfinite(median(yoy_spread_growth)) THEN median(yoy_spread_growth) ELSE 0 END::DOUBLE
           AS median_yoy_spread_growth,
         SUM(active_months)::BIGINT AS total_active_months,
         SUM(active_months)::DOUBLE / COUNT(*) AS avg_active_months_per_year
  FROM growth GROUP BY shop_id)"""

YOY_GROWTH_SQL = f"WITH {_GROWTH_CTE} SELECT shop_id, year, yoy_sales_growth, yoy_spread_growth FROM growth"
MEDIAN_YOY_GROWTH_SQL = (f"WITH {_GROWTH_CTE} SELECT shop_id, median_yoy_sales_growth, median_yoy_spread_growth "
                         "FROM medians")

_ALL_CTE = f"""{_PROFILE_CTE},
yearly AS (
  SELECT shop_id, year, SUM(monthly_sales_qty)::DOUBLE AS yearly_sales_qty,
         AVG(monthly_unique_products)::DOUBLE AS yearly_avg_unique_products,
         COUNT(*)::BIGINT AS active_months
  FROM monthly GROUP BY shop_id, year)""" + _GROWTH_CTE[len(_YEARLY_CTE):]

SHOP_FEATURES_SQL = (f"WITH {_ALL_CTE} SELECT p.shop_id, " + ", ".join(FEATURES[:27]) + ", "
                     "m.median_yoy_sales_growth, m.median_yoy_spread_growth "
                     "FROM profile p JOIN medians m USING (shop_id)")

PREPARE_SHOP_FEATURES_SQL = (SHOP_FEATURES_SQL
                             + " WHERE m.total_active_months >= 12 AND m.avg_active_months_per_year >= 6")

STEADY_ESTABLISHED_SHOPS_SQL = (
    f"WITH {_ALL_CTE} SELECT p.shop_id, m.total_active_months, m.avg_active_months_per_year, "
    "p.cv_monthly_sales_qty, p.cv_monthly_unique_products "
    "FROM profile p JOIN medians m USING (shop_id) "
    "WHERE m.total_active_months >= 12 AND m.avg_active_months_per_year >= 6")

# One snapshot per year: the feature query over the rows loaded before 1 January.
BACKFILL_FEATURE_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{year}-01-01' AS as_of, * FROM ("
    + PREPARE_SHOP_FEATURES_SQL.replace(
        "FROM shop_sales\nWHERE", f"FROM shop_sales\nWHERE loaded_at < TIMESTAMPTZ '{year}-01-01 00:00:00+00' AND")
    + ")" for year in range(2016, 2026))

SALES_CSV_ROUNDTRIP_SQL = "SELECT * FROM shop_sales"

FEATURE_MATRIX_SQL = f"""
WITH eligible AS ({PREPARE_SHOP_FEATURES_SQL}),
long AS (SELECT * FROM eligible UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})))
SELECT l.shop_id, list(l.value ORDER BY s.feature_pos) AS features
FROM long l JOIN scaler_params s ON s.feature = l.feature
GROUP BY l.shop_id
"""
