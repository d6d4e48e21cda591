"""Data-quality, approximate-count, scaler and segment-report jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import features as feature_ops
from shopseg.operators import quality, scaling, segments
from shopseg.plans.feed import prepare_features_with_feed
from shopseg.plans.features import (
    FEATURE_MATRIX_SQL,
    PREPARE_SHOP_FEATURES_SQL,
    SHOP_FEATURES_SQL,
    _valid,
    eligible_features,
    feature_matrix,
    prepare_shop_features,
)
from shopseg.schemas import FEATURES
from shopseg.session import new_run_dir
from shopseg.sources.tables import read_attributes, read_sales, read_scaler_params, read_segments

LATEST_RUN = "seg_2024_12"
PREVIOUS_RUN = "seg_2024_06"


# ------------------------------------------------------------------ quality

def repeated_sales_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_keys(_valid(spark, base_dir))


def arrival_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.arrival_lag_histogram(_valid(spark, base_dir))


def source_file_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.source_file_quality(read_sales(spark, base_dir))


def approx_monthly_unique_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_monthly_rollup(_valid(spark, base_dir))


def approx_active_shops_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_active_shops_by_month(_valid(spark, base_dir))


# ------------------------------------------------------------------ scaler

def scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the eligible shops' features and save the statistics as a table."""
    run = new_run_dir(spark, "scaler")
    params = scaling.fit_robust_scaler(prepare_shop_features(spark, base_dir), FEATURES)
    scaling.save_scaler(params, f"{run}/scaler")
    return scaling.load_scaler(spark, f"{run}/scaler")


def scaler_fit_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaling.fit_robust_scaler(eligible_features(spark, base_dir), FEATURES, exact=False)


def scaler_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    params = read_scaler_params(spark, base_dir)
    return scaling.apply_scaler(feature_matrix(spark, base_dir), params).select("shop_id", "scaled")


def scaler_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save, reload, then scale with the reloaded parameters."""
    run = new_run_dir(spark, "scaler-roundtrip")
    table = prepare_shop_features(spark, base_dir)
    scaling.save_scaler(scaling.fit_robust_scaler(table, FEATURES), f"{run}/scaler")
    params = scaling.load_scaler(spark, f"{run}/scaler")
    matrix = table.select("shop_id", F.array(*FEATURES).alias("features"))
    return scaling.apply_scaler(matrix, params).select("shop_id", "scaled")


# ------------------------------------------------------------------ segments

def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.cluster_summary(read_segments(spark, base_dir))


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.cluster_sizes(read_segments(spark, base_dir))


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.run_assignments(read_segments(spark, base_dir), LATEST_RUN)


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.cluster_profile(eligible_features(spark, base_dir), _latest(spark, base_dir), FEATURES)


def approx_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.cluster_profile(eligible_features(spark, base_dir), _latest(spark, base_dir), FEATURES,
                                    exact=False)


def method_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    shops = eligible_features(spark, base_dir).select("shop_id")
    labels = segments.method_labels(_latest(spark, base_dir).join(shops, "shop_id", "left_semi"))
    return segments.method_comparison(labels)


def shop_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible shops' features with the latest run's labels, joined by shop_id; written and read back."""
    run = new_run_dir(spark, "predictions")
    table = eligible_features(spark, base_dir)
    labels = _latest(spark, base_dir).select("shop_id", "latent_cluster", "latent_cluster_strength",
                                             "raw_cluster", "raw_cluster_strength")
    out = table.join(labels, "shop_id", "left")
    out.write.mode("overwrite").parquet(f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def segment_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.transition_matrix(read_segments(spark, base_dir), PREVIOUS_RUN, LATEST_RUN)


def segment_stability_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.adjusted_rand_index(spark, read_segments(spark, base_dir), PREVIOUS_RUN, LATEST_RUN)


def cluster_share_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.share_drift(read_segments(spark, base_dir), PREVIOUS_RUN, LATEST_RUN)


def monthly_sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = feature_ops.monthly_rollup(_valid(spark, base_dir))
    return segments.monthly_by_segment(monthly, _latest(spark, base_dir))


def carry_over_segment_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest run's latent clusters, numbered after the clusters of the earlier run; written and read back."""
    path = f"{new_run_dir(spark, 'stable-segments')}/segments"
    runs = read_segments(spark, base_dir)
    renumbered = segments.carried_over_labels(segments.run_assignments(runs, PREVIOUS_RUN),
                                              segments.run_assignments(runs, LATEST_RUN))
    renumbered.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_exemplars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most central shops of each latent cluster with their features; only their sales are aggregated."""
    central = segments.exemplars(_latest(spark, base_dir))
    known = _valid(spark, base_dir)
    rows = known.join(central, "shop_id", "left_semi")
    return (central.join(feature_ops.shop_features(rows, tasks=feature_ops.tasks_for(known)), "shop_id", "left")
            .select("latent_cluster", "shop_id", "latent_cluster_strength", *FEATURES))


def segment_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each segment's median features moved with the newly delivered months."""
    return segments.feature_drift(prepare_shop_features(spark, base_dir), prepare_features_with_feed(spark, base_dir),
                                  _latest(spark, base_dir), FEATURES)


def segment_attribute_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.attribute_crosstab(_latest(spark, base_dir), read_attributes(spark, base_dir),
                                       ["region", "shop_format", "shop_size"])


# ----------------------------------------------------------- reference SQL

_VALID = """valid AS (
  SELECT shop_id, product_id, year, month,
         CASE WHEN isnan(sales_qty) THEN NULL ELSE sales_qty END AS sales_qty, loaded_at, source_file
  FROM shop_sales WHERE shop_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12)"""

REPEATED_SALES_KEYS_SQL = f"""
WITH {_VALID}
SELECT shop_id, product_id, year, month, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT sales_qty)::BIGINT AS n_distinct_qty,
       COALESCE(SUM(sales_qty), 0)::DOUBLE AS total_qty,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM valid WHERE product_id IS NOT NULL
GROUP BY shop_id, product_id, year, month HAVING COUNT(*) >= 2
"""

ARRIVAL_LAG_HISTOGRAM_SQL = f"""
WITH {_VALID}
SELECT year, month,
       (12 * year(timezone('UTC', loaded_at)) + month(timezone('UTC', loaded_at)) - (12 * year + month))::INTEGER
         AS lag_months,
       COUNT(*)::BIGINT AS n_rows
FROM valid GROUP BY ALL
"""

SOURCE_FILE_QUALITY_SQL = """
SELECT source_file, COUNT(*)::BIGINT AS n_rows,
       COUNT(*) FILTER (WHERE NOT (shop_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
                                   AND month BETWEEN 1 AND 12))::BIGINT AS n_rejected,
       COUNT(*) FILTER (WHERE sales_qty IS NULL OR isnan(sales_qty))::BIGINT AS n_null_qty,
       COUNT(*) FILTER (WHERE sales_qty < 0)::BIGINT AS n_negative_qty,
       COUNT(*) FILTER (WHERE product_id IS NULL)::BIGINT AS n_null_product,
       MIN(loaded_at) AS min_loaded_at, MAX(loaded_at) AS max_loaded_at
FROM shop_sales GROUP BY source_file
"""

SCALER_FIT_SQL = f"""
WITH eligible AS ({PREPARE_SHOP_FEATURES_SQL}),
long AS (SELECT * FROM eligible UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
             quantile_cont(value, 0.75) AS q3
      FROM long WHERE value IS NOT NULL GROUP BY feature),
pos AS (SELECT unnest(['{"', '".join(FEATURES)}']) AS feature, unnest(range(1, 30)) AS feature_pos)
SELECT pos.feature_pos::INTEGER AS feature_pos, q.feature, q.q2::DOUBLE AS center,
       CASE WHEN q.q3 - q.q1 = 0 THEN 1.0 ELSE q.q3 - q.q1 END::DOUBLE AS scale
FROM q JOIN pos USING (feature)
"""

_SCALER_ARRAYS = """params AS (
  SELECT list(center ORDER BY feature_pos) AS c, list(scale ORDER BY feature_pos) AS s FROM scaler_params)"""

SCALER_APPLY_SQL = f"""
WITH fm AS ({{feature_matrix}}), {_SCALER_ARRAYS}
SELECT fm.shop_id, list_transform(range(1, 30), lambda i: (fm.features[i] - params.c[i]) / params.s[i]) AS scaled
FROM fm, params
"""

SCALER_ROUNDTRIP_SQL = f"""
WITH fm AS ({{feature_matrix}}), fitted AS ({SCALER_FIT_SQL}),
params AS (SELECT list(center ORDER BY feature_pos) AS c, list(scale ORDER BY feature_pos) AS s FROM fitted)
SELECT fm.shop_id, list_transform(range(1, 30), lambda i: (fm.features[i] - params.c[i]) / params.s[i]) AS scaled
FROM fm, params
"""

SCALER_APPLY_SQL = SCALER_APPLY_SQL.replace("{feature_matrix}", FEATURE_MATRIX_SQL)
SCALER_ROUNDTRIP_SQL = SCALER_ROUNDTRIP_SQL.replace("{feature_matrix}", FEATURE_MATRIX_SQL)

_LABELS = """labels AS (
  SELECT shop_id, run_id, 'latent' AS method, latent_cluster AS cluster FROM shop_segments
  UNION ALL
  SELECT shop_id, run_id, 'raw' AS method, raw_cluster AS cluster FROM shop_segments)"""

CLUSTER_SUMMARY_SQL = f"""
WITH {_LABELS}
SELECT run_id, method, COUNT(cluster)::BIGINT AS n_shops,
       COUNT(DISTINCT cluster) FILTER (WHERE cluster <> -1)::BIGINT AS n_clusters,
       CASE WHEN COUNT(cluster) > 0 THEN (COUNT(*) FILTER (WHERE cluster = -1))::DOUBLE / COUNT(cluster)
            ELSE 0 END AS noise_ratio
FROM labels GROUP BY run_id, method
"""

CLUSTER_SIZES_SQL = f"""
WITH {_LABELS}
SELECT run_id, method, cluster, COUNT(*)::BIGINT AS cluster_size
FROM labels WHERE cluster IS NOT NULL GROUP BY run_id, method, cluster
"""

_PROFILE_BASE = f"""eligible AS ({PREPARE_SHOP_FEATURES_SQL}),
joined AS (SELECT e.*, s.latent_cluster FROM eligible e JOIN shop_segments s USING (shop_id)
           WHERE s.run_id = 'seg_2024_12' AND s.latent_cluster IS NOT NULL),
long AS (SELECT * FROM joined UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})))"""

CLUSTER_PROFILE_SQL = f"""
WITH {_PROFILE_BASE}
SELECT latent_cluster, feature, COUNT(*)::BIGINT AS n_shops, AVG(value)::DOUBLE AS mean,
       median(value)::DOUBLE AS median, STDDEV_SAMP(value)::DOUBLE AS std
FROM long GROUP BY latent_cluster, feature
"""

METHOD_COMPARISON_SQL = f"""
WITH eligible AS ({PREPARE_SHOP_FEATURES_SQL}),
seg AS (SELECT * FROM shop_segments WHERE run_id = 'seg_2024_12'
        AND shop_id IN (SELECT shop_id FROM eligible)),
labels AS (SELECT 'latent' AS method, latent_cluster AS cluster FROM seg
           UNION ALL SELECT 'raw' AS method, raw_cluster AS cluster FROM seg),
sizes AS (SELECT method, cluster, COUNT(*) AS size FROM labels WHERE cluster IS NOT NULL GROUP BY ALL)
SELECT method, SUM(size)::BIGINT AS n_shops,
       COUNT(*) FILTER (WHERE cluster <> -1)::BIGINT AS n_clusters,
       COALESCE(SUM(size) FILTER (WHERE cluster = -1), 0)::BIGINT AS n_noise,
       CASE WHEN SUM(size) > 0 THEN COALESCE(SUM(size) FILTER (WHERE cluster = -1), 0)::DOUBLE / SUM(size)
            ELSE 0 END AS noise_ratio,
       COALESCE(MAX(size) FILTER (WHERE cluster <> -1), 0)::BIGINT AS largest_cluster_size
FROM sizes GROUP BY method
"""

SHOP_PREDICTIONS_SQL = f"""
WITH eligible AS ({PREPARE_SHOP_FEATURES_SQL})
SELECT e.*, s.latent_cluster, s.latent_cluster_strength, s.raw_cluster, s.raw_cluster_strength
FROM eligible e LEFT JOIN (SELECT * FROM shop_segments WHERE run_id = 'seg_2024_12') s USING (shop_id)
"""

SEGMENT_TRANSITION_MATRIX_SQL = """
SELECT a.latent_cluster AS from_cluster, b.latent_cluster AS to_cluster, COUNT(*)::BIGINT AS n_shops
FROM shop_segments a JOIN shop_segments b USING (shop_id)
WHERE a.run_id = 'seg_2024_06' AND b.run_id = 'seg_2024_12'
  AND a.latent_cluster IS NOT NULL AND b.latent_cluster IS NOT NULL
GROUP BY ALL
"""

SEGMENT_STABILITY_INDEX_SQL = f"""
WITH {_LABELS},
pairs AS (SELECT a.method, a.cluster AS i, b.cluster AS j FROM labels a JOIN labels b USING (shop_id, method)
          WHERE a.run_id = 'seg_2024_06' AND b.run_id = 'seg_2024_12'
            AND a.cluster IS NOT NULL AND b.cluster IS NOT NULL),
cont AS (SELECT method, i, j, COUNT(*)::DOUBLE AS nij FROM pairs GROUP BY ALL),
tot AS (SELECT method, SUM(nij) AS n, SUM(nij * (nij - 1) / 2) AS s FROM cont GROUP BY method),
ra AS (SELECT method, SUM(a * (a - 1) / 2) AS sa FROM (SELECT method, i, SUM(nij) AS a FROM cont GROUP BY ALL)
       GROUP BY method),
cb AS (SELECT method, SUM(b * (b - 1) / 2) AS sb FROM (SELECT method, j, SUM(nij) AS b FROM cont GROUP BY ALL)
       GROUP BY method),
m AS (SELECT * FROM (VALUES ('latent'), ('raw')) t(method)),
k AS (SELECT m.method, COALESCE(tot.n, 0) AS n, s, sa, sb, sa * sb / (tot.n * (tot.n - 1) / 2) AS e,
             (sa + sb) / 2 AS mx
      FROM m LEFT JOIN tot USING (method) LEFT JOIN ra USING (method) LEFT JOIN cb USING (method))
SELECT method, n::BIGINT AS n_shops,
       CASE WHEN n < 2 THEN NULL WHEN mx = e THEN 1.0 ELSE (s - e) / (mx - e) END::DOUBLE AS adjusted_rand_index
FROM k
"""

CLUSTER_SHARE_DRIFT_SQL = f"""
WITH {_LABELS},
c AS (SELECT method, run_id, cluster, COUNT(*)::DOUBLE AS c FROM labels
      WHERE cluster IS NOT NULL AND run_id IN ('seg_2024_06', 'seg_2024_12') GROUP BY ALL),
s AS (SELECT *, c / SUM(c) OVER (PARTITION BY method, run_id) AS share FROM c)
SELECT method, cluster,
       COALESCE(MAX(share) FILTER (WHERE run_id = 'seg_2024_06'), 0) AS share_before,
       COALESCE(MAX(share) FILTER (WHERE run_id = 'seg_2024_12'), 0) AS share_after,
       COALESCE(MAX(share) FILTER (WHERE run_id = 'seg_2024_12'), 0)
         - COALESCE(MAX(share) FILTER (WHERE run_id = 'seg_2024_06'), 0) AS share_change
FROM s GROUP BY method, cluster
"""

MONTHLY_SALES_BY_SEGMENT_SQL = f"""
WITH {_VALID},
monthly AS (SELECT shop_id, year, month, COALESCE(SUM(sales_qty), 0)::DOUBLE AS q,
                   COUNT(DISTINCT product_id) AS u FROM valid GROUP BY shop_id, year, month)
SELECT s.latent_cluster, m.year, m.month, COUNT(*)::BIGINT AS n_active_shops, SUM(q)::DOUBLE AS total_sales_qty,
       AVG(u)::DOUBLE AS mean_unique_products
FROM monthly m JOIN shop_segments s USING (shop_id)
WHERE s.run_id = 'seg_2024_12' AND s.latent_cluster IS NOT NULL
GROUP BY ALL
"""

CARRY_OVER_SEGMENT_NUMBERS_SQL = """
WITH a AS (SELECT shop_id, latent_cluster AS a FROM shop_segments WHERE run_id = 'seg_2024_06' AND latent_cluster <> -1),
b AS (SELECT shop_id, latent_cluster AS b FROM shop_segments WHERE run_id = 'seg_2024_12' AND latent_cluster <> -1),
pairs AS (
  SELECT a, b, COUNT(*) / ((SELECT COUNT(*) FROM a x WHERE x.a = a.a) + (SELECT COUNT(*) FROM b y WHERE y.b = b.b)
                           - COUNT(*)) AS overlap
  FROM a JOIN b USING (shop_id) GROUP BY a, b),
matched AS (
  SELECT p.a, p.b FROM pairs p
  WHERE p.b = (SELECT q.b FROM pairs q WHERE q.a = p.a ORDER BY q.overlap DESC, q.b LIMIT 1)
    AND p.a = (SELECT q.a FROM pairs q WHERE q.b = p.b ORDER BY q.overlap DESC, q.a LIMIT 1)),
fresh AS (
  SELECT b, (SELECT COALESCE(MAX(a), -1) FROM a) + row_number() OVER (ORDER BY b) AS number
  FROM (SELECT DISTINCT b FROM b WHERE b NOT IN (SELECT b FROM matched)))
SELECT s.shop_id, s.latent_cluster,
       CASE WHEN s.latent_cluster = -1 THEN -1 ELSE COALESCE(m.a, f.number) END::INTEGER AS stable_cluster
FROM shop_segments s LEFT JOIN matched m ON m.b = s.latent_cluster LEFT JOIN fresh f ON f.b = s.latent_cluster
WHERE s.run_id = 'seg_2024_12'
"""

CLUSTER_EXEMPLARS_SQL = f"""
WITH features AS ({SHOP_FEATURES_SQL}),
scored AS (SELECT * FROM shop_segments WHERE run_id = 'seg_2024_12' AND latent_cluster <> -1
           AND NOT isnan(latent_cluster_strength)),
central AS (SELECT * FROM scored QUALIFY latent_cluster_strength
            = MAX(latent_cluster_strength) OVER (PARTITION BY latent_cluster))
SELECT c.latent_cluster, c.shop_id, c.latent_cluster_strength, {", ".join(FEATURES)}
FROM central c LEFT JOIN features USING (shop_id)
"""

SEGMENT_ATTRIBUTE_CROSSTAB_SQL = """
WITH latest AS (SELECT DISTINCT ON (shop_id) * FROM shop_attributes ORDER BY shop_id, updated_at DESC),
shops AS (SELECT s.latent_cluster, l.region, l.shop_format, l.shop_size
          FROM shop_segments s LEFT JOIN latest l USING (shop_id)
          WHERE s.run_id = 'seg_2024_12' AND s.latent_cluster IS NOT NULL),
long AS (SELECT latent_cluster, 'region' AS attribute, region AS value FROM shops
         UNION ALL SELECT latent_cluster, 'shop_format', shop_format FROM shops
         UNION ALL SELECT latent_cluster, 'shop_size', shop_size FROM shops)
SELECT latent_cluster, attribute, value, COUNT(*)::BIGINT AS n_shops,
       COUNT(*) / (SELECT COUNT(*) FROM shops s WHERE s.latent_cluster = long.latent_cluster) AS share_of_segment,
       (SELECT COUNT(*) FROM long o WHERE o.attribute = long.attribute AND o.value IS NOT DISTINCT FROM long.value)
         / (SELECT COUNT(*) FROM shops) AS share_overall
FROM long GROUP BY latent_cluster, attribute, value
"""
