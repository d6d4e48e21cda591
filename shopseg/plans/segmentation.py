"""Density-clustering jobs over stored embeddings and shop features, and the scoring report.

Jobs save their models and outputs below a fresh folder of the shared
checkpoint root (see ``shopseg.session``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions import cluster_label
from shopseg.operators import autoencoder as ae
from shopseg.operators import density, scaling
from shopseg.operators.features import shop_features
from shopseg.operators.neighbors import knn
from shopseg.operators.segments import adjusted_rand_index, cluster_profile, cluster_summary
from shopseg.operators.spanning_tree import minimum_spanning_tree
from shopseg.plans.encoder import saved_weights, train_encoder_job
from shopseg.plans.features import feature_order, prepare_shop_features, to_feature_matrix, write_feature_table
from shopseg.plans.feed import prepare_features_with_feed
from shopseg.schemas import FEATURES
from shopseg.session import new_run_dir
from shopseg.sources.embeddings import embedding_rejects as reject_rows
from shopseg.sources.embeddings import valid_embeddings
from shopseg.sources.publish import publish, read_published
from shopseg.sources.sales import valid_sales
from shopseg.sources.tables import read_embeddings, read_sales, read_scaler_params, write_csv

log = logging.getLogger(__name__)

MIN_CLUSTER_SIZE = 50


def _points(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    pts = valid_embeddings(read_embeddings(spark, base_dir))
    run = new_run_dir(spark, "points")
    pts.write.mode("overwrite").parquet(run)
    pts = spark.read.parquet(run)
    return pts, pts.count()


def embedding_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return reject_rows(read_embeddings(spark, base_dir))


def core_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, n = _points(spark, base_dir)
    if n <= 1:
        return pts.select("shop_id", F.lit(None).cast("double").alias("core_distance"))
    return density.core_distances(pts, n, MIN_CLUSTER_SIZE).select("shop_id", "core_distance")


def knn_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, n = _points(spark, base_dir)
    k = max(1, min(10, n - 1))
    nn = knn(pts, pts, k, exclude_self=True, n_queries=n, n_refs=n)
    return nn.select("shop_id", F.posexplode(F.arrays_zip("nbr", "dist")).alias("pos", "e")).select(
        "shop_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e")["nbr"].alias("neighbor_shop_id"),
        F.col("e")["dist"].alias("distance"))


def mutual_reachability_tree_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    pts, n = _points(spark, base_dir)
    if n <= 1:
        return spark.createDataFrame([(n, 0, 0.0)], "n_points long, n_edges long, total_weight double")
    cored = density.core_distances(pts, n, MIN_CLUSTER_SIZE).select("shop_id", "vector", "core_distance")
    mst = minimum_spanning_tree(spark, cored, n, new_run_dir(spark, "mst"))
    return mst.agg(F.lit(n).cast("bigint").alias("n_points"), F.count(F.lit(1)).alias("n_edges"),
                   F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"))


def _fit_points(spark: SparkSession, base_dir: str, min_cluster_size: int = MIN_CLUSTER_SIZE):
    pts, n = _points(spark, base_dir)
    run = new_run_dir(spark, "hdbscan")
    model = density.fit(spark, pts, min_cluster_size, run)
    return pts, n, run, model


def hdbscan_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, _, model = _fit_points(spark, base_dir)
    return model.labels()


def hdbscan_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, reload the model from its tables, and score the points against it."""
    pts, n, run, _ = _fit_points(spark, base_dir)
    model = density.load(spark, run, MIN_CLUSTER_SIZE)
    return density.predict(model, pts, n, n)


def hdbscan_condensed_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, _, model = _fit_points(spark, base_dir)
    return model.clusters


def hdbscan_parameter_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters and noise for several minimum cluster sizes; the neighbour search runs once."""
    sizes = (25, 50, 100)
    pts, n = _points(spark, base_dir)
    rows = []
    if n > 1:
        run = new_run_dir(spark, "sweep")
        near = density.core_distances(pts, n, max(sizes)).select("shop_id", "vector", "dist")
        near.write.mode("overwrite").parquet(f"{run}/neighbours")
        near = spark.read.parquet(f"{run}/neighbours")
    for mcs in sizes:
        if n > 1:
            cored = density.cores_from_neighbours(near, n, mcs)
            model = density.fit_cored(spark, cored, n, mcs, f"{run}/mcs={mcs}", min_samples=mcs)
        else:
            model = density.fit(spark, pts, mcs, new_run_dir(spark, f"sweep-{mcs}"))
        r = model.points.agg(F.count(F.lit(1)).alias("n"),
                             F.count_distinct(F.when(F.col("label") >= 0, F.col("label"))).alias("k"),
                             F.count(F.when(F.col("label") == -1, F.lit(1))).alias("noise")).collect()[0]
        rows.append((mcs, int(r["n"]), int(r["k"]), float(r["noise"]) / r["n"] if r["n"] else 0.0))
    return spark.createDataFrame(rows, "min_cluster_size int, n_points long, n_clusters long, noise_ratio double")


def with_cluster_sizes(scored: DataFrame, cluster: str = "cluster") -> DataFrame:
    sizes = scored.groupBy(cluster).agg(F.count(F.lit(1)).alias("cluster_size"))
    return scored.join(sizes, cluster, "inner")


def segment_embeddings_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine bad vectors, fit and save the clusterer, score the points, write labelled shops."""
    run = new_run_dir(spark, "segment-embeddings")
    raw = read_embeddings(spark, base_dir)
    reject_rows(raw).write.mode("overwrite").parquet(f"{run}/rejects")
    pts = valid_embeddings(raw)
    pts.write.mode("overwrite").parquet(f"{run}/points_in")
    pts = spark.read.parquet(f"{run}/points_in")
    n = pts.count()
    density.fit(spark, pts, MIN_CLUSTER_SIZE, f"{run}/model")
    model = density.load(spark, f"{run}/model", MIN_CLUSTER_SIZE)
    scored = density.predict(model, pts, n, n)
    scored.write.mode("overwrite").parquet(f"{run}/scored")
    out = with_cluster_sizes(spark.read.parquet(f"{run}/scored")).select("shop_id", "cluster", "strength",
                                                                         "cluster_size")
    out.write.mode("overwrite").parquet(f"{run}/labelled")
    return spark.read.parquet(f"{run}/labelled")


# ------------------------------------------------------------ shop segmentation

def _vectors(table: DataFrame, params: DataFrame) -> DataFrame:
    """Scaled vectors of complete rows, in the order the scaler was saved with (a scaler fitted on no rows has none)."""
    matrix = to_feature_matrix(table, feature_order(params) or FEATURES)
    return ae.complete_vectors(scaling.apply_scaler(matrix, params), "scaled")


def fit_latent_job(spark: SparkSession, table: DataFrame, params: DataFrame, weights, out_dir: str,
                   min_cluster_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
    """Encode the shops with a saved scaler and encoder, cluster the latent vectors, save the clusterer."""
    latent = ae.encode(_vectors(table, params), weights).withColumnRenamed("latent", "vector")
    model = density.fit(spark, latent, min_cluster_size, out_dir)
    return model.labels().withColumnRenamed("cluster", "latent_cluster")


def fit_raw_job(spark: SparkSession, table: DataFrame, out_dir: str,
                min_cluster_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
    """Fit and save a robust scaler, cluster the scaled 29-value vectors directly, save the clusterer."""
    scaling.save_scaler(scaling.fit_robust_scaler(table, FEATURES), f"{out_dir}/scaler")
    params = scaling.load_scaler(spark, f"{out_dir}/scaler")
    vectors = _vectors(table, params).withColumnRenamed("scaled", "vector").select("shop_id", "vector")
    model = density.fit(spark, vectors, min_cluster_size, f"{out_dir}/model")
    return model.labels().withColumnRenamed("cluster", "raw_cluster")


def fit_latent_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "fit-latent")
    table = prepare_shop_features(spark, base_dir)
    return fit_latent_job(spark, table, read_scaler_params(spark, base_dir), saved_weights(spark, base_dir), run)


def fit_raw_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "fit-raw")
    return fit_raw_job(spark, prepare_shop_features(spark, base_dir), run)


def segment_products_by_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters of established products by their demand and the number of shops selling them.

    Products take the place of shops in every step, so distinct shops are counted where shops have products.
    """
    run = new_run_dir(spark, "segment-products")
    sales = valid_sales(read_sales(spark, base_dir)).filter(F.col("product_id").isNotNull())
    swapped = sales.withColumns({"shop_id": F.col("product_id"), "product_id": F.col("shop_id")})
    shop_features(swapped, eligible_only=True).write.mode("overwrite").parquet(f"{run}/features")
    table = spark.read.parquet(f"{run}/features")
    labels = fit_raw_job(spark, table, run).withColumnRenamed("raw_cluster", "demand_cluster")
    names = {name: name.replace("unique_products", "unique_shops") for name in FEATURES}
    return table.join(labels, "shop_id").withColumnsRenamed(names | {"shop_id": "product_id"})


def retrain_and_compare_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster the shops with and without the newly delivered months and measure how well the segments agree."""
    run = new_run_dir(spark, "retrain")
    params, weights = read_scaler_params(spark, base_dir), saved_weights(spark, base_dir)
    tables = {"before": prepare_shop_features(spark, base_dir), "after": prepare_features_with_feed(spark, base_dir)}
    for name, table in tables.items():
        latent = fit_latent_job(spark, table, params, weights, f"{run}/{name}/latent")
        raw = fit_raw_job(spark, table, f"{run}/{name}/raw")
        strength = F.lit(None).cast("double")
        (latent.join(raw, "shop_id", "full")
         .withColumns({"latent_cluster_strength": strength, "raw_cluster_strength": strength})
         .write.mode("overwrite").parquet(f"{run}/labels/run_id={name}"))
    labels = spark.read.parquet(f"{run}/labels")
    summary = cluster_summary(labels)
    out = adjusted_rand_index(spark, labels, "before", "after")
    for name in tables:
        out = out.join(summary.filter(F.col("run_id") == name).select(
            "method", F.col("n_clusters").alias(f"n_clusters_{name}"),
            F.col("noise_ratio").alias(f"noise_ratio_{name}")), "method", "left")
    return out.fillna(0, [f"{c}_{name}" for c in ("n_clusters", "noise_ratio") for name in tables]).select(
        "method", "n_clusters_before", "n_clusters_after", "noise_ratio_before", "noise_ratio_after",
        "n_shops", "adjusted_rand_index")


def insights_report(predictions: DataFrame) -> DataFrame:
    """Per model and cluster: mean, median, std of every unscaled feature, label, type and size.

    The 92 columns: ``latent_cluster``, 87 ``{feature}_{mean,median,std}``,
    ``cluster_label``, ``cluster_type``, ``cluster_size``, ``raw_cluster``;
    the id column of the other model is null. ``cluster_type`` names the id column in
    use; rows are ordered by it, then by cluster, noise first.
    """
    parts = []
    for label in ("latent_cluster", "raw_cluster"):
        prof = cluster_profile(predictions.select("shop_id", *FEATURES),
                               predictions.select("shop_id", label), FEATURES, label=label)
        wide = prof.groupBy(label).agg(
            *[F.first(F.when(F.col("feature") == f, F.col(stat)), ignorenulls=True).alias(f"{f}_{stat}")
              for f in FEATURES for stat in ("mean", "median", "std")],
            F.max("n_shops").alias("cluster_size"))
        wide = wide.select(label, *[f"{f}_{s}" for f in FEATURES for s in ("mean", "median", "std")],
                           cluster_label(F.col(label)).alias("cluster_label"),
                           F.lit(label).alias("cluster_type"), "cluster_size")
        parts.append(wide)
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    cols = (["latent_cluster"] + [f"{f}_{s}" for f in FEATURES for s in ("mean", "median", "std")]
            + ["cluster_label", "cluster_type", "cluster_size", "raw_cluster"])
    return out.select(*cols).orderBy("cluster_type", "latent_cluster", "raw_cluster")


def score_and_report_job(spark: SparkSession, table: DataFrame, params: DataFrame, weights,
                         latent_model_dir: str, raw_model_dir: str, out_dir: str) -> DataFrame:
    """Load both clusterers, label and score every shop, write predictions and the insights report.

    Both are written below ``out_dir`` as Parquet tables, ``predictions`` and ``insights``, and
    as CSV files with a header, ``predictions_csv`` and ``insights_csv``.
    """
    latent_model = density.load(spark, latent_model_dir, MIN_CLUSTER_SIZE)
    raw_params = scaling.load_scaler(spark, f"{raw_model_dir}/scaler")
    raw_model = density.load(spark, f"{raw_model_dir}/model", MIN_CLUSTER_SIZE)
    latent = ae.encode(_vectors(table, params), weights).withColumnRenamed("latent", "vector")
    latent.write.mode("overwrite").parquet(f"{out_dir}/latent")
    latent = spark.read.parquet(f"{out_dir}/latent")
    raw_vec = _vectors(table, raw_params).withColumnRenamed("scaled", "vector").select("shop_id", "vector")
    n_lat, n_raw = latent.count(), raw_vec.count()
    lat_scores = density.predict(latent_model, latent, n_lat, max(1, latent_model.points.count()))
    raw_scores = density.predict(raw_model, raw_vec, n_raw, max(1, raw_model.points.count()))
    preds = (table.join(lat_scores.select("shop_id", F.col("cluster").alias("latent_cluster"),
                                          F.col("strength").alias("latent_cluster_strength")), "shop_id", "left")
             .join(raw_scores.select("shop_id", F.col("cluster").alias("raw_cluster"),
                                     F.col("strength").alias("raw_cluster_strength")), "shop_id", "left"))
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    write_csv(preds, f"{out_dir}/predictions_csv")
    for label in ("latent_cluster", "raw_cluster"):
        r = preds.agg(F.count_distinct(F.when(F.col(label) >= 0, F.col(label))).alias("k"),
                      F.avg((F.col(label) == -1).cast("double")).alias("noise")).collect()[0]
        log.info("%s: %s clusters, noise ratio %s", label, r["k"], r["noise"])
    report = insights_report(preds)
    report.write.mode("overwrite").parquet(f"{out_dir}/insights")
    report = spark.read.parquet(f"{out_dir}/insights").orderBy("cluster_type", "latent_cluster", "raw_cluster")
    write_csv(report.coalesce(1), f"{out_dir}/insights_csv")
    return report


def score_and_report_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save both clusterers with the saved scaler and encoder, then score all shops and report."""
    run = new_run_dir(spark, "score-report")
    table = prepare_shop_features(spark, base_dir)
    params = read_scaler_params(spark, base_dir)
    weights = saved_weights(spark, base_dir)
    fit_latent_job(spark, table, params, weights, f"{run}/latent_model")
    fit_raw_job(spark, table, f"{run}/raw_model")
    return score_and_report_job(spark, table, params, weights, f"{run}/latent_model", f"{run}/raw_model",
                                f"{run}/report")


def segment_and_publish(spark: SparkSession, sales: DataFrame, run: str, place: str) -> None:
    """All stages in order, each reading the previous stage's saved output below ``run``.

    Only after the last one the features, models, predictions and insights become the newest version
    at ``place`` (see ``sources.publish``); any failure stops the run and leaves the earlier version.
    """
    table = write_feature_table(spark, sales, f"{run}/features", quarantine_path=f"{run}/sales_quarantine")
    train_encoder_job(spark, table, f"{run}/encoder")
    params = scaling.load_scaler(spark, f"{run}/encoder/scaler")
    weights = ae.load_weights(spark, f"{run}/encoder/weights")
    fit_latent_job(spark, table, params, weights, f"{run}/latent_model")
    fit_raw_job(spark, table, f"{run}/raw_model")
    score_and_report_job(spark, table, params, weights, f"{run}/latent_model", f"{run}/raw_model", f"{run}/report")
    reports = {name: f"{run}/report/{name}" for name in ("predictions", "insights", "predictions_csv", "insights_csv")}
    models = {name: f"{run}/{name}" for name in ("features", "encoder", "latent_model", "raw_model")}
    publish(spark, place, models | reports)


def full_segmentation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment the shops from their raw sales history and return the published insights."""
    run = new_run_dir(spark, "full-run")
    segment_and_publish(spark, read_sales(spark, base_dir), run, f"{run}/published")
    return read_published(spark, f"{run}/published", "insights").orderBy("cluster_type", "latent_cluster", "raw_cluster")


# ----------------------------------------------------------- reference SQL

_POINTS = """pts AS (
  SELECT DISTINCT shop_id, vector FROM shop_embeddings
  WHERE vector IS NOT NULL AND len(vector) = 5
    AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)"""

EMBEDDING_REJECTS_SQL = """
SELECT DISTINCT shop_id,
       CASE WHEN vector IS NULL THEN 'null_vector'
            WHEN len(vector) <> 5 THEN 'bad_length'
            ELSE 'non_finite' END AS reason
FROM shop_embeddings
WHERE vector IS NULL OR len(vector) <> 5
   OR len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
"""

CORE_DISTANCES_SQL = f"""
WITH {_POINTS},
n AS (SELECT COUNT(*) AS n FROM pts),
d AS (SELECT a.shop_id, list_distance(a.vector, b.vector) AS dist,
             row_number() OVER (PARTITION BY a.shop_id ORDER BY list_distance(a.vector, b.vector)) AS r
      FROM pts a JOIN pts b ON a.shop_id <> b.shop_id)
SELECT p.shop_id, MAX(d.dist) FILTER (WHERE d.r = LEAST(50, n.n - 1))::DOUBLE AS core_distance
FROM pts p CROSS JOIN n LEFT JOIN d ON d.shop_id = p.shop_id
GROUP BY p.shop_id
"""

KNN_NEIGHBORS_SQL = f"""
WITH {_POINTS},
d AS (SELECT a.shop_id, b.shop_id AS neighbor_shop_id, list_distance(a.vector, b.vector) AS distance,
             row_number() OVER (PARTITION BY a.shop_id
                                ORDER BY list_distance(a.vector, b.vector), b.shop_id) AS rank
      FROM pts a JOIN pts b ON a.shop_id <> b.shop_id)
SELECT shop_id, rank::INTEGER AS rank, neighbor_shop_id, distance::DOUBLE AS distance FROM d WHERE rank <= 10
"""
