"""Scoring shops continuously as new deliveries change their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import autoencoder as ae
from shopseg.operators import density
from shopseg.operators import features as feature_ops
from shopseg.operators import scaling
from shopseg.plans.features import feature_order, prepare_shop_features, to_feature_matrix
from shopseg.sources import upsert
from shopseg.sources import sales as sales_source
from shopseg.streaming.sales_stream import feed_stream, read_lines_stream, single_file_glob

SCORES_SCHEMA = "shop_id long, latent_cluster int, latent_cluster_strength double, scored_batch long"


def scoring_stream(spark: SparkSession, lines: DataFrame, history: DataFrame, params: DataFrame, weights,
                   model: density.DensityModel, store: str) -> None:
    """Ingest arriving lines; re-score every shop whose rows changed, upserting ``{store}/scores``.

    A touched shop is recomputed from its whole history plus everything
    ingested so far; shops that are not eligible any more lose their score.
    """
    n_train = max(1, model.points.count())
    order = feature_order(params)

    def on_batch(new_rows: DataFrame, batch_id: int) -> None:
        changed = sales_source.valid_sales(new_rows).select("shop_id").distinct().persist()
        if changed.limit(1).count() == 0:
            changed.unpersist()
            return
        ingested = spark.read.parquet(f"{store}/history").drop("batch_id")
        known = sales_source.valid_sales(history.unionByName(ingested.select(*history.columns)))
        rows = known.join(changed, "shop_id", "left_semi")
        table = feature_ops.shop_features(rows, eligible_only=True, tasks=feature_ops.tasks_for(known))
        matrix = to_feature_matrix(table, order)
        scaled = ae.complete_vectors(scaling.apply_scaler(matrix, params), "scaled")
        latent = ae.encode(scaled, weights).withColumnRenamed("latent", "vector")
        latent.write.mode("overwrite").parquet(f"{store}/latent/{batch_id}")
        latent = spark.read.parquet(f"{store}/latent/{batch_id}")
        scored = density.predict(model, latent, latent.count(), n_train).select(
            "shop_id", F.col("cluster").alias("latent_cluster"), F.col("strength").alias("latent_cluster_strength"),
            F.lit(batch_id).cast("long").alias("scored_batch"))
        upsert.upsert(spark, f"{store}/scores", changed, scored, "shop_id", f"{store}/staging")
        changed.unpersist()

    feed_stream(spark, lines, store, on_batch=on_batch)


def score_new_shops_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit a latent clusterer with the saved scaler and encoder, then score shops as deliveries arrive."""
    from shopseg.plans.encoder import saved_weights
    from shopseg.plans.segmentation import fit_latent_job
    from shopseg.session import new_run_dir
    from shopseg.sources.tables import read_sales, read_scaler_params

    run = new_run_dir(spark, "stream-scoring")
    params = read_scaler_params(spark, base_dir)
    weights = saved_weights(spark, base_dir)
    fit_latent_job(spark, prepare_shop_features(spark, base_dir), params, weights, f"{run}/latent_model")
    model = density.load(spark, f"{run}/latent_model", 50)
    lines = read_lines_stream(spark, single_file_glob(base_dir, "sales_feed_lines"))
    scoring_stream(spark, lines, read_sales(spark, base_dir), params, weights, model, f"{run}/store")
    return upsert.read_keyed(spark, f"{run}/store/scores")
