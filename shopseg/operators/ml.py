"""Spark ML estimators for the three fitted stages, usable in a ``pyspark.ml.Pipeline``.

* :class:`RobustScaler` -> :class:`RobustScalerModel`: median / IQR scaling of an array column.
* :class:`AutoEncoder` -> :class:`AutoEncoderModel`: appends the latent vector of an array column.
* :class:`HDBSCAN` -> :class:`HDBSCANModel`: appends cluster and membership strength.

Models save to and load from Parquet tables (``save(path)`` / ``load(spark, path)``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopseg.operators import autoencoder as ae
from shopseg.operators import density, scaling
from shopseg.operators.stats import approx_quantiles, exact_quantiles
from shopseg.session import new_run_dir


def _param(name: str, doc: str, conv) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=conv)


# ------------------------------------------------------------------ robust scaler

class RobustScaler(Estimator, HasInputCol, HasOutputCol):
    """Centre each position of an array column on its median and divide by its IQR (1 when 0)."""

    exact = _param("exact", "exact quantiles (else approximate)", TypeConverters.toBoolean)

    def __init__(self, inputCol: str = "features", outputCol: str = "scaled", exact: bool = True):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="scaled", exact=True)
        self._set(inputCol=inputCol, outputCol=outputCol, exact=exact)

    def _fit(self, dataset: DataFrame) -> "RobustScalerModel":
        col = self.getInputCol()
        long = dataset.select(F.posexplode(col).alias("pos", "value")).select(
            (F.col("pos") + 1).cast("int").alias("feature_pos"),
            F.format_string("%s_%d", F.lit(col), F.col("pos") + 1).alias("feature"), "value")
        fit = exact_quantiles if self.getOrDefault(self.exact) else approx_quantiles
        q = fit(long, ["feature_pos", "feature"], "value", [0.25, 0.5, 0.75])
        iqr = F.col("q2") - F.col("q0")
        table = q.select("feature_pos", "feature", F.col("q1").alias("center"),
                         F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))
        return RobustScalerModel(table, inputCol=col, outputCol=self.getOutputCol())


class RobustScalerModel(Model, HasInputCol, HasOutputCol):
    def __init__(self, table: DataFrame | None = None, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self.table = table
        self._setDefault(inputCol="features", outputCol="scaled")
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return scaling.apply_scaler(dataset, self.table, vector=self.getInputCol(), out=self.getOutputCol())

    def save(self, path: str) -> None:
        scaling.save_scaler(self.table, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, inputCol: str = "features",
             outputCol: str = "scaled") -> "RobustScalerModel":
        return cls(scaling.load_scaler(spark, path), inputCol=inputCol, outputCol=outputCol)


# ------------------------------------------------------------------ autoencoder

def _append_vectors(dataset: DataFrame, in_col: str, out_col: str, fn) -> DataFrame:
    """Append ``fn(matrix)`` row-wise as an array column; rows with a missing value get null."""
    schema = T.StructType(dataset.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            out = [None] * len(pdf)
            ok = [i for i, v in enumerate(pdf[in_col]) if v is not None and not any(x is None or x != x for x in v)]
            if ok:
                x = np.stack([np.asarray(pdf[in_col].iloc[i], dtype=np.float64) for i in ok])
                y = fn(x)
                for j, i in enumerate(ok):
                    out[i] = y[j]
            pdf[out_col] = pd.Series(out, dtype="object")
            yield pdf

    return dataset.mapInPandas(run, schema)


class AutoEncoder(Estimator, HasInputCol, HasOutputCol, HasSeed):
    """Train the dense autoencoder on an array column with parameter averaging across shards."""

    keyCol = _param("keyCol", "key column used for the split and the shards", TypeConverters.toString)
    latentDim = _param("latentDim", "latent width", TypeConverters.toInt)
    epochs = _param("epochs", "maximum number of epochs", TypeConverters.toInt)
    batchSize = _param("batchSize", "mini-batch size", TypeConverters.toInt)
    patience = _param("patience", "epochs without a better validation loss before stopping", TypeConverters.toInt)
    validationShare = _param("validationShare", "share of keys held out", TypeConverters.toFloat)
    rowsPerShard = _param("rowsPerShard", "rows per training shard", TypeConverters.toInt)
    workDir = _param("workDir", "folder for the training rows (default: below spark.checkpoint.dir)",
                     TypeConverters.toString)

    def __init__(self, inputCol: str = "scaled", outputCol: str = "latent", keyCol: str = "shop_id",
                 latentDim: int = 5, epochs: int = 30, batchSize: int = 300, patience: int = 5,
                 validationShare: float = 0.35, rowsPerShard: int = 50_000, seed: int = 42,
                 workDir: str | None = None):
        super().__init__()
        self._setDefault(inputCol="scaled", outputCol="latent", keyCol="shop_id", latentDim=5, epochs=30,
                         batchSize=300, patience=5, validationShare=0.35, rowsPerShard=50_000, seed=42)
        kwargs = dict(inputCol=inputCol, outputCol=outputCol, keyCol=keyCol, latentDim=latentDim, epochs=epochs,
                      batchSize=batchSize, patience=patience, validationShare=validationShare,
                      rowsPerShard=rowsPerShard, seed=seed)
        if workDir is not None:
            kwargs["workDir"] = workDir
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "AutoEncoderModel":
        g = self.getOrDefault
        cfg = ae.TrainConfig(latent_dim=g(self.latentDim), seed=g(self.seed), epochs=g(self.epochs),
                             batch_size=g(self.batchSize), patience=g(self.patience),
                             validation_share=g(self.validationShare), rows_per_shard=g(self.rowsPerShard))
        spark = dataset.sparkSession
        key, col = g(self.keyCol), self.getInputCol()
        rows = ae.complete_vectors(dataset.select(key, col), col)
        work = g(self.workDir) if self.isDefined(self.workDir) else new_run_dir(spark, "autoencoder")
        prepared = ae.prepare_training_rows(rows, cfg, rows.count(), vector=col, key=key)
        prepared.write.mode("overwrite").parquet(f"{work}/training_rows")
        weights, history = ae.train(spark, spark.read.parquet(f"{work}/training_rows"), cfg, key=key)
        return AutoEncoderModel(weights, history, inputCol=col, outputCol=self.getOutputCol())


class AutoEncoderModel(Model, HasInputCol, HasOutputCol):
    def __init__(self, weights: dict | None = None, history: list | None = None, inputCol: str = "scaled",
                 outputCol: str = "latent"):
        super().__init__()
        self.weights = weights
        self.history = history or []
        self._setDefault(inputCol="scaled", outputCol="latent")
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = {k: np.asarray(v) for k, v in self.weights.items()}
        return _append_vectors(dataset, self.getInputCol(), self.getOutputCol(), lambda x: ae.encode_array(x, w))

    def reconstruct(self, dataset: DataFrame, outputCol: str = "reconstruction") -> DataFrame:
        w = {k: np.asarray(v) for k, v in self.weights.items()}
        return _append_vectors(dataset, self.getInputCol(), outputCol, lambda x: ae.reconstruct_array(x, w))

    def save(self, spark: SparkSession, path: str) -> None:
        ae.save_weights(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, inputCol: str = "scaled",
             outputCol: str = "latent") -> "AutoEncoderModel":
        return cls(ae.load_weights(spark, path), inputCol=inputCol, outputCol=outputCol)


# ------------------------------------------------------------------ HDBSCAN

class HDBSCAN(Estimator):
    """Density clustering of an array column; noise is -1."""

    keyCol = _param("keyCol", "key column, one row per key", TypeConverters.toString)
    featuresCol = _param("featuresCol", "array column to cluster", TypeConverters.toString)
    predictionCol = _param("predictionCol", "output cluster column", TypeConverters.toString)
    strengthCol = _param("strengthCol", "output membership strength column", TypeConverters.toString)
    minClusterSize = _param("minClusterSize", "smallest cluster", TypeConverters.toInt)
    minSamples = _param("minSamples", "neighbours for the core distance (default minClusterSize)",
                        TypeConverters.toInt)
    modelDir = _param("modelDir", "folder for the model tables (default: below spark.checkpoint.dir)",
                      TypeConverters.toString)

    def __init__(self, featuresCol: str = "vector", keyCol: str = "shop_id", predictionCol: str = "cluster",
                 strengthCol: str = "strength", minClusterSize: int = 50, minSamples: int | None = None,
                 modelDir: str | None = None):
        super().__init__()
        self._setDefault(featuresCol="vector", keyCol="shop_id", predictionCol="cluster", strengthCol="strength",
                         minClusterSize=50)
        kwargs = dict(featuresCol=featuresCol, keyCol=keyCol, predictionCol=predictionCol,
                      strengthCol=strengthCol, minClusterSize=minClusterSize)
        if minSamples is not None:
            kwargs["minSamples"] = minSamples
        if modelDir is not None:
            kwargs["modelDir"] = modelDir
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "HDBSCANModel":
        g = self.getOrDefault
        spark = dataset.sparkSession
        out = g(self.modelDir) if self.isDefined(self.modelDir) else new_run_dir(spark, "hdbscan")
        ms = g(self.minSamples) if self.isDefined(self.minSamples) else None
        model = density.fit(spark, dataset.select(g(self.keyCol), g(self.featuresCol)), g(self.minClusterSize),
                            out, min_samples=ms, key=g(self.keyCol), vector=g(self.featuresCol))
        return HDBSCANModel(model, g(self.predictionCol), g(self.strengthCol))


class HDBSCANModel(Model):
    def __init__(self, model: density.DensityModel | None = None, predictionCol: str = "cluster",
                 strengthCol: str = "strength"):
        super().__init__()
        self.model = model
        self.predictionCol = predictionCol
        self.strengthCol = strengthCol

    def labels(self) -> DataFrame:
        """Labels of the training rows as fitted."""
        return self.model.labels()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, vec = self.model.key, self.model.vector
        rows = dataset.select(key, vec)
        scored = density.predict(self.model, rows, rows.count(), max(1, self.model.points.count()))
        scored = scored.select(key, F.col("cluster").alias(self.predictionCol),
                               F.col("strength").alias(self.strengthCol))
        return dataset.join(scored, key, "left")

    @classmethod
    def load(cls, spark: SparkSession, path: str, min_cluster_size: int, min_samples: int | None = None,
             key: str = "shop_id", vector: str = "vector") -> "HDBSCANModel":
        return cls(density.load(spark, path, min_cluster_size, min_samples, key, vector))
