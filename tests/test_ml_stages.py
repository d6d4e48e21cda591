"""The estimators in a Pipeline: scaler, autoencoder and HDBSCAN on planted groups."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from shopseg.operators import scaling
from shopseg.operators.ml import HDBSCAN, AutoEncoder, AutoEncoderModel, RobustScaler, RobustScalerModel


def test_pipeline_of_estimators(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 8)) * 20
    x = np.vstack([c + rng.normal(size=(60, 8)) for c in centres])
    rows = [(i, [float(v) for v in x[i]]) for i in range(len(x))] + [(999, [None] + [0.0] * 7)]
    df = spark.createDataFrame(rows, "shop_id long, features array<double>")
    pipe = Pipeline(stages=[
        RobustScaler(inputCol="features", outputCol="scaled"),
        AutoEncoder(inputCol="scaled", outputCol="latent", latentDim=2, epochs=5, batchSize=32,
                    workDir=str(tmp_path / "ae")),
        HDBSCAN(featuresCol="latent", minClusterSize=20, modelDir=str(tmp_path / "hdb")),
    ])
    clean = df.filter(F.col("shop_id") != 999)
    fitted = pipe.fit(clean)
    out = fitted.transform(clean).collect()
    assert len(out) == 180
    assert all(len(r["latent"]) == 2 for r in out)
    assert all(r["cluster"] is not None and 0.0 <= r["strength"] <= 1.0 for r in out)

    scaler_model = fitted.stages[0]
    wide = clean.select("shop_id", *[F.col("features")[i].alias(f"f{i}") for i in range(8)])
    ref = {r["feature_pos"]: r for r in scaling.fit_robust_scaler(wide, [f"f{i}" for i in range(8)]).collect()}
    for r in scaler_model.table.collect():
        assert abs(r["center"] - ref[r["feature_pos"]]["center"]) < 1e-12
        assert abs(r["scale"] - ref[r["feature_pos"]]["scale"]) < 1e-12

    scaler_model.save(str(tmp_path / "scaler"))
    reloaded = RobustScalerModel.load(spark, str(tmp_path / "scaler"), "features", "scaled")
    a = {r["shop_id"]: r["scaled"] for r in scaler_model.transform(df).collect()}
    b = {r["shop_id"]: r["scaled"] for r in reloaded.transform(df).collect()}
    assert a == b and a[999][0] is None

    enc = fitted.stages[1]
    enc.save(spark, str(tmp_path / "weights"))
    again = AutoEncoderModel.load(spark, str(tmp_path / "weights"), "scaled", "latent")
    scaled = reloaded.transform(df)
    la = {r["shop_id"]: r["latent"] for r in enc.transform(scaled).collect()}
    lb = {r["shop_id"]: r["latent"] for r in again.transform(scaled).collect()}
    assert la == lb and la[999] is None
