"""Approximate queries stay within their stated error; the robust scaler on small exact fixtures."""

import bisect
import os

from pyspark.sql import functions as F

from shopseg.operators import scaling
from shopseg.plans import features as fplans
from shopseg.plans import reports as rplans


def _base(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_approx_unique_products_within_bounds(spark):
    base = _base()
    exact = fplans.monthly_rollup(spark, base)
    approx = rplans.approx_monthly_unique_products(spark, base).withColumnRenamed("monthly_sales_qty", "aq")
    j = exact.join(approx, ["shop_id", "year", "month"], "full_outer").collect()
    assert len(j) == exact.count()
    for r in j:
        e, a = r["monthly_unique_products"], r["approx_unique_products"]
        assert abs(r["monthly_sales_qty"] - r["aq"]) <= 1e-9 * max(1.0, abs(r["monthly_sales_qty"]))
        if e <= 100:
            assert a == e
        else:
            assert abs(a - e) <= 0.05 * e


def test_approx_active_shops_within_bounds(spark):
    base = _base()
    valid = fplans.valid_sales(spark, base)
    exact = valid.groupBy("year", "month").agg(F.count_distinct("shop_id").alias("e"))
    approx = rplans.approx_active_shops_by_month(spark, base)
    rows = exact.join(approx, ["year", "month"], "full_outer").collect()
    for r in rows:
        if r["e"] <= 100:
            assert r["approx_active_shops"] == r["e"]
        else:
            assert abs(r["approx_active_shops"] - r["e"]) <= 0.02 * r["e"]


def test_scaler_fixture_exact(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, 10.0, 5.0), (5, None, 9.0)],
        "shop_id long, a double, b double")
    params = {r["feature"]: r for r in scaling.fit_robust_scaler(df, ["a", "b"]).collect()}
    assert params["a"]["center"] == 2.5 and params["a"]["scale"] == 3.0
    assert params["b"]["center"] == 5.0 and params["b"]["scale"] == 1.0
    matrix = df.select("shop_id", F.array("a", "b").alias("features"))
    out = {r["shop_id"]: r["scaled"] for r in
           scaling.apply_scaler(matrix, scaling.fit_robust_scaler(df, ["a", "b"])).collect()}
    assert abs(out[1][0] + 0.5) < 1e-12 and abs(out[4][0] - 2.5) < 1e-12
    assert out[5][0] is None and out[5][1] == 4.0


def test_approx_scaler_within_rank_bounds(spark):
    base = _base()
    exact = {r["feature"]: r for r in rplans.scaler_fit(spark, base).collect()}
    approx = {r["feature"]: r for r in rplans.scaler_fit_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for name, r in exact.items():
        assert abs(approx[name]["center"] - r["center"]) <= max(1e-6, 0.05 * abs(r["scale"]))


def test_approx_cluster_profile_exact_moments(spark):
    base = _base()
    exact = {(r["latent_cluster"], r["feature"]): r for r in rplans.cluster_profile(spark, base).collect()}
    approx = {(r["latent_cluster"], r["feature"]): r for r in rplans.approx_cluster_profile(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, r in exact.items():
        assert approx[k]["n_shops"] == r["n_shops"]
        assert abs(approx[k]["mean"] - r["mean"]) <= 1e-9 * max(1, abs(r["mean"]))


def test_scaler_refitted_from_sketches_stays_within_its_rank_error(spark):
    # Skewed values in three deliveries of different size, ties and nulls among them.
    values = F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 7 == 0, F.lit(3.0)).otherwise(F.exp(F.randn(5) * 2))
    table = spark.range(60_000).select(F.col("id").alias("shop_id"), values.alias("a"), F.lit(4.0).alias("b")).persist()
    parts = [table.filter(c) for c in ("shop_id < 1000", "shop_id BETWEEN 1000 AND 39999", "shop_id >= 40000", "shop_id < 0")]
    sketches = [scaling.feature_sketches(part, ["a", "b"]) for part in parts]
    found = {r["feature"]: r for r in scaling.scaler_from_sketches(
        sketches[0].union(sketches[1]).union(sketches[2]).union(sketches[3])).collect()}
    known = sorted(r["a"] for r in table.select("a").dropna().collect())
    rank = lambda x: (bisect.bisect_left(known, x) / len(known), bisect.bisect_right(known, x) / len(known))
    low, high = rank(found["a"]["center"])
    assert low - 0.01 <= 0.5 <= high + 0.01 and found["a"]["n_rows"] == len(known)
    at = lambda share: known[int(share * len(known))]
    assert at(0.74) - at(0.26) <= found["a"]["scale"] <= at(0.76) - at(0.24)
    assert (found["b"]["center"], found["b"]["scale"], found["b"]["n_rows"]) == (4.0, 1.0, 60_000)
