"""Jobs that segment other entities, retrain and compare: made-up small tables and reference SQL."""

import datetime as dt
import os

from shopseg.operators import segments
from shopseg.plans import segmentation
from shopseg.plans.features import PREPARE_SHOP_FEATURES_SQL
from tests.compare import ROUNDED, assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_product_features_count_shops(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = segmentation.segment_products_by_demand(spark, base)
    assert got.columns[0] == "product_id" and got.columns[-1] == "demand_cluster"
    sql = PREPARE_SHOP_FEATURES_SQL.replace(
        "FROM shop_sales\nWHERE", "FROM (SELECT * REPLACE (product_id AS shop_id, shop_id AS product_id) "
        "FROM shop_sales WHERE shop_id IS NOT NULL)\nWHERE")
    names = ["product_id"] + [c.replace("unique_shops", "unique_products") for c in got.columns[1:-1]]
    assert_same_rows(rows_of_spark(got.drop("demand_cluster")), rows_of_sql(duck(base), sql), 1e-9,
                     columns=names, rounded=ROUNDED)


def test_comparison_with_retrained_segments(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r["method"]: r for r in segmentation.retrain_and_compare_segments(spark, base).collect()}
    assert set(rows) == {"latent", "raw"}
    # Fewer shops than a cluster needs: all are noise in both runs, so the runs agree.
    for r in rows.values():
        assert (r["n_clusters_before"], r["noise_ratio_before"], r["adjusted_rand_index"]) == (0, 1.0, 1.0)


def test_drift_counts_shops_of_both_tables(spark):
    before = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 100.0)], "shop_id long, x double")
    after = spark.createDataFrame([(1, 2.0), (2, 8.0), (4, 100.0)], "shop_id long, x double")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 0), (5, None)], "shop_id long, latent_cluster int")
    rows = segments.feature_drift(before, after, labels, ["x"]).collect()
    assert [tuple(r) for r in rows] == [(0, "x", 2, 2.0, 5.0, 3.0)]


def test_clusters_keep_their_numbers(spark):
    schema = "shop_id long, latent_cluster int"
    old = spark.createDataFrame([(i, 0 if i < 4 else 1) for i in range(8)] + [(8, -1), (9, None)], schema)
    new = spark.createDataFrame([(i, 5 if i < 4 else 3) for i in range(8)] + [(8, 2), (9, -1), (10, None)], schema)
    stable = {r["shop_id"]: r["stable_cluster"] for r in segments.carried_over_labels(old, new).collect()}
    assert stable == {**{i: 0 if i < 4 else 1 for i in range(8)}, 8: 2, 9: -1, 10: None}


def test_latest_register_entry_counts_with_its_nulls(spark):
    register = spark.createDataFrame(
        [(1, "north", dt.datetime(2024, 1, 1)), (1, None, dt.datetime(2024, 2, 1)), (2, "north", dt.datetime(2024, 1, 1))],
        "shop_id long, region string, updated_at timestamp")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, -1)], "shop_id long, latent_cluster int")
    rows = {(r[0], r[2]): tuple(r[3:]) for r in segments.attribute_crosstab(labels, register, ["region"]).collect()}
    assert rows == {(0, None): (1, 0.5, 2 / 3), (0, "north"): (1, 0.5, 1 / 3), (-1, None): (1, 1.0, 2 / 3)}
