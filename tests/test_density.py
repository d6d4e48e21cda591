"""Density clustering: kNN join, core distances, spanning tree, hierarchy and prediction."""

import os

import numpy as np
import pytest
from shopseg.plans import segmentation as plans
from tests.compare import assert_matches_sql

LINE = [0.0, 1.0, 2.0, 3.0, 20.0, 21.0, 22.0, 23.0, 60.0]


def points_df(spark, values, start=0):
    rows = [(start + i, [float(x)] if np.isscalar(x) else [float(v) for v in x]) for i, x in enumerate(values)]
    return spark.createDataFrame(rows, "shop_id long, vector array<double>")


def brute_mst_weight(x, core):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    mr = np.maximum(np.maximum(d, core[:, None]), core[None, :])
    in_tree = np.zeros(n, bool)
    in_tree[0] = True
    best = mr[0].copy()
    total = 0.0
    for _ in range(n - 1):
        cand = np.where(in_tree, np.inf, best)
        j = int(np.argmin(cand))
        total += cand[j]
        in_tree[j] = True
        best = np.minimum(best, mr[j])
    return total


def brute_core(x, ms):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return np.sort(d, axis=1)[:, min(ms, len(x) - 1) - 1]


@pytest.mark.parametrize("query,sql", [
    (plans.embedding_rejects, plans.EMBEDDING_REJECTS_SQL),
    (plans.core_distances, plans.CORE_DISTANCES_SQL),
    (plans.knn_neighbors, plans.KNN_NEIGHBORS_SQL),
], ids=["embedding_rejects", "core_distances", "knn_neighbors"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embedding_queries_match_sql(spark, query, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(query(spark, base), base, sql, tol=1e-9)


def test_segment_embeddings_end_to_end(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = plans.segment_embeddings_end_to_end(spark, base).collect()
    fit = {r["shop_id"]: r["cluster"] for r in plans.hdbscan_fit(spark, base).collect()}
    assert {r["shop_id"] for r in out} == set(fit)
    sizes = {}
    for r in out:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in out)
    assert all(0.0 <= r["strength"] <= 1.0 for r in out)
    assert all(size >= 50 for c, size in
               ((c, sum(1 for v in fit.values() if v == c)) for c in set(fit.values()) if c >= 0))


def test_parameter_sweep_matches_single_fits(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sweep = {r["min_cluster_size"]: r for r in plans.hdbscan_parameter_sweep(spark, base).collect()}
    assert sorted(sweep) == [25, 50, 100]
    fit = [r["cluster"] for r in plans.hdbscan_fit(spark, base).collect()]
    assert sweep[50]["n_points"] == len(fit)
    assert sweep[50]["n_clusters"] == len({c for c in fit if c >= 0})
    assert abs(sweep[50]["noise_ratio"] - sum(c == -1 for c in fit) / len(fit)) < 1e-12
    for mcs, r in sweep.items():
        assert r["n_clusters"] <= r["n_points"] // mcs
