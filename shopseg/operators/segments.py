"""Reports over cluster assignments: summaries, sizes, profiles, comparisons and drift.

Assignments are rows ``(shop_id, run_id, latent_cluster, latent_cluster_strength,
raw_cluster, raw_cluster_strength)``; -1 is noise, a null label a failed score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.operators.scaling import long_features
from shopseg.operators.stats import approx_quantiles, exact_quantiles

METHODS = ("latent", "raw")


def method_labels(segments: DataFrame) -> DataFrame:
    """One row per assignment and method: ``(shop_id, run_id, method, cluster, strength)``."""
    rows = F.array(
        F.struct(F.lit("latent").alias("method"), F.col("latent_cluster").alias("cluster"),
                 F.col("latent_cluster_strength").alias("strength")),
        F.struct(F.lit("raw").alias("method"), F.col("raw_cluster").alias("cluster"),
                 F.col("raw_cluster_strength").alias("strength")))
    return segments.select("shop_id", "run_id", F.inline(rows))


def _noise_ratio(noise: str, total: str):
    return F.when(F.col(total) > 0, F.col(noise) / F.col(total)).otherwise(F.lit(0.0))


def cluster_summary(segments: DataFrame) -> DataFrame:
    """Clusters and noise share per (run, method), over rows with a label."""
    sizes = (method_labels(segments)
             .groupBy("run_id", "method", "cluster").agg(F.count(F.lit(1)).alias("size")))
    out = sizes.groupBy("run_id", "method").agg(
        F.coalesce(F.sum(F.when(F.col("cluster").isNotNull(), F.col("size"))), F.lit(0)).cast("bigint")
        .alias("n_shops"),
        F.count(F.when(F.col("cluster") != -1, F.lit(1))).alias("n_clusters"),
        F.coalesce(F.sum(F.when(F.col("cluster") == -1, F.col("size"))), F.lit(0)).alias("_noise"))
    return out.select("run_id", "method", "n_shops", "n_clusters",
                      _noise_ratio("_noise", "n_shops").alias("noise_ratio"))


def cluster_sizes(segments: DataFrame) -> DataFrame:
    return (method_labels(segments).filter(F.col("cluster").isNotNull())
            .groupBy("run_id", "method", "cluster").agg(F.count(F.lit(1)).alias("cluster_size")))


def run_assignments(segments: DataFrame, run_id: str) -> DataFrame:
    return segments.filter(F.col("run_id") == run_id)


def cluster_profile(table: DataFrame, labels: DataFrame, features: list[str], label: str = "latent_cluster",
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Mean, median and sample std of each unscaled feature per cluster (noise included).

    ``labels`` holds ``shop_id`` and ``label``; rows with a null label are left out.
    The median is exact by default and never holds a whole cluster in one task.
    """
    joined = table.join(labels.filter(F.col(label).isNotNull()).select("shop_id", label), "shop_id", "inner")
    long = long_features(joined.select("shop_id", label, *features)
                         .withColumnRenamed(label, "_label"), features, key="_label")
    keys = ["_label", "feature_pos", "feature"]
    moments = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_shops"), F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("std"))
    if exact:
        med = exact_quantiles(long, keys, "value", [0.5], accuracy=accuracy)
    else:
        med = approx_quantiles(long, keys, "value", [0.5], accuracy=accuracy)
    out = moments.join(med.select(*keys, F.col("q0").alias("median")), on=keys, how="left")
    return out.select(F.col("_label").cast("int").alias(label), "feature", "n_shops", "mean", "median", "std")


def method_comparison(labels: DataFrame) -> DataFrame:
    """Per method: shops, clusters, noise and the largest non-noise cluster.

    ``labels`` are :func:`method_labels` rows of one run.
    """
    sizes = (labels.filter(F.col("cluster").isNotNull())
             .groupBy("method", "cluster").agg(F.count(F.lit(1)).alias("size")))
    out = sizes.groupBy("method").agg(
        F.sum("size").cast("bigint").alias("n_shops"),
        F.count(F.when(F.col("cluster") != -1, F.lit(1))).alias("n_clusters"),
        F.coalesce(F.sum(F.when(F.col("cluster") == -1, F.col("size"))), F.lit(0)).cast("bigint").alias("n_noise"),
        F.coalesce(F.max(F.when(F.col("cluster") != -1, F.col("size"))), F.lit(0)).cast("bigint")
        .alias("largest_cluster_size"))
    return out.select("method", "n_shops", "n_clusters", "n_noise",
                      _noise_ratio("n_noise", "n_shops").alias("noise_ratio"), "largest_cluster_size")


def run_pairs(segments: DataFrame, before: str, after: str) -> DataFrame:
    """Per shop and method, the labels of two runs (shops labelled in both only)."""
    labels = method_labels(segments).filter(F.col("cluster").isNotNull())
    a = labels.filter(F.col("run_id") == before).select("shop_id", "method", F.col("cluster").alias("from_cluster"))
    b = labels.filter(F.col("run_id") == after).select("shop_id", "method", F.col("cluster").alias("to_cluster"))
    return a.join(b, on=["shop_id", "method"], how="inner")


def transition_matrix(segments: DataFrame, before: str, after: str, method: str = "latent") -> DataFrame:
    return (run_pairs(segments, before, after).filter(F.col("method") == method)
            .groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_shops")))


def _pairs(c):
    return c * (c - 1) / 2.0


def adjusted_rand_index(spark: SparkSession, segments: DataFrame, before: str, after: str) -> DataFrame:
    """Adjusted Rand index between two runs per method, from the contingency table only."""
    cont = (run_pairs(segments, before, after)
            .groupBy("method", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("nij")))
    total = cont.groupBy("method").agg(F.sum("nij").alias("n"), F.sum(_pairs(F.col("nij"))).alias("s"))
    rows = (cont.groupBy("method", "from_cluster").agg(F.sum("nij").alias("a"))
            .groupBy("method").agg(F.sum(_pairs(F.col("a"))).alias("sa")))
    cols = (cont.groupBy("method", "to_cluster").agg(F.sum("nij").alias("b"))
            .groupBy("method").agg(F.sum(_pairs(F.col("b"))).alias("sb")))
    methods = spark.createDataFrame([(m,) for m in METHODS], "method string")
    j = methods.join(total, "method", "left").join(rows, "method", "left").join(cols, "method", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    expected = F.col("sa") * F.col("sb") / _pairs(F.col("n"))
    maximum = (F.col("sa") + F.col("sb")) / 2.0
    index = (F.when(n < 2, F.lit(None).cast("double"))
             .when(maximum == expected, F.lit(1.0))
             .otherwise((F.col("s") - expected) / (maximum - expected)))
    return j.select("method", n.alias("n_shops"), index.alias("adjusted_rand_index"))


def share_drift(segments: DataFrame, before: str, after: str) -> DataFrame:
    """Each cluster's share of labelled shops in two runs, per method, and the change."""
    counts = (method_labels(segments).filter(F.col("cluster").isNotNull()
                                             & F.col("run_id").isin(before, after))
              .groupBy("method", "run_id", "cluster").agg(F.count(F.lit(1)).alias("c")))
    totals = counts.groupBy("method", "run_id").agg(F.sum("c").alias("t"))
    shares = counts.join(totals, ["method", "run_id"]).withColumn("share", F.col("c") / F.col("t"))
    out = shares.groupBy("method", "cluster").agg(
        F.coalesce(F.max(F.when(F.col("run_id") == before, F.col("share"))), F.lit(0.0)).alias("share_before"),
        F.coalesce(F.max(F.when(F.col("run_id") == after, F.col("share"))), F.lit(0.0)).alias("share_after"))
    return out.withColumn("share_change", F.col("share_after") - F.col("share_before"))


def monthly_by_segment(monthly: DataFrame, labels: DataFrame, label: str = "latent_cluster") -> DataFrame:
    """Active shops, total quantity and mean assortment per cluster and month."""
    joined = monthly.join(labels.filter(F.col(label).isNotNull()).select("shop_id", label), "shop_id", "inner")
    return joined.groupBy(label, "year", "month").agg(
        F.count(F.lit(1)).alias("n_active_shops"),
        F.sum("monthly_sales_qty").alias("total_sales_qty"),
        F.avg(F.col("monthly_unique_products").cast("double")).alias("mean_unique_products"))


def carried_over_labels(old: DataFrame, new: DataFrame, label: str = "latent_cluster") -> DataFrame:
    """``shop_id``, the new label and ``stable_cluster``, the new clusters numbered after the old ones they continue.

    An old and a new cluster match when each is the other's best by shared over
    united shops (ties: smaller number). Unmatched new clusters follow the old
    run's largest number; noise stays -1 and a null label null.
    """
    a = old.filter(F.col(label) != -1).select("shop_id", F.col(label).alias("a"))
    b = new.filter(F.col(label) != -1).select("shop_id", F.col(label).alias("b"))
    overlap = (a.join(b, "shop_id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
               .join(a.groupBy("a").agg(F.count(F.lit(1)).alias("n_a")), "a")
               .join(b.groupBy("b").agg(F.count(F.lit(1)).alias("n_b")), "b")
               .select("a", "b", (F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))).alias("overlap")))
    best_b = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("overlap"), "b"))
    best_a = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("overlap"), "a"))
    matched = (overlap.withColumn("best_b", best_b).withColumn("best_a", best_a)
               .filter("best_a = 1 AND best_b = 1").select("b", "a"))
    # From here on one row per cluster, each of many shops, so one ordered window can number them.
    largest = a.agg(F.coalesce(F.max("a"), F.lit(-1)).alias("largest"))
    clusters = b.select("b").distinct().join(matched, "b", "left").crossJoin(largest)
    place = F.row_number().over(Window.partitionBy(F.col("a").isNull()).orderBy("b"))
    numbers = clusters.select("b", F.coalesce("a", F.col("largest") + place).cast("int").alias("number"))
    return (new.join(numbers, new[label] == numbers["b"], "left")
            .select("shop_id", label, F.when(F.col(label) == -1, F.lit(-1)).otherwise(F.col("number"))
                    .cast("int").alias("stable_cluster")))


def exemplars(assignments: DataFrame, label: str = "latent_cluster") -> DataFrame:
    """The shops with the highest membership strength of each cluster, ties included; noise has none."""
    strength = f"{label}_strength"
    scored = (assignments.filter((F.col(label) != -1) & F.col(strength).isNotNull() & ~F.isnan(strength))
              .select(label, "shop_id", strength))
    top = scored.groupBy(label).agg(F.max(strength).alias(strength))
    return scored.join(top, [label, strength], "left_semi").select(label, "shop_id", strength)


def feature_drift(before: DataFrame, after: DataFrame, labels: DataFrame, features: list[str],
                  label: str = "latent_cluster") -> DataFrame:
    """Change of each feature's median per segment, over the shops that both feature tables hold."""
    common = (labels.join(before.select("shop_id"), "shop_id", "left_semi")
              .join(after.select("shop_id"), "shop_id", "left_semi"))
    old = cluster_profile(before, common, features, label)
    new = cluster_profile(after, common, features, label)
    return (old.select(label, "feature", "n_shops", F.col("median").alias("median_before"))
            .join(new.select(label, "feature", F.col("median").alias("median_after")), [label, "feature"])
            .withColumn("median_change", F.col("median_after") - F.col("median_before")))


def attribute_crosstab(labels: DataFrame, register: DataFrame, attributes: list[str],
                       label: str = "latent_cluster") -> DataFrame:
    """Shops per segment and attribute value, with the value's share of the segment and of all segments.

    A shop counts with its latest register entry; null is a value of its own, also for shops without an entry.
    """
    latest = (register.groupBy("shop_id").agg(F.max_by(F.struct(*attributes), "updated_at").alias("entry"))
              .select("shop_id", "entry.*"))
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in attributes])
    counts = (labels.filter(F.col(label).isNotNull()).join(latest, "shop_id", "left")
              .select(label, F.inline(values))
              .groupBy(label, "attribute", "value").agg(F.count(F.lit(1)).alias("n_shops")))
    total = lambda *keys: F.sum("n_shops").over(Window.partitionBy(*keys))
    return counts.select(label, "attribute", "value", "n_shops",
                         (F.col("n_shops") / total(label, "attribute")).alias("share_of_segment"),
                         (total("attribute", "value") / total("attribute")).alias("share_overall"))
