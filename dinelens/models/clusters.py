"""Cluster zip codes by term usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

_MAX_ATTEMPTS = 20


def assign_clusters(scores: DataFrame, seed: int, k: int = 8) -> DataFrame:
    """Assign zip codes to ``k`` clusters with k-means, or fewer if there are fewer distinct profiles.

    ``scores`` must contain every term for every zip code. Returns ``(zip_code, cluster_id)``, where
    ``cluster_id`` is the lowest zip code in the cluster.
    """
    profiles_df = materialize(
        scores.groupBy("zip_code").agg(
            F.expr("sort_array(collect_list(struct(term, score))).score as profile")
        )
    )
    if len(profiles_df.select("profile").distinct().take(k + 1)) <= k:
        labelled_df = profiles_df.selectExpr("zip_code", "profile as label")
    else:
        labelled_df = _k_means(
            profiles_df.withColumn("features", array_to_vector("profile")), k, seed
        )
    cluster_ids_df = labelled_df.groupBy("label").agg(
        F.expr("min(zip_code) as cluster_id")
    )
    return join_lookup(labelled_df, cluster_ids_df, ["label"]).drop("label")


def cluster_means(scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute ``mean_score`` per cluster and term."""
    members_df = scores.join(clusters, "zip_code")
    return members_df.groupBy("cluster_id", "term").agg(
        F.expr("avg(score) as mean_score")
    )


def describe_members(
    scores: DataFrame, clusters: DataFrame, centroids: DataFrame, bed_usage: DataFrame
) -> DataFrame:
    """Return each zip code's Euclidean ``distance`` to its cluster centroid and the cluster's mean bed usage."""
    distances_df = (
        join_lookup(
            scores.join(clusters, "zip_code"), centroids, ["cluster_id", "term"]
        )
        .groupBy("zip_code", "cluster_id")
        .agg(F.expr("sqrt(sum(pow(score - mean_score, 2))) as distance"))
    )
    usage_df = (
        clusters.join(bed_usage, "zip_code")
        .groupBy("cluster_id")
        .agg(F.expr("avg(bed_usage) as cluster_usage"))
    )
    # The usage table has one row per cluster, so it is small enough to broadcast.
    joined_df = distances_df.join(F.broadcast(usage_df), "cluster_id", "left")
    return joined_df.select("zip_code", "cluster_id", "distance", "cluster_usage")


def _k_means(df: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        estimator = KMeans(
            k=k, seed=seed + attempt, maxIter=1000, tol=1e-12, predictionCol="label"
        )
        labelled_df = materialize(
            estimator.fit(df).transform(df).select("zip_code", "label")
        )
        if labelled_df.select("label").distinct().count() == k:
            return labelled_df
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
