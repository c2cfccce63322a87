"""K-means clustering and principal component analysis for equal-length vectors."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from signalloom.functions.vectors import element_sum
from signalloom.session import checkpoint_table, create_small_df

FINE_CLUSTERS_PER_CLUSTER = 12
SEEDING_PASSES = 5
KMEANS_RESTARTS = 50
# Relative tolerance for comparing means, which vary slightly with floating-point summation order.
ROUNDING_TOLERANCE = 1e-12
COMPONENT_SCHEMA = "component_no INT, pos INT, mean DOUBLE, component_variance DOUBLE, variance_share DOUBLE, loading DOUBLE"


def cluster_vectors(df: DataFrame, vector_col: str, k: int, seed: int = 0) -> DataFrame:
    """Replace a vector column with its k-means ``cluster_no`` and its ``distance`` to that cluster's centroid.

    A single k-means run can easily converge to a poor local optimum, and each restart would rescan the
    data. Instead, Spark fits many fine-grained clusters once, and their weighted means are grouped into
    ``k`` clusters with many restarts. From those centroids, k-means iterates over all vectors until convergence.
    """
    vectors = checkpoint_table(df).withColumn(
        "_features", array_to_vector(col(vector_col))
    )
    passthrough_cols = df.drop(vector_col).columns
    if vectors.isEmpty():
        return vectors.select(
            *passthrough_cols, lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )
    fine_kmeans = KMeans(
        featuresCol="_features",
        predictionCol="_fine",
        k=k * FINE_CLUSTERS_PER_CLUSTER,
        initSteps=max(k - 1, 2),
        maxIter=SEEDING_PASSES,
        seed=seed,
    )
    weights, means = _compute_cluster_means(
        fine_kmeans.fit(vectors).transform(vectors), col("_fine")
    )
    labels = _weighted_kmeans(
        means, weights, min(k, len(means)), np.random.default_rng(seed)
    )

    centroids = _compute_centroids(means, weights, labels)
    _, means = _compute_cluster_means(
        vectors, _nearest_centroid(col(vector_col), centroids)
    )
    while not np.allclose(
        means, centroids, rtol=0, atol=ROUNDING_TOLERANCE * np.abs(centroids).max()
    ):
        _, new_means = _compute_cluster_means(
            vectors, _nearest_centroid(col(vector_col), means)
        )
        if len(new_means) < len(means):
            break
        centroids, means = means, new_means
    clustered_df = vectors.withColumn(
        "cluster_no", _nearest_centroid(col(vector_col), centroids)
    )
    distance = _euclidean_distance(
        col(vector_col), _matrix_literal(means)[col("cluster_no")]
    )
    return clustered_df.select(
        *passthrough_cols, "cluster_no", distance.alias("distance")
    )


def compute_principal_components(df: DataFrame, vector_col: str, k: int) -> DataFrame:
    """Return the top ``k`` principal components of the sample covariance, one row per component and position.

    The result is empty if there are at most ``k`` vectors or all vectors are identical.
    """
    vectors = checkpoint_table(df.select(vector_col)).select(
        array_to_vector(col(vector_col)).alias("features")
    )
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col("features")
    )
    component_rows = []
    if len(vectors.take(k + 1)) > k:
        summary = vectors.agg(metrics).first()[0]
        if summary["min"] != summary["max"]:
            model = PCA(k=k, inputCol="features").fit(vectors)
            total_variance = float(np.sum(summary["variance"].toArray()))
            loadings = model.pc.toArray()
            component_rows = [
                (
                    component + 1,
                    pos,
                    mean,
                    variance_ratio * total_variance,
                    variance_ratio,
                    float(loadings[pos, component]),
                )
                for component, variance_ratio in enumerate(
                    model.explainedVariance.toArray().tolist()
                )
                for pos, mean in enumerate(summary["mean"].toArray().tolist())
            ]
    return create_small_df(df.sparkSession, component_rows, COMPONENT_SCHEMA)


def _compute_cluster_means(
    vectors: DataFrame, cluster_id: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and mean of each non-empty cluster, ordered by cluster ID."""
    clusters = sorted(
        vectors.groupBy(cluster_id)
        .agg(count("*"), Summarizer.mean(col("_features")))
        .collect()
    )
    return np.array([size for _, size, _ in clusters]), np.array(
        [mean.toArray() for _, _, mean in clusters]
    )


def _nearest_centroid(vector: Column, centroids: np.ndarray) -> Column:
    distances = transform(
        _matrix_literal(centroids),
        lambda centroid, i: struct(
            _euclidean_distance(vector, centroid), i.alias("number")
        ),
    )
    return array_min(distances).number


def _matrix_literal(matrix: np.ndarray) -> Column:
    return from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")


def _euclidean_distance(vector: Column, other: Column) -> Column:
    return sqrt(element_sum(zip_with(vector, other, lambda a, b: (a - b) * (a - b))))


def _compute_centroids(
    means: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = (labels == np.arange(labels.max() + 1)[:, None]) * weights
    return membership @ means / membership.sum(axis=1, keepdims=True)


def _weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Group a few distinct weighted means into ``k`` non-empty clusters and return the lowest-inertia labels."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_indices = [rng.choice(len(means), p=weights / weights.sum())]
        while len(seed_indices) < k:
            sampling_weights = weights * squared_distances(means[seed_indices]).min(
                axis=1
            )
            seed_indices.append(
                rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
            )
        labels = squared_distances(means[seed_indices]).argmin(axis=1)
        for _ in means:
            new_labels = squared_distances(
                _compute_centroids(means, weights, labels)
            ).argmin(axis=1)
            if np.array_equal(new_labels, labels) or len(set(new_labels)) < k:
                break
            labels = new_labels
        return labels

    def compute_inertia(labels: np.ndarray) -> float:
        return weights @ (
            (means - _compute_centroids(means, weights, labels)[labels]) ** 2
        ).sum(axis=1)

    return min((run_kmeans() for _ in range(KMEANS_RESTARTS)), key=compute_inertia)
