"""Statistical factor analysis and clustering of stock returns."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, pandas_udf

from equipoise.calendars import Calendar
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.operators.stats.vectors import compute_gram_matrix
from equipoise.sources.scratch import materialize

# Iterate until at most this fraction of stocks would change cluster. Every reassignment lowers
# the total distance, so convergence is guaranteed.
_CONVERGENCE_TOLERANCE = 0.01


def compute_principal_factors(
    vectors: DataFrame, dates: Calendar, num_factors: int
) -> DataFrame:
    """Return the top right singular vectors of the unit ``vectors`` as a ``score`` per date.

    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    components, variance_ratios = _top_singular_vectors(
        vectors, len(dates), num_factors
    )
    rows = []
    for factor, (scores, variance_ratio) in enumerate(
        zip(components, variance_ratios), start=1
    ):
        signed_scores = scores * np.sign(scores[np.argmax(np.abs(scores))])
        rows += [
            (factor, day, score, variance_ratio)
            for day, score in zip(dates, signed_scores)
        ]
    schema = "factor int, trade_date date, score double, variance_share double"
    return create_local_dataframe(vectors.sparkSession, rows, schema)


def cluster_tickers(
    vectors: DataFrame, dates: Calendar, clusters: int, seed: int = 0
) -> DataFrame:
    """Return each ticker's k-means ``cluster`` and squared ``distance`` from the cluster mean.

    Daily returns are mostly noise, so k-means often converges to a poor local optimum. It is
    therefore run on the top factors first, and the result is then refined on the full vectors.
    """
    components, _ = _top_singular_vectors(vectors, len(dates), clusters + 1)
    if len(components) == 0:
        return create_local_dataframe(
            vectors.sparkSession, [], "ticker string, cluster int, distance double"
        )

    centroids, means = _compute_cluster_means(
        vectors, _initialise_centroids(vectors, components, clusters, seed)
    )
    while _reassignment_rate(vectors, centroids, means) > _CONVERGENCE_TOLERANCE:
        centroids, means = _compute_cluster_means(vectors, means)

    @pandas_udf("double")
    def distance(vector: pd.Series, cluster: pd.Series) -> pd.Series:
        return pd.Series(((np.stack(vector) - means[cluster]) ** 2).sum(axis=1))

    assigned = vectors.withColumn("cluster", _nearest_centroid(centroids))
    return assigned.select(
        "ticker", "cluster", distance("vector", "cluster").alias("distance")
    )


def _top_singular_vectors(
    vectors: DataFrame, num_dates: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return up to ``k`` right singular vectors as rows, with their explained variance ratios.

    These are the eigenvectors of the dates-by-dates Gram matrix, computed in one distributed pass.
    """
    gram = compute_gram_matrix(vectors, num_dates)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    tolerance = np.trace(gram) * num_dates * np.finfo(float).eps
    top_indices = [
        i for i in np.argsort(-eigenvalues)[:k] if eigenvalues[i] > tolerance
    ]
    return eigenvectors.T[top_indices], eigenvalues[top_indices] / np.trace(gram)


def _initialise_centroids(
    vectors: DataFrame, components: np.ndarray, clusters: int, seed: int
) -> np.ndarray:
    """Compute initial centroids by running k-means on the vectors projected onto ``components``."""
    if clusters < 2:
        return components[:1]

    @pandas_udf("array<double>")
    def project(vector: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vector) @ components.T))

    projections = materialize(
        vectors.select(project("vector").alias("point")), "projections"
    )
    points = projections.select(array_to_vector("point").alias("features"))
    # The block solver fails when there are fewer than k distinct points.
    model = KMeans(k=clusters, seed=seed, maxIter=20, tol=1e-3, solver="row").fit(
        points
    )
    return np.array(model.clusterCenters()) @ components


def _compute_cluster_means(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``centroids`` of non-empty clusters and the mean vector of each such cluster."""
    clusters = vectors.withColumn("cluster", _nearest_centroid(centroids)).groupBy(
        "cluster"
    )
    means = dict(clusters.agg(Summarizer.mean(array_to_vector("vector"))).collect())
    cluster_ids = sorted(means)
    return centroids[cluster_ids], np.array(
        [means[cluster].toArray() for cluster in cluster_ids]
    )


def _reassignment_rate(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> float:
    is_reassigned = (_nearest_centroid(centroids) != _nearest_centroid(means)).cast(
        "double"
    )
    return vectors.agg(avg(is_reassigned)).first()[0]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's ``vector``."""

    @pandas_udf("int")
    def assign_cluster(vector: pd.Series) -> pd.Series:
        scores = np.stack(vector) @ centroids.T - (centroids**2).sum(axis=1) / 2
        return pd.Series(scores.argmax(axis=1), dtype="int32")

    return assign_cluster("vector")
