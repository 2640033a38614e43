"""Cluster landlords by filing volume, eviction rate and use of attorneys."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from docketry.analytics.landlords import with_plaintiff_code
from docketry.functions.columns import array_index_of
from docketry.functions.text import is_filled_in
from docketry.scratch import checkpoint
from docketry.threads import run_concurrently

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_NUM_RESTARTS = 6


def build_landlord_profiles(cases: DataFrame, min_cases: int = 3) -> DataFrame:
    """Return the case count, eviction share and attorney share per plaintiff code with at least ``min_cases``."""
    profiles = (
        with_plaintiff_code(cases)
        .groupBy("plaintiff_code")
        .agg(
            count("*").alias("num_cases"),
            (count_if("evicted_flag") / count("*")).alias("eviction_share"),
            (count_if(is_filled_in("plaintiff_attorney")) / count("*")).alias(
                "attorney_share"
            ),
        )
    )
    return profiles.filter(col("num_cases") >= min_cases)


def _standardise_features(profiles: DataFrame) -> Column:
    features = [log("num_cases"), col("eviction_share"), col("attorney_share")]
    stddevs = [
        when(F.min(feature) < F.max(feature), stddev_pop(feature))
        for feature in features
    ]
    stats = profiles.agg(
        *[struct(avg(feature), std) for feature, std in zip(features, stddevs)]
    ).first()
    z_scores = [
        (feature - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(features, stats)
    ]
    return array(*z_scores)


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit up to ``k`` centroids to distinct points weighted by their ``count``."""
    first_points = [row.point for row in points.take(k + 1)]
    if len(first_points) <= k:
        return first_points
    vectors = points.withColumn("features", array_to_vector(col("point")))
    estimators = [
        KMeans(k=k, weightCol="count", seed=seed, maxIter=50)
        for seed in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        *[partial(estimator.fit, vectors) for estimator in estimators]
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda m: m.summary.trainingCost
        ).clusterCenters()
    ]


def segment_landlords(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each profile a ``segment``, numbered from 0 in ascending order of filing volume.

    Most landlords have few cases and share their feature values with many others, so k-means runs on the
    distinct points, weighted by frequency.
    """
    profiles = checkpoint(profiles)
    features = _standardise_features(profiles)
    points = profiles.groupBy("num_cases", "eviction_share", "attorney_share").count()
    centroids = sorted(
        _fit_centroids(checkpoint(points.withColumn("point", features)), num_segments)
    )

    distances = [
        sum((features[i] - value) ** 2 for i, value in enumerate(centroid))
        for centroid in centroids
    ]
    distances = array(*distances).cast("array<double>")
    return profiles.withColumn(
        "segment", array_index_of(distances, array_min(distances))
    )
