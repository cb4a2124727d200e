"""Clustering of similar practices into peer groups for benchmarking."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import extend, scalar, summarise
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.plans.network import Network
from cohortlens.session import run_concurrently

# Maps each feature to its (numerator, denominator) counts, both summed over all weeks.
PROFILE_FEATURES = {
    "older_share": ("population_65plus", "total_denominator"),
    "prevalence": ("asthma_prevalence", "total_denominator"),
    "review_rate": ("asthma_review_in_last_12_months", "asthma_prevalence"),
    "exacerbation_rate": ("asthma_exacerbations", "asthma_prevalence"),
}


def cluster_practices(
    profiles: DataFrame,
    features: Sequence[str],
    clusters: int,
    seed: int = 0,
    num_runs: int = 5,
) -> DataFrame:
    """Run k-means on the standardised features, adding `cluster_id` and the `distance` to the centroid.

    The lowest-cost model of `num_runs` runs is kept. Clusters are numbered from 1 by their lowest `practice_id`.
    """
    points = _standardise_features(materialise(profiles), features)
    if points.selectExpr("point").distinct().limit(clusters + 1).count() <= clusters:
        assignments = extend(points, cluster="string(point)")
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        k_means = KMeans(
            k=clusters, initSteps=clusters, maxIter=300, predictionCol="cluster"
        )
        fit_jobs = [
            partial(k_means.fit, vectors, {k_means.seed: seed + run})
            for run in range(num_runs)
        ]
        models = run_concurrently(profiles.sparkSession, *fit_jobs)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)
    dims = range(len(features))
    centroids = summarise(
        assignments,
        ["cluster"],
        cluster_id="row_number() OVER (ORDER BY min(practice_id))",
        centre=f"array({', '.join(f'avg(point[{dim}])' for dim in dims)})",
    )
    squared_distance = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    return assignments.join(as_lookup(centroids), "cluster").selectExpr(
        *profiles.columns, "cluster_id", f"sqrt({squared_distance}) AS distance"
    )


def practice_peer_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster practices by age mix, prevalence, review rate and exacerbation rate.

    Returns one row per practice that has had asthma patients, with its profile over all weeks, its `cluster_id` and
    its `distance` from the cluster centroid.
    """
    weekly = Network.open(spark, input_dir).weekly_counts(
        [name for pair in PROFILE_FEATURES.values() for name in pair]
    )
    ratio_exprs = {
        name: f"try_divide(sum({num}), sum({denom}))"
        for name, (num, denom) in PROFILE_FEATURES.items()
    }
    profiles = summarise(weekly, ["practice_id"], **ratio_exprs).where("prevalence > 0")
    return cluster_practices(profiles, list(PROFILE_FEATURES), clusters, seed)


def _standardise_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `point`, the features' z-scores using the population standard deviation. Constant features become 0."""
    moments = scalar(
        profiles,
        f"array({', '.join(f'array(avg({name}), stddev_pop({name}))' for name in features)})",
    )
    z_score_exprs = [
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in zip(features, moments)
    ]
    return extend(profiles, point=f"array({', '.join(z_score_exprs)})")
