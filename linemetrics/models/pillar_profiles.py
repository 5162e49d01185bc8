"""Clustering and anomaly detection on hourly availability, performance and quality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.linear import dot, solve
from linemetrics.operators.keys import materialize_join_side
from linemetrics.schemas import MACHINE_KEYS, MACHINE_HOUR_KEYS
from linemetrics.session import checkpoint_dataframe, run_concurrently

PILLARS = ["availability", "performance", "quality"]


def _filter_operating_hours(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("operating_time_sec") > 0)


def cluster_machines(
    summary: DataFrame, num_clusters: int = 4, attempts: int = 3, max_steps: int = 500
) -> DataFrame:
    """Return each machine's pillar means and cluster from the lowest-cost converged k-means fit."""
    means = {
        f"avg_{name}": F.sum(f"{name}_pct").cast("double") / F.count("*")
        for name in PILLARS
    }
    machine_means = checkpoint_dataframe(
        _filter_operating_hours(summary)
        .groupBy(*MACHINE_KEYS)
        .agg(*(mean.alias(name) for name, mean in means.items()))
    )
    if machine_means.isEmpty():
        return machine_means.withColumn("cluster_id", F.lit(0))
    machine_features = machine_means.withColumn(
        "features", array_to_vector(F.array(*means))
    )
    k_means = partial(
        KMeans, k=num_clusters, maxIter=max_steps + 1, predictionCol="cluster_id"
    )
    fit_jobs = (
        partial(k_means(seed=seed).fit, machine_features) for seed in range(attempts)
    )
    models = run_concurrently(summary.sparkSession, *fit_jobs)
    converged_models = [model for model in models if model.summary.numIter <= max_steps]
    if not converged_models:
        raise ArithmeticError(f"no fit settled within {max_steps} steps")
    best_model = min(converged_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(machine_features).drop("features")


def score_anomalies(
    summary: DataFrame, min_hours: int = 10, ridge: float = 1.0
) -> DataFrame:
    """Score each operating hour by its squared Mahalanobis distance from the machine's mean.

    ``ridge`` is added to the variances so the covariance stays invertible if a pillar is constant.
    """
    hours = _filter_operating_hours(summary).select(
        *MACHINE_HOUR_KEYS,
        *(F.col(f"{name}_pct").cast("double").alias(name) for name in PILLARS),
    )
    machine_stats = hours.groupBy(*MACHINE_KEYS).agg(
        F.count("*").alias("hours"),
        *(F.avg(name).alias(f"mean_{name}") for name in PILLARS),
        *(
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a in PILLARS
            for b in PILLARS
            if a <= b
        ),
    )
    covariance = [
        [F.col(f"{min(a, b)}_{max(a, b)}") + (ridge if a == b else 0) for b in PILLARS]
        for a in PILLARS
    ]
    deviations = [F.col(name) - F.col(f"mean_{name}") for name in PILLARS]
    return hours.join(
        materialize_join_side(machine_stats.where(F.col("hours") >= min_hours)),
        MACHINE_KEYS,
    ).select(
        *MACHINE_HOUR_KEYS,
        dot(deviations, solve(covariance, deviations)).alias("score"),
    )
