"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.concurrency import run_concurrently
from tillbook.operators.staging import stage

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 100
# Fitting stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def segment_customers(rfm_metrics: DataFrame, n_segments: int = 5) -> DataFrame:
    """Add a ``segment`` to each customer, numbered from 1 in ascending order of spend.

    The centroids are fitted on all distinct feature vectors, each weighted by its customer count.

    :param rfm_metrics: the result of :func:`tillbook.customers.value.compute_rfm_metrics`.
    """
    customers = stage(rfm_metrics)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    features_df = customers.withColumn("position", _standardised_features(customers))
    vector_cols = {"features": array_to_vector(F.col("position"))}
    points = stage(features_df.groupBy("position").count()).withColumns(vector_cols)
    model = _fit_best_k_means(points, n_segments)

    mean_spend = F.sum(
        F.col("position")[RFM_COLUMNS.index("monetary")] * F.col("count")
    ) / F.sum("count")
    clusters_by_spend = sorted(
        model.transform(points).groupBy("prediction").agg(mean_spend).collect(),
        key=lambda row: row[1],
    )
    segment = F.array_position(
        F.lit([row["prediction"] for row in clusters_by_spend]), F.col("prediction")
    ).cast("int")
    return model.transform(features_df.withColumns(vector_cols)).select(
        *customers.columns, segment.alias("segment")
    )


def _standardised_features(customers: DataFrame) -> Column:
    """Log-transform the RFM metrics and standardise them to mean 0 and variance 1. A constant metric maps to 0."""
    # Clamp the values so that one infinite amount cannot put NaN in every feature vector.
    log_metrics = [
        F.log1p(F.least(F.greatest(name, F.lit(0.0)), F.lit(sys.float_info.max)))
        for name in RFM_COLUMNS
    ]
    moments = customers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_metrics)
    ).first()
    z_scores = (
        (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, moments)
    )
    return F.array(*z_scores)


def _fit_best_k_means(points: DataFrame, n_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments,
            weightCol="count",
            # When few points remain, each initialisation step adds a new one, so this many steps seed every cluster.
            initSteps=n_segments - 1,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
        ).fit(points)

    return min(
        run_concurrently(points.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
