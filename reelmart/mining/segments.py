"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.plans.star import StarSchema
from reelmart.reports.customers import compute_customer_activity

FEATURE_COLUMNS = ("recency_days", "total_rentals", "total_spent")
# K-means has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def customer_segments(
    spark: SparkSession, warehouse: StarSchema | str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers who have rentals using k-means on log-transformed, standardized RFM features.

    Negative net spend is clamped to 0. Segments are numbered from 0 in ascending order of spend.
    """
    activity_df = compute_customer_activity(StarSchema.open(spark, warehouse))
    activity_df = materialize(
        activity_df.withColumn("total_spent", F.greatest("total_spent", F.lit(0)))
    )
    log_features = [F.log1p(feature) for feature in FEATURE_COLUMNS]
    customer_count, means, stddevs = activity_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return activity_df.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = activity_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Only the row solver handles fewer distinct points than clusters.
    model = KMeans(
        k=segments, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=50, solver="row"
    ).fit(features_df)
    centroid_spend = [
        centroid[FEATURE_COLUMNS.index("total_spent")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_labels = F.lit(
        [clusters_by_spend.index(cluster) for cluster in range(len(centroid_spend))]
    )
    return model.transform(features_df).select(
        *activity_df.columns, segment_labels[F.col("prediction")].alias("segment")
    )
