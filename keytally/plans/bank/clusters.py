"""K-means segmentation of accounts by posting count, posting size and debit share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.plans.bank.records import postings
from keytally.sources.batches import BatchTable, empty_frame

FEATURES = ("log_count", "log_size", "debit_share")
# One row per cluster. Features are divided by ``scale`` before comparison with the centroid, ``mean``.
MODEL_SCHEMA = "cluster_no int, scale array<double>, mean array<double>"

_MAX_FIT_ATTEMPTS = 5
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.45


def account_features(records: DataFrame) -> DataFrame:
    """Compute each account's log posting count, mean log posting size and share of debits."""
    return (
        postings(records)
        .groupBy("account")
        .agg(
            F.ln(F.count("*")).alias("log_count"),
            F.avg(F.log1p(F.abs(F.col("amount").cast("double")))).alias("log_size"),
            F.avg((F.col("amount") < 0).cast("int")).alias("debit_share"),
        )
    )


def train_cluster_model(
    features: DataFrame, model_path: str, num_clusters: int = 4
) -> None:
    """Fit k-means to the standardised features, and save the scale factors and centroids."""
    spark = features.sparkSession
    num_accounts, *stddevs = features.agg(
        F.count("*"), *[F.stddev_pop(name) for name in FEATURES]
    ).first()
    model_df = empty_frame(spark, MODEL_SCHEMA)
    if num_accounts:
        scale = [stddev if stddev > 1e-12 else 1.0 for stddev in stddevs]
        vector = array_to_vector(
            F.array(*[F.col(name) / divisor for name, divisor in zip(FEATURES, scale)])
        )
        model = _fit_kmeans(
            features.select(vector.alias("features")),
            num_clusters,
            num_accounts * len(FEATURES),
        )
        centroids = [
            {"cluster_no": cluster_no, "scale": scale, "mean": mean}
            for cluster_no, mean in enumerate(
                sorted(centre.tolist() for centre in model.clusterCenters())
            )
        ]
        model_df = spark.createDataFrame(pa.Table.from_pylist(centroids)).coalesce(1)
    BatchTable(spark, model_path, MODEL_SCHEMA).append(model_df)


def assign_clusters(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid in the saved model."""
    model_df = BatchTable(features.sparkSession, model_path, MODEL_SCHEMA).read_last()
    clusters = model_df.agg(
        F.collect_list(F.struct("cluster_no", "scale", "mean"))
    ).scalar()

    def distance_key(cluster: Column) -> Column:
        diffs = [
            F.col(name) / cluster["scale"][i] - cluster["mean"][i]
            for i, name in enumerate(FEATURES)
        ]
        return F.struct(
            sum(diff * diff for diff in diffs).alias("distance"),
            cluster["cluster_no"].alias("number"),
        )

    nearest = F.array_min(F.transform("_clusters", distance_key))["number"]
    return (
        features.withColumn("_clusters", clusters)
        .withColumn("cluster_no", nearest)
        .drop("_clusters")
    )


def _fit_kmeans(
    training_df: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    """Fit k-means, retrying a poor fit with a new seed, since a run can waste a cluster on a single outlier."""
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3).fit(training_df)
        )
        if (
            models[-1].summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
