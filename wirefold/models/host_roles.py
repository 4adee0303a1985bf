"""Infer host roles by clustering hosts on their distribution of sent packets across services."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions.labels import SERVICES
from wirefold.operators.columns import alias_columns, named_struct, sum_or_zero


def build_host_profiles(stats: DataFrame) -> DataFrame:
    """Return one row per source IP with traffic, with a ``profile`` vector of its packet share per service."""
    packets = F.col("packets")
    service_shares = (
        F.try_divide(
            sum_or_zero(F.when(F.col("service") == service, packets)), F.sum(packets)
        )
        for service in SERVICES
    )
    agg_exprs = alias_columns(
        total_packets=F.sum(packets),
        main_service=F.min(named_struct(most_first=-packets, service="service"))[
            "service"
        ],
        profile=F.array(*service_shares),
    )
    return (
        stats.filter(F.col("src_ip").isNotNull())
        .groupBy("src_ip", "service")
        .agg(F.sum("packet_count").alias("packets"))
        .groupBy("src_ip")
        .agg(*agg_exprs)
        .filter(F.col("total_packets") > 0)
        .withColumn("profile", array_to_vector(F.col("profile")))
    )


def fit_roles(
    profiles: DataFrame, num_roles: int = 6, num_runs: int = 2
) -> KMeansModel:
    """Fit k-means with ``num_runs`` seeds and return the lowest-cost model. Checkpoint ``profiles`` first."""
    kmeans = KMeans(
        k=num_roles,
        featuresCol="profile",
        predictionCol="cluster_id",
        maxIter=50,
        tol=1e-3,
    )
    models = (kmeans.fit(profiles, {kmeans.seed: seed}) for seed in range(num_runs))
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_roles(profiles: DataFrame, model: KMeansModel) -> DataFrame:
    """Replace each host's profile with the ``cluster_id`` of the nearest centroid."""
    return model.transform(profiles).drop("profile")
