"""Unsupervised anomaly detection on each service's packet count and packet size.

The model is one bivariate Gaussian per service, fitted on the logarithms of both features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.operators.columns import alias_columns
from wirefold.operators.joins import prepare_lookup_table

# The 99.9th percentile of the squared Mahalanobis distance for a bivariate Gaussian.
DISTANCE_THRESHOLD = 13.8


def _with_features(stats: DataFrame) -> DataFrame:
    valid_stats = stats.filter(
        (F.col("packet_count") >= 0) & (F.col("avg_packet_size") >= 0)
    )
    return valid_stats.withColumns(
        {"x": F.log1p("packet_count"), "y": F.log1p("avg_packet_size")}
    )


def fit_flow_shapes(
    stats: DataFrame, min_rows: int = 10, ridge: float = 0.001
) -> DataFrame:
    """Fit one model row per service with enough flow-minutes. ``ridge`` keeps constant traffic's covariance invertible."""
    moments = alias_columns(
        training_rows=F.count("*"),
        mean_x=F.avg("x"),
        mean_y=F.avg("y"),
        var_x=F.var_samp("x") + ridge,
        var_y=F.var_samp("y") + ridge,
        cov_xy=F.covar_samp("x", "y"),
    )
    return (
        _with_features(stats)
        .groupBy("service")
        .agg(*moments)
        .filter(F.col("training_rows") >= min_rows)
    )


def score_flow_shapes(
    stats: DataFrame, models: DataFrame, threshold: float = DISTANCE_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the squared Mahalanobis distance, or null for a service without a model) and ``is_anomaly``."""
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    var_x = F.col("var_x")
    var_y = F.col("var_y")
    cov = F.col("cov_xy")
    distance = F.try_divide(
        dx * dx * var_y - 2 * dx * dy * cov + dy * dy * var_x, var_x * var_y - cov * cov
    )
    return (
        _with_features(stats)
        .join(prepare_lookup_table(models), "service", "left")
        .select(*stats.columns, distance.alias("score"))
        .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )
