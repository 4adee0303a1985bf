"""A random forest that classifies packets as malicious or benign, trained on analyst labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions import flags
from wirefold.functions.addresses import PRIVATE_PREFIX

DEFAULT_SCORE = 0.5
_FLAG_BITS = "try_cast(conv(regexp_extract(tcp_flags, '^0x([0-9a-fA-F]{1,8})$', 1), 16, 10) AS BIGINT)"

# Features are SQL expressions so they are saved with the model. They describe behaviour, not individual hosts.
_FEATURES = {
    "length": "length",
    "ttl": "ttl",
    "src_port": "src_port",
    "dst_port": "dst_port",
    "server_port": "least(src_port, dst_port)",
    "is_tcp": "transport = 'TCP'",
    "is_fin": f"{_FLAG_BITS} & {flags.FIN}",
    "is_syn": f"{_FLAG_BITS} & {flags.SYN}",
    "is_rst": f"{_FLAG_BITS} & {flags.RST}",
    "is_psh": f"{_FLAG_BITS} & {flags.PSH}",
    "is_ack": f"{_FLAG_BITS} & {flags.ACK}",
    "from_inside": f"src_ip RLIKE '{PRIVATE_PREFIX}'",
    "to_inside": f"dst_ip RLIKE '{PRIVATE_PREFIX}'",
    "name_length": "length(dns_query)",
    "first_label_length": "length(substring_index(dns_query, '.', 1))",
    "host_length": "length(http_host)",
    "is_upload": "http_method IN ('POST', 'PUT')",
}


def fit_classifier(
    reviews: DataFrame, trees: int = 24, depth: int = 9, seed: int = 0
) -> PipelineModel:
    """Fit a pipeline, including feature preparation, on the labelled reviews.

    If no review is labelled yet, the model scores every packet 0.5.
    """
    labelled = reviews.filter(F.col("is_malicious").isNotNull())
    if labelled.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {DEFAULT_SCORE} AS prediction FROM __THIS__"
                )
            ]
        )

    feature_cols = [f"feature_{name}" for name in _FEATURES]
    feature_exprs = (
        f"coalesce(CAST({sql} AS DOUBLE), -1) AS {name}"
        for name, sql in zip(feature_cols, _FEATURES.values())
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            maxBins=64,
            featureSubsetStrategy="0.4",
            seed=seed,
        ),
    ]
    # Declaring both classes saves a pass to count them, and keeps the model valid if one does not occur.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col("is_malicious").cast("double").alias("label", metadata=label_metadata)
    # Training costs far more per row than scanning, so rebalance to use all cores even with few input files.
    return Pipeline(stages=stages).fit(labelled.select("*", label).hint("rebalance"))


def apply_pipeline(model: PipelineModel, packets: DataFrame) -> DataFrame:
    """Add ``score``: the model's probability of class 1, or its prediction if it outputs no probabilities."""
    scored = model.transform(packets)
    score = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*packets.columns, score.cast("double").alias("score"))


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC on labelled rows: the probability that a malicious packet scores above a benign one."""
    labelled = scored.filter(F.col("is_malicious").isNotNull())
    scores_and_labels = labelled.select(
        "score", F.col("is_malicious").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )
