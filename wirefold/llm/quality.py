"""Document quality scoring with hierarchical empirical Bayes.

Logistic regression on text features provides the likelihood ratio. The prior is the rate of good documents with the
same host and path. It is shrunk toward the host's rate, which in turn is shrunk toward the corpus rate. Shrinkage
strength is estimated from the variance between hosts and between paths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.llm.tables import sample_per_label, materialize
from wirefold.llm.texts import split_words, with_text_analysis
from wirefold.operators.columns import alias_columns
from wirefold.operators.joins import join_summary

# Word categories whose frequencies are used as features: all caps, containing symbols, without letters, containing
# digits, very short, very long, and ending a sentence.
_WORD_FEATURE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"[\pS#%&*@\\_]|!!",
    r"^\PL+$",
    r"\pN",
    r"^\pL{1,3}$",
    r"^.{20}",
    r"[.?!]$",
)
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25
# Lower and upper bounds on prior strength, as document pseudo-counts.
_LEAST_STRENGTH, _GREATEST_STRENGTH = 2.0, 1e6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, covering length, repetition and word category frequencies."""
    words = split_words(texts)

    def mean_per_text(
        values: np.ndarray, text_indices: np.ndarray = words.owner
    ) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    text_word_keys = words.owner * len(words.vocabulary) + words.index
    repeat_ratio = mean_per_text(np.diff(text_word_keys, prepend=-1) == 0)
    distinct_ratio = mean_per_text(np.diff(np.sort(text_word_keys), prepend=-1) != 0)
    masks = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in _WORD_FEATURE_PATTERNS
    )
    ratios = np.column_stack(
        [
            repeat_ratio,
            distinct_ratio,
            *(mean_per_text(mask[words.index]) for mask in masks),
        ]
    )
    mean_word_length = mean_per_text(
        pc.utf8_length(words.vocabulary).to_numpy()[words.index]
    )
    log_length = np.log1p(words.counts)
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(mean_word_length),
            log_length,
            np.minimum(log_length, 4),
        ]
    )


@dataclass(frozen=True)
class TextModel:
    """Linear model mapping text features to a log-likelihood ratio. Without weights, every text scores 0."""

    weights: np.ndarray | None = None
    offset: float = 0.0
    good_share: float = 0.5

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, good_share: float
    ) -> "TextModel":
        """Fit a ridge logistic regression and subtract the sample's prior log-odds.

        ``good_share`` is the positive rate across all labelled rows.
        """
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (
                design.T * (probs * (1 - probs))
            ) @ design + _L2_PENALTY * np.eye(len(coefs))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _L2_PENALTY * coefs
            )
            coefs += step / max(np.abs(step).max(), 1)
        weights = coefs[:-1] / scale
        return cls(
            weights,
            float(coefs[-1] - mean @ weights - np.log(labels.sum() / (~labels).sum())),
            good_share,
        )

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return each text's log-likelihood ratio of good versus bad quality."""
        return (
            (
                np.zeros(len(texts))
                if self.weights is None
                else extract_text_features(texts) @ self.weights + self.offset
            ),
        )


def _extract_feature_lists(texts: pa.Array) -> tuple[list[np.ndarray]]:
    return (list(extract_text_features(texts)),)


def train_text_model(
    labelled_docs: DataFrame, documents_per_label: int = 20_000
) -> TextModel:
    """Fit the model on a sample of about ``documents_per_label`` texts for each ``quality`` label (1 and 0).

    At most twice that many feature rows are collected to the driver. Rows with a null text or label are ignored, and
    sampled texts are deduplicated. Returns a neutral model if either class is missing.
    """
    examples = labelled_docs.select(
        "text", (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    label_counts = dict(examples.groupBy("good").count().collect())
    good_share = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
    texts = sample_per_label(examples, "good", label_counts, documents_per_label)
    features = (
        with_text_analysis(texts, _extract_feature_lists, "x array<double>")
        .select("good", "x")
        .distinct()
    )
    sample = (
        features.orderBy(F.hash("x"), "x", "good")
        .limit(2 * documents_per_label)
        .toArrow()
    )
    labels = sample["good"].to_numpy()
    if labels.all() or not labels.any():
        return TextModel(good_share=good_share)
    return TextModel.fit(
        sample["x"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1),
        labels,
        good_share,
    )


def _posterior(log_likelihood_ratio: Column, prior: Column) -> Column:
    """Compute the posterior probability with Bayes' rule, using tanh to avoid overflow."""
    return (1 + F.tanh((log_likelihood_ratio + F.log(prior) - F.log1p(-prior)) / 2)) / 2


def _smoothed_rate(
    positives: Column, count: Column, prior_mean: Column, strength: float
) -> Column:
    return (positives + strength * prior_mean) / (count + strength)


def _estimate_prior_strength(
    groups: DataFrame, positives: Column, count: Column, prior_mean: Column
) -> float:
    """Estimate the strength of a beta prior centred on ``prior_mean`` from the overdispersion across groups."""
    overdispersion = (
        F.pow(positives - count * prior_mean, 2)
        / (count * prior_mean * (1 - prior_mean))
        - 1
    )
    correlation = (
        groups.filter(count > 1)
        .agg(F.try_divide(F.sum(overdispersion), F.sum(count - 1)))
        .first()[0]
    )
    return max(1 / max(correlation or 0, 1 / _GREATEST_STRENGTH) - 1, _LEAST_STRENGTH)


def score_quality(
    docs: DataFrame, model: TextModel, host: Column, path: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (probability of good quality) and ``keep`` (``score >= 0.5``).

    ``text_score`` is the probability from the text alone. ``host_prior`` and ``path_prior`` are leave-one-out
    posterior means based on the other documents' text scores. For web pages, derive ``host`` and ``path`` with
    :mod:`wirefold.llm.urls`. Groups are aggregated before the shuffle, so large hosts and paths do not cause skew.

    Null texts are scored as empty, a null host or path forms its own group, and rows are not deduplicated.
    """
    keyed_docs = docs.select("doc_id", "text", *alias_columns(host=host, path=path))
    scored = with_text_analysis(keyed_docs, model.evidence, "evidence double").drop(
        "text"
    )
    scored = materialize(
        scored.withColumn(
            "text_score", _posterior(F.col("evidence"), F.lit(model.good_share))
        )
    )
    text_score, path_stats, host_stats = F.col("text_score"), *(
        (F.col(f"{level}_good"), F.col(f"{level}_count")) for level in ("path", "host")
    )
    paths = materialize(
        scored.groupBy("host", "path").agg(
            *alias_columns(path_good=F.sum(text_score), path_count=F.count("*"))
        )
    )
    hosts = paths.groupBy("host").agg(
        *alias_columns(host_good=F.sum("path_good"), host_count=F.sum("path_count"))
    )
    positives, count = paths.agg(*map(F.sum, path_stats)).first()
    corpus_prior = F.lit(((positives or 0) + 1) / ((count or 0) + 2))

    host_strength = _estimate_prior_strength(hosts, *host_stats, corpus_prior)
    totals = join_summary(paths, hosts, ["host"])
    other_paths_rate = _smoothed_rate(
        host_stats[0] - path_stats[0],
        host_stats[1] - path_stats[1],
        corpus_prior,
        host_strength,
    )
    path_strength = _estimate_prior_strength(totals, *path_stats, other_paths_rate)

    host_prior = _smoothed_rate(
        host_stats[0] - text_score, host_stats[1] - 1, corpus_prior, host_strength
    )
    path_prior = _smoothed_rate(
        path_stats[0] - text_score,
        path_stats[1] - 1,
        F.col("host_prior"),
        path_strength,
    )
    clipped_prior = F.greatest(F.least("path_prior", F.lit(1 - 1e-9)), F.lit(1e-9))
    return (
        join_summary(scored, totals, ["host", "path"])
        .withColumn("host_prior", host_prior)
        .withColumn("path_prior", path_prior)
        .withColumn("score", _posterior(F.col("evidence"), clipped_prior))
        .select(
            "doc_id",
            "score",
            (F.col("score") >= 0.5).alias("keep"),
            "text_score",
            "host_prior",
            "path_prior",
        )
    )
