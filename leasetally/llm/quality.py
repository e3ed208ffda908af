"""Quality classifier trained without negative examples, using non-negative PU learning (Kiryo et al., NeurIPS 2017).

The model is trained on trusted (positive) documents and the unlabelled corpus. The class prior, the fraction of good
documents in the corpus, is estimated with the best-bin method (Garg et al., NeurIPS 2021).
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, collect_set, lit, xxhash64

from leasetally.llm.batches import limit_arrow_batch_size
from leasetally.session import materialize

PROSE_PUNCTUATION = ".,;:'\"()-?"
WEIGHT_DECAY = 0.001
STEPS, LEARNING_RATE, MOMENTUM = 600, 0.1, 0.9


@dataclass(frozen=True)
class QualityModel:
    """Logistic model on the deviations of a text's `signals` above and below the median (`usual`), in `scale` units."""

    usual: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: str | None) -> float:
        if (signal_values := signals(text)) is None:
            return 0.0
        return float(
            _sigmoid(
                (
                    _build_features(signal_values, self.usual, self.scale)
                    * self.weights
                ).sum()
            )
        )


def fit_quality_model(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    sample_size: int = 10_000,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on documents (doc_id, text), using those whose id is in `trusted_df` as positive examples.

    Up to `sample_size` trusted and `sample_size` unlabelled documents are sampled by id and read in full. If `prior`
    is not given, it is estimated from these samples. Blank texts and null ids are ignored, and duplicate ids count
    once. If there are no trusted texts, the model scores every non-blank text 0.5.
    """
    positives, unlabelled = _sample_signals(
        limit_arrow_batch_size(docs_df), trusted_df, sample_size, seed
    )
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(1), 0.5)
    median = np.median(positives, axis=0)
    scale = np.maximum(unlabelled.std(axis=0), 0.05)
    positives = _build_features(positives, median, scale)
    unlabelled = _build_features(unlabelled, median, scale)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(
        median, scale, minimise_pu_risk(positives, unlabelled, prior), prior
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that each `text` is as good as the trusted documents.

    Scoring uses the full text and no other column, so duplicate texts get the same score and other nulls have no
    effect. Null or blank texts score 0. An existing `score` is overwritten, and empty input returns an empty result.
    """
    return limit_arrow_batch_size(docs_df).withColumn(
        "score", _build_score_column(model)
    )


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of `docs_df` that score at least `min_score`, with their columns unchanged."""
    return limit_arrow_batch_size(docs_df).filter(
        _build_score_column(model) >= min_score
    )


def signals(text: str | None) -> np.ndarray | None:
    """Compute character and word ratios that apply to any language and text length; return None for blank text."""
    words = (text or "").split()
    if not words:
        return None
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    code_points = np.flatnonzero(counts)
    chars = code_points.astype(np.uint32).view("U1")
    counts = counts[code_points]
    is_letter = np.strings.isalpha(chars)
    is_digit = np.strings.isdigit(chars)
    is_space = np.strings.isspace(chars)
    punctuation_count = sum(map(text.count, PROSE_PUNCTUATION))
    # Smooth the denominators to shrink the noisy ratios of very short texts towards zero.
    char_count = len(text) + 20
    word_count = len(words) + 4
    return np.array(
        [
            counts[np.strings.isupper(chars)].sum() / char_count,
            counts[is_digit].sum() / char_count,
            punctuation_count / char_count,
            (counts[~(is_letter | is_digit | is_space)].sum() - punctuation_count)
            / char_count,
            text.count("\n") / word_count,
            (max(Counter(words).values()) - 1) / word_count,
            sum(map(eq, words, words[1:])) / word_count,
            (len(words) - 1 - len(set(zip(words, words[1:])))) / word_count,
            math.log(char_count / word_count) / 10,
        ]
    )


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior, the fraction of unlabelled rows that are positive.

    Half of the rows train a positive-versus-unlabelled classifier. In the held-out half, the top-scoring bin is assumed
    to be all positive, so the fraction of unlabelled rows in that bin is the prior times the fraction of positive rows.
    """
    positive_train = positives[::2]
    unlabelled_train = unlabelled[::2]
    weights = _run_gradient_descent(
        lambda w: (
            _logistic_loss_and_gradient(positive_train, w, 1)[1]
            + _logistic_loss_and_gradient(unlabelled_train, w, -1)[1]
        )
        / 2,
        positives.shape[1],
    )
    positive_scores, unlabelled_scores = (
        np.sort(features[min(1, len(features) - 1) :: 2] @ weights)
        for features in (positives, unlabelled)
    )
    positive_fraction = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive_scores
    )
    unlabelled_fraction = 1 - np.searchsorted(unlabelled_scores, positive_scores) / len(
        unlabelled_scores
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_bin = np.argmin((unlabelled_fraction + error_bound) / positive_fraction)
    return float(
        np.clip(unlabelled_fraction[best_bin] / positive_fraction[best_bin], 0.01, 0.99)
    )


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the positive-class risk plus the negative-class risk, bounded below by zero.

    The negative-class risk is estimated as the risk on all unlabelled documents minus the contribution of the positives
    among them. An estimate below zero indicates overfitting, so that step performs gradient ascent on it instead.
    """

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (unlabelled_loss, unlabelled_grad), (positive_loss, positive_grad) = (
            _logistic_loss_and_gradient(unlabelled, weights, -1),
            _logistic_loss_and_gradient(positives, weights, -1),
        )
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        return (
            prior * _logistic_loss_and_gradient(positives, weights, 1)[1]
            + negative_risk_grad
            if unlabelled_loss >= prior * positive_loss
            else -negative_risk_grad
        )

    return _run_gradient_descent(compute_gradient, positives.shape[1])


def _build_score_column(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score("text")


def _sample_signals(
    docs_df: DataFrame, trusted_df: DataFrame, sample_size: int, seed: int
) -> list[np.ndarray]:
    """Return signals for the positive and unlabelled samples. Joins ids only and broadcasts at most 2 * sample_size."""

    @arrow_udf("array<double>")
    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.array(
            [signals(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    ids_df = docs_df.select("doc_id").dropna()
    id_hash = xxhash64(lit(seed), "doc_id")
    positives_df = ids_df.join(
        trusted_df.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("positive", lit(True))
    unlabelled_df = ids_df.withColumn("positive", lit(False))
    sampled_ids_df = (
        positives_df.orderBy(id_hash)
        .limit(sample_size)
        .union(unlabelled_df.orderBy(id_hash).limit(sample_size))
    )
    roles_df = materialize(
        sampled_ids_df.groupBy("doc_id").agg(collect_set("positive").alias("roles"))
    )
    signals_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(roles_df), "doc_id")
        .withColumn("signals", compute_signals("text"))
    )
    rows = sorted(
        signals_df.groupBy(id_hash, "roles")
        .agg(F.max("signals").alias("signals"))
        .dropna()
        .collect()
    )
    return [
        np.array([row.signals for row in rows if is_positive in row.roles])
        for is_positive in (True, False)
    ]


def _build_features(
    signal_values: np.ndarray, median: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    deviations = (signal_values - median) / scale
    return np.concatenate(
        [
            deviations.clip(min=0),
            (-deviations).clip(min=0),
            np.ones_like(signal_values[..., :1]),
        ],
        axis=-1,
    )


def _logistic_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when all rows are labelled positive (1) or negative (-1)."""
    margins = label * (features @ weights)
    return np.logaddexp(0, -margins).mean(), -label * _sigmoid(
        -margins
    ) @ features / len(features)


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run gradient descent with momentum. Weight decay applies to all weights except the last, the intercept."""
    weights, velocity = np.zeros((2, num_weights))
    decay = np.append(np.full(num_weights - 1, WEIGHT_DECAY), 0)
    for step in range(STEPS):
        velocity = MOMENTUM * velocity + gradient_fn(weights) + decay * weights
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * velocity
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
