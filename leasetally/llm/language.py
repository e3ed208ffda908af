"""Language identification from averaged, hashed subword embeddings (Joulin et al., EACL 2017).

The model is trained with stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate
the probabilities and to choose the threshold below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, pmod, xxhash64

from leasetally.llm.batches import limit_arrow_batch_size

UNDETERMINED_LANGUAGE = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
LONGEST_SUBWORD = 4
# Long texts are hashed in chunks of this many characters to bound memory usage.
CHUNK_SIZE = 2**20
# Each training text is represented by this many subwords, sampled evenly from all of its subwords.
SUBWORD_SAMPLE_SIZE = 512
BATCH_SIZE = 32
# Every Nth sampled text is held out for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose `weights` map a text's mean embedding to one calibrated logit per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float

    def predict(self, text: str | None) -> dict:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return {"lang_pred": UNDETERMINED_LANGUAGE, "score": 0.0, "rejected": True}
        buckets, counts = count_subwords(text)
        mean_embedding = (
            counts @ self.embeddings.take(buckets, axis=0).astype(float) / counts.sum()
        )
        probs = _softmax(mean_embedding @ self.weights)
        score = round(float(probs.max()), 9)
        return {
            "lang_pred": self.languages[probs.argmax()],
            "score": score,
            "rejected": score < self.threshold,
        }


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 8000,
    steps: int = 2000,
    reject_rate: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on at most `sample_size` full texts from `labelled_df` (text, lang), balanced across languages.

    The rejection threshold is at least 0.5, and about `reject_rate` of similar texts will fall below it. Rows with no
    language or no letters are ignored. Sampling depends only on the texts, not on their ids or partitioning.
    """
    sample = _sample_training_data(
        limit_arrow_batch_size(labelled_df), sample_size, seed
    )
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    if not languages:
        return LanguageModel(
            (), np.zeros((0, DIMENSIONS)), np.zeros((DIMENSIONS, 0)), 1.0
        )
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()])
    subwords = np.frombuffer(b"".join(sample["draws"].to_pylist()), np.uint16).reshape(
        -1, SUBWORD_SAMPLE_SIZE
    )
    index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = index_in_language % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1

    rng = np.random.default_rng(seed)
    embeddings, weights = _fit_sgd(
        subwords[~is_holdout], labels[~is_holdout], len(languages), steps, rng
    )
    if not is_holdout.any():
        return LanguageModel(languages, embeddings, weights, 0.5)
    logits = np.array(
        [
            embeddings[buckets].mean(axis=0) @ weights
            for buckets in subwords[is_holdout]
        ],
        float,
    )
    logit_scale, true_label_probs = _calibrate(logits, labels[is_holdout])
    threshold = max(
        0.5, float(np.quantile(true_label_probs, reject_rate, method="lower"))
    )
    return LanguageModel(languages, embeddings, weights * logit_scale, threshold)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each `text` (`lang_pred`), its probability (`score`) and a `rejected` flag.

    Predictions use the full text and no other column, so duplicate texts get the same result and nulls in other
    columns have no effect. Null texts and texts without letters get 'und' with score 0, as do all texts if the model
    had no training data. Ties are broken by language name. Existing columns with these three names are overwritten,
    and empty input returns an empty result.
    """
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text.as_py()) for text in texts], prediction_type
        )

    prediction = predict("text")
    return limit_arrow_batch_size(docs_df).withColumns(
        {field.name: prediction[field.name] for field in prediction_type}
    )


def count_subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets of a text's subwords and the number of subwords in each bucket."""
    chunks = (
        text[start : start + CHUNK_SIZE] for start in range(0, len(text), CHUNK_SIZE)
    )
    return np.unique(
        np.concatenate(
            [buckets for chunk in chunks for buckets in _hash_subwords(chunk)]
        ),
        return_counts=True,
    )


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, one array per n. Spaces mark word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    # Vowel signs and accents are not letters but belong to words; they start at U+0300.
    in_word = np.strings.isalpha(code_points.view("U1")) | (
        (code_points >= 0x0300) & (code_points < 0x2000)
    )
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    same_word = np.ones(len(code_points) + 1, bool)
    for length in range(1, LONGEST_SUBWORD + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint32(2654435761)
        same_word = (
            same_word[:-1] & in_word[length - 2 : -1] if length > 2 else same_word[:-1]
        )
        has_letter = (
            in_word
            if length == 1
            else in_word[: len(hashes)] | in_word[1 : len(hashes) + 1]
        )
        yield (hashes >> (32 - BUCKET_BITS)).astype(np.uint16).compress(
            same_word & has_letter
        )


def _sample_training_data(
    labelled_df: DataFrame, sample_size: int, seed: int
) -> pa.Table:
    """Sample training texts and return the language and sampled subwords of each, sorted by language."""

    @arrow_udf("binary")
    def sample_subwords(texts: pa.Array) -> pa.Array:
        samples = []
        for text in texts:
            buckets, counts = count_subwords(text.as_py())
            positions = (
                (np.arange(SUBWORD_SAMPLE_SIZE) + 0.5)
                * counts.sum()
                / SUBWORD_SAMPLE_SIZE
            )
            samples.append(
                buckets[np.searchsorted(np.cumsum(counts), positions)].tobytes()
            )
        return pa.array(samples, pa.binary())

    texts_df = labelled_df.select("text", "lang").filter(col("lang").isNotNull())
    # `place` is a text's expected random rank within its language. Taking the lowest ranks balances the languages.
    uniform_hash = pmod(xxhash64(lit(seed), "text"), lit(2**53)) / 2**53
    candidates_df = (
        texts_df.join(
            broadcast(
                texts_df.groupBy("lang")
                .count()
                .orderBy(desc("count"), "lang")
                .limit(sample_size)
            ),
            "lang",
        )
        .withColumn("place", uniform_hash * col("count"))
        .filter((col("place") < sample_size) & col("text").rlike(r"\p{L}"))
        .dropDuplicates(["place", "lang"])
        .select("place", "lang", sample_subwords("text").alias("draws"))
    )
    return (
        candidates_df.orderBy("place", "lang")
        .limit(sample_size)
        .toArrow()
        .sort_by("lang")
    )


def _fit_sgd(
    subwords: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy loss. Each step samples a few subwords per text, so the model also handles short texts."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, num_languages)).astype(
        np.float32
    )
    for step in range(steps):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        num_subwords = int(rng.integers(8, 64))
        buckets = subwords[
            batch_indices[:, None],
            rng.integers(SUBWORD_SAMPLE_SIZE, size=(BATCH_SIZE, num_subwords)),
        ].astype(np.intp)
        mean_embeddings = embeddings[buckets].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(BATCH_SIZE), labels[batch_indices]] -= 1
        learning_rate = 1 - step / steps
        flat_indices = buckets[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        updates = np.repeat(
            logit_grads @ weights.T * (2 * learning_rate / num_subwords),
            num_subwords,
            axis=0,
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= mean_embeddings.T @ logit_grads * (0.5 * learning_rate / BATCH_SIZE)
    return embeddings, weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the logit scale (inverse temperature) that best fits held-out texts, and their true-label probabilities.

    Targets are smoothed as in Platt scaling; otherwise a sample with no errors would push the probabilities to 1.
    """
    one_hot = np.eye(logits.shape[1], dtype=bool)[labels]
    targets = (one_hot * len(labels) + 1 / logits.shape[1]) / (len(labels) + 1)
    logit_scale = min(
        np.geomspace(0.05, 20, 121),
        key=lambda scale: -(targets * np.log(_softmax(logits * scale) + 1e-300)).sum(),
    )
    return float(logit_scale), _softmax(logits * logit_scale)[one_hot]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
