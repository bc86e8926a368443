"""Language identification: a sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed 1- to 3-grams. The weights are trained with
follow-the-regularised-leader (FTRL-Proximal, McMahan et al. 2013) under an elastic-net penalty,
which leaves most of them zero. Temperature scaling on a held-out set calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from leadrank.llm.sampling import collect_examples, sample_per_label
from leadrank.llm.texts import prepare_session, sliced_udf, iter_slices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
_SLICE_BYTES = 64 << 10
_GRAMS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``sample_rows`` whole texts and ``sample_bytes`` in total."""

    sample_rows: int = 4_000
    sample_bytes: int = 16 << 20
    min_updates: int = 6_000
    learning_rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.01
    calibration_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per language and one column per active feature.

    ``columns`` maps each feature to its column; all inactive features share a final zero column.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, spark: SparkSession, text: str = "text") -> Column:
        """Return a struct column with the whole text's predicted ``lang`` and its ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties go to the language whose name sorts first.
        """
        return sliced_udf(
            spark, self._predict, "lang string, score double", _SLICE_BYTES
        )(text)

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _tf_idf(texts, self.idf)
        columns = self.columns[features]
        class_logits = [
            np.bincount(rows, weights[columns] * values, len(texts))
            for weights in self.weights
        ]
        return np.stack(class_logits, axis=1) / self.temperature

    def _predict(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in _decode_texts(texts)]
            )
            probs = _softmax(self.logits(texts))[has_letters]
            langs[has_letters] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letters] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the rows with a non-empty ``text`` and a non-null ``lang``.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on
    a bounded sample, roughly balanced across languages; ``doc_id`` is used only for sampling.
    """
    labelled_df = docs.selectExpr("doc_id", "text", "lang AS label")
    labelled_df = labelled_df.filter("label IS NOT NULL AND text != ''")
    sample_df, label_counts = sample_per_label(labelled_df, config.sample_rows)
    idf = (
        np.log(
            (1 + sum(label_counts.values())) / (1 + _document_frequencies(labelled_df))
        )
        + 1
    )
    texts, labels = collect_examples(sample_df, config.sample_bytes)
    return _fit(texts, labels, idf.astype(np.float32), config)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts with no letters are dropped. If the model has no languages, all rows are returned.
    """
    if not model.languages:
        return docs
    score = model.identify(docs.sparkSession)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(rows, features, counts)`` for the n-grams of the lower-cased texts, sorted by row."""
    padded = [f" {text.lower()} " for text in _decode_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    rows = (np.arange(len(texts), dtype=key_type) << FEATURE_BITS).repeat(
        list(map(len, padded))
    )
    chunk_size = _GRAMS_AT_ONCE + MAX_NGRAM_LENGTH - 1
    chunks = [
        slice(start, start + chunk_size)
        for start in range(0, len(code_points), _GRAMS_AT_ONCE)
    ]
    chunk_counts = [
        _count_ngram_keys(code_points[chunk], rows[chunk]) for chunk in chunks
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunks) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return *np.divmod(keys.astype(np.int64), 1 << FEATURE_BITS), counts


def _count_ngram_keys(
    points: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in one chunk, grouped by a packed (row, feature) key."""
    hashes = np.zeros(len(points) + 1, np.uint64)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + points[offset:]) * GOLDEN_GAMMA
        features = (hashes >> (64 - FEATURE_BITS)).astype(rows.dtype)
        is_valid = rows[: len(hashes)] == rows[offset:]
        is_valid[_GRAMS_AT_ONCE:] = False
        keys.append((rows[offset:] | features)[is_valid])
    return np.unique(np.concatenate(keys), return_counts=True)


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised TF-IDF vectors as ``(rows, features, values)``, with sublinear TF."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"], _SLICE_BYTES):
                np.add.at(doc_freqs, _count_ngrams(batch["text"][chunk])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    prepare_session(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), 1 << FEATURE_BITS
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _FtrlOptimizer:
    """FTRL-Proximal optimiser: each weight is computed in closed form from its accumulated gradients."""

    def __init__(self, n_features: int, n_classes: int, config: TrainingConfig) -> None:
        self._training = config
        self._pull = np.zeros((n_features, n_classes), np.float32)
        self._squares = np.zeros_like(self._pull)

    def weights(self, features: np.ndarray | slice) -> np.ndarray:
        z, config = self._pull[features], self._training
        denominator = (
            0.1 + np.sqrt(self._squares[features])
        ) / config.learning_rate + config.l2
        return (np.clip(z, -config.l1, config.l1) - z) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        old_sum_sq = self._squares[features]
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        self._squares[features] = new_sum_sq = old_sum_sq + gradient**2
        sigma = (
            np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)
        ) / self._training.learning_rate
        self._pull[features] += gradient - sigma * weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy.

    Label smoothing with a pseudocount of one error keeps the optimum finite at perfect accuracy.
    """
    smoothing = 1 / (len(labels) + 2)
    n_classes = logits.shape[1]
    targets = (1 - smoothing) * np.eye(n_classes)[labels] + smoothing / n_classes

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 200), key=loss))


def _fit(
    texts: pa.Array, labels: list[str], idf: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel(
            (), idf, np.zeros(len(idf), np.int32), np.zeros((0, 1), np.float32)
        )
    class_ids = np.array([languages.index(label) for label in labels])
    n_train = len(texts) - int(config.calibration_share * len(texts))
    vectors = [_tf_idf(texts[row : row + 1], idf)[1:] for row in range(n_train)]
    seen = np.zeros(len(idf), bool)
    for features, _ in vectors:
        seen[features] = True
    dense_indices = lengths_to_offsets(seen)

    optimizer = _FtrlOptimizer(dense_indices[-1], len(languages), config)
    n_updates = max(config.min_updates, n_train)
    for row in np.random.default_rng(config.seed).permutation(n_updates) % n_train:
        features, values = vectors[row]
        optimizer.learn(
            dense_indices[features], values.astype(np.float32), class_ids[row]
        )

    weights = optimizer.weights(slice(None))
    is_active = weights.any(axis=1)
    columns = np.full(len(idf), is_active.sum(), np.int32)
    columns[np.flatnonzero(seen)[is_active]] = np.arange(is_active.sum())
    model = LanguageModel(
        languages, idf, columns, np.pad(weights[is_active].T, [(0, 0), (0, 1)])
    )
    if n_train == len(texts):
        return model
    holdout = texts[n_train:]
    logits = np.concatenate(
        [model.logits(holdout[chunk]) for chunk in iter_slices(holdout, _SLICE_BYTES)]
    )
    return replace(model, temperature=fit_temperature(logits, class_ids[n_train:]))
