"""Text quality scoring with a byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Every chunk is convolved and
max-pooled, and the mean and maximum across chunks are combined into one probability. In addition
to its learned embedding, each byte has a repeat flag, set when the 4-gram ending at that byte
occurred shortly before, because a narrow filter can't detect repeated words on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from leadrank.llm.arrays import from_binary_array, lengths_to_offsets, concat_ranges
from leadrank.llm.sampling import collect_examples, sample_per_label
from leadrank.llm.texts import sliced_udf, iter_slices

THRESHOLD = 0.3
CHUNK_BYTES, OVERLAP = 256, 32
FILTERS, FILTER_WIDTH, CHANNELS = 32, 5, 8
# Symbols 0-255 are bytes, 256-511 are the same bytes with the repeat flag set, and 512 is padding.
_PADDING = 512
_CHUNKS_PER_BATCH = 16
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``sample_rows`` whole texts and ``sample_bytes``."""

    sample_rows: int = 3_000
    sample_bytes: int = 16 << 20
    steps: int = 200
    texts_per_class: int = 8
    learning_rate: float = 0.02
    seed: int = 0


class QualityModel(NamedTuple):
    """Network parameters. ``head`` holds the weights of the mean and max features, then a bias."""

    embedding: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    head: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that the whole text is high quality. Null is scored as empty."""
        return sliced_udf(spark, self.probabilities, "double", _SLICE_BYTES)(text_col)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        symbols, counts = split_into_chunks(texts)
        features = _aggregate_chunk_features(self.pool(symbols)[0], counts)
        return pa.array(_sigmoid((features * self.head).sum(axis=1)))

    def inputs(self) -> np.ndarray:
        """Return each symbol's input channels: the byte embedding followed by the repeat flag."""
        table = np.zeros((_PADDING + 1, CHANNELS), np.float32)
        table[:_PADDING, :-1] = np.tile(self.embedding, (2, 1))
        table[256:_PADDING, -1] = 1
        return table

    def pool(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each chunk and filter."""
        table = self.inputs()
        filters = self.filters.reshape(FILTERS, -1).astype(np.float32)
        maxima, positions = [], []
        for start in range(0, len(symbols), _CHUNKS_PER_BATCH):
            chunks = symbols[start : start + _CHUNKS_PER_BATCH]
            channels = table.take(chunks, axis=0).reshape(len(chunks), -1)
            windows = sliding_window_view(channels, filters.shape[1], axis=1)[
                :, ::CHANNELS
            ]
            responses = filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)
            positions.append(responses.argmax(axis=2))
            maxima.append(
                np.take_along_axis(responses, positions[-1][..., None], axis=2)[..., 0]
            )
        return np.maximum(np.concatenate(maxima) + self.biases, 0), np.concatenate(
            positions
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a bounded sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels and labels with no matching document are ignored; a duplicate id gives one example.
    If either class has no examples, every text scores the smoothed fraction of positive labels, or
    0.5 if there are no labels.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    sampled_df, counts = sample_per_label(valid_labels.dropna(), config.sample_rows)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    grouped = texts.join(broadcast(sampled_df), "doc_id").groupBy(sampled_df.columns)
    texts, targets = collect_examples(
        grouped.agg(F.min("text").alias("text")), config.sample_bytes
    )
    model = _train(texts, np.array(targets), config)
    # Training batches are class-balanced, so add the prior log-odds back to the bias.
    model.head[-1] += np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    return model


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of symbols per chunk, and each text's chunk count (at least one)."""
    content, sizes = from_binary_array(texts, np.uint8)
    stride = CHUNK_BYTES - OVERLAP
    counts = np.maximum(1, -((OVERLAP - sizes) // stride))
    text_sizes = sizes.repeat(counts)
    starts = np.minimum(
        concat_ranges(0, counts) * stride, np.maximum(text_sizes - CHUNK_BYTES, 0)
    )
    windows = sliding_window_view(np.pad(content, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[lengths_to_offsets(sizes)[:-1].repeat(counts) + starts]

    by_position = np.ascontiguousarray(chunks.T, np.uint32)
    bigrams = by_position[:-1] << 8 | by_position[1:]
    fourgrams = bigrams[:-2] << 16 | bigrams[2:]
    is_repeat = np.zeros(by_position.shape, bool)
    for lag in range(1, OVERLAP - 3):
        is_repeat[lag + 3 :] |= fourgrams[lag:] == fourgrams[:-lag]

    symbols = np.pad(
        chunks + is_repeat.T * np.int16(256), [(0, 0), (0, FILTER_WIDTH - 1)]
    )
    symbols[
        np.arange(symbols.shape[1]) >= np.minimum(text_sizes, CHUNK_BYTES)[:, None]
    ] = _PADDING
    return symbols, counts


def loss_gradients(
    model: QualityModel, symbols: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute gradients of the mean cross-entropy loss; only the argmax windows contribute."""
    pooled, positions = model.pool(symbols)
    features = _aggregate_chunk_features(pooled, counts)
    grad_logits = (_sigmoid(features @ model.head) - labels) / len(labels)

    is_max = pooled == features[:, FILTERS:-1].repeat(counts, axis=0)
    ties = np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1]).repeat(
        counts, axis=0
    )
    grad_mean = model.head[:FILTERS] / counts.repeat(counts)[:, None]
    grad_max = model.head[FILTERS:-1] * is_max / ties
    grad_pooled = (
        grad_logits.repeat(counts)[:, None] * (grad_mean + grad_max) * (pooled > 0)
    )

    windows = sliding_window_view(symbols, FILTER_WIDTH, axis=1)
    max_windows = windows[np.arange(len(symbols))[:, None], positions]
    taps = np.arange(FILTERS * FILTER_WIDTH).reshape(FILTERS, FILTER_WIDTH)
    bins = (taps * (_PADDING + 1) + max_windows).ravel()
    grad_per_symbol = np.bincount(
        bins, grad_pooled.repeat(FILTER_WIDTH), taps.size * (_PADDING + 1)
    )
    grad_per_symbol = grad_per_symbol.reshape(taps.size, -1)
    grad_inputs = grad_per_symbol.T @ model.filters.reshape(taps.size, CHANNELS)
    return QualityModel(
        embedding=(grad_inputs[:256] + grad_inputs[256:_PADDING])[:, :-1],
        filters=(grad_per_symbol @ model.inputs()).reshape(model.filters.shape),
        biases=grad_pooled.sum(axis=0),
        head=grad_logits @ features,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _aggregate_chunk_features(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(counts)[:-1]
    means = np.add.reduceat(pooled, offsets) / counts[:, None]
    return np.column_stack(
        [means, np.maximum.reduceat(pooled, offsets), np.ones(len(counts))]
    )


def _train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> QualityModel:
    """Train on class-balanced batches using Adam with linear learning-rate decay."""
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        embedding=rng.normal(0, 0.3, (256, CHANNELS - 1)),
        filters=rng.normal(0, 0.15, (FILTERS, FILTER_WIDTH, CHANNELS)),
        biases=np.zeros(FILTERS),
        head=np.zeros(2 * FILTERS + 1),
    )
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, classes)):
        return model
    parts = [
        split_into_chunks(texts[part]) for part in iter_slices(texts, _SLICE_BYTES)
    ]
    symbols, counts = map(np.concatenate, zip(*parts))
    offsets = lengths_to_offsets(counts)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, config.texts_per_class) for rows in classes]
        )
        chunks = symbols[concat_ranges(offsets[batch], counts[batch])]
        gradients = loss_gradients(model, chunks, counts[batch], labels[batch])
        rate = config.learning_rate * (1 - (step - 1) / config.steps)
        rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
