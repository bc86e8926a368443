"""Bounded, deterministic sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, octet_length, pmod, xxhash64

MAX_LABELS = 1_000
# Oversample so that sampling variance rarely leaves fewer rows than requested.
_OVERSAMPLING_FACTOR = 1.25


def sample_per_label(labelled_df: DataFrame, size: int) -> tuple[DataFrame, dict]:
    """Return at most ``size`` rows, roughly balanced by ``label``, and each label's full count.

    Sampling uses a hash of ``doc_id``, so it is independent of row order and file layout. The
    sample has an added ``turn`` column, a sort key that interleaves the labels.
    """
    counts = dict(labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    if not counts:
        return labelled_df.withColumn("turn", lit(0.0)), counts
    count_by_label = create_map(
        *(lit(value) for entry in counts.items() for value in entry)
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    keyed_df = labelled_df.withColumn(
        "turn", uniform_hash * count_by_label[col("label")]
    )
    candidates = keyed_df.filter(
        col("turn") < _OVERSAMPLING_FACTOR * size / len(counts)
    )
    return candidates.orderBy("turn").limit(size), counts


def collect_examples(sampled_df: DataFrame, max_bytes: int) -> tuple[pa.Array, list]:
    """Collect whole texts and their labels in ``turn`` order, up to ``max_bytes`` of text.

    Texts larger than 1/64 of that budget are skipped so that no single text dominates training.
    """
    eligible_df = sampled_df.filter(octet_length("text") <= max_bytes // 64)
    running_bytes = "sum(octet_length(text)) OVER (ORDER BY turn, text, label ROWS UNBOUNDED PRECEDING)"
    sample = eligible_df.selectExpr("text", "label", f"{running_bytes} AS used").filter(
        f"used <= {max_bytes}"
    )
    examples = sample.toArrow().sort_by("used")
    return examples["text"].combine_chunks(), examples["label"].to_pylist()
