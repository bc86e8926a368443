"""Substring deduplication: find and remove passages that occur more than once in a corpus.

Repeats are found with prefix-partitioned suffix trees. A prefilter proves most suffixes unique, so
they never reach a tree. Each window has an *anchor* (minimizer): its half-length n-gram with the
smallest fingerprint. Equal windows have equal anchors, so a window whose anchor occurs only once
is unique. Adjacent windows usually share an anchor, which keeps the number of anchors small.
The remaining *candidate passages* are deduplicated and passed to the trees.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from leadrank.llm import arrays, suffix_trees, texts
from leadrank.llm.staging import document_key, stage, stage_with_metric
from leadrank.sources.scratch import drop_materialized

WINDOW = 35


def find_repeats(
    docs_df: DataFrame,
    window: int = WINDOW,
    suffixes_per_group: int = suffix_trees.SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with the sorted ``spans`` of its repeated words.

    A word is repeated if it is part of ``window`` consecutive words that also occur at another
    position in any row, including the same one. Spans are zero-based, half-open word ranges
    ``(start, end)``. Null and short texts have no spans. Duplicate rows count as repeats of each
    other. Ids may be null or non-unique, and other columns may have any name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_df = docs_df.select(document_key(docs_df), "text")
    passages_df = _find_candidate_passages(keyed_df, window)
    distinct_df = passages_df.groupBy("digest").agg(
        count("*").alias("copies"), F.first("words").alias("words")
    )
    sequences_df, n_words = stage_with_metric(
        distinct_df.withColumn("sequence", monotonically_increasing_id()),
        "sum(octet_length(words) DIV 8)",
    )
    occurrences_df = stage(passages_df.drop("words"))
    drop_materialized(passages_df)
    repeats_df = suffix_trees.find_repeated_spans(
        sequences_df, n_words, window, suffixes_per_group
    )
    digest_spans_df = stage(
        repeats_df.join(sequences_df, "sequence").select("digest", "spans")
    )
    exploded_df = occurrences_df.join(digest_spans_df, "digest").selectExpr(
        "key", "offset", "inline(spans)"
    )
    span = expr("struct(offset + start AS start, offset + end AS end)")
    spans_df = stage(
        exploded_df.groupBy("key").agg(sort_array(collect_set(span)).alias("spans"))
    )
    drop_materialized(occurrences_df, sequences_df, digest_spans_df)

    nested_df = docs_df.select(document_key(docs_df), struct("*").alias("doc"))
    return nested_df.join(spans_df, "key", "left").selectExpr(
        "doc", "coalesce(spans, array()) AS spans"
    )


def remove_repeats(
    docs_df: DataFrame,
    window: int = WINDOW,
    suffixes_per_group: int = suffix_trees.SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``n_words``, ``n_removed`` and ``kept_text``.

    Every occurrence found by :func:`find_repeats` is removed, along with each word's trailing
    whitespace. The remaining text is preserved byte for byte, and null texts stay null.
    """
    remove_udf = texts.sliced_udf(
        docs_df.sparkSession, _remove_spans, "n_words long, n_removed long, kept binary"
    )
    repeats_df = find_repeats(docs_df, window, suffixes_per_group)
    # Without the generator, a downstream filter would be pushed down and evaluate the UDF twice.
    return repeats_df.select(
        "doc", inline(array(remove_udf("doc.text", "spans")))
    ).selectExpr(
        "doc",
        "n_words",
        "n_removed",
        "if(doc.text IS NULL, NULL, string(kept)) AS kept_text",
    )


def _find_candidate_passages(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return the passages covered by windows whose anchor occurs more than once."""
    hashed_df = keyed_df.withColumn("owner", xxhash64("key"))
    schema = "anchor long, owner long, first int, last int, twice boolean"
    find_anchors = partial(_find_anchors, window=window)
    anchors_df = stage(
        texts.map_slices(
            hashed_df.select("owner", "text"), "text", find_anchors, schema
        )
    )
    counts_df = anchors_df.groupBy("anchor").agg(expr("sum(1 + int(twice)) AS n"))
    duplicate_anchors_df = stage(counts_df.filter("n > 1").select("anchor"))
    candidates = anchors_df.join(duplicate_anchors_df, "anchor", "left_semi").groupBy(
        "owner"
    )
    candidates = stage(
        candidates.agg(collect_set(struct("first", "last")).alias("runs"))
    )
    drop_materialized(anchors_df, duplicate_anchors_df)

    schema = f"key {keyed_df.schema['key'].dataType.simpleString()}, offset int, digest binary"
    extract_passages = partial(_extract_passages, window=window)
    candidate_docs_df = hashed_df.join(candidates, "owner")
    passages_df = stage(
        texts.map_slices(
            candidate_docs_df, "text", extract_passages, f"{schema}, words binary"
        )
    )
    drop_materialized(candidates)
    return passages_df


def _find_anchors(batch: pa.RecordBatch, window: int) -> Mapping:
    """Return each run of windows sharing an anchor, and whether the anchor repeats within it."""
    words, counts = texts.word_fingerprints(batch["text"])
    ngram_size = (window + 1) // 2
    ngrams_per_window = window - ngram_size + 1
    ngrams = texts.phrase_fingerprints(words, ngram_size)
    n_windows = np.maximum(counts - window + 1, 0)
    offsets = arrays.lengths_to_offsets(counts)[:-1]
    positions = arrays.concat_ranges(offsets, n_windows)
    rows = arrays.lengths_to_row_indices(n_windows)
    anchors = texts.sliding_reduce(ngrams, ngrams_per_window, np.minimum)[positions]

    run_starts, run_lengths = arrays.find_runs(anchors, rows)
    cum_matches = arrays.lengths_to_offsets(
        ngrams[positions + ngrams_per_window - 1] == anchors
    )
    initial_matches = (
        ngrams[positions[run_starts, None] + np.arange(ngrams_per_window - 1)]
        == anchors[run_starts, None]
    )
    starts = positions[run_starts] - offsets[rows[run_starts]]
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "owner": batch["owner"].take(rows[run_starts]),
        "first": starts,
        "last": starts + run_lengths - 1,
        "twice": initial_matches.sum(axis=1)
        + cum_matches[run_starts + run_lengths]
        - cum_matches[run_starts]
        > 1,
    }


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _pairs(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of two-field structs into row indices and one array per field."""
    rows = arrays.lengths_to_row_indices(lists.value_lengths().to_numpy())
    return rows, *(field.to_numpy() for field in lists.flatten().flatten())


def _extract_passages(batch: pa.RecordBatch, window: int) -> Mapping:
    words, counts = texts.word_fingerprints(batch["text"])
    offsets = arrays.lengths_to_offsets(counts)
    word_rows = arrays.lengths_to_row_indices(counts)
    rows, first, last = _pairs(batch["runs"])
    # A hash collision on the join key can add another document's runs; clipping makes them harmless.
    starts, ends = (
        offsets[rows] + np.minimum(bound, counts[rows])
        for bound in (first, last + window)
    )
    covered = _coverage_mask(starts, ends, len(words))
    starts, lengths = arrays.find_runs(covered, word_rows)
    starts, lengths = starts[covered[starts]], lengths[covered[starts]]
    passages = arrays.to_binary_array(words[covered], lengths)
    return {
        "key": batch["key"].take(word_rows[starts]),
        "offset": starts - offsets[word_rows[starts]],
        "digest": [xxhash.xxh3_128_digest(passage) for passage in passages.to_pylist()],
        "words": passages,
    }


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    content, sizes = arrays.from_binary_array(column, np.uint8)
    word_bounds, counts = texts.locate_words(content, sizes)
    rows, start, end = _pairs(spans)
    word_starts = np.append(word_bounds[:, 0], len(content))
    offsets = arrays.lengths_to_offsets(counts)[rows]
    start_byte = word_starts[offsets + start]
    end_byte = np.minimum(
        word_starts[offsets + end], arrays.lengths_to_offsets(sizes)[rows + 1]
    )
    n_removed = np.bincount(rows, end - start, len(sizes)).astype(np.int64)
    kept_sizes = sizes - np.bincount(rows, end_byte - start_byte, len(sizes)).astype(
        np.int64
    )
    kept_text = arrays.to_binary_array(
        content[~_coverage_mask(start_byte, end_byte, len(content))], kept_sizes
    )
    return pa.StructArray.from_arrays(
        [counts, n_removed, kept_text], ["n_words", "n_removed", "kept"]
    )
