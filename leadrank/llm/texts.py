"""Apply vectorized functions to texts in size-bounded slices, and split texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadrank.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    to_binary_array,
)
from leadrank.session import ship_package

# Approximate bytes a task processes at a time. Texts are never split, so a long one can exceed it.
SLICE_BYTES = 512 << 10
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already set.

    A task holds several off-heap copies of a batch, and Spark's default allows 64 MB each.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes over a string or binary column."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // slice_bytes)):
        yield slice(start, start + length)


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices sized by the first column."""
    prepare_session(spark)

    def apply_by_slice(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_by_slice, return_type)


def map_slices(
    df: DataFrame,
    sizing_col: str,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It returns any number of rows as a column mapping."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sizing_col]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_by_slice, schema)


def locate_words(
    content: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's ``(start, end)`` byte offsets as two columns, and each text's word count.

    Only ASCII whitespace delimits words: space, and tab through carriage return.
    """
    text_offsets = lengths_to_offsets(sizes)
    in_word = np.zeros(len(content) + 2, bool)
    in_word[1:-1] = (content != 0x20) & (content - np.uint8(0x09) > 0x04)
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    text_breaks = np.unique(
        text_offsets[in_word[text_offsets] & in_word[text_offsets + 1]]
    ).repeat(2)
    word_bounds = np.insert(
        word_bounds, np.searchsorted(word_bounds, text_breaks), text_breaks
    ).reshape(-1, 2)
    return word_bounds, np.diff(np.searchsorted(word_bounds[:, 0], text_offsets))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as dictionary-encoded bytes, and each text's word count."""
    content, sizes = from_binary_array(texts, np.uint8)
    word_bounds, counts = locate_words(content, sizes)
    gaps_and_words = to_binary_array(content, np.diff(word_bounds.ravel(), prepend=0))
    return (
        gaps_and_words.take(np.arange(1, word_bounds.size, 2)).dictionary_encode(),
        counts,
    )


def word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit fingerprint of every word, and each text's word count."""
    words, counts = split_words(texts)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return fingerprints[words.indices.to_numpy()], counts


def phrase_fingerprints(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a fingerprint of every n-gram of ``ngram_size`` consecutive words."""
    return sliding_reduce(
        words, ngram_size, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
