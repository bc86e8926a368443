"""Text shingling, with SuperMinHash signatures and parity sketches of the shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadrank.llm import arrays
from leadrank.llm.texts import phrase_fingerprints, word_fingerprints

_COMPARISON_BATCH_SIZE = 1 << 18


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct fingerprints of each text's ``length``-word shingles.

    Only ASCII letters are lower-cased. Shorter texts yield one shingle, or none if they have no words.
    """
    words, counts = word_fingerprints(pc.ascii_lower(texts))
    offsets = arrays.lengths_to_offsets(np.maximum(counts, length))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], counts)] = words
    shingles = phrase_fingerprints(padded, length)
    sets = []
    for offset, n_shingles in zip(offsets, np.maximum(counts - length + 1, counts > 0)):
        hashes = np.sort(shingles[offset : offset + n_shingles])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def super_min_hash(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set (Ertl 2017).

    Each element draws its own permutation of the slots and gives the slot at rank ``r`` a candidate
    value between ``r`` and ``r + 1``. No element can then supply many minima, so the variance is
    lower than with independent hashes. Ranks are processed in order, vectorized over elements. A
    set stops early once all its slots are filled, since later ranks only produce larger values.
    """
    empty_slot = np.iinfo(np.uint64).max
    signatures = np.full((len(sizes), n_slots), empty_slot)
    rows = arrays.lengths_to_row_indices(sizes)
    permutations = None
    for rank in range(n_slots):
        draws = arrays.random_draw(elements, rank)
        slots = swap_indices = rank + ((draws >> 32) * (n_slots - rank) >> 32).astype(
            np.int64
        )
        if rank:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            rows * n_slots + slots,
            draws & 0xFFFFFFFF | rank << 32,
        )

        active = (signatures == empty_slot).any(axis=1)[rows]
        elements, rows = elements[active], rows[active]
        if not len(rows):
            break
        if rank:
            offsets = offsets[active]
        else:
            # Most elements stop after one rank, so only allocate Fisher-Yates tables for the rest.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(rows)
            )
            offsets = np.arange(len(rows)) * n_slots
            permutations[offsets + swap_indices[active]] = 0
    return signatures


def parity_sketches(elements: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set, in which each bit is the parity of the elements hashed to it.

    Shared elements cancel, so the Hamming distance between two sketches never exceeds the size of
    the sets' symmetric difference (Sandes et al. 2017). Sketches use two to four bits per element.
    Widths are powers of two, so a sketch can be XOR-folded to any smaller width.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 128))).astype(np.int64)
    offsets = arrays.lengths_to_offsets(widths)
    positions = offsets[:-1].repeat(sizes) + (
        elements.view(np.int64) & (widths - 1).repeat(sizes)
    )
    bits = np.zeros(offsets[-1], np.uint8)
    np.add.at(bits, positions, np.uint8(1))
    return arrays.to_binary_array(np.packbits(bits & 1), widths // 8)


def similarity_bounds(
    sketches: Sequence[bytes], sizes: np.ndarray, rows: np.ndarray, threshold: float
) -> np.ndarray:
    """Return guaranteed upper bounds on the Jaccard similarity of the sets at ``rows`` to all sets."""
    min_distances = np.abs(sizes[rows, None] - sizes)
    widths = np.array([len(sketch) // 8 for sketch in sketches])

    def xor_fold(indices: np.ndarray, width: int) -> np.ndarray:
        words = np.frombuffer(b"".join(sketches[index] for index in indices), np.uint64)
        return np.bitwise_xor.reduce(
            words.reshape(len(indices), -1, width), axis=1
        ).T.copy()

    for left_width, right_width in product(set(widths[rows]), set(widths)):
        # Beyond this width ratio, the set sizes alone put the similarity below the threshold.
        if 2 * min(left_width, right_width) >= threshold * max(left_width, right_width):
            left_idx = np.flatnonzero(widths[rows] == left_width)
            right_idx = np.flatnonzero(widths == right_width)
            left = xor_fold(rows[left_idx], min(left_width, right_width))
            right = xor_fold(right_idx, min(left_width, right_width))
            step = max(1, _COMPARISON_BATCH_SIZE // right.size)
            for start in range(0, len(left_idx), step):
                batch = slice(start, start + step)
                hamming = np.bitwise_count(left[:, batch, None] ^ right[:, None]).sum(
                    0, np.int32
                )
                pairs = left_idx[batch, None], right_idx
                min_distances[pairs] = np.maximum(min_distances[pairs], hamming)
    total_sizes = sizes[rows, None] + sizes
    return (total_sizes - min_distances) / (total_sizes + min_distances)
