"""Vectorized detection of byte-level pre-token boundaries in batches of UTF-8 text.

The split pattern matches an English contraction; a run of letters, digits or other symbols with an
optional leading space; or a run of whitespace, excluding its last character if a word follows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# One example per class: letter, digit, symbol. A character that merges with none is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = [
        len(split(example + chr(code_point))) == 1 for example in _CHAR_CLASS_EXAMPLES
    ]
    return matches.index(True) if any(matches) else _WHITESPACE_CLASS


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = np.array(
        [_classify_code_point(byte % 128) for byte in range(256)], np.uint8
    )[content]
    non_ascii = np.flatnonzero(content >= 0x80)
    code_points = np.frombuffer(
        content[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [_classify_code_point(code_point) for code_point in distinct.tolist()], np.uint8
    )[inverse]
    classes[non_ascii] = char_classes[np.cumsum(content[non_ascii] >= 0xC0) - 1]
    return classes


def pretoken_starts(content: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token. Matching restarts at ``boundaries``."""
    classes = _classify_bytes(content)
    is_whitespace = classes == _WHITESPACE_CLASS
    is_boundary = np.zeros(len(content) + 3, bool)
    is_boundary[boundaries] = True
    starts = is_boundary.copy()
    starts[1 : len(content)] |= (classes[1:] != classes[:-1]) & (content[:-1] != 0x20)

    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1 : len(content)]
    )
    while (is_continuation := content[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    starts[last_whitespace] = True

    padded = np.pad(content, (0, 3))
    apostrophes = np.flatnonzero(starts & (padded == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (padded[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        starts[matches + 1], starts[matches + len(contraction)] = False, True
    return starts[: len(content)]
