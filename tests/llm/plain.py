"""Synthetic test documents and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï\u00a0cödé \u2003 日本語 🙂",
    "12 34 !?",
    "a\x00b\x1cc",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "size",
    "spans",
    "node",
    "root",
    "number",
    "content",
    "score",
    "a.b",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(n_words: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    ]


def make_documents(spark, texts, ids=None, **extra_columns):
    """Build a three-partition documents DataFrame, with extra columns to test name collisions."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    columns |= {
        name: pa.array([name] * len(texts), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_windows(texts: list[str | None], window: int) -> list[list[str]]:
    tokenized = [words_of(text) for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    deduplicated = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        drop_indices = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in drop_indices]
        )
    return deduplicated


def get_shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def classes(texts: list[str | None], threshold: str) -> list[int]:
    shingles = [get_shingles(text) for text in texts]
    min_jaccard = Fraction(threshold)
    pairs = combinations(
        [i for i, doc_shingles in enumerate(shingles) if doc_shingles], 2
    )
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    edges = (
        (a, b)
        for a, b, n in overlaps
        if n >= min_jaccard * (len(shingles[a]) + len(shingles[b]) - n)
    )
    return find_connected_components(len(texts), edges)
