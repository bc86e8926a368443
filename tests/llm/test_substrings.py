import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm import arrays, suffix_trees, texts
from leadrank.llm.substrings import find_repeats, remove_repeats
from tests.llm import plain


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\u00a0é", max_size=8), max_size=6
    )
)
def test_splits_words_only_on_ascii_whitespace(doc_texts):
    words, counts = texts.split_words(
        pa.array(["skipped", *doc_texts], pa.string())[1:]
    )
    expected = [plain.words_of(text) for text in doc_texts]
    assert counts.tolist() == [len(doc_words) for doc_words in expected]
    assert [word.decode() for word in words.to_pylist()] == sum(expected, [])


def _make_overlapping_texts(window: int) -> list[str | None]:
    full_window = plain.random_words(window, 1)
    partial_window = plain.random_words(window - 1, 2)
    common = plain.random_words(3 * window, 3)
    duplicated = plain.random_words(90, 4)
    inner_repeat = plain.random_words(window, 5)
    word_lists = [
        *(
            plain.random_words(9, seed)
            + full_window
            + plain.random_words(seed, -seed - 99)
            for seed in (10, 11)
        ),
        *(
            plain.random_words(9, seed) + partial_window + ["end", str(seed)]
            for seed in (12, 13)
        ),
        *([f"head{n}", *common, f"tail{n}"] for n in range(150)),
        *(
            [*common[: window // 2], *plain.random_words(window, 200 + n)]
            for n in range(150)
        ),
        *(plain.random_words(200, seed, vocabulary=2) for seed in range(20, 25)),
        duplicated,
        duplicated,
        duplicated[20 : 20 + window],
        [*inner_repeat, "between", *inner_repeat],
        ["x"] * window,
        ["y"] * (window + 1),
        ["z"] * 5000,
        ["p", "q", "r"] * (window // 3 + 2),
        plain.random_words(30_000, 6) + full_window,
    ]
    return [
        *(" ".join(words) for words in word_lists),
        "\n".join(duplicated).upper(),
        *plain.EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(35, 300), (8, 100_000), (1, 2_000)]
)
def test_remove_repeats_matches_brute_force(spark, window, group_suffixes):
    doc_texts = _make_overlapping_texts(window)
    rows = remove_repeats(
        plain.make_documents(spark, doc_texts), window, group_suffixes
    ).collect()
    rows.sort(key=lambda row: row.doc.doc_id)
    assert len(rows) == len(doc_texts)
    for row, text, expected_words in zip(
        rows, doc_texts, plain.remove_repeated_windows(doc_texts, window)
    ):
        assert plain.words_of(row.kept_text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(plain.words_of(text)),
            row.n_words - len(expected_words),
        )
        assert row.n_removed or row.kept_text == text
        assert [
            row.doc[name] for name in plain.CONFLICTING_COLUMNS
        ] == plain.CONFLICTING_COLUMNS


def test_finds_repeats_per_row_despite_duplicate_or_null_ids(spark):
    doc_texts = ["a b c d", "a b c d", "e f g h", "x e f g", "i j k"]
    rows = find_repeats(
        plain.make_documents(spark, doc_texts, [1, 1, 1, None, None]), window=3
    ).collect()
    spans = sorted((row.doc.text, [tuple(span) for span in row.spans]) for row in rows)
    assert spans == sorted(zip(doc_texts, [[(0, 4)], [(0, 4)], [(0, 3)], [(1, 4)], []]))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(plain.make_documents(spark, [])).count() == 0


def test_extending_hot_prefixes_reduces_suffix_partition_skew(spark):
    doc_texts = [
        " ".join(["same"] * 2 + plain.random_words(3, n)) for n in range(2000)
    ] + ["o " * 2000]
    words = arrays.to_binary_array(*texts.word_fingerprints(pa.array(doc_texts)))
    table = pa.table(
        {
            "sequence": range(len(doc_texts)),
            "copies": [1] * len(doc_texts),
            "words": words,
        }
    )
    tree = suffix_trees._SuffixTree(window=5)
    hot_prefixes = tree.crowded_prefixes(spark.createDataFrame(table), limit=100)
    partitioned = tree.deal(table.to_batches()[0], hot_prefixes, n_groups=10)
    assert len(hot_prefixes) == 2 + 5
    assert arrays.from_binary_array(partitioned["records"], tree.leaf)[1].max() < 500
