import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leadrank.llm import jobs, language, quality
from leadrank.llm.sampling import collect_examples, sample_per_label
from tests.llm import plain

LABELS_SCHEMA = "doc_id long, quality int"


def _random_text(alphabet: str, seed: int, length: int = 80) -> str:
    return "".join(random.Random(seed).choices(alphabet + " ", k=length))


def test_language_model_is_accurate_and_calibrated_on_holdout(spark, larger_sample_dir):
    docs = pd.read_parquet(f"{larger_sample_dir}/documents.parquet")
    result = (
        jobs.identify_languages(spark, larger_sample_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    holdout = result[result.held_out]
    accuracy = (holdout.lang == holdout.lang_pred).mean()
    assert len(result) == len(docs) and accuracy >= 0.97
    assert holdout.score.mean() == pytest.approx(accuracy, abs=0.03)


def test_quality_model_has_high_per_class_recall_on_holdout(spark, larger_sample_dir):
    labels = pd.read_parquet(f"{larger_sample_dir}/labels.parquet")
    result = jobs.score_quality(spark, larger_sample_dir).toPandas()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    holdout = result[result.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.score_quality])
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, sample_dir, tmp_path, job
):
    expected = job(spark, sample_dir).toPandas().set_index("doc_id").sort_index()
    for name, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        table = pd.read_parquet(f"{sample_dir}/{name}.parquet")
        table.loc[table.doc_id.map(expected.held_out), column] = wrong_label
        table[::-1].to_parquet(tmp_path / f"{name}.parquet", index=False)
    actual = job(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    pd.testing.assert_frame_equal(expected, actual)


def test_language_model_handles_edge_case_texts(spark):
    alphabets = {"aa": "abcdef", "bb": "uvwxyz", "cc": "αβγδ"}
    langs = [*alphabets] * 30
    texts = [_random_text(alphabets[lang], seed) for seed, lang in enumerate(langs)]
    train_df = plain.make_documents(
        spark, [*texts, None, "abc"], lang=[*langs, "zz", None]
    )
    model = language.fit_language_model(
        train_df, language.TrainingConfig(min_updates=500)
    )
    assert model.languages == ("aa", "bb", "cc") and model.temperature != 1
    assert model.weights.shape[1] < (model.idf < model.idf.max()).sum()

    mixed_text = _random_text("abcdef", 0, 300) + _random_text("uvwxyz", 0, 1_000_000)
    docs = plain.make_documents(
        spark, [None, "", "12 ?!", "FACADE", "FACADE", "ΒΑΓ", mixed_text]
    )
    rows = sorted(docs.select("doc_id", model.identify(spark).alias("guess")).collect())
    assert [row.guess.lang for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "cc",
        "bb",
    ]
    assert [row.guess.score for row in rows[:3]] == [0, 0, 0]
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 4


@pytest.mark.parametrize("at_once", [1, 7, 1_000])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", at_once)
    texts = ["Banana Bandana", "", "ééé"]
    row_indices, _, counts = language._count_ngrams(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[row_indices == row]) == sorted(expected.values())


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_filters_keep_all_rows_when_training_set_is_empty(spark):
    empty_df = plain.make_documents(spark, [], lang=[])
    docs = plain.make_documents(spark, plain.EDGE_CASE_TEXTS)
    language_model = language.fit_language_model(empty_df)
    assert {
        row[0] for row in docs.select(language_model.identify(spark)).collect()
    } == {("und", 0)}
    quality_model = quality.fit_quality_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {row[0] for row in docs.select(quality_model.score(spark)).collect()} == {
        0.5
    }
    for df in (docs, empty_df):
        filtered_df = quality.filter_by_quality(
            language.filter_by_language_score(df, language_model), quality_model
        )
        assert filtered_df.count() == df.count()


def test_quality_model_detects_noise_at_end_of_long_text(spark):
    # Generate negative examples by appending random symbols to the positive ones.
    clean_texts = [
        _random_text("abcdefgh", seed, 300 + 20 * seed) for seed in range(40)
    ]
    noisy_texts = [
        text + _random_text("#$%&", seed, 30) for seed, text in enumerate(clean_texts)
    ]
    label_rows = [(n, int(n < 40)) for n in range(80)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = quality.fit_quality_model(
        plain.make_documents(spark, clean_texts + noisy_texts), labels
    )

    long_text = clean_texts[0] * 3_000
    docs = plain.make_documents(
        spark, [long_text, long_text + noisy_texts[0], *plain.EDGE_CASE_TEXTS]
    )
    scores = [
        row[1] for row in sorted(docs.select("doc_id", model.score(spark)).collect())
    ]
    assert scores[0] > 0.9 and scores[1] < 0.3 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.3 for score in scores
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    n, channels = quality.FILTERS, quality.CHANNELS
    shapes = [(256, channels - 1), (n, quality.FILTER_WIDTH, channels), n, 2 * n + 1]
    model = quality.QualityModel(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array(["", _random_text("abcé", 1, 700), "la la la la la"])
    labels = np.array([1, 0, 1])

    def loss(**overrides) -> float:
        probs = model._replace(**overrides).probabilities(texts).to_numpy()
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = quality.loss_gradients(model, *quality.split_into_chunks(texts), labels)
    for name, param, gradient in zip(model._fields, model, gradients):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        slope = (loss(**{name: param + step}) - loss(**{name: param - step})) / 2e-3
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_sampling_respects_size_limits_and_preserves_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "repeat('x', 10) AS text",
        "if(id % 200 = 0, 'rare', 'usual') AS label",
    )
    sampled_df, counts = sample_per_label(df, 100)
    assert counts == {"rare": 100, "usual": 19_900} and sampled_df.count() <= 100
    texts, labels = collect_examples(sampled_df, max_bytes=640)
    assert len(texts) == 64 and 15 < labels.count("rare") < 45
