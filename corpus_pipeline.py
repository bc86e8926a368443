"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leadrank.llm import jobs, language, near_duplicates, packing, quality, substrings
from leadrank.llm.staging import stage
from leadrank.sources.scratch import drop_materialized
from leadrank.sources.tables import ensure_parallelism


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    If there are no labels, nothing is dropped. Null text is scored as an empty string.
    """
    model = quality.fit_quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.filter_by_quality(ensure_parallelism(docs, "doc_id"), model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or clearly matches no labelled language.

    Documents without a ``lang`` label are filtered too. If none is labelled, nothing is dropped.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the document with the smallest id per near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop documents that lose all of their words.

    ``n_chars`` is recomputed for shortened text. Other documents, including those with null text,
    are unchanged.
    """
    deduped_df = substrings.remove_repeats(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    doc = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("if(n_removed = 0, doc.n_chars, length(kept_text))")
        )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in a packed sequence.

    Null text is treated as empty. ``packing.assemble_sequences`` combines the chunks into one row
    per sequence.
    """
    return packing.pack(jobs.token_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
