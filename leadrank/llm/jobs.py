"""Jobs that run the corpus operators on the tables in a data directory and return per-row results.

Texts and token ids are reported as digests, so that runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from leadrank.llm import (
    bpe,
    hamming,
    language,
    near_duplicates,
    packing,
    permutation_index,
    quality,
    sharding,
    substrings,
    urls,
)
from leadrank.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from leadrank.sources.scratch import create_literal_table
from leadrank.sources.tables import ensure_parallelism

URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` (CRC32 mod ``n_folds``); false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(
        read(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = _texts(spark, data_dir).select(
        "doc_id", model.identify(spark).alias("guess")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of duplicated 35-word spans; return word counts and a hash of the rest."""
    single_spaced = regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return substrings.remove_repeats(_texts(spark, data_dir)).select(
        "doc.doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(trim(single_spaced), lit("")), 256).alias("kept_sha256"),
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    rules_df = create_literal_table(
        spark, rules, "host string, path string, verdict string"
    )
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, rules_df).drop("url")


def similar_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the approximate top ``k`` embeddings by inner product for every 20th id."""
    embeddings = read(spark, data_dir, "embeddings")
    return permutation_index.build_index(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest sign codes by Hamming distance for every 50th id."""
    codes = hamming.compute_sign_codes(read(spark, data_dir, "embeddings"))
    return hamming.find_nearest_codes(codes, codes.filter("vec_id % 50 = 0"), k)


def tokenize_and_restore(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE encoding and decoding."""
    tokenizer = bpe.ByteLevelBpe(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    encoded = _texts(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr(f"octet_length(ids) DIV {TOKEN_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks with the word tokenizer and checksum each chunk's ids."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, path, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into sequences of at most 4,096 tokens."""
    return packing.pack(
        token_pieces(_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    group_key, size, sort_key = map(col, ("digest", "size", "doc_id"))
    return sharding.assign_shards(
        doc_stats, n_shards, group_key, size, sort_key
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    held_out = _in_fold(0, 5)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = quality.fit_quality_model(read(spark, data_dir, "documents"), labels)
    scored = _texts(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a Jaccard threshold of 0.85."""
    config = near_duplicates.MinHashConfig(threshold=0.85)
    return near_duplicates.find_near_duplicate_clusters(_texts(spark, data_dir), config)
