"""Corpus jobs over a folder of tables, each taking (spark, directory).

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (text) and ``embeddings`` (vec_id,
embedding) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe, exact_dedup, filter_audit, language_id, mixing, near_dedup, packing, repeats, resampling, token_files, toxicity, vector_search,
)
from starmart.llm.chunks import read_tokenizer
from starmart.llm.storage import documents


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def id_fold(folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 for each doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def exact_copies(spark: SparkSession, directory: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    found = exact_dedup.DigestIndex(spark).add(documents(spark, directory))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, directory: str) -> DataFrame:
    """All documents as training sequences of at most 2048 ids, and a checksum of each."""
    sequences = packing.write_buckets(packing.pack(documents(spark, directory), word_tokenizer(), end_id=1))
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, directory: str) -> DataFrame:
    """Every text encoded and decoded, as digests of its ids and of the decoded text."""
    decoded = bpe.round_trip_documents(documents(spark, directory), word_tokenizer())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def near_copies(spark: SparkSession, directory: str) -> DataFrame:
    """Each document with its group of near duplicates."""
    return near_dedup.near_duplicates(documents(spark, directory))


def repeated_passages(spark: SparkSession, directory: str) -> DataFrame:
    """Each document with what is left after removing passages of earlier ones."""
    return repeats.remove_repeats(documents(spark, directory)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, directory: str) -> DataFrame:
    """All documents written as token files and read back, with each one's position."""
    manifest = token_files.write_token_files(documents(spark, directory), word_tokenizer(), end_id=2)
    ids = F.col("ids")
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def document_languages(spark: SparkSession, directory: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    docs = documents(spark, directory)
    filters = language_id.train(docs.where(id_fold(5) != 0))
    held_out = docs.select("doc_id", "text")
    return language_id.identify(held_out, filters).select("doc_id", (id_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, directory: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = documents(spark, directory)
    return toxicity.score_documents(docs, toxicity_model(spark, docs, directory)).select("doc_id", (id_fold(3) == 1).alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, docs: DataFrame, directory: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{directory.rstrip('/')}/labels.parquet").select("doc_id", "toxic").where(id_fold(3) != 1)
    return toxicity.train(docs, labels)


def nearest_embeddings(spark: SparkSession, directory: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    rows = spark.read.parquet(f"{directory.rstrip('/')}/embeddings.parquet")
    vectors = rows.select("vec_id", vector_search.whole_steps(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def benchmark_like_sample(spark: SparkSession, directory: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much they read like the benchmark texts."""
    benchmark = spark.read.parquet(f"{directory.rstrip('/')}/benchmark.parquet")
    return resampling.importance_sample(documents(spark, directory), benchmark).select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, directory: str) -> DataFrame:
    """What five corpus filters remove in each language, in all 120 orders."""
    labels = spark.read.parquet(f"{directory.rstrip('/')}/labels.parquet")
    return filter_audit.filter_interactions(documents(spark, directory), labels)


def source_mix(spark: SparkSession, directory: str) -> DataFrame:
    """How much of each document a mix weighted by source takes, at the corpus's own size."""
    return mixing.mix_sources(documents(spark, directory)).select("doc_id", "size", "source_size", "target", "taken")
