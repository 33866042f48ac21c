"""The corpus operators applied to stored tables.

Each job is a function of a session and a data folder that reads
``<folder>/documents.parquet`` or ``embeddings.parquet`` and returns one row per
document, query hit or copy. Results name documents by id and texts by digest,
so that two runs or two implementations can be compared without moving texts.

Vocabulary files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    byte_pairs,
    centroids,
    credentials,
    fertility,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    shared_lines,
    top_k,
    web_pages,
    whitening,
)
from eventlens.llm.common import held_out
from eventlens.llm.spans import labelled, written
from eventlens.sources.tables import read_table


def vocabulary(name: str) -> Path:
    """A file of the vocabulary folder."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``; 0.7 or more counts as good."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and tokeniser statistics of every document, and whether the quality rules keep it."""
    return fertility.fertility_verdicts(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-pair tokens of every document, digests of the ids and of what they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_documents(docs, ranks)
    decoded = byte_pairs.decode(F.col("token_ids"), byte_pairs.share_tokenizer(spark, ranks))
    return encoded.select("doc_id", "n_tokens", _digest(F.col("token_ids")).alias("ids_sha256"), _digest(decoded).alias("decoded_sha256"))


def _span_report(found: DataFrame, base: list[str], added: list[str]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    base_spans = written(labelled({kind: F.col(kind) for kind in base}))
    spans = written(labelled({kind: F.col(kind) for kind in [*base, *added]}))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, _digest(base_spans).alias("base_sha256"), spans.alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(found, ["assign", "access", "hex"], ["random"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return _span_report(found, ["email", "ip", "card", "phone"], ["iban", "local_phone", "ssn"])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with small sources lifted, each source weighing the root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because a later one has them too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shared_lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words_each=3, threshold=0.85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.scaled(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return web_pages.extract_pages(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest whitened components of every vector."""
    numbers = F.transform(top_k.scaled(F.col("embedding"), 1024), lambda x: x + 100_000)
    found = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", numbers.alias("vector")), 8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster out of eight, after ten rounds."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", top_k.scaled(F.col("embedding"), 1024).alias("vector"))
    return centroids.cluster_vectors(vectors.filter(F.size("vector") == 64), 8, 10)
