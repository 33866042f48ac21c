"""Prepare a table of documents for language-model training.

Every stage takes the documents that the one before it kept and returns the
same columns; the last one adds the token ids. Between stages the documents are
written as Parquet, so a lost executor never sets the work back by more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.byte_pairs import encode_documents
from eventlens.llm.common import columns, stored
from eventlens.llm.fertility import fertility_verdicts
from eventlens.llm.jobs import vocabulary
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.shared_lines import drop_shared_lines
from eventlens.sources.tables import read_table


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose words repeat or whose tokeniser fertility is unusual."""
    verdicts = fertility_verdicts(docs, vocabulary("piece_bpe_32k.model"))
    rejected = stored(verdicts.filter("not kept").select("doc_id").distinct(), "rejected-documents")
    return docs.join(rejected.hint("shuffle_hash"), "doc_id", "left_anti").select(*columns(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share in one document only."""
    return drop_shared_lines(docs).select(*columns(docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources weigh more."""
    return mix_sources(docs).select(*columns(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-pair token ids."""
    return encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", reject_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_copies),
    ("source mixing", balance_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
