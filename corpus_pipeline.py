"""From raw documents to packed training sequences.

Quality rules, exact and near de-duplication, mixing of sources and packing run one after
the other. Each stage takes the documents that the one before it kept, as written to the
session's shared folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.common import read_corpus, stored
from salesmart.llm.exact_dedup import without_exact_copies
from salesmart.llm.mixing import mixed_documents
from salesmart.llm.near_dedup import without_near_copies
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality_rules import accepted_documents
from salesmart.llm.tokens import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or ill-suited to a public vocabulary."""
    return accepted_documents(docs, tokenizer_path("piece_bpe_32k.model"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal up to white space."""
    return without_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share four fifths of their five-word shingles."""
    return without_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some of them twice, up to its share of the mix."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096: one row per piece."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``: the pieces of the packed sequences."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
