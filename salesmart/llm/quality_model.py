"""Score the quality of texts with an additive model learned from labelled documents.

Features describe the text alone: how its words, lines and symbols are distributed and how a
public vocabulary fits it. They are computed once for every document and kept in a narrow
table. The model learns from at most ``MAX_LABELLED`` labelled documents, picked evenly by a
hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.additive_model import chances, fit
from salesmart.llm.common import read_corpus, stored, text_of
from salesmart.llm.quality_rules import text_measures
from salesmart.llm.tokens import tokenizer_path

MAX_LABELLED = 20_000


def text_features(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the array ``features`` of each row of ``docs`` (``doc_id``, ``text``)."""
    text, m = text_of(), F.col("measures")
    words = F.greatest(m["n_words"], F.lit(1))

    def per_char(pattern: str):
        return F.regexp_count(text, F.lit(pattern)) / F.greatest(m["word_chars"], F.lit(1))

    features = [
        F.log1p("measures.n_words"), m["word_chars"] / words, m["n_symbols"] / words, m["n_repeat_words"] / words,
        m["n_dup_lines"] / words, m["chars_per_token"], m["byte_share"], m["token_entropy"],
        m["token_entropy"] / F.log2(m["n_tokens"] + 2.0), per_char(r"\p{Lu}"), per_char("[0-9]"), per_char("[.,;:?]"), per_char("[!\"'()=_/{}\\[\\]-]"), per_char("\n"),
    ]
    measured = text_measures(docs.select("doc_id", "text"), vocabulary)
    return measured.select("doc_id", F.array(*(f.cast("double") for f in features)).alias("features"))


def score_quality(docs: DataFrame, labels: DataFrame, vocabulary: str, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``features`` and ``score``, from 0 to 1, for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, null: ignored); of several labels of a
    document the mean decides, a tie for 1. Pass only those labels that may be learned. Null
    and empty texts are scored as well.
    """
    described = stored(text_features(docs, vocabulary), "text-features")
    known = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")).where("quality is not null")
    labelled = described.join(known, "doc_id")
    # The documents of smallest hash. Most others are left out before sorting, so what tasks send
    # to the driver doesn't grow with their number.
    share = min(1.0, 1.3 * max_labelled / max(1, labelled.select("doc_id").count()))
    early = labelled if share == 1 else labelled.where(F.xxhash64("doc_id") <= int((2 * share - 1) * 2**63))
    sample = early.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas()
    width = len(sample.features.iloc[0]) if len(sample) else 0
    model = fit(np.array(sample.features.tolist()).reshape(len(sample), width), (sample.quality >= 0.5).to_numpy(float))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(chances(model, np.array(features.tolist())[:, :width]), dtype=float)

    return described.withColumn("score", score("features"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""

    def held_out(doc_id):
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))

    labels = read_corpus(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out("doc_id"))
    scored = score_quality(read_corpus(spark, tables_dir), labels, tokenizer_path("piece_bpe_32k.model"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
