"""Pack documents into token sequences of a fixed length with little padding.

Documents are tokenized whole. Full sequences are cut off the front of long ones; what is
left of each, with all short documents, is one piece that is never cut again. A
cutting-stock plan over the histogram of piece lengths (``cutting_stock``) says which
lengths share a sequence. Pieces are numbered within their length class, in parts of
bounded size, and the number alone gives the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import in_small_batches, read_corpus, stored
from salesmart.llm.cutting_stock import cutting_plan
from salesmart.llm.tokens import encode_texts, tokenizer_path
from salesmart.llm.words import slices

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Lengths are planned in steps of so many tokens; a piece wastes half a step on average.
STEP = 16
#: Pieces of one class that are numbered in one task.
PART_PIECES = 100_000

PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``capacity``."""
    last = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encode_texts(part.column("text"), tokenizer)
                rows = []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = np.concatenate([ids[a:b], last])
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((i, start, len(piece), zlib.crc32(piece), len(own)))
                of, *columns = map(pa.array, np.array(rows, np.int64).reshape(-1, 5).T)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(of), *columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(cut, PIECES.format(id=kind))


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``number``, counting the pieces of each ``class`` from 0 without gaps."""
    parts = total // PART_PIECES + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = F.sum("n").over(Window.partitionBy("class").orderBy("part")) - F.col("n")
    offsets = pieces.groupBy("class", "part").agg(F.count("*").alias("n")).withColumn("before", before).drop("n")
    within = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start")) - 1
    return pieces.withColumn("within", within).join(offsets, ["class", "part"]).withColumn("number", F.col("before") + F.col("within"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of ``docs`` (``doc_id``, ``text``) with its place in a sequence.

    ``start`` and ``length`` give the piece within its document's ids, ``sequence_id`` and
    ``offset`` its place. A null or empty text is a piece of one id, the end; a repeated row
    is packed again. ``packed_sequences`` gives the ids themselves.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces").withColumn("class", F.ceil(F.col("length") / STEP))
    histogram = {row["class"]: row["count"] for row in pieces.groupBy("class").count().collect()}
    runs, first = [], 0
    used = dict.fromkeys(histogram, 0)
    for pattern, times in cutting_plan(histogram, -(-capacity // STEP)):
        for size, count in pattern.items():
            runs.append((size, used[size], count, first))
            used[size] += count * times
        first += times
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    # Classes and numbers as one ascending key, to look both up together.
    span = max([0, *histogram.values()]) + 1
    keys = table[:, 0] * span + table[:, 1]

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, number: pd.Series) -> pd.Series:
        run = table[np.searchsorted(keys, size.to_numpy() * span + number.to_numpy(), "right") - 1]
        return pd.Series(run[:, 3] + (number.to_numpy() - run[:, 1]) // run[:, 2])

    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered(pieces, sum(histogram.values()))
        .withColumn("sequence_id", sequence_of("class", "number"))
        .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)).cast("long"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )


def packed_sequences(docs: DataFrame, pieces: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """The ids of every packed sequence: ``sequence_id``, ``ids``. A ``doc_id`` must name one text."""

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encode_texts(part.column("text"), tokenizer)
                own = [np.append(ids[a:b], end_id).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own, pa.list_(pa.int32()))], ["doc_id", "all_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).mapInArrow(ids_of, f"doc_id {kind}, all_ids array<int>")
    piece = F.slice("all_ids", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    placed = pieces.join(ids, "doc_id").select("sequence_id", F.struct("offset", piece.alias("ids")).alias("piece"))
    in_order = F.array_sort(F.collect_list("piece"))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies among sequences of 4096 tokens."""
    return pack_documents(read_corpus(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
