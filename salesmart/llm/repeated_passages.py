"""Remove passages of 20 words or more that occur earlier in the corpus.

All documents are the reference that each is parsed against, as in relative Lempel-Ziv
coding: a factor is a stretch of a document whose windows of 20 words each begin earlier in
the reference, at places that follow one another. Looking every window up also finds the
matches that lie across the boundary of two factors.

Most windows are unique, and are never shuffled. Equal windows have the same smallest
8-word hash inside. These anchors, one in seven positions, go into a Bloom filter that keeps
what occurs twice; only windows around such anchors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bloom import BloomFilter, bloom_filter, found_in
from salesmart.llm.common import in_small_batches, read_corpus, stored
from salesmart.llm.words import Words, slices, words_of

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: Bytes of text for each anchor, to choose the filter's size.
BYTES_PER_ANCHOR = 40
NO_ID = 2**63 - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` values in a row, built from hashes of runs of powers of two."""
    found, covered, power = None, 0, values
    size = 1
    while size <= width:
        if width & size:
            if found is None:
                found = power
            else:
                n = len(values) - covered - size + 1
                found = _mixed(found[:n] * np.uint64(0x9E3779B97F4A7C15) + power[covered : covered + n])
            covered += size
        power = _mixed(power[: max(0, len(power) - size)] * np.uint64(0xC2B2AE3D27D4EB4F) + power[size:])
        size *= 2
    return found


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def window_anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the anchor of each window within a text, and which positions begin one.

    The windows of texts taken together that lie across two of them are left out.
    """
    n = len(words.codes) - width + 1
    if n < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
    of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(of[:n] == of[width - 1 :])
    values = words.hashes()[words.codes]
    anchors = sliding(run_hashes(values, ANCHOR_WORDS), width - ANCHOR_WORDS + 1, np.minimum)
    return run_hashes(values, width)[starts], anchors[starts], starts


def anchor_hashes(docs: DataFrame, width: int) -> DataFrame:
    """One row for each place that is the anchor of a window."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                _, anchors, starts = window_anchors(words, width)
                if not len(starts):
                    continue
                span = width - ANCHOR_WORDS + 1
                highest = np.zeros(len(words.codes) + span, np.uint64)
                highest[starts + span - 1] = anchors
                places = run_hashes(words.hashes()[words.codes], ANCHOR_WORDS)
                # A place is an anchor if it is the smallest of any window that covers it.
                chosen = places[places == sliding(highest, span, np.maximum)[: len(places)]]
                yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(found, "anchor long")


def seen_before(windows: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of these places come after another one of the same window among them."""
    order = np.lexsort((starts, docs, windows))
    windows, docs, starts = windows[order], docs[order], starts[order]
    begins = np.ones(len(order), bool)
    begins[1:] = windows[1:] != windows[:-1]
    first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    found = np.empty(len(order), bool)
    found[order] = (docs != docs[first]) | (starts != starts[first])
    return found


def suspect_windows(docs: DataFrame, repeated: BloomFilter, width: int) -> DataFrame:
    """``window`` (a hash), ``doc`` and ``start`` of all windows whose anchor may occur twice.

    ``spread`` is 0, or a number above it that differs between places if the window is known to
    begin earlier too. Such places needn't meet the others of a common window in one task.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                windows, anchors, starts = window_anchors(words, width)
                again = repeated.holds(anchors)
                windows, starts = windows[again], starts[again]
                of = np.searchsorted(words.bounds, starts, "right") - 1
                docs_of = part.column("doc").to_numpy(zero_copy_only=False)[of]
                starts = starts - words.bounds[of]
                spread = np.where(seen_before(windows, docs_of, starts), (docs_of + starts) % (2**31 - 2) + 1, 0)
                columns = [windows.view(np.int64), docs_of, starts.astype(np.int32), spread.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "doc", "start", "spread"])

    return docs.select("doc", "text").mapInArrow(found, "window long, doc long, start int, spread int")


def all_suspects(docs: DataFrame, width: int) -> DataFrame:
    """The suspect windows of ``docs``, where null is the largest id."""
    docs = in_small_batches(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return suspect_windows(docs, bloom_filter(anchor_hashes(docs, width), size // BYTES_PER_ANCHOR, least=2), width)


def repeated_starts(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc`` and ``start`` as in ``repeated_windows``, with common windows spread over tasks."""
    place = F.struct("doc", "start")
    found = all_suspects(docs, width).withColumn("first", F.min(place).over(Window.partitionBy("window", "spread")))
    return found.where((F.col("spread") > 0) | (place > F.col("first"))).select("doc", "start")


def repeated_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Windows of ``docs`` (``doc_id`` long, ``text``) that begin earlier too.

    ``doc``, ``start`` (in words), and the first place of the same words: ``first_doc``,
    ``first_start``. Earlier is a smaller id, null being the largest, or the same document
    and a smaller start. Rows that share an id count as one document.
    """
    place = F.struct("doc", "start")
    found = all_suspects(docs, width).withColumn("first", F.min(place).over(Window.partitionBy("window")))
    return found.where(place > F.col("first")).select("doc", "start", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"))


def without_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for each row of ``docs``.

    ``kept`` is the text without all words that lie in a repeated window, words joined by one
    space. Null and blank texts give an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                removed = np.zeros(len(words.codes) + 1, np.int64)
                starts = part.column("starts")
                sizes = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                begin = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], sizes)
                np.add.at(removed, begin, 1)
                np.add.at(removed, begin + width, -1)
                gone = np.cumsum(removed)[:-1] > 0
                distinct = words.distinct.to_numpy(zero_copy_only=False)
                kept = [b" ".join(distinct[words.codes[a:b][~gone[a:b]]]).decode() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(lost), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    spans = stored(repeated_starts(docs, width).groupBy("doc").agg(F.collect_list("start").alias("starts")), "repeats")
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"))
    docs = docs.withColumn("cut", found_in(spans.select("doc"), spans.count())(F.col("doc")))
    whole = docs.where("not cut").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    parts = docs.where("cut").join(spans, "doc", "left").select("doc_id", "text", "starts")
    return whole.unionByName(parts).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def distinct_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages seen earlier, and its digest."""
    kept = without_repeated_passages(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
