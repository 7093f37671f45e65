"""A bigram language model with Katz backoff, learned from and applied to whole corpora.

Counts of up to ``MAX_DISCOUNTED`` are discounted by Good and Turing's estimate. What a
context's followers lose goes to all other words, in proportion to their own probability,
with a backoff weight that makes each context's probabilities add up to exactly 1.

* Texts are split into words once and kept as codes, in slices of some megabytes.
* Each slice sends its distinct words and pairs of words, with their numbers, to the parts of
  the count table, which are ranges of hashes. The parts answer with the numbers in the whole
  corpus. Keys and answers travel as packed arrays, which take a third of the space of rows. A
  frequent word or pair is one entry per slice, however often it occurs.
* A pair that was learned has its probability from these counts. For all others the text backs
  off to the word alone, and the weight of the context is joined in the end. It is summed from
  all distinct pairs of a context, each told by the first slice that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import in_small_batches, read_corpus, stored
from salesmart.llm.words import words_of

MAX_DISCOUNTED = 5
#: Texts are counted together up to about so many bytes, or one by one if longer.
SLICE_BYTES = 12_000_000
#: A part of the count table answers for about so many tokens of text.
PART_TOKENS = 4_000_000
#: Stands for the end of a text, and for the place before its first word.
END = np.uint64(xxhash.xxh3_64_intdigest(b" "))


def packed(values: np.ndarray) -> bytes:
    """``values``, compressed byte by byte of their width, since high bytes are mostly alike."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def coded_texts(docs: DataFrame) -> DataFrame:
    """Slices of ``docs``: ids and ``learned`` of their texts, their distinct words, and all tokens as positions in these.

    A-Z count as lower case, words are split at ASCII white space, and every text ends with
    one end token; a null or empty text is that token alone.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= SLICE_BYTES:
                yield pa.concat_batches(held)
                held = []
        if sum(map(len, held)):
            yield pa.concat_batches(held)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches):
            words = words_of(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            hashes, places = np.unique(np.append(words.hashes(), END), return_inverse=True)
            tokens = np.insert(places[words.codes], words.bounds[1:], places[-1]).astype(np.uint32)
            whole = pa.array([0, len(batch)], pa.int32())
            ids, learned = (pa.ListArray.from_arrays(whole, batch.column(name)) for name in ("doc_id", "learned"))
            sizes = (np.diff(words.bounds) + 1).astype(np.int64)
            blobs = [pa.array([packed(values)], pa.binary()) for values in (sizes, np.diff(hashes, prepend=np.uint64(0)), tokens)]
            yield pa.RecordBatch.from_arrays([ids, learned, *blobs, pa.array([len(tokens)], pa.int64())], ["doc_ids", "learned", "sizes", "words", "tokens", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_ids array<{kind}>, learned array<boolean>, sizes binary, words binary, tokens binary, n long"
    return in_small_batches(docs).select("doc_id", "learned", "text").mapInArrow(coded, columns).withColumn("slice", F.monotonically_increasing_id())


class Slice(NamedTuple):
    """The texts of one slice: ``tokens`` and ``before`` are positions in ``words``, ``pair`` is one in ``pairs``."""

    learned: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> Slice:
        sizes, words, tokens = (unpacked(batch.column(name)[row].as_py(), kind) for name, kind in (("sizes", np.int64), ("words", np.uint64), ("tokens", np.uint32)))
        words = np.cumsum(words, dtype=np.uint64)
        end = np.searchsorted(words, END)
        before = np.concatenate([[end], tokens[:-1]]).astype(np.uint32)  # the end of one text precedes the next
        _, first, pair = np.unique(before.astype(np.uint64) << np.uint64(32) | tokens, return_index=True, return_inverse=True)
        pairs = words[before[first]]
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[tokens[first]]
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(pairs)
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        learned = batch.column("learned")[row].values.to_numpy(zero_copy_only=False).astype(bool)
        return cls(learned, sizes, words, tokens, before, pairs[order], places[pair])


def counted(texts: DataFrame, parts: int) -> DataFrame:
    """What the parts of the count table answer to each slice, for its words (``kind`` 0) and pairs (1) in order.

    An answer is four times the number of learned occurrences, plus 2 if the key is also in a
    text that isn't learned, plus 1 for the first slice that holds it. ``having`` has, once a
    part, the learned keys, their occurrences, and how many keys have 1, 2 and more of them.
    """
    starts = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = Slice.of(batch, row)
                learned = np.repeat(part.learned, part.sizes)
                for kind, keys, at in ((0, part.words, part.tokens), (1, part.pairs, part.pair)):
                    own = np.bincount(at, learned, len(keys)).astype(np.int64)
                    numbers = own * 2 + (np.bincount(at, minlength=len(keys)) > own)
                    cuts = np.append(np.searchsorted(keys, starts), len(keys))
                    asked = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(asked), pa.int32()),
                        "part": pa.array([i for i, *_ in asked], pa.int64()),
                        "slice": pa.array([batch.column("slice")[row].as_py()] * len(asked), pa.int64()),
                        "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in asked], pa.binary()),
                        "numbers": pa.array([packed(numbers[a:b]) for _, a, b in asked], pa.binary()),
                    })

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
        numbers = np.concatenate([unpacked(n.as_py(), np.int64) for n in asked["numbers"]])
        ends = np.cumsum([len(k) for k in keys])
        distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(at, numbers >> 1, len(distinct)).astype(np.int64)
        answers = (total * 4 + 2 * (np.bincount(at, numbers & 1, len(distinct)) > 0))[at]
        answers[first] += 1
        few = np.bincount(total[total <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2)[1:]
        having = [[int((total > 0).sum()), int(total.sum()), *few.tolist()]] + [None] * (len(keys) - 1)
        blobs = pa.array([packed(a) for a in np.split(answers, ends[:-1])], pa.binary())
        return pa.table([asked["kind"], asked["part"], asked["slice"], blobs, pa.array(having, pa.list_(pa.int64()))], ["kind", "part", "slice", "answers", "having"])

    asked = texts.mapInArrow(ask, "kind int, part long, slice long, keys binary, numbers binary")
    return asked.groupBy("kind", "part").applyInArrow(answer, "kind int, part long, slice long, answers binary, having array<long>")


class Counts(NamedTuple):
    """Of all learned words, or of all pairs: how many differ, how many there are, and the factor for counts 0, 1, 2 and so on."""

    distinct: int
    total: int
    factors: np.ndarray
    mass: float

    @classmethod
    def of(cls, distinct: int, total: int, having: list[int]) -> Counts:
        """``having`` tells how many keys occur once, twice and so on, up to ``MAX_DISCOUNTED + 1`` times.

        Where a small corpus gives no usable estimate, half an occurrence is taken off.
        """
        k = MAX_DISCOUNTED
        rest = (k + 1) * having[k] / max(1, having[0])
        factors = [0.0]
        for r in range(1, k + 1):
            expected = (r + 1) * having[r] / (r * having[r - 1]) if having[r - 1] else 0.0
            factor = (expected - rest) / (1 - rest) if rest < 1 else 0.0
            factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
        lost = sum(r * having[r - 1] * (1 - factors[r]) for r in range(1, k + 1))
        return cls(distinct, total, np.array([*factors, 1.0]), total - lost)

    def discounted(self, n: np.ndarray) -> np.ndarray:
        return n * self.factors[np.minimum(n, MAX_DISCOUNTED + 1)]


def scored_slices(texts: DataFrame, words: Counts, pairs: Counts) -> DataFrame:
    """One row per text of ``texts`` (slices with their ``answers``), scored but for backoff weights.

    ``waiting`` has the contexts whose weight the text still needs, and how often. ``contexts``,
    on one row of a slice, has what the slice's pairs take of each context's probability, and
    what their words have alone. Contexts that no text may ask for are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = Slice.of(batch, row)
                answers = [(a["kind"], unpacked(a["answers"], np.int64)) for a in batch.column("answers")[row].as_py()]
                of_words, of_pairs = (np.concatenate([a for k, a in answers if k == kind]) for kind in (0, 1))
                n, n_pair = of_words >> 2, of_pairs >> 2
                alone = np.where(n > 0, words.discounted(n) / (words.total + 1), 1 - words.mass / (words.total + 1))
                pair, at = np.unique(part.pair, return_index=True)
                context, word = part.before[at], part.tokens[at]
                chance = np.where(n_pair > 0, pairs.discounted(n_pair) / (n[context] + 1), alone[word])

                own = (n_pair > 0) & (of_pairs & 1 > 0) & (of_words[context] & 2 > 0)
                taken, theirs = (np.bincount(context[own], values[own], len(n)) for values in (chance, alone[word]))
                told = np.flatnonzero(taken)
                contexts = pa.StructArray.from_arrays([pa.array(part.words[told].view(np.int64)), pa.array(taken[told]), pa.array(theirs[told])], ["context", "taken", "alone"])

                ends = np.cumsum(part.sizes)
                starts, text = ends - part.sizes, np.repeat(np.arange(len(ends)), part.sizes)
                late = (n_pair[part.pair] == 0) & (n[part.before] > 0)
                needed, times = np.unique(text[late].astype(np.uint64) << np.uint64(32) | part.before[late], return_counts=True)
                waiting = pa.StructArray.from_arrays([pa.array(part.words[needed & np.uint64(0xFFFFFFFF)].view(np.int64)), pa.array(times.astype(np.int64))], ["context", "n"])
                first = np.minimum(np.arange(len(ends) + 1), 1) * len(told)
                base = np.log10((n + 1) / (words.total + words.distinct + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), batch.column("slice")[row].as_py(), np.int64)),
                    pa.array(np.arange(len(ends))),
                    batch.column("doc_ids")[row].values,
                    pa.array(part.learned),
                    pa.array(part.sizes),
                    pa.array(np.add.reduceat((n > 0)[part.tokens].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[part.tokens], starts)),
                    pa.array(np.add.reduceat(np.log10(chance)[part.pair], starts)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(needed >> np.uint64(32), np.arange(len(ends) + 1)).astype(np.int32)), waiting),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), contexts),
                ], ["slice", "place", "doc_id", "learned", "n_tokens", "n_known", "base_score", "score", "waiting", "contexts"])

    kind = texts.schema["doc_ids"].dataType.elementType.simpleString()
    return texts.mapInArrow(
        score,
        f"slice long, place long, doc_id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double, "
        "waiting array<struct<context:long,n:long>>, contexts array<struct<context:long,taken:double,alone:double>>",
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``learned``) with a model of the learned ones.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in learned
    texts), ``train_tokens``, ``base_score`` (single words with one added to each count) and
    ``score``, both as log10 probabilities of the text. Repeated rows are learned and scored as
    often as they occur. One more occurrence than counted is assumed of every context, so that
    some probability is always left for words that never followed it, and for unknown words.
    """
    texts = stored(coded_texts(docs), "coded-texts")
    tokens = texts.agg(F.sum("n")).first()[0] or 0
    answers = stored(counted(texts, -(-tokens // PART_TOKENS) or 1), "counts")
    sums = [F.sum(F.get("having", F.lit(i))) for i in range(MAX_DISCOUNTED + 3)]
    found = {kind: totals for kind, *totals in answers.where("having is not null").groupBy("kind").agg(*sums).collect()}
    words, pairs = (Counts.of(distinct, total, having) for distinct, total, *having in (found.get(kind, [0] * (MAX_DISCOUNTED + 3)) for kind in (0, 1)))

    told = answers.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("kind", "part", "answers"))).alias("answers"))
    scored = stored(scored_slices(texts.join(told, "slice"), words, pairs), "scores")
    weights = scored.select(F.inline("contexts")).groupBy("context").agg(((1 - F.sum("taken")) / (1 - F.sum("alone"))).alias("weight"))
    late = scored.select("slice", "place", F.inline("waiting")).join(weights, "context").groupBy("slice", "place").agg(F.sum(F.col("n") * F.log10("weight")).alias("late"))
    return scored.drop("waiting", "contexts").join(late, ["slice", "place"], "left").select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("late", F.lit(0.0))).alias("score")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of every document under a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", (~held_out).alias("learned"))
    scored = score_texts(docs).withColumn("held_out", ~F.col("learned"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
