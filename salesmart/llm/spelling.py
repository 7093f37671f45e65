"""Group spelling variants: words one typing error apart, led by the most frequent spelling.

Candidates come from an index of grams of variable length (Li, Wang and Yang, "VGRAM", 2007).
Every position of a word begins a gram, which grows while it is frequent among all words, so
common syllables don't fill long lists. What a gram is depends on its own characters alone:
an error elsewhere in the word leaves it as it is, moved by one place at most.

Two grams that don't overlap can't both be affected by one error. So any word near to another
one holds one of the two at a known place, and only the lists of the two rarest have to be
merged. The edit distance then decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import in_small_batches, read_corpus, stored
from salesmart.llm.words import gathered, slices, words_of

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_CHARS = 6
MIN_TIMES = 5
#: A spelling leads another one if it occurs so many times as often.
LEAD = 5
#: Of all runs in all documents, one in so many is read as if one of its characters were missing.
NOISE = 199
#: Characters of a gram, the marks at both ends of a word included. The longest leaves room for
#: another one beside it in the shortest word.
SHORTEST, LONGEST = 2, 5
#: A gram grows while so many words hold it, or more if over ``MAX_GRAMS`` of them are that frequent.
FREQUENT = 1000
MAX_GRAMS = 200_000


def letter_runs(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of letters in each of ``words``, one word after the other, and how many each word has.

    Runs shorter than ``MIN_CHARS`` are left out.
    """
    mixed = np.flatnonzero(pc.match_substring_regex(words, "[^A-Za-zÀ-ÿ]").to_numpy(zero_copy_only=False))
    found = [RUN.findall(word) for word in words.take(pa.array(mixed)).to_pylist()]
    flat = pa.concat_arrays([words, pa.array([run for own in found for run in own], pa.string())])
    starts, sizes = np.arange(len(words)), np.ones(len(words), np.int64)
    sizes[mixed] = list(map(len, found))
    starts[mixed] = len(words) + np.cumsum(sizes[mixed]) - sizes[mixed]
    runs = flat.take(pa.array(gathered(starts, sizes)))
    long = pc.greater_equal(pc.utf8_length(runs), MIN_CHARS).to_numpy(zero_copy_only=False)
    sizes = np.bincount(np.repeat(np.arange(len(words)), sizes)[long], minlength=len(words))
    return runs.filter(pa.array(long)).dictionary_encode(), sizes


def crc32_of(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, values), np.uint32)


@lru_cache(maxsize=1000)
def shifts(length: int) -> np.ndarray:
    """For each byte of a CRC-32 and each of its values: what it becomes ``length`` zero bytes later."""
    zeros = bytes(length)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)]
    table = np.zeros((4, 1), np.uint32)
    for bit in range(8):
        table = np.concatenate([table, table ^ np.array(bits[bit::8], np.uint32)[:, None]], axis=1)
    return table


def joined_crc32(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings joined, from that of each and the second one's length in bytes."""
    distinct, of = np.unique(lengths, return_inverse=True)
    tables = np.stack([shifts(int(n)) for n in distinct])
    found = second.copy()
    for byte in range(4):
        found ^= tables[of, byte, (first >> np.uint32(8 * byte)) & np.uint32(255)]
    return found.astype(np.int64)


def run_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for the runs of letters in ``docs``, A-Z in lower case; words repeat.

    Words shorter than ``MIN_CHARS`` are left out. A run counts without one of its characters if
    the CRC-32 of its document's id and itself is a multiple of ``NOISE``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(pc.ascii_lower(part.column("text")))
                runs, sizes = letter_runs(words.distinct.cast(pa.string()))
                if not len(runs):
                    continue
                own = sizes[words.codes]
                codes = runs.indices.to_numpy()[gathered((np.cumsum(sizes) - sizes)[words.codes], own)]
                of = np.repeat(np.repeat(np.arange(len(part)), np.diff(words.bounds)), own)
                pairs, times = np.unique(of * len(runs.dictionary) + codes, return_counts=True)
                of, codes = np.divmod(pairs, len(runs.dictionary))
                lengths = pc.binary_length(runs.dictionary).to_numpy()
                ids = ["" if i is None else i for i in part.column("doc_id").to_pylist()]
                checks = joined_crc32(crc32_of(f"{i}:".encode() for i in ids)[of], crc32_of(runs.dictionary.cast(pa.binary()).to_pylist())[codes], lengths[codes])
                odd = np.flatnonzero(checks % NOISE == 0)
                short = []
                for check, run in zip(checks[odd].tolist(), runs.dictionary.take(pa.array(codes[odd])).to_pylist(), strict=True):
                    at = check % len(run)
                    short.append(run[:at] + run[at + 1 :])
                once = times[odd]
                times[odd] = 0
                n = pa.array(np.concatenate([np.bincount(codes, times, len(lengths)).astype(np.int64), once]))
                word = pa.concat_arrays([runs.dictionary, pa.array(short, pa.string())])
                counted = pa.RecordBatch.from_arrays([word, n], ["word", "n"])
                yield counted.filter(pc.and_(pc.greater(n, 0), pc.greater_equal(pc.utf8_length(word), MIN_CHARS)))

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(count, "word string, n long")


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that at least ``FREQUENT`` of ``words`` begin at some place, with their number.

    Longer grams are counted as well as shorter ones. At most ``MAX_GRAMS`` are returned: there
    are so many positions in all words that more of them can't be as frequent as is asked for.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    size = F.length("word") + 2
    starts = words.select(marked.alias("word"), F.explode(F.sequence(F.lit(1), size - SHORTEST + 1)).alias("at"), size.alias("size"))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.col("size") - F.col("at") + 1))
    grams = starts.select("word", "at", F.explode(lengths).alias("length")).select(F.substring("word", F.col("at"), F.col("length")).alias("gram"))
    positions = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    least = max(FREQUENT, positions * (LONGEST - SHORTEST + 1) // MAX_GRAMS + 1)
    return dict(grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect())


def grams_of(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The gram that begins at each place of a word between its marks, and how many words hold it at most."""
    marked = f"^{word}$"
    found = []
    for at in range(len(marked) - SHORTEST + 1):
        for end in range(at + SHORTEST, min(at + LONGEST, len(marked)) + 1):
            times = frequent.get(marked[at:end], 0)
            if not times:
                break
        found.append((marked[at:end], times))
    return found


def apart(grams: list[tuple[str, int]]) -> tuple[int, int]:
    """The places of the two rarest grams that don't overlap."""
    best, least = None, None
    rarest = [(times, at) for at, (_, times) in enumerate(grams)]
    for i in range(len(rarest) - 2, -1, -1):  # the rarest of all that begin here or later
        rarest[i] = min(rarest[i], rarest[i + 1])
    for at, (gram, times) in enumerate(grams):
        if at + len(gram) < len(grams):
            other, place = rarest[at + len(gram)]
            if least is None or times + other < least:
                best, least = (at, place), times + other
    return best


def letter_bits(word: str) -> int:
    """The letters of a word, and those it has twice, as bits of a number. One error changes two bits at most."""
    found = twice = 0
    for letter in word:
        bit = 1 << ord(letter) % 31
        twice |= found & bit
        found |= bit
    return found | twice << 31


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (distinct ``word``, and ``n``) one character apart, in both directions.

    ``word``, ``other`` and the other's ``other_n``. A word is looked up among those of its own
    length and those one character longer.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    texts = pa.list_(pa.string())

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [grams_of(word, shared.value) for word in batch.column("word").to_pylist()]
            places = [apart(own) for own in grams]
            chosen = [[own[at][0] for at in two] for own, two in zip(grams, places, strict=True)]
            letters = pa.array(map(letter_bits, batch.column("word").to_pylist()), pa.int64())
            columns = [letters, pa.array([[g for g, _ in own] for own in grams], texts), pa.array(chosen, texts), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "letters", "grams", "chosen", "places"])

    schema = "word string, n long, letters long, grams array<string>, chosen array<string>, places array<int>"
    parts = stored(words.select("word", "n").mapInArrow(decompose, schema), "grams")
    size = F.length("word")
    index = parts.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("others"), size.alias("size"), F.posexplode("grams").alias("at", "gram"))
    looked_up = F.arrays_zip(F.col("chosen").alias("gram"), F.col("places").alias("at"))
    probes = parts.select("word", "n", "letters", size.alias("own"), F.explode(looked_up).alias("l")).select("word", "n", "letters", "own", "l.gram", "l.at")
    # The error may lie in the gram's own word (same length), or add a character after or before the gram.
    shifts = F.array(*(F.struct(F.lit(more).alias("more"), F.lit(moved).alias("moved")) for more, moved in ((0, 0), (1, 0), (1, 1))))
    probes = probes.select("*", F.explode(shifts).alias("s")).select(
        "word", "n", "letters", "gram", (F.col("at") + F.col("s.moved")).alias("at"), (F.col("own") + F.col("s.more")).alias("size"), (F.col("s.more") > 0).alias("longer")
    )
    found = probes.join(index, ["gram", "at", "size"]).where(
        (F.bit_count(F.col("letters").bitwiseXOR(F.col("others"))) <= 2)
        & (F.col("longer") | (F.col("word") < F.col("other")))
        & (F.levenshtein("word", "other", 1) == 1)
    )
    pairs = found.select("word", "n", "other", "other_n").distinct()
    return pairs.select("word", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms (``word``, ``form``) ends.

    Each step is to a word ``LEAD`` times as frequent, so chains are short; steps double each round.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs`` (``doc_id``, ``text``) with the spelling that each is a variant of.

    One row per word of at least ``MIN_CHARS`` characters and ``MIN_TIMES`` occurrences (``n``).
    ``form`` is its most frequent near word, the first in code-point order of several, if that
    is ``LEAD`` times as frequent, with its ``form_n``. ``root`` is the last form of the chain,
    ``n_near`` the number of near words. Null and empty texts hold no words; repeated rows count
    each time; no documents give no rows.
    """
    words = stored(run_counts(docs).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TIMES), "spellings")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= LEAD * F.col("n")
    described = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    last = roots(described.where("form is not null"))
    return described.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among all documents' words."""
    return spelling_variants(read_corpus(spark, tables_dir))
