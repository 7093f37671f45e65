"""Quality rules on word repetition and on how well a public vocabulary fits the text.

A tokenizer trained on clean text cuts such text into few, varied tokens. Symbol noise,
upper-case spam, broken encodings and repeated boilerplate need more tokens a character, fall
back to single bytes or use few different tokens. Each script has a band of accepted values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import in_small_batches, read_corpus
from salesmart.llm.tokens import Known, loaded, tokenizer_path
from salesmart.llm.words import Words, gathered, slices, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Band(NamedTuple):
    """What a text of one script may measure; ``min_entropy`` holds for a text of 1024 tokens."""

    first: int
    last: int
    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: By the script's range of code points; the vocabulary spells most scripts but Latin in bytes or single letters.
BANDS = {
    "latin": Band(0x41, 0x24F, 1.5, 8.0, 0.05, 6.1),
    "greek": Band(0x370, 0x3FF, 0.8, 4.0, 0.3, 4.0),
    "cyrillic": Band(0x400, 0x52F, 1.2, 6.0, 0.2, 5.0),
    "hebrew_arabic": Band(0x590, 0x6FF, 0.5, 3.0, 0.7, 4.0),
    "east_asian": Band(0x3040, 0xD7AF, 0.25, 2.0, 0.95, 4.5),
    "other": Band(0, 0x10FFFF, 0.2, 8.0, 0.98, 3.0),
}
#: Longer texts use more different tokens: so many bits for each doubling, up to 2048 tokens.
ENTROPY_PER_DOUBLING = 0.25

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "script": "string", "n_tokens": "long", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double",
}


def word_pieces(path: str) -> tuple[Known, np.ndarray]:
    """Words to their ids in a sentencepiece vocabulary, and which ids are single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return Known(lambda word: np.array(model.encode(word.decode()), np.uint16).tobytes()), is_byte


def script_of(distinct: pa.Array) -> np.ndarray:
    """The index in ``BANDS`` of each word's first letter; -1 for words without letters."""
    first = pc.utf8_slice_codeunits(pc.utf8_ltrim(distinct.cast(pa.string()), "\"'([{<#*$%&|>-_.,;:!?0123456789"), 0, 1)
    points = np.fromiter((ord(c) if c else 0 for c in first.to_pylist()), np.int64, len(distinct))
    found = np.full(len(points), len(BANDS) - 1)
    for i, band in enumerate(list(BANDS.values())[:-1]):
        found[(points >= band.first) & (points <= band.last)] = i
    found[points < 0x41] = -1
    return found


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """Marks each word that lies in a window of ``width`` words found twice or more in its text."""
    n, texts = len(words.codes), len(words.bounds) - 1
    covered = np.zeros(n, bool)
    if n < width:
        return covered
    rng = np.random.default_rng(7)
    of = np.repeat(rng.integers(0, 2**64, texts, np.uint64), np.diff(words.bounds))
    value = rng.integers(0, 2**64, len(words.distinct), np.uint64)[words.codes]
    keys = of[: n - width + 1].copy()
    for i in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + value[i : n - width + 1 + i]
    inside = of[: n - width + 1] == of[width - 1 :]
    starts = np.flatnonzero(inside)
    order = np.argsort(keys[starts], kind="stable")
    ranked = keys[starts][order]
    same = ranked[1:] == ranked[:-1]
    again = starts[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]] if len(order) else starts
    for i in range(width):
        covered[again + i] = True
    return covered


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def measured(texts: pa.Array, vocabulary: str) -> list[np.ndarray]:
    """The values of ``MEASURES`` for each text."""
    words = words_of(texts)
    strings, codes, bounds = words.distinct.cast(pa.string()), words.codes, words.bounds
    chars = per_text(pc.utf8_length(strings).to_numpy(zero_copy_only=False)[codes], bounds)
    symbols = per_text(pc.count_substring_regex(strings, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)[codes], bounds)
    dup_lines = []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))

    known, is_byte = loaded(word_pieces, vocabulary)
    pieces = list(map(known.__getitem__, words.distinct.to_pylist()))
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 2
    lengths = sizes[codes]
    ids = np.frombuffer(b"".join(pieces), np.uint16)[gathered((np.cumsum(sizes) - sizes)[codes], lengths)]
    token_bounds = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    tokens = np.diff(token_bounds)
    some = np.maximum(tokens, 1)
    kinds, times = np.unique(np.repeat(np.arange(len(texts)) << 16, tokens) | ids, return_counts=True)
    log_times = np.bincount(kinds >> 16, times * np.log2(times), len(texts))

    script = script_of(words.distinct)[codes]
    shares = np.stack([per_text((script == i) * pc.utf8_length(strings).to_numpy(zero_copy_only=False)[codes], bounds) for i in range(len(BANDS))])
    names = np.array(list(BANDS))[shares.argmax(axis=0)]
    names[shares.sum(axis=0) == 0] = "other"
    return [
        np.diff(bounds), chars, symbols, np.array(dup_lines, np.int64), per_text(repeated_words(words), bounds),
        names, tokens, chars / some, per_text(is_byte[ids], token_bounds) / some, np.log2(some) - log_times / some,
    ]


def text_measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the struct column ``measures``; ``text`` may be null, other columns pass through."""
    kinds = ", ".join(f"{name}: {kind}" for name, kind in MEASURES.items())

    @F.pandas_udf(f"struct<{kinds}>")
    def measure(texts):
        import pandas as pd

        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        parts = [pd.DataFrame(dict(zip(MEASURES, measured(part.column(0), vocabulary), strict=True))) for part in slices(batch)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({name: [] for name in MEASURES})

    return in_small_batches(docs).withColumn("measures", measure("text"))


def verdict(docs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``docs`` with ``measures``."""
    m = F.col("measures")
    base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    growth = ENTROPY_PER_DOUBLING * (F.least(F.log2(F.greatest(m["n_tokens"], F.lit(1))), F.lit(11.0)) - 10)
    fits = F.lit(False)
    for script, band in BANDS.items():
        fits = fits | (
            (m["script"] == script)
            & m["chars_per_token"].between(band.min_chars_per_token, band.max_chars_per_token)
            & (m["byte_share"] <= band.max_byte_share)
            & (m["token_entropy"] >= band.min_entropy + growth)
        )
    return docs.withColumns({"base_failed": base_failed, "kept": ~base_failed & fits})


def accepted_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with the columns of ``docs``."""
    whole = docs.select(F.struct("*").alias("row"), "text")
    return verdict(text_measures(whole, vocabulary)).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    judged = verdict(text_measures(docs, tokenizer_path("piece_bpe_32k.model")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [name for name in MEASURES if name not in base]
    return judged.select("doc_id", *(f"measures.{c}" for c in base), "base_failed", "kept", *(f"measures.{c}" for c in rest))
