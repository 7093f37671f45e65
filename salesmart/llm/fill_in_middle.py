"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut into prefix, middle and suffix at two places drawn from its id, and written
either as prefix, suffix, middle (``psm``) or as suffix, prefix, middle (``spm``), each part
after its marker. Some texts stay ``plain``: empty ones, those that hold a marker themselves,
and a fixed share of all others.

Cuts are counted in characters, while texts are stored as UTF-8 bytes. Only characters of
several bytes are indexed, with the bytes they have beyond one; a binary search among them
turns a character's number into its byte, and between them both run alike.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import in_small_batches, read_corpus, text_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ANY_MARKER = "|".join(re.escape(m.decode()) for m in (PREFIX, SUFFIX, MIDDLE))
#: Of all texts, so many percent stay as they are; of the others, so many begin with the suffix.
PLAIN_PERCENT = 10
SPM_PERCENT = 20

FORMS = pa.array(["plain", "psm", "spm"])
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex(NamedTuple):
    """The characters of several bytes in some texts stored one after the other."""

    #: Number, among all characters, of each one that has several bytes.
    places: np.ndarray
    #: Bytes beyond one in all of them before each, and at the end in all together.
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> CharacterIndex:
        first = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[first] >= 0xE0) + (data[first] >= 0xF0).astype(np.int64)
        excess = np.concatenate([[0], np.cumsum(extra)])
        return cls(first - excess[:-1], excess)

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """The byte at which each of these characters begins."""
        return characters + self.excess[np.searchsorted(self.places, characters)]

    def to_characters(self, starts: np.ndarray) -> np.ndarray:
        """The characters before each of these bytes, which begin a character."""
        return starts - self.excess[np.searchsorted(self.places + self.excess[:-1], starts)]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, and where each text begins and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def rearranged(texts: pa.Array, draws: pa.Array) -> pa.Array:
    """Each text in its form; ``draws`` holds four random numbers for each."""
    data, bounds = utf8_bytes(texts)
    index = CharacterIndex.of(data)
    begins = index.to_characters(bounds)
    n = np.diff(begins)
    draws = draws.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    marked = pc.match_substring_regex(texts, ANY_MARKER).to_numpy(zero_copy_only=False).astype(bool)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < SPM_PERCENT, 2, 1))
    low, high = index.to_bytes(begins[:-1, None] + cuts).T
    outputs, raw = [], memoryview(data)
    for kind, a, b, c, d in zip(form, bounds[:-1], low, high, bounds[1:], strict=True):
        if kind == 0:
            outputs.append(bytes(raw[a:d]))
        elif kind == 1:
            outputs.append(b"".join((PREFIX, raw[a:b], SUFFIX, raw[c:d], MIDDLE, raw[b:c])))
        else:
            outputs.append(b"".join((SUFFIX, raw[c:d], PREFIX, raw[a:b], MIDDLE, raw[b:c])))
    columns = {
        "n": pa.array(n),
        "form": FORMS.take(pa.array(form)),
        "prefix_chars": pa.array(cuts[:, 0], mask=plain),
        "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
        "output": pa.array(outputs, pa.binary()).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(columns.values(), names=list(columns))


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that an output was made from. No part holds a marker, so each is found where it was put."""

    def restored(output: bytes, form: str) -> bytes:
        if form == "plain":
            return output
        one, _, middle = output[len(PREFIX) :].partition(MIDDLE)
        one, _, other = one.partition(SUFFIX if form == "psm" else PREFIX)
        prefix, suffix = (one, other) if form == "psm" else (other, one)
        return prefix + middle + suffix

    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        found = map(restored, outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())
        return pa.array(found, pa.binary()).cast(pa.string())

    return F.arrow_udf(texts, "string")(output, form)


def draws_of(doc_id: str | Column, seed: int = 1) -> Column:
    """Four numbers below 2^32 that depend on the id and the seed alone; a null id draws as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    return F.array(*(F.conv(F.substring(F.sha2(key, 256), 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), rearranged.

    Returns ``doc_id``, ``n`` (characters of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. A null text counts as empty. Rows of one
    id are cut by the same numbers; each is a row of the result.
    """
    made = F.arrow_udf(rearranged, RESULT)(text_of(), draws_of("doc_id", seed))
    rows = in_small_batches(docs).select("doc_id", made.alias("made"))
    return rows.select("doc_id", "made.*")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_corpus(spark, tables_dir))
    rebuilt = F.sha2(original_text("output", "form"), 256)
    digests = F.sha2("output", 256).alias("output_sha256"), rebuilt.alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
