"""Whole texts as numpy arrays of word codes, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are taken together up to so many bytes, or one by one if longer; this bounds memory.
SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """The words of some texts: ``distinct[codes[bounds[i]:bounds[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every process."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of at most about ``SLICE_BYTES`` of text, nulls filled with the empty text."""
    at = batch.schema.get_field_index(column)
    batch = batch.set_column(at, column, pc.fill_null(batch.column(at).cast(pa.string()), ""))
    upto = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        start = end


def words_of(texts: pa.Array) -> Words:
    """Split texts at ASCII white space, and at nothing else."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0:  # white space at either end of a text gives an empty word
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(codes, bounds, coded.dictionary.cast(pa.binary()))


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of several runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
