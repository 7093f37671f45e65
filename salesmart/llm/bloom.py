"""Bloom filters built by all tasks together, with a bound on their size.

A filter has 8 to 16 bits a row up to ``MAX_BITS``, which bounds what the driver holds and
broadcasts (128 MiB). Beyond that more keys are taken for members that are none, so filters
only decide which rows need an exact look, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 30
SEGMENT = 1 << 16


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash; ``bits`` is a power of two."""
    low = hashes & np.uint64(bits - 1)
    high = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - bits.bit_length())
    return np.stack([low, high]).astype(np.int64)


def filter_bits(hashes: DataFrame, bits: int, least: int) -> np.ndarray:
    """The packed filter of bits set at least ``least`` times (1 or 2) by one column of 64-bit hashes."""

    def by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        distinct, times = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        once = np.sort(_positions(distinct, bits).ravel())
        shared = once[1:][once[1:] == once[:-1]]
        twice = np.unique(np.concatenate([_positions(distinct[times > 1], bits).ravel(), shared]))
        once = np.unique(once)
        segments = np.unique(once // SEGMENT)
        parts = {
            name: [
                (values[a:b] % SEGMENT).astype(np.uint16).tobytes()
                for a, b in zip(np.searchsorted(values, segments * SEGMENT), np.searchsorted(values, (segments + 1) * SEGMENT), strict=True)
            ]
            for name, values in (("once", once), ("twice", twice))
        }
        yield pa.RecordBatch.from_pydict({"segment": pa.array(segments, pa.int64()), **{k: pa.array(v, pa.binary()) for k, v in parts.items()}})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                bitmap = seen.setdefault(row["segment"], np.zeros((2, SEGMENT), bool))
                at = np.frombuffer(row["once"], np.uint16)
                bitmap[1, at[bitmap[0, at]]] = True
                bitmap[0, at] = True
                bitmap[1, np.frombuffer(row["twice"], np.uint16)] = True
        for segment, bitmap in seen.items():
            packed = np.packbits(bitmap[least - 1], bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int64()), "bits": pa.array([packed], pa.binary())})

    parts = hashes.mapInArrow(by_segment, "segment long, once binary, twice binary").repartition("segment")
    table = np.zeros(bits // 8, np.uint8)
    for row in parts.mapInArrow(merged, "segment long, bits binary").toLocalIterator():
        start = row["segment"] * SEGMENT // 8
        table[start : start + SEGMENT // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


class BloomFilter(NamedTuple):
    bits: int
    table: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the unsigned 64-bit hashes may be members."""
        at = _positions(hashes, self.bits)
        return ((self.table.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def bloom_filter(hashes: DataFrame, rows: int, least: int = 1) -> BloomFilter:
    """A filter of the values that at least ``least`` (1 or 2) of about ``rows`` rows hold.

    ``hashes`` has one column of evenly spread 64-bit numbers.
    """
    bits = min(MAX_BITS, max(SEGMENT, 1 << (8 * rows).bit_length()))
    return BloomFilter(bits, hashes.sparkSession.sparkContext.broadcast(filter_bits(hashes, bits, least)))


def found_in(keys: DataFrame, rows: int, least: int = 1) -> Callable[[Column], Column]:
    """A test that is true for every key that at least ``least`` (1 or 2) rows of ``keys`` hold.

    ``keys`` has one column of any type. The test is false for almost all other keys.
    """
    members = bloom_filter(keys.select(F.xxhash64(keys.columns[0])), rows, least)

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(members.holds(hashes.to_numpy().view(np.uint64)))

    return lambda key: found(F.xxhash64(key))
