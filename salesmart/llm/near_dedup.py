"""Join documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

The join follows the token-group matrix: similar documents are partitioned into groups, each
group has the union of its members' tokens, and a document is compared within a group only
if enough of its tokens are in the union of the others.

* Documents with equal sets are one class, compared once.
* A document's sketch is its ``SKETCH`` smallest shingle hashes. At a similarity of 0.8 four
  of five of them are expected in the other's sketch; fewer than ``SHARED`` of all have a
  chance below 1e-7, and none at all for short texts. So two similar documents share one of
  the rarest hashes of their sketches, and texts that only share a common passage don't meet.
* Documents connected by such hashes are a group. Only their texts are shuffled. One
  member after the other is compared with those it isn't connected with yet. Large groups
  are compared in parts, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.bloom import found_in
from salesmart.llm.common import in_small_batches, read_corpus, stored
from salesmart.llm.components import components
from salesmart.llm.words import slices, words_of

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH = 32
SHARED = 0.375
#: Large groups are compared in parts of about so many shingles (8 bytes each).
PART_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text, with A-Z in lower case."""
    words = words_of(pc.ascii_lower(texts))
    values = words.hashes()[words.codes]
    shingles = np.zeros(max(0, len(values) - width + 1), np.uint64)
    for i in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + values[i : len(values) - width + 1 + i]
    shingles ^= shingles >> np.uint64(32)
    shingles *= np.uint64(0xD6E8FEB86659FD93)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(shingles[a : b - width + 1])
        elif b > a:  # a short text is one shingle
            yield np.array([xxhash.xxh3_64_intdigest(values[a:b].tobytes())], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, the set's size and hash, and its smallest shingle hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """Groups (``node``, ``component``) of classes (``rep``, ``sketch``) that may be similar."""
    needed = F.ceil(F.size("sketch") * F.lit(SHARED))
    tokens = classes.select("rep", needed.alias("needed"), F.explode("sketch").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("rep")
    rarest = (
        tokens.join(shared, "token")
        .withColumn("rank", F.row_number().over(own.orderBy("n", "token")))
        .withColumn("found", F.count("*").over(own))
        .where("rank <= found - needed + 1")
    )
    rarest = stored(rarest.select("token", "rep"), "rare-tokens")
    first = rarest.groupBy("token").agg(F.min("rep").alias("a"))
    return components(rarest.join(first, "token").select("a", F.col("rep").alias("b")))


def similar_members(ids: list[int], sets: list[np.ndarray], percent: int = MIN_PERCENT) -> dict[int, int]:
    """The smallest id that each member of a group is connected with by similar pairs."""
    found = dict(zip(ids, ids, strict=True))
    order = np.argsort(ids)
    ids, sets = np.array(ids)[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    union, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    # Bound: so many of a member's tokens are in the union of the others.
    possible = np.add.reduceat(times[codes] > 1, ends - sizes) * 100 >= percent * sizes
    codes = [codes[e - n : e] for e, n in zip(ends, sizes, strict=True)]
    outside = np.flatnonzero(possible)
    has = np.zeros(len(union), bool)
    while len(outside):
        waiting, outside, root = [outside[0]], outside[1:], ids[outside[0]]
        while waiting and len(outside):
            member = waiting.pop()
            near = outside[(sizes[outside] * 100 >= percent * sizes[member]) & (sizes[member] * 100 >= percent * sizes[outside])]
            if not len(near):
                continue
            has[codes[member]] = True
            starts = np.cumsum(sizes[near]) - sizes[near]
            common = np.add.reduceat(has[np.concatenate([codes[i] for i in near])].astype(np.int64), starts)
            has[codes[member]] = False
            linked = near[common * 100 >= percent * (sizes[near] + sizes[member] - common)]
            found.update((int(ids[i]), int(root)) for i in linked)
            waiting.extend(linked)
            outside = np.setdiff1d(outside, linked, assume_unique=True)
    return found


def rooms(members: DataFrame) -> DataFrame:
    """``node`` and ``rooms``, such that each guest shares one with every member of its group.

    ``members`` has ``node``, ``group``, ``size`` and ``guest``. A room holds about twice
    ``PART_SHINGLES`` at most, however large the group is. Groups without guests get none.
    """
    size, guest = F.col("size"), F.col("guest")
    totals = members.groupBy("group").agg(
        F.ceil(F.sum(size) / PART_SHINGLES).alias("parts"),
        F.ceil(F.sum(F.when(guest, size)) / PART_SHINGLES).alias("guest_parts"),
    )
    parts, guest_parts, place = F.col("parts"), F.col("guest_parts"), F.xxhash64("node")
    zero = F.lit(0).cast("long")
    own = F.transform(F.sequence(zero, guest_parts - 1), lambda other: F.pmod(place, parts) * guest_parts + other)
    visited = F.transform(F.sequence(zero, parts - 1), lambda part: part * guest_parts + F.pmod(place, guest_parts))
    numbers = F.when(guest, F.array_union(own, visited)).otherwise(own)
    placed = members.join(totals.where("guest_parts > 0"), "group")
    return placed.select("node", F.transform(numbers, lambda n: F.xxhash64("group", n)).alias("rooms"))


def similar_pairs(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Compare whole sets within each room: ``a`` and the smallest ``b`` that it is connected with there."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("rooms"), part.column("node"), sets], ["rooms", "node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            found = {k: v for k, v in similar_members(ids, sets).items() if k != v} if len(ids) > 1 else {}
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["a", "b"])

        room, ids, sets = None, [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != room:
                    if ids:
                        yield results(ids, sets)
                    room, ids, sets = row[0], [], []
                ids.append(row[1])
                sets.append(np.frombuffer(row[2], np.uint64))
        if ids:
            yield results(ids, sets)

    placed = stored(placed, "rooms")
    has_room = found_in(placed.select("node"), placed.count())
    texts = docs.where(has_room(F.col("doc_id"))).select(F.col("doc_id").alias("node"), "text").join(placed, "node")
    sets = texts.select("rooms", "node", "text").mapInArrow(whole_sets, "rooms array<long>, node long, shingles binary")
    sets = sets.select(F.explode("rooms").alias("room"), "node", "shingles")
    return stored(sets.repartition("room").sortWithinPartitions("room", "node").mapInArrow(compare, "a long, b long"), "similar")


def opened_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all ``members`` (``node``, ``group``, ``size``) that are similar to another.

    A group is named after its first member. It is compared in parts, each together with that
    first member, which connects most copies of one text. In groups of several parts, those
    not connected with the first member then meet all others.
    """
    links = similar_pairs(docs, rooms(members.withColumn("guest", F.col("node") == F.col("group"))))
    found = components(links)
    large = members.groupBy("group").agg(F.sum("size").alias("total")).where(F.col("total") > PART_SHINGLES)
    apart = members.join(large, "group", "left_semi").join(found, "node", "left")
    apart = stored(apart.select("node", "group", "size", (F.coalesce("component", "node") != F.col("group")).alias("guest")), "apart")
    if apart.where("guest").isEmpty():
        return found
    return components(links.unionByName(similar_pairs(docs, rooms(apart))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over pairs of similar documents,
    itself included. Null texts and texts without words are linked with nothing.
    """
    slim = stored(sketches(in_small_batches(docs)), "sketches")
    classes = slim.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )
    classes = stored(classes.where("rep is not null"), "classes")
    members = candidate_groups(classes).join(classes.select(F.col("rep").alias("node"), "size"), "node")
    linked = opened_groups(docs, stored(members.select("node", F.col("component").alias("group"), "size"), "members"))
    roots = classes.join(linked, F.col("rep") == F.col("node"), "left").select("set_key", F.coalesce("component", "rep").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc_id")).otherwise(F.col("doc_id"))
    return slim.join(roots, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of each group of similar ones."""
    dropped = stored(similar_documents(docs).where("component_id != doc_id").select("doc_id").distinct(), "near-copies")
    marked = docs.select(F.struct("*").alias("row"), "doc_id")
    marked = marked.withColumn("suspect", found_in(dropped, dropped.count())(F.col("doc_id")))
    cleared = marked.where("suspect").join(dropped, "doc_id", "left_anti")
    return marked.where("not suspect").select("row.*").unionByName(cleared.select("row.*"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts of every document."""
    return similar_documents(read_corpus(spark, tables_dir))
