"""Link embeddings of equal label whose cosine is at least 0.93, and keep one of each linked group.

Equal vectors are one, compared once. The others are dealt to shards around sampled vectors,
each to the two nearest, so that neighbours meet somewhere. Every shard gets a graph
(``vector_graph``); the lists that a vector has in its shards are united, and each vector
searches the shards it is in. What is found is verified in double precision.

Vectors within half of the angle of a shard's centre are all linked with each other, so a
dense group of any size is counted, not compared. Its members are only compared with vectors
outside it, in parts of bounded size.

In the end a sample of vectors is compared with all others. If too few of their links were
found, the search is repeated with more shards for each vector and a wider look around.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_corpus, stored
from salesmart.llm.components import components
from salesmart.llm.vector_graph import BLOCK, in_range, medoids, neighbour_lists

MIN_COSINE = 0.93
#: Single precision is this exact; nearer to the limit, double precision decides.
DOUBT = 1e-5
#: Vectors for each centre; more if their centres took over ``CENTRE_BYTES`` together.
SHARD_VECTORS = 2000
CENTRE_BYTES = 64_000_000
#: Larger shards are searched in parts of so many vectors.
PART_VECTORS = 4000
#: Shards for each vector, vectors looked at around each one, and where the search begins.
OVERLAP, WIDTH, MEDOIDS = 2, 48, 64
#: The audited sample has about so many vectors, and so much of their links has to be found.
AUDITED = 500
MIN_RECALL = 0.98

SPACE = ["label", "size"]


def unit_vectors(lists: pa.Array) -> pa.Array:
    """Each list scaled to length 1, as bytes of doubles; null for null, empty, zero and non-finite ones."""
    found = []
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    for end, size in zip(np.cumsum(sizes), sizes, strict=True):
        vector = values[end - size : end]
        most = np.abs(vector).max() if size else 0.0
        if not (0 < most < np.inf):
            found.append(None)
            continue
        vector = vector / most
        found.append((vector / np.linalg.norm(vector) + 0.0).tobytes())
    return pa.array(found, pa.binary())


def matrix(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def rows_by_space(batch: pa.RecordBatch) -> dict[tuple, list[int]]:
    found = defaultdict(list)
    for i, space in enumerate(zip(*(batch.column(name).to_pylist() for name in SPACE), strict=True)):
        found[space].append(i)
    return found


def centres(classes: DataFrame) -> dict[tuple, np.ndarray]:
    """Sampled vectors of each label and size, less those linked with an earlier one.

    The sample is bounded by ``CENTRE_BYTES``, whatever the number of vectors.
    """
    size = classes.agg(F.sum(F.octet_length("unit"))).first()[0] or 0
    step = max(SHARD_VECTORS, size // CENTRE_BYTES)
    sample = defaultdict(list)
    for *space, unit in classes.where(F.pmod(F.xxhash64("rep"), F.lit(step)) == 0).orderBy("rep").select(*SPACE, "unit").collect():
        sample[tuple(space)].append(np.frombuffer(unit, np.float64))
    found = {}
    for space, vectors in sample.items():
        vectors = np.stack(vectors)
        apart = np.ones(len(vectors), bool)
        for i, vector in enumerate(vectors):
            if apart[i]:
                apart[i + 1 :] &= vectors[i + 1 :] @ vector < MIN_COSINE
        found[space] = vectors[apart]
    return found


def with_shards(classes: DataFrame, overlap: int) -> DataFrame:
    """Add ``shards``, the nearest one first, and ``core``: whether it lies within half the angle of that one.

    Core vectors go to another shard only if a vector linked with them can be core there.
    """
    shared = classes.sparkSession.sparkContext.broadcast(centres(classes))
    angle = math.acos(MIN_COSINE)
    half, reach = math.cos(angle / 2) + DOUBT, math.cos(1.5 * angle) - DOUBT

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, core = [[0]] * len(batch), np.zeros(len(batch), bool)
            for space, rows in rows_by_space(batch).items():
                if space in shared.value:
                    near = matrix(batch.column("unit").take(pa.array(rows))) @ shared.value[space].T
                    order = np.argsort(-near, axis=1)[:, :overlap]
                    near = np.take_along_axis(near, order, axis=1)
                    core[rows] = near[:, 0] >= half
                    for row, own, cosines in zip(rows, order, near, strict=True):
                        shards[row] = own[(cosines >= reach) | (np.arange(len(own)) == 0)] if core[row] else own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32())), pa.array(core)], names=[*batch.schema.names, "shards", "core"])

    schema = ", ".join([*(f"{name} {kind}" for name, kind in classes.dtypes), "shards array<int>", "core boolean"])
    return stored(classes.mapInArrow(deal, schema), "shards")


def parts(placed: DataFrame) -> DataFrame:
    """One row per vector and part of a shard (``shard``, ``part``) in which it is a member or a ``guest``.

    Shards of over ``PART_VECTORS`` are divided. A vector that isn't ``inner``, core of this very
    shard, is a guest in all other parts.
    """
    rows = placed.select("*", F.explode("shards").alias("shard"))
    rows = rows.withColumn("inner", F.col("core") & (F.col("shard") == F.col("shards")[0]))
    large = rows.groupBy(*SPACE, "shard").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("rep"), F.coalesce("parts", F.lit(1))).cast("int")
    rows = rows.join(large, [*SPACE, "shard"], "left").withColumn("own", own)
    visited = F.when(F.col("inner"), F.array("own")).otherwise(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    return rows.select("*", F.explode(visited).alias("part")).withColumn("guest", (F.col("part") != F.col("own")).cast("int")).drop("parts", "own")


def flat_graph(rooms: DataFrame) -> DataFrame:
    """``rep`` and ``neighbours``: the lists of each vector from all shards that it is in, united."""

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_numpy()
        lists = neighbour_lists(matrix(table.column("unit")).astype(np.float32))
        return pa.table({"rep": ids, "neighbours": pa.array([ids[own[own >= 0]] for own in lists], pa.list_(pa.int64()))})

    members = rooms.where("guest = 0").select(*SPACE, "shard", "part", "rep", "unit")
    lists = members.groupBy(*SPACE, "shard", "part").applyInArrow(build, "rep long, neighbours array<long>")
    return lists.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def edges_of(lists: pa.ChunkedArray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists between sorted ``ids``, in both directions, as ``in_range`` takes them."""
    lists = lists.combine_chunks()
    n, to = len(ids), lists.flatten().to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(n), lists.value_lengths().to_numpy(zero_copy_only=False))
    at = np.minimum(np.searchsorted(ids, to), n - 1)
    here = ids[at] == to
    of, at = np.divmod(np.unique(np.concatenate([of[here] * n + at[here], at[here] * n + of[here]])), n)
    return np.searchsorted(of, np.arange(n + 1)), at


def search(rooms: DataFrame, width: int) -> DataFrame:
    """``rep``, ``links`` (vectors found near, copies counted) and ``root``, a vector it is connected with.

    There is one row per vector and part. A pair counts in the first shard that both are in.
    """

    def found(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("rep", "ascending")])
        members = len(table) - sum(table.column("guest").to_pylist())
        columns = {name: table.column(name).to_numpy() for name in ("rep", "copies", "core", "inner")}
        ids, copies, core = columns["rep"], columns["copies"], columns["core"]
        shard = table.column("shard")[0].as_py()
        lists = table.column("shards").to_pylist()
        shards = np.full((len(lists), max(map(len, lists))), -1)
        for own, values in zip(shards, lists, strict=True):
            own[: len(values)] = values
        exact = matrix(table.column("unit"))
        units = exact.astype(np.float32)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if members:
            edges, starts = edges_of(table.column("neighbours").slice(0, members), ids[:members]), medoids(units[:members], MEDOIDS)
        queries = np.flatnonzero(~columns["inner"]) if members else []
        for start in range(0, len(queries), BLOCK):
            own = queries[start : start + BLOCK]
            near = in_range(units[own], units[:members], edges, starts, MIN_COSINE - DOUBT, width)
            of, at = np.nonzero(near > -2)
            cosines, of = near[of, at], own[of]
            sure = (cosines >= MIN_COSINE + DOUBT) & (of != at)
            doubtful = np.flatnonzero((cosines < MIN_COSINE + DOUBT) & (of != at))
            sure[doubtful] = np.einsum("id,id->i", exact[of[doubtful]], exact[at[doubtful]]) >= MIN_COSINE
            of, at = of[sure], at[sure]
            for one in np.unique(of):
                joined = np.unique(root[np.append(at[of == one], one)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
            again = core[of] & core[at] & (shards[of, 0] == shards[at, 0])  # counted as a dense group
            for column in shards.T:
                again |= ((column[of] >= 0) & (column[of] < shard)) & (shards[at] == column[of][:, None]).any(axis=1)
            of, at = of[~again], at[~again]
            np.add.at(links, of, copies[at])
            inner = columns["inner"][at]
            np.add.at(links, at[inner], copies[of[inner]])
        return pa.table({"rep": ids, "links": links, "root": ids[root]})

    return rooms.groupBy(*SPACE, "shard", "part").applyInArrow(found, "rep long, links long, root long")


def linked_classes(classes: DataFrame, overlap: int, width: int) -> DataFrame:
    """``rep``, ``links`` and ``component`` of all distinct vectors."""
    placed = with_shards(classes, overlap)
    rooms = stored(parts(placed), "rooms")
    lists = flat_graph(rooms)
    found = stored(search(rooms.join(lists, "rep"), width), "near")
    home = F.col("shards")[0].alias("home")
    cores = placed.where("core").select("rep", "copies", *SPACE, home)
    # One row per centre, whose number is bounded.
    groups = F.broadcast(cores.groupBy(*SPACE, "home").agg(F.sum("copies").alias("together"), F.min("rep").alias("root")))
    dense = cores.join(groups, [*SPACE, "home"]).select("rep", (F.col("together") - F.col("copies")).alias("links"), "root")
    found = found.unionByName(dense)
    joined = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    return stored(counted.join(joined, counted.rep == joined.node, "left").select("rep", "links", F.coalesce("component", "rep").alias("component")), "linked")


def recall(classes: DataFrame, linked: DataFrame) -> float:
    """The mean share of their links that was found for a sample of vectors, each compared with all others."""
    n = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("rep", F.lit(1)), F.lit(max(1, n // AUDITED))) == 0).join(linked, "rep")
    queries = defaultdict(list)
    for rep, links, *space, unit in sample.select("rep", "links", *SPACE, "unit").collect():
        queries[tuple(space)].append((rep, links, np.frombuffer(unit, np.float64)))
    asked = {space: (np.array([r for r, *_ in own]), np.stack([u for *_, u in own])) for space, own in queries.items()}
    shared = classes.sparkSession.sparkContext.broadcast(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = defaultdict(int)
        for batch in batches:
            copies, ids = batch.column("copies").to_numpy(), batch.column("rep").to_numpy()
            for space, rows in rows_by_space(batch).items():
                if space in shared.value:
                    reps, vectors = shared.value[space]
                    near = matrix(batch.column("unit").take(pa.array(rows))) @ vectors.T >= MIN_COSINE
                    near &= ids[rows][:, None] != reps
                    for rep, times in zip(reps.tolist(), copies[rows] @ near, strict=True):
                        true[rep] += int(times)
        yield pa.RecordBatch.from_pydict({"rep": pa.array(true.keys(), pa.int64()), "n": pa.array(true.values(), pa.int64())})

    columns = classes.select("rep", "copies", *SPACE, "unit")
    true = dict(columns.mapInArrow(compare, "rep long, n long").groupBy("rep").agg(F.sum("n")).collect())
    shares = [min(1.0, links / true[rep]) for own in queries.values() for rep, links, _ in own if true.get(rep)]
    return sum(shares) / len(shares) if shares else 1.0


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id`` long, ``embedding``, ``label``) with its links.

    ``n_links`` is the number of other vectors of its label and size at a cosine of at least
    ``MIN_COSINE``, ``component_id`` the smallest ``vec_id`` reachable over such links, itself
    included. Without a label, and with a vector that is null, empty, zero or not finite
    throughout, a row is linked with nothing. Rows that repeat an id are vectors of their own.
    """
    unit = F.arrow_udf(unit_vectors, "binary")("embedding")
    rows = vectors.select("vec_id", "label", F.size("embedding").alias("size"), F.when(F.col("label").isNotNull(), unit).alias("unit"))
    rows = stored(rows.withColumn("key", F.sha2(F.col("unit"), 256)), "units")
    valid = rows.where("unit is not null")
    classes = valid.groupBy(*SPACE, "key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    # A repeated id can stand for several vectors; the classes need numbers of their own then.
    classes = stored(classes.withColumnRenamed("rep", "first").withColumn("rep", F.monotonically_increasing_id()), "vectors")
    overlap, width = OVERLAP, WIDTH
    while True:
        linked = linked_classes(classes, overlap, width)
        if recall(classes, linked) >= MIN_RECALL:
            break
        overlap, width = 2 * overlap, 2 * width
    named = classes.select("rep", *SPACE, "key", "first", "copies").join(linked, "rep")
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "component").select(*SPACE, "key", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    joined = valid.select("vec_id", *SPACE, "key").join(named, [*SPACE, "key"]).select("vec_id", "n_links", "component_id")
    return joined.unionByName(rows.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the linked group of every embedding; the first of each group is kept."""
    found = similar_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
