"""Packing as an exact round trip, and the mix against its targets."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import mixing, packing
from salesmart.llm.cutting_stock import cutting_plan
from salesmart.llm.tokens import tokenizer_path


def test_every_id_is_packed_once_and_padding_is_small(docs, rows):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in rows}
    pieces = packing.pack_documents(docs, path)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(docs, pieces, path).collect()}
    found, used = defaultdict(dict), defaultdict(int)
    for p in pieces.collect():
        found[p["doc_id"]][p["start"]] = sequences[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]]
        used[p["sequence_id"]] += p["length"]
    assert {i: [x for start in sorted(own) for x in own[start]] for i, own in found.items()} == ids
    assert used == {i: len(own) for i, own in sequences.items()} and max(used.values()) <= 4096
    assert sum(used.values()) > 0.9 * 4096 * (len(used) - 1)


def test_a_cutting_plan_holds_exactly_the_demand():
    demand = {1: 7, 3: 40, 5: 21, 8: 13, 10: 2}
    made = defaultdict(int)
    plan = cutting_plan(demand, 10)
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 10
        for size, n in pattern.items():
            made[size] += n * times
    assert made == demand
    assert sum(times for _, times in plan) <= sum(k * n for k, n in demand.items()) / 10 + 5


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 3015 words; a stops at 20, b and null (weights 1 and 3) share the rest up to 2000.
    assert found == {"a": 20.0, "b": 995.0, "c": 0.0, None: 2000.0}


def test_a_mix_comes_near_its_targets_and_repeats(docs):
    plan = mixing.mix_plan(docs.drop("size"))
    per_source = plan.groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.first("mix.target").alias("target"),
        F.max("mix.size").alias("largest"), F.max("mix.copies").alias("copies"),
    )
    for r in per_source.collect():
        assert abs(r["taken"] - r["target"]) <= r["largest"] / 2 + 1 and r["copies"] <= 2
    again = mixing.mix_plan(docs.drop("size").repartition(3))
    assert sorted(plan.select("doc_id", "mix.copies").collect()) == sorted(again.select("doc_id", "mix.copies").collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("mix.copies")).first()[0]


def test_empty_tables(empty):
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")).isEmpty()
    assert mixing.mixed_documents(empty).isEmpty()
