"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

from salesmart.llm import exact_dedup, near_dedup, repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(words(text))].append((-len(text or ""), i))
    expected = {i: (min(own)[1], len(own)) for own in groups.values() for _, i in own}
    found = exact_dedup.exact_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == expected
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted({keep for keep, _ in expected.values()})
    whole = exact_dedup.without_exact_copies(docs)
    assert whole.columns == docs.columns
    assert sorted(r["doc_id"] for r in whole.collect()) == sorted({keep for keep, _ in expected.values()})


def test_one_of_several_equal_rows_stays(docs):
    found = exact_dedup.exact_groups(docs.union(docs))
    assert found.count() == 2 * docs.count()
    assert found.where("kept").count() == exact_dedup.exact_groups(docs).where("kept").count()


def shingles(text):
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = words(own)
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_similar_documents(docs, rows):
    sets = {i: shingles(text) for i, text, *_ in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    left = near_dedup.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(root.values()))


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Chains of similar texts, whose ends differ, in groups far beyond the size of a part."""
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 150)
    chains = [[f"w{chain}x{i}" for i in range(400)] for chain in range(3)]
    texts = [" ".join(own[step * 6 : step * 6 + 100]) for step in range(40) for own in chains]
    found = near_dedup.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 3 for i in range(len(texts))}


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        own, gone = words(text), set()
        for start in range(len(own) - 19):
            window = tuple(own[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected
    assert any(gone for _, gone, _ in expected.values())


def test_places_of_a_common_passage_are_spread(spark, docs):
    passage = " ".join(f"word{i}" for i in range(20))
    common = spark.createDataFrame([(i, f"{i} {passage}") for i in range(500)], "doc_id long, text string").coalesce(2)
    together = repeated_passages.all_suspects(common, 20).groupBy("window", "spread").count()
    assert together.agg({"count": "max"}).first()[0] <= 2
    for table in (common, docs.select("doc_id", "text")):
        found = repeated_passages.repeated_starts(table).collect()
        assert sorted(found) == sorted(repeated_passages.repeated_windows(table).select("doc", "start").collect()) != []


def test_empty_tables(empty):
    assert exact_dedup.exact_groups(empty).isEmpty()
    assert exact_dedup.without_exact_copies(empty).isEmpty()
    assert near_dedup.similar_documents(empty).isEmpty()
    assert near_dedup.without_near_copies(empty).isEmpty()
    assert repeated_passages.without_repeated_passages(empty).isEmpty()
