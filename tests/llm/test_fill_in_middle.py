"""Rearranged texts against the same rules written with Python's own strings."""

from __future__ import annotations

import hashlib

from salesmart.llm.fill_in_middle import fill_in_middle, original_text, rearranged_documents


def expected(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(draw % (len(text) + 1) for draw in draws[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_cuts(spark, docs, rows, empty):
    # Made up: characters of one to four bytes, and texts that hold a marker or parts of one.
    odd = ["é", "😀", "aé中😀" * 50, "中" * 999 + "a", "a <P> b", "<M>", "<P<S<M", "><" * 40, "\x00\n\r\t "] * 30
    table = [(i, text) for i, text, *_ in rows] + [(1000 + i, text) for i, text in enumerate(odd)]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(table[len(rows) :], "doc_id long, text string"))
    found = fill_in_middle(docs).withColumn("restored", original_text("output", "form")).collect()
    assert {r["doc_id"]: tuple(r)[1:-1] for r in found} == {i: expected(i, text or "") for i, text in table}
    assert {r["doc_id"]: r["restored"] for r in found} == {i: text or "" for i, text in table}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(empty).isEmpty()


def test_repeated_rows_and_missing_ids_stay(spark):
    table = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three"), (None, None)], "doc_id long, text string")
    found = sorted(tuple(r)[1:] for r in fill_in_middle(table).collect())
    assert len(found) == 4 and found[0][0] == 0 and found[2] == found[3]


def test_digests_of_every_document(spark, small_dir):
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rearranged_documents(spark, small_dir).collect()}
    for doc_id, text in texts:
        *rest, output = expected(doc_id, text or "")
        assert found.pop(doc_id) == (*rest, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")))
    assert not found
