"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from salesmart.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = check % len(run)
            counts[run[:at] + run[at + 1 :] if check % 199 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("frequent", [3, 1000])
def test_variants_of_made_up_words(spark, monkeypatch, frequent):
    """Short words of few letters, so that many are near to each other and chains of forms arise."""
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    rng = random.Random(11)
    words = ["".join(rng.choices("abcé×ß", k=rng.randint(5, 8))) for _ in range(250)]
    for _ in range(350):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", "a", word[at] + "b"]) + word[at + 1 :])
    words += ["abcdefgh" * 9, "abcdefgh" * 9 + "i", "Straße", "strasse", "STRAßE"]
    drawn = rng.choices(words, [rng.choice((1, 1, 1, 8, 40, 250)) for _ in words], k=60_000)
    rows = [(i, " ".join(drawn[i * 200 : i * 200 + 200]).replace("a ", "a-", 3)) for i in range(300)]
    rows += [(1, None), (2, ""), (3, "1234567 Ābcdefgh 字"), (3, rows[3][1]), (3, rows[3][1]), (None, rows[4][1])]
    found = {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert found == expected(rows)
    assert any(form and root != form for _, form, root, *_ in found)


def test_odd_documents(docs, rows, empty):
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected([row[:2] for row in rows])
    assert spelling.spelling_variants(empty).isEmpty()
