"""Quality rules, the quality model, the language model, secrets and web pages."""

from __future__ import annotations

import math
import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import language_model, quality_model, quality_rules, secrets
from salesmart.llm.additive_model import chances, fit
from salesmart.llm.common import read_corpus
from salesmart.llm.html_text import extract_text, main_text
from salesmart.llm.tokens import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"


def test_word_measures(docs, rows):
    measured = {r["doc_id"]: r["measures"] for r in quality_rules.text_measures(docs, tokenizer_path(VOCABULARY)).collect()}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(own, own[1:], own[2:], strict=False))
        times = Counter(windows)
        covered = {at + k for at, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(measured[i])[:5] == expected, i


def test_accepted_documents_keep_their_columns(docs, empty):
    kept = quality_rules.accepted_documents(docs, tokenizer_path(VOCABULARY))
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.accepted_documents(empty, tokenizer_path(VOCABULARY)).isEmpty()


def test_the_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(4000, 3))
    labels = ((values[:, 0] > 0) ^ (values[:, 1] > 0)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert ((chances(model, values[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9


def test_quality_scores_on_held_out_labels(spark, small_dir, docs):
    docs_, labels = read_corpus(spark, small_dir), read_corpus(spark, small_dir, "labels")
    scored = quality_model.document_scores(spark, small_dir)
    held_out = scored.join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    assert scored.count() == docs_.count() and (held_out.predicted == held_out.quality).mean() > 0.85
    nothing = quality_model.score_quality(docs, labels.limit(0), tokenizer_path(VOCABULARY))
    assert {r["score"] for r in nothing.collect()} == {0.5}


def backoff_model(texts):
    """Katz's model of lists of words, written out plainly; returns the chance of a word after another."""

    def factors(counts):
        having = Counter(counts.values())
        rest = 6 * having[6] / max(1, having[1])
        found = {}
        for r in range(1, 6):
            factor = ((r + 1) * having[r + 1] / (r * having[r]) - rest) / (1 - rest) if having[r] and rest < 1 else 0
            found[r] = factor if 0 < factor < 1 else (r - 0.5) / r
        return found

    words = Counter(w for own in texts for w in own)
    pairs = Counter(p for own in texts for p in zip([None, *own], own, strict=False))
    of_word, of_pair = factors(words), factors(pairs)
    alone = {w: n * of_word.get(n, 1) / (words.total() + 1) for w, n in words.items()}
    after = {}
    for (context, word), n in pairs.items():
        after.setdefault(context, {})[word] = n * of_pair.get(n, 1) / (words[context] + 1)
    weight = {c: (1 - sum(p.values())) / (1 - sum(alone[w] for w in p)) for c, p in after.items()}
    unknown = 1 - sum(alone.values())
    for context, seen in after.items():
        assert sum(seen.values()) + weight[context] * (unknown + sum(p for w, p in alone.items() if w not in seen)) == pytest.approx(1)
    return lambda context, word: after.get(context, {}).get(word) or weight.get(context, 1) * alone.get(word, unknown)


@pytest.mark.parametrize(("slice_bytes", "part_tokens"), [(12_000_000, 4_000_000), (3_000, 2_000)])
def test_text_scores_equal_a_plain_backoff_model(docs, rows, monkeypatch, slice_bytes, part_tokens):
    monkeypatch.setattr(language_model, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    texts = {i: [*(text or "").encode().lower().split(), None] for i, text, *_ in rows}
    chance = backoff_model([own for i, own in texts.items() if i % 7 != 2])
    scored = language_model.score_texts(docs.withColumn("learned", docs.doc_id % 7 != 2).repartition(5)).collect()
    assert len(scored) == len(rows)
    for row in scored:
        own = texts[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(chance(c, w)) for c, w in zip([None, *own], own, strict=False))), row["doc_id"]


def test_text_scores(docs, rows, empty):
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs.withColumn("learned", docs.doc_id % 7 != 2)).collect()}
    texts = {i: [*(text or "").encode().lower().split(), None] for i, text, *_ in rows}
    counts = Counter(w for i, own in texts.items() if i % 7 != 2 for w in own)
    total = sum(counts.values())
    for i, own in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (scored[i]["n_tokens"], scored[i]["n_known"], scored[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert scored[i]["base_score"] == pytest.approx(base) and scored[i]["score"] < 0
    assert language_model.score_texts(empty.selectExpr("doc_id", "text", "true learned")).isEmpty()


def test_secrets(spark, docs, empty):
    rng = random.Random(5)
    # Made up for the test.
    random_text = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    texts = [
        ("é password: hunter2hunter2, token=short", [("assign", "hunter2hunter2")]),
        ("id AKIA" + "Q7" * 8, [("access", "AKIA" + "Q7" * 8)]),
        ("0f" * 16 + " " + "ab" * 10, [("hex", "0f" * 16)]),
        (f"key {random_text}.", [("random", random_text)]),
        (None, []), ("", []), ("plain words only", []), ("token" * 50, []),
    ]
    words = ["release-2024-10-12-candidate", "the_quick_brown_fox_jumps_42_times", "aaaaaaaaaaaaaaaaaaaaaaa1"]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(100 + i, w) for i, w in enumerate(words * 9)], "doc_id long, text string")
    found = {r["doc_id"]: [(secrets.KINDS[s["kind"]], s["text"]) for s in r["spans"]] for r in secrets.find_secrets(table).collect()}
    assert [found[i] for i in range(len(texts))] == [expected for _, expected in texts]
    assert not any(found[100 + i] for i in range(len(words) * 9))
    assert secrets.find_secrets(docs).count() == docs.count() and secrets.find_secrets(empty).isEmpty()


@pytest.mark.parametrize("signs", ["+/", "-_"])
def test_long_random_strings_in_base64_are_found(spark, signs):
    rng = random.Random(8)
    # Made up for the test.
    texts = ["".join(rng.choices(string.ascii_letters + string.digits + signs, k=k)) for k in (40, 1200, 2400, 5000, 8000)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [s["text"] for s in r["spans"]] for r in found} == {i: [t] for i, t in enumerate(texts)}


def test_known_forms_are_those_of_plain_patterns(spark):
    rng = random.Random(4)
    # Made up for the test.
    pieces = ["token", "Password", "api_key", "=", ": ", '"', "'", " ", "\n", "é", "中", "AKIA", "AKIAQ7Q7Q7Q7Q7Q7", "0f3a" * 8, "0f3a" * 3, "Zx9", "hunter2", "secret:", "+/", "-"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)]
    forms = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 8), (r"(AKIA[A-Z0-9]+)", 0, 1, 16), (r"([0-9a-f]+)", 0, 1, 32)]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), kind, m.end(), m[group]) for kind, (form, flags, group, least) in enumerate(forms) for m in re.finditer(form, text, flags | re.A) if len(m[group]) >= least]
        assert [tuple(s) for s in found[i] if s["kind"] < 3] == sorted(expected), text
        random_ones = [s for s in found[i] if s["kind"] == 3]
        assert not any(s["start"] < end and start < s["end"] for s in random_ones for start, _, end, _ in expected)


def test_spans_apart_from_known_ones(spark):
    rng = random.Random(6)

    def spans(kind):
        at = sorted(rng.sample(range(60), 2 * rng.randint(0, 6)))
        return [(a, kind, b, "") for a, b in zip(at[::2], at[1::2], strict=True)]

    rows = [(spans(3), spans(0) + spans(1)) for _ in range(300)]
    table = spark.createDataFrame(rows, f"opaque array<{secrets.SPAN}>, known array<{secrets.SPAN}>")
    for row in table.withColumn("apart", secrets.apart_from(table.opaque, table.known)).collect():
        assert row["apart"] == [o for o in row["opaque"] if not any(k["start"] < o["end"] and o["start"] < k["end"] for k in row["known"])]


def test_a_text_with_very_many_secrets(spark):
    # Made up for the test. Work that grew with the square of the matches would take many minutes here.
    text = " ".join(f"{i:032x}" for i in range(50_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secrets.find_secrets(table).selectExpr("size(spans)", "spans[49999].end").first() == (50_000, len(text))


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id=sidebar>Some text here</div>
      <div class=content><h2>Title &amp; more</h2><div><p>One two three four five,
      a long paragraph.<p>Second <a href=x>linked</a> paragraph of the text.</div></div>
      <div class="comments"><p>I like this very much indeed, thanks for all of it and so on and on.</p></div></body>"""
    assert main_text(page) == "Title & more\n\nOne two three four five, a long paragraph.\n\nSecond linked paragraph of the text."
    assert [main_text(x) for x in (None, "", "<p>", "<script>x</script>")] == [""] * 4
    assert main_text("just text") == "just text"
    assert len(main_text("<div>" * 3000 + "deep")) == 4


def test_names_of_wrappers_and_sections_keep_their_text():
    text = "A paragraph of the article, long enough to count as text."
    more = "Another paragraph of it, which tells what others have found."
    side = "<div class=sidebar><p>Weather today</p></div>"
    whole = f"{text}\n\n{more}"
    assert main_text(f"<div class=has-sidebar><div><p>{text}<p>{more}</div>{side}</div>") == whole
    assert main_text(f"<div class=content-sidebar-wrap><article><p>{text}<p>{more}</article>{side}</div>") == whole
    # Every block of the page bears the name.
    assert main_text("<div>" + "".join(f"<div class=page-widget><p>{t}</p></div>" for t in (text, more, text)) + f"</div>{side}") == f"{whole}\n\n{text}"
    for section in (
        f"<h2 id=related-work>Related work</h2><p>{more}</p>",
        f"<h2><span id=Related_work>Related work</span></h2><p>{more}</p>",
        f"<section id=related-work><h2>Related work</h2><p>{more}</p></section>",
    ):
        page = f"<article><p>{text}</p><p>{text}</p>{section}<div class=related><p>Read on</p></div></article>"
        assert main_text(page) == f"{text}\n\n{text}\n\nRelated work\n\n{more}"
    assert main_text(f"<article><p>{text}</p><pre>x = 1 <span class=comment># one</span></pre></article>") == f"{text}\n\nx = 1 # one"
    assert main_text("<div class=ad>More words than the article has.</div><article><p>Short.</p></article>") == "Short."


def test_text_spread_over_articles():
    texts = [" ".join(f"Sentence {i} of part {part} tells something." for i in range(5)) for part in range(12)]
    first, second = ("<article>" + "".join(f"<p>{t}</p>" for t in half) + "</article>" for half in (texts[:6], texts[6:]))
    teaser = "<article><a href=x>Read another story</a> <a href=y>today</a></article>"
    for page in (f"<body>{first}{second}{teaser}</body>", f"<main>{teaser}{first}{second}</main>"):
        assert main_text(page) == "\n\n".join(texts)


def test_pages_inside_a_form():
    text = "The whole page is in a form, as some web frameworks write it, with its text and all."
    page = f"<body><form action=x><input type=hidden value=1><div><p>{text}<p>{text}</div><button>Send</button></form></body>"
    assert main_text(page) == f"{text}\n\n{text}"
    search = "<form><label>Find a word</label><input><button>Go</button></form>"
    assert main_text(f"<body>{search}<div><p>{text}<p>{text}</div></body>") == f"{text}\n\n{text}"


def test_line_breaks_and_open_comments():
    assert main_text("<p>first line<br>second line<br/>third</p>") == "first line second line third"
    assert main_text("<p>Some text here.</p><!-- never closed <b>bold</b> <p>more") == "Some text here."
    assert main_text("<p>Some <!-- closed --> text <!-->here.</p>") == "Some text here."


def test_readers_comments_longer_than_the_article():
    # Made up for the test.
    text = "A short article of one paragraph, which many readers had something to say about, and said it."
    comment = "I have read this twice and still wonder about it, so let me tell you at length what I think. " * 4
    for opened, closed in (("<div class=comment>", "</div>"), ("<li class='reply odd'>", "</li>"), ("<article class=comment>", "</article>")):
        several = f"{opened}<p>{comment}</p>{closed}" * 6
        assert main_text(f"<body><div class=post><p>{text}</p><p>{text}</p></div><div id=comments><h3>6 comments</h3>{several}</div></body>") == f"{text}\n\n{text}"
    plain = f"<p>{comment}</p>" * 6
    assert main_text(f"<body><div class=post><p>{text}</p><p>{text}</p><p>{text}</p></div><div class=comments>{plain}</div></body>") == "\n\n".join([text] * 3)
    wrapper = f"<body><div class='page comments-open'><div><p>{text}</p><p>{text}</p></div></div></body>"
    assert main_text(wrapper) == f"{text}\n\n{text}"


@pytest.mark.parametrize("tag", ["b", "div", "p", "li", "header"])
def test_time_grows_with_unclosed_tags(tag):
    started = time.process_time()
    found = main_text(f"<body><{tag}>" + f"<{tag}>word </i></u>" * 50_000)
    assert time.process_time() - started < 30
    assert found.count("word") == (0 if tag == "header" else 50_000)


def test_texts_of_a_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>One &amp; two</p>"), (1, "u", "<p>One &amp; two</p>"), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    assert sorted(r["main_text"] for r in extract_text(pages).collect()) == ["", "", "One & two", "One & two"]
    assert extract_text(pages.limit(0)).isEmpty()
