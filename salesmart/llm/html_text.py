"""Extract the main text of web pages by composite text density.

Article text has many characters and few tags and links. Each element gets the density of
its text, adjusted for links; the element whose children's densities add up to most holds the
article (Sun, Song and Liao, "DOM based content extraction via text density", 2011). Elements
beside it belong to the article too if they are as dense as the thinnest element between it
and the body, or headings.

Page furniture that markup names as such, a menu, a cookie notice or reader comments, is left
out before densities are measured. Names of wrappers and of sections mislead, so what they mark
stays if it holds an article or much of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_corpus

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of the article.
FURNITURE = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas "
    "dialog menu audio video".split()
)
#: Words of class, id and role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertisements adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay sidebar aside rail widget widgets menu menubar nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager footer masthead header topbar toolbar comment comments disqus reply replies respond "
    "share sharing social related recommended newsletter subscribe subscription signup login search skip copyright".split()
)
#: Words that name an element, or an article, as a reader's comment, and as a list of comments.
COMMENT_NAMES = frozenset(("comment", "comments", "reply"))
COMMENT_LISTS = frozenset(("comments", "replies", "disqus"))
#: A form can be page furniture, or hold the whole page.
FORM = frozenset(("form",))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Names on and in these say what the text is about: ids are made from headings, and code has comments.
NAMED_BY_TEXT = HEADINGS | {"dt", "pre", "code"}
#: Characters below which furniture beside an article is never taken for the text, however short the article.
SHORT = 200
#: An open element of the key is ended by the start of another one, up to the elements named.
ENDED_BY_SIBLING = {
    "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
    "option": ("select",),
}
NAMED = re.compile(r"[a-z]+")
UNNAMED = (frozenset(), frozenset(), "")


class Page(HTMLParser):
    """The elements of a page in document order, with their text and measures."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.ended = self.in_body = False
        self.tags, self.parents, self.hidden, self.texts = ["html"], [-1], [False], []
        #: Words of furniture in class and role, the same in the id, and the id's letters.
        self.names: list[tuple[frozenset, frozenset, str]] = [UNNAMED]
        #: The outermost element of ``NAMED_BY_TEXT`` around each element, or -1.
        self.labels = [-1]
        self.open, self.block = [0], 0
        #: The places in ``open`` of each tag's elements.
        self.depths: dict[str, list[int]] = {}

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """The place in ``open`` of the innermost element with one of the tags, or 0."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        depth = self._innermost((tag,))
        if depth > self._innermost(within):
            for node in self.open[depth:]:
                self.depths[self.tags[node]].pop()
            del self.open[depth:]

    def parse_comment(self, i: int, report: bool = True) -> int:
        for empty in ("<!-->", "<!--->"):
            if self.rawdata.startswith(empty, i):
                return i + len(empty)
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ended else end  # an unclosed comment goes on to the end

    def close(self) -> None:
        self.ended = True
        super().close()

    @staticmethod
    def _names(tag: str, attrs: list) -> tuple[frozenset, frozenset, str]:
        known = COMMENT_NAMES if tag == "article" else FURNITURE_NAMES
        kinds = NAMED.findall(" ".join(v or "" for k, v in attrs if k in ("class", "role")).lower())
        own = NAMED.findall(" ".join(v or "" for k, v in attrs if k == "id").lower())
        return (known.intersection(kinds), known.intersection(own), "".join(own)) if kinds or own else UNNAMED

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.block += 1
            self._close("p", ("article", "section", "div", "td", "th", "li", "blockquote", "body", "button"))
        if tag in ENDED_BY_SIBLING:
            self._close(tag, ENDED_BY_SIBLING[tag])
            if tag in ("dt", "dd"):
                self._close("dd" if tag == "dt" else "dt", ("dl",))
        if tag == "body" or tag == "html":
            if tag == "html" or self.in_body:
                return
            self.in_body = True
            self._close("head")
        parent = self.open[-1]
        hidden = self.hidden[parent] or tag in FURNITURE
        if not hidden and tag not in ("body", "main", "article"):
            hidden = any(k == "hidden" for k, _ in attrs)
            hidden = hidden or (tag == "header" and not self._innermost(("article", "main")))
        label = self.labels[parent]
        if label < 0 and tag in NAMED_BY_TEXT:
            label = len(self.tags)
        self.labels.append(label)
        kinds, own, letters = UNNAMED if hidden or label >= 0 or tag in ("body", "main") else self._names(tag, attrs)
        self.names.append((kinds | FORM if tag == "form" else kinds, own, letters))
        self.tags.append(tag)
        self.parents.append(parent)
        self.hidden.append(hidden)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.handle_data(" ")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in VOID and tag not in ("html", "body"):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def hide_furniture(page: Page) -> None:
    """Hide the elements named as furniture, and drop their text.

    An element stays if it holds an article or half of the text around it: that of its article
    or main element, or of the page. So do all elements of a name that hold half of it together,
    such as the blocks a page is built from. Text in links doesn't count, nor do a few words
    beside an article. Readers' comments are hidden however long they are: several of them side
    by side, and a list of them beside other text.
    """
    if not any(kinds or own for kinds, own, _ in page.names):
        return
    n = len(page.tags)
    chars, plain, holds, heading, titles = [0] * n, [0] * n, [False] * n, [-1] * n, {}
    for node, _, text in page.texts:
        chars[node] += len("".join(text.split()))
        if page.labels[node] >= 0:
            titles.setdefault(page.labels[node], []).append(text)
    plain[:] = chars
    articles = [tag == "main" or (tag == "article" and not (kinds or own)) for tag, (kinds, own, _) in zip(page.tags, page.names, strict=True)]
    for i in range(n - 1, 0, -1):
        if page.hidden[i]:
            continue
        parent = page.parents[i]
        if page.tags[i] == "a":
            plain[i] = 0
        chars[parent] += chars[i]
        plain[parent] += plain[i]
        holds[parent] = holds[parent] or holds[i] or articles[i]
        if page.tags[i] in HEADINGS:
            heading[i] = i
        if heading[i] >= 0:
            heading[parent] = heading[i]

    def little(size: int, outer: int) -> bool:
        return 2 * size < plain[outer] or (holds[outer] and size < SHORT)

    comments = Counter(parent for parent, (kinds, own, _) in zip(page.parents, page.names, strict=True) if COMMENT_NAMES & (kinds | own))
    around, above, named, together = [0] * n, [frozenset()] * n, [frozenset()] * n, Counter()
    for i in range(1, n):
        parent = page.parents[i]
        around[i] = parent if articles[parent] else around[parent]
        above[i] = above[parent] | named[parent] if named[parent] else above[parent]
        kinds, own, letters = page.names[i]
        if own and not own & COMMENT_NAMES and 2 * plain[i] > chars[i]:
            title = "".join(titles.get(heading[i], ())).lower()
            if letters == "".join(NAMED.findall(title)):
                own = frozenset()
        if not holds[i] and (
            (COMMENT_NAMES & (kinds | own) and comments[parent] > 1) or (COMMENT_LISTS & (kinds | own) and plain[0] - plain[i] >= SHORT)
        ):
            page.hidden[i] = True
        elif (kinds or own) and not holds[i] and little(plain[i], around[i]):
            named[i] = kinds | own
            for name in named[i] - above[i]:
                together[around[i], name] += plain[i]
    for i in range(1, n):
        furniture = any(little(together[around[i], name], around[i]) for name in named[i])
        page.hidden[i] = page.hidden[i] or page.hidden[page.parents[i]] or furniture
    page.texts = [found for found in page.texts if not page.hidden[found[0]]]


def densities(page: Page) -> list[float]:
    """The composite text density of every element; 0 for page furniture."""
    n = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, text in page.texts:
        chars[node] += len("".join(text.split()))
    for i in range(n - 1, -1, -1):
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
        parent = page.parents[i]
        if parent >= 0 and not page.hidden[i]:
            chars[parent] += chars[i]
            tags[parent] += tags[i] + 1
            link_chars[parent] += link_chars[i]
            link_tags[parent] += link_tags[i]
    body_links = link_chars[0] / max(1, chars[0])
    found = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags, strict=True):
        base = math.log(c / max(1, c - lc) * lc + body_links * c + math.e)
        ratio = c / max(1, lc) * max(1, t) / max(1, lt)
        found.append(c / max(1, t) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1) if c else 0.0)
    return found


def content_roots(page: Page) -> set[int]:
    """The elements whose text is the article."""
    density = densities(page)
    sums = [0.0] * len(density)
    for i, parent in enumerate(page.parents):
        if parent >= 0 and not page.hidden[i]:
            sums[parent] += density[i]
    # Text that lies between an element's children counts as one more child.
    for node in {node for node, _, text in page.texts if text.strip()}:
        sums[node] += density[node]
    best = max(range(len(sums)), key=sums.__getitem__)
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    # An article is taken whole; others beside it can hold the rest of the text.
    if articles := [i for i in path if page.tags[i] == "article"]:
        best = articles[-1]
    elif mains := [i for i in path if page.tags[i] == "main"]:
        return {mains[-1]}
    if page.parents[best] < 0 or page.tags[best] == "body":
        return {best}
    beside = [i for i, parent in enumerate(page.parents) if parent == page.parents[best]]
    return {best} | {i for i in beside if density[i] >= threshold or page.tags[i] in HEADINGS}


def main_text(html: str | None) -> str:
    """The article's blocks with single spaces inside, joined by an empty line."""
    page = Page()
    page.feed(html or "")
    page.close()
    hide_furniture(page)
    if not page.texts:
        return ""
    roots = content_roots(page)
    inside = [False] * len(page.tags)
    for i, parent in enumerate(page.parents):
        inside[i] = i in roots or (parent >= 0 and inside[parent])
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    found = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, found))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to ``pages`` (``html``), in place of a column of that name; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("main_text", extracted("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
