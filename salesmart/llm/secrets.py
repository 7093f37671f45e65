"""Find secrets in texts: known forms, and strings that pass as random.

Known forms are values assigned to names such as ``password`` or ``token``, access key ids
and long hexadecimal strings. Beyond these, every long string of letters and digits is tested
for randomness over the alphabet of its inferred encoding: chi-squared for even use of the
alphabet, the number of runs in its lower and upper half, and serial correlation of
neighbours. Names, paths and words fail at least one test.

The tests are many, so some random string would fail by chance. The share of such mistakes
among all that are ruled out is held at ``FALSE_SHARE`` (Benjamini and Hochberg), for each
class of lengths on its own, since short strings give weaker evidence.

Everything is built from SQL functions. What leaves the scan is one narrow row per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_corpus, stored, text_of

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}()"
HEX = r"[0-9a-f]{32,}()"
#: 20 characters or more with both letters and digits.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}()"
KINDS = ("assign", "access", "hex", "random")

MIN_ASSIGNED = 8
FALSE_SHARE = 0.01
#: p-values are counted in steps of a factor 2 ** (1 / STEPS), down to 2 ** -LAST_POWER.
STEPS, LAST_POWER = 8, 60

#: Beyond every place in a text.
LAST = 2**31 - 1

SPAN = "struct<start:int,kind:int,end:int,text:string>"


def spans(text: Column, pattern: str, kind: int, hint: str) -> Column:
    """All leftmost matches of ``pattern`` that don't overlap, with code point positions.

    SQL functions give matches without their places, so each match is taken with the text
    since the match before it, whose lengths add up. ``hint`` is a cheap test for any match.
    """
    anchored = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = F.arrays_zip(*(F.regexp_extract_all(text, anchored, F.lit(i)).alias(f"g{i}") for i in (0, 2, 3)))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda part: F.length(part["g0"])), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda part, end: F.struct(
            (end - F.length(part["g2"])).alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.when(F.length(part["g3"]) > 0, part["g3"]).otherwise(part["g2"]).alias("text"),
        ))

    return F.coalesce(F.when(text.rlike(hint), computed_once(parts, placed)), F.array().cast(f"array<{SPAN}>"))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, for sums and maxima.

    Every step combines values twice as far apart as the last, so an array of n takes log2 n
    steps; adding to a growing array one by one would copy it n times.
    """
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(done, lambda value, i: F.when(i < step, value).otherwise(combine(value, F.get(done, i - step)))))


def apart_from(opaque: Column, known: Column) -> Column:
    """The spans of ``opaque`` that overlap none of ``known``.

    With all spans in order of their starts, one look at the furthest end of the known spans
    before a span, and at the nearest start of those after it, tells whether any overlaps it.
    """

    def mark(found: Column, is_known: bool) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(is_known).alias("known"), s.alias("span")))

    def chosen(ordered: Column) -> Column:
        before = running(F.transform(ordered, lambda s: F.when(s["known"], s["span"]["end"]).otherwise(0)), F.greatest)
        after = running(F.reverse(F.transform(ordered, lambda s: F.when(s["known"], s["start"]).otherwise(LAST))), F.least)
        judged = F.arrays_zip(ordered.alias("s"), before.alias("before"), F.reverse(after).alias("after"))
        free = F.filter(judged, lambda j: ~j["s"]["known"] & (j["before"] <= j["s"]["start"]) & (j["after"] >= j["s"]["span"]["end"]))
        return F.transform(free, lambda j: j["s"]["span"])

    several = computed_once(F.sort_array(F.concat(mark(known, True), mark(opaque, False))), chosen)
    return F.when((F.size(opaque) == 0) | (F.size(known) == 0), opaque).otherwise(several)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def computed_once(value: Column, use) -> Column:
    """``use`` of ``value``; SQL would compute an expression again at each of its places, even for every letter."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def randomness(text: Column) -> Column:
    """The p-value of the string under the assumption that it is random in its encoding."""
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabet = (
        F.when(text.rlike("^[0-9a-f]+$"), digits + "abcdef")
        .when(text.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
        .when(text.rlike("^[0-9a-z]+$"), digits + lower)
        .when(text.rlike("^[0-9A-Z]+$"), digits + upper)
        .when(text.rlike("^[0-9a-zA-Z]+$"), digits + upper + lower)
        .when(text.rlike("^[0-9a-zA-Z+/]+$"), digits + upper + lower + "+/")
        .when(text.rlike("^[0-9a-zA-Z_-]+$"), digits + upper + lower + "_-")
        .otherwise(digits + upper + lower + "+/_-")
    )
    parts = F.struct(alphabet.alias("alphabet"), F.length(alphabet).cast("double").alias("size"), F.split(text, "").alias("letters"), F.length(text).cast("double").alias("n"))

    def total(values: Column, value) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + value(x))

    def tested(part: Column) -> Column:
        letters, n, size = part["letters"], part["n"], part["size"]
        squares = total(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)))
        uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        def scores(codes: Column) -> Column:
            pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            changes = total(pairs, lambda p: F.when((p["a"] < 0) != (p["b"] < 0), 1.0).otherwise(0.0))
            runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            serial = F.abs(total(pairs, lambda p: p["a"] * p["b"])) * 12 / F.sqrt(n - 1)
            return F.struct(uneven.alias("uneven"), runs.alias("runs"), serial.alias("serial"))

        return computed_once(F.transform(letters, lambda c: (F.instr(part["alphabet"], c) - 0.5) / size - 0.5), scores)

    return computed_once(
        computed_once(parts, tested),
        lambda z: F.least(F.lit(1.0), 3 * F.least(upper_tail(z["uneven"]), 2 * upper_tail(z["runs"]), 2 * upper_tail(z["serial"]))),
    )


def evidence(text: Column) -> Column:
    """Against randomness: the negative binary logarithm of the p-value, in steps."""
    power = -F.log2(F.greatest(randomness(text), F.lit(2.0**-LAST_POWER)))
    return F.floor(power * STEPS).cast("int")


def length_class(span: Column) -> Column:
    """Doubling classes of string lengths: 4 for 20 to 31, 5 for 32 to 63, and so on."""
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def ruled_out_from(levels: DataFrame) -> dict[int, int]:
    """For each length class, the evidence from which on strings are ruled out.

    ``levels`` has ``class`` and ``level``, a step of the p-value's negative logarithm. Only
    counts of the steps, at most a few hundred a class, reach the driver.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in levels.groupBy("class", "level").count().collect():
        counts.setdefault(row["class"], {})[row["level"]] = row["count"]
    found = {}
    for kind, steps in counts.items():
        tested, ruled_out = sum(steps.values()), 0
        for level in sorted(steps, reverse=True):
            ruled_out += steps[level]
            if 2.0 ** (-level / STEPS) <= FALSE_SHARE * ruled_out / tested:
                found[kind] = level
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, text) of each row of ``docs``, by start and kind.

    ``kind`` is a position in ``KINDS``; ``start`` and ``end`` count code points, ``text`` is the
    secret itself. Null and empty texts have no spans. Strings within a known form aren't
    reported again.
    """
    text = text_of()
    assigned = F.filter(spans(text, ASSIGN, 0, r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"), lambda s: F.length(s["text"]) >= MIN_ASSIGNED)
    known = F.concat(assigned, spans(text, ACCESS, 1, "AKIA[A-Z0-9]{12}"), spans(text, HEX, 2, "[0-9a-f]{32}"))
    scanned = docs.select("doc_id", known.alias("known"), spans(text, OPAQUE, 3, OPAQUE).alias("opaque"))
    apart = apart_from(F.col("opaque"), F.col("known"))
    tested = F.transform(apart, lambda s: F.struct(s.alias("span"), length_class(s).alias("class"), evidence(s["text"]).alias("level")))
    scanned = stored(scanned.select("doc_id", "known", tested.alias("tested")), "secrets")
    limits = ruled_out_from(scanned.select(F.inline("tested")))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.lit(None).cast("map<int,int>")
    random = F.filter("tested", lambda t: t["level"] < F.coalesce(limit[t["class"]], F.lit(LAST_POWER * STEPS + 1)))
    return scanned.select("doc_id", F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"]))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document by kind, with a digest of the known forms and all places."""
    names = F.array(*map(F.lit, KINDS))

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(read_corpus(spark, tables_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), count("random")
    )
