"""Find secrets in texts: known forms, and other strings that look random.

Known forms are assignments to names such as ``password``, access keys, and long runs of
hexadecimal digits. Other long strings of letters or digits go through a battery of
tests. Each test gives the probability of a result at least as extreme for written text:

* uniformity: the chi-squared statistic of the characters over the alphabet of the
  inferred encoding, which for a given length counts pairs of equal characters;
* runs: how often letter case and digits take turns;
* serial correlation: how much a character tells about the next one;
* neighbours: how many pairs of adjacent letters are usual in words.

Strings with letters and digits take all of them, strings without digits take runs and
neighbours, and strings without letters take uniformity and serial correlation. Fisher's
method combines them. Separators are left out, except that as many of them as between
words speak for text: links with dates and titles are no secrets. Numbers in groups, such
as dates and ISBNs, are not tested. Thresholds then control the share of false discoveries
over the whole table, by the Benjamini-Hochberg rule within each of these kinds and each
band of lengths. So the many long words of a corpus do not hide its random keys.

All work is done by built-in SQL functions within a document's row, without a shuffle.

Defined results for odd input: null texts count as empty and have no spans; repeated rows
are scanned alike; an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
NAME = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""({NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
SEPARATOR = "[+/_-]"
#: Like candidates, but within one part of a path.
UNBROKEN = r"[A-Za-z0-9+_-]{20,}"
#: Strings that hold, or name, a secret of a known form.
KNOWN = f"{ASSIGN}|{ACCESS}|{HEX}|{NAME}$"
#: Letters, or digits, that a string of only these and separators needs for the tests.
FEWEST = 4
#: Lengths at which a new band begins.
BANDS = (20, 28, 40, 64)
FALSE_DISCOVERIES = 0.01
HIGHEST_LEVEL = 10_000.0
#: Properties of written text, as upper bounds: pairs of equal characters, changes
#: between upper case, lower case and digits, and the correlation of neighbours.
TEXT_EQUAL_PAIRS, TEXT_CHANGES, TEXT_CORRELATION = 0.065, 0.15, 0.5
#: The same for written numbers, whose digits repeat more, and the least share of usual
#: pairs among the adjacent letters of words.
NUMBER_EQUAL_PAIRS, WORD_PAIRS = 0.2, 0.8
#: Share of separators in words joined by them, and in random characters of base 64.
TEXT_BREAKS, RANDOM_BREAKS = 1 / 6, 3 / 64
#: Letters that often follow each letter in English, German, Spanish or French words.
FOLLOWERS = {
    "a": "bcdgilmnprstuvy", "b": "aeiloruy", "c": "aehikloqtu", "d": "aeiorsu", "e": "acdeilmnprstuvx", "f": "aefiortu",
    "g": "aehinoru", "h": "aeinort", "i": "acdeglmnorstv", "j": "aeou", "k": "eiot", "l": "adeilostuy", "m": "abeimop",
    "n": "acdegiknost", "o": "dflmnoprstuvw", "p": "aehiloprt", "q": "u", "r": "adeimnostuy", "s": "acehiopstu",
    "t": "aehiorstuy", "u": "ceilmnprst", "v": "aeio", "w": "aehio", "x": "ipt", "y": "os", "z": "eiou",
}
REPLACEMENT = "[SECRET]"
#: Spans that are gathered at once.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if functions on arrays use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blocks_of(items: Column) -> Column:
    """An array that is not empty, cut into arrays of ``BLOCK`` items.

    Growing an array copies it. So long results are grown in blocks, which are then joined.
    """
    last = ((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Array of (``start``, ``rank``, ``end``, ``value``) of all matches, in code points.

    What lies between the matches gives their places: Spark has no function for those.
    """
    empty = "struct<at:int,spans:array<struct<start:int,rank:int,end:int,value:string>>>"
    no_spans = F.from_json(F.lit('{"at":0,"spans":[]}'), empty)

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), value.alias("value"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["found"]))).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + done["at"], s["end"] + done["at"], s["value"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    between = F.split(text, pattern, -1)
    pairs = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found")),
    )
    blocks = F.transform(let(pairs, blocks_of), lambda block: F.aggregate(block, no_spans, add))
    return F.when(text.rlike(pattern), F.aggregate(blocks, no_spans, join, lambda done: done["spans"])).otherwise(no_spans["spans"])


def base_spans(text: Column) -> Column:
    assigned = F.filter(
        spans_of(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_VALUE
    )
    return F.array_sort(F.concat(assigned, spans_of(text, ACCESS, "access"), spans_of(text, HEX, "hex")))


def alphabet_size(value: Column) -> Column:
    return (
        F.when(value.rlike("^[0-9]+$"), 10).when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(value.rlike("^[A-Z2-7]+$"), 32)
        .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).otherwise(64)
    )


def serial_correlation(codes: Column) -> Column:
    """How much the numbers of an array tell about the next ones, from -0.99 to 0.99."""
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda done, x: done + x)
    n = F.size(codes)

    def correlation(apart: Column) -> Column:
        spread = total(F.transform(apart, lambda x: x * x))
        together = total(F.zip_with(F.slice(apart, F.lit(1), n - 1), F.slice(apart, F.lit(2), n - 1), lambda x, y: x * y))
        return F.greatest(F.lit(-0.99), F.least(F.lit(0.99), together / F.greatest(spread, F.lit(1e-9))))

    return let(let(total(codes) / n, lambda mean: F.transform(codes, lambda x: x - mean)), correlation)


def in_order(characters: str) -> dict[str, str]:
    """Each character with itself and the next one, as in repeats and in counting."""
    return {c: c + after for c, after in zip(characters, characters[1:] + characters[0])}


def share_of_pairs(value: Column, usual: dict[str, str]) -> Column:
    """Share of the adjacent characters in which the second is usual after the first."""
    followed = "|".join(f"{c}(?=[{after}])" for c, after in usual.items())
    every = "".join(usual)
    return F.regexp_count(value, F.lit(followed)) / F.greatest(F.regexp_count(value, F.lit(f"[{every}](?=[{every}])")), F.lit(1))


def uniformity(value: Column, equal_pairs: float) -> Column:
    n, size = F.length(value), alphabet_size(value)

    def surprise_of(squares: Column) -> Column:
        chi_squared = size / n * squares - n
        pairs = F.greatest((n * (chi_squared + n) / size - n) / 2, F.lit(0.5))
        expected = equal_pairs * n * (n - 1) / 2
        return F.when(pairs < expected, expected - pairs - pairs * F.log(expected / pairs)).otherwise(0.0)

    squares = F.aggregate(
        F.array_distinct(F.split(value, "(?!^)")), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2))
    )
    return let(squares, surprise_of)


def information(rate: Column, usual: float) -> Column:
    """What one trial tells, on average, if ``rate`` of them succeed and not the ``usual`` share."""
    return rate * F.log(rate / usual) + (1 - rate) * F.log((1 - rate) / (1 - usual))


def runs(value: Column) -> Column:
    n = F.length(value)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    rate = F.least(F.lit(0.999), (F.length(classes) - 1) / (n - 1))
    return let(rate, lambda rate: F.when(rate > TEXT_CHANGES, (n - 1) * information(rate, TEXT_CHANGES)).otherwise(0.0))


def serial(value: Column) -> Column:
    correlation = let(F.transform(F.split(value, "(?!^)"), lambda c: F.ascii(c).cast("double")), serial_correlation)
    z = (F.atanh(correlation) - math.atanh(TEXT_CORRELATION)) * F.sqrt(F.length(value) - 3)
    return F.log1p(F.exp(F.least(F.lit(500.0), -1.702 * z)))  # a logistic curve in place of the normal one


def neighbours(value: Column) -> Column:
    """Pairs that occur again, repeats and alphabets tell nothing new, so they do not count as trials."""
    lower = F.lower(value)
    trials = F.size(F.array_distinct(F.regexp_extract_all(lower, F.lit("(?=([a-z]{2}))"), F.lit(1))))
    trials = trials * (1 - share_of_pairs(lower, in_order("abcdefghijklmnopqrstuvwxyz")))
    share = F.greatest(F.lit(0.001), share_of_pairs(lower, FOLLOWERS))
    return let(share, lambda share: F.when(share < WORD_PAIRS, trials * information(share, WORD_PAIRS)).otherwise(0.0))


def word_breaks(value: Column) -> Column:
    """How much more likely written text has as many separators as this than a random string, as a logarithm."""
    breaks = F.length(value) - F.length(F.regexp_replace(value, SEPARATOR, ""))
    others = F.length(value) - breaks
    return breaks * math.log(TEXT_BREAKS / RANDOM_BREAKS) + others * math.log((1 - TEXT_BREAKS) / (1 - RANDOM_BREAKS))


def surprise(value: Column) -> Column:
    """Minus the natural logarithm of the probability that written text looks so random."""
    bare = F.regexp_replace(value, SEPARATOR, "")
    two = lambda total: total - F.log(1 + total)
    four = lambda total: total - F.log(1 + total + total * total / 2 + total * total * total / 6)
    mixed = lambda v: uniformity(v, TEXT_EQUAL_PAIRS) + runs(v) + serial(v)
    number = lambda v: uniformity(v, NUMBER_EQUAL_PAIRS) * (1 - share_of_pairs(v, in_order("0123456789"))) + serial(v)
    return (
        F.when((F.length(bare) < FEWEST) | ((kind_of(value) == 2) & value.rlike(SEPARATOR)), 0.0)
        .when(kind_of(value) == 1, let(let(bare, runs) + neighbours(value), two))
        .when(kind_of(value) == 2, let(let(bare, number), two))
        .otherwise(F.greatest(F.lit(0.0), let(let(bare, mixed) + neighbours(value), four) - F.greatest(F.lit(0.0), word_breaks(value))))
    )


def kind_of(value: Column) -> Column:
    """0 for strings with letters and digits, 1 for those without digits, 2 for those without letters."""
    return F.when(~value.rlike("[0-9]"), 1).when(~value.rlike("[A-Za-z]"), 2).otherwise(0)


def band_of(value: Column) -> Column:
    """Number of the string's kind and band of lengths."""
    return sum((F.when(F.length(value) >= start, 1).otherwise(0) for start in BANDS[1:]), kind_of(value) * len(BANDS))


def candidates(text: Column) -> Column:
    """Long strings with letters or digits outside the known forms, with ``level`` and ``band``.

    ``level`` is the surprise in tenths, rounded down, up to ``HIGHEST_LEVEL``.
    """
    free = lambda s: s["value"].rlike("[A-Za-z0-9]") & ~s["value"].rlike(KNOWN)
    found = F.filter(spans_of(text, f"{ASSIGN}|{CANDIDATE}", "random"), free)
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["value"].alias("value"),
            F.floor(F.least(surprise(s["value"]) * 10, F.lit(HIGHEST_LEVEL))).cast("int").alias("level"), band_of(s["value"]).alias("band"),
        ),
    )


def extended(text: Column) -> Column:
    """Strings that hold an access key or hexadecimal digits and go on before or after them.

    The known form is only a part of such a secret, so the whole string is one.
    """
    part = f"{ACCESS}|{HEX}"
    holding = F.when(text.rlike(part), text).otherwise(F.lit(""))
    whole = f"^({part}|{ASSIGN})$"
    return F.filter(spans_of(holding, f"{ASSIGN}|{UNBROKEN}", "random"), lambda s: s["value"].rlike(part) & ~s["value"].rlike(whole))


def thresholds(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> list[int | None]:
    """The least level that counts as random, for each kind and band of lengths, over all documents.

    The driver gets counts by band and level only.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.where(text.rlike(CANDIDATE)).select(F.explode(candidates(text)).alias("c"))
    counts = found.groupBy("c.band", "c.level").count().collect()
    result: list[int | None] = []
    for band in range(3 * len(BANDS)):
        levels = sorted(((r["level"], r["count"]) for r in counts if r["band"] == band), reverse=True)
        total, above, least = sum(n for _, n in levels), 0, None
        for level, n in levels:
            above += n
            if math.exp(-level / 10) <= share * above / total:
                least = level
        result.append(least)
    return result


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` (these and the random strings) to every row.

    Spans are structs of ``start``, ``rank`` (place in ``KINDS``), ``end`` and ``value``,
    by start and rank; offsets count code points, ends are exclusive.
    """
    least = thresholds(docs, share)
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("base_spans", base_spans(text))
    more = [extended(text)]
    if any(level is not None for level in least):
        cut = F.array(*[F.lit(level).cast("int") for level in least])
        chosen = F.filter(candidates(text), lambda c: F.coalesce(c["level"] >= F.get(cut, c["band"]), F.lit(False)))
        more.append(F.transform(chosen, lambda c: F.struct(*[c[f].alias(f) for f in ("start", "rank", "end", "value")])))
    return docs.withColumn("secret_spans", F.when(text.rlike(CANDIDATE), F.array_sort(F.concat("base_spans", *more))).otherwise(F.col("base_spans")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, replacement: str = REPLACEMENT) -> Column:
    """The text with each span, or chain of overlapping spans, replaced."""
    none = F.from_json(F.lit('{"at":0,"parts":[]}'), "struct<at:int,parts:array<string>>")
    state = lambda at, parts: F.struct(at.alias("at"), parts.alias("parts"))

    def add_block(done: Column, block: Column) -> Column:
        """Cut out the part of the text with the block's spans, then go through that."""
        end = F.array_max(F.transform(block, lambda s: s["end"]))
        part = F.struct(done["at"].alias("at"), F.substring(text, done["at"] + 1, end - done["at"]).alias("text"))

        def replaced(part: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                before = F.substring(part["text"], done["at"] - part["at"] + 1, span["start"] - done["at"])
                parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before))).otherwise(done["parts"])
                return state(F.greatest(done["at"], span["end"]), parts)

            return F.aggregate(block, state(part["at"], none["parts"]), add)

        return let(let(part, replaced), lambda found: state(found["at"], F.concat(done["parts"], found["parts"])))

    rest = lambda done: F.array_join(F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), replacement)
    return F.when(F.size(spans) > 0, F.aggregate(blocks_of(spans), none, add_block, rest)).otherwise(text)
