"""Find credentials in texts: known forms by pattern, others by how random they look.

Long unbroken strings take a battery of randomness tests. A random key passes them with uniform
p-values, while names, paths and long words crowd near zero. Strings are judged beside others of the
same encoding and similar length, and a string counts as random only above the level where, by that
excess, at most a small share of what is found would be ordinary. SQL functions do all the work.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.scratch import materialise
from cyclewise.llm.spans import match_spans, matches

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
UNBROKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings, the narrowest first: what they consist of, and their symbols in order of value.
ENCODINGS = (
    ("decimal", "^[0-9]+$", DIGITS),
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("hex upper", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+$", UPPER + "234567"),
    ("base64", "", UPPER + LOWER + DIGITS + "+/"),
)
CELLS = 8  # groups of symbols whose counts are compared
LEVELS = 50


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (Abramowitz and Stegun 26.2.17)."""

    def series(t: Column) -> Column:
        total = F.lit(0.0)
        for b in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
            total = (total + b) * t
        return total

    def tail(z: Column) -> Column:
        upper = _with(1 / (1 + 0.2316419 * F.abs(z)), series) * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return _with(upper, lambda u: F.when(z >= 0, u).otherwise(1 - u))

    return _with(z, tail)


def randomness(values: Column, symbols: Column) -> Column:
    """p-value of the hypothesis that symbol numbers below ``symbols`` are drawn uniformly.

    Fisher's method combines a chi-squared test of their frequencies, a runs test of their upper
    and lower halves, and a test of the correlation between neighbours.
    """
    n = F.size(values)

    def squared_counts(cells: Column) -> Column:
        counts = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda k: F.size(F.filter(cells, lambda c: c == k)))
        return F.aggregate(counts, F.lit(0), lambda s, c: s + c * c)

    chi = _with(F.transform(values, lambda v: F.floor(v * CELLS / symbols)), squared_counts) * CELLS / n - n
    # Wilson and Hilferty: the cube root of a chi-squared value is almost normal.
    spread = 2 / (9 * (CELLS - 1))
    uniform = _tail((F.pow(F.greatest(chi, F.lit(0.0)) / (CELLS - 1), F.lit(1 / 3)) - (1 - spread)) / math.sqrt(spread))

    def neighbours(centred: Column) -> Column:
        return F.zip_with(
            F.slice(centred, F.lit(1), n - 1), F.slice(centred, F.lit(2), n - 1),
            lambda a, b: F.struct(((a < 0) != (b < 0)).cast("int").alias("change"), (a * b).alias("product")),
        )

    def along(pairs: Column) -> Column:
        changes = F.aggregate(pairs, F.lit(0), lambda s, p: s + p["change"])
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["product"])
        runs = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        serial = 2 * _tail(F.abs(products) * 12 / F.sqrt(n - 1))
        return F.log(F.greatest(runs, F.lit(1e-300))) + F.log(F.greatest(serial, F.lit(1e-300)))

    centred = F.transform(values, lambda v: (v + 0.5) / symbols - 0.5)
    half = -_with(_with(centred, neighbours), along) - F.log(F.greatest(uniform, F.lit(1e-300)))
    return _with(half, lambda h: F.exp(-h) * (1 + h + h * h / 2))


def _tested(text: Column, span: Column) -> Column:
    """A span with its group (encoding and length class) and its p-value."""
    token = F.translate(F.substring(text, span["start"] + 1, span["end"] - span["start"]), "-_", "+/")

    def judged(token: Column) -> Column:
        number = F.lit(len(ENCODINGS) - 1)
        for k, (_, pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
            number = F.when(token.rlike(pattern), k).otherwise(number)
        return _with(number, lambda n: tested(token, n))

    def tested(token: Column, number: Column) -> Column:
        alphabet = F.array(*[F.lit(symbols) for _, _, symbols in ENCODINGS])[number]
        length = F.least(F.floor(2 * F.log2(F.length(token) / 20)), F.lit(15))
        values = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - 1)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), (number * 16 + length).cast("int").alias("group"),
            _with(values, lambda v: randomness(v, F.length(alphabet))).alias("p"),
        )

    return _with(token, judged)


def _levels(tested: DataFrame, false_share: float) -> dict[int, float]:
    """For each group the least p-value at which its strings count as random.

    Random strings are as frequent in any stretch of p-values as in the upper half; what exceeds
    that is ordinary. Nothing below the first level counts. Groups are encodings times length classes, so the table has a fixed size.
    """
    level = F.least(F.floor(F.col("p") * LEVELS), F.lit(LEVELS - 1)).alias("level")
    counts = tested.select("group", level).groupBy("group", "level").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    upper = F.sum(F.when(F.col("level") >= LEVELS // 2, F.col("n")).otherwise(0)).over(group)
    above = F.sum("n").over(group.orderBy(F.desc("level")))
    random = 2 * (upper + 1) * (1 - F.col("level") / LEVELS)
    found = counts.select("group", "level", ((above - random) <= false_share * above).alias("fine"))
    rows = found.where("fine and level > 0").groupBy("group").agg(F.min("level").alias("level")).collect()
    return {r["group"]: r["level"] / LEVELS for r in rows}


def find_credentials(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Add ``spans``, an array of (start, kind, end) in order, to the other columns of ``docs``.

    Kinds are numbers into ``KINDS``: assigned values of 6 characters or more, access keys, long
    hexadecimal strings, and other strings that pass for random. Positions count characters, the
    end is exclusive. Spans of different kinds may overlap, but random strings stand alone. Null
    and empty texts have no spans; a column already called ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX, "random": UNBROKEN}
    others = docs.drop(text_col, "spans").columns
    found = docs.select(
        F.struct(*[docs[c] for c in others], F.lit(0).alias("_")).alias("row"), text.alias("text"),
        *[matches(text, p).alias(k) for k, p in patterns.items()],
        matches(text, ASSIGNED, 2).alias("values"),
    )
    located = found.select("row", "text", "values", *[match_spans(F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()])
    long_enough = F.filter(
        F.arrays_zip("assign", "values"), lambda x: F.length(x["values"]) >= 6
    )["assign"]

    def of_kind(spans: Column, kind: str) -> Column:
        number = F.lit(KINDS.index(kind))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))

    known = F.concat(of_kind(long_enough, "assign"), of_kind(F.col("access"), "access"), of_kind(F.col("hex"), "hex"))
    apart = F.filter(
        "random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
    )
    judged = materialise(
        located.withColumn("known", known)
        .withColumn("random", apart)
        .select("row", "known", F.transform("random", lambda r: _tested(F.col("text"), r)).alias("random")),
        "credentials",
    )
    levels = _levels(judged.select(F.inline("random")), false_share)
    if levels:
        least = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
        passed = F.filter("random", lambda r: r["p"] >= F.coalesce(F.try_element_at(least, r["group"]), F.lit(2.0)))
    else:
        passed = F.slice("random", 1, 0)
    spans = F.array_sort(F.concat("known", of_kind(passed, "random")))
    return judged.select(*[F.col("row")[c].alias(c) for c in others], spans.alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
