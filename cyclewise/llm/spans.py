"""Positions of pattern matches in a text, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, or one of their groups."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def gaps(text: Column, pattern: str) -> Column:
    """The texts before, between and after the matches: one more than there are matches."""
    return F.split(text, pattern, -1)


def match_spans(text: Column, found: Column, pattern: str) -> Column:
    """An array of (start, end) for the ``found`` matches, in characters, the end exclusive."""
    pairs = F.zip_with(found, gaps(text, pattern), lambda m, g: F.struct(F.length(g).alias("g"), F.length(m).alias("m")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["end"] + pair["g"]
        end = begin + pair["m"]
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The text after the last match pairs with no match.
    whole = F.filter(pairs, lambda p: p["m"].isNotNull())
    return F.when(F.size(found) > 0, F.aggregate(whole, start, step, lambda s: s["spans"])).otherwise(start["spans"])
