"""Remove long passages that occur more than once anywhere in a corpus.

Suffixes are put into buckets and only buckets that still hold several members are refined, as in
bucket-pointer refinement of suffix arrays. The bucket identifier of a position is derived from its
first bytes; a refinement combines it with the identifier of a later offset, so that each round
reuses what the round before has found and the compared length grows until it is ``length``.

A suffix needs no row of its own. Positions in a row whose ``length`` bytes contain the same
representative piece (the least of all pieces inside, by identifier) form one range, and a passage
that occurs twice has the same representatives in both places. So ranges are bucketed first by
representative: a single member settles all its positions as unique. Ranges that agree in full are
settled as repeated. Where a bucket holds ranges that differ, they are cut into smaller ranges with
longer pieces in common, and in the end into single positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.scratch import materialise
from cyclewise.llm.words import gather

PIECE = 32  # bytes that form the first buckets
BLOCK = 8  # positions of the smaller ranges
BUFFER = 2**16  # bytes handled at once, so that all arrays stay in the processor's cache
LISTED = 4096  # about how many places of one text a list holds
ODD = np.uint64(0x9E3779B97F4A7C15)
# A range's first position, its distance to the common piece, and its size share one number.
BITS = 12
LOW = 2**BITS - 1


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base, those of its inverse, and a random value for each byte."""
    base = 0xD1342543DE82EF95
    up, down = (np.multiply.accumulate(np.full(2 * BUFFER, b, np.uint64)) for b in (base, pow(base, -1, 2**64)))
    values = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
    return up, down, values


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD
    x ^= x >> np.uint64(29)
    x *= ODD
    x ^= x >> np.uint64(32)
    return x


def _refine(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of each position and the one ``offset`` bytes later, taken together."""
    return _mix(ids[: len(ids) - offset] * ODD + ids[offset:])


def bucket_ids(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all pieces of ``PIECE`` bytes, and of all passages of ``length`` bytes."""
    up, down, values = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    first = _mix((sums[PIECE:] - sums[:-PIECE]) * down[: len(data) - PIECE + 1])
    ids, reach = first, PIECE
    while reach < length:
        step = min(reach, length - reach)
        ids, reach = _refine(ids, step), reach + step
    return first, ids


def _least(ids: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` neighbouring identifiers lies, the leftmost of equals."""
    ranked = ids & ~np.uint64(BUFFER - 1) | np.arange(len(ids), dtype=np.uint64)
    blocks = np.full(-(-len(ids) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(ids)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(ids) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(BUFFER - 1)).astype(np.int64)


def _buffers(keys: list[int], texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts side by side in buffers: the bytes, and a row (key, start in the text, start in the
    buffer, number of passages) for each part. Long texts are cut into parts that overlap."""
    parts: list[tuple[int, int, int, int]] = []
    held: list[bytes] = []
    size = 0
    for key, text in zip(keys, texts):
        for start in range(0, len(text) - length + 1, BUFFER // 2):
            part = text[start : start + BUFFER // 2 + length - 1]
            if size + len(part) > BUFFER:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(parts, np.int64)
                parts, held, size = [], [], 0
            parts.append((key, start, size, len(part) - length + 1))
            held.append(part)
            size += len(part)
    if parts:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(parts, np.int64)


def _ranges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, parts in _buffers(batch["key"].to_pylist(), batch["text"].to_pylist(), length):
            first, ids = bucket_ids(data, length)
            chosen = _least(first, length - PIECE + 1)
            inside = gather(parts[:, 2], parts[:, 3])
            at = chosen[inside]
            new = np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)])
            begin = np.flatnonzero(new)
            sizes = np.diff(np.append(begin, len(inside)))
            begin, piece = inside[begin], at[begin]
            part = np.searchsorted(parts[:, 2], begin, "right") - 1
            start = begin - parts[part, 2] + parts[part, 1]
            yield _rows(
                key=parts[part, 0], place=_place(start, piece - begin, sizes), bucket=first[piece],
                whole=_whole(ids, begin, piece - begin, sizes),
            )


def _place(start: np.ndarray, distance: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (start << BITS | distance) << BITS | size


def _whole(ids: np.ndarray, begin: np.ndarray, distance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Identifiers of all a range covers: its first and its last passage overlap."""
    ends = _mix(ids[begin] * ODD + ids[begin + size - 1])
    return _mix(ends + (distance << BITS | size).astype(np.uint64))


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()}
    )


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each listed range."""
    for batch in batches:
        for key, text, ranges in zip(*(batch[c].to_pylist() for c in ("key", "text", "ranges"))):
            parts = [text[(p := r["place"]) >> 2 * BITS :][: (p & LOW) + length - 1] for r in ranges]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([key] * len(ranges), pa.int64()), "place": pa.array([r["place"] for r in ranges], pa.int64()),
                "shared": pa.array([r["shared"] for r in ranges], pa.bool_()), "text": pa.array(parts, pa.binary()),
            })


def _smaller(batches: Iterator[pa.RecordBatch], length: int, block: int) -> Iterator[pa.RecordBatch]:
    """Cut ranges into blocks of positions, counted from the common piece, with the identifier of
    the longest text that all positions of a full block have in common."""
    for batch in batches:
        places = batch["place"].to_numpy()
        starts, distances, sizes = places >> 2 * BITS, places >> BITS & LOW, places & LOW
        texts = batch["text"].to_pylist()
        room = sizes + length - 1
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(room) // BUFFER)) + 1):
            if not len(rows):
                continue
            data = np.frombuffer(b"".join([texts[k] for k in rows]), np.uint8)
            common, ids = bucket_ids(data, length - block + 1)[1], bucket_ids(data, length)[1]
            origin = np.cumsum(room[rows]) - room[rows]
            at = gather(origin, sizes[rows])
            owner = np.repeat(np.arange(len(rows)), sizes[rows])
            distance = distances[rows][owner] - (at - origin[owner])
            number = distance // block
            begin = np.flatnonzero(np.concatenate([[True], (np.diff(owner) > 0) | (np.diff(number) != 0)]))
            size = np.diff(np.append(begin, len(at)))
            at, owner, distance, number = at[begin], owner[begin], distance[begin], number[begin]
            last = at + distance - number * block  # where the last position of a full block would lie
            row = rows[owner]
            yield _rows(
                key=batch["key"].to_numpy()[row], part=places[row],
                place=_place(starts[row] + at - origin[owner], distance, size),
                bucket=_mix(common[last] + number.astype(np.uint64)), whole=_whole(ids, at, distance, size),
                shared=batch["shared"].to_numpy(zero_copy_only=False)[row],
            )


def _crowded(ranges: DataFrame) -> DataFrame:
    """Ranges whose bucket has other members; ``n`` counts them all, and ``mixed`` tells whether their
    texts differ."""
    buckets = ranges.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")
    )
    return ranges.join(buckets.where("n > 1"), "bucket")


def _listed(ranges: DataFrame) -> DataFrame:
    """The members (key, place) of each text in lists, one unless its bucket ``n`` is large.

    A passage may recur in any number of documents. Its members are dealt over several lists and so over
    several tasks, and whatever is joined to a text meets a row for each list, not for each member.
    """
    part = F.pmod(F.xxhash64("key", "place"), F.ceil(F.col("n") / LISTED))
    return ranges.groupBy("bucket", "whole", part.alias("part")).agg(F.collect_list(F.struct("key", "place")).alias("members"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Positions at which ``length`` bytes start that also start elsewhere.

    ``texts`` has ``key`` (long, equal only for equal rows) and ``text`` (binary). Returns ``key``
    and ``place``, which holds the first position and the number of positions.
    """
    ranges = texts.mapInArrow(lambda b: _ranges(b, length), "key long, place long, bucket long, whole long")
    crowded = materialise(_crowded(ranges), "ranges")
    settled = crowded.where("not mixed").select("key", "place")

    lists = materialise(_listed(crowded.where("mixed")), "lists")
    one = F.col("members")[0]
    variants = lists.groupBy("bucket", "whole").agg(
        F.sum(F.size("members")).alias("n"), F.first(one["key"]).alias("key"), F.first(one["place"]).alias("place")
    )
    repeated = variants.where("n > 1").select("bucket", "whole")
    shared = lists.join(repeated, ["bucket", "whole"], "left_semi").select(F.inline("members"))

    # One member stands for all ranges with the same text; shared ones are there to be compared with.
    members = variants.groupBy("key").agg(F.collect_list(F.struct("place", (F.col("n") > 1).alias("shared"))).alias("ranges"))
    snippets = materialise(
        members.join(texts, "key").select("key", "text", "ranges").mapInArrow(
            lambda b: _cut_out(b, length), "key long, place long, shared boolean, text binary"
        ),
        "snippets",
    )
    schema = "key long, part long, place long, bucket long, whole long, shared boolean"
    blocks = materialise(_crowded(snippets.mapInArrow(lambda b: _smaller(b, length, BLOCK), schema)), "blocks")
    alike = blocks.where("not mixed and not shared").select("key", "place")

    parts = blocks.where("mixed").select("key", F.col("part").alias("place"), F.col("place").alias("block"))
    pieces = parts.join(snippets, ["key", "place"]).select(
        "key", F.col("block").alias("place"), "shared",
        F.substring(
            "text", (F.shiftright("block", 2 * BITS) - F.shiftright("place", 2 * BITS) + 1).cast("int"),
            (F.col("block").bitwiseAND(LOW) + length - 1).cast("int"),
        ).alias("text"),
    )
    single = materialise(pieces.mapInArrow(lambda b: _smaller(b, length, 1), schema), "positions")
    where = F.xxhash64("key", F.shiftright("place", 2 * BITS))
    twice = single.groupBy("whole").agg(
        F.min(where).alias("a"), F.max(where).alias("b"), F.max("shared").alias("s")
    ).where("s or a != b")
    found = single.where("not shared").join(twice.select("whole"), "whole").select("key", "place")
    return settled.unionByName(shared).unionByName(alike).unionByName(found)


def _cut(text: bytes, places: list[int] | None, length: int) -> tuple[int, bytes]:
    """The number of removed runs, and what is left."""
    if not places:
        return 0, text
    places = np.sort(np.array(places, np.int64))
    starts = places >> 2 * BITS
    ends = np.maximum.accumulate(starts + (places & LOW) + length - 1)
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    starts, ends = starts[first], ends[np.append(first[1:] - 1, len(ends) - 1)]
    edges = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return len(starts), b"".join([text[a:b] for a, b in edges])


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """Remove each byte that a ``length``-byte string covers which also starts anywhere else.

    Texts are compared as UTF-8 bytes within and across rows; overlapping strings count, and all
    are judged on the input. The result has all other columns of ``docs`` and ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary, what is left); columns
    already called so are replaced. A null text counts as empty, texts shorter than ``length``
    stay whole, and of equal longer texts nothing is left.
    """
    if not PIECE + BLOCK <= length <= LOW:
        raise ValueError(f"length must lie between {PIECE + BLOCK} and {LOW}")
    others = docs.drop(text_col, "n_bytes", "n_removed", "n_spans", "kept")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = docs.select(
        F.xxhash64(*[docs[c] for c in others.columns if not isinstance(docs.schema[c].dataType, T.MapType)], text).alias("key"),
        text.alias("text"), F.struct(*[docs[c] for c in others.columns], F.lit(0).alias("_")).alias("row"),
    )
    found = repeated_ranges(keyed.select("key", "text").where(F.octet_length("text") >= length), length)
    spans = found.groupBy("key").agg(F.collect_set("place").alias("places"))
    joined = keyed.join(spans, "key", "left").select("row", "text", "places")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(t, p, length) for t, p in zip(batch["text"].to_pylist(), batch["places"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array([n for n, _ in cut], pa.int64()), pa.array([k for _, k in cut], pa.binary())],
                ["row", "n_bytes", "n_spans", "kept"],
            )

    schema = T.StructType([
        joined.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()),
    ])
    return joined.mapInArrow(removed, schema).select(
        *[F.col("row")[c].alias(c) for c in others.columns],
        "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept",
    )
