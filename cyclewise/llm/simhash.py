"""Near-duplicate documents by SimHash fingerprints and a grid join on their bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.components import connected_components

SEED = 42
# Shingle hashes whose bits are counted at once, to bound the memory of a very long text.
COUNTED_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer.

    ``bytes.lower`` and ``bytes.split`` fold A-Z and cut at ASCII white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*(words[k:] for k in range(shingle_words)))
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = b"".join([digest(join(s), SEED) for s in shingles])
    hashes = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), COUNTED_AT_ONCE):
        ones += np.unpackbits(hashes[k : k + COUNTED_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and the ``fingerprint`` (long) of every row."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(prints, pa.int64())], ["id", "fingerprint"]
            )

    return rows.mapInArrow(hashed, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _bit_counts(column: Column, segment_bits: int, spare: int) -> Column:
    """The number of ones of each segment, each in a field as wide as the segment.

    Counts are stored plus ``spare``, so that so many steps down do not borrow from the next field.
    """
    total = F.lit(0).cast("long")
    for k in range(0, 64, segment_bits):
        ones = F.bit_count(F.shiftrightunsigned(column, k).bitwiseAND(2**segment_bits - 1))
        total = total + F.shiftleft(ones.cast("long") + spare, k)
    return total


def _steps(radius: int, segment_bits: int) -> list[int]:
    """Every move of at most ``radius`` unit steps between cells, as the number it adds."""
    units = [s << k for k in range(0, 64, segment_bits) for s in (1, -1)] + [0]
    moves = {sum(m) for m in combinations_with_replacement(units, radius)}
    return sorted(moves)


def close_fingerprints(prints: DataFrame, max_bits: int, segment_bits: int = 4) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in ``fingerprint`` at ``max_bits`` or fewer
    differing bits.

    A fingerprint becomes the vector of its segments' bit counts. The Manhattan distance of two
    vectors never exceeds the number of differing bits, and two vectors within ``max_bits`` steps
    share a grid cell that lies within half of the steps of each. So fingerprints are listed in
    the cells around them, joined on the cell, and compared bit by bit there.
    """
    radius = (max_bits + 1) // 2
    if segment_bits + 2 * radius >= 2 ** (segment_bits - 1):
        raise ValueError("these segments are too narrow for max_bits")
    steps = F.array(*[F.lit(m).cast("long") for m in _steps(radius, segment_bits)])
    cells = prints.select(
        "fingerprint", _bit_counts(F.col("fingerprint"), segment_bits, radius).alias("home"), F.explode(steps).alias("step")
    ).select("fingerprint", "step", (F.col("home") + F.col("step")).alias("cell"))
    a, b = cells.alias("a"), cells.alias("b")
    # Fingerprints with equal counts share every cell around them; their own cell is enough.
    once = (F.col("a.step") != F.col("b.step")) | (F.col("a.step") == 0)
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    on = (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & once & near
    return a.join(b, on).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    ).distinct()


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Equal fingerprints are compared once, so a
    large group of copies costs no more than one document. A null, empty or blank text has
    fingerprint zero, which links like any other; repeated rows stay; a null id gets the group of
    its fingerprint. Other columns of ``docs`` are ignored.
    """
    prints = with_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")).checkpoint()
    pairs = close_fingerprints(distinct, max_bits)
    nodes = distinct.where(F.col("node").isNotNull())
    edges = (
        pairs.join(nodes.select(F.col("fingerprint").alias("a"), F.col("node").alias("na")), "a")
        .join(nodes.select(F.col("fingerprint").alias("b"), F.col("node").alias("nb")), "b")
        .select(F.col("na").alias("a"), F.col("nb").alias("b"))
    )
    groups = distinct.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
