"""Near-duplicate embeddings by cross-polytope hashing, and exact top-k search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.components import connected_components

ROTATIONS = 3  # sign flips and Hadamard transforms that make up one random rotation


def usable(vector: Column) -> Column:
    """True if a vector is there and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A fast pseudo-random rotation of the rows, padded to a power of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width), np.float32)
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (ROTATIONS, width))
    for flip in signs:
        out *= flip
        step = 1
        while step < width:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            step *= 2
        out /= math.sqrt(width)
    return out


def nearest_corners(rotated: np.ndarray, probes: int) -> np.ndarray:
    """The closest corners of the cross-polytope, the closest first: axis times 2, plus 1 if the
    coordinate is negative."""
    axes = np.argsort(-np.abs(rotated), axis=1)[:, :probes]
    return axes * 2 + (np.take_along_axis(rotated, axes, axis=1) < 0)


def _buckets(batches: Iterator[pa.RecordBatch], tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, kinds = batch["node"].to_numpy(), batch["kind"].to_numpy()
        sizes = np.array([len(v) for v in batch["vector"]])
        flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = flat[starts[rows][:, None] + np.arange(size)]
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # or squares of large values overflow
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            for table in range(tables):
                # Two corners make up a bucket.
                a, b = (nearest_corners(rotate(vectors, 2 * table + k), probes) for k in (0, 1))
                for i in range(a.shape[1]):
                    for j in range(b.shape[1]):
                        yield pa.RecordBatch.from_pydict({
                            "node": pa.array(nodes[rows]), "kind": pa.array(kinds[rows]),
                            "bucket": pa.array((table << 48) + (a[:, i].astype(np.int64) << 24) + b[:, j]),
                            "home": pa.array(np.full(len(rows), i == 0 and j == 0)),
                        })


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda s, p: s + p)


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, tables: int = 8, probes: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Each table rotates all vectors at random and puts each into the bucket of the two corners of
    cross-polytopes that it is closest to. A vector also looks into the buckets of its next
    corners. Pairs that meet are compared exactly. Equal vectors are handled as one.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (the id is its component's). Vectors that
    are null, empty, zero or hold null or non-finite components, and those without a label, link
    with nothing. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    linkable = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("linkable", F.coalesce(linkable, F.lit(False)))
    distinct = (
        rows.where("linkable").groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n")).checkpoint()
    )
    buckets = distinct.select("node", "vector", F.xxhash64("label", F.size("vector")).alias("kind")).mapInArrow(
        lambda b: _buckets(b, tables, probes), "node long, kind long, bucket long, home boolean"
    )
    a, b = buckets.where("home").alias("a"), buckets.alias("b")
    same = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.node") != F.col("b.node"))
    pairs = a.join(b, same).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    norm = F.sqrt(_dot("vector", "vector"))
    sides = distinct.select("node", "vector", norm.alias("norm"), "n", "label")
    links = (
        pairs.join(sides.toDF("a", "va", "la", "na", "ka"), "a")
        .join(sides.toDF("b", "vb", "lb", "nb", "kb"), "b")
        .where((F.col("ka") == F.col("kb")) & (_dot("va", "vb") / F.col("la") / F.col("lb") >= min_cosine))
        .select("a", "b", "na", "nb")
        .checkpoint()
    )
    linked = (
        links.select(F.col("a").alias("node"), F.col("nb").alias("n"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("na").alias("n")))
        .groupBy("node").agg(F.sum("n").alias("others"))
    )
    groups = distinct.join(linked, "node", "left").join(connected_components(links.select("a", "b")), "node", "left").select(
        "label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    alone = rows.where("not linkable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = rows.where("linkable").join(groups, ["label", "vector"]).select("id", "n_links", "component_id")
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def threshold_search(query: np.ndarray, own: int, values: np.ndarray, order: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Fagin's threshold algorithm: the ``k`` best (score, id), ties to smaller ids.

    ``order`` lists, for each dimension, the rows by ascending value. The lists are read from the
    end that favours the query, and every row that turns up is scored. No unread row can score
    more than the values last read add up to; the search stops when that is below the k-th score.
    """
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
    seen = ids == own
    best = np.zeros((0, 2), np.int64)
    depth, read = max(k, 16), 0
    while True:
        depth = min(depth, len(ids))
        new = np.zeros(len(ids), bool)
        new[order[up, len(ids) - depth : len(ids) - read]] = True
        new[order[down, read:depth]] = True
        if depth == len(ids):
            new[:] = True  # all lists are read, or the query is zero
        new &= ~seen
        seen |= new
        rows = np.flatnonzero(new)
        best = np.concatenate([best, np.stack([values[rows] @ query, ids[rows]], axis=1)])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
        if depth == len(ids):
            break
        last = np.concatenate([values[order[up, len(ids) - depth], up] * query[up], values[order[down, depth - 1], down] * query[down]])
        if len(best) == k and last.sum() < best[-1, 0]:
            break
        depth, read = 2 * depth, depth
    return [(int(s), int(i)) for s, i in best]


def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 4096, query_rows: int = 65_536
) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, ties to smaller ids.

    Both tables have ``id`` (long) and ``vector`` (array of long). Vectors are dealt into blocks of
    about ``block_rows`` and queries into blocks of about ``query_rows``; each pair of blocks is
    searched on its own, and the blocks' results are merged. The vectors are copied once for every
    block of queries, so those are as large as a task can hold. A query never finds a row with its own id, and only vectors of its
    length. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    def dealt(table: DataFrame, mine: str, other: str, parts: int, others: int) -> DataFrame:
        return table.select(
            "id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    n_queries, n_vectors = (
        max(1, math.ceil(t.count() / rows)) for t, rows in ((queries, query_rows), (vectors, block_rows))
    )
    keys = ["size", "q", "v"]
    left = dealt(queries, "q", "v", n_queries, n_vectors).groupBy(*keys)
    right = dealt(vectors, "v", "q", n_vectors, n_queries).groupBy(*keys)

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(asked) and len(stored):
            values, ids = np.stack(stored["vector"]), stored["id"].to_numpy()
            order = np.argsort(values, axis=0).T
            for own, query in zip(asked["id"], asked["vector"]):
                out += [(own, i, s) for s, i in threshold_search(np.asarray(query), own, values, order, ids, k)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype("int64")

    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
