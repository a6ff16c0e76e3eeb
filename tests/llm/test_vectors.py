"""Embedding operators against brute force, on vectors made for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm.components import connected_components
from cyclewise.llm.vectors import near_duplicate_vectors, top_products


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    near = centres[rng.integers(0, 40, 400)] + rng.normal(size=(400, 24)) * rng.choice([0, 0.05, 0.15, 0.3], 400)[:, None]
    return near.astype(np.float32)


def test_near_duplicates_equal_brute_force(spark, points):
    labels = np.arange(len(points)) % 2
    rows = [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(points, labels))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, points[0].tolist()]
    rows += [(1000 + k, v, None if k == 5 else 0) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert [found[k].n_links for k in range(len(points))] == linked.sum(axis=1).tolist()
    assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_top_products_equal_brute_force(spark, points):
    whole = np.floor(points * 8).astype(np.int64)  # coarse values, so that scores tie
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "id long, vector array<long>")
    found = top_products(table.where("id % 20 = 0"), table, k=7, block_rows=64, query_rows=8).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(whole), 20):
        order = [j for j in np.lexsort((np.arange(len(whole)), -(whole @ whole[q]))) if j != q][:7]
        want += [(q, n, int(j), int(whole[j] @ whole[q])) for n, j in enumerate(order, 1)]
    assert [tuple(r) for r in found] == want
    assert top_products(table.where("id = 0"), table.where("id < 3"), k=7).count() == 2
    assert top_products(table.where("false"), table).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(900, 900), (901, 902)], "a long, b long")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 501), (901, 2)}
