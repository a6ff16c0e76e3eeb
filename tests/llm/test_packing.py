"""How well items are packed, on lengths made up for these tests."""

import math
import random

from pyspark.sql import functions as F

from cyclewise.llm.packing import best_fit, evolve, pack_lengths


def test_the_genetic_search_beats_best_fit():
    rng = random.Random(7)
    lengths = [rng.randrange(200, 700) for _ in range(60)]
    found = evolve(lengths, 1024, [], random.Random(7), population=8, generations=300)
    assert sorted(i for b in found for i in b) == list(range(60)) and max(sum(lengths[i] for i in b) for b in found) <= 1024
    assert len(found) < len(best_fit([], list(range(60)), lengths, 1024))


def test_what_shards_leave_over_is_packed_together(spark):
    items = spark.range(4000).select(F.col("id").alias("key"), (F.pmod(F.xxhash64("id"), F.lit(300)) + 1).alias("length"))
    placed = pack_lengths(items, 1024, shard_items=100).join(items, "key")
    fills = placed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fills.where("n != end or n > 1024").count() == 0 and placed.count() == 4000
    # Forty shards apart would leave a badly filled sequence each.
    assert fills.count() <= math.ceil(items.agg(F.sum("length")).first()[0] / 1024) + 4


def test_items_that_fill_sequences_badly_in_any_company(spark):
    items = spark.range(500).select(F.col("id").alias("key"), F.lit(600).alias("length"))
    assert pack_lengths(items, 1024, shard_items=100).select("sequence_id").distinct().count() == 500
