"""Pack documents' token ids into as few fixed-length training sequences as possible.

Pieces are dealt at random into shards of a few thousand. Each shard is packed by a grouping
genetic algorithm on several islands, which start from different packings, work in tasks of
their own, and pass on their best packing between epochs.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.scratch import materialise
from cyclewise.llm.tokens import document_ids

Bins = list[list[int]]
# A shard's packing: which sequence each of its items is in.
PACKED = pa.schema([
    ("shard", pa.int64()), ("island", pa.int32()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("own", pa.list_(pa.int32())), ("score", pa.float64()),
])


def document_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token ids of whole texts (null: empty), each closed by ``end_id``, cut only where longer
    than ``capacity``; the first piece takes what does not fill a sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian uint32). Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "piece", "start", "length", "ids"]
        for batch in batches:
            out: list[tuple] = []
            texts = (t.as_py() for t in batch["text"])
            for doc_id, ids in zip(batch["id"].to_pylist(), document_ids(texts, tokenizer_file, end_id)):
                first = len(ids) % capacity or capacity
                edges = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    out.append((doc_id, k, a, b - a, ids[a:b].tobytes()))
                if len(out) > 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed(
        "id", id_col
    )


def best_fit(bins: Bins, loose: list[int], lengths: list[int], capacity: int) -> Bins:
    """Put each loose item, longest first, into the bin that it fills best, or a new one."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set when some bin has room for exactly r
    for k, items in enumerate(bins):
        room = capacity - sum([lengths[i] for i in items])
        rooms[room].append(k)
        open_rooms |= 1 << room
    for i in sorted(loose, key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        rooms[room - size].append(k)
        open_rooms |= 1 << (room - size)
    return bins


def fitness(bins: Bins, lengths: list[int], capacity: int) -> float:
    """Fewer bins first, then bins filled unevenly, which leave room that can be used."""
    fills = [sum([lengths[i] for i in b]) / capacity for b in bins]
    return -len(bins) + sum(f * f for f in fills) / (len(bins) + 1)


def crossover(mother: Bins, father: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject some of the father's well-filled bins whole; the mother's bins that share an item
    with them go, and their other items are packed anew by best fit."""
    well_filled = [b for b in father if sum([lengths[i] for i in b]) >= 0.99 * capacity] or father
    injected = rng.sample(well_filled, max(1, len(well_filled) // 3))
    taken = {i for b in injected for i in b}
    kept = [b for b in mother if taken.isdisjoint(b)]
    # A few badly filled bins are opened too, or displaced items would find no room to share.
    kept.sort(key=lambda b: sum([lengths[i] for i in b]))
    opened = kept[: len(kept) // 20]
    kept = kept[len(opened):]
    held = taken.union(*kept)
    loose = [i for b in mother for i in b if i not in held]
    return best_fit([*map(list, injected), *map(list, kept)], loose, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seeds: list[Bins], rng: random.Random, population: int, generations: int) -> Bins:
    """The best packing found from the given ones and from randomly disturbed best fits."""
    items = range(len(lengths))
    packings = [s for s in seeds if s] or [best_fit([], list(items), lengths, capacity)]
    while len(packings) < population:
        some = rng.sample(items, len(lengths) // 2)
        half = best_fit([], some, lengths, capacity)
        packings.append(best_fit(half, list(set(items).difference(some)), lengths, capacity))
    scored = sorted(((fitness(p, lengths, capacity), k, p) for k, p in enumerate(packings)), reverse=True)
    bound = math.ceil(sum(lengths) / capacity)
    for n in range(generations):
        if len(scored[0][2]) <= bound:
            break
        mother, father = rng.sample(scored[: max(2, population // 2)], 2)
        child = crossover(mother[2], father[2], lengths, capacity, rng)
        scored[-1] = (fitness(child, lengths, capacity), population + n, child)
        scored.sort(reverse=True)
    return scored[0][2]


def pack_lengths(items: DataFrame, capacity: int, shard_items: int = 4096, **search: int) -> DataFrame:
    """Place each item (``key`` long, unique; ``length``) in a sequence of at most ``capacity``.

    Every shard leaves some sequences badly filled. Their items are dealt anew and packed together,
    again and again until they fit one shard, so that what is left over does not grow with the
    number of shards. Returns ``key``, ``sequence_id`` and ``offset``; sequences have no gaps. An item
    of ``capacity`` or more has a sequence of its own; a null length counts as 0.
    """
    rest = items.select("key", F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    left, level, done = rest.count(), 0, []
    while True:
        shards = max(1, math.ceil(left / shard_items))
        packed = materialise(_pack_shards(rest, capacity, shards, level, **search), "packed")
        loose = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled")).where(F.col("filled") < 0.995 * capacity)
        rest = packed.join(loose, "sequence_id", "left_semi").select("key", "length")
        before, left, level = left, rest.count(), level + 1
        # Items that mostly fill sequences badly do so in any company.
        if shards == 1 or left > before / 2:
            done.append(packed)
            break
        done.append(packed.join(loose, "sequence_id", "left_anti").select(packed.columns))
    placed = reduce(DataFrame.unionByName, done)
    before = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("key", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def _pack_shards(
    items: DataFrame, capacity: int, shards: int, level: int, islands: int = 2, epochs: int = 2,
    population: int = 4, generations: int = 8,
) -> DataFrame:
    """``key``, ``length`` and ``sequence_id`` of all items, each shard packed on its own."""
    dealt = items.select("key", "length", F.pmod(F.xxhash64(F.lit(level), "key"), F.lit(shards)).alias("shard"))
    state = (
        dealt.groupBy("shard")
        .agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("items"))
        .select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                F.col("items.key").alias("keys"), F.col("items.length").alias("lengths"),
                F.lit(None).cast("array<int>").alias("own"), F.lit(None).cast("array<int>").alias("migrant"))
        .repartition(shards * islands, "shard", "island")
    )

    def advance(epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.slice(k, 1).to_pylist() for batch in batches for k in range(batch.num_rows)):
                lengths = np.minimum(row["lengths"], capacity).tolist()
                seeds = [_bins(np.asarray(row[c])) for c in ("own", "migrant") if row.get(c) is not None]
                rng = random.Random(f"{row['shard']}/{row['island']}/{epoch}")
                best = evolve(lengths, capacity, seeds, rng, population, generations)
                own = np.zeros(len(lengths), np.int32)
                for k, b in enumerate(best):
                    own[b] = k
                values = [row["shard"], row["island"], row["keys"], row["lengths"], own, fitness(best, lengths, capacity)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, PACKED)], schema=PACKED)
        return run

    schema = "shard long, island int, keys array<long>, lengths array<long>, own array<int>, score double"
    around = Window.partitionBy("shard").orderBy("island")
    for epoch in range(epochs):
        if epoch:
            # Elite migration: every island gets the best packing of the next one in the ring.
            whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            state = state.withColumn("migrant", F.coalesce(F.lead("own").over(around), F.first("own").over(whole)))
        state = state.drop("score").mapInArrow(advance(epoch), schema)
    best = state.groupBy("shard").agg(F.max_by(F.struct("keys", "lengths", "own"), F.struct("score", "island")).alias("b"))
    return best.select("shard", F.explode(F.arrays_zip("b.keys", "b.lengths", "b.own")).alias("i")).select(
        F.col("i.keys").alias("key"), F.col("i.lengths").alias("length"),
        (F.lit(level).cast("long") * 2**58 + F.col("shard") * 2**31 + F.col("i.own")).alias("sequence_id"),
    )


def _bins(own: np.ndarray) -> Bins:
    order = np.argsort(own, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(own[order])) + 1)] if len(own) else []


def pack_pieces(pieces: DataFrame, capacity: int = 1024, **search: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with a ``length`` column.

    All other columns are carried along, and columns already called ``sequence_id`` or ``offset``
    are replaced. ``search`` goes to :func:`pack_lengths`. An empty table stays empty.
    """
    keyed = materialise(
        pieces.drop("sequence_id", "offset", "_key").withColumn("_key", F.monotonically_increasing_id()), "pieces"
    )
    places = pack_lengths(keyed.select(F.col("_key").alias("key"), "length"), capacity, **search)
    return keyed.join(places.withColumnRenamed("key", "_key"), "_key").drop("_key")
