"""Token ids on disk as compressed byte or bit planes, with an index of chunks.

A dataset is a folder of Parquet files whose rows are chunks of whole documents in ascending
order. A chunk's ids are cut into blocks of fixed size, each block is transposed so that equal
bytes (or bits) of all its ids stand together, and every plane is compressed on its own. The other
columns are the index: which documents a chunk holds, their lengths, and the ids before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.llm.tokens import document_ids

BLOCK_IDS = 4096
CHUNK = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
    ("ids_before", pa.int64()), ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary())),
])
CHUNK_DDL = (
    "doc_ids array<long>, lengths array<long>, n_ids long, ids_before long, plane_bits int, planes array<binary>"
)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compressed planes of uint32 ids, the lowest bits first; the last block is padded with 0."""
    blocks = np.zeros(-(-len(ids) // BLOCK_IDS) * BLOCK_IDS, "<u4")
    blocks[: len(ids)] = ids
    cells = blocks.view(np.uint8).reshape(-1, BLOCK_IDS, 4)
    if plane_bits == 1:
        cells = np.unpackbits(cells, axis=2, bitorder="little")
        planes = np.packbits(cells.transpose(2, 0, 1), axis=2, bitorder="little")
    else:
        planes = cells.transpose(2, 0, 1)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes])
    if plane_bits == 1:
        raw = np.packbits(np.unpackbits(raw, axis=1, bitorder="little").T, axis=1, bitorder="little")
    else:
        raw = raw.T
    return np.ascontiguousarray(raw).view("<u4").ravel()[:n_ids]


def write_token_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, plane_bits: int = 8,
    chunk_ids: int = 2**18, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Tokenise whole texts (null: empty) and write their ids in ascending order of ``id_col``.

    ``plane_bits`` is 8 or 1. A chunk closes once it has ``chunk_ids`` ids; a longer document is a
    chunk of its own. Rows with a null id come first, and rows with equal ids stay apart.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits is 1 or 8")
    rows = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[int] = []
        parts: list[np.ndarray] = []
        size = before = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            row = [names, list(map(len, parts)), len(ids), before, plane_bits, to_planes(ids, plane_bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, CHUNK)], schema=CHUNK)

        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for doc_id, ids in zip(batch["id"].to_pylist(), document_ids(texts, tokenizer_file, end_id)):
                names.append(doc_id)
                parts.append(ids)
                size += len(ids)
                if size >= chunk_ids:
                    yield close()
                    before += size
                    names, parts, size = [], [], 0
        if parts:
            yield close()

    # Ranges of ids are numbered upwards, and a file's rows come from one range.
    encoded = rows.mapInArrow(chunks, CHUNK_DDL).withColumn("shard", F.spark_partition_id())
    encoded.write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian uint32)."""
    chunks = spark.read.schema(CHUNK_DDL + ", shard int").parquet(path)
    # One row for each file of the dataset, from the index columns alone.
    ends = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(ends), F.lit(0)).alias("shard_start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["n_ids"], row["plane_bits"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["ids_before"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "first", "n_tokens", "ids"])

    read = chunks.mapInArrow(documents, "shard int, doc_id long, first long, n_tokens long, ids binary")
    return read.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), "n_tokens", "ids"
    )
