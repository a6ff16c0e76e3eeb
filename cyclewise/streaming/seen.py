"""An exact record of the rows that a stream has taken in, for dropping replays of any age.

Each feed numbers its rows (``seq``), so one bit a row is enough. A micro-batch stores the bits of
its own rows as bitmaps of 32,768 numbers; the record is all of them together. It lies on shared
storage beside the stream's checkpoint, so the streaming state itself stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BITMAPS = "feed string, bucket long, bits binary"


def _bucket() -> F.Column:
    return F.bitmap_bucket_number("seq").alias("bucket")


class SeenRows:
    """The (feed, seq) of all rows taken in by earlier micro-batches.

    A repeated micro-batch looks only at those before it, and writes its own bitmaps again. Every
    ``join_every`` micro-batches all bitmaps are joined, so that few files have to be opened.
    """

    def __init__(self, spark: SparkSession, folder: str, join_every: int = 50):
        self._spark, self._folder, self._join_every = spark, folder, join_every

    def _stored(self, first: int, before: int) -> DataFrame | None:
        """The bitmaps joined at ``first`` and those of the micro-batches from there on."""
        paths = [f"{self._folder}/joined={first}"] if first else []
        paths += [f"{self._folder}/batch={k}" for k in range(first, before)]
        return self._spark.read.schema(BITMAPS).parquet(*paths) if paths else None

    def _before(self, batch_id: int) -> DataFrame | None:
        first = batch_id - batch_id % self._join_every
        if first and first == batch_id:
            self._write(self._joined(self._stored(first - self._join_every, first)), f"joined={first}")
        return self._stored(first, batch_id)

    @staticmethod
    def _joined(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy("feed", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))

    def _write(self, bitmaps: DataFrame, name: str) -> None:
        # In order of bucket, so that readers can skip the row groups of other numbers.
        bitmaps.sort("feed", "bucket").write.mode("overwrite").parquet(f"{self._folder}/{name}")

    def drop_seen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows whose (feed, seq) no earlier micro-batch has recorded. Rows without a ``seq`` stay."""
        stored = self._before(batch_id)
        spans = rows.groupBy("feed").agg(F.min(_bucket()).alias("low"), F.max(_bucket()).alias("high"))
        spans = spans.where("low is not null").collect() if stored is not None else []
        if not spans:
            return rows
        near = reduce(lambda a, b: a | b, [(F.col("feed") == s.feed) & F.col("bucket").between(s.low, s.high) for s in spans])
        place = F.bitmap_bit_position("seq")
        byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
        joined = rows.withColumn("bucket", _bucket()).join(self._joined(stored.where(near)), ["feed", "bucket"], "left")
        return joined.where(~found).select(rows.columns)

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Store the (feed, seq) of the rows that this micro-batch has taken in."""
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits")
        self._write(rows.where("seq is not null").groupBy("feed", _bucket()).agg(bits), f"batch={batch_id}")
