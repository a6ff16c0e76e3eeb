"""Draw documents that resemble a target collection by importance resampling.

Both collections are counted over hashed n-grams. A bucket that is more common in the target than
in the corpus raises a document's weight, and documents are drawn without replacement: Gumbel noise
is added to the weights and the highest sums win.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.scratch import materialise
from cyclewise.llm.words import slices

# Letters a-z, digits and all bytes of characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Scores are cut to multiples of this width, so that their cumulative counts need no long sort.
SCORE_RANGE = 4096


def hashed_ngrams(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of 1 to ``longest`` words, and the words per text.

    All texts are searched at once: they are joined by a sign that is in no word, and a run counts
    only if its first and last word start in the same text.
    """
    raw = [t.encode("utf-8", "replace").lower() for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    found = [(m.start(), m.group()) for m in WORD.finditer(b"\n".join(raw))]
    words = [w for _, w in found]
    text = np.searchsorted(ends, np.fromiter((s for s, _ in found), np.int64, len(found)), side="right")
    hashes, owners = [], []
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    for n in range(longest):
        if n:
            # A checksum carries on from that of the run without its last word.
            longer = zip(words[n:], codes[:-1].tolist())
            codes = np.fromiter((crc32(w, crc32(b" ", c)) for w, c in longer), np.uint32, max(len(words) - n, 0))
        first = text[: len(codes)]
        whole = first == text[n:]
        hashes.append(codes[whole].astype(np.int64) % buckets)
        owners.append(first[whole])
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def count_buckets(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; only these sums come to the driver."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            column = [t or "" for t in batch["text"].to_pylist()]
            for a, b in slices(column):
                total += np.bincount(hashed_ngrams(column[a:b], longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(text_col).alias("text")).mapInArrow(counts, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of both smoothed frequencies, rounded down, for each bucket."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(
    docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains, of every row."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = [t or "" for t in batch["text"].to_pylist()]
            parts = []
            for a, b in slices(column):
                hashes, owners, n_words = hashed_ngrams(column[a:b], longest, len(gains))
                features = np.bincount(owners, minlength=b - a)
                # Sums of whole numbers are exact in doubles up to 2^53.
                weight = np.bincount(owners, gains[hashes], minlength=b - a).astype(np.int64)
                parts.append((n_words, features, weight))
            if parts:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(weights, f"id {kind}, n_words long, n_features long, weight long")
    return found.withColumnRenamed("id", id_col)


def rank_highest(scored: DataFrame, percent: int, id_col: str) -> DataFrame:
    """Add ``rank`` to the ``percent`` of rows with the highest ``score``; others get null.

    Only rows that are ``eligible`` take part. Equal scores go by ``id_col``. Rows are numbered
    within their score, and a table of counts per score gives the number of rows before them.
    """
    eligible = scored.where("eligible")
    counts = eligible.groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.col("score") / SCORE_RANGE)
    )
    counts = materialise(counts, "scores")
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    higher = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    above = ranges.select("range", F.coalesce(F.sum("n").over(higher), none).alias("above"))
    before = counts.join(above, "range").select(
        "score", (F.col("above") + F.coalesce(F.sum("n").over(within), none)).alias("before")
    )
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col(id_col).asc_nulls_last())) + F.col("before")
    ranked = eligible.join(before.where(F.col("before") < drawn), "score", "left").withColumn("rank", place.cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("before")
    rest = scored.where("not eligible").withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
    least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those whose words are those of ``target``.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of
    ``docs``; ``rank`` is null where a document is not drawn. Documents of fewer than
    ``least_words`` words are scored but not drawn, nor part of the number that ``percent`` is
    taken of. The noise depends on the id and ``seed`` alone, so rows with the same id and text
    have the same score; rows without an id share theirs and come last among equal scores. Null
    and empty texts have no features and a weight of 0. Other columns are ignored, and an empty
    table gives an empty result.
    """
    gains = bucket_gains(*(count_buckets(t, longest, buckets, text_col) for t in (docs, target)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weigh_documents(docs, gains, longest, id_col, text_col).select(
        id_col, "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    )
    ranked = rank_highest(materialise(scored, "weights"), percent, id_col)
    return ranked.select(id_col, "n_features", "weight", "score", "rank")
