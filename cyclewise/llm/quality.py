"""A document quality classifier trained by co-training.

Two classifiers see different sides of a document: one its text, the other its metadata. Each
labels those unlabelled documents that it is sure of, and the other learns from them in the next
round. At the end both are calibrated on labelled documents that neither has seen, and weighed by
how much each tells there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.scratch import materialise

TRIGRAMS = 1024  # buckets for three neighbouring bytes
METADATA = 64  # buckets for each metadata column


def text_features(text: str | None) -> np.ndarray:
    """How often each bucket of byte trigrams occurs, and how much of the text repeats itself."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(TRIGRAMS + 4, np.float32)
    if len(raw) >= 3:
        data = np.frombuffer(raw, np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
        out[:TRIGRAMS] = np.sqrt(np.bincount(codes >> np.uint32(22), minlength=TRIGRAMS) / len(codes))
    words, lines = raw.split(), raw.split(b"\n")
    out[TRIGRAMS:] = [
        len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
        len(raw) / max(len(words), 1) / 10, np.log1p(len(words)) / 10,
    ]
    return out


def _number(value: str | None) -> float | None:
    try:
        return float(value) if value is not None and np.isfinite(float(value)) else None
    except ValueError:
        return None


def metadata_features(values: Sequence[str | None]) -> np.ndarray:
    """The logarithm and presence of each number; one bucket for each other value or null."""
    out = np.zeros(len(values) * METADATA, np.float32)
    for k, value in enumerate(values):
        number = _number(value)
        if number is None:
            out[k * METADATA + 2 + zlib.crc32(str(value).encode()) % (METADATA - 2)] = 1
        else:
            out[k * METADATA : k * METADATA + 2] = 1, np.log1p(abs(number)) / 10
    return out


@dataclass(frozen=True)
class Linear:
    """A logistic regression; scores are log-odds."""

    weights: np.ndarray
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.offset


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> Linear:
    """Logistic regression on standardised features by accelerated gradient descent."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = (x - mean) / spread
    w, look, b, b_look = (np.zeros(x.shape[1]),) * 2 + (0.0,) * 2
    rate = 4 / (np.square(z).sum(axis=1).mean() + 1)
    for n in range(steps):
        error = 1 / (1 + np.exp(-np.clip(z @ look + b_look, -30, 30))) - y
        new, b_new = look - rate * (error @ z / len(y) + ridge * look), b_look - rate * error.mean()
        pace = n / (n + 3)
        look, b_look = new + pace * (new - w), b_new + pace * (b_new - b)
        w, b = new, b_new
    return Linear(w / spread, float(b - (w / spread) @ mean))


@dataclass(frozen=True)
class QualityModel:
    """Both views and the combination of their scores."""

    text: Linear
    metadata: Linear
    combine: Linear

    def probability(self, texts: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.clip(np.stack([self.text.score(texts), self.metadata.score(metadata)], axis=1), -30, 30)
        return 1 / (1 + np.exp(-np.clip(self.combine.score(views), -30, 30)))


Views = tuple[np.ndarray, np.ndarray]


def co_train(views: Views, y: np.ndarray, sure_rows: Callable[[list[Linear]], list[tuple[Views, np.ndarray]]], rounds: int = 4) -> QualityModel | None:
    """Train on rows whose ``y`` is 0 or 1, and on those that each view labels for the other.

    ``sure_rows`` gets the models of both views and returns, for each as teacher, new rows and the
    labels it gives them. A third of the labelled rows is set aside for calibration. Returns None
    without enough rows of both classes.
    """
    aside = np.arange(len(y)) % 3 == 0
    if any(len(np.unique(y[rows])) < 2 for rows in (aside, ~aside)):
        return None
    known = [(v[~aside], y[~aside]) for v in views]
    for _ in range(rounds):
        taught = sure_rows([fit(*k) for k in known])
        for pupil, (new, labels) in enumerate(reversed(taught)):
            x, t = known[pupil]
            known[pupil] = np.concatenate([x, new[pupil]]), np.concatenate([t, labels])
    models = [fit(*k) for k in known]
    scores = np.clip(np.stack([m.score(v[aside]) for m, v in zip(models, views)], axis=1), -30, 30)
    return QualityModel(models[0], models[1], fit(scores, y[aside]))


def _metadata(docs: DataFrame, columns: list[str]) -> Column:
    return F.array(*[docs[c].cast("string") for c in columns])


def _sample(rows: DataFrame, id_col: str, count: int) -> DataFrame:
    """A fixed pseudo-random choice of so many rows."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(count)


def _views(batch: pa.RecordBatch) -> Views:
    """The features of both views for the rows of a batch with ``text`` and ``meta``."""
    texts, metadata = batch["text"].to_pylist(), batch["meta"].to_pylist()
    return np.stack([text_features(t) for t in texts]), np.stack([metadata_features(m) for m in metadata])


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))


def _features(rows: DataFrame) -> tuple[dict[str, np.ndarray], Views]:
    """Bring the features of ``id``, ``text``, ``meta``, ``y`` and ``teacher`` to the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            packed = [pa.array([row.tobytes() for row in view]) for view in _views(part)]
            yield pa.RecordBatch.from_arrays([part["id"], part["y"], part["teacher"], *packed], ["id", "y", "teacher", "text", "meta"])

    got = rows.mapInArrow(features, "id long, y double, teacher int, text binary, meta binary").toArrow()
    got = got.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()

    def view(name: str) -> np.ndarray:
        """The rows stand one after another in Arrow's buffer, which is used without a copy."""
        if not len(got):
            return np.zeros((0, 0), np.float32)
        rows = got[name].chunk(0)
        width = len(rows[0].as_py()) // 4
        return np.frombuffer(rows.buffers()[2], np.float32, len(rows) * width).reshape(len(rows), width)

    views = view("text"), view("meta")
    return {c: got[c].to_numpy() for c in ("id", "y", "teacher")}, views


def _sure(docs: DataFrame, models: list[Linear], taken: list[set[int]], least: float) -> DataFrame:
    """``id``, ``teacher``, ``y`` and ``kind`` of all rows that a model is sure of, but for those taken."""
    known = [np.fromiter(t, np.int64, len(t)) for t in taken]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            ids = part["id"].to_numpy()
            for teacher, (model, view) in enumerate(zip(models, _views(part))):
                scores = model.score(view)
                sure = np.flatnonzero((np.abs(scores) >= least) & ~np.isin(ids, known[teacher]))
                columns = [ids[sure], np.full(len(sure), teacher, np.int32), (scores[sure] > 0).astype(float), part["kind"].to_numpy()[sure]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "teacher", "y", "kind"])

    return docs.mapInArrow(scored, "id long, teacher int, y double, kind long")


def train_quality(
    docs: DataFrame, labels: DataFrame, metadata: list[str], labelled_rows: int = 6000, handed_rows: int = 600,
    sure: float = 0.98, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel | None:
    """Fit on at most ``labelled_rows`` labelled documents and on what the views teach each other.

    In each round both views score all unlabelled documents, and each hands over at most
    ``handed_rows`` to which it gives a probability of ``sure`` or more. They are spread evenly over the
    values of the metadata that are texts, so that rare ones have their part. Only the features of
    these rows come to the driver: a bounded number of rows of fixed width.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(label_col).cast("double").alias("y")
    )
    kinds = [docs[c] for c in metadata if docs.schema[c].dataType.typeName() == "string"]
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), _metadata(docs, metadata).alias("meta"),
        F.xxhash64(F.lit(0), *kinds).alias("kind"),
    )
    some = _sample(known.join(rows.select("id"), "id", "left_semi"), "id", labelled_rows)
    first, views = _features(rows.join(F.broadcast(some), "id").withColumn("teacher", F.lit(0)))
    if not len(first["id"]):
        return None
    taken: list[set[int]] = [set(), set()]

    def sure_rows(models: list[Linear]) -> list[tuple[Views, np.ndarray]]:
        found = _sure(rows, models, taken, float(np.log(sure / (1 - sure)))).join(known.select("id"), "id", "left_anti")
        found = materialise(found, "sure")
        # A random number times the size of the row's kind: below any bound lie as many rows of each kind.
        sizes = found.groupBy("teacher", "kind").agg(F.count(F.lit(1)).alias("n"))
        place = F.pmod(F.xxhash64("id"), F.lit(2**31)) * F.col("n")
        ranked = found.join(sizes, ["teacher", "kind"]).select("id", "teacher", "y", place.alias("place"))
        best = [ranked.where(F.col("teacher") == k).orderBy("place", "id").limit(handed_rows) for k in (0, 1)]
        chosen = best[0].unionByName(best[1]).groupBy("id", "teacher").agg(F.max("y").alias("y"))
        got, new = _features(rows.join(F.broadcast(chosen), "id"))
        out = []
        for k in (0, 1):
            own = got["teacher"] == k
            taken[k].update(got["id"][own].tolist())
            out.append((tuple(v[own] if len(own) else w[:0] for v, w in zip(new, views)), got["y"][own]))
        return out

    return co_train(views, first["y"], sure_rows)


def score_quality(
    docs: DataFrame, model: QualityModel | None, metadata: list[str], text_col: str = "text", quality_col: str = "quality"
) -> DataFrame:
    """Add ``quality_col``, the probability that a document is good, to every row.

    Without a model, and for no rows else, it is null. All columns stay; one already called
    ``quality_col`` is replaced. Null texts are scored as empty ones.
    """
    docs = docs.drop(quality_col)
    if model is None:
        return docs.withColumn(quality_col, F.lit(None).cast("double"))

    @F.arrow_udf("double")
    def probability(texts: pa.Array, meta: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, meta], ["text", "meta"])
        return pa.array(np.concatenate([np.zeros(0), *(model.probability(*_views(part)) for part in _parts(iter([rows])))]))

    return docs.withColumn(quality_col, probability(F.col(text_col), _metadata(docs, metadata)))


def is_good(quality: Column, least: float = 0.5) -> Column:
    """Documents to keep: those with a probability of ``least`` or more, and unscored ones."""
    return F.coalesce(quality >= least, F.lit(True))
