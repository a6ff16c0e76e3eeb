"""Output tables on shared storage: combined rows, processing marks and the summaries.

A table is a list of segments, folders of Parquet files that are written once and never changed.
A segment adds rows, or replaces all rows of some days of some lines; which days, it lists beside
its rows. Readers drop the rows of days that a later segment replaces, so a change to one line
writes that line's day and nothing else.

One manifest names the segments of all tables. A run writes its segments first and the manifest
last: until then readers see the store as it was, and if the run stops, its segments are ignored.
One run at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMBINED = "combined"
MARKS = "marks"
PROCESS = "process"
DAILY = "daily"
OPERATOR = "operator"
PRODUCT = "product"
REJECTED = "rejected_readings"
OVERLONG = "overlong_cycles"
KPI_PARTS = "kpi_parts"
LOADED_REQUESTS = "loaded_requests"
LOADED_SCANS = "loaded_scans"
REJECTED_RECORDS = "rejected_records"

SEGMENT = "segment"
MANIFEST = "manifest string, version long"

# Partition column of each table; the others are always replaced whole.
PARTITIONS = {
    COMBINED: "process_date",
    PROCESS: "process_date",
    DAILY: "date",
    OPERATOR: "start_date",
    PRODUCT: "start_date",
    OVERLONG: "process_date",
    KPI_PARTS: "process_date",
    LOADED_REQUESTS: "event_date",
    LOADED_SCANS: "event_date",
    REJECTED_RECORDS: "feed",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str = "cyclewise-store") -> "Store":
    """A fresh store under the session's checkpoint folder (one per run)."""
    return Store(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class Store:
    """A set of output tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict | None = None  # the manifest of a run that is under way

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # --- manifest ---------------------------------------------------------------------

    def _published(self) -> dict:
        """The latest manifest: per table its schema, its segments in order, and those of them that
        replace days."""
        try:
            files = self.spark.read.schema(MANIFEST).parquet(self.path("manifests")).inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        if not files:
            return {}
        latest = max(files, key=lambda f: int(f.split("version=")[1].split("/")[0]))
        return json.loads(self.spark.read.schema("manifest string").parquet(latest).first()["manifest"])

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish everything that is written inside at once. Inside, reads see what was written."""
        if self._pending is not None:
            yield  # part of the transaction around it
            return
        self._pending = self._published()
        try:
            yield
            rows = self.spark.createDataFrame([(json.dumps(self._pending), time.time_ns())], MANIFEST)
            rows.coalesce(1).write.mode("append").partitionBy("version").parquet(self.path("manifests"))
        finally:
            self._pending = None

    def _tables(self) -> dict:
        return self._published() if self._pending is None else self._pending

    # --- reading ----------------------------------------------------------------------

    def read(self, table: str) -> DataFrame | None:
        """The stored table, or None when it does not exist yet. A table that was written without
        rows is empty, not missing."""
        known = self._tables().get(table)
        return None if known is None else self._rows(table, known).drop(SEGMENT)

    def _segments(self, folder: str, segments: list[int], schema: T.StructType) -> DataFrame:
        paths = [f"{self.path(folder)}/{SEGMENT}={n}" for n in segments]
        columns = T.StructType([*schema.fields, T.StructField(SEGMENT, T.LongType())])
        return self.spark.read.schema(columns).option("basePath", self.path(folder)).parquet(*paths)

    def _rows(self, table: str, known: dict) -> DataFrame:
        schema = T.StructType.fromJson(known["schema"])
        rows = self._segments(table, known["segments"], schema).select(*schema.names, SEGMENT)
        if not known["replacing"]:
            return rows
        since = self._days(table, known, known["replacing"]).groupBy("line_id", PARTITIONS[table]).agg(F.max(SEGMENT).alias("_since"))
        current = rows.join(since, ["line_id", PARTITIONS[table]], "left")
        return current.where(F.col("_since").isNull() | (F.col(SEGMENT) >= F.col("_since"))).select(*rows.columns)

    def _days(self, table: str, known: dict, segments: list[int]) -> DataFrame:
        schema = T.StructType.fromJson(known["schema"])
        return self._segments(f"{table}_days", segments, T.StructType([schema["line_id"], schema[PARTITIONS[table]]]))

    # --- writing ----------------------------------------------------------------------

    def _materialize(self, df: DataFrame) -> DataFrame:
        # Reliable checkpoint in spark.checkpoint.dir, which survives the loss of an executor.
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def set_aside(self, name: str, rows: DataFrame, part: str) -> DataFrame:
        """Write rows that a run reads back one ``part`` at a time; they are no table of the store."""
        path = self.path(f"{name}-{uuid.uuid4().hex}")
        rows.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _write(self, table: str, segment: int, rows: DataFrame) -> DataFrame:
        """Add rows to a segment; returns all of the segment's rows."""
        part = PARTITIONS.get(table)
        # Rows of a date come together, so that the number of files follows the amount of data. Spark
        # splits large dates over several tasks and joins small ones.
        writer = (rows if part is None else rows.hint("rebalance", F.col(part))).write.mode("append")
        (writer if part is None else writer.partitionBy(part)).parquet(f"{self.path(table)}/{SEGMENT}={segment}")
        return self._segments(table, [segment], rows.schema)

    def _add(self, table: str, segment: int, schema: T.StructType, days: DataFrame | None = None, whole: bool = False) -> None:
        """Enter a written segment, which replaces the whole table, or the given (line_id, partition)."""
        known = self._pending.get(table)
        if known is None or whole:
            known = {"schema": schema.jsonValue(), "segments": [], "replacing": []}
        if days is not None and known["segments"]:
            days.select("line_id", PARTITIONS[table]).distinct().coalesce(1).write.parquet(f"{self.path(table)}_days/{SEGMENT}={segment}")
            known = known | {"replacing": [*known["replacing"], segment]}
        self._pending[table] = known | {"segments": [*known["segments"], segment]}

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Write a whole table anew."""
        with self.transaction():
            segment = time.time_ns()
            self._write(table, segment, rows)
            self._add(table, segment, rows.schema, whole=True)

    def write_marks(self, marks: DataFrame) -> None:
        """Replace the mark table (line_id, last_processed_time, updated_at)."""
        self.replace_table(MARKS, marks)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows whose keys are known not to be stored."""
        with self.transaction():
            segment = time.time_ns()
            self._write(table, segment, rows)
            self._add(table, segment, rows.schema)

    def insert_ignore(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not stored yet; an existing key wins."""
        with self.transaction():
            stored, part, segment = self.read(table), PARTITIONS[table], time.time_ns()
            if stored is not None:
                existing = stored.join(rows.select(part).distinct(), part, "left_semi").select(*key)
                rows = rows.join(existing, list(key), "left_anti").select(*stored.columns)
            self._write(table, segment, rows)
            self._add(table, segment, rows.schema)

    def replace_days(self, table: str, rows: DataFrame, days: DataFrame) -> None:
        """Replace all stored rows of the given days, (line_id, partition date), by ``rows``."""
        with self.transaction():
            segment = time.time_ns()
            self._write(table, segment, rows)
            self._add(table, segment, rows.schema, days)

    def replace_from(self, table: str, rows: DataFrame, cut: DataFrame, time_col: str,
                     since: dt.date | None = None) -> None:
        """Replace, per line, every stored row with ``time_col`` at or after the line's cut by
        ``rows``. ``cut`` has line_id and cut; a null cut replaces the whole line, and lines
        missing from ``cut`` are left as stored. ``since`` is a date that no cut lies before; older
        partitions are not read.

        Used to rebuild a line's previously open cycle; rows before the cut are kept.
        """
        with self.transaction():
            stored, part, segment = self.read(table), PARTITIONS[table], time.time_ns()
            day = ["line_id", part]
            written = self._write(table, segment, rows)
            if stored is None:
                self._add(table, segment, rows.schema)
                return
            if since is not None:
                stored = stored.where(F.col(part) >= F.lit(since))
            marked = stored.join(cut.select("line_id", "cut", F.lit(True).alias("_has_cut")), "line_id", "left")
            replaced = F.col("_has_cut").isNotNull() & (F.col("cut").isNull() | (F.col(time_col) >= F.col("cut")))
            days = self._materialize(written.select(day).unionByName(marked.where(replaced).select(day)).distinct())
            self._write(table, segment, marked.join(days, day, "left_semi").where(~replaced).select(*rows.columns))
            self._add(table, segment, rows.schema, days)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str],
               keep_first: Sequence[str] = (), complete: DataFrame | None = None) -> None:
        """Insert or update rows by ``key`` (nulls compare equal).

        ``complete`` lists days, (line_id, partition date), for which ``rows`` holds every row:
        what else is stored for them no longer holds and goes.

        Columns in ``keep_first`` keep their stored value; every other column takes the new
        value. ``created_at`` is kept for stored keys, ``updated_at`` set on every write. Only the
        days of ``rows`` and ``complete`` are read and written.
        """
        with self.transaction():
            stored, part, segment = self.read(table), PARTITIONS[table], time.time_ns()
            now = F.current_timestamp()
            if stored is None:
                rows = rows.select("*", now.alias("created_at"), now.alias("updated_at"))
                self._write(table, segment, rows)
                self._add(table, segment, rows.schema)
                return
            rows = self._materialize(rows)
            days = rows.select("line_id", part).distinct()
            stale = F.lit(False)
            old = stored
            if complete is not None:
                given = complete.toDF("line_id", part).distinct()
                days = self._materialize(days.unionByName(given).distinct())
                old = stored.join(given.withColumn("_stale", F.lit(True)), ["line_id", part], "left")
                stale = F.coalesce("o._stale", F.lit(False))
            old = old.join(days, ["line_id", part], "left_semi").alias("o")
            new = rows.withColumn("_new", F.lit(True)).alias("n")
            has_old, has_new = F.col("o.created_at").isNotNull(), F.col("n._new").isNotNull()
            columns = [
                (F.when(has_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")) if c in key or c in keep_first
                 else F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))).alias(c)
                for c in rows.columns
            ]
            columns += [
                F.when(has_old, F.col("o.created_at")).otherwise(now).alias("created_at"),
                F.when(has_new, now).otherwise(F.col("o.updated_at")).alias("updated_at"),
            ]
            merged = old.join(new, _null_safe_on(old, new, key), "full_outer").where(has_new | ~stale).select(*columns)
            self._write(table, segment, merged)
            self._add(table, segment, merged.schema, days)

    def compact(self, table: str) -> None:
        """Join all segments but the first, which holds most rows, into one. Run it now and then: each
        write adds a segment, and readers open them all."""
        with self.transaction():
            known, segment = self._pending[table], time.time_ns()
            recent = known["segments"][1:]
            if len(recent) < 2:
                return
            rows = self._rows(table, known)
            self._write(table, segment, rows.where(F.col(SEGMENT).isin(recent)).drop(SEGMENT))
            self._pending[table] = known | {"segments": known["segments"][:1], "replacing": []}
            days = self._days(table, known, known["replacing"]) if known["replacing"] else None
            self._add(table, segment, rows.drop(SEGMENT).schema, days)
