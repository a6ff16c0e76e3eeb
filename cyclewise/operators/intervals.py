"""Cycle windows and interval assignment without a join key.

A line's time is cut into windows ``(request, next request]``; the latest request gets a tail.
The feeds share no key, only time, so assigning a scan or reading to its window is an as-of
lookup: "the latest request strictly before this event". A plain range condition would plan as
a nested-loop join, and one window partition per line would put a busy line's whole history in
a single task. Both are avoided here:

* Time is split into fixed buckets per line; ``(line_id, bucket)`` is the partition key of every
  window function, so one line's timeline spreads over many tasks.
* Neighbours across bucket borders (the next request after a bucket's last one) come from a
  small per-bucket edge table, one row per non-empty ``(line_id, bucket)``.
* A window that spans several buckets is copied into each of them (``explode(sequence)``);
  windows tile time, so each bucket receives at most one such carried copy.
* Events and windows are unioned, sorted by time inside each ``(line_id, bucket)`` and the
  latest window is carried forward with ``last(ignorenulls=True)``: one shuffle, one sort,
  linear work, no pairs compared.

At equal times events sort before requests, which yields the half-open ``(start, end]`` rule: an
event exactly at a request time belongs to the previous window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.config import DEFAULT, CycleConfig
from cyclewise.functions.timefmt import time_bucket

BUCKET = "_bucket"
TIMELESS_BUCKETS = 4096


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    bucket_seconds: int,
    direction: str,
    out: str,
) -> DataFrame:
    """Add ``out``: struct(order_col, *value_cols) of the next or previous row within ``keys``.

    ``order_col`` must be a timestamp that is unique within ``keys``. Rows are partitioned by
    ``(keys, time bucket)``; the neighbour of a bucket's first or last row comes from the
    nearest non-empty bucket through a per-bucket edge table. ``direction`` is 'next' or 'prev'.
    """
    keys = list(keys)
    d = df if BUCKET in df.columns else df.withColumn(BUCKET, time_bucket(order_col, bucket_seconds))
    row = F.struct(F.col(order_col), *[F.col(c) for c in value_cols])
    w = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    local = d.withColumn("_next", F.lead(row).over(w)).withColumn("_prev", F.lag(row).over(w))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    if direction == "next":
        firsts = local.where(F.col("_prev").isNull()).select(*keys, BUCKET, row.alias("_edge_row"))
        edges = firsts.select(*keys, BUCKET, F.lead("_edge_row").over(wb).alias("_edge"))
        own, fill = "_next", F.col("_next").isNull()
    elif direction == "prev":
        lasts = local.where(F.col("_next").isNull()).select(*keys, BUCKET, row.alias("_edge_row"))
        edges = lasts.select(*keys, BUCKET, F.lag("_edge_row").over(wb).alias("_edge"))
        own, fill = "_prev", F.col("_prev").isNull()
    else:
        raise ValueError(f"direction must be 'next' or 'prev', not {direction!r}")
    joined = local.join(edges, [*keys, BUCKET], "left")
    result = joined.withColumn(out, F.when(fill, F.col("_edge")).otherwise(F.col(own)))
    drop = ["_next", "_prev", "_edge"] + ([] if BUCKET in df.columns else [BUCKET])
    return result.drop(*drop)


def request_times(requests: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """Distinct (line_id, timestamp_conveyor), with the time bucket, partitioned by (line, bucket).

    ``requests`` has line_id and timestamp_conveyor (see ``conform.request_events``).
    """
    return (
        requests.select("line_id", "timestamp_conveyor")
        .withColumn(BUCKET, time_bucket("timestamp_conveyor", config.bucket_seconds))
        .repartition("line_id", BUCKET)
        .dropDuplicates(["line_id", BUCKET, "timestamp_conveyor"])
    )


def cycle_windows(requests: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """line_id, timestamp_conveyor, window_end, is_open: one window per distinct request time.

    window_end is the line's next distinct request time; the line's latest request is open and
    ends ``tail_minutes`` after it. Long gaps are not capped.
    """
    times = request_times(requests, config)
    nb = with_neighbor(times, ["line_id"], "timestamp_conveyor", [], config.bucket_seconds,
                       "next", "_after")
    tail = F.col("timestamp_conveyor") + F.make_dt_interval(mins=F.lit(config.tail_minutes))
    return nb.select(
        "line_id",
        "timestamp_conveyor",
        F.coalesce(F.col("_after.timestamp_conveyor"), tail).cast("timestamp_ntz").alias("window_end"),
        F.col("_after").isNull().alias("is_open"),
    )


def previous_request(requests: DataFrame, config: CycleConfig = DEFAULT) -> DataFrame:
    """line_id, timestamp_conveyor, previous_request: the line's distinct request before each."""
    times = request_times(requests, config)
    nb = with_neighbor(times, ["line_id"], "timestamp_conveyor", [], config.bucket_seconds,
                       "prev", "_before")
    return nb.select(
        "line_id", "timestamp_conveyor",
        F.col("_before.timestamp_conveyor").alias("previous_request"),
    )


def assign_to_windows(
    windows: DataFrame,
    events: DataFrame,
    event_ts: str,
    config: CycleConfig = DEFAULT,
    order_col: str = "seq",
) -> DataFrame:
    """Attach to each event the window of its line that holds it: start < event_ts <= window_end.

    ``windows``: line_id, timestamp_conveyor, window_end and any payload columns; windows of a
    line must not overlap (a subset of ``cycle_windows`` is fine). ``events``: line_id,
    ``event_ts``, ``order_col`` and any other columns. Events outside every given window are
    dropped. Two flags are added, computed in the same sorted pass:
    ``_first_in_second`` (no other event of the line in the same second has a smaller
    ``order_col``) and ``_first_copy`` (first row of its ``order_col`` in that second).
    """
    w_payload = [c for c in windows.columns if c != "line_id"]
    rq = F.col("timestamp_conveyor")
    start_bucket = time_bucket(rq, config.bucket_seconds)
    win_rows = (
        windows.withColumn(
            BUCKET,
            F.explode(F.sequence(start_bucket, time_bucket("window_end", config.bucket_seconds))),
        )
        .select(
            "line_id",
            BUCKET,
            rq.alias("_sort_ts"),
            F.when(F.col(BUCKET) == start_bucket, F.lit(2)).otherwise(F.lit(0)).alias("_kind"),
            F.struct(*[F.col(c) for c in w_payload]).alias("_win"),
        )
    )
    # Events without a time belong to no window; they are spread over buckets that hold none.
    timeless = F.lit(-1) - F.pmod(F.xxhash64(order_col), F.lit(TIMELESS_BUCKETS))
    ev_rows = events.select(
        "*",
        F.coalesce(time_bucket(event_ts, config.bucket_seconds), timeless).alias(BUCKET),
        F.col(event_ts).alias("_sort_ts"),
        F.lit(1).alias("_kind"),
    )
    both = ev_rows.unionByName(win_rows, allowMissingColumns=True)
    spec = Window.partitionBy("line_id", BUCKET).orderBy("_sort_ts", "_kind", order_col)
    running = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_second = F.lag(event_ts).over(spec) == F.col(event_ts)  # windows have no event time
    same_row = same_second & (F.lag(order_col).over(spec) == F.col(order_col))
    carried = both.select(
        "*",
        F.last("_win", ignorenulls=True).over(running).alias("_held"),
        (~F.coalesce(same_second, F.lit(False))).alias("_first_in_second"),
        (~F.coalesce(same_row, F.lit(False))).alias("_first_copy"),
    )
    kept = carried.where(
        (F.col("_kind") == 1)
        & F.col("_held").isNotNull()
        & (F.col(event_ts) <= F.col("_held.window_end"))
    )
    ev_cols = [c for c in events.columns if c not in w_payload]
    return kept.select(
        *ev_cols,
        *[F.col(f"_held.{c}").alias(c) for c in w_payload],
        "_first_in_second",
        "_first_copy",
    )

